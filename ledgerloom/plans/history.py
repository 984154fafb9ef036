"""Every version of each ledger document, so that the journal can be read as it was at any time.

The first export and each later extract deliver whole documents.  A delivery that
differs from the one before is a new version.  Versions and their lines are only ever
added, in a part for each extract; when a version ended follows from the next one.
"""

from __future__ import annotations

import datetime as _dt
from typing import Optional

from pyspark.sql import DataFrame, Window, functions as F

from ledgerloom.functions import credit_part, debit_part, parse_amount
from ledgerloom.operators.joins import sized
from ledgerloom.operators.merge import DOC_KEY, after_mark, with_doc_key
from ledgerloom.schemas import GL_RAW_COLUMNS
from ledgerloom.sources.store import TableStore

VERSIONS = "gl_document_versions"
LINES = "gl_document_lines"
PART = "_extract"
FIRST = "export"


def _deliveries(lines: DataFrame) -> DataFrame:
    """One row per document and extract, with a digest of its lines that their order doesn't change.

    The digest adds up 120 bits of each line's SHA-256, so tasks can sum their lines
    first and a document of any length never lies in one task as a whole.
    """
    sha = F.sha2(F.to_json(F.struct(*GL_RAW_COLUMNS), {"ignoreNullFields": "false"}), 256)
    half = lambda at: F.sum(F.conv(F.substring(sha, at, 15), 16, 10).cast("decimal(19,0)"))
    amount = parse_amount(F.col("amount_in_local_currency"))
    total = lambda part: F.coalesce(F.sum(part), F.lit(0)).cast("decimal(28,2)")
    return lines.groupBy(*DOC_KEY, F.col("extracted_at").alias("valid_from")).agg(
        F.count("*").alias("lines"), total(debit_part(amount)).alias("amount_dr"), total(credit_part(amount)).alias("amount_cr"),
        half(1).alias("digest_1"), half(16).alias("digest_2"))


def _part(time: str):
    return F.coalesce(F.date_format(time, "yyyyMMddHHmmssSSSSSS"), F.lit(FIRST)).alias(PART)


def add_extracts(store: TableStore, export: DataFrame, delta: DataFrame, max_broadcast_rows: int = 1_000_000) -> None:
    """Store the versions that the extracts bring; the export counts only for a new store, and no extract counts twice.

    Export lines without a company or document number belong to no version but stay in the journal.
    """
    lines = after_mark(delta, _newest(store)).where("extracted_at IS NOT NULL").select(*GL_RAW_COLUMNS, "extracted_at")
    first = not store.exists(VERSIONS)
    if first:
        lines = lines.unionByName(export.select(*GL_RAW_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("extracted_at")))
    lines = with_doc_key(lines)
    has_key = " AND ".join(f"{c} IS NOT NULL" for c in DOC_KEY)
    found = _deliveries(lines.where(has_key)).withColumn("version_no", F.lit(0))
    if not first:
        stored = store.read(VERSIONS)
        last = stored.groupBy(*DOC_KEY).agg(F.max_by(F.struct(*stored.columns), "version_no").alias("_last")).select("_last.*")
        documents = sized(found.select(*DOC_KEY).distinct(), max_broadcast_rows)
        found = found.unionByName(last.join(documents, DOC_KEY, "left_semi"))
    document = Window.partitionBy(*DOC_KEY)
    in_time = document.orderBy(F.col("valid_from").asc_nulls_first())
    content = F.struct("lines", "digest_1", "digest_2")
    differs = (F.col("version_no") == 0) & ~content.eqNullSafe(F.lag(content).over(in_time))
    numbered = found.withColumn("_new", differs).withColumn(
        "version_no", (F.max("version_no").over(document) + F.sum(F.col("_new").cast("int")).over(in_time)).cast("int"))
    versions = store.stage_parts(VERSIONS, numbered.where("_new").drop("_new").select("*", _part("valid_from")), PART, touched=())
    added = sorted(set(versions.properties["parts"]) - set(store.parts(VERSIONS)) - {FIRST})
    new = store.read_staged(versions, added).select(*DOC_KEY, F.col("valid_from").alias("extracted_at"))
    kept = lines.where(has_key).join(sized(new, max_broadcast_rows), [*DOC_KEY, "extracted_at"], "left_semi")
    rows = kept.unionByName(lines.where("extracted_at IS NULL")) if first else kept
    store.commit(versions, store.stage_parts(LINES, rows.select("*", _part("extracted_at")), PART, touched=()))


def _newest(store: TableStore) -> Optional[_dt.datetime]:
    """When the last extract with a new version was taken; later ones that changed nothing may be read again."""
    times = [p for p in store.parts(VERSIONS) if p != FIRST]
    return _dt.datetime.strptime(max(times), "%Y%m%d%H%M%S%f") if times else None


def document_history(store: TableStore) -> DataFrame:
    """One row per version: when it was valid, its number of lines, and its debits and credits."""
    following = Window.partitionBy(*DOC_KEY).orderBy("version_no")
    return store.read(VERSIONS).select(
        F.col("_doc_company").alias("company_code"), F.col("_doc_number").alias("document_number"), "version_no", "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"), "lines", "amount_dr", "amount_cr")


def journal_at(store: TableStore, time: Optional[_dt.datetime]) -> DataFrame:
    """The journal's lines as they were at a time, that of an extract included; ``None``: as first exported."""
    until = F.lit(None if time is None else time.isoformat(sep=" ")).cast("timestamp_ntz")
    known = F.col("valid_from").isNull() | F.coalesce(F.col("valid_from") <= until, F.lit(False))
    valid = (store.read(VERSIONS).where(known).groupBy(*DOC_KEY).agg(F.max("version_no").alias("version_no"), F.max("valid_from").alias("_from")))
    lines = store.read(LINES)
    keyed = lines.join(valid, DOC_KEY, "left").where("version_no IS NULL AND extracted_at IS NULL OR version_no IS NOT NULL AND extracted_at <=> _from")
    return keyed.select(*GL_RAW_COLUMNS)
