"""Document-level upserts of later GL extracts into the stored journal.

GL lines have no unique key, so extracts replace whole documents, keyed by
(company code, document number), each trimmed and upper-cased.  A document's
current lines are all its extract rows carrying its latest ``extracted_at``.
The "latest per document" step is a grouped max joined back by key, and the
replacement is a left-anti join against the batch's document keys; both
small sides are broadcast only when their measured count allows.
"""

from __future__ import annotations

import datetime as _dt
from typing import Optional

from pyspark.sql import DataFrame, functions as F

from ledgerloom.functions import normalize_code
from ledgerloom.operators.joins import sized
from ledgerloom.schemas import GL_RAW_COLUMNS

DOC_KEY = ["_doc_company", "_doc_number"]
TRACK = "_extracted_at"


def with_doc_key(df: DataFrame) -> DataFrame:
    return df.select("*", normalize_code(F.col("company_code")).alias("_doc_company"),
                     normalize_code(F.col("document_number")).alias("_doc_number"))


def split_delta(delta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a full document key, quarantined rows lacking one)."""
    keyed = with_doc_key(delta)
    has_key = F.col("_doc_company").isNotNull() & F.col("_doc_number").isNotNull()
    return keyed.filter(has_key), keyed.filter(~has_key).drop(*DOC_KEY)


def current_lines(valid: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Per document, its rows carrying the document's latest ``extracted_at`` (repeats kept).

    The latest time per document is a grouped max (partially aggregated, so
    a document with very many lines never lands whole on one task), joined
    back by key; the per-document table is broadcast when its measured size
    allows.
    """
    latest = valid.groupBy(*DOC_KEY).agg(F.max("extracted_at").alias("_latest"))
    return (valid.join(sized(latest, max_broadcast_rows), DOC_KEY, "inner")
            .filter(F.col("extracted_at") == F.col("_latest")))


def after_mark(delta: DataFrame, high_water: Optional[_dt.datetime]) -> DataFrame:
    if high_water is None:
        return delta
    return delta.filter(F.col("extracted_at") > F.lit(high_water.isoformat(sep=" ")).cast("timestamp_ntz"))


def incremental_merge(target: DataFrame, delta: DataFrame, high_water: Optional[_dt.datetime] = None,
                      max_broadcast_rows: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """(merged journal, quarantined delta rows).

    Target lines of batch documents are replaced by the documents' current
    lines; target lines with a NULL key part never match and always stay.
    """
    valid, quarantine = split_delta(after_mark(delta, high_water))
    current = current_lines(valid)
    batch_keys = current.select(*DOC_KEY).distinct()
    kept = with_doc_key(target).join(sized(batch_keys, max_broadcast_rows), DOC_KEY, "left_anti")
    merged = kept.select(*GL_RAW_COLUMNS).unionByName(current.select(*GL_RAW_COLUMNS))
    return merged, quarantine


def applied_high_water(delta: DataFrame, high_water: Optional[_dt.datetime] = None) -> Optional[_dt.datetime]:
    """The largest ``extracted_at`` among the rows a merge applies (None when there are none)."""
    valid, _ = split_delta(after_mark(delta, high_water))
    return valid.agg(F.max("extracted_at")).first()[0]


def documents_in(delta: DataFrame) -> int:
    valid, _ = split_delta(delta)
    return valid.select(*DOC_KEY).distinct().count()


def batch_documents_in_journal(journal: DataFrame, current: DataFrame,
                               max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """The journal lines of a batch's documents: document key, posting date and extract time only."""
    batch_keys = current.select(*DOC_KEY).distinct()
    lines = journal.select("company_code", "document_number", "posting_date", TRACK)
    return with_doc_key(lines).join(sized(batch_keys, max_broadcast_rows), DOC_KEY, "left_semi")


def out_of_order_keys(stored_lines: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents to drop from the journal, documents whose batch lines to add).

    ``stored_lines`` are ``batch_documents_in_journal``: the journal's lines
    of the batch documents with ``_extracted_at`` (NULL for lines of the
    original export); ``current`` is ``current_lines`` of the batch.  A batch
    document replaces the stored one when its extract is newer, adds to it
    when equally new, and is ignored when older -- so the latest extract wins
    whatever the arrival order.
    """
    batch_ts = current.select(*DOC_KEY, F.col("_latest").alias("_bts")).distinct()
    stored_ts = stored_lines.groupBy(*DOC_KEY).agg(F.max(TRACK).alias("_jts"))
    decision = batch_ts.join(stored_ts, DOC_KEY, "left")
    replace = F.col("_jts").isNull() | (F.col("_bts") > F.col("_jts"))
    drop_keys = decision.filter(replace).select(*DOC_KEY)
    add_keys = decision.filter(replace | (F.col("_bts") == F.col("_jts"))).select(*DOC_KEY)
    return drop_keys, add_keys


def apply_out_of_order(journal: DataFrame, batch: DataFrame,
                       max_broadcast_rows: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """(journal with one arriving batch merged, quarantined batch rows); see ``out_of_order_keys``."""
    valid, quarantine = split_delta(batch)
    current = current_lines(valid, max_broadcast_rows)
    stored = batch_documents_in_journal(journal, current, max_broadcast_rows)
    drop_keys, add_keys = out_of_order_keys(stored, current)
    kept = (with_doc_key(journal).join(sized(drop_keys, max_broadcast_rows), DOC_KEY, "left_anti")
            .select(*GL_RAW_COLUMNS, TRACK))
    added = (current.join(sized(add_keys, max_broadcast_rows), DOC_KEY, "left_semi")
             .select(*GL_RAW_COLUMNS, F.col("extracted_at").alias(TRACK)))
    return kept.unionByName(added), quarantine
