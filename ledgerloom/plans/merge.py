"""Journal maintenance from later GL extracts: high-water-mark merges and batch replay."""

from __future__ import annotations

import datetime as _dt
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerloom.operators import merge
from ledgerloom.operators.joins import fits_broadcast
from ledgerloom.sources.store import Staged, TableStore

JOURNAL = "gl_journal"
QUARANTINE = "gl_delta_quarantine"
REPLAY_LOG = "gl_batch_replay_log"

# The journal is stored in parts by posting month; a merge rewrites only the
# months holding lines it removes or adds.
MONTH = "_posting_month"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition value


def posting_month() -> Column:
    return F.date_format(F.trunc(F.col("posting_date"), "month"), "yyyy-MM-dd")


def stage_journal(store: TableStore, export: DataFrame) -> Staged:
    """The full export as the journal's first version."""
    return store.stage_parts(JOURNAL, export.select(*merge.GL_RAW_COLUMNS).withColumn(MONTH, posting_month()), MONTH)


def ensure_journal(store: TableStore, export: DataFrame) -> None:
    """Publish the export as the journal when the store has none yet."""
    if not store.exists(JOURNAL):
        store.commit(stage_journal(store, export))


def month_of(day: _dt.date) -> str:
    """The journal part that holds a posting date."""
    return NO_MONTH if day is None else day.replace(day=1).isoformat()


def merge_into_parts(store: TableStore, delta: DataFrame, high_water: Optional[_dt.datetime],
                     max_broadcast_rows: int, properties: dict) -> list[Staged]:
    """Stage the journal with the delta's documents replaced, and the quarantine if it grows.

    Touched days are the posting dates of the batch documents' current journal lines
    (found with a key-only semi-join over the journal) and of their new
    lines; that set is bounded by the calendar, so it is the one thing
    brought to the driver.  Only their months are rewritten, and lines that stay are copied
    month by month without a shuffle.  The days join the journal's
    ``stale_days``, which wait there until whatever is derived from them has been refreshed.
    """
    valid, quarantine = merge.split_delta(merge.after_mark(delta, high_water))
    # Read for the keys, the days and the new lines.
    current = merge.current_lines(valid, max_broadcast_rows).checkpoint()
    keys = current.select(*merge.DOC_KEY).distinct()
    keys = F.broadcast(keys) if fits_broadcast(keys, max_broadcast_rows) else keys
    removed = merge.with_doc_key(store.read(JOURNAL).select("company_code", "document_number", "posting_date")) \
        .join(keys, merge.DOC_KEY, "left_semi").select("posting_date")
    days = [r[0] for r in removed.union(current.select("posting_date")).distinct().collect()]
    months = sorted({month_of(day) for day in days})
    kept = {month: merge.with_doc_key(store.read_parts(JOURNAL, [month])).join(keys, merge.DOC_KEY, "left_anti").select(*merge.GL_RAW_COLUMNS)
            for month in sorted({*months} & {*store.parts(JOURNAL)})}
    rows = current.select(*merge.GL_RAW_COLUMNS).withColumn(MONTH, posting_month())
    before = store.properties(JOURNAL)
    stale = {*before.get("stale_days", ()), *(day.isoformat() for day in days if day)}
    return [store.stage_parts(JOURNAL, rows, MONTH, months, {**before, **properties, "stale_days": sorted(stale)}, kept=kept),
            *stage_quarantine(store, quarantine)]


def stage_quarantine(store: TableStore, rows: DataFrame) -> list[Staged]:
    """Rows without a document key beside those quarantined before; rows that a repeated run brings again stay single."""
    if store.exists(QUARANTINE):
        stored = store.read(QUARANTINE)
        rows = rows.select(*stored.columns).exceptAll(stored)
        if rows.isEmpty():
            return []
        rows = stored.unionByName(rows)
    return [store.stage(QUARANTINE, rows)]


def _mark_of(store: TableStore, name: str) -> Optional[_dt.datetime]:
    mark = store.properties(name).get("high_water")
    return None if mark is None else _dt.datetime.fromisoformat(mark)


def run_incremental_merge(store: TableStore, export: DataFrame, delta: DataFrame,
                          max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Upsert extracts newer than the stored high-water mark; store the new mark.

    The merged journal is staged beside the current one (only the posting
    months the merge touches are rewritten) and committed with its
    quarantine in one step, so a failed run leaves the old journal and mark
    readable, and re-running with the same extracts changes nothing.
    """
    ensure_journal(store, export)
    mark = _mark_of(store, JOURNAL)
    new_mark = merge.applied_high_water(delta, mark)
    if new_mark is None:
        store.commit(*stage_quarantine(store, merge.split_delta(merge.after_mark(delta, mark))[1]))
    else:
        store.commit(*merge_into_parts(store, delta, mark, max_broadcast_rows, {"high_water": new_mark.isoformat(sep=" ")}))
    return store.read(JOURNAL)


def new_batches(store: TableStore, delta: DataFrame) -> list[int]:
    """Batch numbers above the last one applied to the stored journal, ascending; a handful of integers."""
    last = store.properties(JOURNAL).get("last_batch")
    found = delta if last is None else delta.where(F.col("batch_no") > last)
    return sorted(r[0] for r in found.select("batch_no").distinct().collect() if r[0] is not None)


def run_batch_replay(spark: SparkSession, store: TableStore, export: DataFrame, delta: DataFrame,
                     max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Apply extracts one batch_no at a time, persisting the journal after each.

    The last applied batch is stored with the journal version, so a restart
    resumes after it.  Each batch logs the documents it applied and the
    journal's size afterwards; the log row is appended before the journal
    commit, so a crash in between repeats an identical row, which the
    returned log collapses.
    """
    ensure_journal(store, export)
    for b in new_batches(store, delta):
        batch = delta.filter(F.col("batch_no") == b)
        staged = merge_into_parts(store, batch, None, max_broadcast_rows, {"last_batch": b})
        lines = store.read_staged(staged[0]).count()
        docs = merge.documents_in(batch)
        store.append(REPLAY_LOG, spark.createDataFrame(
            [(b, docs, lines)], "batch_no int, documents_applied bigint, lines_in_target bigint"))
        store.commit(*staged)
    schema = "batch_no int, documents_applied bigint, lines_in_target bigint"
    if not store.has_log(REPLAY_LOG):
        return spark.createDataFrame([], schema)
    return store.read_log(REPLAY_LOG).dropDuplicates(["batch_no"])
