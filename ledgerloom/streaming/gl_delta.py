"""Apply GL extracts to the stored journal as they arrive.

Each micro-batch is merged by ``out_of_order_keys`` (latest extract per
document wins regardless of arrival order).  The journal is kept in
posting-month parts like the batch journal, so a micro-batch rewrites only
the months holding lines it removes or adds, and the new version is
committed with the micro-batch id.  On restart, Spark replays the last
uncommitted micro-batch; a batch whose id the journal already carries is
skipped, so no extract is lost or applied twice.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.operators import merge
from ledgerloom.operators.joins import sized
from ledgerloom.plans.merge import MONTH, NO_MONTH, posting_month
from ledgerloom.schemas import GL_DELTA, GL_RAW_COLUMNS
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.sources import file_stream

JOURNAL = "gl_journal_stream"
QUARANTINE = "gl_delta_stream_quarantine"


def start_journal(store: TableStore, export: DataFrame) -> None:
    if not store.exists(JOURNAL):
        rows = export.select(*GL_RAW_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(merge.TRACK))
        store.commit(store.stage_parts(JOURNAL, rows.withColumn(MONTH, posting_month()), MONTH))


def merge_batch(store: TableStore, batch: DataFrame, batch_id: int, max_broadcast_rows: int = 1_000_000) -> None:
    """foreachBatch body: idempotent by micro-batch id; rewrites only touched posting months."""
    if store.properties(JOURNAL).get("batch_id", -1) >= batch_id:
        return
    batch = batch.persist()
    stored = None
    try:
        valid, quarantine = merge.split_delta(batch)
        current = merge.current_lines(valid, max_broadcast_rows)
        # One scan of the journal's key columns serves both the extract-time
        # comparison and the months of the lines to drop.
        stored = merge.batch_documents_in_journal(store.read(JOURNAL), current, max_broadcast_rows).persist()
        drop_keys, add_keys = merge.out_of_order_keys(stored, current)
        drop_keys = sized(drop_keys, max_broadcast_rows)
        added = current.join(sized(add_keys, max_broadcast_rows), merge.DOC_KEY, "left_semi")
        removed = stored.join(drop_keys, merge.DOC_KEY, "left_semi")
        months = removed.select(posting_month().alias("m")).union(added.select(posting_month().alias("m")))
        # Calendar months only: the one small set brought to the driver.
        touched = [NO_MONTH if r.m is None else r.m for r in months.distinct().collect()]
        kept = (merge.with_doc_key(store.read_parts(JOURNAL, touched))
                .join(drop_keys, merge.DOC_KEY, "left_anti").select(*GL_RAW_COLUMNS, merge.TRACK))
        rows = kept.unionByName(added.select(*GL_RAW_COLUMNS, F.col("extracted_at").alias(merge.TRACK)))
        st_q = store.stage(f"{QUARANTINE}_{batch_id}", quarantine)
        st_j = store.stage_parts(JOURNAL, rows.withColumn(MONTH, posting_month()), MONTH, touched,
                                 {"batch_id": batch_id})
        store.commit(st_q, st_j)
    finally:
        if stored is not None:
            stored.unpersist()
        batch.unpersist()


def run_delta_stream(spark: SparkSession, store: TableStore, export: DataFrame, delta_folder: str,
                     file_glob: Optional[str] = None, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Consume every extract available now, then return the merged journal (16 columns)."""
    start_journal(store, export)
    stream = file_stream(spark, delta_folder, GL_DELTA, file_glob, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: merge_batch(store, df, bid))
             .option("checkpointLocation", f"{store.root}/_progress/gl_delta")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store.read(JOURNAL).select(*GL_RAW_COLUMNS)
