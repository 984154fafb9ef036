"""Ingest statement lines of both bank layouts as they arrive, exactly once.

Both feeds are mapped to the statement layout and unioned into one stream.
The statement table is part-versioned by micro-batch id: each micro-batch
stages its lines as the part for its id and commits a new version that
carries every other part forward.  A batch replayed after a restart stages
a fresh folder and replaces its own part, so nothing is appended twice and
nothing is deleted; lines stored by earlier batches are dropped by a
left-anti join on ``line_id``.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.operators import bank
from ledgerloom.operators.joins import sized
from ledgerloom.schemas import BANK_FEED_A, BANK_FEED_B
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.sources import file_stream

STATEMENTS = "bank_statement_stream"
QUARANTINE = "bank_statement_stream_quarantine"
PART = "batch_id"


def _stored_ids(store: TableStore, batch_id: int, lines: DataFrame) -> Optional[DataFrame]:
    """Line ids already stored by other micro-batches, within the batch's posting-date range.

    A re-sent line repeats its posting date, so only stored lines in the
    batch's date range (or without a date) can collide; files are sorted by
    posting date, so Parquet statistics skip the rest of the table.
    """
    if not store.exists(STATEMENTS):
        return None
    low, high = lines.agg(F.min("posting_date"), F.max("posting_date")).first()
    d = F.col("posting_date")
    in_range = d.isNull() if low is None else (d.isNull() | d.between(F.lit(low), F.lit(high)))
    return store.read(STATEMENTS).filter((F.col(PART) != batch_id) & in_range).select("line_id")


def ingest_batch(store: TableStore, lines: DataFrame, accounts: DataFrame, batch_id: int,
                 max_broadcast_rows: int = 1_000_000) -> None:
    """foreachBatch body: look up accounts, quarantine unknown ones, store new lines once."""
    lines = lines.persist()
    try:
        looked_up = lines.join(sized(accounts, max_broadcast_rows),
                               F.col("external_number") == F.col("_ext"), "left")
        known, unknown = bank.ingest_statements(looked_up.select(*bank.STATEMENT_COLUMNS, "external_number"))
        stored = _stored_ids(store, batch_id, lines)
        fresh = known.dropDuplicates(["line_id"])
        if stored is not None:
            fresh = fresh.join(stored, "line_id", "left_anti")
        part = str(batch_id)
        tag = [F.lit(batch_id).alias(PART), F.lit(batch_id).alias("_part")]
        st = store.stage_parts(STATEMENTS, fresh.select("*", *tag), "_part", [part],
                               sort_within=["posting_date"])
        sq = store.stage_parts(QUARANTINE, unknown.select("*", *tag), "_part", [part])
        store.commit(sq, st)
    finally:
        lines.unpersist()


def run_bank_streams(spark: SparkSession, store: TableStore, folder_a: str, folder_b: str,
                     bank_accounts: DataFrame, glob_a: Optional[str] = None, glob_b: Optional[str] = None,
                     max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Consume both feeds' available files, then return the unified statement table."""
    accounts = bank_accounts.select(F.col("external_number").alias("_ext"), "bank_account")
    a = bank.layout_a_lines(file_stream(spark, folder_a, BANK_FEED_A, glob_a, max_files_per_trigger))
    b = bank.layout_b_lines(file_stream(spark, folder_b, BANK_FEED_B, glob_b, max_files_per_trigger))
    query = (a.unionByName(b).writeStream
             .foreachBatch(lambda df, bid: ingest_batch(store, df, accounts, bid))
             .option("checkpointLocation", f"{store.root}/_progress/bank_feeds")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if not store.exists(STATEMENTS):  # no file has arrived yet
        nothing = bank.layout_a_lines(spark.createDataFrame([], BANK_FEED_A)).join(accounts, F.lit(False))
        return nothing.select(*bank.STATEMENT_COLUMNS)
    return store.read(STATEMENTS).select(*bank.STATEMENT_COLUMNS)
