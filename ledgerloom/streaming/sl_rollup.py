"""Subledger daily totals maintained from a stream of transactions.

No transaction is dropped for arriving late, in any order, or after a
restart: the stream keeps no state of its own.  Each micro-batch takes out
replayed copies, its own and those of transactions stored before, stores
what is left, and adds it to the daily totals.  A copy repeats its business
date, so only stored transactions of the batch's posting months are looked at.

Transactions are stored in parts by posting month and micro-batch, totals by
posting month.  Totals are committed last, under the micro-batch id: a batch
that is replayed after a stop replaces its own parts, and one whose totals
are in is skipped.
"""

from __future__ import annotations

from functools import reduce
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ledgerloom.schemas import SL_TRANSACTIONS
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.sources import file_stream

TRANSACTIONS = "sl_transactions_stream"
ROLLUP = "sl_daily_rollup_stream"
KEY = ["transaction_posting_date", "transaction_type_code", "transaction_category", "transaction_reversal_flag"]
TOTALS = T.StructType([
    T.StructField(KEY[0], T.DateType()), *[T.StructField(k, T.StringType()) for k in KEY[1:]],
    T.StructField("transaction_total_amount", T.DecimalType(28, 2)), T.StructField("txn_count", T.LongType())])
MONTH = "_posting_month"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition value


def _month(day: str) -> Column:
    return F.date_format(F.trunc(F.col(day), "month"), "yyyy-MM-dd")


def daily_totals(rows: DataFrame, amount: str, count: Column) -> DataFrame:
    sums = rows.groupBy(*KEY).agg(F.sum(amount).alias("transaction_total_amount"), F.sum(count).alias("txn_count"))
    return sums.select(*[F.col(f.name).cast(f.dataType) for f in TOTALS])


def add_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """foreachBatch body: store the batch's new transactions and add them to their days' totals."""
    if store.properties(ROLLUP).get("batch_id", -1) >= batch_id:
        return
    part = F.concat(F.coalesce(_month("business_date"), F.lit("none")), F.lit(f".{batch_id}"))
    batch = batch.dropDuplicates(["txn_id"]).withColumn("_part", part).persist()
    try:
        # Posting months: a calendar-sized set, the only thing brought to the driver.
        parts = [r[0] for r in batch.select("_part").distinct().collect()]
        months = {p.rsplit(".", 1)[0] for p in parts}
        stored = [p for p in store.parts(TRANSACTIONS) if p.rsplit(".", 1)[0] in months and p not in parts]
        fresh = batch
        if stored:
            ids = store.read_parts(TRANSACTIONS, stored).select(F.col("txn_id").alias("_stored"))
            fresh = batch.join(ids, F.col("txn_id").eqNullSafe(F.col("_stored")), "left_anti")
        staged = store.stage_parts(TRANSACTIONS, fresh, "_part", parts)
        store.commit(staged)
        new = store.read_parts(TRANSACTIONS, parts).withColumnRenamed("business_date", KEY[0])
        touched = [NO_MONTH if m == "none" else m for m in months]
        totals = [daily_totals(new, "amount", F.lit(1))]
        if store.exists(ROLLUP):
            totals.append(store.read_parts(ROLLUP, touched))
        rows = daily_totals(reduce(DataFrame.unionByName, totals), "transaction_total_amount", F.col("txn_count"))
        store.commit(store.stage_parts(ROLLUP, rows.withColumn(MONTH, _month(KEY[0])), MONTH, touched, {"batch_id": batch_id}))
    finally:
        batch.unpersist()


def run_rollup_stream(spark: SparkSession, store: TableStore, folder: str,
                      max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Consume the available transaction files, then return the daily totals (none before the first file)."""
    query = (file_stream(spark, folder, SL_TRANSACTIONS, max_files_per_trigger=max_files_per_trigger).writeStream
             .foreachBatch(lambda df, bid: add_batch(store, df, bid))
             .option("checkpointLocation", f"{store.root}/_progress/sl_rollup")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store.read(ROLLUP) if store.exists(ROLLUP) else spark.createDataFrame([], TOTALS)
