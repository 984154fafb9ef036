"""Subledger transactions: daily roll-up, the check of the SL export against it, and their match with ledger lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.functions import has_prefix, normalize_code
from ledgerloom.operators.keys import DEFAULT_HOT_ROWS
from ledgerloom.operators.matching import matched_by_date

SL_KEY = ["transaction_posting_date", "transaction_type_code", "transaction_category", "transaction_reversal_flag"]


def distinct_transactions(txns: DataFrame) -> DataFrame:
    """One row per txn_id: replayed copies carry identical content and count once."""
    return txns.dropDuplicates(["txn_id"])


def aggregate_subledger(txns: DataFrame) -> DataFrame:
    """Transactions rolled up to the export's daily grain: total and count of distinct txn_id.

    Two aggregations: de-duplication on txn_id, then the daily grouping with
    map-side partial sums (so a hot code is pre-aggregated per task).
    """
    return (distinct_transactions(txns)
            .groupBy(F.col("business_date").alias("transaction_posting_date"),
                     "transaction_type_code", "transaction_category", "transaction_reversal_flag")
            .agg(F.sum("amount").alias("transaction_total_amount"),
                 F.count(F.lit(1)).alias("txn_count")))


def subledger_feed_check(rollup: DataFrame, raw_sl: DataFrame) -> DataFrame:
    """Export totals against the transaction roll-up per (date, normalised code, category, flag).

    Both sides are stacked and grouped once (NULL keys group together, which
    is the NULL-equal matching the check needs) rather than full-outer joined.
    """
    d28 = T.DecimalType(28, 2)
    key = [F.col("transaction_posting_date"), normalize_code(F.col("transaction_type_code")).alias("transaction_type_code"),
           F.col("transaction_category"), F.col("transaction_reversal_flag")]
    export = raw_sl.select(*key, F.coalesce(F.col("transaction_total_amount"), F.lit(0).cast(d28)).cast(d28).alias("e_total"),
                           F.lit(1).alias("e_rows"), F.lit(None).cast(d28).alias("t_total"),
                           F.lit(None).cast("bigint").alias("t_count"), F.lit(0).alias("t_rows"))
    txn = rollup.select(*key, F.lit(None).cast(d28).alias("e_total"), F.lit(0).alias("e_rows"),
                        F.col("transaction_total_amount").cast(d28).alias("t_total"),
                        F.col("txn_count").alias("t_count"), F.lit(1).alias("t_rows"))
    agg = (export.unionByName(txn).groupBy(*SL_KEY)
           .agg(F.sum("e_total").alias("e_total"), F.sum("e_rows").cast("bigint").alias("export_rows"),
                F.sum("t_total").alias("t_total"), F.sum("t_count").alias("t_count"),
                F.sum("t_rows").alias("t_rows")))
    export_total = F.coalesce(F.col("e_total"), F.lit(0)).cast(d28)
    txn_total = F.coalesce(F.col("t_total"), F.lit(0)).cast(d28)
    out = agg.select(*SL_KEY, export_total.alias("export_total"), "export_rows", txn_total.alias("txn_total"),
                     F.coalesce(F.col("t_count"), F.lit(0)).cast("bigint").alias("txn_count"), "t_rows")
    status = (F.when(F.col("t_rows") == 0, F.lit("EXPORT ONLY"))
              .when(F.col("export_rows") == 0, F.lit("TXN ONLY"))
              .when(F.col("difference") == 0, F.lit("MATCHED"))
              .otherwise(F.lit("DIFFERENT")))
    return (out.withColumn("difference", F.col("export_total") - F.col("txn_total"))
            .withColumn("status", status).drop("t_rows"))


def subledger_cutoff_check(txns: DataFrame, raw_sl: DataFrame, cutoff_hours: int = 30) -> DataFrame:
    """Export totals against the transactions that had arrived when the export was cut.

    The SL export for a business date is cut ``cutoff_hours`` after the start
    of that date (06:00 the next day by default); transactions ingested later
    cannot be in it.  Per (date, normalised code, category, flag), NULL equal
    to NULL: export_total; on_time_total / late_total and their counts over
    distinct txn_id; status 'MATCHED' when the export equals all
    transactions, 'LATE ARRIVALS' when it equals the on-time ones only,
    'EXPORT ONLY', 'TXN ONLY' or 'DIFFERENT'.  One grouped aggregation over
    both stacked sides, no join.
    """
    d28 = T.DecimalType(28, 2)
    zero = F.lit(0).cast(d28)
    cut = F.col("business_date").cast("timestamp_ntz") + F.make_interval(hours=F.lit(cutoff_hours))
    late = F.col("ingested_at") >= cut
    key = [F.col("transaction_posting_date"),
           normalize_code(F.col("transaction_type_code")).alias("transaction_type_code"),
           F.col("transaction_category"), F.col("transaction_reversal_flag")]
    txn = (distinct_transactions(txns)
           .withColumn("_late", late)
           .withColumnRenamed("business_date", "transaction_posting_date")
           .select(*key, F.lit(None).cast(d28).alias("e_total"), F.lit(0).alias("e_rows"),
                   F.when(~F.col("_late"), F.col("amount").cast(d28)).alias("on_time"),
                   F.when(F.col("_late"), F.col("amount").cast(d28)).alias("late"),
                   F.when(~F.col("_late"), 1).otherwise(0).alias("on_time_n"),
                   F.when(F.col("_late"), 1).otherwise(0).alias("late_n")))
    export = raw_sl.select(*key, F.coalesce(F.col("transaction_total_amount"), zero).cast(d28).alias("e_total"),
                           F.lit(1).alias("e_rows"), F.lit(None).cast(d28).alias("on_time"),
                           F.lit(None).cast(d28).alias("late"), F.lit(0).alias("on_time_n"),
                           F.lit(0).alias("late_n"))
    agg = (export.unionByName(txn).groupBy(*SL_KEY)
           .agg(F.coalesce(F.sum("e_total"), zero).cast(d28).alias("export_total"),
                F.sum("e_rows").cast("bigint").alias("export_rows"),
                F.coalesce(F.sum("on_time"), zero).cast(d28).alias("on_time_total"),
                F.sum("on_time_n").cast("bigint").alias("on_time_count"),
                F.coalesce(F.sum("late"), zero).cast(d28).alias("late_total"),
                F.sum("late_n").cast("bigint").alias("late_count")))
    txn_rows = F.col("on_time_count") + F.col("late_count")
    status = (F.when(txn_rows == 0, F.lit("EXPORT ONLY"))
              .when((F.col("export_rows") == 0) & (F.col("on_time_count") == 0), F.lit("LATE ARRIVALS"))
              .when(F.col("export_rows") == 0, F.lit("TXN ONLY"))
              .when(F.col("export_total") == F.col("on_time_total") + F.col("late_total"), F.lit("MATCHED"))
              .when((F.col("late_count") > 0) & (F.col("export_total") == F.col("on_time_total")),
                    F.lit("LATE ARRIVALS"))
              .otherwise(F.lit("DIFFERENT")))
    return agg.withColumn("status", status)


def transaction_code() -> Column:
    """A transaction's type code and reversal flag as the ledger spells them."""
    return normalize_code(F.concat("transaction_type_code", "transaction_reversal_flag"))


def match_transactions(txns: DataFrame, silver_gl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG,
                       account_prefix: str = "21001", max_days_late: int = 3, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Single deposit transactions against the ledger lines that should stand for them.

    Both sides count only with codes in the deposits scope; ledger lines only on
    customer-deposit accounts.  Equal code, side and amount pair one to one, first on
    the same day, then with a line posted up to ``max_days_late`` days later.  Every
    transaction and every line comes out exactly once.
    """
    keys = ["transaction_code", "side", "amount"]
    category = F.col("transaction_category")
    left = distinct_transactions(txns).select(
        transaction_code().alias("transaction_code"), F.when(category == "0", "D").when(category == "1", "C").alias("side"), "amount",
        F.col("business_date").alias("day"), "txn_id")
    debit = F.col("amount_dr").isNotNull()
    right = silver_gl.where(F.col("account").startswith(account_prefix)).select(
        normalize_code(F.col("transaction_code")).alias("transaction_code"),
        F.when(debit, "D").when(F.col("amount_cr").isNotNull(), "C").alias("side"),
        F.coalesce("amount_dr", "amount_cr").alias("amount"), F.col("posting_date").alias("day"), "document_number")
    scoped = lambda df: df.where(has_prefix(F.col("transaction_code"), cfg.deposit_prefixes))
    found = matched_by_date(scoped(left), scoped(right), keys, "day", 1, max_days_late, same_day=True, hot_rows=hot_rows)
    days_late = F.datediff("right.day", "left.day")
    status = (F.when(F.col("right").isNull(), "TXN ONLY").when(F.col("left").isNull(), "GL ONLY")
              .when(days_late == 0, "MATCHED").otherwise("POSTED LATE"))
    return found.select(*keys, "left.txn_id", F.col("left.day").alias("business_date"),
                        F.col("right.document_number").alias("gl_document_number"), F.col("right.day").alias("gl_posting_date"),
                        days_late.alias("days_late"), status.alias("status"))
