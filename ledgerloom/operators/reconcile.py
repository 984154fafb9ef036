"""Deposits reconciliation: subledger against ledger per transaction code and day.

Both sides are already stacked in the fact, so the comparison is one
grouped aggregation instead of a full outer join of per-side totals: Spark
aggregates partially on the map side, which absorbs hot codes (one code can
carry a large share of all lines) before the shuffle, and only one row per
(day, code) and map task crosses the network.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.functions import base_code, zero_if_null
from ledgerloom.operators.keys import dense_row_number
from ledgerloom.operators.model import side_code

RECON_KEYS = ["posting_date", "transaction_code"]


def _grouped_fact(fact: DataFrame, grain: Literal["code", "base"]) -> DataFrame:
    code = side_code()
    if grain == "base":
        code = base_code(code)
    return fact.select("*", code.alias("_code")).filter(
        F.col("posting_date").isNotNull() & F.col("_code").isNotNull())


def daily_code_totals(fact: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per side, day and normalised code: line count and debit/credit sums (NULL as 0)."""
    is_gl = F.col("source_system") == cfg.side_labels[0]
    dr = F.when(is_gl, zero_if_null(F.col("gl_amount_dr"))).otherwise(zero_if_null(F.col("sl_amount_dr")))
    cr = F.when(is_gl, zero_if_null(F.col("gl_amount_cr"))).otherwise(zero_if_null(F.col("sl_amount_cr")))
    return (_grouped_fact(fact, "code")
            .groupBy("source_system", "posting_date", F.col("_code").alias("transaction_code"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum(dr).alias("amount_dr"),
                 F.sum(cr).alias("amount_cr")))


def tolerance_literal(tolerance) -> Column:
    return F.lit(Decimal(str(tolerance)))


def recon_deposits(fact: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG,
                   grain: Literal["code", "base"] = "code") -> DataFrame:
    """One row per (posting_date, code): side counts and totals, variances and a status.

    Status, first that holds: no GL rows -> SL ONLY; no SL rows -> GL ONLY;
    both absolute variances within tolerance -> MATCHED; else VARIANCE.
    Presence comes from row counts because amounts may be NULL.
    ``grain="base"`` drops the reversal digit so normal and reversed
    movements of a code are compared together.
    """
    gl_label, sl_label = cfg.side_labels
    src = F.col("source_system")
    totals = (_grouped_fact(fact, grain)
              .groupBy("posting_date", F.col("_code").alias("transaction_code"))
              .agg(F.count_if(src == gl_label).alias("gl_rows"),
                   F.count_if(src == sl_label).alias("sl_rows"),
                   F.sum(zero_if_null(F.col("gl_amount_dr"))).alias("gl_dr"),
                   F.sum(zero_if_null(F.col("gl_amount_cr"))).alias("gl_cr"),
                   F.sum(zero_if_null(F.col("sl_amount_dr"))).alias("sl_dr"),
                   F.sum(zero_if_null(F.col("sl_amount_cr"))).alias("sl_cr")))
    return with_recon_status(totals, cfg)


def with_recon_status(totals: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    tol = tolerance_literal(cfg.tolerance)
    v_dr = F.col("sl_dr") - F.col("gl_dr")
    v_cr = F.col("sl_cr") - F.col("gl_cr")
    staged = totals.select(*RECON_KEYS, "gl_rows", "sl_rows", "gl_dr", "gl_cr", "sl_dr", "sl_cr",
                           v_dr.alias("variance_dr"), v_cr.alias("variance_cr"))
    status = (F.when(F.col("gl_rows") == 0, F.lit("SL ONLY"))
              .when(F.col("sl_rows") == 0, F.lit("GL ONLY"))
              .when((F.abs(F.col("variance_dr")) <= tol) & (F.abs(F.col("variance_cr")) <= tol), F.lit("MATCHED"))
              .otherwise(F.lit("VARIANCE")))
    return staged.select(*staged.columns[:-2], "variance_dr", "variance_cr",
                         (F.col("variance_dr") - F.col("variance_cr")).alias("variance"),
                         status.alias("status"))


def summary_deposits(recon: DataFrame, period: Literal["day", "month"] = "day") -> DataFrame:
    """Per day or calendar month: SL net, GL net, variance, code counts and a period status.

    A period is MATCHED only if every one of its rows is, so offsetting
    errors on different codes cannot hide.
    """
    if period == "day":
        key = F.col("posting_date").alias("posting_date")
    else:
        key = F.trunc(F.col("posting_date"), "month").alias("month_start")
    not_matched = F.count_if(F.col("status") != "MATCHED")
    agg = (recon.groupBy(key)
           .agg(F.sum(F.col("sl_dr") - F.col("sl_cr")).alias("sl_net"),
                F.sum(F.col("gl_dr") - F.col("gl_cr")).alias("gl_net"),
                F.count(F.lit(1)).alias("codes"),
                F.count_if(F.col("status") == "MATCHED").alias("codes_matched"),
                not_matched.alias("_open")))
    d38 = T.DecimalType(38, 2)
    return agg.select(
        agg.columns[0],
        F.col("sl_net").cast(d38).alias("sl_net"),
        F.col("gl_net").cast(d38).alias("gl_net"),
        (F.col("sl_net") - F.col("gl_net")).cast(d38).alias("variance"),
        "codes", "codes_matched",
        F.when(F.col("_open") == 0, F.lit("MATCHED")).otherwise(F.lit("VARIANCE")).alias("status"))


def recon_drill_down(fact: DataFrame, recon: DataFrame) -> DataFrame:
    """Fact rows behind every non-matched reconciliation row, with that row's status.

    The non-matched keys are an aggregate of the fact itself, so counting them
    up front would compute the reconciliation twice.  The join is left to
    adaptive execution instead: once the key side's shuffle has run, Spark
    broadcasts it if its measured size is under the broadcast threshold, and
    otherwise keeps the sort-merge join and splits a skewed (day, code)
    partition of the fact side.
    """
    keys = (recon.filter(F.col("status") != "MATCHED")
            .select(F.col("posting_date").alias("_d"), F.col("transaction_code").alias("_c"),
                    F.col("status").alias("recon_status")))
    tagged = fact.select("*", side_code().alias("_code"))
    joined = tagged.join(keys, (F.col("posting_date") == F.col("_d")) & (F.col("_code") == F.col("_c")), "inner")
    return joined.select(*fact.columns, "recon_status")


def variance_magnitude() -> Column:
    return F.greatest(F.abs(F.col("variance_dr")), F.abs(F.col("variance_cr")))


def top_variance_codes(recon: DataFrame, k: int = 20) -> DataFrame:
    """The k codes with the largest summed variance magnitude; rank by magnitude, then code."""
    per_code = (recon.groupBy("transaction_code")
                .agg(F.sum(variance_magnitude()).cast(T.DecimalType(38, 2)).alias("magnitude"),
                     F.count_if(F.col("status") != "MATCHED").alias("days_not_matched")))
    order = [F.col("magnitude").desc(), F.col("transaction_code").asc()]
    top = per_code.orderBy(*order).limit(k)  # distributed top-k: TakeOrderedAndProject
    # At most k rows remain, so a global window here is bounded by k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "transaction_code", "magnitude", "days_not_matched")


def recon_deposit_keys(recon: DataFrame) -> DataFrame:
    """Stable integer keys 1..n by posting_date, then code (byte order)."""
    slim = recon.select("posting_date", "transaction_code", "status")
    return dense_row_number(slim, [F.col("posting_date").asc(), F.col("transaction_code").asc()], "recon_key")
