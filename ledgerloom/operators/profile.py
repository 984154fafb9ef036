"""Profiles for planning at scale: column statistics, hot keys, amount quantiles.

All three are single aggregations with map-side partial state (HyperLogLog
sketches, quantile summaries, partial counts), so a hot key never lands on
one task and nothing is collected to the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.functions import normalize_code
from ledgerloom.operators.model import scope_by_prefix


def column_profile(df: DataFrame, columns: Sequence[str] = (), rsd: float = 0.015) -> DataFrame:
    """Per column: exact non-NULL and NULL counts and an approximate distinct count.

    Rows are unpivoted to (column_name, value) and grouped by column, so each
    task keeps one small HyperLogLog++ sketch per column instead of one very
    wide aggregation buffer.  ``rsd`` 0.015 keeps the error well inside 5%.
    Values are compared as their text form, which is exact for every type
    the exports use.
    """
    cols = list(columns) or df.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return (df.select(F.inline(pairs))
            .groupBy("column_name")
            .agg(F.count("value").alias("non_null"),
                 F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.approx_count_distinct("value", rsd).alias("approx_distinct")))


def hot_keys(df: DataFrame, col: str, k: int = 10, count_name: str = "approx_lines") -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` with their line counts.

    Counting is exact: a grouped count with partial aggregation is as cheap as
    a sketch here and its top-k comes from a distributed TakeOrderedAndProject.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(k)


def amount_quantiles(silver_gl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG,
                     accuracy: int = 10_000) -> DataFrame:
    """Per in-scope deposit code: line count and approximate p50, p90, p99 of line amounts.

    ``accuracy`` bounds the rank error at 1/accuracy of the group size.
    """
    amount = F.coalesce(F.col("amount_dr"), F.col("amount_cr"))
    lines = (scope_by_prefix(silver_gl, cfg)
             .select(normalize_code(F.col("transaction_code")).alias("transaction_code"), amount.alias("amount"))
             .filter(F.col("transaction_code").isNotNull() & F.col("amount").isNotNull()))
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9, 0.99], accuracy)
    d = T.DecimalType(18, 2)
    return (lines.groupBy("transaction_code")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("transaction_code", "lines",
                    F.col("q")[0].cast(d).alias("p50"), F.col("q")[1].cast(d).alias("p90"),
                    F.col("q")[2].cast(d).alias("p99")))
