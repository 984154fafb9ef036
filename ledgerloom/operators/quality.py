"""Data-quality checks: rule counts, violation listings and validity flags.

A rule is a named boolean Column that is true for a violating row.  All rules
of a check are evaluated in ONE aggregate over a single scan (``count_if``
per rule), then unpivoted to one row per rule -- instead of one query per
rule over the same table.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.functions import length_breaks, rtrim_length
from ledgerloom.operators.keys import dense_row_number

Rule = tuple[str, Column]

# Length rules shared by the bronze and silver GL checks: (rule, column, length).
GL_LENGTH_RULES = (
    ("account_length", "account", 7),
    ("reference_length", "reference_key_3", 16),
    ("clearing_length", "clearing_document", 10),
    ("profit_center_length", "profit_center", 3),
    ("cost_center_length", "cost_center", 3),
)


def rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(rule_name, violations) for every rule, 0 when none; a NULL test counts as passing."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule_name"), F.col(name).alias("violations"))
                      for name, _ in rules])
    return counts.select(F.inline(pairs))


def other_currency(c: Column, currency: str) -> Column:
    """Present and, ignoring case and trailing spaces, not the expected currency."""
    return c.isNotNull() & (F.upper(F.rtrim(c)) != currency.upper())


def outside_dates(c: Column, floor: _dt.date, ceiling: _dt.date) -> Column:
    return c.isNull() | (c < F.lit(floor)) | (c > F.lit(ceiling))


def bronze_gl_rules(cfg: ReconConfig = DEFAULT_CONFIG) -> list[Rule]:
    nulls = [(f"{c}_null", F.col(c).isNull()) for c in
             ("company_code", "account", "document_number", "document_type", "posting_date")]
    nulls += [("amount_null", F.col("amount_in_local_currency").isNull()),
              ("transaction_code_null", F.col("transaction_code").isNull())]
    lengths = [(name, length_breaks(F.col(c), n)) for name, c, n in GL_LENGTH_RULES]
    return nulls + lengths + [
        ("document_date_range", outside_dates(F.col("document_date"), cfg.gl_bronze_date_floor, cfg.as_of_date)),
        ("amount_quote", F.col("amount_in_local_currency").contains('"')),
        ("currency_other", other_currency(F.col("local_currency"), cfg.currency)),
    ]


def bronze_sl_rules(cfg: ReconConfig = DEFAULT_CONFIG) -> list[Rule]:
    cat, flag, total = (F.col("transaction_category"), F.col("transaction_reversal_flag"),
                        F.col("transaction_total_amount"))
    return [
        ("date_range", outside_dates(F.col("transaction_posting_date"), cfg.sl_date_floor, cfg.as_of_date)),
        ("code_null", F.col("transaction_type_code").isNull()),
        ("category_domain", cat.isNull() | ~cat.isin("0", "1")),
        ("flag_domain", flag.isNull() | ~flag.isin("0", "1")),
        ("total_null", total.isNull()),
        ("total_negative", total < 0),
    ]


def silver_gl_rules(cfg: ReconConfig = DEFAULT_CONFIG) -> list[Rule]:
    lengths = [(name, length_breaks(F.col(c), n)) for name, c, n in GL_LENGTH_RULES]
    status = F.col("cleared_open_items_symbol")
    return lengths + [
        ("document_date_range", outside_dates(F.col("document_date"), cfg.silver_date_floor, cfg.as_of_date)),
        ("currency_other", other_currency(F.col("local_currency"), cfg.currency)),
        ("type_unlabelled", F.col("document_type_description") == "N/A"),
        ("status_other", status.isNull() | ~status.isin("Open", "Cleared", "Posted")),
        ("amount_missing", F.col("amount_dr").isNull() & F.col("amount_cr").isNull()),
    ]


def check_bronze_gl(raw_gl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    return rule_violations(raw_gl, bronze_gl_rules(cfg))


def check_bronze_sl(raw_sl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    return rule_violations(raw_sl, bronze_sl_rules(cfg))


def check_silver_gl(silver: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    return rule_violations(silver, silver_gl_rules(cfg))


# -- listings -------------------------------------------------------------------

def dq_distinct_values(df: DataFrame, cols: Sequence[str], count_name: str = "lines") -> DataFrame:
    """Distinct value combinations of ``cols`` with their row counts."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def dq_repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` seen on more than one row (NULL is a group), with counts."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def dq_ranked_repeats(df: DataFrame, col: str) -> DataFrame:
    """Repeated values ranked by count descending, then value ascending with NULL last."""
    repeats = dq_repeated_values(df, col)
    ranked = dense_row_number(repeats, [F.col("occurrences").desc(), F.col(col).asc_nulls_last()], "rank")
    return ranked.select("rank", col, "occurrences")


def dq_null_rows(df: DataFrame, col: str, negate: bool = False) -> DataFrame:
    c = F.col(col)
    return df.filter(c.isNotNull() if negate else c.isNull())


def dq_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose ``col`` is NULL or not ``n`` characters once trailing spaces go."""
    return df.filter(length_breaks(F.col(col), n))


def dq_date_range(df: DataFrame, col: str, floor: _dt.date, as_of: _dt.date) -> DataFrame:
    """Rows dated NULL, before the floor or after ``as_of``; the floor day passes."""
    return df.filter(outside_dates(F.col(col), floor, as_of))


def dq_expected_value(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` is present and not ``value`` (ignoring case and trailing spaces)."""
    return df.filter(other_currency(F.col(col), value))


def dq_value_lookup(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.filter(F.col(col) == F.lit(value))


def dq_pattern(df: DataFrame, col: str, text: str, n: int, show: Sequence[str]) -> DataFrame:
    """Up to ``n`` rows whose ``col`` contains ``text``; which ones is open."""
    return df.filter(F.col(col).contains(text)).select(*show).limit(n)


def dq_sample_violations(df: DataFrame, violation: Column, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` violating rows in a fixed order (ascending, NULLs first), numbered 1..n."""
    sort = [F.col(c).asc_nulls_first() for c in order]
    first = df.filter(F.coalesce(violation, F.lit(False))).select(*order).orderBy(*sort).limit(n)
    # At most n rows remain, so this global window is bounded by n.
    return first.select(F.row_number().over(Window.orderBy(*sort)).cast("int").alias("row_number"), *order)


def dq_non_negative(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL or negative."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() | (F.col(c) < 0) for c in cols])
    return df.filter(cond)


def dq_flag_domain(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is NULL or outside ``allowed`` (compared exactly)."""
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(list(allowed)))


def validity_rules(cfg: ReconConfig = DEFAULT_CONFIG) -> list[Column]:
    """Conditions a silver GL line must all meet to be valid; NULL fails."""
    return [
        rtrim_length(F.col("account")) == 7,
        rtrim_length(F.col("reference_key_3")) == 16,
        rtrim_length(F.col("profit_center")) == 3,
        F.upper(F.rtrim(F.col("local_currency"))) == cfg.currency.upper(),
        F.col("amount_dr").isNotNull() | F.col("amount_cr").isNotNull(),
    ]


def dq_validity_flag(silver: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG,
                     keep: Sequence[str] = ("company_code", "document_number", "account", "posting_date",
                                            "transaction_code")) -> DataFrame:
    """Every line with ``dwh_is_valid`` 1 or 0 instead of being dropped."""
    valid = reduce(lambda a, b: a & b, [F.coalesce(r, F.lit(False)) for r in validity_rules(cfg)])
    return silver.select(*keep, F.when(valid, 1).otherwise(0).cast(T.ByteType()).alias("dwh_is_valid"))


def width_check(df: DataFrame, widths: Sequence[tuple[str, int]]) -> DataFrame:
    """Per text column: declared width, longest value (characters) and over-wide rows."""
    aggs = []
    for i, (c, _) in enumerate(widths):
        aggs += [F.max(F.length(F.col(c))).alias(f"m{i}"),
                 F.count_if(F.length(F.col(c)) > widths[i][1]).alias(f"v{i}")]
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(w).cast("int").alias("declared_width"),
                              F.col(f"m{i}").cast("int").alias("max_length"), F.col(f"v{i}").alias("violations"))
                     for i, (c, w) in enumerate(widths)])
    return stats.select(F.inline(rows))
