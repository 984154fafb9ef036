"""Ledger reports and documented cleansing options over silver GL lines."""

from __future__ import annotations

from typing import Literal, Sequence

from pyspark.sql import DataFrame, functions as F

from ledgerloom.functions import normalize_code, zero_if_null
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.keys import DEFAULT_HOT_ROWS
from ledgerloom.schemas import AMOUNT, GL_RAW_COLUMNS


LABELLED_LINE_COLUMNS = ["company_code", "document_number", "account", "posting_date", "amount_dr", "amount_cr",
                         "profit_center", "transaction_code"]


def with_branch(lines: DataFrame, profit_centres: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Lines with the branch and region of their profit centre (left join on a unique key)."""
    pc = profit_centres.select(F.col("profit_center").alias("_pc"), "branch_name", "region")
    joined = lookup_join(lines, pc, F.col("profit_center") == F.col("_pc"), "left", max_broadcast_rows)
    return joined.drop("_pc")


def gl_lines_labelled(silver: DataFrame, gl_accounts: DataFrame, profit_centres: DataFrame,
                      max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Silver lines with account name/group and profit-centre branch/region (left joins).

    Lookup keys are unique, so the line count never changes; the lookups are
    broadcast only when their measured size allows.
    """
    acct = gl_accounts.select(F.col("account").alias("_acct"), "account_name", "account_group")
    lines = silver.select(*LABELLED_LINE_COLUMNS)
    with_acct = lookup_join(lines, acct, F.rtrim(F.col("account")) == F.col("_acct"), "left", max_broadcast_rows)
    return with_branch(with_acct, profit_centres, max_broadcast_rows).select(
        *LABELLED_LINE_COLUMNS, "account_name", "account_group", "branch_name", "region")


def gl_totals_by_branch(labelled: DataFrame) -> DataFrame:
    """Lines and debit/credit sums per posting month, region and branch (NULLs group together)."""
    return (labelled.groupBy(F.trunc(F.col("posting_date"), "month").alias("month_start"), "region", "branch_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(zero_if_null(F.col("amount_dr"))).alias("amount_dr"),
                 F.sum(zero_if_null(F.col("amount_cr"))).alias("amount_cr")))


def open_items_by_account(silver: DataFrame, gl_accounts: DataFrame,
                          max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Uncleared lines per account: count, debit/credit sums, oldest posting date, account name.

    Aggregates first, then labels the (few) account rows.
    """
    per_account = (silver.filter(F.col("cleared_open_items_symbol") == "Open")
                   .groupBy(F.rtrim(F.col("account")).alias("account"))
                   .agg(F.count(F.lit(1)).alias("open_lines"),
                        F.sum(zero_if_null(F.col("amount_dr"))).alias("amount_dr"),
                        F.sum(zero_if_null(F.col("amount_cr"))).alias("amount_cr"),
                        F.min("posting_date").alias("oldest_posting_date")))
    names = gl_accounts.select(F.col("account").alias("_acct"), "account_name")
    joined = lookup_join(per_account, names, F.col("account") == F.col("_acct"), "left", max_broadcast_rows)
    return joined.select("account", "account_name", "open_lines", "amount_dr", "amount_cr", "oldest_posting_date")


def prior_period_adjustments(silver: DataFrame) -> DataFrame:
    """Prior-period lines per posting month and document type, with counts and sums."""
    return (silver.filter(F.col("is_prior_period_adjustment") == "Yes")
            .groupBy(F.trunc(F.col("posting_date"), "month").alias("month_start"),
                     F.upper(F.col("document_type")).alias("document_type"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(zero_if_null(F.col("amount_dr"))).alias("amount_dr"),
                 F.sum(zero_if_null(F.col("amount_cr"))).alias("amount_cr")))


def enforce_currency(silver: DataFrame, currency: str = "USD") -> DataFrame:
    """Every line with currency_status KEPT (trimmed, upper-cased currency matches) or REJECTED.

    Amounts are never converted.  Split with ``currency_status`` to get the
    admitted lines and the quarantine.
    """
    kept = F.coalesce(F.upper(F.trim(F.col("local_currency"))) == currency.upper(), F.lit(False))
    return silver.select("company_code", "document_number", "account", "posting_date", "local_currency",
                         "amount_dr", "amount_cr", "transaction_code",
                         F.when(kept, F.lit("KEPT")).otherwise(F.lit("REJECTED")).alias("currency_status"))


def resolve_null_amounts(silver: DataFrame, policy: Literal["drop", "zero"] = "drop",
                         keep: Sequence[str] = ("company_code", "document_number", "account", "posting_date",
                                                "amount_dr", "amount_cr", "transaction_code")) -> DataFrame:
    """Lines with neither a debit nor a credit: removed (``drop``) or set to 0.00 (``zero``)."""
    none = F.col("amount_dr").isNull() & F.col("amount_cr").isNull()
    if policy == "drop":
        return silver.filter(~none).select(*keep)
    if policy == "zero":
        zero = F.lit(0).cast(AMOUNT)
        cols = [F.when(none, zero).otherwise(F.col(c)).alias(c) if c in ("amount_dr", "amount_cr") else F.col(c)
                for c in keep]
        return silver.select(*cols)
    raise ValueError(f"unknown policy {policy!r}")


def normalize_codes(raw_gl: DataFrame, raw_sl: DataFrame) -> DataFrame:
    """Each distinct raw code text of both sides, its normalised form and line counts per side."""
    gl = raw_gl.select(F.col("transaction_code").alias("raw_code"), F.lit(1).alias("g"), F.lit(0).alias("s"))
    sl = raw_sl.select(F.col("transaction_type_code").alias("raw_code"), F.lit(0).alias("g"), F.lit(1).alias("s"))
    return (gl.unionByName(sl).filter(F.col("raw_code").isNotNull())
            .groupBy("raw_code")
            .agg(F.sum("g").cast("bigint").alias("gl_lines"), F.sum("s").cast("bigint").alias("sl_rows"))
            .select("raw_code", normalize_code(F.col("raw_code")).alias("normalised_code"), "gl_lines", "sl_rows"))


def dedupe_gl_lines(raw_gl: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per distinct raw line (all 16 values, NULL equal to NULL) with its copy count.

    Most lines are single, so counting them where they are read would only fill
    memory with all that a task reads.  They are dealt out by their values first and
    counted there.  Only lines with more than ``hot_rows`` copies, found by their
    hashes, are counted where they are read, so that no task gets all copies of one.
    """
    lines = raw_gl.select(*GL_RAW_COLUMNS, F.xxhash64(*GL_RAW_COLUMNS).alias("_hash"))
    hot = F.broadcast(lines.groupBy("_hash").count().where(F.col("count") > hot_rows).select("_hash"))

    def counted(df: DataFrame) -> DataFrame:
        return df.groupBy(*GL_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    others = lines.join(hot, "_hash", "left_anti").select(*GL_RAW_COLUMNS).repartition(*GL_RAW_COLUMNS)
    return counted(others).unionByName(counted(lines.join(hot, "_hash", "left_semi")))


def dedupe_rows(df: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """Opt-in de-duplication over the business columns (all columns by default)."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


# Age buckets of open items, in days since posting: (label, first day, last day or None).
AGE_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("over 90", 91, None))


def open_items_ageing(silver: DataFrame, gl_accounts: DataFrame, as_of, buckets=AGE_BUCKETS,
                      max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Open lines per account and age bucket (days from posting date to ``as_of``).

    Lines posted after ``as_of`` fall in 'future'.  Aggregates first, then
    labels the account rows.
    """
    age = F.datediff(F.lit(as_of), F.col("posting_date"))
    bucket = F.when(age < 0, F.lit("future"))
    for label, low, high in buckets:
        cond = age >= low if high is None else age.between(low, high)
        bucket = bucket.when(cond, F.lit(label))
    per_bucket = (silver.filter(F.col("cleared_open_items_symbol") == "Open")
                  .groupBy(F.rtrim(F.col("account")).alias("account"), bucket.alias("age_bucket"))
                  .agg(F.count(F.lit(1)).alias("open_lines"),
                       F.sum(zero_if_null(F.col("amount_dr"))).alias("amount_dr"),
                       F.sum(zero_if_null(F.col("amount_cr"))).alias("amount_cr"),
                       F.min("posting_date").alias("oldest_posting_date")))
    names = gl_accounts.select(F.col("account").alias("_acct"), "account_name")
    joined = lookup_join(per_bucket, names, F.col("account") == F.col("_acct"), "left", max_broadcast_rows)
    return joined.select("account", "account_name", "age_bucket", "open_lines", "amount_dr", "amount_cr",
                         "oldest_posting_date")
