"""Gold model: the deposits fact, the transaction-code dimension and their variants.

The fact is a union of two projections (no shuffle).  The dimension
aggregates each side to distinct (code, label) pairs before joining, so the
join sees one row per code and label instead of every journal line.
"""

from __future__ import annotations

import datetime as _dt
from typing import Optional, Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.functions import base_code, has_prefix, normalize_code, signed_net, zero_if_null
from ledgerloom.schemas import AMOUNT, FACT_COLUMNS

S = T.StringType()


def _typed_null(dtype: T.DataType):
    return F.lit(None).cast(dtype)


def scope_by_prefix(silver_gl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """GL lines whose code starts with a deposit prefix (any case); NULL codes drop out."""
    return silver_gl.filter(has_prefix(F.col("transaction_code"), cfg.deposit_prefixes))


def fact_deposits_movement(silver_gl: DataFrame, silver_sl: DataFrame,
                           cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stack in-scope GL lines and every SL row; each side pads the other's columns with NULL."""
    gl_label, sl_label = cfg.side_labels
    gl = scope_by_prefix(silver_gl, cfg).select(
        "posting_date",
        F.col("transaction_code").alias("gl_transaction_code"),
        F.col("account").alias("gl_account_num"),
        F.col("amount_dr").alias("gl_amount_dr"),
        F.col("amount_cr").alias("gl_amount_cr"),
        F.col("is_deposit_reversal").alias("gl_deposit_reversal"),
        _typed_null(S).alias("sl_transaction_code"),
        _typed_null(AMOUNT).alias("sl_amount_dr"),
        _typed_null(AMOUNT).alias("sl_amount_cr"),
        _typed_null(S).alias("sl_deposit_reversal"),
        F.lit(gl_label).alias("source_system"),
    )
    sl = silver_sl.select(
        F.col("transaction_posting_date").alias("posting_date"),
        _typed_null(S).alias("gl_transaction_code"),
        _typed_null(S).alias("gl_account_num"),
        _typed_null(AMOUNT).alias("gl_amount_dr"),
        _typed_null(AMOUNT).alias("gl_amount_cr"),
        _typed_null(S).alias("gl_deposit_reversal"),
        F.col("transaction_type_code").alias("sl_transaction_code"),
        "sl_amount_dr",
        "sl_amount_cr",
        F.col("transaction_reversal_flag").alias("sl_deposit_reversal"),
        F.lit(sl_label).alias("source_system"),
    )
    return gl.unionByName(sl).select(*FACT_COLUMNS)


def side_code():
    """The row's own code (GL or SL column), trimmed and upper-cased."""
    return normalize_code(F.coalesce(F.col("gl_transaction_code"), F.col("sl_transaction_code")))


def distinct_codes(df: DataFrame, code_col: str, label_col: str) -> DataFrame:
    """Distinct (normalised code, label) pairs of one side, without NULL codes."""
    code = normalize_code(F.col(code_col))
    return (df.select(code.alias("transaction_code"), F.col(label_col).alias("label"))
            .filter(F.col("transaction_code").isNotNull())
            .distinct())


def dim_transaction_codes(silver_gl: DataFrame, silver_sl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG,
                          load_time: Optional[_dt.datetime] = None) -> DataFrame:
    """One row per matching GL pair x SL pair, or per unmatched pair, keyed by normalised code.

    A code carrying two labels on one side yields several rows, so the code is
    not unique here; amounts are never joined through this table.
    """
    gl_label, sl_label = cfg.side_labels
    g = distinct_codes(scope_by_prefix(silver_gl, cfg), "transaction_code", "is_deposit_reversal") \
        .select(F.col("transaction_code").alias("g_code"), F.col("label").alias("g_label"))
    s = distinct_codes(silver_sl, "transaction_type_code", "transaction_reversal_flag") \
        .select(F.col("transaction_code").alias("s_code"), F.col("label").alias("s_label"))
    joined = g.join(s, F.col("g_code") == F.col("s_code"), "full_outer")
    code = F.coalesce(F.col("g_code"), F.col("s_code"))
    return joined.select(
        code.alias("transaction_code"),
        base_code(code).alias("transaction_base_code"),
        F.when(F.col("g_code").isNotNull(), F.col("g_label")).otherwise(F.col("s_label"))
        .alias("normal_or_reversal"),
        F.when(F.col("g_code").isNotNull() & F.col("s_code").isNotNull(), F.lit("Both"))
        .when(F.col("g_code").isNotNull(), F.lit(gl_label)).otherwise(F.lit(sl_label))
        .alias("source_system"),
        F.lit(True).alias("is_active"),
        F.lit(load_time or cfg.as_of).cast("timestamp").alias("date_created"),
    )


def dim_code_conflicts(dim: DataFrame) -> DataFrame:
    """Codes occupying two or more dimension rows, with their labels and sources sorted."""
    return (dim.groupBy("transaction_code")
            .agg(F.count(F.lit(1)).alias("dim_rows"),
                 F.array_sort(F.collect_set("normal_or_reversal")).alias("labels"),
                 F.array_sort(F.collect_set("source_system")).alias("sources"))
            .filter(F.col("dim_rows") >= 2))


def sl_daily_wide(silver_sl: DataFrame) -> DataFrame:
    """Per day and base code: debit, credit, normal and reversed SL totals (0.00 when empty)."""
    flag = F.col("transaction_reversal_flag")
    code = normalize_code(F.col("transaction_type_code"))
    suffixed = flag.isin("Normal", "Reversal")
    both = zero_if_null(F.col("sl_amount_dr")) + zero_if_null(F.col("sl_amount_cr"))
    zero19 = F.lit(0).cast(T.DecimalType(19, 2))
    return (silver_sl
            .select(F.col("transaction_posting_date"),
                    F.when(suffixed, base_code(code)).otherwise(code).alias("transaction_code"),
                    zero_if_null(F.col("sl_amount_dr")).alias("dr"),
                    zero_if_null(F.col("sl_amount_cr")).alias("cr"),
                    F.when(flag == "Normal", both).otherwise(zero19).alias("normal"),
                    F.when(flag == "Reversal", both).otherwise(zero19).alias("reversed"))
            .groupBy("transaction_posting_date", "transaction_code")
            .agg(F.sum("dr").alias("total_amount_dr"),
                 F.sum("cr").alias("total_amount_cr"),
                 F.sum("normal").alias("reversal_flag_0"),
                 F.sum("reversed").alias("reversal_flag_1")))


def sl_balance_flag(wide: DataFrame) -> DataFrame:
    """Drop wide rows with a NULL or negative debit/credit total; flag debit == credit."""
    dr, cr = F.col("total_amount_dr"), F.col("total_amount_cr")
    return (wide.filter(dr.isNotNull() & cr.isNotNull() & (dr >= 0) & (cr >= 0))
            .select("transaction_posting_date", "transaction_code", "total_amount_dr", "total_amount_cr",
                    F.when(dr == cr, F.lit("Yes")).otherwise(F.lit("No")).alias("is_balanced")))


def fact_unified(silver_gl: DataFrame, silver_sl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The catalog's fact: one shared base-code column, GL lines beside wide SL totals."""
    gl_label, sl_label = cfg.side_labels
    d28, d29 = T.DecimalType(28, 2), T.DecimalType(29, 2)
    gl = scope_by_prefix(silver_gl, cfg).select(
        "posting_date",
        base_code(normalize_code(F.col("transaction_code"))).alias("transaction_code"),
        F.col("account").alias("gl_account_num"),
        F.col("amount_dr").alias("gl_amount_dr"),
        F.col("amount_cr").alias("gl_amount_cr"),
        _typed_null(d28).alias("sl_amount_dr"),
        _typed_null(d28).alias("sl_amount_cr"),
        _typed_null(d29).alias("sl_normal_amount"),
        _typed_null(d29).alias("sl_reversal_amount"),
        F.lit(gl_label).alias("source_system"),
    )
    sl = sl_daily_wide(silver_sl).select(
        F.col("transaction_posting_date").alias("posting_date"),
        "transaction_code",
        _typed_null(S).alias("gl_account_num"),
        _typed_null(AMOUNT).alias("gl_amount_dr"),
        _typed_null(AMOUNT).alias("gl_amount_cr"),
        F.col("total_amount_dr").alias("sl_amount_dr"),
        F.col("total_amount_cr").alias("sl_amount_cr"),
        F.col("reversal_flag_0").alias("sl_normal_amount"),
        F.col("reversal_flag_1").alias("sl_reversal_amount"),
        F.lit(sl_label).alias("source_system"),
    )
    return gl.unionByName(sl)


def separate_reversals(fact: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each fact row on one sign convention (debit minus credit), tagged Normal/Reversal/NULL."""
    is_gl = F.col("source_system") == F.lit(cfg.side_labels[0])
    return fact.select(
        "posting_date",
        "source_system",
        side_code().alias("transaction_code"),
        F.when(is_gl, F.col("gl_deposit_reversal")).otherwise(F.col("sl_deposit_reversal")).alias("reversal_group"),
        F.when(is_gl, signed_net(F.col("gl_amount_dr"), F.col("gl_amount_cr")))
        .otherwise(signed_net(F.col("sl_amount_dr"), F.col("sl_amount_cr"))).alias("signed_amount"),
    )


def fact_slice(fact: DataFrame, accounts: Sequence[str], reversal: Optional[str],
               start: Optional[_dt.date], end: Optional[_dt.date], cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact rows by account (GL rows only), reversal status and inclusive date range; NULLs fail."""
    gl_label, _ = cfg.side_labels
    is_gl = F.col("source_system") == gl_label
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("posting_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("posting_date") <= F.lit(end))
    reversal_col = F.when(is_gl, F.col("gl_deposit_reversal")).otherwise(F.col("sl_deposit_reversal"))
    if reversal is not None:
        cond = cond & (reversal_col == reversal)
    if accounts:
        cond = cond & (~is_gl | F.rtrim(F.col("gl_account_num")).isin(list(accounts)))
    return fact.filter(F.coalesce(cond, F.lit(False)))


def reversal_by_doc_type(silver_gl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Document-type reversal flag beside the code-based deposit reversal label."""
    is_rev = F.upper(F.col("document_type")).isin(list(cfg.reversal_document_types))
    return silver_gl.select(
        "company_code", "document_number", "document_type", "posting_date", "transaction_code",
        "is_deposit_reversal",
        F.when(is_rev, F.lit("Yes")).otherwise(F.lit("No")).alias("is_reversal"),
    )


def fact_gl_accounts(fact: DataFrame, account_prefixes: Sequence[str], cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The fact with GL rows limited to accounts starting with a listed prefix; SL rows unchanged.

    Both legs of a deposit document can carry the transaction code (the
    customer-deposit line and, sometimes, the bank line), so reconciling on
    every in-scope line can count a movement twice with opposite signs.
    """
    gl_label, _ = cfg.side_labels
    acct = F.rtrim(F.col("gl_account_num"))
    listed = None
    for p in account_prefixes:
        listed = acct.startswith(p) if listed is None else listed | acct.startswith(p)
    return fact.filter((F.col("source_system") != gl_label) | F.coalesce(listed, F.lit(False)))
