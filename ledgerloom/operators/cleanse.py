"""Raw (bronze) to cleansed (silver) rules for the GL journal and SL totals.

Both silver builds are one Filter and one Project over the raw scan: no
shuffle, so they scale linearly with the input and the NULL tests on required
fields reach the Parquet reader as pushed filters.  Every raw row ends in
exactly one of silver or rejects, which ``*_rejects`` list with a reason.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Optional

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.functions import (
    clearing_status, credit_part, debit_part, decode_category, decode_reversal_flag,
    document_type_label, parse_amount, prior_period_flag, reversal_from_suffix, sl_join_code,
)
from ledgerloom.schemas import GL_RAW_COLUMNS, SILVER_GL, SILVER_SL, SL_RAW_COLUMNS

GL_REQUIRED = ("company_code", "document_number", "document_type", "posting_date", "account")


def _load_stamp(load_time: Optional[_dt.datetime], cfg: ReconConfig) -> Column:
    return F.lit(load_time or cfg.as_of).cast("timestamp")


# -- GL ---------------------------------------------------------------------------

def require_fields(df: DataFrame, cols=GL_REQUIRED) -> DataFrame:
    """Rows with every listed field present (the NOT NULL tests reach the Parquet scan)."""
    return df.dropna(subset=list(cols))


def gl_reject_reason(amount_value: Column) -> Column:
    """'missing_required' when a required field is NULL (checked first), else
    'bad_amount' when the amount text is present but unreadable, else NULL."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in GL_REQUIRED])
    bad = F.col("amount_in_local_currency").isNotNull() & amount_value.isNull()
    return F.when(missing, F.lit("missing_required")).when(bad, F.lit("bad_amount"))


def _with_amount(raw: DataFrame) -> DataFrame:
    return raw.select(*GL_RAW_COLUMNS, parse_amount(F.col("amount_in_local_currency")).alias("_amount"))


def silver_gl(raw: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG,
              load_time: Optional[_dt.datetime] = None, source_name: Optional[str] = None) -> DataFrame:
    """Cleanse raw GL lines into the 22-column silver journal.

    Keeps lines with all required fields and a readable (or absent) amount;
    labels status, document type, prior-period postings and deposit reversals;
    splits the signed amount into debit and credit.  Repeated lines stay.
    """
    staged = _with_amount(raw)
    # The same test as "no reject reason", written as a conjunction so the
    # NOT NULL parts reach the Parquet scan as pushed filters.
    required = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in GL_REQUIRED])
    readable = F.col("amount_in_local_currency").isNull() | F.col("_amount").isNotNull()
    kept = staged.filter(required & readable)
    return kept.select(*[c.alias(name) for name, c in _silver(SILVER_GL, _gl_columns(cfg, load_time, source_name)).items()])


def _gl_columns(cfg: ReconConfig, load_time: Optional[_dt.datetime], source_name: Optional[str]) -> dict[str, Column]:
    """The silver columns that differ from the raw ones, of a line whose amount is in ``_amount``."""
    doc_type = F.upper(F.col("document_type"))
    return {
        "cleared_open_items_symbol": clearing_status(F.col("cleared_open_items_symbol")),
        "document_type": doc_type,
        "document_type_description": document_type_label(doc_type, cfg.document_type_labels),
        "is_prior_period_adjustment": prior_period_flag(F.col("posting_date"), F.col("document_date")),
        "amount_dr": debit_part(F.col("_amount")),
        "amount_cr": credit_part(F.col("_amount")),
        "is_deposit_reversal": reversal_from_suffix(F.col("transaction_code"), cfg.deposit_prefixes),
        "dwh_create_date": _load_stamp(load_time, cfg),
        "dwh_source_file": F.lit(source_name or cfg.gl_source_name),
    }


def _silver(schema: T.StructType, made: dict[str, Column]) -> dict[str, Column]:
    """All silver columns: those made, and the others as they are in the raw table."""
    return {name: made.get(name, F.col(name)) for name in schema.fieldNames()}


def _split(staged: DataFrame, schema: T.StructType, made: dict[str, Column], raw_columns: list[str]) -> DataFrame:
    """Kept rows in their silver columns and rejected ones in their raw columns, side by side in one frame.

    ``reason`` is NULL for kept rows.  A column that both forms have but silver changes
    holds the one that counts; other silver columns mean nothing in rejected rows.
    """
    kept = F.col("reason").isNull()
    columns = [(F.when(kept, c).otherwise(F.col(name)) if name in made and name in raw_columns else c).alias(name)
               for name, c in _silver(schema, made).items()]
    return staged.select(*columns, *[F.when(~kept, F.col(c)).alias(c) for c in raw_columns if c not in schema.fieldNames()], "reason")


def split_gl(raw: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG, load_time: Optional[_dt.datetime] = None,
             source_name: Optional[str] = None) -> DataFrame:
    """``silver_gl`` and ``silver_gl_rejects`` from one reading of the raw lines, told apart by ``reason``."""
    staged = _with_amount(raw).withColumn("reason", gl_reject_reason(F.col("_amount")))
    return _split(staged, SILVER_GL, _gl_columns(cfg, load_time, source_name), GL_RAW_COLUMNS)


def silver_gl_rejects(raw: DataFrame) -> DataFrame:
    """Raw GL lines that silver leaves out, all 16 values unchanged, with the reason."""
    staged = _with_amount(raw).withColumn("reason", gl_reject_reason(F.col("_amount")))
    return staged.filter(F.col("reason").isNotNull()).select(*GL_RAW_COLUMNS, "reason")


# -- SL ---------------------------------------------------------------------------

def sl_date_window(cfg: ReconConfig) -> tuple[_dt.date, _dt.date]:
    """(exclusive floor, exclusive upper date) of silver SL.

    A date passes when it is after the floor and before ``as_of``; with a
    time of day on ``as_of`` the as_of day itself is still before it.
    """
    upper = cfg.as_of.date()
    if cfg.as_of.time() != _dt.time(0, 0):
        upper = upper + _dt.timedelta(days=1)
    return cfg.sl_date_floor, upper


def sl_reject_reason(cfg: ReconConfig) -> Column:
    floor, upper = sl_date_window(cfg)
    d = F.col("transaction_posting_date")
    bad_date = d.isNull() | (d <= F.lit(floor)) | (d >= F.lit(upper))
    return (F.when(bad_date, F.lit("bad_date"))
            .when(F.col("transaction_type_code").isNull(), F.lit("missing_code")))


def silver_sl(raw: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG,
              load_time: Optional[_dt.datetime] = None, source_name: Optional[str] = None) -> DataFrame:
    """Cleanse raw SL totals into the 8-column silver table.

    Every derived column reads the raw category and flag (one projection, so
    decoded labels never feed each other).  The total moves to debit or
    credit by the raw category; sign and zero are kept.
    """
    floor, upper = sl_date_window(cfg)
    d = F.col("transaction_posting_date")
    kept = raw.filter((d > F.lit(floor)) & (d < F.lit(upper)) & F.col("transaction_type_code").isNotNull())
    return kept.select(*[c.alias(name) for name, c in _silver(SILVER_SL, _sl_columns(cfg, load_time, source_name)).items()])


def _sl_columns(cfg: ReconConfig, load_time: Optional[_dt.datetime], source_name: Optional[str]) -> dict[str, Column]:
    category = F.col("transaction_category")
    flag = F.col("transaction_reversal_flag")
    total = F.col("transaction_total_amount")
    return {
        "transaction_type_code": sl_join_code(F.col("transaction_type_code"), flag),
        "transaction_category": decode_category(category),
        "transaction_reversal_flag": decode_reversal_flag(flag),
        "sl_amount_dr": F.when(category == "0", total),
        "sl_amount_cr": F.when(category == "1", total),
        "dwh_create_date": _load_stamp(load_time, cfg),
        "dwh_source_file": F.lit(source_name or cfg.sl_source_name),
    }


def split_sl(raw: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG, load_time: Optional[_dt.datetime] = None,
             source_name: Optional[str] = None) -> DataFrame:
    """``silver_sl`` and ``silver_sl_rejects`` from one reading of the raw rows, told apart by ``reason``."""
    staged = raw.select(*SL_RAW_COLUMNS, sl_reject_reason(cfg).alias("reason"))
    return _split(staged, SILVER_SL, _sl_columns(cfg, load_time, source_name), SL_RAW_COLUMNS)


def silver_sl_rejects(raw: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw SL rows that silver leaves out, the 5 values unchanged, with the reason."""
    return (raw.select(*SL_RAW_COLUMNS, sl_reject_reason(cfg).alias("reason"))
            .filter(F.col("reason").isNotNull()))
