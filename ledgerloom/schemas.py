"""Explicit schemas of every layer table.

Sources are always read against these: nothing is inferred, columns bind by
name (Parquet) or by position (CSV), and a conform step fixes order and type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
AMOUNT = T.DecimalType(18, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


GL_RAW = _struct(
    ("cleared_open_items_symbol", S),
    ("company_code", S),
    ("account", S),
    ("document_number", S),
    ("document_type", S),
    ("document_date", D),
    ("posting_date", D),
    ("reference_key_3", S),
    ("amount_in_local_currency", S),
    ("local_currency", S),
    ("tax_code", S),
    ("clearing_document", S),
    ("je_text", S),
    ("profit_center", S),
    ("cost_center", S),
    ("transaction_code", S),
)
GL_RAW_COLUMNS = [f.name for f in GL_RAW.fields]

GL_DELTA = T.StructType(
    GL_RAW.fields
    + [T.StructField("extracted_at", T.TimestampNTZType(), True),
       T.StructField("batch_no", T.IntegerType(), True)]
)

SL_RAW = _struct(
    ("transaction_posting_date", D),
    ("transaction_type_code", S),
    ("transaction_category", S),
    ("transaction_reversal_flag", S),
    ("transaction_total_amount", AMOUNT),
)
SL_RAW_COLUMNS = [f.name for f in SL_RAW.fields]

SILVER_GL = _struct(
    ("cleared_open_items_symbol", S),
    ("company_code", S),
    ("account", S),
    ("document_number", S),
    ("document_type", S),
    ("document_type_description", S),
    ("document_date", D),
    ("posting_date", D),
    ("is_prior_period_adjustment", S),
    ("reference_key_3", S),
    ("amount_dr", AMOUNT),
    ("amount_cr", AMOUNT),
    ("local_currency", S),
    ("tax_code", S),
    ("clearing_document", S),
    ("je_text", S),
    ("profit_center", S),
    ("cost_center", S),
    ("transaction_code", S),
    ("is_deposit_reversal", S),
    ("dwh_create_date", TS),
    ("dwh_source_file", S),
)

SILVER_SL = _struct(
    ("transaction_posting_date", D),
    ("transaction_type_code", S),
    ("transaction_category", S),
    ("transaction_reversal_flag", S),
    ("sl_amount_dr", AMOUNT),
    ("sl_amount_cr", AMOUNT),
    ("dwh_create_date", TS),
    ("dwh_source_file", S),
)

FACT = _struct(
    ("posting_date", D),
    ("gl_transaction_code", S),
    ("gl_account_num", S),
    ("gl_amount_dr", AMOUNT),
    ("gl_amount_cr", AMOUNT),
    ("gl_deposit_reversal", S),
    ("sl_transaction_code", S),
    ("sl_amount_dr", AMOUNT),
    ("sl_amount_cr", AMOUNT),
    ("sl_deposit_reversal", S),
    ("source_system", S),
)
FACT_COLUMNS = [f.name for f in FACT.fields]

DIM_CODES = _struct(
    ("transaction_code", S),
    ("transaction_base_code", S),
    ("normal_or_reversal", S),
    ("source_system", S),
    ("is_active", T.BooleanType()),
    ("date_created", TS),
)

SL_TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType(), True),
    T.StructField("txn_ts", T.TimestampNTZType(), True),
    T.StructField("business_date", D, True),
    T.StructField("transaction_type_code", S, True),
    T.StructField("transaction_category", S, True),
    T.StructField("transaction_reversal_flag", S, True),
    T.StructField("amount", AMOUNT, True),
    T.StructField("customer_account", S, True),
    T.StructField("channel", S, True),
    T.StructField("narrative", S, True),
    T.StructField("ingested_at", T.TimestampNTZType(), True),
])

BANK_FEED_A = T.StructType([
    T.StructField("stmt_line_id", T.LongType(), True),
    T.StructField("account_iban", S, True),
    T.StructField("booking_date", D, True),
    T.StructField("value_date", D, True),
    T.StructField("reference", S, True),
    T.StructField("amount", AMOUNT, True),
    T.StructField("currency", S, True),
    T.StructField("description", S, True),
])

BANK_FEED_B = T.StructType([
    T.StructField("entry_no", T.LongType(), True),
    T.StructField("acct", S, True),
    T.StructField("entry_date", S, True),
    T.StructField("value_date", S, True),
    T.StructField("ref", S, True),
    T.StructField("amount", S, True),
    T.StructField("dc", S, True),
    T.StructField("narrative", S, True),
])

BANK_ACCOUNTS = T.StructType([
    T.StructField("bank_account", S, True),
    T.StructField("bank_name", S, True),
    T.StructField("external_number", S, True),
    T.StructField("gl_account", S, True),
    T.StructField("currency", S, True),
    T.StructField("statement_layout", S, True),
    T.StructField("opened_on", D, True),
])

BANK_BALANCES = _struct(
    ("statement_id", T.LongType()), ("account_number", S), ("series", S), ("statement_date", D),
    ("opening_balance", AMOUNT), ("closing_balance", AMOUNT),
)

GL_ACCOUNTS = _struct(
    ("account", S), ("account_name", S), ("account_group", S), ("normal_balance", S),
)

PROFIT_CENTRES = _struct(("profit_center", S), ("branch_name", S), ("region", S))

STATEMENT = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("bank_account", S, True),
    T.StructField("posting_date", D, True),
    T.StructField("value_date", D, True),
    T.StructField("reference", S, True),
    T.StructField("amount", AMOUNT, True),
    T.StructField("currency", S, True),
    T.StructField("description", S, True),
    T.StructField("source_layout", S, True),
])

TABLE_SCHEMAS = {
    "gl_journal_export": GL_RAW,
    "gl_journal_delta": GL_DELTA,
    "sl_aggregates_export": SL_RAW,
    "sl_transactions": SL_TRANSACTIONS,
    "bank_feed_a": BANK_FEED_A,
    "bank_feed_b": BANK_FEED_B,
    "bank_accounts": BANK_ACCOUNTS,
    "bank_balances": BANK_BALANCES,
    "gl_accounts": GL_ACCOUNTS,
    "profit_centres": PROFIT_CENTRES,
}
