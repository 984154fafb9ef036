"""Builders of small raw tables for unit tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom.schemas import GL_RAW, SL_RAW, STATEMENT

GL_DEFAULTS = dict(
    cleared_open_items_symbol=None, company_code="C100", account="2100101", document_number="1000000001",
    document_type="SA", document_date=dt.date(2025, 12, 1), posting_date=dt.date(2025, 12, 1),
    reference_key_3="0000000000000001", amount_in_local_currency="10.00", local_currency="USD", tax_code=None,
    clearing_document=None, je_text="test line", profit_center="101", cost_center=None,
    transaction_code="DPCASHDR000010",
)


def gl(spark, *rows: dict):
    data = [tuple({**GL_DEFAULTS, **r}[f.name] for f in GL_RAW.fields) for r in rows]
    return spark.createDataFrame(data, GL_RAW)


SL_DEFAULTS = dict(transaction_posting_date=dt.date(2025, 12, 1), transaction_type_code="DPCASHDR00001",
                   transaction_category="0", transaction_reversal_flag="0",
                   transaction_total_amount=Decimal("10.00"))


def sl(spark, *rows: dict):
    data = [tuple({**SL_DEFAULTS, **r}[f.name] for f in SL_RAW.fields) for r in rows]
    return spark.createDataFrame(data, SL_RAW)


def statements(spark, *rows: dict):
    base = dict(line_id=1, bank_account="B01", posting_date=dt.date(2025, 12, 1), value_date=dt.date(2025, 12, 1),
                reference="R1", amount=Decimal("10.00"), currency="USD", description="x", source_layout="A")
    data = [tuple({**base, **r}[f.name] for f in STATEMENT.fields) for r in rows]
    return spark.createDataFrame(data, STATEMENT)


def ledger(spark, *rows: dict):
    base = dict(bank_account="B01", posting_date=dt.date(2025, 12, 1), reference="R1", document_number="D1",
                amount=Decimal("10.00"))
    schema = "bank_account string, posting_date date, reference string, document_number string, amount decimal(19,2)"
    data = [tuple({**base, **r}[k] for k in ["bank_account", "posting_date", "reference", "document_number", "amount"])
            for r in rows]
    return spark.createDataFrame(data, schema)
