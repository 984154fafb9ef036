"""Accounting controls against hand-written results.  All rows are made up."""

import os
from datetime import date, datetime
from decimal import Decimal as D

from ledgerloom.operators import bank, controls
from ledgerloom.config import DEFAULT_CONFIG
from ledgerloom.plans import close, layers
from ledgerloom.sources.store import TableStore


def test_trial_balance_fills_months_without_lines(spark):
    lines = spark.createDataFrame(
        [("c1 ", "100 ", date(2025, 1, 5), D("10.00"), None), ("C1", "100", date(2025, 1, 9), None, D("30.00")),
         ("C1", "100", date(2025, 3, 1), D("25.00"), None), ("C1", "999", date(2025, 4, 1), None, None)],
        "company_code string, account string, posting_date date, amount_dr decimal(18,2), amount_cr decimal(18,2)")
    accounts = spark.createDataFrame([("100", "Cash", "Assets", "D")], "account string, account_name string, account_group string, normal_balance string")
    rows = controls.trial_balance(lines, accounts).orderBy("account", "month_start").collect()
    assert [(r.account, r.month_start.month, r.opening_balance, r.closing_balance, r.against_normal) for r in rows] == [
        ("100", 1, 0, -20, True), ("100", 2, -20, -20, True), ("100", 3, -20, 5, False), ("100", 4, 5, 5, False),
        ("999", 4, 0, 0, None)]


def test_unbalanced_documents_count_rejected_lines(spark):
    lines = "company_code string, document_number string, amount_dr decimal(18,2), amount_cr decimal(18,2)"
    kept = spark.createDataFrame([("C1", "1", D("5.00"), None), ("c1", "1 ", None, None), ("C1", "2", D("1.00"), D("1.00"))], lines)
    rejects = spark.createDataFrame([("C1", "1"), ("C1", "3"), (None, "1")], "company_code string, document_number string")
    assert [tuple(r) for r in controls.unbalanced_documents(kept, rejects).collect()] == [("C1", "1", 2, 5, 0, 5, 1, 1)]


def test_statement_proof_statuses(spark):
    accounts = spark.createDataFrame([("B1", "X")], "bank_account string, external_number string")
    balances = spark.createDataFrame(
        [(i, "X", "a", date(2025, 1, i), D(opening), D(closing)) for i, opening, closing in ((1, 0, 5), (2, 5, 9), (3, 8, 10))],
        "statement_id bigint, account_number string, series string, statement_date date, opening_balance decimal(18,2), closing_balance decimal(18,2)")
    lines = spark.createDataFrame([("B1", date(2025, 1, 1), D(5)), ("B1", date(2025, 1, 2), D(3)), ("B1", date(2025, 1, 3), D(2)), ("B1", None, D(1))],
                                  "bank_account string, posting_date date, amount decimal(18,2)")
    found = {r.statement_date: r.status for r in controls.statement_proof(lines, balances, accounts).collect()}
    assert found == {date(2025, 1, 1): "PROVEN", date(2025, 1, 2): "INCOMPLETE", date(2025, 1, 3): "OPENING BREAK", None: "NO STATEMENT"}


def test_replays_beyond_the_first_copy(spark):
    txns = spark.createDataFrame([(1, "ATM", D(4))] * 3 + [(2, "ATM", D(7)), (3, None, D(1))], "txn_id bigint, channel string, amount decimal(18,2)")
    found = {r.channel: tuple(r)[2:] for r in controls.replay_report(txns.selectExpr("date'2025-01-01' business_date", "*")).collect()}
    assert found == {"ATM": (4, 2, 2, 1, 8, 0.5), None: (1, 1, 0, 0, 0, 0.0)}


def test_value_date_pairs_what_booking_date_misses(spark):
    statements = spark.createDataFrame(
        [(1, "B1", date(2025, 1, 3), date(2025, 1, 2), "R", D(5)), (2, "B1", date(2025, 1, 2), None, None, D(9))],
        "line_id bigint, bank_account string, posting_date date, value_date date, reference string, amount decimal(18,2)")
    ledger = spark.createDataFrame([("B1", date(2025, 1, 2), "R", "77", D(5)), ("B1", date(2025, 1, 2), None, "78", D(1))],
                                   "bank_account string, posting_date date, reference string, document_number string, amount decimal(19,2)")
    rows = {(r.stmt_line_id, r.gl_document_number): (r.status, r.value_lag_days, r.booking_status)
            for r in bank.recon_by_value_date(statements, ledger).collect()}
    assert rows == {(1, "77"): ("MATCHED", -1, "STMT ONLY"), (2, None): ("STMT ONLY", None, "STMT ONLY"), (None, "78"): ("GL ONLY", None, None)}


def test_close_audits_every_table_and_counts_nulls(spark, data_root, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    close.daily_close(spark, os.path.join(data_root, "sf0.001"), store, DEFAULT_CONFIG.with_(count_nulls=True))
    audited = {r.table_name for r in store.read_log(layers.AUDIT).collect()}
    assert audited == {layers.BRONZE_GL, layers.BRONZE_SL, *close.AUDITED}
    found = {r.column_name: r for r in layers.record_null_counts(spark, store, [layers.SILVER_GL], datetime(2026, 1, 1)).collect()}
    silver = store.read(layers.SILVER_GL)
    assert found["tax_code"].null_count == silver.where("tax_code is null").count() and found["tax_code"].row_count == silver.count()
    assert not any(name.startswith("dwh_") for name in found)
