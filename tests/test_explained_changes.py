"""Variances split into causes, suggested codes, the bank statement of differences and document versions."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from ledgerloom import runs
from ledgerloom.operators import bank_balances, cleanse, explain, merge, subledger
from ledgerloom.oracle import oracle_queries
from ledgerloom.plans import history
from ledgerloom.schemas import SL_TRANSACTIONS
from ledgerloom.sources.store import TableStore
from tests import compare
from tests.rows import gl

DAY = lambda n: dt.date(2025, 12, n)


def txns(spark, *rows):
    """Made-up transactions: id, day, type code, amount; all of them normal debits."""
    base = dict.fromkeys(SL_TRANSACTIONS.names)
    return spark.createDataFrame([tuple({**base, "txn_id": i, "business_date": DAY(day), "transaction_type_code": code, "transaction_category": "0",
                                         "transaction_reversal_flag": "0", "amount": Decimal(amount)}.values()) for i, day, code, amount in rows], SL_TRANSACTIONS)


def test_causes_add_up_to_every_variance(spark, small_dir):
    rows = runs.deposit_variance_bridge(spark, small_dir).collect()
    assert rows and all(sum(r[c] for c in explain.PARTS) == r.variance and any(r[c] for c in explain.PARTS) for r in rows)
    open_keys = {(r.posting_date, r.transaction_code): r.variance for r in runs.recon_of(spark, small_dir).collect() if r.variance}
    assert open_keys == {(r.posting_date, r.transaction_code): r.variance for r in rows if r.variance}


def test_each_cause_on_made_up_rows(spark):
    code, other = "DPCASHDR00001", "DPWIREDR00002"
    lines = cleanse.silver_gl(gl(spark, dict(posting_date=DAY(1), amount_in_local_currency="10"), dict(posting_date=DAY(3), amount_in_local_currency="20"),
                                 dict(posting_date=DAY(1), amount_in_local_currency="5"), dict(posting_date=DAY(1), amount_in_local_currency="7", account="1010101")))
    matches = subledger.match_transactions(txns(spark, (1, 1, code, 10), (2, 1, code, 20), (3, 1, code, 3), (4, 2, other, 4)), lines)
    money = lambda *values: [Decimal(v) for v in values]
    recon = spark.createDataFrame(
        [(DAY(1), code + "0", *money(34, 0, 22, 0, 12)), (DAY(3), code + "0", *money(0, 0, 20, 0, -20)), (DAY(1), "LN1", *money(9, 0, 0, 0, 9))],
        "posting_date date, transaction_code string, sl_dr decimal(28,2), sl_cr decimal(28,2), gl_dr decimal(28,2), gl_cr decimal(28,2), variance decimal(30,2)")
    found = {(r.posting_date.day, r.transaction_code): tuple(map(int, r[2:])) for r in explain.variance_bridge(recon, matches).collect()}
    assert found == {(1, code + "0"): (12, 0, 1, 3, 20, 0, -5, -7), (3, code + "0"): (-20, 0, 0, 0, 0, -20, 0, 0),
                     (1, "LN1"): (9, 9, 0, 0, 0, 0, 0, 0), (2, other + "0"): (0, 0, -4, 4, 0, 0, 0, 0)}


def test_codes_suggested_by_missing_transactions(spark):
    raw = gl(spark, dict(document_number="1", transaction_code=None), dict(document_number="2", transaction_code="dpcashdr0000x", amount_in_local_currency="20"),
             dict(document_number="3", transaction_code=" dpcashdr000010 ", amount_in_local_currency="99"),
             dict(document_number="4", transaction_code=None, amount_in_local_currency=None), dict(document_number="5", transaction_code=None, account="1010101"))
    lines = cleanse.silver_gl(raw.withColumn("posting_date", raw.posting_date + 3))
    feed = txns(spark, (1, 1, "dpcashdr00001", 10), (2, 4, "DPCASHDR00001 ".strip(), 10), (3, 2, "DPCASHDR00001", 20), (4, 3, "DPWIREDR00001", 20),
                (5, 5, "DPCASHDR00001", 10))
    found = explain.suggest_codes(lines, feed, subledger.match_transactions(feed, lines)).orderBy("document_number").collect()
    assert [tuple(r)[0:1] + tuple(r)[2:3] + tuple(r)[4:] for r in found] == [
        ("1", "D", None, 2, "DPCASHDR000010"), ("2", "D", "dpcashdr0000x", 2, None), ("4", None, None, 0, None)]


def test_bank_balance_led_over_to_the_books(spark):
    accounts = spark.createDataFrame([("B1", "X")], "bank_account string, external_number string")
    balances = spark.createDataFrame(
        [(i, account, "a", DAY(day), Decimal(opening), Decimal(closing)) for i, account, day, opening, closing in
         ((1, "X", 2, 100, 110), (2, "X", 3, 110, 105), (3, "X", 5, 105, 125), (4, "x", 1, 0, 0))],
        "statement_id bigint, account_number string, series string, statement_date date, opening_balance decimal(18,2), closing_balance decimal(18,2)")
    schema = "bank_account string, posting_date date, reference string, amount decimal(18,2)"
    rows = lambda *r: spark.createDataFrame([("B1", DAY(d), ref, Decimal(a)) for d, ref, a in r], schema)
    lines = rows((1, "early", 50), (2, "r", 10), (3, None, -5), (5, "late", 20))
    ledger = rows((2, "r", 10), (2, "late", 20), (2, "zero", 0), (5, None, -5))
    found = bank_balances.reconciliation_statement(lines, ledger, balances, accounts).orderBy("statement_date").collect()
    assert [(r.statement_date.day, *map(int, r[2:])) for r in found] == [
        (2, 110, 130, 20, 0, 1, 0), (3, 105, 130, 20, -5, 2, 0), (5, 125, 125, 0, 0, 0, 0)]


def test_documents_of_any_time_and_extracts_loaded_again(spark, small_dir, scratch):
    """Loading extract by extract, each of them twice, gives the versions of a single load and every earlier journal."""
    export, delta = runs.raw_gl(spark, small_dir), runs._delta(spark, small_dir)
    times = [r[0] for r in delta.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    store = TableStore(spark, scratch)
    history.add_extracts(store, export, delta.limit(0))
    for time in times[:2] + times[-1:]:
        for _ in range(2):
            history.add_extracts(store, export, delta.where(delta.extracted_at <= time))
    con = compare.duck(small_dir)
    assert compare.diff(history.document_history(store), con, oracle_queries()["gl_document_history"]) == ""
    counted = lambda df: Counter(map(tuple, df.collect()))
    for time in (None, times[1], times[-1]):
        before = delta.limit(0) if time is None else delta.where(delta.extracted_at <= time)
        assert counted(history.journal_at(store, time)) == counted(merge.incremental_merge(export, before)[0])


@pytest.mark.parametrize("name", ["reported_month_changes", "gl_document_history", "bank_reconciliation_statement"])
def test_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder beside the scale folders")
    assert compare.diff(getattr(runs, name)(spark, odd), compare.duck(odd), oracle_queries()[name]) == ""
