"""Items matched within a window of days against a plain loop over made-up tables."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import bank, cleanse, keys, subledger
from ledgerloom.schemas import SL_TRANSACTIONS
from tests.rows import gl, ledger, statements

DAY = lambda n: dt.date(2025, 12, 1) + dt.timedelta(days=n)


def taken(left: list, right: list, first: int, last: int) -> list[tuple]:
    """Each (key, day, id) on the left, in order of day and id, takes the earliest on the right that fits."""
    right, pairs = sorted(right, key=lambda r: r[1:]), []
    for item in sorted(left, key=lambda r: r[1:]):
        fits = [r for r in right if None not in item[0] and r[0] == item[0] and first <= (r[1] - item[1]).days <= last]
        if fits:
            right.remove(fits[0])
            pairs.append((item, fits[0]))
    return pairs


@pytest.mark.parametrize("hot_rows", [2_000_000, 0])
def test_deposit_transactions(spark, hot_rows):
    pick = random.Random(9)
    txns, lines = [], []
    for i in range(400):
        code, day, amount = f"DPCASHDR0000{pick.randint(1, 2)}", DAY(pick.randint(0, 12)), Decimal(pick.randint(1, 3))
        txns.append((i, None, day, code, pick.choice("0019"), "0", amount, None, None, None, None))
    txns += txns[:5] + [(900, None, DAY(1), "LNCASH00001", "0", "0", Decimal(1), None, None, None, None)]
    for i in range(350):
        lines.append({"document_number": f"{i:04d}", "transaction_code": f" dpcashdr0000{pick.randint(1, 2)}0", "posting_date": DAY(pick.randint(0, 15)),
                      "amount_in_local_currency": pick.choice(["1.00", "2.00", "3", "-1", "-2", None]), "account": pick.choice(["2100101", "2100101", "2100109", "1010101"])})
    lines += lines[:9]
    found = subledger.match_transactions(spark.createDataFrame(txns, SL_TRANSACTIONS), cleanse.silver_gl(gl(spark, *lines)), hot_rows=hot_rows).collect()

    left = [((t[3] + t[5], {"0": "D", "1": "C"}.get(t[4]), t[6]), t[2], t[0]) for t in txns[:400]]
    right = []
    for line in lines:
        if line["account"] != "1010101":
            value = line["amount_in_local_currency"] and Decimal(line["amount_in_local_currency"])
            side = None if value is None else "D" if value > 0 else "C"
            right.append(((line["transaction_code"].strip().upper(), side, value and abs(value)), line["posting_date"], line["document_number"]))
    same = taken(left, right, 0, 0)
    left_over, right_over = list(left), list(right)
    for a, b in same:
        left_over.remove(a), right_over.remove(b)
    late = taken(left_over, right_over, 1, 3)
    for a, b in late:
        left_over.remove(a), right_over.remove(b)
    want = Counter((*a[0], a[2], a[1], b[2], b[1], (b[1] - a[1]).days, "MATCHED" if a[1] == b[1] else "POSTED LATE") for a, b in same + late)
    want += Counter((*a[0], a[2], a[1], None, None, None, "TXN ONLY") for a in left_over)
    want += Counter((*b[0], None, None, b[2], b[1], None, "GL ONLY") for b in right_over)
    assert Counter(map(tuple, found)) == want
    assert min(len(same), len(late), len(left_over), len(right_over)) > 20


def test_timing_differences(spark):
    pick = random.Random(4)
    stmt = [{"line_id": i, "posting_date": DAY(pick.randint(0, 20)), "reference": pick.choice(["R1", "R2", None])} for i in range(60)]
    led = [{"document_number": f"{i:03d}", "posting_date": DAY(pick.randint(0, 20)), "reference": pick.choice(["R1", "R2", None])} for i in range(50)]
    recon = bank.recon_bank(statements(spark, *stmt), ledger(spark, *led)).checkpoint()
    rows = recon.collect()
    left = [((r.reference,), r.posting_date, r.stmt_line_id) for r in rows if r.status == "STMT ONLY"]
    right = [((r.reference,), r.posting_date, r.gl_document_number) for r in rows if r.status == "GL ONLY"]
    got = bank.bank_timing_differences(recon, 3).collect()
    assert {(r.stmt_line_id, r.gl_document_number) for r in got} == {(a[2], b[2]) for a, b in taken(left, right, -3, 3)}
    assert len(got) > 5 and all(1 <= abs(r.lag_days) <= 3 for r in got)


def test_a_line_out_of_reach_does_not_block_another(spark):
    stmt = statements(spark, {"line_id": 1, "posting_date": DAY(0)}, {"line_id": 2, "posting_date": DAY(8)})
    found = bank.bank_timing_differences(bank.recon_bank(stmt, ledger(spark, {"posting_date": DAY(7)})), 3)
    assert [(r.stmt_line_id, r.lag_days) for r in found.collect()] == [(2, 1)]


def test_bank_lines_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 100)
    lines = ledger(spark, *[{"reference": f"R{i}", "document_number": f"{i}"} for i in range(4000)])
    paired = bank.recon_bank(statements(spark, {"reference": "R7"}), lines)
    sizes = [r["count"] for r in paired.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 200


@pytest.mark.parametrize("hot_rows, hot", [(1, True), (2, True), (3, False)])
def test_groups_are_hot_by_their_own_rows(spark, hot_rows, hot, monkeypatch):
    monkeypatch.setattr(keys, "HASH_BUCKETS", 1)
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,), (None,)], "g string")
    assert keys.has_hot_groups(rows, ["g"], hot_rows) is hot
