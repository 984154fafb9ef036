"""Lasting account keys, and statement files whose date format is found from their dates; all rows are made up."""

import datetime as dt
from decimal import Decimal

from ledgerloom.plans.account_keys import KEYS, add_accounts, key_monthly_loads
from ledgerloom.plans.statement_files import QUARANTINED, Layout, load_statements
from ledgerloom.sources.store import TableStore


def txns(spark, *rows):
    return spark.createDataFrame([(a, dt.datetime(2025, m, d, 23, 59)) for a, m, d in rows], "customer_account string, ingested_at timestamp_ntz")


def keys_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_account_keys_last(spark, scratch):
    store = TableStore(spark, scratch)
    first = txns(spark, ("b", 10, 1), ("a", 11, 1), ("b", 11, 2), (None, 10, 3), ("é", 10, 31), ("Z", 10, 5), ("b", 10, 9))
    october, november = dt.date(2025, 10, 1), dt.date(2025, 11, 1)
    want = [(1, "Z", october), (2, "b", october), (3, "é", october), (4, "a", november)]
    assert keys_of(key_monthly_loads(store, first)) == want
    version = store.version_path(KEYS)
    assert keys_of(key_monthly_loads(store, first)) == want and store.version_path(KEYS) == version
    # An older month brings accounts that should have come before all others.
    add_accounts(store, txns(spark, ("A", 9, 1), ("b", 9, 1), ("0", 9, 1)), dt.date(2025, 9, 1))
    assert keys_of(store.read(KEYS)) == want + [(5, "0", dt.date(2025, 9, 1)), (6, "A", dt.date(2025, 9, 1))]
    assert key_monthly_loads(TableStore(spark, f"{scratch}/none"), first.where("false")).count() == 0


def test_date_formats_and_quarantine(spark, scratch):
    layout = Layout("N", ("id", "acct", "day", "value", "ref", "amt", "sign", "text"), line_id="id", account="acct", posting_date="day",
                    value_date="value", reference="ref", description="text", amount="amt", direction="sign", money_out_mark="out")
    file = lambda *days: spark.createDataFrame(
        [(str(i), "X1" if i else "?", d, v, " r1 ", "1,234.5", "out", None) for i, (d, v) in enumerate(days)], layout.schema)
    accounts = spark.createDataFrame([("B01", "X1")], "bank_account string, external_number string")
    store = TableStore(spark, scratch)
    american = file(("01/02/2025", "01/02/2025"), ("12/25/2025", "12/26/2025"), ("25/12/2025", "01/03/2025"))
    either = file(("01/02/2025", "03/04/2025"), ("05/06/2025", None))
    got = load_statements(store, [(american, layout), (either, layout)], accounts).orderBy("line_id").collect()
    assert [(r.line_id, r.posting_date, r.value_date, r.amount, r.reference, r.date_format) for r in got] == [
        (1, dt.date(2025, 12, 25), dt.date(2025, 12, 26), Decimal("-1234.50"), "R1", "MM/DD/YYYY"),
        (2, None, dt.date(2025, 1, 3), Decimal("-1234.50"), "R1", "MM/DD/YYYY")]
    assert sorted(r.reason for r in store.read(QUARANTINED).collect()) == ["ambiguous dates", "ambiguous dates", "unknown account"]
