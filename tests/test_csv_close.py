"""CSV exports: values come back unchanged, and a bad record changes no table."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from ledgerloom import runs
from ledgerloom.plans import close
from ledgerloom.schemas import GL_RAW, SL_RAW
from ledgerloom.sources.csv import read_csv, write_csv
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table
from tests.rows import gl, sl

# Made-up texts that a careless reader would change.
ODD = [None, "", " ", " a ", "a,b", 'say "hi"', '"', '""', "\\", '\\"', "two\nlines", "\r\n", "é€", "#", "null", "\t", "a\rb", "NULL", "'", "a;b"]


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def exports(spark, scratch, small_dir) -> str:
    for i, name in enumerate(close.EXPORTS):
        # Records in another order, over several files.
        write_csv(read_table(spark, small_dir, name).repartition(i + 1), f"{scratch}/csv/{name}.csv")
    return f"{scratch}/csv"


def test_odd_texts_come_back(spark, scratch):
    lines = gl(spark, *[{"je_text": a, "company_code": b} for a in ODD for b in ODD[:8]], {"posting_date": None})
    write_csv(lines, f"{scratch}/gl.csv")
    assert rows_of(read_csv(spark, f"{scratch}/gl.csv", GL_RAW)) == rows_of(lines)
    totals = sl(spark, {}, {}, {"transaction_total_amount": None}, {"transaction_total_amount": Decimal("-0.01")}, {"transaction_posting_date": dt.date(2099, 1, 1)})
    write_csv(totals, f"{scratch}/sl.csv")
    assert rows_of(read_csv(spark, f"{scratch}/sl.csv", SL_RAW)) == rows_of(totals)


def test_a_large_export_comes_in_several_files(spark, scratch):
    write_csv(spark.range(500_000).coalesce(1), f"{scratch}/ids.csv")
    back = read_csv(spark, f"{scratch}/ids.csv", spark.range(1).schema)
    assert len(back.inputFiles()) == 3 and back.distinct().count() == 500_000


def test_close_equals_the_one_from_tables(spark, scratch, exports, small_dir):
    store = TableStore(spark, f"{scratch}/store")
    got = close.daily_close_from_csv(spark, exports, read_table(spark, small_dir, "bank_accounts"), store)
    assert rows_of(got) == rows_of(runs.recon_deposits(spark, small_dir))
    assert rows_of(store.read(close.STATEMENTS)) == rows_of(runs.bank_statement_ingest(spark, small_dir))
    assert [r[0] for r in store.read("silver_gl_journal").select("dwh_source_file").distinct().collect()] == ["gl_journal_export.csv"]


@pytest.mark.parametrize("name,record", [
    ("sl_aggregates_export", "2025-12-01,DPCASHDR00001,0,0"), ("sl_aggregates_export", "2025-12-01,DPCASHDR00001,0,0,1.00,9"),
    ("sl_aggregates_export", "2025-13-01,DPCASHDR00001,0,0,1.00"), ("sl_aggregates_export", "2025-12-01,DPCASHDR00001,0,0,1x"),
    ("bank_feed_b", "17,B7,01/12/2025"), ("bank_feed_a", 'x,B1,2025-12-01,2025-12-01,R,1.00,USD,""')])
def test_a_bad_record_leaves_all_tables(spark, scratch, exports, small_dir, name, record):
    store, accounts = TableStore(spark, f"{scratch}/store"), read_table(spark, small_dir, "bank_accounts")
    store.publish("recon_deposits", spark.range(3))
    with open(os.path.join(exports, f"{name}.csv", "part-added.csv"), "w") as file:
        file.write(f"a,header\n{record}\n")
    with pytest.raises(Exception, match="(?s)MALFORMED|FAILED_READ_FILE"):
        close.daily_close_from_csv(spark, exports, accounts, store)
    assert store.read("recon_deposits").count() == 3 and not store.exists("bronze_gl_journal")
