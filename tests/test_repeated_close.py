"""Closes repeated on stored tables: exceptions by run, and stops at every step."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom import runs
from ledgerloom.config import DEFAULT_CONFIG as CFG
from ledgerloom.operators import merge
from ledgerloom.plans import incremental
from ledgerloom.plans import merge as merge_plan
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    """Small tables, with a made-up keyless row and a made-up document whose deposit code a later extract takes back."""
    delta = read_table(spark, small_dir, "gl_journal_delta").where("batch_no <= 3")
    keyless = delta.limit(1).withColumn("batch_no", F.lit(1)).withColumn("company_code", F.lit(None).cast("string"))
    made = lambda batch, code: (delta.limit(1).withColumns({
        "company_code": F.lit("C100"), "document_number": F.lit("99"), "document_type": F.lit("SA"), "account": F.lit("2100101"),
        "posting_date": F.lit("2025-12-05").cast("date"), "amount_in_local_currency": F.lit("5.00"), "transaction_code": F.lit(code), "batch_no": F.lit(batch)}))
    delta = delta.unionByName(keyless).unionByName(made(1, "DPCASHDR999990")).unionByName(made(3, None))
    return runs.raw_gl(spark, small_dir), delta.checkpoint(), runs.raw_sl(spark, small_dir)


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def plain_runs(export, delta, raw_sl) -> list[tuple]:
    """Every run from scratch: the whole journal merged and reconciled anew."""
    journal, before, found = export, set(), []
    for run, batch in enumerate([None, 1, 2, 3]):
        if batch:
            journal = merge.incremental_merge(journal, delta.where(F.col("batch_no") == batch))[0].checkpoint()
        now = {tuple(r) for r in incremental.build_recon(journal, raw_sl, CFG).where("status <> 'MATCHED'").select("posting_date", "transaction_code").collect()}
        found.append((run, batch, journal.count(), len(now), len(now - before), len(before - now)))
        before = now
    return found


class Stopped(Exception):
    pass


def test_runs_and_restarts(spark, scratch, tables, monkeypatch):
    export, delta, raw_sl = tables
    want = plain_runs(*tables)
    store = TableStore(spark, scratch)
    close = lambda: incremental.close_after_each_extract(spark, store, export, delta, raw_sl, CFG)
    whole, left = store.commit, [2]

    def commit(*staged):
        """Stops before every third commit, when all tables of the run are written."""
        left[0] -= 1
        if not left[0]:
            left[0] = 3
            raise Stopped
        whole(*staged)

    monkeypatch.setattr(store, "commit", commit)
    stops = 0
    while True:
        try:
            got = close()
            break
        except Stopped:
            stops += 1
    assert stops >= 2
    assert sorted(map(tuple, got.collect())) == want
    assert sum(r[4] for r in want[1:]) > 0 and sum(r[5] for r in want[1:]) > 0
    assert store.read(merge_plan.QUARANTINE).count() == 1
    changes = Counter(map(tuple, store.read(incremental.CHANGES).groupBy("run_no", "change").count().collect()))
    assert changes == Counter((r[0], kind, n) for r in want for kind, n in (("opened", r[4]), ("resolved", r[5])) if n)
    version = store.version_path(merge_plan.JOURNAL)
    assert sorted(map(tuple, close().collect())) == want and store.version_path(merge_plan.JOURNAL) == version


@pytest.mark.parametrize("stop", range(1, 5))
def test_refresh_after_a_stop_equals_a_full_rebuild(spark, scratch, tables, monkeypatch, stop):
    export, delta, raw_sl = tables
    store, left = TableStore(spark, scratch), [stop]
    whole = store.commit

    def commit(*staged):
        left[0] -= 1
        if not left[0]:
            raise Stopped
        whole(*staged)

    monkeypatch.setattr(store, "commit", commit)
    with pytest.raises(Stopped):
        incremental.refresh_after_merge(spark, store, export, delta, raw_sl, CFG)
    got = incremental.refresh_after_merge(spark, store, export, delta, raw_sl, CFG)
    merged, _ = merge.incremental_merge(export, delta)
    assert rows_of(got) == rows_of(incremental.build_recon(merged, raw_sl, CFG))
    assert store.properties(merge_plan.JOURNAL)["stale_days"] == []
