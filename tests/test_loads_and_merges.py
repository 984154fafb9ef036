"""Publishing, failure handling, journal merges and streaming jobs with restarts."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom import runs
from ledgerloom.config import DEFAULT_CONFIG
from ledgerloom.plans import incremental, layers
from ledgerloom.plans import merge as merge_plan
from ledgerloom.schemas import GL_RAW
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import gl_delta, sl_rollup
from tests.rows import gl


def same_rows(a, b) -> bool:
    """Equal as multisets of rows (column order of ``a``)."""
    cols = a.columns
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*cols).collect()))


def test_failed_load_keeps_previous_table(spark, scratch, small_dir):
    store = TableStore(spark, scratch)
    raw_gl, raw_sl = runs.raw_gl(spark, small_dir), runs.raw_sl(spark, small_dir)
    layers.load_bronze(spark, raw_gl, raw_sl, store, DEFAULT_CONFIG)
    before = store.read(layers.BRONZE_GL).count()
    too_wide = gl(spark, {"company_code": "X" * 21})  # made-up over-wide value
    with pytest.raises(Exception):
        layers.load_bronze(spark, too_wide, raw_sl, store, DEFAULT_CONFIG)
    assert store.read(layers.BRONZE_GL).count() == before
    layers.load_bronze(spark, raw_gl, raw_sl, store, DEFAULT_CONFIG)
    assert store.read(layers.BRONZE_GL).count() == before


def test_merge_replay_and_stream_agree(spark, scratch, small_dir):
    export, delta = runs.raw_gl(spark, small_dir), read_table(spark, small_dir, "gl_journal_delta")
    merged = merge_plan.run_incremental_merge(TableStore(spark, f"{scratch}/a"), export, delta)
    replay_store = TableStore(spark, f"{scratch}/b")
    log = merge_plan.run_batch_replay(spark, replay_store, export, delta)
    replayed = replay_store.read(merge_plan.JOURNAL)
    assert same_rows(merged, replayed)
    assert log.orderBy("batch_no").collect()[-1].lines_in_target == merged.count()
    streamed = gl_delta.run_delta_stream(spark, TableStore(spark, f"{scratch}/c"), export, small_dir,
                                         "gl_journal_delta.parquet")
    assert same_rows(merged, streamed)


def test_merge_is_idempotent(spark, scratch, small_dir):
    store = TableStore(spark, scratch)
    export, delta = runs.raw_gl(spark, small_dir), read_table(spark, small_dir, "gl_journal_delta")
    first = merge_plan.run_incremental_merge(store, export, delta).count()
    version = store.version_path(merge_plan.JOURNAL)
    assert merge_plan.run_incremental_merge(store, export, delta).count() == first
    assert store.version_path(merge_plan.JOURNAL) == version


def test_stream_merge_out_of_order_with_restart(spark, scratch, small_dir):
    """Later extracts first, a restart in between: the result equals the batch merge."""
    export, delta = runs.raw_gl(spark, small_dir), read_table(spark, small_dir, "gl_journal_delta")
    landing = os.path.join(scratch, "landing")
    batches = sorted(r[0] for r in delta.select("batch_no").distinct().collect())
    store = TableStore(spark, f"{scratch}/store")
    for i, b in enumerate(reversed(batches)):
        delta.filter(F.col("batch_no") == b).coalesce(1).write.parquet(os.path.join(landing, f"b{b}"))
        if i in (0, len(batches) - 1):
            gl_delta.run_delta_stream(spark, store, export, landing + "/*")
    expected = merge_plan.run_incremental_merge(TableStore(spark, f"{scratch}/ref"), export, delta)
    got = store.read(gl_delta.JOURNAL).select(*GL_RAW.fieldNames())
    assert same_rows(expected, got)


def test_rollup_stream_with_restart_equals_batch(spark, scratch, small_dir):
    txns = read_table(spark, small_dir, "sl_transactions")
    landing = os.path.join(scratch, "txns")
    days = sorted(r[0] for r in txns.select(F.to_date("ingested_at").alias("d")).distinct().collect())
    cut = days[len(days) // 2]
    store = TableStore(spark, f"{scratch}/store")
    txns.filter(F.to_date("ingested_at") < cut).write.parquet(os.path.join(landing, "part1"))
    sl_rollup.run_rollup_stream(spark, store, landing + "/*")
    txns.filter(F.to_date("ingested_at") >= cut).write.parquet(os.path.join(landing, "part2"))
    got = sl_rollup.run_rollup_stream(spark, store, landing + "/*")
    expected = runs.aggregate_subledger(spark, small_dir)
    assert same_rows(expected, got)


def test_incremental_recon_equals_full_rebuild(spark, scratch, small_dir):
    export, delta = runs.raw_gl(spark, small_dir), read_table(spark, small_dir, "gl_journal_delta")
    raw_sl = runs.raw_sl(spark, small_dir)
    store = TableStore(spark, scratch)
    refreshed = incremental.refresh_after_merge(spark, store, export, delta, raw_sl, DEFAULT_CONFIG)
    full = incremental.build_recon(store.read(merge_plan.JOURNAL), raw_sl, DEFAULT_CONFIG)
    assert same_rows(refreshed, full)


def test_daily_close_rerun_gives_same_tables(spark, scratch, small_dir):
    from ledgerloom.plans.close import daily_close
    store = TableStore(spark, scratch)
    first = daily_close(spark, small_dir, store, DEFAULT_CONFIG)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = daily_close(spark, small_dir, store, DEFAULT_CONFIG)
    assert sorted(map(tuple, again.collect()), key=str) == rows
    for name in ("silver_gl_rejects", "silver_sl_rejects", "bank_statement_quarantine", "report_exceptions",
                 "summary_deposits_daily", "recon_bank"):
        assert store.exists(name)


def test_out_of_order_operator_equals_batch_merge(spark, scratch, small_dir):
    from ledgerloom.operators import merge
    export, delta = runs.raw_gl(spark, small_dir), read_table(spark, small_dir, "gl_journal_delta")
    journal = export.select(*GL_RAW.fieldNames(), F.lit(None).cast("timestamp_ntz").alias(merge.TRACK))
    for b in sorted((r[0] for r in delta.select("batch_no").distinct().collect()), reverse=True):
        journal, _ = merge.apply_out_of_order(journal, delta.filter(F.col("batch_no") == b))
        journal = journal.checkpoint(eager=True)
    expected = merge_plan.run_incremental_merge(TableStore(spark, scratch), export, delta)
    assert same_rows(expected, journal.select(*GL_RAW.fieldNames()))


def test_bank_stream_restart_and_resent_file_ingest_once(spark, scratch, small_dir):
    from ledgerloom.streaming import bank_feeds
    feed_a, feed_b = read_table(spark, small_dir, "bank_feed_a"), read_table(spark, small_dir, "bank_feed_b")
    accounts = read_table(spark, small_dir, "bank_accounts")
    a_dir, b_dir = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    cut = feed_a.approxQuantile("stmt_line_id", [0.5], 0.0)[0]
    feed_a.filter(F.col("stmt_line_id") <= cut).write.parquet(os.path.join(a_dir, "f1"))
    feed_b.write.parquet(os.path.join(b_dir, "f1"))
    store = TableStore(spark, f"{scratch}/store")
    bank_feeds.run_bank_streams(spark, store, a_dir + "/*", b_dir + "/*", accounts)
    feed_a.filter(F.col("stmt_line_id") > cut).write.parquet(os.path.join(a_dir, "f2"))
    feed_a.filter(F.col("stmt_line_id") <= cut).write.parquet(os.path.join(a_dir, "f3"))  # a re-sent file
    got = bank_feeds.run_bank_streams(spark, store, a_dir + "/*", b_dir + "/*", accounts)
    expected = runs._statements(spark, small_dir)
    assert got.groupBy("line_id").count().filter("count > 1").count() == 0
    assert same_rows(expected, got)


def test_batch_replay_resumes_after_last_applied_batch(spark, scratch, small_dir):
    export, delta = runs.raw_gl(spark, small_dir), read_table(spark, small_dir, "gl_journal_delta")
    batches = sorted(r[0] for r in delta.select("batch_no").distinct().collect())
    store = TableStore(spark, scratch)
    first = merge_plan.run_batch_replay(spark, store, export, delta.filter(F.col("batch_no") <= batches[1]))
    assert sorted(r.batch_no for r in first.collect()) == batches[:2]
    version = store.version_path(merge_plan.JOURNAL)
    log = merge_plan.run_batch_replay(spark, store, export, delta)
    assert sorted(r.batch_no for r in log.collect()) == batches
    assert store.properties(merge_plan.JOURNAL)["last_batch"] == batches[-1]
    assert store.version_path(merge_plan.JOURNAL) != version
    fresh_log = merge_plan.run_batch_replay(spark, TableStore(spark, f"{scratch}/fresh"), export, delta)
    assert same_rows(fresh_log, log)


def test_failed_silver_load_keeps_previous_tables(spark, scratch, small_dir, monkeypatch):
    store = TableStore(spark, scratch)
    layers.load_bronze(spark, runs.raw_gl(spark, small_dir), runs.raw_sl(spark, small_dir), store, DEFAULT_CONFIG)
    layers.load_silver(spark, store, DEFAULT_CONFIG)
    names = (layers.SILVER_GL, layers.SILVER_GL_REJECTS, layers.SILVER_SL, layers.SILVER_SL_REJECTS)
    before = {n: store.version_path(n) for n in names}

    def failing_split(raw, cfg=DEFAULT_CONFIG, load_time=None, source_name=None):
        # A made-up failure while the SL table is written, after silver GL was already staged.
        boom = F.when(F.col("transaction_posting_date").isNotNull(), F.raise_error(F.lit("made-up failure")))
        return whole(raw, cfg, load_time, source_name).withColumn("transaction_posting_date", boom.cast("date"))

    whole = layers.cleanse.split_sl
    monkeypatch.setattr(layers.cleanse, "split_sl", failing_split)
    with pytest.raises(Exception):
        layers.load_silver(spark, store, DEFAULT_CONFIG)
    assert {n: store.version_path(n) for n in names} == before


def test_streams_chain_one_file_per_micro_batch(spark, scratch, small_dir):
    """Many micro-batches in one run, extracts arriving newest first, equal the batch results."""
    export, delta = runs.raw_gl(spark, small_dir), read_table(spark, small_dir, "gl_journal_delta")
    landing = os.path.join(scratch, "extracts")
    for b in sorted((r[0] for r in delta.select("batch_no").distinct().collect()), reverse=True):
        delta.filter(F.col("batch_no") == b).coalesce(1).write.parquet(os.path.join(landing, f"b{b}"))
    got = gl_delta.run_delta_stream(spark, TableStore(spark, f"{scratch}/j"), export, landing + "/*",
                                    max_files_per_trigger=1)
    expected = merge_plan.run_incremental_merge(TableStore(spark, f"{scratch}/ref"), export, delta)
    assert same_rows(expected, got)

    txns = read_table(spark, small_dir, "sl_transactions")
    arrivals = os.path.join(scratch, "txns")
    days = sorted(r[0] for r in txns.select(F.to_date("ingested_at").alias("d")).distinct().collect())
    for i, chunk in enumerate([days[j:j + 10] for j in range(0, len(days), 10)]):
        (txns.filter(F.to_date("ingested_at").isin(chunk)).coalesce(1)
         .write.parquet(os.path.join(arrivals, f"p{i:03d}")))
    rolled = sl_rollup.run_rollup_stream(spark, TableStore(spark, f"{scratch}/r"), arrivals + "/*",
                                         max_files_per_trigger=1)
    assert same_rows(runs.aggregate_subledger(spark, small_dir), rolled)


def test_rollup_takes_files_newest_first(spark, scratch, small_dir):
    """Each file in its own micro-batch, the latest arrivals first, then one of them again."""
    txns = read_table(spark, small_dir, "sl_transactions")
    landing, store = os.path.join(scratch, "txns"), TableStore(spark, f"{scratch}/store")
    days = sorted((r[0] for r in txns.select(F.to_date("ingested_at").alias("d")).distinct().collect()), reverse=True)
    size = -(-len(days) // 4)
    for i in range(4):
        some = txns.filter(F.to_date("ingested_at").isin(days[i * size:(i + 1) * size]))
        some.coalesce(1).write.parquet(os.path.join(landing, f"p{i}"))
    sl_rollup.run_rollup_stream(spark, store, landing + "/*", max_files_per_trigger=1)
    txns.filter(F.to_date("ingested_at").isin(days[:size])).coalesce(1).write.parquet(os.path.join(landing, "p9"))
    rolled = sl_rollup.run_rollup_stream(spark, store, landing + "/*", max_files_per_trigger=1)
    assert same_rows(runs.aggregate_subledger(spark, small_dir), rolled)


def test_streams_read_tables_of_several_files(spark, scratch, small_dir):
    for name in ("gl_journal_export", "gl_journal_delta", "bank_feed_a", "bank_feed_b", "bank_accounts", "sl_transactions"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert same_rows(runs.gl_incremental_merge(spark, small_dir), runs.gl_delta_stream_merge(spark, scratch))
    assert same_rows(runs.bank_statement_ingest(spark, small_dir), runs.bank_feed_stream_ingest(spark, scratch))
    assert same_rows(runs.aggregate_subledger(spark, small_dir), runs.sl_transactions_stream_rollup(spark, scratch))


def test_quarantine_and_mark_outlast_later_merges(spark, scratch, small_dir):
    export, delta = runs.raw_gl(spark, small_dir), read_table(spark, small_dir, "gl_journal_delta")
    keyless = delta.withColumn("document_number", F.when(~F.col("document_number").endswith("7"), F.col("document_number")))
    store = TableStore(spark, f"{scratch}/q")
    merge_plan.run_incremental_merge(store, export, keyless.filter("batch_no <= 2"))
    merge_plan.run_incremental_merge(store, export, keyless)
    mark = store.properties(merge_plan.JOURNAL)["high_water"]
    merge_plan.run_batch_replay(spark, store, export, keyless)
    assert store.properties(merge_plan.JOURNAL)["high_water"] == mark
    without = merge_plan.merge.split_delta(keyless)[1]
    assert store.read(merge_plan.QUARANTINE).count() == without.count() > 0


def test_an_unfinished_marker_leaves_the_table_readable(spark, scratch):
    store = TableStore(spark, f"{scratch}/m")
    store.publish("t", spark.range(3))
    open(f"{scratch}/m/_commits/draft-stopped", "w").close()
    assert store.read("t").count() == 3
    assert store.publish("t", spark.range(5)).count() == 5


def test_white_space_in_amounts_and_codes(spark):
    from ledgerloom.functions import amounts, codes

    row = spark.createDataFrame([("5.00\n", "\tdpcashdr000011 ")], "a string, c string").select(
        amounts.amount_text_is_valid(F.col("a")), codes.normalize_code(F.col("c"))).first()
    assert tuple(row) == (False, "DPCASHDR000011")


def _extract(spark, *rows: dict):
    return gl(spark, *rows).withColumn("extracted_at", F.lit("2026-01-02 05:00:00").cast("timestamp_ntz")).withColumn("batch_no", F.lit(1))


def test_merge_shuffles_new_lines_only(spark, scratch, monkeypatch):
    export = gl(spark, *[{"document_number": str(n)} for n in range(50)], {"document_number": "alone", "posting_date": dt.date(2025, 10, 1)})
    store = TableStore(spark, f"{scratch}/store")
    merge_plan.ensure_journal(store, export)
    shuffled, stage = [], TableStore.stage
    monkeypatch.setattr(TableStore, "stage", lambda self, name, df, **how: shuffled.append((name, df.count())) or stage(self, name, df, **how))
    delta = _extract(spark, {"document_number": "7", "je_text": "changed"}, {"document_number": "alone"})
    log = merge_plan.run_batch_replay(spark, store, export, delta)
    assert (merge_plan.JOURNAL, 2) in shuffled
    assert log.collect() == [(1, 2, 51)]
    assert store.read(merge_plan.JOURNAL).where("je_text = 'changed'").count() == 1
    # October has lost its only line.
    assert store.parts(merge_plan.JOURNAL) == ["2025-12-01"]


def test_tables_are_stored_in_little_space(spark, scratch):
    files = TableStore(spark, f"{scratch}/store").publish("ids", spark.range(10)).inputFiles()
    assert files and all(".zstd." in file for file in files)
