"""Laws that tie the layers together, and the error bounds of the approximate profiles."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerloom import runs
from ledgerloom.config import DEFAULT_CONFIG
from ledgerloom.operators import cleanse, profile, reconcile
from ledgerloom.sources.tables import read_table


def test_raw_rows_are_silver_plus_rejects(spark, small_dir):
    raw_gl, raw_sl = runs.raw_gl(spark, small_dir), runs.raw_sl(spark, small_dir)
    assert raw_gl.count() == cleanse.silver_gl(raw_gl).count() + cleanse.silver_gl_rejects(raw_gl).count()
    assert raw_sl.count() == cleanse.silver_sl(raw_sl).count() + cleanse.silver_sl_rejects(raw_sl).count()


def test_fact_rows_and_recon_totals(spark, small_dir):
    fact = runs.fact_deposits_movement(spark, small_dir)
    silver_sl = runs.silver_sl(spark, small_dir)
    sides = {r.source_system: r.n for r in fact.groupBy("source_system").agg(F.count("*").alias("n")).collect()}
    assert sides["SL"] == silver_sl.count()
    recon = reconcile.recon_deposits(fact)
    keyed = fact.filter(F.col("posting_date").isNotNull())
    fact_tot = keyed.agg(F.sum("gl_amount_dr"), F.sum("sl_amount_cr"), F.count("*")).first()
    recon_tot = recon.agg(F.sum("gl_dr"), F.sum("sl_cr"), F.sum(F.col("gl_rows") + F.col("sl_rows"))).first()
    assert tuple(recon_tot) == tuple(fact_tot)


def test_drill_down_sums_equal_recon_rows(spark, small_dir):
    drill = runs.recon_drill_down(spark, small_dir)
    per_key = (drill.groupBy("posting_date", F.upper(F.trim(F.coalesce("gl_transaction_code", "sl_transaction_code")))
                             .alias("transaction_code"))
               .agg(F.sum(F.coalesce("gl_amount_dr", F.lit(0))).alias("drill_gl_dr")))
    recon = runs.recon_deposits(spark, small_dir).filter(F.col("status") != "MATCHED")
    bad = per_key.join(recon, ["posting_date", "transaction_code"], "full").filter(
        F.col("drill_gl_dr").isNull() | F.col("gl_dr").isNull() | (F.col("drill_gl_dr") != F.col("gl_dr")))
    assert bad.count() == 0


def test_every_bank_line_once(spark, small_dir):
    rb = runs.recon_bank(spark, small_dir)
    stmt = runs.bank_statement_ingest(spark, small_dir)
    ids = rb.filter(F.col("stmt_line_id").isNotNull()).groupBy("stmt_line_id").count()
    assert ids.filter("count > 1").count() == 0 and ids.count() == stmt.count()
    assert rb.filter(F.col("gl_document_number").isNotNull()).count() == runs.bank_ledger_lines(spark, small_dir).count()


def test_keys_are_gap_free(spark, small_dir):
    keys = runs.recon_deposit_keys(spark, small_dir)
    n = keys.count()
    assert keys.agg(F.min("recon_key"), F.max("recon_key"), F.count_distinct("recon_key")).first() == (1, n, n)
    ordered = [(r.posting_date, r.transaction_code) for r in keys.orderBy("recon_key").collect()]
    assert ordered == sorted(ordered)


def test_column_profile_within_bounds(spark, small_dir):
    raw = read_table(spark, small_dir, "gl_journal_export")
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns]).first().asDict()
    for r in profile.column_profile(raw).collect():
        assert r.non_null + r.nulls == raw.count()
        assert abs(r.approx_distinct - exact[r.column_name]) <= max(1, 0.05 * exact[r.column_name])


def test_hot_keys_are_the_top_accounts(spark, small_dir):
    raw = read_table(spark, small_dir, "gl_journal_export")
    exact = Counter(r.account for r in raw.select("account").collect() if r.account is not None)
    got = {r.account: r.approx_lines for r in profile.hot_keys(raw, "account", 10).collect()}
    kth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(got) == min(10, len(exact))
    assert all(exact[a] == n and n >= kth for a, n in got.items())


def test_quantiles_within_one_percent_rank(spark, small_dir):
    silver = runs.silver_gl(spark, small_dir)
    got = {r.transaction_code: r for r in profile.amount_quantiles(silver, DEFAULT_CONFIG).collect()}
    lines = (runs.fact_deposits_movement(spark, small_dir).filter(F.col("source_system") == "GL")
             .select(F.upper(F.trim("gl_transaction_code")).alias("c"),
                     F.coalesce("gl_amount_dr", "gl_amount_cr").alias("a"))
             .filter(F.col("a").isNotNull()).collect())
    groups = {}
    for r in lines:
        groups.setdefault(r.c, []).append(r.a)
    assert set(groups) == set(got)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        assert got[code].lines == n
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n) + 1


def test_bank_pairing_with_all_groups_hot_matches(spark, small_dir):
    from ledgerloom.operators import bank
    stmt, led = runs._statements(spark, small_dir), runs._ledger_bank_lines(spark, small_dir)
    cold = Counter(map(tuple, bank.recon_bank(stmt, led).collect()))
    hot = Counter(map(tuple, bank.recon_bank(stmt, led, hot_rows=0).collect()))
    assert cold == hot


def test_pattern_rows_come_from_matching_lines(spark, data_root):
    source = f"{data_root}/sf0.01"
    raw = read_table(spark, source, "gl_journal_export")
    matching = Counter((r.document_number, r.amount_in_local_currency) for r in
                       raw.filter(F.col("amount_in_local_currency").contains('"')).collect())
    shown = Counter(map(tuple, runs.dq_pattern(spark, source).collect()))
    assert sum(shown.values()) == min(10, sum(matching.values()))
    assert all(matching[k] >= n for k, n in shown.items())
