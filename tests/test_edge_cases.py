"""Hand-built rows for each cleansing, modelling and reconciliation rule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_CONFIG
from ledgerloom.operators import bank, cleanse, model, quality, reconcile, reports
from tests.rows import gl, ledger, sl, statements

D = Decimal


def silver_of(spark, *rows):
    return cleanse.silver_gl(gl(spark, *rows), DEFAULT_CONFIG)


def test_amount_text_rules(spark):
    rows = [{"amount_in_local_currency": a, "je_text": str(i)} for i, a in enumerate(
        ["1,234.50", "-1,234.50", "1.005", "0.004", None, " 3.47 ", "+5", "1614.795", "261,78", "5.", ".5", "-.005", "+1,234."])]
    out = {r.je_text: (r.amount_dr, r.amount_cr) for r in silver_of(spark, *rows).collect()}
    assert out == {"0": (D("1234.50"), None), "1": (None, D("1234.50")), "2": (D("1.01"), None),
                   "3": (None, None), "4": (None, None), "5": (D("3.47"), None), "6": (D("5.00"), None),
                   "7": (D("1614.80"), None), "8": (D("26178.00"), None), "9": (D("5.00"), None), "10": (D("0.50"), None),
                   "11": (None, D("0.01")), "12": (D("1234.00"), None)}


@pytest.mark.parametrize("text", ['"267.84', "12.50-", "(12.50)", "12345678901234567", "1.2.3", "", "abc", ".", "-.", "5.."])
def test_unreadable_amount_is_rejected(spark, text):
    raw = gl(spark, {"amount_in_local_currency": text})
    assert cleanse.silver_gl(raw).count() == 0
    assert [r.reason for r in cleanse.silver_gl_rejects(raw).collect()] == ["bad_amount"]


def test_missing_required_checked_before_amount(spark):
    raw = gl(spark, {"account": None, "amount_in_local_currency": "(1.00)"}, {"company_code": None})
    assert sorted(r.reason for r in cleanse.silver_gl_rejects(raw).collect()) == ["missing_required"] * 2


def test_clearing_status_first_match_wins(spark):
    rows = [{"cleared_open_items_symbol": s, "je_text": str(i)} for i, s in
            enumerate([None, "x cleared", "Posted Cleared", "Parked", "@5D\\QPosted@"])]
    out = {r.je_text: r.cleared_open_items_symbol for r in silver_of(spark, *rows).collect()}
    assert out == {"0": "Open", "1": "Cleared", "2": "Cleared", "3": "Parked", "4": "Posted"}


def test_document_type_label(spark):
    out = {r.document_type: r.document_type_description
           for r in silver_of(spark, {"document_type": "za"}, {"document_type": "XX"}).collect()}
    assert out == {"ZA": "Automated Journal Entry", "XX": "N/A"}


@pytest.mark.parametrize("doc,post,flag", [
    (dt.date(2025, 1, 31), dt.date(2025, 2, 1), "Yes"), (dt.date(2024, 12, 31), dt.date(2025, 1, 1), "Yes"),
    (dt.date(2025, 1, 1), dt.date(2025, 1, 31), "No"), (dt.date(2025, 2, 1), dt.date(2025, 1, 31), "No"),
    (None, dt.date(2025, 1, 31), "No")])
def test_prior_period_flag(spark, doc, post, flag):
    r = silver_of(spark, {"document_date": doc, "posting_date": post}).first()
    assert r.is_prior_period_adjustment == flag


@pytest.mark.parametrize("code,label", [
    ("DPCASHDR000011", "Reversal"), ("dpcashdr000010", "Normal"), ("DPCASHDR00001X", None),
    ("DPCASHDR000011 ", None), ("FXCONVCR001021", None), (None, None)])
def test_reversal_from_suffix(spark, code, label):
    assert silver_of(spark, {"transaction_code": code}).first().is_deposit_reversal == label


def test_sl_window_and_decoding(spark):
    raw = sl(spark,
             {"transaction_posting_date": dt.date(2020, 1, 1)}, {"transaction_posting_date": dt.date(2020, 1, 2)},
             {"transaction_posting_date": dt.date(2026, 1, 15)}, {"transaction_posting_date": dt.date(2026, 1, 16)},
             {"transaction_posting_date": None}, {"transaction_type_code": None},
             {"transaction_reversal_flag": "9", "transaction_posting_date": dt.date(2025, 5, 5)},
             {"transaction_category": "9", "transaction_posting_date": dt.date(2025, 5, 6)},
             {"transaction_total_amount": D("-5.00"), "transaction_posting_date": dt.date(2025, 5, 7)})
    kept = {r.transaction_posting_date: r for r in cleanse.silver_sl(raw).collect()}
    assert set(kept) == {dt.date(2020, 1, 2), dt.date(2026, 1, 15), dt.date(2025, 5, 5), dt.date(2025, 5, 6),
                         dt.date(2025, 5, 7)}
    assert (kept[dt.date(2025, 5, 5)].transaction_type_code, kept[dt.date(2025, 5, 5)].transaction_reversal_flag) \
        == ("DPCASHDR00001", None)
    assert kept[dt.date(2025, 5, 6)].sl_amount_dr is None and kept[dt.date(2025, 5, 6)].sl_amount_cr is None
    assert kept[dt.date(2025, 5, 7)].sl_amount_dr == D("-5.00")
    assert kept[dt.date(2020, 1, 2)].transaction_type_code == "DPCASHDR000010"
    reasons = sorted(r.reason for r in cleanse.silver_sl_rejects(raw).collect())
    assert reasons == ["bad_date", "bad_date", "bad_date", "missing_code"]


def test_dimension_keeps_clashing_suffixes(spark):
    s_sl = cleanse.silver_sl(sl(spark, {"transaction_type_code": "A", "transaction_reversal_flag": "1"},
                                {"transaction_type_code": "A1", "transaction_reversal_flag": "9"}))
    s_gl = silver_of(spark, {"transaction_code": None})
    dim = model.dim_transaction_codes(s_gl, s_sl)
    got = sorted([(r.transaction_code, r.normal_or_reversal) for r in dim.collect()], key=str)
    assert got == sorted([("A1", "Reversal"), ("A1", None)], key=str)
    conflicts = model.dim_code_conflicts(dim).first()
    assert (conflicts.dim_rows, conflicts.labels, conflicts.sources) == (2, ["Reversal"], ["SL"])


def _recon(spark, gl_rows, sl_rows):
    fact = model.fact_deposits_movement(silver_of(spark, *gl_rows) if gl_rows else silver_of(spark, {}).limit(0),
                                        cleanse.silver_sl(sl(spark, *sl_rows)) if sl_rows
                                        else cleanse.silver_sl(sl(spark, {})).limit(0))
    return reconcile.recon_deposits(fact)


def test_codes_differing_in_case_and_spaces_share_a_key(spark):
    out = _recon(spark, [{"transaction_code": "dpcashdr000010 "}], [{"transaction_type_code": " DPCASHDR00001"}])
    assert [(r.transaction_code, r.status) for r in out.collect()] == [("DPCASHDR000010", "MATCHED")]


def test_offsetting_sides_are_a_variance(spark):
    out = _recon(spark, [{"amount_in_local_currency": "10.00"}, {"amount_in_local_currency": "-10.00"}],
                 [{"transaction_total_amount": D("5.00")},
                  {"transaction_total_amount": D("5.00"), "transaction_category": "1"}]).first()
    assert out.variance == 0 and out.status == "VARIANCE"


def test_lone_zero_gl_line_is_gl_only(spark):
    out = _recon(spark, [{"amount_in_local_currency": "0.00"}], []).first()
    assert (out.gl_rows, out.sl_rows, out.gl_dr, out.status) == (1, 0, D("0.00"), "GL ONLY")


def test_swapping_sides_negates_variance(spark):
    out = _recon(spark, [{"amount_in_local_currency": "7.00"}], [{"transaction_total_amount": D("3.00")}]).first()
    assert (out.variance_dr, out.variance) == (D("-4.00"), D("-4.00"))


def test_day_with_offsetting_codes_is_not_matched(spark):
    recon = _recon(spark, [{"transaction_code": "DPCASHDR000010", "amount_in_local_currency": "10.00"},
                           {"transaction_code": "DPCASHDR000020", "amount_in_local_currency": "20.00"}],
                   [{"transaction_type_code": "DPCASHDR00001", "transaction_total_amount": D("15.00")},
                    {"transaction_type_code": "DPCASHDR00002", "transaction_total_amount": D("15.00")}])
    day = reconcile.summary_deposits(recon, "day").first()
    assert (day.variance, day.status, day.codes_matched) == (D("0.00"), "VARIANCE", 0)


def test_bank_pairs_one_to_one(spark):
    stmt = statements(spark, {"line_id": 1, "amount": D("5.00")}, {"line_id": 2, "amount": D("10.00")},
                      {"line_id": 3, "reference": None, "amount": D("7.00")},
                      {"line_id": 4, "reference": "R2", "amount": D("8.00")})
    led = ledger(spark, {"document_number": "D1", "amount": D("10.00")},
                 {"document_number": "D2", "reference": None, "amount": D("7.50")},
                 {"document_number": "D3", "reference": "R2", "amount": D("8.50")})
    out = [(r.stmt_line_id, r.gl_document_number, r.status) for r in bank.recon_bank(stmt, led).collect()]
    assert sorted(out, key=str) == sorted([(2, "D1", "MATCHED"), (1, None, "STMT ONLY"), (3, None, "STMT ONLY"),
                                           (None, "D2", "GL ONLY"), (4, "D3", "VARIANCE")], key=str)


def test_repeated_statement_line_pairs_once(spark):
    stmt = statements(spark, {"line_id": 1}, {"line_id": 1000000001})
    out = sorted((r.stmt_line_id, r.status) for r in bank.recon_bank(stmt, ledger(spark, {})).collect())
    assert out == [(1, "MATCHED"), (1000000001, "STMT ONLY")]


def test_length_rule_ignores_trailing_spaces(spark):
    raw = gl(spark, {"account": "2100101 "}, {"account": None}, {"account": "99"})
    assert sorted(str(r.account) for r in quality.dq_length(raw, "account", 7).collect()) == ["99", "None"]


def test_pattern_returns_min_of_n_and_matches(spark):
    raw = gl(spark, *[{"amount_in_local_currency": f'"{i}.00'} for i in range(3)])
    assert quality.dq_pattern(raw, "amount_in_local_currency", '"', 10, ["document_number"]).count() == 3
    assert quality.dq_pattern(raw, "amount_in_local_currency", '"', 2, ["document_number"]).count() == 2


def test_empty_input_keeps_schema(spark):
    empty = gl(spark, {}).limit(0)
    silver = cleanse.silver_gl(empty)
    assert silver.count() == 0 and len(silver.columns) == 22
    checks = {r.rule_name: r.violations for r in quality.check_bronze_gl(empty).collect()}
    assert len(checks) == 15 and set(checks.values()) == {0}


def test_timing_differences_pair_lagged_lines(spark):
    stmt = statements(spark, {"line_id": 1, "posting_date": dt.date(2025, 12, 2)},
                      {"line_id": 2, "posting_date": dt.date(2025, 12, 9), "reference": "R9"},
                      {"line_id": 3, "posting_date": dt.date(2025, 12, 20), "reference": "R5"})
    led = ledger(spark, {"document_number": "D1", "posting_date": dt.date(2025, 12, 1)},
                 {"document_number": "D9", "posting_date": dt.date(2025, 12, 1), "reference": "R9"},
                 {"document_number": "D5", "posting_date": dt.date(2025, 12, 20), "reference": "R5",
                  "amount": Decimal("11.00")})
    recon = bank.recon_bank(stmt, led)
    for hot_rows in (bank.DEFAULT_HOT_ROWS, 0):
        out = bank.bank_timing_differences(recon, 3, hot_rows=hot_rows)
        assert [(r.stmt_line_id, r.gl_document_number, r.lag_days) for r in out.collect()] == [(1, "D1", 1)]


def test_hot_groups_pair_like_cold_groups(spark):
    """Ranking a group across tasks gives the same pairs as the per-group window."""
    stmt = statements(spark, *[{"line_id": i, "reference": None if i % 3 == 0 else "R1",
                                "amount": Decimal("10.00") + (i % 2)} for i in range(1, 40)])
    led = ledger(spark, *[{"document_number": f"D{i:03d}", "reference": None if i % 4 == 0 else "R1",
                           "amount": Decimal("10.00") + (i % 3)} for i in range(1, 30)])
    cold = [tuple(r) for r in bank.recon_bank(stmt, led).collect()]
    hot = [tuple(r) for r in bank.recon_bank(stmt, led, hot_rows=0).collect()]
    assert sorted(cold, key=str) == sorted(hot, key=str)
    assert sum(1 for r in cold if r[-1] == "MATCHED") > 0


def test_ranked_groups_number_every_group_from_one(spark):
    from ledgerloom.operators.keys import ranked_groups
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id"))
    for hot_rows in (0, 10_000):
        cold, hot = ranked_groups(df, ["g"], [F.col("id")], "rn", hot_rows=hot_rows)
        rows = cold.unionByName(hot).collect()
        by_group = {}
        for r in rows:
            by_group.setdefault(r.g, []).append((r.id, r.rn))
        for pairs in by_group.values():
            pairs.sort()
            assert [rn for _, rn in pairs] == list(range(1, len(pairs) + 1))


def test_normalize_dates_tries_formats_in_order(spark):
    from ledgerloom.functions import normalize_dates
    df = spark.createDataFrame([("31/12/2025",), ("2025-12-30",), ("not a date",), (None,)], "t string")
    got = [r.d for r in df.select(normalize_dates(F.col("t"), ["dd/MM/yyyy", "yyyy-MM-dd"]).alias("d")).collect()]
    assert got == [dt.date(2025, 12, 31), dt.date(2025, 12, 30), None, None]


def test_require_fields(spark):
    raw = gl(spark, {}, {"account": None}, {"posting_date": None})
    assert cleanse.require_fields(raw).count() == 1


@pytest.mark.parametrize("hot_rows", [1, 3, 100])
def test_copies_are_counted_however_many(spark, hot_rows):
    lines = gl(spark, *[{"je_text": "five"}] * 5, *[{"je_text": None, "posting_date": None}] * 2, {"je_text": "one"}, {"je_text": "one "})
    copies = reports.dedupe_gl_lines(lines, hot_rows).select("je_text", "copies").collect()
    assert sorted(map(tuple, copies), key=str) == sorted([("five", 5), (None, 2), ("one", 1), ("one ", 1)], key=str)
