"""Plan shapes: no Python evaluation, no Cartesian products, no shuffle in silver, pushdown reaches the scan."""

import pytest

from ledgerloom import runs


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        utils = spark.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
        return utils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", ["recon_of", "_recon_bank", "subledger_feed_check", "approx_column_profile",
                                  "gl_lines_labelled", "_dim", "bank_timing_differences", "recon_drill_down"])
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = plan_of(getattr(runs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_silver_has_no_shuffle_and_pushes_filters(spark, small_dir):
    plan = plan_of(runs.silver_gl_of(spark, small_dir))
    assert "Exchange" not in plan
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all(f"IsNotNull({c})" in pushed[0] for c in ("company_code", "posting_date", "account"))
    sl = plan_of(runs.silver_sl_of(spark, small_dir))
    assert "Exchange" not in sl and "GreaterThan(transaction_posting_date" in sl


def test_recon_aggregates_partially_before_shuffle(spark, small_dir):
    plan = plan_of(runs.recon_of(spark, small_dir))
    assert plan.count("HashAggregate") >= 2


def test_bank_pairing_is_not_python_or_cartesian_after_materialising(spark, small_dir):
    plan = plan_of(runs._recon_bank(spark, small_dir))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
