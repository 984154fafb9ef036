"""Every job with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

from ledgerloom import runs
from ledgerloom.oracle import oracle_queries
from tests import compare

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module")
def con(small_dir):
    return compare.duck(small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, small_dir, con, name):
    assert compare.diff(getattr(runs, name)(spark, small_dir), con, oracle_queries()[name]) == ""
