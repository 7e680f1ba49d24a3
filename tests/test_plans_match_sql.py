"""Tests that every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from gridmetrics.plans.catalog import all_plans
from tests.support.files import run_sql
from tests.support.frames import assert_same_rows

PLANS = {name: plan for name, plan in all_plans().items() if plan.sql}


@pytest.mark.parametrize("name", PLANS)
def test_result_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(PLANS[name].sql, data_dir)
    assert len(expected) > 0
    assert_same_rows(PLANS[name].run(spark, data_dir), expected)
