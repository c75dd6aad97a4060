"""Physical plans keep the work distributed and inside the JVM."""

from __future__ import annotations

import re

import pytest

from cartlens.plans import analyses, validation
from tests.conftest import data_dir

NAMES = [
    "total_revenue", "monthly_revenue", "mom_growth", "city_revenue_share", "top_customers",
    "customer_lifetime_value", "monthly_retention", "retention_by_first_spend", "cohort_retention",
    "high_value_at_risk", "revenue_concentration", "kpi_summary", "customer_scorecard",
    "approx_monthly_active_customers", "heavy_hitter_customers",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(analyses, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_customers_is_bounded_top_k(spark):
    assert "TakeOrderedAndProject" in _plan(analyses.top_customers(spark, data_dir("sf0.001")))


def test_concentration_ranks_no_window(spark):
    plan = _plan(analyses.revenue_concentration(spark, data_dir("sf0.001")))
    assert "Window" not in plan and "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(analyses.total_revenue(spark, data_dir("sf0.001")))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["order_amount:decimal(10,2)"]
    plan = _plan(validation.orphan_purchases(spark, data_dir("sf0.001")))
    assert "IsNotNull(customer_id)" in plan
