"""Analyses give the same rows from the customer-month detail as from the
order rows, and the suite writes every analysis."""

from __future__ import annotations

import tempfile

import pytest

from cartlens.operators.rollups import customer_month_detail
from cartlens.plans import suite
from cartlens.sources import tables as t
from tests.compare import rows_of_spark
from tests.conftest import data_dir

RAW_ONLY = {
    "approx_order_amount_quantiles",
    "heavy_hitter_customers",
    "category_revenue",
    "category_monthly_revenue",
    "payment_method_mix",
    "repeat_purchase_model",
    "churn_risk_model",
}
APPROXIMATE = {"approx_monthly_active_customers"}


@pytest.fixture(scope="module")
def inputs(spark):
    folder = data_dir("odd")
    purchases = t.purchases(spark, folder)
    facts = customer_month_detail(purchases).cache()
    return folder, purchases, facts


@pytest.mark.parametrize(
    "name",
    sorted(set(suite.suite(None, None, None, None)) - RAW_ONLY - APPROXIMATE),
)
def test_same_from_month_detail(spark, inputs, name):
    folder, purchases, facts = inputs
    shoppers, lines = t.shoppers(spark, folder), t.purchase_lines(spark, folder)
    as_of = "2024-07-01"
    from_facts = suite.suite(facts, purchases, shoppers, lines, as_of)[name]()
    from_rows = suite.suite(purchases, purchases, shoppers, lines, as_of)[name]()
    assert rows_of_spark(from_facts) == rows_of_spark(from_rows)


def test_suite_writes_every_analysis(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="suite-") + "/run"
    summary = suite.run_analysis_suite(spark, folder, out, as_of="2024-07-01").collect()
    assert {r.analysis for r in summary} == set(suite.suite(None, None, None, None))
    assert all(r.path.startswith(out) for r in summary)
    assert next(r.row_count for r in summary if r.analysis == "kpi_summary") == 1


@pytest.mark.parametrize("name", ["customer_lifetime_value", "avg_days_between_orders", "increasing_spend_customers", "customer_month_ends"])
def test_analyses_by_customer_need_no_shuffle(spark, inputs, name):
    kept = suite.by_customer(inputs[2])
    kept.count()
    plan = suite.suite(kept, inputs[1], None, None, "2024-07-01")[name]()._jdf.queryExecution().executedPlan().toString()
    # What stands below the kept rows has run already.
    assert "Exchange" not in plan.split("InMemoryRelation")[0]
    kept.unpersist()
