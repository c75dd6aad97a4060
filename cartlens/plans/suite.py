"""Run every analysis over the stored tables and write each result to its own folder.

The orders are aggregated once into the customer-month detail, which is
written out and read back; every order analysis then starts from that much
smaller table instead of scanning and shuffling the orders again.  It is kept
on the executors' disks with all months of a customer together and in order, so
that analyses by customer need no shuffle or sort of their own.  Only the
figures that need single orders (amount quantiles, order-level heavy hitters)
and the line analyses read the raw tables.

The analyses are independent, so their writes run as concurrent Spark jobs
from a small thread pool; the scheduler interleaves their tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import acquisition as aq
from cartlens.operators import approx as ap
from cartlens.operators import customers as cu
from cartlens.operators import dashboards as da
from cartlens.operators import follow_up as fu
from cartlens.operators import forecast as fc
from cartlens.operators import history as hi
from cartlens.operators import models as md
from cartlens.operators import retention as re_
from cartlens.operators import revenue as rv
from cartlens.operators import risk as rk
from cartlens.operators.rollups import customer_month_detail
from cartlens.plans.analyses import DEFAULT_BAND_WIDTH
from cartlens.plans.storage import run_folder
from cartlens.sources import tables as t


def suite(facts: DataFrame, purchases: DataFrame, shoppers: DataFrame, lines: DataFrame, as_of=None) -> dict[str, Callable[[], DataFrame]]:
    """Every analysis, as thunks over the month detail ``facts`` and the raw tables."""
    return {
        "total_revenue": lambda: rv.total_revenue(facts),
        "total_orders": lambda: rv.total_orders(facts),
        "avg_order_value": lambda: rv.avg_order_value(facts),
        "monthly_revenue": lambda: rv.monthly_revenue(facts),
        "mom_growth": lambda: rv.mom_growth(facts),
        "monthly_volume_aov": lambda: rv.monthly_volume_aov(facts),
        "category_revenue": lambda: rv.category_revenue(lines),
        "category_monthly_revenue": lambda: rv.category_monthly_revenue(lines, purchases),
        "city_revenue_share": lambda: rv.city_revenue_share(facts, shoppers),
        "city_monthly_revenue": lambda: rv.city_monthly_revenue(facts, shoppers),
        "top_customers": lambda: cu.top_customers(facts, shoppers),
        "repeat_customers": lambda: cu.repeat_customers(facts),
        "revenue_by_customer_type": lambda: cu.revenue_by_customer_type(facts),
        "avg_days_between_orders": lambda: cu.avg_days_between_orders(facts),
        "customer_lifetime_value": lambda: cu.customer_lifetime_value(facts),
        "retention_quality": lambda: cu.retention_quality(facts),
        "retention_value_summary": lambda: cu.retention_value_summary(facts),
        "increasing_spend_customers": lambda: cu.increasing_spend_customers(facts),
        "order_count_funnel": lambda: re_.order_count_funnel(facts),
        "early_churn": lambda: re_.early_churn(facts),
        "early_churn_share": lambda: re_.early_churn_share(facts),
        "retention_uplift": lambda: re_.retention_uplift(facts),
        "monthly_retention": lambda: re_.monthly_retention(facts),
        "retention_by_first_spend": lambda: re_.retention_by_first_spend(facts),
        "ltv_by_first_purchase": lambda: re_.ltv_by_first_purchase(facts),
        "first_spend_segment_summary": lambda: re_.first_spend_segment_summary(facts),
        "cohort_retention": lambda: re_.cohort_retention(facts),
        "cohort_revenue": lambda: re_.cohort_revenue(facts),
        "cohort_decay": lambda: re_.cohort_decay(facts),
        "high_value_at_risk": lambda: rk.high_value_at_risk(facts, as_of),
        "revenue_concentration": lambda: rk.revenue_concentration(facts),
        "revenue_pareto": lambda: rk.revenue_pareto(facts, DEFAULT_BAND_WIDTH),
        "pareto_customer_cutoff": lambda: rk.pareto_customer_cutoff(facts),
        "kpi_summary": lambda: da.kpi_summary(facts),
        "monthly_kpis": lambda: da.monthly_kpis(facts),
        "customer_scorecard": lambda: da.customer_scorecard(facts, as_of),
        "approx_monthly_active_customers": lambda: ap.approx_monthly_active_customers(facts),
        "approx_order_amount_quantiles": lambda: ap.approx_order_amount_quantiles(purchases),
        "heavy_hitter_customers": lambda: ap.heavy_hitter_customers(purchases),
        "first_spend_ltv_correlation": lambda: md.first_spend_ltv_correlation(facts),
        "ltv_first_month_regression": lambda: md.ltv_first_month_regression(facts),
        "rfm_segments": lambda: md.rfm_segments(facts, as_of or md.latest_past_date(purchases)),
        "repeat_purchase_model": lambda: md.repeat_purchase_model(purchases, as_of),
        "churn_risk_model": lambda: md.churn_risk_model(purchases, as_of),
        "new_vs_returning_monthly_revenue": lambda: aq.new_vs_returning_monthly_revenue(facts),
        "signup_to_first_order": lambda: aq.signup_to_first_order(facts, shoppers),
        "payment_method_mix": lambda: rv.payment_method_mix(purchases),
        "revenue_growth_drivers": lambda: rv.revenue_growth_drivers(facts),
        "time_to_second_order": lambda: fu.time_to_second_order(purchases),
        "first_category_follow_up": lambda: fu.first_category_follow_up(purchases, lines),
        "customer_month_ends": lambda: hi.customer_month_ends(facts),
        "customer_value_forecast": lambda: fc.customer_value_forecast(purchases),
    }


def by_customer(facts: DataFrame) -> DataFrame:
    """The month detail dealt by customer and sorted by month, kept on disk until it is unpersisted."""
    return facts.repartition("customer_id").sortWithinPartitions("customer_id", F.col("month").asc_nulls_last()).persist(StorageLevel.DISK_ONLY)


def run_analysis_suite(
    spark: SparkSession, root: str, out: str | None = None, as_of=None, parallelism: int = 8
) -> DataFrame:
    """Write every analysis of the tables under ``root`` to ``out/<analysis>``.

    Returns one row per analysis: its name, output folder and row count.
    """
    out = (out or run_folder(spark, "analysis-suite")).rstrip("/")
    purchases = t.purchases(spark, root)
    facts_path = f"{out}/_customer_month_detail"
    customer_month_detail(purchases).write.parquet(facts_path)
    facts = by_customer(spark.read.parquet(facts_path))
    # Plans made before the rows are in place would not know how they are dealt.
    facts.count()
    jobs = suite(facts, purchases, t.shoppers(spark, root), t.purchase_lines(spark, root), as_of)

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str, int]:
        name, build = item
        path = f"{out}/{name}"
        build().write.parquet(path)
        return name, path, spark.read.parquet(path).count()

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            written = list(pool.map(write, jobs.items()))
    finally:
        facts.unpersist()
    return spark.createDataFrame(written, "analysis string, path string, row_count long")
