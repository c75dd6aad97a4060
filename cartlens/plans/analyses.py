"""Table-level jobs: read the stored tables under a dataset root and run one
analysis.  Each function takes ``(spark, root)`` and returns a lazy DataFrame,
so it can be collected, written or composed further.

Parameters default to the standard report values (tiers at 1,000 and
3,000, 60 idle days, top 10, a 5-point retention uplift).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import acquisition as aq
from cartlens.operators import approx as ap
from cartlens.operators import customers as cu
from cartlens.operators import dashboards as da
from cartlens.operators import follow_up as fu
from cartlens.operators import forecast as fc
from cartlens.operators import models as md
from cartlens.operators import retention as re_
from cartlens.operators import revenue as rv
from cartlens.operators import risk as rk
from cartlens.sources import tables as t

# Width of a lifetime-revenue band on the concentration curve.
DEFAULT_BAND_WIDTH = Decimal("1000.00")


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rv.total_revenue(t.purchases(spark, root))


def total_orders(spark: SparkSession, root: str) -> DataFrame:
    return rv.total_orders(t.purchases(spark, root))


def avg_order_value(spark: SparkSession, root: str) -> DataFrame:
    return rv.avg_order_value(t.purchases(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rv.monthly_revenue(t.purchases(spark, root))


def mom_growth(spark: SparkSession, root: str) -> DataFrame:
    return rv.mom_growth(t.purchases(spark, root))


def monthly_volume_aov(spark: SparkSession, root: str) -> DataFrame:
    return rv.monthly_volume_aov(t.purchases(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rv.category_revenue(t.purchase_lines(spark, root))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rv.category_monthly_revenue(t.purchase_lines(spark, root), t.purchases(spark, root))


def city_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return rv.city_revenue_share(t.purchases(spark, root), t.shoppers(spark, root))


def city_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rv.city_monthly_revenue(t.purchases(spark, root), t.shoppers(spark, root))


def top_customers(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    return cu.top_customers(t.purchases(spark, root), t.shoppers(spark, root), top_n)


def repeat_customers(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    return cu.repeat_customers(t.purchases(spark, root), min_orders)


def revenue_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    return cu.revenue_by_customer_type(t.purchases(spark, root))


def avg_days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return cu.avg_days_between_orders(t.purchases(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_lifetime_value(t.purchases(spark, root))


def retention_quality(spark: SparkSession, root: str) -> DataFrame:
    return cu.retention_quality(t.purchases(spark, root))


def retention_value_summary(spark: SparkSession, root: str) -> DataFrame:
    return cu.retention_value_summary(t.purchases(spark, root))


def increasing_spend_customers(spark: SparkSession, root: str) -> DataFrame:
    return cu.increasing_spend_customers(t.purchases(spark, root))


def order_count_funnel(spark: SparkSession, root: str) -> DataFrame:
    return re_.order_count_funnel(t.purchases(spark, root))


def early_churn(spark: SparkSession, root: str) -> DataFrame:
    return re_.early_churn(t.purchases(spark, root))


def early_churn_share(spark: SparkSession, root: str) -> DataFrame:
    return re_.early_churn_share(t.purchases(spark, root))


def retention_uplift(spark: SparkSession, root: str, uplift: Decimal = Decimal("0.05")) -> DataFrame:
    return re_.retention_uplift(t.purchases(spark, root), uplift)


def monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    return re_.monthly_retention(t.purchases(spark, root))


def retention_by_first_spend(spark: SparkSession, root: str, low=1000, high=3000) -> DataFrame:
    return re_.retention_by_first_spend(t.purchases(spark, root), low, high)


def ltv_by_first_purchase(spark: SparkSession, root: str, low=1000, high=3000) -> DataFrame:
    return re_.ltv_by_first_purchase(t.purchases(spark, root), low, high)


def first_spend_segment_summary(spark: SparkSession, root: str, low=1000, high=3000) -> DataFrame:
    return re_.first_spend_segment_summary(t.purchases(spark, root), low, high)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return re_.cohort_retention(t.purchases(spark, root))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return re_.cohort_revenue(t.purchases(spark, root))


def cohort_decay(spark: SparkSession, root: str) -> DataFrame:
    return re_.cohort_decay(t.purchases(spark, root))


def high_value_at_risk(spark: SparkSession, root: str, as_of=None, inactive_days: int = 60) -> DataFrame:
    return rk.high_value_at_risk(t.purchases(spark, root), as_of, inactive_days)


def revenue_concentration(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    return rk.revenue_concentration(t.purchases(spark, root), top_n)


def revenue_pareto(spark: SparkSession, root: str, band_width=DEFAULT_BAND_WIDTH) -> DataFrame:
    return rk.revenue_pareto(t.purchases(spark, root), band_width)


def pareto_customer_cutoff(spark: SparkSession, root: str, share=Decimal("0.80")) -> DataFrame:
    return rk.pareto_customer_cutoff(t.purchases(spark, root), share)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return da.kpi_summary(t.purchases(spark, root))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return da.monthly_kpis(t.purchases(spark, root))


def customer_scorecard(spark: SparkSession, root: str, as_of=None, low=1000, high=3000, inactive_days: int = 60) -> DataFrame:
    return da.customer_scorecard(t.purchases(spark, root), as_of, low, high, inactive_days)


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_monthly_active_customers(t.purchases(spark, root))


def approx_order_amount_quantiles(spark: SparkSession, root: str, fractions=(0.5, 0.9, 0.99)) -> DataFrame:
    return ap.approx_order_amount_quantiles(t.purchases(spark, root), fractions)


def heavy_hitter_customers(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    return ap.heavy_hitter_customers(t.purchases(spark, root), threshold)


def first_spend_ltv_correlation(spark: SparkSession, root: str) -> DataFrame:
    return md.first_spend_ltv_correlation(t.purchases(spark, root))


def ltv_first_month_regression(spark: SparkSession, root: str) -> DataFrame:
    return md.ltv_first_month_regression(t.purchases(spark, root))


def rfm_segments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return md.rfm_segments(t.purchases(spark, root), as_of)


def repeat_purchase_model(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return md.repeat_purchase_model(t.purchases(spark, root), as_of)


def churn_risk_model(spark: SparkSession, root: str, as_of=None, horizon_days: int = 90) -> DataFrame:
    return md.churn_risk_model(t.purchases(spark, root), as_of, horizon_days)


def new_vs_returning_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return aq.new_vs_returning_monthly_revenue(t.purchases(spark, root))


def signup_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    return aq.signup_to_first_order(t.purchases(spark, root), t.shoppers(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return rv.payment_method_mix(t.purchases(spark, root))


def revenue_growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    return rv.revenue_growth_drivers(t.purchases(spark, root))


def time_to_second_order(spark: SparkSession, root: str, first_day=fu.FIRST_DAY, last_day=fu.LAST_DAY) -> DataFrame:
    return fu.time_to_second_order(t.purchases(spark, root), first_day, last_day)


def first_category_follow_up(spark: SparkSession, root: str) -> DataFrame:
    return fu.first_category_follow_up(t.purchases(spark, root), t.purchase_lines(spark, root))


def customer_value_forecast(spark: SparkSession, root: str, as_of=fc.AS_OF, horizon_days: int = fc.HORIZON_DAYS) -> DataFrame:
    return fc.customer_value_forecast(t.purchases(spark, root), as_of, horizon_days)


def forecast_back_test(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_back_test(t.purchases(spark, root))


# DuckDB SQL stating what each analysis returns, over views named after the
# tables.  Used by the tests to check the Spark results independently.
ANALYSIS_SQL = {
    "total_revenue": rv.TOTAL_REVENUE_SQL,
    "total_orders": rv.TOTAL_ORDERS_SQL,
    "avg_order_value": rv.AVG_ORDER_VALUE_SQL,
    "monthly_revenue": rv.MONTHLY_REVENUE_SQL,
    "mom_growth": rv.MOM_GROWTH_SQL,
    "monthly_volume_aov": rv.MONTHLY_VOLUME_AOV_SQL,
    "category_revenue": rv.CATEGORY_REVENUE_SQL,
    "category_monthly_revenue": rv.CATEGORY_MONTHLY_REVENUE_SQL,
    "city_revenue_share": rv.CITY_REVENUE_SHARE_SQL,
    "city_monthly_revenue": rv.CITY_MONTHLY_REVENUE_SQL,
    "repeat_customers": cu.REPEAT_CUSTOMERS_SQL,
    "revenue_by_customer_type": cu.REVENUE_BY_CUSTOMER_TYPE_SQL,
    "avg_days_between_orders": cu.AVG_DAYS_BETWEEN_ORDERS_SQL,
    "customer_lifetime_value": cu.CUSTOMER_LIFETIME_VALUE_SQL,
    "retention_quality": cu.RETENTION_QUALITY_SQL,
    "retention_value_summary": cu.RETENTION_VALUE_SUMMARY_SQL,
    "increasing_spend_customers": cu.INCREASING_SPEND_CUSTOMERS_SQL,
    "order_count_funnel": re_.ORDER_COUNT_FUNNEL_SQL,
    "early_churn": re_.EARLY_CHURN_SQL,
    "early_churn_share": re_.EARLY_CHURN_SHARE_SQL,
    "retention_uplift": re_.RETENTION_UPLIFT_SQL,
    "cohort_retention": re_.COHORT_RETENTION_SQL,
    "cohort_revenue": re_.COHORT_REVENUE_SQL,
    "cohort_decay": re_.COHORT_DECAY_SQL,
    "high_value_at_risk": rk.HIGH_VALUE_AT_RISK_SQL,
    "revenue_concentration": rk.REVENUE_CONCENTRATION_SQL,
    "revenue_pareto": rk.revenue_pareto_sql(DEFAULT_BAND_WIDTH),
    "pareto_customer_cutoff": rk.PARETO_CUSTOMER_CUTOFF_SQL,
    "top_customers": cu.TOP_CUSTOMERS_SQL,
    "kpi_summary": da.KPI_SUMMARY_SQL,
    "customer_scorecard": da.CUSTOMER_SCORECARD_SQL,
    "new_vs_returning_monthly_revenue": aq.NEW_VS_RETURNING_MONTHLY_REVENUE_SQL,
    "signup_to_first_order": aq.SIGNUP_TO_FIRST_ORDER_SQL,
    "payment_method_mix": rv.PAYMENT_METHOD_MIX_SQL,
    "revenue_growth_drivers": rv.REVENUE_GROWTH_DRIVERS_SQL,
    "time_to_second_order": fu.TIME_TO_SECOND_ORDER_SQL,
    "first_category_follow_up": fu.FIRST_CATEGORY_FOLLOW_UP_SQL,
}
