"""Approximate figures for fast dashboards over large order histories.

Distinct counts and quantiles use Spark's mergeable sketches, so each task summarises its
rows in bounded memory and only the small sketches are shuffled: HyperLogLog++ for
distinct counts and the Greenwald-Khanna style summary behind ``percentile_approx`` for
quantiles.  Heavy hitters are exact: one count per customer, partial before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import month_of
from cartlens.functions.exact import attach, exact_decimal
from cartlens.operators.rollups import is_month_detail
from cartlens.plans.storage import materialize

# Relative standard deviation of the distinct-count sketch.  At 1% about 95%
# of estimates fall within 2% of the truth, well inside a 5% allowance.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: the rank error is at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_customers(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL customers per calendar month (NULL month included)."""
    rows = purchases if is_month_detail(purchases) else purchases.select(
        "customer_id", month_of(F.col("order_date")).alias("month")
    )
    return (
        rows.groupBy("month")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def approx_order_amount_quantiles(
    purchases: DataFrame, fractions=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of the non-NULL order amounts, one row per fraction.

    Each value is an amount that occurs in the data.  With no amount at all,
    every fraction gets a NULL value.
    """
    qs = [float(f) for f in fractions]
    summary = purchases.agg(
        F.percentile_approx("order_amount", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v")
    )
    pairs = F.array(
        *[
            F.struct(F.lit(q).alias("quantile"), F.element_at("_v", i + 1).alias("order_amount"))
            for i, q in enumerate(qs)
        ]
    )
    return summary.select(F.inline(pairs)).select(
        "quantile", F.col("order_amount").cast("decimal(10,2)").alias("order_amount")
    )


def heavy_hitter_customers(purchases: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Customer groups holding at least ``threshold`` of all order rows.

    Orders are counted exactly per customer (the NULL customer is one group), in
    one pass with partial sums per task.  The threshold is compared as a decimal,
    so a group that holds exactly that share is reported.
    """
    counts = materialize(purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("estimated_orders")))
    total = counts.agg(F.sum("estimated_orders").cast("decimal(20,0)").alias("n"))
    return (
        attach(counts, total)
        .where(F.col("estimated_orders") >= exact_decimal(threshold, 12, 10) * F.col("_g.n"))
        .select("customer_id", "estimated_orders")
        .orderBy(F.col("estimated_orders").desc(), F.col("customer_id").asc_nulls_last())
    )
