"""Shared summaries that most analyses start from.

``customer_rollup`` is one row per customer_id group and
``customer_month_rollup`` one row per customer and calendar month.  Both are
plain grouped aggregations: Spark aggregates partially before the shuffle, so a
single customer holding a large share of all orders (a guest account, say)
costs one partial row per input partition, not one task full of raw rows.

``customer_profile`` folds the month rollup into one row per customer, with the
spend of the first calendar month, so the first-spend analyses need no join
back to the orders.

NULL customer ids form one group, as in a SQL ``GROUP BY``.

Every analysis built on these rollups accepts either the order rows or their
customer-month detail (``customer_month_detail``, as written once by the
analysis suite).  Starting from the written detail, a run of many analyses
scans and shuffles the orders once instead of once per analysis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import month_of
from cartlens.functions.exact import money

CUSTOMER_ROLLUP_COLUMNS = [
    "customer_id",
    "n_orders",
    "n_amounts",
    "n_dates",
    "revenue",
    "first_date",
    "last_date",
]
MONTH_DETAIL_COLUMNS = [
    "customer_id",
    "month",
    "n_orders",
    "n_amounts",
    "revenue",
    "first_date",
    "last_date",
]
CUSTOMER_MONTH_ROLLUP_COLUMNS = [
    "customer_id",
    "month",
    "n_orders",
    "revenue",
    "first_date",
    "last_date",
]


def customer_rollup(purchases: DataFrame) -> DataFrame:
    """One row per customer_id group of ``purchases``.

    n_orders counts rows (repeats and NULL amounts included), n_amounts and
    n_dates count non-NULL amounts and dates, revenue is the exact sum of the
    amounts, first_date and last_date the earliest and latest non-NULL date.
    """
    if is_month_detail(purchases):
        return customer_profile(purchases).select(*CUSTOMER_ROLLUP_COLUMNS)
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("order_amount").alias("n_amounts"),
        F.count("order_date").alias("n_dates"),
        money(F.sum("order_amount")).alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def is_month_detail(df: DataFrame) -> bool:
    """Whether ``df`` is a customer-month detail rather than order rows."""
    return set(MONTH_DETAIL_COLUMNS) <= set(df.columns) and "order_amount" not in df.columns


def month_totals(df: DataFrame) -> DataFrame:
    """Per calendar month: revenue, order rows and non-NULL amounts."""
    if is_month_detail(df):
        return df.groupBy("month").agg(
            money(F.sum("revenue")).alias("revenue"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_amounts").alias("n_amounts"),
        )
    return df.groupBy(month_of(F.col("order_date")).alias("month")).agg(
        money(F.sum("order_amount")).alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count("order_amount").alias("n_amounts"),
    )


def grand_totals(df: DataFrame) -> DataFrame:
    """One row: revenue, order rows and non-NULL amounts over all orders."""
    if is_month_detail(df):
        return df.agg(
            money(F.sum("revenue")).alias("revenue"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).cast("long").alias("n_orders"),
            F.coalesce(F.sum("n_amounts"), F.lit(0)).cast("long").alias("n_amounts"),
        )
    return df.agg(
        money(F.sum("order_amount")).alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count("order_amount").alias("n_amounts"),
    )


def customer_month_detail(purchases: DataFrame) -> DataFrame:
    """Customer-month rollup with the extra n_amounts count used for means.

    NULL dates form one NULL month per customer.  A detail passed in is
    returned as it is.
    """
    if is_month_detail(purchases):
        return purchases.select(*MONTH_DETAIL_COLUMNS)
    return purchases.groupBy("customer_id", month_of(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("order_amount").alias("n_amounts"),
        money(F.sum("order_amount")).alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def customer_month_rollup(purchases: DataFrame) -> DataFrame:
    """One row per customer_id group and calendar month of order_date."""
    return customer_month_detail(purchases).select(*CUSTOMER_MONTH_ROLLUP_COLUMNS)


def customer_profile(month_detail: DataFrame) -> DataFrame:
    """Fold a customer-month rollup into one row per customer.

    Gives the customer rollup's columns plus first_month (earliest non-NULL
    month) and first_month_spend (revenue of that month, NULL when the month's
    amounts are all NULL or the customer has no dated order).
    """
    m = F.col("month")
    return month_detail.groupBy("customer_id").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_amounts").alias("n_amounts"),
        F.sum(F.when(m.isNotNull(), F.col("n_orders")).otherwise(F.lit(0))).alias("n_dates"),
        money(F.sum("revenue")).alias("revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min(m).alias("first_month"),
        # min_by skips rows whose ordering value (the month) is NULL and keeps
        # a NULL revenue when that is the first month's value.
        F.min_by("revenue", m).alias("first_month_spend"),
    )


def spend_tier(spend: Column, low, high, labels: tuple[str, str, str]) -> Column:
    """Tier of a first-month spend: below ``low``, ``low``..``high`` inclusive, else.

    A NULL spend falls in the last tier, as a searched CASE would put it.
    """
    low_label, mid_label, high_label = labels
    return (
        F.when(spend < F.lit(low), F.lit(low_label))
        .when(spend.between(F.lit(low), F.lit(high)), F.lit(mid_label))
        .otherwise(F.lit(high_label))
    )
