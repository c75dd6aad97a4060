"""Customer behaviour and value: top spenders, repeat buyers, order rhythm,
lifetime value and the repeat versus one-time split.

Customers are customer_id groups of the orders; all orders with a NULL
customer form one group unless a function says otherwise.  A group's order
count is its number of rows, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import sqltext as q
from cartlens.functions.exact import mean, money
from cartlens.operators.rollups import customer_month_detail, customer_rollup


def top_customers(purchases: DataFrame, shoppers: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` biggest spenders among known shoppers, with their names.

    Spend is summed per customer before the join.  Sorting is by spend
    descending (NULL first), then by the smaller id, so ties are cut the same
    way every run; ``orderBy().limit()`` plans as a bounded top-k per task.
    """
    spend = customer_rollup(purchases.where(F.col("customer_id").isNotNull())).select(
        "customer_id", F.col("revenue").alias("total_spent")
    )
    return (
        spend.join(shoppers.select("customer_id", "customer_name"), "customer_id")
        .select("customer_id", "customer_name", "total_spent")
        .orderBy(F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc())
        .limit(top_n)
    )


def repeat_customers(purchases: DataFrame, min_orders: int = 2) -> DataFrame:
    """Customer groups with at least ``min_orders`` rows.

    Per-customer results are left unsorted: a global sort of every customer is
    a full extra shuffle that a consumer can ask for when it needs one.
    """
    return (
        customer_rollup(purchases)
        .select("customer_id", F.col("n_orders").alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )


REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_count
FROM purchases GROUP BY customer_id HAVING count(*) >= 2
"""


def _is_repeat():
    return F.col("n_orders") > 1


def revenue_by_customer_type(purchases: DataFrame) -> DataFrame:
    """Revenue of repeat (more than one row) versus one-time customer groups."""
    return (
        customer_rollup(purchases)
        .groupBy(
            F.when(_is_repeat(), "repeat_customer").otherwise("one_time_customer").alias("customer_type")
        )
        .agg(money(F.sum("revenue")).alias("total_revenue"))
    )


REVENUE_BY_CUSTOMER_TYPE_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n, sum(order_amount) AS revenue
           FROM purchases GROUP BY customer_id)
SELECT CASE WHEN n > 1 THEN 'repeat_customer' ELSE 'one_time_customer' END AS customer_type,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue
FROM c GROUP BY 1
"""


def avg_days_between_orders(purchases: DataFrame) -> DataFrame:
    """Mean gap in days between a customer's consecutive orders.

    Ordered by date with NULL dates last, the non-NULL gaps telescope to
    ``(last date - first date) / (dated rows - 1)``, so no per-customer sort
    is needed.  Groups need at least two rows and one dated row; the value is
    NULL when only one row is dated.
    """
    return (
        customer_rollup(purchases)
        .where((F.col("n_orders") >= 2) & (F.col("n_dates") >= 1))
        .select(
            "customer_id",
            mean(F.datediff("last_date", "first_date"), F.col("n_dates") - 1).alias(
                "avg_days_between_orders"
            ),
        )
    )


# Written with an explicit per-customer lag, independently of the closed form.
AVG_DAYS_BETWEEN_ORDERS_SQL = f"""
WITH g AS (
  SELECT customer_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST) AS prev,
         count(*) OVER (PARTITION BY customer_id) AS n,
         count(order_date) OVER (PARTITION BY customer_id) AS n_dates
  FROM purchases
)
SELECT customer_id,
       {q.rounded('100 * sum(order_date - prev)', 'count(order_date - prev)')} AS avg_days_between_orders
FROM g WHERE n >= 2 AND n_dates >= 1
GROUP BY customer_id
"""


def customer_lifetime_value(purchases: DataFrame) -> DataFrame:
    """Order count, mean order value and total spend per customer group."""
    return (
        customer_rollup(purchases)
        .select(
            "customer_id",
            F.col("n_orders").alias("total_orders"),
            mean(F.col("revenue"), F.col("n_amounts")).alias("avg_order_value"),
            F.col("revenue").alias("lifetime_value"),
        )
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_orders,
       {q.mean_money('sum(order_amount)', 'count(order_amount)')} AS avg_order_value,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS lifetime_value
FROM purchases GROUP BY customer_id
"""


def _type_summary(purchases: DataFrame, retained: str, one_time: str) -> DataFrame:
    return (
        customer_rollup(purchases)
        .groupBy(F.when(_is_repeat(), retained).otherwise(one_time).alias("customer_type"))
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            money(F.sum("revenue")).alias("total_revenue"),
            mean(F.sum("revenue"), F.count("revenue")).alias("avg_lifetime_revenue"),
        )
    )


def retention_quality(purchases: DataFrame) -> DataFrame:
    """Count and mean lifetime revenue of retained versus one-time customers."""
    return _type_summary(purchases, "retained_customers", "one_time_customers").select(
        "customer_type", "customer_count", "avg_lifetime_revenue"
    )


_TYPE_SUMMARY_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n, sum(order_amount) AS revenue
           FROM purchases GROUP BY customer_id)
SELECT CASE WHEN n > 1 THEN '{retained}' ELSE '{one_time}' END AS customer_type,
       CAST(count(*) AS BIGINT) AS customer_count,
       {mean} AS {mean_name}{extra}
FROM c GROUP BY 1
"""

RETENTION_QUALITY_SQL = _TYPE_SUMMARY_SQL.format(
    retained="retained_customers",
    one_time="one_time_customers",
    mean=q.mean_money("sum(revenue)", "count(revenue)"),
    mean_name="avg_lifetime_revenue",
    extra="",
)


def retention_value_summary(purchases: DataFrame) -> DataFrame:
    """Customer count, mean lifetime value and revenue, retained versus one-time."""
    return _type_summary(purchases, "retained_customer", "one_time_customer").select(
        "customer_type",
        "customer_count",
        F.col("avg_lifetime_revenue").alias("avg_clv"),
        "total_revenue",
    )


RETENTION_VALUE_SUMMARY_SQL = _TYPE_SUMMARY_SQL.format(
    retained="retained_customer",
    one_time="one_time_customer",
    mean=q.mean_money("sum(revenue)", "count(revenue)"),
    mean_name="avg_clv",
    extra=", CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue",
)


def increasing_spend_customers(purchases: DataFrame) -> DataFrame:
    """Customers whose spend rose at least once from one active month to the next.

    Each customer's months are compared in ascending order, the NULL month
    last, skipping months without orders; a comparison with a NULL spend never
    counts.  The window is partitioned by customer over the month rollup, so a
    customer contributes at most one row per month to it.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("month").asc_nulls_last())
    return (
        customer_month_detail(purchases)
        .select("customer_id", (F.col("revenue") > F.lag("revenue").over(w)).alias("rose"))
        .where(F.col("rose"))
        .select("customer_id")
        .distinct()
    )


INCREASING_SPEND_CUSTOMERS_SQL = f"""
WITH m AS (
  SELECT customer_id, {q.month('order_date')} AS month, sum(order_amount) AS spend
  FROM purchases GROUP BY 1, 2
), l AS (
  SELECT customer_id, spend,
         lag(spend) OVER (PARTITION BY customer_id ORDER BY month ASC NULLS LAST) AS prev
  FROM m
)
SELECT DISTINCT customer_id FROM l WHERE spend > prev
"""


TOP_CUSTOMERS_SQL = """
SELECT s.customer_id, s.customer_name, CAST(sum(p.order_amount) AS DECIMAL(20,2)) AS total_spent
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY s.customer_id, s.customer_name
ORDER BY total_spent DESC NULLS FIRST, s.customer_id LIMIT 10
"""
