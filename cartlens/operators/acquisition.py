"""Acquisition versus retention: how much of each month's revenue comes from
customers in their first month, and how quickly signups turn into orders.

These answer the question the analyses were written for: should growth come
from winning new customers or from keeping existing ones?
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import sqltext as q
from cartlens.functions.dates import month_of
from cartlens.functions.exact import mean, money, percent
from cartlens.operators.follow_up import FIRST_DAY, LAST_DAY
from cartlens.operators.rollups import customer_month_detail, customer_rollup, is_month_detail


def new_vs_returning_monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Per calendar month: customers and revenue of new versus returning customers.

    A customer is new in the month of their first dated order and returning
    in every later month.  Only non-NULL customers and dated orders count.
    returning_revenue_percent is the returning share of the two revenues.
    """
    w = Window.partitionBy("customer_id")
    cm = (
        customer_month_detail(purchases.where(F.col("customer_id").isNotNull()))
        .where(F.col("month").isNotNull())
        .select("customer_id", "month", "revenue", (F.col("month") == F.min("month").over(w)).alias("_new"))
    )
    new, ret = F.col("_new"), ~F.col("_new")
    out = cm.groupBy("month").agg(
        F.count_if(new).alias("new_customers"),
        F.count_if(ret).alias("returning_customers"),
        money(F.sum(F.when(new, F.col("revenue")))).alias("new_revenue"),
        money(F.sum(F.when(ret, F.col("revenue")))).alias("returning_revenue"),
    )
    both = F.coalesce(F.col("new_revenue"), F.lit(0)) + F.coalesce(F.col("returning_revenue"), F.lit(0))
    return out.select(
        "*",
        percent(F.coalesce(F.col("returning_revenue"), F.lit(0)), both).alias("returning_revenue_percent"),
    ).orderBy("month")


NEW_VS_RETURNING_MONTHLY_REVENUE_SQL = f"""
WITH f AS (SELECT customer_id, {q.month('min(order_date)')} AS fm FROM purchases
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
r AS (SELECT {q.month('p.order_date')} AS month, p.customer_id, p.order_amount,
             {q.month('p.order_date')} = f.fm AS is_new
      FROM purchases p JOIN f ON p.customer_id = f.customer_id WHERE p.order_date IS NOT NULL),
m AS (SELECT month, count(DISTINCT customer_id) FILTER (WHERE is_new) AS nc,
             count(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS rc,
             sum(order_amount) FILTER (WHERE is_new) AS nr, sum(order_amount) FILTER (WHERE NOT is_new) AS rr
      FROM r GROUP BY month)
SELECT month, CAST(nc AS BIGINT) AS new_customers, CAST(rc AS BIGINT) AS returning_customers,
       CAST(nr AS DECIMAL(20,2)) AS new_revenue, CAST(rr AS DECIMAL(20,2)) AS returning_revenue,
       {q.pct('coalesce(rr, 0)', 'coalesce(nr, 0) + coalesce(rr, 0)')} AS returning_revenue_percent
FROM m
"""


def signup_to_first_order(
    purchases: DataFrame, shoppers: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY
) -> DataFrame:
    """Per signup month: shoppers, how many ordered, and days from signup to first order.

    Orders dated outside ``first_day`` to ``last_day`` (whole months) are typing errors, which would
    distort the mean, and don't count.  Days are the first order minus the signup date, so they are
    negative for shoppers whose first order predates their signup (a known
    data problem that this report makes visible).  Shoppers without a signup
    date form a NULL month.
    """
    day = F.col("first_date" if is_month_detail(purchases) else "order_date")
    dated = purchases.where(F.col("customer_id").isNotNull() & day.between(F.lit(first_day), F.lit(last_day)))
    first = customer_rollup(dated).select("customer_id", "first_date")
    joined = shoppers.select("customer_id", "signup_date").join(first, "customer_id", "left")
    days = F.datediff("first_date", "signup_date")
    return (
        joined.groupBy(month_of(F.col("signup_date")).alias("signup_month"))
        .agg(
            F.count(F.lit(1)).alias("shoppers"),
            F.count("first_date").alias("ordering_shoppers"),
            mean(F.sum(days), F.count(days)).alias("avg_days_to_first_order"),
            F.count_if(days < 0).alias("ordered_before_signup"),
        )
        .orderBy(F.col("signup_month").asc_nulls_last())
    )


SIGNUP_TO_FIRST_ORDER_SQL = f"""
WITH f AS (SELECT customer_id, min(order_date) AS fd FROM purchases
           WHERE customer_id IS NOT NULL AND order_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}' GROUP BY 1),
j AS (SELECT s.signup_date, f.fd, f.fd - s.signup_date AS d FROM shoppers s LEFT JOIN f ON s.customer_id = f.customer_id)
SELECT {q.month('signup_date')} AS signup_month, CAST(count(*) AS BIGINT) AS shoppers,
       CAST(count(fd) AS BIGINT) AS ordering_shoppers,
       {q.rounded('100 * sum(d)', 'count(d)')} AS avg_days_to_first_order,
       CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) AS ordered_before_signup
FROM j GROUP BY 1
"""
