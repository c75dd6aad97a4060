"""Every customer's standing at each month end, without a look at later orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.exact import money
from cartlens.operators.rollups import customer_month_detail

LAST_MONTH = dt.date(2024, 6, 1)
MONTH_END_COLUMNS = ["customer_id", "month_end", "orders_in_month", "total_orders", "revenue", "days_since_last_order"]


def customer_month_ends(purchases: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """One row per customer and month, from the month of the first order to ``last_month``.

    ``orders_in_month`` counts the month's orders; ``total_orders``, ``revenue`` (NULL while no
    amount is known) and ``days_since_last_order`` cover all orders up to the month's last day.
    Months without orders carry the standing of the month before.  Orders without a customer
    or date count nowhere, and orders after a month's end change none of its rows.

    Running sums are taken over the months with orders only; each of these rows is then
    repeated until the next one, so that no calendar is joined.
    """
    last = F.lit(last_month).cast("date")
    active = customer_month_detail(purchases).where(F.col("customer_id").isNotNull() & (F.col("month") <= last))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.trunc(last, "month"))
    standing = active.select(
        "customer_id",
        "month",
        "n_orders",
        F.sum("n_orders").over(so_far).alias("total_orders"),
        money(F.sum("revenue").over(so_far)).alias("revenue"),
        "last_date",
        until.alias("until"),
    )
    months = standing.withColumn("at", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    month_end = F.last_day("at")
    return months.select(
        "customer_id",
        month_end.alias("month_end"),
        F.when(F.col("at") == F.col("month"), F.col("n_orders")).otherwise(0).alias("orders_in_month"),
        "total_orders",
        "revenue",
        F.datediff(month_end, "last_date").alias("days_since_last_order"),
    )


CUSTOMER_MONTH_ENDS_SQL = f"""
WITH p AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS m FROM purchases
           WHERE customer_id IS NOT NULL AND order_date < DATE '{LAST_MONTH}' + INTERVAL 1 MONTH),
f AS (SELECT customer_id, min(m) AS m FROM p GROUP BY 1),
c AS (SELECT customer_id, CAST(unnest(generate_series(m, DATE '{LAST_MONTH}', INTERVAL 1 MONTH)) AS DATE) AS m FROM f),
g AS (SELECT customer_id, m, count(*) AS n, sum(order_amount) AS r, max(order_date) AS d FROM p GROUP BY 1, 2)
SELECT c.customer_id, last_day(c.m) AS month_end, coalesce(g.n, 0) AS orders_in_month,
       CAST(sum(g.n) OVER w AS BIGINT) AS total_orders, CAST(sum(g.r) OVER w AS DECIMAL(20,2)) AS revenue,
       CAST(last_day(c.m) - max(g.d) OVER w AS INTEGER) AS days_since_last_order
FROM c LEFT JOIN g USING (customer_id, m)
WINDOW w AS (PARTITION BY c.customer_id ORDER BY c.m)
"""
