"""What happens after a customer's first order: how soon they come back, and for what."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import sqltext as q
from cartlens.functions.exact import percent

FIRST_DAY, LAST_DAY = dt.date(2022, 1, 1), dt.date(2024, 6, 30)


def time_to_second_order(purchases: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Chance that a new customer has ordered again within so many days of the first order.

    A customer starts on the first order date between ``first_day`` and ``last_day`` and
    returns on the next later one.  Customers who started recently could not be watched for
    long: they count as ``at_risk`` only for the days that have passed, and the shares of each
    day multiply (the Kaplan-Meier estimate), so they don't pass for lost.

    One row per number of ``days`` after which somebody returned.
    """
    days = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").between(F.lit(first_day), F.lit(last_day)))
        .select("customer_id", "order_date")
        .distinct()
    )
    # Only each customer's first two dates leave the sort.
    in_order = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
    start, second = F.min("order_date"), F.max("order_date")
    watched = (
        days.withColumn("_n", in_order)
        .where("_n <= 2")
        .groupBy("customer_id")
        .agg((second > start).alias("back"), F.datediff(F.when(second > start, second).otherwise(F.lit(last_day)), start).alias("days"))
    )
    # From here on there is one row per number of days.
    later = Window.orderBy(F.desc("days"))
    sooner = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        watched.groupBy("days")
        .agg(F.count_if("back").alias("returned"), F.count("*").alias("_left"))
        .withColumn("at_risk", F.sum("_left").over(later))
        .where("returned > 0")
        .select("days", "at_risk", "returned", (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(sooner)).alias("returned_share"))
    )


TIME_TO_SECOND_ORDER_SQL = f"""
WITH p AS (SELECT customer_id, order_date AS d FROM purchases
           WHERE customer_id IS NOT NULL AND order_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'),
s AS (SELECT customer_id, min(d) AS start FROM p GROUP BY 1),
b AS (SELECT s.customer_id, s.start, min(p.d) - s.start AS back
      FROM s LEFT JOIN p ON p.customer_id = s.customer_id AND p.d > s.start GROUP BY s.customer_id, s.start),
e AS (SELECT DISTINCT back AS days FROM b WHERE back IS NOT NULL),
r AS (SELECT e.days, count(*) AS at_risk, count(*) FILTER (WHERE b.back = e.days) AS returned
      FROM e JOIN b ON (b.back IS NULL OR b.back >= e.days) AND b.start + CAST(e.days AS INTEGER) <= DATE '{LAST_DAY}' GROUP BY e.days)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share
FROM r
"""


def first_category_follow_up(purchases: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """What customers buy later, by the category of their first purchase, and how many never return.

    ``first_category`` was bought on the day of a customer's first order, ``later_category``
    on any later day; it is NULL for customers without a later order.  A category can follow
    itself.  ``buyers`` are customers, each once, and ``buyers_percent`` is their share of all
    ``first_buyers`` of that category.  Customers who return for orders without lines count
    among the first buyers only.

    Categories are compared without surrounding white space and letter case; blank ones, and
    orders without a customer or date, drop out.
    """
    orders = purchases.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("order_id", "customer_id", "order_date")
    category = F.lower(F.regexp_replace("product_category", r"(?U)^\s+|\s+$", ""))
    lines = purchase_lines.select("order_id", category.alias("category")).where("category <> ''").distinct()
    span = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_day"), (F.max("order_date") > F.min("order_date")).alias("back"))
    # One row per customer and category before any join by customer.
    bought = (
        lines.join(orders.distinct(), "order_id")
        .groupBy("customer_id", "category")
        .agg(F.min("order_date").alias("since"), F.max("order_date").alias("until"))
        .join(span, "customer_id")
    )
    first = bought.where("since = first_day").select("customer_id", "back", F.col("category").alias("first_category"))
    later = bought.where("until > first_day").select("customer_id", F.col("category").alias("later_category"))
    pairs = first.where("back").join(later, "customer_id").select("first_category", "later_category")
    lost = first.where("NOT back").select("first_category", F.lit(None).cast("string").alias("later_category"))
    sizes = first.groupBy("first_category").agg(F.count("*").alias("first_buyers"))
    return (
        pairs.unionByName(lost)
        .groupBy("first_category", "later_category")
        .agg(F.count("*").alias("buyers"))
        .join(sizes, "first_category")
        .select("first_category", "later_category", "first_buyers", "buyers", percent(F.col("buyers"), F.col("first_buyers")).alias("buyers_percent"))
    )


FIRST_CATEGORY_FOLLOW_UP_SQL = f"""
WITH o AS (SELECT order_id, customer_id, order_date,
                  min(order_date) OVER (PARTITION BY customer_id) AS first_day, max(order_date) OVER (PARTITION BY customer_id) AS last_day
           FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
l AS (SELECT o.*, lower(regexp_replace(product_category, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS category
      FROM o JOIN purchase_lines USING (order_id)),
f AS (SELECT DISTINCT customer_id, category, last_day > first_day AS back FROM l WHERE category <> '' AND order_date = first_day),
s AS (SELECT DISTINCT customer_id, category FROM l WHERE category <> '' AND order_date > first_day),
p AS (SELECT f.category AS a, s.category AS b FROM f JOIN s USING (customer_id)
      UNION ALL SELECT category, NULL FROM f WHERE NOT back),
n AS (SELECT category AS a, count(*) AS first_buyers FROM f GROUP BY 1)
SELECT a AS first_category, b AS later_category, first_buyers, count(*) AS buyers, {q.pct('count(*)', 'first_buyers')} AS buyers_percent
FROM p JOIN n USING (a) GROUP BY a, b, first_buyers
"""
