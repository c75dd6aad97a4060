"""Contribution, risk and return: at-risk high-value customers, revenue
concentration, the concentration curve and the Pareto cut-off.

Global figures (a mean, a total, the n-th largest revenue) are attached to
per-customer rows as scalar subqueries: Spark computes each once as a single
value, so no row is paired with more than one other.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartlens.functions import sqltext as q
from cartlens.functions.exact import attach, exact_decimal, money, percent
from cartlens.operators.rollups import customer_rollup
from cartlens.operators.running import running_totals
from cartlens.plans.storage import materialize

BAND = DecimalType(30, 2)


def with_at_risk(cr: DataFrame, as_of=None, inactive_days: int = 60) -> DataFrame:
    """Add ``_idle`` (days since the last dated order) and ``_at_risk`` to a customer rollup.

    At risk means revenue above the mean group revenue and idle for more than
    ``inactive_days``.  The mean is over groups with a non-NULL revenue;
    ``revenue > sum / count`` is tested as ``revenue * count > sum`` so no
    division is rounded.  ``as_of`` is a date, a ``YYYY-MM-DD`` string or None
    for the current date.
    """
    totals = cr.agg(F.sum("revenue").alias("s"), F.count("revenue").alias("c"))
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    idle = F.datediff(day, F.col("last_date"))
    above = F.col("revenue") * F.col("_g.c") > F.col("_g.s")
    return (
        attach(cr, totals)
        .withColumn("_idle", idle)
        .withColumn("_at_risk", F.coalesce(above & (F.col("_idle") > inactive_days), F.lit(False)))
        .drop("_g")
    )


def high_value_at_risk(purchases: DataFrame, as_of=None, inactive_days: int = 60) -> DataFrame:
    """Customers above the mean lifetime revenue idle for more than ``inactive_days``.

    Days are counted from the latest dated order to ``as_of`` (default today);
    groups without a dated order never qualify.
    """
    flagged = with_at_risk(materialize(customer_rollup(purchases)), as_of, inactive_days)
    return flagged.where(F.col("_at_risk")).select(
        "customer_id",
        F.col("revenue").alias("lifetime_revenue"),
        F.col("_idle").cast("int").alias("days_since_last_order"),
    )


HIGH_VALUE_AT_RISK_SQL = """
WITH c AS (SELECT customer_id, sum(order_amount) AS revenue, max(order_date) AS last_date
           FROM purchases GROUP BY customer_id),
m AS (SELECT avg(revenue) AS mean_revenue, sum(revenue) AS s, count(revenue) AS n FROM c)
SELECT customer_id, CAST(revenue AS DECIMAL(20,2)) AS lifetime_revenue,
       CAST(current_date - last_date AS INTEGER) AS days_since_last_order
FROM c, m
WHERE revenue * n > s AND current_date - last_date > 60
"""


def revenue_concentration(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Revenue of the customer groups ranked ``top_n`` or better, ties included.

    Ranking is by revenue descending with NULL first; equal revenues share a
    rank.  A group ranks within ``top_n`` exactly when its revenue is at least
    the ``top_n``-th largest value, so the cut is found with a bounded top-k
    (``orderBy().limit()``) instead of ranking every customer in one task.
    Column names keep "top_10" whatever ``top_n`` is.
    """
    return concentration(materialize(customer_rollup(purchases).select("revenue")), top_n)


def concentration(cr: DataFrame, top_n: int = 10) -> DataFrame:
    """``revenue_concentration`` over a customer rollup (one revenue per group).

    The rollup feeds both the cut and the sums, so callers pass a
    materialized one.
    """
    cut = cr.orderBy(F.col("revenue").desc_nulls_first()).limit(top_n).agg(F.min("revenue").alias("t"))
    t = F.col("_g.t")
    included = F.col("revenue").isNull() | (t.isNotNull() & (F.col("revenue") >= t))
    return attach(cr, cut).agg(
        money(F.sum(F.when(included, F.col("revenue")))).alias("top_10_revenue"),
        money(F.sum("revenue")).alias("total_revenue"),
    ).select(
        "top_10_revenue",
        "total_revenue",
        percent(F.col("top_10_revenue"), F.col("total_revenue")).alias("top_10_revenue_percent"),
    )


REVENUE_CONCENTRATION_SQL = f"""
WITH c AS (SELECT customer_id, sum(order_amount) AS revenue FROM purchases GROUP BY customer_id),
r AS (SELECT revenue, rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS rk FROM c),
s AS (SELECT sum(revenue) FILTER (WHERE rk <= 10) AS top, sum(revenue) AS total FROM r)
SELECT CAST(top AS DECIMAL(20,2)) AS top_10_revenue, CAST(total AS DECIMAL(20,2)) AS total_revenue,
       {q.pct('top', 'total')} AS top_10_revenue_percent
FROM s
"""


def revenue_pareto(purchases: DataFrame, band_width) -> DataFrame:
    """Customers and revenue per lifetime-revenue band, with cumulative shares.

    ``band_floor`` is ``revenue - pmod(revenue, band_width)``, the exact
    ``floor(revenue / band_width) * band_width`` (negative revenues fall in
    negative bands).  Shares accumulate from the richest band down.
    """
    width = exact_decimal(band_width, 20, 2)
    revenue = F.col("revenue")
    bands = (
        customer_rollup(purchases)
        .where(revenue.isNotNull())
        .groupBy((revenue - F.pmod(revenue, width)).cast(BAND).alias("band_floor"))
        .agg(F.count(F.lit(1)).alias("customers"), money(F.sum("revenue")).alias("revenue"))
    )
    n, r = F.col("_g.n"), F.col("_g.r")
    cum = running_totals(
        bands,
        [F.col("band_floor").desc()],
        {"_cum_customers": F.col("customers"), "_cum_revenue": F.col("revenue")},
    )
    # Totals are the sums over all bands; taking them from the (checkpointed)
    # bands avoids a second pass over the orders.
    totals = cum.agg(F.sum("customers").alias("n"), F.sum("revenue").alias("r"))
    return attach(cum, totals).select(
        "band_floor",
        "customers",
        "revenue",
        percent(F.col("_cum_customers"), n).alias("cum_customer_percent"),
        percent(F.col("_cum_revenue"), r).alias("cum_revenue_percent"),
    ).orderBy(F.col("band_floor").desc())


def revenue_pareto_sql(band_width) -> str:
    """DuckDB SQL for ``revenue_pareto`` with a given band width."""
    w = f"CAST({Decimal(str(band_width))} AS DECIMAL(20,2))"
    return f"""
WITH c AS (SELECT customer_id, sum(order_amount) AS revenue FROM purchases GROUP BY customer_id),
i AS (SELECT revenue, CAST(revenue * 100 AS HUGEINT) AS rc, CAST({w} * 100 AS HUGEINT) AS wc
      FROM c WHERE revenue IS NOT NULL),
b AS (SELECT (rc - ((rc % wc + wc) % wc)) // wc AS k, count(*) AS customers, sum(revenue) AS revenue
      FROM i GROUP BY 1),
w AS (SELECT k, customers, revenue,
        sum(customers) OVER (ORDER BY k DESC ROWS UNBOUNDED PRECEDING) AS cc,
        sum(revenue) OVER (ORDER BY k DESC ROWS UNBOUNDED PRECEDING) AS cr,
        sum(customers) OVER () AS tc, sum(revenue) OVER () AS tr FROM b)
SELECT CAST(k * {w} AS DECIMAL(30,2)) AS band_floor, CAST(customers AS BIGINT) AS customers,
       CAST(revenue AS DECIMAL(20,2)) AS revenue,
       {q.rounded('10000 * cc', 'tc')} AS cum_customer_percent,
       {q.pct('cr', 'tr')} AS cum_revenue_percent
FROM w
"""


def pareto_customer_cutoff(purchases: DataFrame, share=Decimal("0.80")) -> DataFrame:
    """Smallest number of top customers whose revenue reaches ``share`` of the total.

    Customers are ranked by revenue descending with a distributed running total
    (see ``running_totals``); k is the first position whose running revenue is
    at least ``share x total``.  NULL when the total is not positive.
    """
    share_lit = exact_decimal(share, 10, 6)
    cr = customer_rollup(purchases).where(F.col("revenue").isNotNull()).select("customer_id", "revenue")
    total, n = F.col("_g.r"), F.col("_g.n")
    cum = running_totals(
        cr,
        [F.col("revenue").desc(), F.col("customer_id").asc_nulls_last()],
        {"_k": F.lit(1).cast("long"), "_top": F.col("revenue")},
    )
    # Totals come from the checkpointed rows, not from a second pass over the orders.
    totals = cum.agg(F.sum("revenue").alias("r"), F.count(F.lit(1)).alias("n"))
    reached = (total > 0) & (F.col("_top") >= share_lit * total)
    best = attach(cum, totals).where(reached).agg(
        F.min("_k").alias("customers_needed"), F.min_by("_top", F.col("_k")).alias("_top")
    )
    return attach(best, totals).select(
        "customers_needed",
        n.alias("total_customers"),
        percent(F.col("customers_needed"), n).alias("customer_percent"),
        percent(F.col("_top"), total).alias("revenue_percent"),
    )


PARETO_CUSTOMER_CUTOFF_SQL = f"""
WITH c AS (SELECT customer_id, sum(order_amount) AS revenue FROM purchases
           GROUP BY customer_id HAVING sum(order_amount) IS NOT NULL),
t AS (SELECT sum(revenue) AS total, count(*) AS n FROM c),
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, customer_id NULLS LAST) AS k,
             sum(revenue) OVER (ORDER BY revenue DESC, customer_id NULLS LAST ROWS UNBOUNDED PRECEDING) AS top
      FROM c),
b AS (SELECT min(k) AS k FROM r, t WHERE t.total > 0 AND r.top >= 0.80 * t.total),
bt AS (SELECT b.k, r.top FROM b LEFT JOIN r ON r.k = b.k)
SELECT CAST(bt.k AS BIGINT) AS customers_needed, CAST(t.n AS BIGINT) AS total_customers,
       {q.rounded('10000 * bt.k', 't.n')} AS customer_percent,
       {q.pct('bt.top', 't.total')} AS revenue_percent
FROM bt, t
"""
