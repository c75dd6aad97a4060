"""Revenue and growth: totals, monthly trend, month-over-month growth, order
value, and revenue by product category and by shopper city.

Every function takes DataFrames with the declared shop schemas and returns a
lazy DataFrame.  Money stays exact (DECIMAL); ratios are computed exactly and
rounded once, half away from zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartlens.functions import sqltext as q
from cartlens.functions.dates import month_of
from cartlens.functions.exact import attach, integer_ratio, mean, money, percent
from cartlens.operators.rollups import customer_month_detail, customer_rollup, grand_totals, month_totals
from cartlens.plans.storage import materialize

LINE_REVENUE = DecimalType(30, 2)


def _month_asc():
    return F.col("month").asc_nulls_last()


def total_revenue(purchases: DataFrame) -> DataFrame:
    """Exact sum of all non-NULL order amounts; one row, NULL on no amount."""
    return grand_totals(purchases).select(F.col("revenue").alias("total_revenue"))


TOTAL_REVENUE_SQL = "SELECT CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue FROM purchases"


def total_orders(purchases: DataFrame) -> DataFrame:
    """Number of stored order rows, repeats and NULL amounts included."""
    return grand_totals(purchases).select(F.col("n_orders").alias("total_orders"))


TOTAL_ORDERS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_orders FROM purchases"


def avg_order_value(purchases: DataFrame) -> DataFrame:
    """Mean of the non-NULL order amounts, rounded once to cents."""
    return grand_totals(purchases).select(mean(F.col("revenue"), F.col("n_amounts")).alias("avg_order_value"))


AVG_ORDER_VALUE_SQL = (
    f"SELECT {q.mean_money('sum(order_amount)', 'count(order_amount)')} AS avg_order_value "
    "FROM purchases"
)


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue per calendar month (first day); NULL dates form a NULL month.

    Only months with rows appear; no calendar is filled in.
    """
    return (
        month_totals(purchases)
        .select("month", F.col("revenue").alias("monthly_revenue"))
        .orderBy(_month_asc())
    )


MONTHLY_REVENUE_SQL = f"""
SELECT {q.month('order_date')} AS month,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS monthly_revenue
FROM purchases GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def mom_growth(purchases: DataFrame) -> DataFrame:
    """Growth of each month's revenue against the previous month that has orders.

    Months are listed ascending with the NULL month last; the previous revenue
    is that of the row before, so empty calendar months are skipped.  The
    window runs over the monthly totals, one row per month, so gathering them
    in one task is cheap.
    """
    w = Window.orderBy(_month_asc())
    prev = F.lag("monthly_revenue").over(w)
    return (
        monthly_revenue(purchases)
        .select(
            "month",
            F.col("monthly_revenue").alias("revenue"),
            prev.alias("previous_month_revenue"),
        )
        .withColumn(
            "mom_growth_percent",
            percent(F.col("revenue") - F.col("previous_month_revenue"), F.col("previous_month_revenue")),
        )
        .orderBy(_month_asc())
    )


MOM_GROWTH_SQL = f"""
WITH m AS (
  SELECT {q.month('order_date')} AS month, sum(order_amount) AS revenue
  FROM purchases GROUP BY 1
), l AS (
  SELECT month, revenue, lag(revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev FROM m
)
SELECT month, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(prev AS DECIMAL(20,2)) AS previous_month_revenue,
       {q.pct('revenue - prev', 'prev')} AS mom_growth_percent
FROM l ORDER BY month NULLS LAST
"""


def revenue_growth_drivers(purchases: DataFrame) -> DataFrame:
    """Each month's revenue change split into more buyers, more orders per buyer and dearer orders.

    With C buyers, N orders and revenue R, revenue is C x N/C x R/N.  Against the previous
    month that has orders, the three factors change in this order: first the buyers, each
    ordering and paying as before; then the orders per buyer; then the order value.  The
    effects add up to the change, but for their rounding.

    Only rows with a date and an amount count; rows without a customer count as one buyer.
    All but the revenue is NULL in the first month.
    """
    months = (
        customer_month_detail(purchases)
        .where("month IS NOT NULL AND n_amounts > 0")
        .groupBy("month")
        .agg(F.count("*").alias("c"), F.sum("n_amounts").alias("n"), money(F.sum("revenue")).alias("revenue"))
    )
    w = Window.orderBy("month")
    whole = lambda c: F.col(c).cast(DecimalType(38, 0))
    # Cents as whole numbers: products of revenue and two counts stay exact.
    rows = months.withColumn("r", (F.col("revenue") * 100).cast(DecimalType(38, 0))).select(
        "*", *[F.lag(whole(name)).over(w).alias(f"{name}0") for name in ("c", "n", "r")]
    )
    c, n, r, c0, n0, r0 = (whole(name) for name in ("c", "n", "r", "c0", "n0", "r0"))
    product = lambda *factors: reduce(lambda a, b: (a * b).cast(DecimalType(38, 0)), factors)
    return rows.select(
        "month",
        "revenue",
        integer_ratio(r - r0, F.lit(1)).alias("revenue_change"),
        integer_ratio(product(r0, c - c0), c0).alias("customer_effect"),
        integer_ratio(product(r0, product(n, c0) - product(n0, c)), product(n0, c0)).alias("frequency_effect"),
        integer_ratio(product(r, n0) - product(r0, n), n0).alias("order_value_effect"),
    ).orderBy("month")


REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH m AS (
  SELECT {q.month('order_date')} AS month, CAST(count(DISTINCT coalesce(customer_id, -1)) AS HUGEINT) AS c,
         CAST(count(*) AS HUGEINT) AS n, sum(order_amount) AS revenue, {q.cents('sum(order_amount)')} AS r
  FROM purchases WHERE order_date IS NOT NULL AND order_amount IS NOT NULL GROUP BY 1
), l AS (
  SELECT *, lag(c) OVER (ORDER BY month) AS c0, lag(n) OVER (ORDER BY month) AS n0, lag(r) OVER (ORDER BY month) AS r0 FROM m
)
SELECT month, CAST(revenue AS DECIMAL(20,2)) AS revenue, {q.rounded('r - r0', '1')} AS revenue_change,
       {q.rounded('r0 * c - r0 * c0', 'c0')} AS customer_effect,
       {q.rounded('r0 * n * c0 - r0 * c * n0', 'n0 * c0')} AS frequency_effect,
       {q.rounded('r * n0 - r0 * n', 'n0')} AS order_value_effect
FROM l ORDER BY month
"""


def monthly_volume_aov(purchases: DataFrame) -> DataFrame:
    """Order count and mean order value per calendar month."""
    return (
        month_totals(purchases)
        .select(
            "month",
            F.col("n_orders").alias("total_orders"),
            mean(F.col("revenue"), F.col("n_amounts")).alias("avg_order_value"),
        )
        .orderBy(_month_asc())
    )


MONTHLY_VOLUME_AOV_SQL = f"""
SELECT {q.month('order_date')} AS month, CAST(count(*) AS BIGINT) AS total_orders,
       {q.mean_money('sum(order_amount)', 'count(order_amount)')} AS avg_order_value
FROM purchases GROUP BY 1
"""


def category_revenue(purchase_lines: DataFrame) -> DataFrame:
    """Sum of quantity x price per product category exactly as stored.

    Lines with a NULL quantity or price add nothing; a category whose lines
    all lack one has a NULL revenue.
    """
    return (
        purchase_lines.groupBy("product_category")
        .agg(F.sum(F.col("quantity") * F.col("price")).cast(LINE_REVENUE).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("product_category").asc_nulls_last())
    )


CATEGORY_REVENUE_SQL = """
SELECT product_category, CAST(sum(quantity * price) AS DECIMAL(30,2)) AS revenue
FROM purchase_lines GROUP BY 1
"""


def category_monthly_revenue(purchase_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Line revenue per product category and calendar month of the order.

    A line's month is that of the earliest dated purchases row of its order;
    NULL when the order is unknown or undated.  Lines with a NULL order id skip
    the join entirely, so a mass of NULL keys cannot pile up in one join task.
    """
    order_month = (
        purchases.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("order_id")
        .agg(month_of(F.min("order_date")).alias("month"))
    )
    keyed = purchase_lines.where(F.col("order_id").isNotNull()).join(order_month, "order_id", "left")
    unkeyed = purchase_lines.where(F.col("order_id").isNull()).withColumn(
        "month", F.lit(None).cast("date")
    )
    cols = ["product_category", "month", "quantity", "price"]
    lines = keyed.select(*cols).unionByName(unkeyed.select(*cols))
    return (
        lines.groupBy("product_category", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("quantity") * F.col("price")).cast(LINE_REVENUE).alias("revenue"),
        )
        .orderBy(F.col("product_category").asc_nulls_last(), _month_asc())
    )


CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH om AS (
  SELECT order_id, {q.month('min(order_date)')} AS month
  FROM purchases WHERE order_date IS NOT NULL GROUP BY order_id
)
SELECT l.product_category, om.month, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(l.quantity * l.price) AS DECIMAL(30,2)) AS revenue
FROM purchase_lines l LEFT JOIN om ON l.order_id = om.order_id
GROUP BY 1, 2
"""


def _known_customer_spend(purchases: DataFrame, by_month: bool) -> DataFrame:
    """Per-customer (and month) revenue and row counts of non-NULL customers."""
    rows = purchases.where(F.col("customer_id").isNotNull())
    if by_month:
        return customer_month_detail(rows).select("customer_id", "month", "n_orders", "revenue")
    return customer_rollup(rows).select("customer_id", "n_orders", "revenue")


def city_revenue_share(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue per shopper city and its share of the revenue of known shoppers.

    Orders are summed per customer before the join, so the join sees one row
    per customer however many orders a customer (or the guest account) has.
    Orders of NULL or unknown customers drop out; a NULL city is one group.
    """
    per_city = (
        _known_customer_spend(purchases, by_month=False)
        .join(shoppers.select("customer_id", "city"), "customer_id")
        .groupBy("city")
        .agg(money(F.sum("revenue")).alias("revenue"))
    )
    # City is free text, so there may be many: the rows are written once and
    # their total attached as one scalar, not gathered in one task.
    per_city = materialize(per_city)
    return (
        attach(per_city, per_city.agg(F.sum("revenue").alias("total")))
        .select("city", "revenue", percent(F.col("revenue"), F.col("_g.total")).alias("revenue_percent"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("city").asc_nulls_last())
    )


CITY_REVENUE_SHARE_SQL = f"""
WITH c AS (
  SELECT s.city, sum(p.order_amount) AS revenue
  FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
  GROUP BY s.city
), t AS (SELECT sum(revenue) AS total FROM c)
SELECT c.city, CAST(c.revenue AS DECIMAL(20,2)) AS revenue,
       {q.pct('c.revenue', 't.total')} AS revenue_percent
FROM c, t
"""


def city_monthly_revenue(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue and order rows per shopper city and calendar month."""
    return (
        _known_customer_spend(purchases, by_month=True)
        .join(shoppers.select("customer_id", "city"), "customer_id")
        .groupBy("city", "month")
        .agg(F.sum("n_orders").alias("orders"), money(F.sum("revenue")).alias("revenue"))
        .orderBy(F.col("city").asc_nulls_last(), _month_asc())
    )


CITY_MONTHLY_REVENUE_SQL = f"""
SELECT s.city, {q.month('p.order_date')} AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(p.order_amount) AS DECIMAL(20,2)) AS revenue
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY 1, 2
"""


# Spellings of the four payment methods, keyed by the lower-case letters of
# the value (spaces, dots and case removed).
PAYMENT_SPELLINGS = {
    "upi": "UPI",
    "card": "Card",
    "creditcard": "Card",
    "debitcard": "Card",
    "wallet": "Wallet",
    "cod": "COD",
    "cashondelivery": "COD",
}


def payment_method_of(raw: Column) -> Column:
    """Fold a payment method as typed into UPI, Card, Wallet or COD.

    Missing or empty values become 'unknown'; anything else 'other', so
    unrecognised spellings stay visible instead of being dropped.
    """
    letters = F.lower(F.regexp_replace(raw, "[^A-Za-z]", ""))
    folded = None
    for spelling, method in PAYMENT_SPELLINGS.items():
        cond = letters == F.lit(spelling)
        folded = F.when(cond, F.lit(method)) if folded is None else folded.when(cond, F.lit(method))
    return F.when(raw.isNull() | (F.trim(raw) == ""), F.lit("unknown")).otherwise(folded.otherwise(F.lit("other")))


def payment_method_mix(purchases: DataFrame) -> DataFrame:
    """Order rows and revenue per payment method, with their shares of all orders.

    Methods are folded from their typed spellings (see ``payment_method_of``).
    The totals are taken over the per-method rows (at most six) with a window.
    """
    per_method = purchases.groupBy(payment_method_of(F.col("payment_method")).alias("payment_method")).agg(
        F.count(F.lit(1)).alias("orders"), money(F.sum("order_amount")).alias("revenue")
    )
    everything = Window.partitionBy()
    return (
        per_method.select(
            "*",
            F.sum("orders").over(everything).alias("_orders"),
            F.sum("revenue").over(everything).alias("_revenue"),
        )
        .select(
            "payment_method",
            "orders",
            "revenue",
            percent(F.col("orders"), F.col("_orders")).alias("order_percent"),
            percent(F.col("revenue"), F.col("_revenue")).alias("revenue_percent"),
        )
        .orderBy(F.col("orders").desc(), "payment_method")
    )


_FOLD_SQL = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in PAYMENT_SPELLINGS.items())

PAYMENT_METHOD_MIX_SQL = f"""
WITH f AS (
  SELECT CASE WHEN payment_method IS NULL OR trim(payment_method) = ''
              THEN 'unknown'
              ELSE coalesce(CASE lower(regexp_replace(payment_method, '[^A-Za-z]', '', 'g')) {_FOLD_SQL} END, 'other')
         END AS payment_method, order_amount
  FROM purchases
), m AS (SELECT payment_method, count(*) AS orders, sum(order_amount) AS revenue FROM f GROUP BY 1),
t AS (SELECT sum(orders) AS o, sum(revenue) AS r FROM m)
SELECT payment_method, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       {q.rounded('10000 * orders', 't.o')} AS order_percent,
       {q.pct('revenue', 't.r')} AS revenue_percent
FROM m, t
"""
