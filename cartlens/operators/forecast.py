"""Orders and revenue that each customer will bring in the coming months.

A customer is described by how many orders they placed in the last six periods (a period is
as long as the forecast) and how long ago the latest was.  Customers alike in both form a
cell.  The forecast is what they ordered or spent in those six periods times the cell's rate.

Rates come from the last two periods before the forecast: each customer's standing at the
start of such a period is set against what the period then brought.  The rate taken is the
weighted median, which keeps the total absolute error as small as one rate per cell can: most
customers order nothing in a given quarter, and forecasting a mean for them would be wrong
nearly every time.  A few bulk orders would blur what customers usually spend, so amounts in
the six periods are capped; actual amounts never are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.exact import attach, money
from cartlens.plans.storage import materialize

AS_OF, HORIZON_DAYS = dt.date(2024, 3, 31), 90
#: Periods before the forecast that describe a customer.
LOOK_BACK = 6
#: Periods that rates are learned from.
LEARNED = 2
#: Lower ends of the groups of order counts, and of days since the latest order in periods.
ORDER_STEPS = [1, 2, 3, 4, 5, 6, 8, 10, 13, 21, 50, 200]
RECENCY_STEPS = [1 / 3, 1, 2, 4]
#: Share of all amounts that the cap leaves alone.
USUAL_AMOUNTS = 0.99


def _usual_limit(past: DataFrame) -> DataFrame:
    """One row: ``cap``, which about one amount in a hundred exceeds.

    Counted in steps of five percent: unlike a sketch, the result doesn't depend on how
    rows are spread over tasks.
    """
    step = F.ceil(F.log(F.col("order_amount").cast("double")) / F.log(F.lit(1.05)))
    counts = past.where("order_amount > 0").groupBy(step.alias("step")).count()
    upto = F.sum("count").over(Window.orderBy("step"))
    whole = F.sum("count").over(Window.partitionBy())
    reached = counts.withColumn("_in", upto >= USUAL_AMOUNTS * whole).where("_in")
    return reached.agg(money(F.pow(F.lit(1.05), F.min("step"))).alias("cap"))


def _standings(purchases: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Per customer, an array of standings: at ``as_of`` first, then one period earlier each.

    Each has ``orders`` and ``spend`` of the look-back, ``idle`` days since the latest order, and
    ``next_orders`` and ``next_spend`` of the period that follows.
    """
    day, amount = F.col("order_date"), F.col("order_amount")
    past = purchases.where(day <= F.lit(as_of))
    usual = F.greatest(F.least(amount, F.col("_g.cap")), F.lit(0))
    sums, standings = [], []
    for k in range(LEARNED + 1):
        end = F.lit(as_of - dt.timedelta(days=horizon * k))
        before = (day <= end) & (day > F.date_sub(end, horizon * LOOK_BACK))
        after = (day > end) & (day <= F.date_add(end, horizon))
        columns = {
            "orders": F.count_if(before),
            "spend": money(F.sum(F.when(before, usual))),
            "idle": F.datediff(end, F.max(F.when(day <= end, day))),
            "next_orders": F.count_if(after),
            "next_spend": money(F.sum(F.when(after, amount))),
        }
        sums += [c.alias(f"{name}_{k}") for name, c in columns.items()]
        standings.append(F.struct(*[F.coalesce(f"{name}_{k}", F.lit(0)).alias(name) for name in columns]))
    known = purchases.where(F.col("customer_id").isNotNull() & (day <= F.date_add(F.lit(as_of), horizon)))
    rows = attach(known, _usual_limit(past)).groupBy("customer_id").agg(F.min("order_date").alias("first_date"), *sums)
    return rows.where(F.col("first_date") <= F.lit(as_of)).select("customer_id", F.array(*standings).alias("standings"))


def _cell(orders: Column, idle: Column, horizon: int) -> Column:
    """Number of the group of customers alike; there are at most 65."""
    step = lambda value, ends: sum((F.when(value >= end, 1).otherwise(0) for end in ends), F.lit(0))
    return step(orders, ORDER_STEPS) * (len(RECENCY_STEPS) + 1) + step(idle, [horizon * s for s in RECENCY_STEPS])


def _rates(standings: DataFrame, horizon: int) -> DataFrame:
    """Per cell, the weighted median of orders and spend in the next period to those of the look-back."""
    # Sums of decimals, unlike those of doubles, don't depend on their order.
    measure = lambda name: F.struct(F.lit(name).alias("name"), money(F.col(f"s.{name}")).alias("base"), money(F.col(f"s.next_{name}")).alias("next"))
    measures = F.array(measure("orders"), measure("spend"))
    seen = standings.select(F.explode(F.slice("standings", 2, LEARNED)).alias("s")).select(
        _cell(F.col("s.orders"), F.col("s.idle"), horizon).alias("cell"), F.inline(measures)
    )
    # Rates in hundredths up to 10, so that a cell has at most 1,001 of them, however many its customers.
    rate = F.round(F.least(F.greatest(F.col("next").cast("double") / F.col("base").cast("double"), F.lit(0.0)), F.lit(10.0)), 2)
    weights = seen.where("base > 0").groupBy("cell", "name", rate.alias("rate")).agg(F.sum("base").alias("weight"))
    cell = Window.partitionBy("cell", "name")
    upto = F.sum("weight").over(cell.orderBy("rate"))
    median = weights.withColumn("_half", 2 * upto >= F.sum("weight").over(cell)).where("_half").groupBy("cell", "name").agg(F.min("rate").alias("rate"))
    return median.groupBy("cell").agg(*[F.max(F.when(F.col("name") == n, F.col("rate"))).alias(f"{n}_rate") for n in ("orders", "spend")])


def customer_value_forecast(purchases: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Expected and actual orders and revenue per customer in the ``horizon_days`` after ``as_of``.

    One row per customer with an order dated up to ``as_of``.  Forecasts are learned from rows
    dated up to then; later rows only make up the actual values, which are 0 where there are none.
    """
    rows = materialize(_standings(purchases, as_of, horizon_days))
    now = rows.select("customer_id", F.col("standings")[0].alias("s"))
    cell = _cell(F.col("s.orders"), F.col("s.idle"), horizon_days)
    # One row per cell: at most 65.
    rated = now.withColumn("cell", cell).join(F.broadcast(_rates(rows, horizon_days)), "cell", "left")
    expected = lambda name: (F.col(f"s.{name}") * F.coalesce(f"{name}_rate", F.lit(0.0))).cast("double")
    return rated.select(
        "customer_id",
        expected("orders").alias("expected_orders"),
        expected("spend").alias("expected_revenue"),
        F.col("s.next_orders").alias("actual_orders"),
        money(F.col("s.next_spend")).alias("actual_revenue"),
    )


def forecast_back_test(
    purchases: DataFrame,
    dates: Iterable[dt.date] = tuple(dt.date(2023, m, 1) for m in (4, 7, 10)) + (dt.date(2024, 1, 1), AS_OF),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """How far forecasts made on past ``dates`` were off, beside two simple ones.

    One row per date and measure ('orders', 'revenue'): customers, and the mean absolute error
    of the forecast, of zero for everyone, and of the mean actual value for everyone.
    """
    found = None
    for as_of in dates:
        rows = materialize(customer_value_forecast(purchases, as_of, horizon_days))
        means = rows.agg(F.avg("actual_orders").alias("orders"), F.avg(F.col("actual_revenue").cast("double")).alias("revenue"))
        for measure in ("orders", "revenue"):
            actual = F.col(f"actual_{measure}").cast("double")
            off = lambda guess, actual=actual: F.avg(F.abs(actual - guess))
            errors = attach(rows, means).agg(
                F.count("*").alias("customers"),
                off(F.col(f"expected_{measure}")).alias("forecast_error"),
                off(F.lit(0)).alias("zero_error"),
                off(F.col(f"_g.{measure}")).alias("mean_error"),
            )
            errors = errors.select(F.lit(as_of).alias("as_of"), F.lit(measure).alias("measure"), "*")
            found = errors if found is None else found.unionByName(errors)
    return found.orderBy("as_of", "measure")
