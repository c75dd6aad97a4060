"""Forecasts, month-end history and follow-up analyses on orders made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlens.operators.follow_up import first_category_follow_up, time_to_second_order
from cartlens.operators.forecast import customer_value_forecast, forecast_back_test
from cartlens.operators.history import customer_month_ends
from cartlens.operators.revenue import revenue_growth_drivers
from cartlens.plans import summaries
from cartlens.sources import tables as t
from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.fixtures import d, m, orders


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_forecast_beats_simple_ones(spark, name):
    errors = forecast_back_test(t.purchases(spark, data_dir(name))).collect()
    assert len(errors) == 10
    for row in errors:
        assert row.forecast_error < min(row.zero_error, row.mean_error), row


def test_later_orders_change_no_forecast(spark):
    purchases = t.purchases(spark, data_dir("sf0.001"))
    as_of = dt.date(2023, 9, 30)
    expected = lambda rows: {
        r.customer_id: (r.expected_orders, r.expected_revenue) for r in customer_value_forecast(rows, as_of).collect()
    }
    known = purchases.where(F.col("order_date") <= as_of)
    later = purchases.where(F.col("order_date") > as_of).withColumn("order_amount", F.col("order_amount") * 50)
    want = expected(known)
    assert want and expected(known.repartition(7).unionByName(later).unionByName(later)) == want


def test_forecast_of_steady_customers(spark):
    start = dt.date(2022, 1, 1)
    # Twenty customers order for 10.00 every 30 days; one stopped long ago; one starts after the date.
    rows = [(c * 1000 + k, c, str(start + dt.timedelta(30 * k + c)), "10.00") for c in range(20) for k in range(30)]
    rows += [(90_000, 90, "2022-01-05", "10.00"), (91_000, 91, "2024-04-01", "10.00"), (92_000, None, "2024-01-01", "5.00")]
    got = {r.customer_id: r for r in customer_value_forecast(orders(spark, rows), dt.date(2024, 3, 31)).collect()}
    assert set(got) == {*range(20), 90}
    assert all(abs(got[c].expected_orders - 3) < 0.2 and abs(got[c].expected_revenue - 30) < 2 for c in range(20))
    assert (got[90].expected_orders, got[90].expected_revenue, got[90].actual_orders, got[90].actual_revenue) == (0, 0, 0, 0)
    assert customer_value_forecast(orders(spark, rows).limit(0)).count() == 0


def test_month_ends_by_hand(spark):
    rows = [
        (1, 1, "2023-11-30", None), (2, 1, "2023-11-30", None), (3, 1, "2024-02-10", "5.00"), (4, 1, "2024-03-01", "9.00"),
        (5, 2, "2024-02-29", "1.00"), (6, 2, None, "8.00"), (7, None, "2024-01-01", "1.00"), (8, 3, "2024-03-01", "1.00"),
    ]
    got = sorted(map(tuple, customer_month_ends(orders(spark, rows), d("2024-02-01")).collect()))
    assert got == [
        (1, d("2023-11-30"), 2, 2, None, 0),
        (1, d("2023-12-31"), 0, 2, None, 31),
        (1, d("2024-01-31"), 0, 2, None, 62),
        (1, d("2024-02-29"), 1, 3, m("5.00"), 19),
        (2, d("2024-02-29"), 1, 1, m("1.00"), 0),
    ]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_written_history_matches_sql(spark, name):
    folder = data_dir(name)
    got = summaries.customer_month_end_history(spark, folder)
    assert_same(got, duck(folder), summaries.SUMMARY_SQL["customer_month_end_history"])
    plan = got.where(F.col("month_end") == d("2024-01-31"))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(month_end" in plan


def test_growth_drivers_by_hand(spark):
    # January: 2 buyers, 4 orders, 40.00.  March: 3 buyers, 3 orders, 60.00.
    rows = [(i, i % 2, "2024-01-05", "10.00") for i in range(4)] + [(9, None, "2024-03-01", "20.00"), (10, 5, "2024-03-09", "20.00"), (11, 6, "2024-03-09", "20.00")]
    rows += [(12, 7, "2024-02-01", None), (13, 7, None, "5.00")]
    got = [tuple(r) for r in revenue_growth_drivers(orders(spark, rows)).collect()]
    assert got == [
        (d("2024-01-01"), m("40.00"), None, None, None, None),
        (d("2024-03-01"), m("60.00"), m("20.00"), m("20.00"), m("-30.00"), m("30.00")),
    ]


def test_growth_drivers_of_huge_months(spark):
    """A trillion in revenue and a billion orders still split exactly."""
    months = spark.createDataFrame(
        [(c, d(day), n, n, Decimal(r), d(day), d(day)) for c, day, n, r in ((1, "2024-01-01", 10**9, "1000000000000.00"), (1, "2024-02-01", 10**9 + 1, "3000000000000.01"))],
        "customer_id long, month date, n_orders long, n_amounts long, revenue decimal(20,2), first_date date, last_date date",
    )
    last = revenue_growth_drivers(months).collect()[-1]
    assert last.revenue_change == Decimal("2000000000000.01") == last.customer_effect + last.frequency_effect + last.order_value_effect


def test_recent_customers_are_not_counted_as_lost(spark):
    # Two return after 10 days, one after 30; one started 5 days and one 20 days before the end.
    rows = [(1, 1, "2024-01-01", "1"), (2, 1, "2024-01-11", "1"), (3, 2, "2024-01-01", "1"), (4, 2, "2024-01-11", "1"), (5, 2, "2024-02-01", "1")]
    rows += [(6, 3, "2024-01-01", "1"), (7, 3, "2024-01-31", "1"), (8, 4, "2024-06-25", "1"), (9, 5, "2024-06-10", "1"), (10, 5, "2024-06-10", "1")]
    got = [(r.days, r.at_risk, r.returned, round(r.returned_share, 9)) for r in time_to_second_order(orders(spark, rows)).orderBy("days").collect()]
    assert got == [(10, 4, 2, 0.5), (30, 1, 1, 1.0)]


def test_follow_up_by_hand(spark):
    purchases = orders(spark, [(1, 1, "2024-01-01", "1"), (1, 1, "2024-01-01", "1"), (2, 1, "2024-02-01", "1"), (3, 2, "2024-01-01", "1"), (4, 3, "2024-01-01", "1"), (5, 3, "2024-01-02", "1")])
    lines = spark.createDataFrame(
        [(1, 1, "Home"), (2, 1, " HOME　"), (3, 2, "home"), (4, 2, "Beauty"), (5, 3, "Home"), (6, 4, "home"), (7, 4, " "), (8, 5, None)],
        "order_item_id long, order_id long, product_category string",
    )
    got = sorted(map(tuple, first_category_follow_up(purchases, lines).collect()), key=repr)
    third = m("33.33")
    assert got == [("home", "beauty", 3, 1, third), ("home", "home", 3, 1, third), ("home", None, 3, 1, third)]
