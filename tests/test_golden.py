"""Golden values on the starter data and on the made-up edge-case tables,
worked out by hand from the definitions of the analyses."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cartlens.operators import customers as cu
from cartlens.operators import revenue as rv
from cartlens.operators import risk as rk
from tests.fixtures import d, edge, seed


def D(x):
    return None if x is None else Decimal(x)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def s(spark):
    return seed(spark)


@pytest.fixture(scope="module")
def e(spark):
    return edge(spark)


# -- starter data -------------------------------------------------------------


def test_seed_totals(s):
    p = s["purchases"]
    assert rows(rv.total_revenue(p)) == [(D("31600.00"),)]
    assert rows(rv.total_orders(p)) == [(12,)]
    assert rows(rv.avg_order_value(p)) == [(D("2633.33"),)]


def test_seed_monthly_and_growth(s):
    p = s["purchases"]
    months = [d(f"2023-0{i}-01") for i in range(1, 6)]
    assert rows(rv.monthly_revenue(p)) == list(zip(months, map(D, ["4300", "8700", "4900", "8000", "5700"])))
    growth = [r[3] for r in rows(rv.mom_growth(p))]
    assert growth == [None, D("102.33"), D("-43.68"), D("63.27"), D("-28.75")]


def test_seed_customers(s):
    p, c = s["purchases"], s["shoppers"]
    top = rows(cu.top_customers(p, c))
    assert [r[0] for r in top] == [1, 2, 4, 7, 5, 8, 6, 3]
    assert [r[2] for r in top] == list(map(D, ["9200", "7100", "4000", "2900", "2700", "2600", "1600", "1500"]))
    assert sorted(rows(cu.repeat_customers(p))) == [(1, 3), (2, 3)]
    assert dict(rows(cu.revenue_by_customer_type(p))) == {"repeat_customer": D("16300"), "one_time_customer": D("15300")}
    assert sorted(rows(cu.avg_days_between_orders(p))) == [(1, D("38.50")), (2, D("50.50"))]
    clv = {r[0]: r[1:] for r in rows(cu.customer_lifetime_value(p))}
    assert clv[1] == (3, D("3066.67"), D("9200")) and clv[2] == (3, D("2366.67"), D("7100"))
    assert dict((r[0], r[1:]) for r in rows(cu.retention_quality(p))) == {
        "retained_customers": (2, D("8150.00")),
        "one_time_customers": (6, D("2550.00")),
    }
    assert sorted(r[0] for r in rows(cu.increasing_spend_customers(p))) == [1, 2]


def test_seed_risk_and_contribution(s, spark):
    p, c = s["purchases"], s["shoppers"]
    assert dict((r[0], r[1]) for r in rows(rv.category_revenue(seed(spark)["purchase_lines"]))) == {
        "Electronics": D("16300"), "Fashion": D("7100"), "Home": D("3100"), "Sports": D("2900"), "Beauty": D("2200"),
    }
    assert {r[0]: (r[1], r[2]) for r in rows(rv.city_revenue_share(p, c))} == {
        "Delhi": (D("12300"), D("38.92")), "Mumbai": (D("9800"), D("31.01")),
        "Bangalore": (D("6600"), D("20.89")), "Pune": (D("2900"), D("9.18")),
    }
    assert sorted(rows(rk.high_value_at_risk(p, "2023-06-30"))) == [(1, D("9200"), 89), (4, D("4000"), 130)]
    assert rows(rk.revenue_concentration(p)) == [(D("31600"), D("31600"), D("100.00"))]
    assert rows(rk.revenue_concentration(p, top_n=2)) == [(D("16300"), D("31600"), D("51.58"))]


# -- edge cases -----------------------------------------------------------------


def test_edge_totals_and_months(e):
    p = e["purchases"]
    assert rows(rv.total_revenue(p)) == [(D("15100.01"),)]
    assert rows(rv.total_orders(p)) == [(12,)]
    assert rows(rv.avg_order_value(p)) == [(D("1510.00"),)]
    assert rows(rv.monthly_revenue(p)) == [
        (d("2023-11-01"), D("1999.99")), (d("2023-12-01"), D("6500.00")), (d("2024-01-01"), D("3500.02")),
        (d("2024-03-01"), D("3000.00")), (None, D("100.00")),
    ]
    assert [r[3] for r in rows(rv.mom_growth(p))] == [None, D("225.00"), D("-46.15"), D("-14.29"), D("-96.67")]


def test_edge_customers(e):
    p, c = e["purchases"], e["shoppers"]
    assert [(r[0], r[2]) for r in rows(cu.top_customers(p, c))] == [
        (5, None), (3, D("6100.00")), (4, D("3000.01")), (1, D("2500.00")), (2, D("1000.00"))
    ]
    assert sorted(rows(cu.repeat_customers(p))) == [(1, 3), (2, 2), (3, 3), (5, 2)]
    assert dict(rows(cu.revenue_by_customer_type(p))) == {"repeat_customer": D("9600.00"), "one_time_customer": D("5500.01")}
    assert sorted(rows(cu.avg_days_between_orders(p))) == [(1, D("31.00")), (2, D("0.00")), (3, D("82.00")), (5, D("1.00"))]
    clv = {r[0]: r[1:] for r in rows(cu.customer_lifetime_value(p))}
    assert clv == {
        5: (2, None, None), 3: (3, D("2033.33"), D("6100.00")), 4: (1, D("3000.01"), D("3000.01")),
        1: (3, D("833.33"), D("2500.00")), None: (1, D("2500.00"), D("2500.00")), 2: (2, D("500.00"), D("1000.00")),
    }
    assert dict((r[0], r[1:]) for r in rows(cu.retention_quality(p))) == {
        "retained_customers": (4, D("3200.00")), "one_time_customers": (2, D("2750.01")),
    }
    assert [r[0] for r in rows(cu.increasing_spend_customers(p))] == [1]


# -- arithmetic and empty input ---------------------------------------------------


def test_mean_is_rounded_once(spark):
    from tests.fixtures import orders

    rows_ = [(i, i, "2024-01-01", "0.01") for i in range(10000)]
    rows_ += [(20000 + i, i, "2024-01-01", "0.00") for i in range(10001)]
    assert rv.avg_order_value(orders(spark, rows_)).first()[0] == D("0.00")


def test_share_is_rounded_once(spark):
    from tests.fixtures import orders
    from cartlens.sources.schemas import SHOPPERS

    p = orders(spark, [(1, 1, "2024-01-01", "100499.97"), (2, 2, "2024-01-01", "9899500.03")])
    c = spark.createDataFrame([(1, "a", None, "X"), (2, "b", None, "Y")], SHOPPERS)
    shares = {r[0]: r[2] for r in rows(rv.city_revenue_share(p, c))}
    assert shares["X"] == D("1.00")
