"""Approximate queries stay within their error bounds of the exact answer;
statistics match a brute-force computation; learned scores beat chance on
held-out customers."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from cartlens.operators import approx, models
from cartlens.plans import analyses
from cartlens.sources.schemas import PURCHASES
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_active_customers_within_bound(spark, name):
    folder = data_dir(name)
    got = {r.month: r.active_customers for r in analyses.approx_monthly_active_customers(spark, folder).collect()}
    exact = dict(
        duck(folder)
        .execute(
            "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) "
            "FROM purchases GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    errors = [abs(got[m] - exact[m]) / max(exact[m], 1) for m in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quantiles_rank_bound(spark, name):
    folder = data_dir(name)
    amounts = sorted(
        r[0] for r in duck(folder).execute("SELECT order_amount FROM purchases WHERE order_amount IS NOT NULL").fetchall()
    )
    n = len(amounts)
    for row in analyses.approx_order_amount_quantiles(spark, folder).collect():
        v = row.order_amount
        lo = sum(a < v for a in amounts)
        hi = sum(a <= v for a in amounts)
        assert v in amounts
        assert hi >= row.quantile * n - 0.01 * n and lo <= row.quantile * n + 0.01 * n


def test_quantiles_of_empty_table_are_null(spark):
    empty = spark.createDataFrame([], PURCHASES)
    rows = approx.approx_order_amount_quantiles(empty).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    assert all(r.order_amount is None for r in rows)


def test_heavy_hitters_exact_on_built_rows(spark):
    rng = random.Random(3)
    # Made-up orders: one hot customer, a NULL-customer block and a long tail.
    rows = [(i, 7, None, Decimal("1.00"), None) for i in range(3000)]
    rows += [(10_000 + i, None, None, None, None) for i in range(400)]
    rows += [(20_000 + i, rng.randint(100, 5000), None, None, None) for i in range(6000)]
    df = spark.createDataFrame(rows, PURCHASES).repartition(7)
    got = {r.customer_id: r.estimated_orders for r in approx.heavy_hitter_customers(df, 0.01).collect()}
    counts = {}
    for r in rows:
        counts[r[1]] = counts.get(r[1], 0) + 1
    want = {k: v for k, v in counts.items() if v >= 0.01 * len(rows)}
    assert got == want


def test_correlation_and_regression_match_numpy(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    xy = con.execute(
        """
        WITH f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS fm FROM purchases
                   WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
        s AS (SELECT f.customer_id, sum(p.order_amount) AS x FROM f JOIN purchases p
              ON p.customer_id = f.customer_id AND date_trunc('month', p.order_date) = f.fm GROUP BY 1),
        l AS (SELECT customer_id, sum(order_amount) AS y FROM purchases GROUP BY 1)
        SELECT CAST(x AS DOUBLE), CAST(y AS DOUBLE) FROM s JOIN l USING (customer_id)
        WHERE x IS NOT NULL AND y IS NOT NULL
        """
    ).fetchall()
    x = np.array([a for a, _ in xy])
    y = np.array([b for _, b in xy])
    corr = analyses.first_spend_ltv_correlation(spark, folder).first()
    assert corr.customers == len(xy)
    assert math.isclose(corr.correlation, float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9)
    reg = analyses.ltv_first_month_regression(spark, folder).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(reg.slope, slope, rel_tol=1e-9)
    assert math.isclose(reg.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(reg.r_squared, corr.correlation**2, rel_tol=1e-9)


def test_statistics_null_without_variance(spark):
    d = dt.date(2024, 1, 5)
    rows = [(1, 1, d, Decimal("10.00"), None), (2, 2, d, Decimal("10.00"), None)]
    df = spark.createDataFrame(rows, PURCHASES)
    assert models.first_spend_ltv_correlation(df).first().correlation is None
    r = models.ltv_first_month_regression(df).first()
    assert r.customers == 2 and r.slope is None and r.intercept is None and r.r_squared is None


def _made_up_history(n_customers: int, seed: int):
    """Made-up orders where bigger first orders make a return more likely."""
    rng = random.Random(seed)
    rows, oid = [], 0
    for c in range(1, n_customers + 1):
        start = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
        spend = rng.choice([200, 5000])
        oid += 1
        rows.append((oid, c, start, Decimal(spend), "UPI"))
        if rng.random() < (0.85 if spend > 1000 else 0.15):
            oid += 1
            rows.append((oid, c, start + dt.timedelta(days=rng.randint(40, 120)), Decimal("100.00"), "UPI"))
    return rows


def test_repeat_model_foresees_returns_it_has_not_seen(spark):
    """Scores of customers whose return was still open are set against what they did later."""
    history = _made_up_history(3000, 11)
    returned = {c for c, n in Counter(row[1] for row in history).items() if n > 1}
    scored = models.repeat_purchase_model(spark.createDataFrame(history, PURCHASES), as_of="2023-09-30").collect()
    still_open = [r for r in scored if r.ordered_again is None]
    correct = sum((r.repeat_probability >= 0.5) == (r.customer_id in returned) for r in still_open)
    assert len(still_open) > 200
    assert correct / len(still_open) > 0.75


def test_churn_model_scores_everyone(spark):
    df = spark.createDataFrame(_made_up_history(2000, 5), PURCHASES)
    scored = models.churn_risk_model(df, as_of="2024-01-31").collect()
    assert len(scored) == 2000
    assert all(0.0 <= r.churn_probability <= 1.0 for r in scored)
    recent = [r.churn_probability for r in scored if r.recency_days <= 30]
    old = [r.churn_probability for r in scored if r.recency_days > 300]
    assert sum(recent) / len(recent) < sum(old) / len(old)


def test_rfm_scores_cover_customers(spark):
    folder = data_dir("odd")
    rows = analyses.rfm_segments(spark, folder).collect()
    n = duck(folder).execute("SELECT count(DISTINCT customer_id) FROM purchases").fetchall()[0][0]
    assert len(rows) == n
    assert all(1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5 for r in rows)
    assert {r.segment for r in rows} <= {name for name, _ in models.SEGMENT_RULES} | {"needs_attention"}


def test_heavy_hitters_exact_path_for_tiny_threshold(spark):
    rows = [(i, i % 50, None, None, None) for i in range(5000)] + [(9000 + i, None, None, None, None) for i in range(3)]
    df = spark.createDataFrame(rows, PURCHASES)
    got = {r.customer_id: r.estimated_orders for r in approx.heavy_hitter_customers(df, 0.0001).collect()}
    assert got == {**{c: 100 for c in range(50)}, None: 3}


def test_rfm_against_brute_force(spark):
    folder = data_dir("sf0.01")
    as_of = dt.date(2024, 7, 1)
    rows = {r.customer_id: r for r in models.rfm_segments(
        spark.read.parquet(f"{folder}/purchases.parquet"), as_of
    ).collect()}
    want = duck(folder).execute(
        """SELECT customer_id, DATE '2024-07-01' - max(order_date), count(*), sum(order_amount)
           FROM purchases WHERE customer_id IS NOT NULL
             AND (order_date IS NULL OR order_date <= DATE '2024-07-01') GROUP BY 1"""
    ).fetchall()
    assert len(rows) == len(want)
    for cid, rec, freq, money in want:
        r = rows[cid]
        assert (r.recency_days, r.frequency, r.monetary) == (rec, freq, money)
    ordered = sorted(rows.values(), key=lambda r: r.frequency)
    assert all(a.f_score <= b.f_score for a, b in zip(ordered, ordered[1:]))
    dated = sorted((r for r in rows.values() if r.recency_days is not None), key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(dated, dated[1:]))
    valued = [r for r in rows.values() if r.monetary is not None]
    shares = [sum(r.m_score == s for r in valued) / len(valued) for s in range(1, 6)]
    assert all(abs(x - 0.2) < 0.02 for x in shares)
    for r in rows.values():
        expected = next(
            (name for name, rule in models.SEGMENT_RULES if rule(r.r_score, r.f_score, r.m_score)),
            "needs_attention",
        )
        assert r.segment == expected
