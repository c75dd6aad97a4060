"""Orders wait for their customer's signup, whichever stream brings its records first."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from cartlens.sources.schemas import ORDER_FEED, SHOPPER_FEED
from cartlens.streaming import waiting_orders as wo
from cartlens.streaming.order_feed import feed_stream
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def test_matches_sql(spark):
    folder = data_dir("odd")
    assert_same(wo.stream_release_waiting_orders(spark, folder), duck(folder), wo.STREAM_RELEASE_WAITING_ORDERS_SQL)


def _at(minute):
    return dt.datetime(2024, 6, 1, 12, minute)


# Made-up records: id, customer and minute of arrival.  Customer 1 is known from the start.
ORDERS = [("10", "1", 5), ("11", None, 6), ("12", "2", 7), ("13", "3", 8), ("14", "2", 30), ("15", "1", 9), ("15", "3", 2), ("x", "1", 1)]
SIGNUPS = [("2", 20), ("2", 10), ("y", 1), ("2", 40)]
RELEASED = {10: 5, 11: 6, 12: 10, 14: 30}


@pytest.mark.parametrize("backwards", [False, True])
def test_any_order_and_restarts(spark, backwards):
    orders = [(i, o, c, "2024-06-01", "5.00", "UPI", _at(m)) for i, (o, c, m) in enumerate(ORDERS)]
    signups = [(i, c, "Asha", "2024-06-01", "Pune", _at(m)) for i, (c, m) in enumerate(SIGNUPS)]
    folders = [tempfile.mkdtemp(prefix="waiting-feed-") for _ in range(2)]
    known = spark.createDataFrame([(1,), (None,)], "customer_id long")
    state_root = tempfile.mkdtemp(prefix="waiting-state-")
    step = -1 if backwards else 1
    halves = [(orders[::step][:4], signups[::step][:2]), (orders[::step][4:], signups[::step][2:]), ([], [])]
    for rows in halves:
        for part, folder, schema in zip(rows, folders, (ORDER_FEED, SHOPPER_FEED), strict=True):
            if part:
                spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        state = wo.WaitingOrders(spark, state_root, known)
        state.run_feeds(feed_stream(spark, folders[0]), feed_stream(spark, folders[1], schema=SHOPPER_FEED))
    assert {r.order_id: r.released_at for r in state.released().collect()} == {o: _at(m) for o, m in RELEASED.items()}
    assert state.released().count() == len(RELEASED)
    # The first record of order 15 names a customer who never signs up.
    assert sorted(r.order_id for r in state.waiting().collect()) == [13, 15]
    assert state.rejected().count() == 1


def test_known_customers_need_no_signup(spark):
    # Made-up orders; no signup file has arrived yet.
    folders = [tempfile.mkdtemp(prefix="waiting-feed-") for _ in range(2)]
    orders = [(i, o, c, "2024-06-01", "5.00", "UPI", _at(m)) for i, (o, c, m) in enumerate(ORDERS[:3])]
    spark.createDataFrame(orders, ORDER_FEED).write.mode("append").parquet(folders[0])
    state = wo.WaitingOrders(spark, tempfile.mkdtemp(prefix="waiting-state-"), spark.createDataFrame([(1,)], "customer_id long"))
    assert state.released().isEmpty() and state.waiting().isEmpty()
    state.run_feeds(feed_stream(spark, folders[0]), feed_stream(spark, folders[1], schema=SHOPPER_FEED))
    assert sorted(r.order_id for r in state.released().collect()) == [10, 11]
    assert [r.order_id for r in state.waiting().collect()] == [12]


def test_known_customers_are_not_broadcast(spark, capsys):
    state = wo.WaitingOrders(spark, tempfile.mkdtemp(prefix="waiting-state-"), spark.createDataFrame([(1,)], "customer_id long"))
    for name in ("changes", "signups"):
        os.mkdir(state.part(name))
    state._releases().explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
