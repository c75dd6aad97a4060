"""Quarantined records in another notation are repaired and loaded, once."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from cartlens.functions.parsing import plain_amount, plain_day, without_prefix
from cartlens.plans import loading
from cartlens.plans.recovery import quarantined, recover_quarantined_orders
from cartlens.plans.store import TableStore
from cartlens.sources.schemas import ORDER_FEED, SHOPPER_FEED

T = dt.datetime(2024, 6, 1, 12, 0, 0)


def _loaded(spark):
    """A store after both loads of made-up feeds."""
    signups = [("C-7", "Asha", "05/01/2024", "Pune"), ("8", "Ben", "2024-01-06", "Pune"), ("C-x", "Cy", "2024-01-06", "Pune")]
    orders = [
        ("1", "8", "2024-02-01", "10.00", "UPI"),
        ("ORD2", "7", "01/02/2024", "1,299.00", "UPI"),  # repaired, and so is its customer
        (" ORD2 ", "7", "2024-02-01T10:30:00", "1299", "UPI"),  # the same record once repaired
        ("3", "7", "2024-02-01", "5.00", "Card"),  # only waited for the customer
        ("ORD1", "8", "2024-02-01", "10.00", "UPI"),  # its id is stored
        ("4", "8", "31/02/2024", "5.00", "Card"),  # no such day
        ("5", "8", "01/02/2024", "12,99.00", "Card"),  # no thousands
        ("ORD6", "9", "2024-02-01", "5.00", "Card"),  # customer never signed up
        ("ORD10", "8", "2024-02-01", "5.00", "Card"),
        ("10", "8", "01/02/2024", "6.00", "Card"),  # disagrees with the record before
    ]
    feeds = [
        spark.createDataFrame([(i, *r, T + dt.timedelta(minutes=i)) for i, r in enumerate(rows)], schema)
        for rows, schema in ((signups, SHOPPER_FEED), (orders, ORDER_FEED))
    ]
    store = TableStore(spark, tempfile.mkdtemp(prefix="recovery-"))
    loading.load_shoppers(spark, feeds[0], store)
    loading.load_order_feed(spark, feeds[1], store)
    return store, feeds


RECOVERED = {(2, 7, dt.date(2024, 2, 1), Decimal("1299.00"), "UPI"), (3, 7, dt.date(2024, 2, 1), Decimal("5.00"), "Card")}
REASONS = {4: "key_exists", 5: "bad_date", 6: "bad_amount", 7: "unknown_customer", 8: "key_conflict", 9: "key_conflict"}


def _state(store):
    held = {r.ingest_id: r.reason for r in quarantined(store, "purchases").collect()}
    return sorted(r.order_id for r in store.read("purchases").collect()), held


def test_repairs_and_releases(spark):
    store, feeds = _loaded(spark)
    assert _state(store)[0] == [1] and set(_state(store)[1]) == set(range(1, 10))
    assert {tuple(r) for r in recover_quarantined_orders(spark, *feeds, store).collect()} == RECOVERED
    assert _state(store) == ([1, 2, 3], REASONS)
    assert sorted(r.customer_id for r in store.read("shoppers").collect()) == [7, 8]
    assert [(r.ingest_id, r.reason) for r in quarantined(store, "shoppers").collect()] == [(2, "bad_customer_id")]
    # Again after success, also of the loads: nothing is added and nothing comes back.
    loading.load_shoppers(spark, feeds[0], store)
    loading.load_order_feed(spark, feeds[1], store)
    assert {tuple(r) for r in recover_quarantined_orders(spark, *feeds, store).collect()} == RECOVERED
    assert _state(store) == ([1, 2, 3], REASONS)


def test_goes_on_after_a_stop(spark):
    store, feeds = _loaded(spark)
    whole, _ = _loaded(spark)
    recover_quarantined_orders(spark, *feeds, whole)
    # A run that stopped after storing the signup and one of two orders.
    for table, rows in (("shoppers", "customer_id = 7"), ("purchases", "order_id = 3")):
        part = whole.rows(table).where(rows)
        part.write.mode("append").partitionBy("batch").parquet(store.path(table))
    assert {tuple(r) for r in recover_quarantined_orders(spark, *feeds, store).collect()} == RECOVERED
    assert _state(store) == ([1, 2, 3], REASONS)


def test_other_notations(spark):
    rows = [("C-12", "2024-01-05T23:59:59.5Z", "-1,234,567.8"), ("12", "5/1/2024", "1,23"), ("C-", "", "1299"), (None, None, None)]
    df = spark.createDataFrame(rows, "id string, day string, amount string")
    got = df.select(without_prefix(F.col("id"), "C-"), plain_day(F.col("day")), plain_amount(F.col("amount"))).collect()
    assert [tuple(r) for r in got] == [("12", "2024-01-05", "-1234567.8"), ("12", "5/1/2024", "1,23"), ("C-", "", "1299"), (None, None, None)]
