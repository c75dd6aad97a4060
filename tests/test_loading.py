"""Typing, key and reference checks and the all-or-nothing append, on rows
made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlens.operators.lookup import look_up
from cartlens.plans import integrity as ig
from cartlens.plans import loading
from cartlens.plans.generate import seed_tables
from cartlens.plans.store import OrderSummary, TableStore
from cartlens.sources.schemas import ORDER_FEED, PURCHASES, SHOPPER_FEED
from cartlens.sources.tables import read_table

T = dt.datetime(2024, 6, 1, 12, 0, 0)


def _feed(spark, rows):
    return spark.createDataFrame([(i, *r, T) for i, r in enumerate(rows)], ORDER_FEED)


def test_conform_reasons(spark):
    # Made-up raw feed records, one per rule.
    rows = [
        ("101", "1", "2023-02-28", "123456789.00", "UPI"),
        ("102", "1", "2023-02-30", "10.00", "UPI"),
        ("ORD103", "1", "2023-02-01", "10.00", "UPI"),
        ("104", "C-1", "2023-02-01", "10.00", "UPI"),
        ("105", "1", "2023-02-01", "1,299.00", "UPI"),
        ("106", "1", "2023-02-01", "1.005", " Card "),
        ("107", " ", "30/06/2024", "", "a very long payment method"),
        ("108", "1", "2023-02-01", "-2.004", "x" * 21),
        ("109", "1", "2023-02-01", "1", ""),
        ("110", "1", "2023-02-01", "1", " " * 10 + "Card" + " " * 7),
    ]
    got = {r.order_id: r for r in ig.conform_order_feed(_feed(spark, rows)).collect()}
    assert got[101].reject_reason == "amount_overflow" and got[101].order_amount is None
    assert got[102].reject_reason == "bad_date"
    assert got[None].reject_reason == "bad_order_id"
    assert got[104].reject_reason == "bad_customer_id"
    assert got[105].reject_reason == "bad_amount"
    assert got[106].reject_reason is None and got[106].order_amount == Decimal("1.01")
    assert got[106].payment_method == " Card "
    assert got[107].reject_reason == "bad_date" and got[107].customer_id is None
    assert got[109].payment_method == "" and got[109].reject_reason is None
    assert got[110].reject_reason == "too_long"
    assert got[108].reject_reason == "too_long" and got[108].order_amount == Decimal("-2.00")


def test_shopper_feed_name_limit(spark):
    # Made-up signup records.
    rows = [(1, "7", "x" * 51, "2024-01-01", "Pune", T), (2, "8", "é" * 50, "2024-01-01", "ü" * 30, T)]
    got = {r.ingest_id: r.reject_reason for r in ig.conform_shopper_feed(spark.createDataFrame(rows, SHOPPER_FEED)).collect()}
    assert got == {1: "too_long", 2: None}


def test_key_and_reference_checks(spark):
    d = dt.date(2024, 1, 1)
    p = spark.createDataFrame(
        [(1, 1, d, Decimal(1), None), (1, 2, d, Decimal(1), None), (None, 1, d, None, None), (2, 999, d, None, None), (3, None, d, None, None)],
        PURCHASES,
    )
    assert sorted(map(tuple, ig.purchase_key_violations(p).collect()), key=repr) == sorted([(1, 2), (None, 1)], key=repr)
    shoppers = seed_tables(spark)["shoppers"]
    assert [r.order_id for r in ig.orphan_purchases(p, shoppers).collect()] == [2]


def _dataset(spark, tables=None) -> str:
    """A new dataset root with the starter rows, or the given tables."""
    root = tempfile.mkdtemp(prefix="given-")
    for name, df in (tables or seed_tables(spark)).items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def _store(spark, tables=None) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-") + "/new", start=_dataset(spark, tables))


def _lose_rows(store: TableStore, name: str) -> None:
    """Remove half of the files that loads wrote for a table, as if the last write had stopped half-way."""
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(store.path(name)) for f in names if f.endswith(".parquet"))
    assert files
    for path in files[: max(1, len(files) // 2)]:
        os.remove(path)


def test_append_is_all_or_nothing(spark):
    seed = seed_tables(spark)
    store = _store(spark, {"shoppers": seed["shoppers"]})
    batch = seed["purchases"].repartition(4).selectExpr(
        "order_id AS ingest_id", *PURCHASES.fieldNames(), "CAST(NULL AS STRING) AS reject_reason"
    )
    first = loading.append_purchases_batch(spark, batch, store)
    assert first.accepted and first.table.count() == 12
    for _ in range(2):
        again = loading.append_purchases_batch(spark, batch, store)
        assert not again.accepted and again.table.count() == 12
        assert {r.violation for r in again.violations.collect()} == {"key_exists"}
    # After a stop half-way, the same batch is completed instead of refused.
    _lose_rows(store, "purchases")
    assert store.read("purchases").count() < 12
    assert loading.append_purchases_batch(spark, batch, store).accepted
    assert store.read("purchases").count() == 12


def test_replace_refuses_bad_dataset(spark):
    seed = seed_tables(spark)
    target = tempfile.mkdtemp(prefix="reload-") + "/new"
    doubled = dict(seed, purchases=seed["purchases"].unionByName(seed["purchases"]))
    result = {r.table_name: (r.row_count, r.replaced) for r in loading.replace_dataset(spark, doubled, target).collect()}
    assert result == {"shoppers": (8, False), "purchases": (24, False), "purchase_lines": (12, False)}
    assert not os.path.exists(target)
    ok = {r.table_name: r.replaced for r in loading.replace_dataset(spark, seed, target).collect()}
    assert all(ok.values())
    assert sorted(read_table(spark, target, "purchases").collect()) == sorted(seed["purchases"].collect())
    # An existing dataset is never written over.
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        loading.replace_dataset(spark, seed, target)


def test_conform_table_from_text_and_types(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    text = StructType([StructField(c, StringType()) for c in PURCHASES.fieldNames()])
    # Made-up text rows for the order table.
    rows = [
        ("1", "5", "2023-02-28", "1.005", "UPI"),
        ("2", "5", "2023-02-30", "10.00", "UPI"),
        ("x", "5", "2023-02-01", "10.00", "UPI"),
        ("4", "5", "2023-02-01", "123456789.00", "UPI"),
        ("5", "5", "2023-02-01", "9.99", "y" * 21),
    ]
    got = {r.order_id: (r.order_amount, r.reject_reason) for r in ig.conform_table(spark.createDataFrame(rows, text), "purchases").collect()}
    assert got == {
        1: (Decimal("1.01"), None),
        2: (Decimal("10.00"), "bad_order_date"),
        None: (Decimal("10.00"), "bad_order_id"),
        4: (None, "amount_overflow"),
        5: (Decimal("9.99"), "too_long"),
    }
    typed = ig.conform_table(seed_tables(spark)["shoppers"], "shoppers")
    assert typed.where("reject_reason IS NOT NULL").count() == 0


def test_append_rows_checks_line_references(spark):
    store = _store(spark)
    lines = spark.createDataFrame(
        [(100, 101, "Home", 1, Decimal("5.00")), (101, 999, "Home", 1, Decimal("5.00"))],
        "order_item_id long, order_id long, product_category string, quantity int, price decimal(10,2)",
    )
    batch = ig.conform_table(lines, "purchase_lines").selectExpr("order_item_id AS ingest_id", "*")
    result = loading.append_rows(spark, batch, store, "purchase_lines")
    assert not result.accepted
    assert [(r.order_item_id, r.violation) for r in result.violations.collect()] == [(101, "unknown_order")]
    assert store.read("purchase_lines").count() == 12


def test_dry_run_predicts_the_loads(spark):
    from cartlens.sources import tables as t

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    predicted = {
        (r.table_name, r.decision): r.records
        for r in loading.feed_load_summary(
            t.shopper_feed(spark, folder), t.order_feed(spark, folder), t.shoppers(spark, folder), t.purchases(spark, folder)
        ).collect()
    }
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"), start=folder)
    signups = loading.load_shoppers(spark, t.shopper_feed(spark, folder), store)
    orders = loading.load_order_feed(spark, t.order_feed(spark, folder), store)
    for table, result in (("shoppers", signups), ("purchases", orders)):
        assert result.accepted.count() == predicted.get((table, "accepted"), 0)
        reasons = {r.reason: r.n for r in result.quarantine.groupBy("reason").agg(F.count("*").alias("n")).collect()}
        want = {d: n for (tb, d), n in predicted.items() if tb == table and d not in ("accepted", "repeat")}
        assert reasons == want


def _orders_of(store):
    return sorted(map(tuple, store.read("purchases").collect()), key=repr)


def test_rejected_records_affect_no_other(spark):
    # Made-up feed: order 900 first arrives with an amount nobody can read.
    feed = _feed(spark, [("900", "1", "2023-05-01", "abc", "UPI"), ("900", "1", "2023-05-01", "5.00", "UPI")])
    store = _store(spark)
    result = loading.load_order_feed(spark, feed, store)
    assert [(r.order_id, r.order_amount) for r in result.accepted.collect()] == [(900, Decimal("5.00"))]
    assert [(r.ingest_id, r.reason) for r in result.quarantine.collect()] == [(0, "bad_amount")]


def test_stopped_load_is_completed(spark):
    # Made-up feed of new orders, some of which disagree or have no known customer.
    rows = [(str(900 + i), str(1 + i % 9), "2023-05-01", "25.00", "UPI") for i in range(60)] + [("901", "2", "2023-05-01", "26.00", "UPI")]
    feed = _feed(spark, rows).repartition(6)
    store = _store(spark)
    accepted = loading.load_order_feed(spark, feed, store).accepted.count()
    whole = _orders_of(store)
    assert accepted == 53 and len(whole) == 12 + accepted
    for name in ("purchases", "purchases_quarantine"):
        _lose_rows(store, name)
    again = loading.load_order_feed(spark, feed, TableStore(spark, store.root, store.start))
    assert again.accepted.count() == accepted and _orders_of(store) == whole
    kept = spark.read.parquet(store.path("purchases_quarantine"))
    assert sorted(r.ingest_id for r in kept.collect()) == sorted(r.ingest_id for r in again.quarantine.collect())


def test_later_loads_change_no_earlier_one(spark):
    # Made-up feeds: the second repeats order 900 with another amount.
    feeds = [_feed(spark, [("900", "1", "2023-05-01", amount, "UPI")]) for amount in ("5.00", "6.00")]
    store = _store(spark)
    for feed in (*feeds, *feeds):
        loading.load_order_feed(spark, feed, store)
    assert [r.order_amount for r in store.read("purchases").where("order_id = 900").collect()] == [Decimal("5.00")]


@pytest.mark.parametrize("name", ["customer_rollup", "month_rollup"])
def test_summaries_equal_fresh_ones_after_a_stop(spark, name):
    store = _store(spark)
    summary = OrderSummary(store, name)
    feed = _feed(spark, [(str(900 + i), None if i % 5 == 0 else str(1 + i % 8), f"2023-0{1 + i % 9}-01" if i % 7 else None, "25.00", "UPI") for i in range(40)])
    batch = loading.load_order_feed(spark, feed, store).batch

    def fresh():
        copy = TableStore(spark, tempfile.mkdtemp(prefix="fresh-"), start=_dataset(spark, {"purchases": store.read("purchases")}))
        return sorted(map(tuple, OrderSummary(copy, name).refresh().collect()), key=repr)

    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    # The first refresh covers all orders, whatever batch it is asked for.
    assert rows(summary.refresh(batch)) == fresh()
    more = loading.load_order_feed(spark, _feed(spark, [("999", "3", "2023-02-02", "", "UPI")]), store).batch
    want = fresh()
    assert rows(summary.refresh(more)) == rows(summary.refresh(more)) == rows(summary.refresh()) == want
    _lose_rows(store, name)
    assert rows(summary.read()) != want
    assert rows(summary.refresh()) == want


def test_restated_months_by_hand(spark):
    # Made-up feed: one late order, one in a new month, one without date or amount.
    feed = _feed(spark, [("900", "1", "2023-01-31", "5.00", "UPI"), ("901", "1", "2024-01-31", "7.00", "UPI"), ("902", "1", "", "", "UPI")])
    nobody = spark.createDataFrame([], SHOPPER_FEED)
    store = _store(spark)
    want = [
        (dt.date(2023, 1, 1), 2, Decimal("4300.00"), 3, Decimal("4305.00")),
        (dt.date(2024, 1, 1), 0, None, 1, Decimal("7.00")),
        (None, 0, None, 1, None),
    ]
    for _ in range(2):
        assert [tuple(r) for r in loading.load_and_restate_months(spark, nobody, feed, store).collect()] == want
    # A second load is set against the first.
    more = _feed(spark, [("903", "1", "2024-01-02", "1.00", "UPI")])
    got = loading.load_and_restate_months(spark, nobody, more, store).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 1), 1, Decimal("7.00"), 2, Decimal("8.00"))]


def test_rows_of_one_customer_are_spread(spark):
    """Without adaptive execution, no task gets the rows of a customer that holds most of the feed."""
    n = 40_000
    rows = spark.range(n).select(F.col("id").alias("ingest_id"), F.when(F.col("id") % 10 < 8, 7).when(F.col("id") % 10 == 8, None).otherwise(F.col("id")).alias("customer_id"))
    rows = rows.select("ingest_id", F.col("customer_id").cast("long"))
    found = spark.range(0, n, 2).select(F.col("id").alias("customer_id"), F.lit("known").alias("state")).unionByName(spark.createDataFrame([(7, "guest")], "customer_id long, state string"))
    before = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        for key, value in zip(before, ("false", "-1", "16"), strict=True):
            spark.conf.set(key, value)
        joined = look_up(rows, found, "customer_id", rows).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in joined.groupBy("task").count().collect()]
        states = {(r.customer_id, r.state) for r in joined.where("ingest_id < 40").collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == n and max(sizes) < n / 8
    assert states == {(7, "guest"), (None, None), (9, None), (19, None), (29, None), (39, None)}
