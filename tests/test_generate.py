"""Generated tables are repeatable at any partitioning and have the intended shares."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartlens.plans import generate


def _orders(spark, n, parts):
    return spark.range(1, n + 1, numPartitions=parts).select(F.col("id").alias("order_id"))


def test_lines_repeatable_across_partitioning(spark):
    a = generate.generate_order_lines(_orders(spark, 5000, 3), seed=7)
    b = generate.generate_order_lines(_orders(spark, 5000, 17).repartition(5), seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    c = generate.generate_order_lines(_orders(spark, 5000, 3), seed=8)
    assert sorted(a.collect()) != sorted(c.collect())


def test_line_shares_and_ranges(spark):
    lines = generate.generate_order_lines(_orders(spark, 60000, 8), seed=42).cache()
    n = lines.count()
    assert n >= 100000
    shares = {r[0]: r[1] / n for r in lines.groupBy("product_category").count().collect()}
    for label, share in generate.CATEGORY_SHARES:
        assert abs(shares.get(label, 0.0) - share) < 0.005, label
    q = {r[0]: r[1] / n for r in lines.groupBy("quantity").count().collect()}
    assert abs(q[1] - 0.25) < 0.005 and abs(q[2] - 0.5) < 0.005 and abs(q[3] - 0.25) < 0.005
    per_order = lines.groupBy("order_id").count()
    k = {r[0]: r[1] / 60000 for r in per_order.groupBy("count").count().collect()}
    assert abs(k[1] - 0.25) < 0.01 and abs(k[2] - 0.5) < 0.01 and abs(k[3] - 0.25) < 0.01
    lo, hi = lines.agg(F.min("price"), F.max("price")).first()
    assert lo >= 300 and hi <= 3300
    ids = lines.select("order_item_id", "order_id", "product_category").collect()
    assert len({r[0] for r in ids}) == n
    lines.unpersist()


def test_customers_and_orders(spark):
    cust = {r.customer_id: r for r in generate.generate_customers(spark, 100).collect()}
    assert cust[1].customer_name == "Customer_1" and str(cust[1].signup_date) == "2023-01-03"
    assert cust[1].city == "Mumbai" and cust[100].city == "Delhi"
    assert str(cust[100].signup_date) == "2023-07-20"
    orders = generate.generate_orders(spark, 50000, 100, seed=1).cache()
    heavy = orders.where(F.col("customer_id") <= 20).count() / 50000
    assert abs(heavy - 0.6) < 0.01
    lo, hi, dlo, dhi = orders.agg(F.min("order_amount"), F.max("order_amount"), F.min("order_date"), F.max("order_date")).first()
    assert lo >= 700 and hi <= 5700 and str(dlo) >= "2023-01-01" and str(dhi) <= "2023-06-30"
    pay = {r[0]: r[1] / 50000 for r in orders.groupBy("payment_method").count().collect()}
    for label, share in generate.PAYMENT_SHARES:
        assert abs(pay.get(label, 0.0) - share) < 0.01, label
    orders.unpersist()


def test_line_ids_round_trip(spark):
    orders = spark.range(1, 2001, numPartitions=4).select(F.col("id").alias("order_id"))
    lines = generate.generate_order_lines(orders, seed=3).collect()
    by_order = {}
    for r in lines:
        order_id, position = divmod(r.order_item_id - 1, 3)
        assert order_id + 1 == r.order_id
        by_order.setdefault(r.order_id, []).append(position + 1)
    assert set(by_order) == set(range(1, 2001))
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_order.values())
