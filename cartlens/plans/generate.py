"""Seeded, distributed generation of shop tables of any size.

Rows come from ``spark.range`` and per-row hashed draws, so every executor
generates its own slice with no shuffle (order lines need one, to take the
distinct order ids), and the same seed gives the same rows at any partition
count.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartlens.functions.draws import draw, floor_scaled, pick, round_scaled
from cartlens.sources.schemas import PURCHASE_LINES, PURCHASES, SHOPPERS
from cartlens.sources.tables import purchases as read_purchases
from cartlens.sources.tables import read_table, table_path

START = dt.date(2023, 1, 1)

# Cities assigned round-robin to generated customers, by id modulo 5.
CITIES = ["Delhi", "Mumbai", "Bangalore", "Pune", "Hyderabad"]

# Share of orders per payment method.
PAYMENT_SHARES = [("UPI", 0.45), ("Card", 0.44), ("Wallet", 0.1045), ("COD", 0.0055)]

# Share of order lines per product category.
CATEGORY_SHARES = [
    ("Electronics", 0.40),
    ("Fashion", 0.42),
    ("Home", 0.153),
    ("Beauty", 0.02565),
    ("Sports", 0.00135),
]

# The hand-written starter data: 8 customers, 12 orders with one line each.
SEED_CUSTOMERS = [
    (1, "Amit", "2023-01-10", "Delhi"),
    (2, "Riya", "2023-01-15", "Mumbai"),
    (3, "Karan", "2023-02-01", "Delhi"),
    (4, "Sneha", "2023-02-10", "Bangalore"),
    (5, "Arjun", "2023-03-05", "Mumbai"),
    (6, "Neha", "2023-03-12", "Delhi"),
    (7, "Rahul", "2023-04-01", "Pune"),
    (8, "Ananya", "2023-04-18", "Bangalore"),
]
SEED_ORDERS = [
    (101, 1, "2023-01-15", 2500, "UPI"),
    (102, 2, "2023-01-20", 1800, "Card"),
    (103, 1, "2023-02-05", 3200, "UPI"),
    (104, 3, "2023-02-10", 1500, "COD"),
    (105, 4, "2023-02-20", 4000, "Card"),
    (106, 2, "2023-03-01", 2200, "UPI"),
    (107, 5, "2023-03-15", 2700, "Card"),
    (108, 1, "2023-04-02", 3500, "UPI"),
    (109, 6, "2023-04-10", 1600, "COD"),
    (110, 7, "2023-04-20", 2900, "Card"),
    (111, 2, "2023-05-01", 3100, "UPI"),
    (112, 8, "2023-05-10", 2600, "Card"),
]
SEED_ORDER_ITEMS = [
    (1, 101, "Electronics", 1, 2500),
    (2, 102, "Fashion", 2, 900),
    (3, 103, "Electronics", 1, 3200),
    (4, 104, "Home", 1, 1500),
    (5, 105, "Electronics", 2, 2000),
    (6, 106, "Beauty", 2, 1100),
    (7, 107, "Fashion", 3, 900),
    (8, 108, "Electronics", 1, 3500),
    (9, 109, "Home", 1, 1600),
    (10, 110, "Sports", 2, 1450),
    (11, 111, "Electronics", 1, 3100),
    (12, 112, "Fashion", 2, 1300),
]


def seed_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The hand-written starter rows as typed DataFrames."""
    day = dt.date.fromisoformat
    return {
        "shoppers": spark.createDataFrame([(i, n, day(d), c) for i, n, d, c in SEED_CUSTOMERS], SHOPPERS),
        "purchases": spark.createDataFrame(
            [(o, c, day(d), Decimal(a).quantize(Decimal("0.01")), p) for o, c, d, a, p in SEED_ORDERS], PURCHASES
        ),
        "purchase_lines": spark.createDataFrame(
            [(i, o, c, q, Decimal(p).quantize(Decimal("0.01"))) for i, o, c, q, p in SEED_ORDER_ITEMS],
            PURCHASE_LINES,
        ),
    }


def _cents(c) -> F.Column:
    return (c.cast(DecimalType(12, 0)) * F.lit(Decimal("0.01"))).cast(DecimalType(10, 2))


def generate_customers(spark: SparkSession, n: int = 100) -> DataFrame:
    """Customers 1..n: name ``Customer_<id>``, signup two days apart, city by id mod 5."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    cities = F.array(*[F.lit(c) for c in CITIES])
    # Signup dates wrap every 100 years so that any n gives valid dates.
    offset = (F.col("customer_id") * 2) % F.lit(36500)
    return ids.select(
        "customer_id",
        F.concat(F.lit("Customer_"), F.col("customer_id").cast("string")).alias("customer_name"),
        F.date_add(F.lit(START), offset.cast("int")).alias("signup_date"),
        F.element_at(cities, (F.col("customer_id") % 5 + 1).cast("int")).alias("city"),
    )


def generate_orders(spark: SparkSession, n: int = 700, n_customers: int = 100, seed: int = 42) -> DataFrame:
    """Orders 1..n over 181 days from 2023-01-01 with skewed buyers.

    60% of orders go to the first fifth of the customers, the rest to the
    others; amounts are uniform on 700..5700; payment methods are weighted.
    """
    heavy = max(1, n_customers // 5)
    light = max(1, n_customers - heavy)
    oid = F.col("id")
    to_heavy = draw(seed, "buyer-class", oid) < F.lit(int(0.6 * (1 << 32)))
    customer = F.when(to_heavy, 1 + floor_scaled(draw(seed, "heavy", oid), heavy)).otherwise(
        heavy + 1 + floor_scaled(draw(seed, "light", oid), light)
    )
    return spark.range(1, n + 1).select(
        oid.alias("order_id"),
        F.least(customer, F.lit(n_customers)).alias("customer_id"),
        F.date_add(F.lit(START), round_scaled(draw(seed, "date", oid), 180).cast("int")).alias("order_date"),
        _cents(F.lit(70000) + round_scaled(draw(seed, "amount", oid), 500000)).alias("order_amount"),
        pick(draw(seed, "payment", oid), PAYMENT_SHARES).alias("payment_method"),
    )


def generate_order_lines(orders: DataFrame, seed: int = 42) -> DataFrame:
    """One to three lines per distinct order id, ids ``(order_id - 1) * 3 + position``.

    Counts and quantities are 1, 2, 3 with shares 25/50/25%; categories are
    weighted; unit prices are uniform on 300..3300 and independent of the
    order amount.
    """
    ids = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    oid = F.col("order_id")
    k = 1 + round_scaled(draw(seed, "lines", oid), 2)
    lines = ids.select("order_id", F.explode(F.sequence(F.lit(1), k.cast("int"))).alias("position"))
    pos = F.col("position")
    return lines.select(
        ((oid - 1) * 3 + pos).alias("order_item_id"),
        "order_id",
        pick(draw(seed, "category", oid, pos), CATEGORY_SHARES).alias("product_category"),
        (1 + round_scaled(draw(seed, "quantity", oid, pos), 2)).cast("int").alias("quantity"),
        _cents(F.lit(30000) + round_scaled(draw(seed, "price", oid, pos), 300000)).alias("price"),
    )


def generate_purchase_lines(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Synthetic order lines for every stored order under ``root``."""
    return generate_order_lines(read_purchases(spark, root), seed)


def seed_and_generate_dataset(
    spark: SparkSession, root: str, n_customers: int = 100, n_orders: int = 700, seed: int = 42
) -> DataFrame:
    """Write the starter dataset and a generated one under ``root``.

    ``root/starter`` has the hand-written rows, ``root/generated`` the customers, orders and
    order lines that take their place.  Returns the row count of each generated table.
    """
    for name, df in seed_tables(spark).items():
        df.write.parquet(table_path(f"{root}/starter", name))
    made = f"{root}/generated"
    generate_customers(spark, n_customers).write.parquet(table_path(made, "shoppers"))
    generate_orders(spark, n_orders, n_customers, seed).write.parquet(table_path(made, "purchases"))
    generate_purchase_lines(spark, made, seed).write.parquet(table_path(made, "purchase_lines"))
    names = ["shoppers", "purchases", "purchase_lines"]
    counts = [(name, read_table(spark, made, name).count()) for name in names]
    return spark.createDataFrame(counts, "table_name string, row_count long")
