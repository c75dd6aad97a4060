"""Declared schemas of the shop tables and their raw text feeds.

Keys are 64-bit integers, money is DECIMAL(10,2).  Only the primary keys are
required; every other column may be NULL.  Text limits are counted in
characters, not bytes.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(10, 2)

SHOPPERS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("signup_date", DateType()),
        StructField("city", StringType()),
    ]
)

PURCHASES = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("order_date", DateType()),
        StructField("order_amount", AMOUNT),
        StructField("payment_method", StringType()),
    ]
)

PURCHASE_LINES = StructType(
    [
        StructField("order_item_id", LongType()),
        StructField("order_id", LongType()),
        StructField("product_category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", AMOUNT),
    ]
)

ORDER_FEED = StructType(
    [
        StructField("ingest_id", LongType()),
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_date", StringType()),
        StructField("order_amount", StringType()),
        StructField("payment_method", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

SHOPPER_FEED = StructType(
    [
        StructField("ingest_id", LongType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("signup_date", StringType()),
        StructField("city", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

SCHEMAS = {
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "order_feed": ORDER_FEED,
    "shopper_feed": SHOPPER_FEED,
}

# Primary key of each stored table.
KEYS = {"shoppers": "customer_id", "purchases": "order_id", "purchase_lines": "order_item_id"}

# Declared character limits of the text columns (customer name 50, city 30,
# payment method 20, product category 30).
TEXT_LIMITS = {
    "shoppers": {"customer_name": 50, "city": 30},
    "purchases": {"payment_method": 20},
    "purchase_lines": {"product_category": 30},
}

# Foreign keys: child table, column, parent table.
REFERENCES = [
    ("purchases", "customer_id", "shoppers"),
    ("purchase_lines", "order_id", "purchases"),
]

# Absolute amounts must stay below this to fit DECIMAL(10,2).
AMOUNT_LIMIT = 100000000

# The stored per-customer summary (see ``operators.rollups.customer_rollup``).
CUSTOMER_ROLLUP = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("n_orders", LongType()),
        StructField("n_amounts", LongType()),
        StructField("n_dates", LongType()),
        StructField("revenue", DecimalType(20, 2)),
        StructField("first_date", DateType()),
        StructField("last_date", DateType()),
    ]
)
SCHEMAS["customer_rollup"] = CUSTOMER_ROLLUP
