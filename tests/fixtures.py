"""Small hand-checked tables for golden tests.

``seed_*`` is the eight-customer starter data; ``edge_*`` is made up for these
tests to hit NULLs, tier boundaries, same-day orders, an empty month, a year
boundary and revenue ties.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cartlens.plans.generate import seed_tables
from cartlens.sources.schemas import PURCHASES, SHOPPERS


def d(text: str | None):
    return None if text is None else dt.date.fromisoformat(text)


def m(text: str | None):
    return None if text is None else Decimal(text)


def seed(spark):
    return seed_tables(spark)


EDGE_SHOPPERS = [
    (1, "A", None, "North"),
    (2, "B", None, "North"),
    (3, "C", None, "South"),
    (4, "D", None, None),
    (5, "E", None, "South"),
    (6, "F", None, "West"),
]

EDGE_ORDERS = [
    (1, 1, "2023-11-30", "999.99"),
    (2, 1, "2023-12-01", "1000.00"),
    (3, 1, "2024-01-31", "500.01"),
    (4, 2, "2023-11-15", "400.00"),
    (5, 2, "2023-11-15", "600.00"),
    (6, 3, "2023-12-10", "3000.00"),
    (7, 3, "2024-03-01", "3000.00"),
    (8, 3, None, "100.00"),
    (9, 4, "2024-01-01", "3000.01"),
    (10, 5, "2024-01-05", None),
    (11, 5, "2024-01-06", None),
    (12, None, "2023-12-20", "2500.00"),
]


def edge(spark):
    shoppers = spark.createDataFrame(EDGE_SHOPPERS, SHOPPERS)
    purchases = spark.createDataFrame(
        [(o, c, d(day), m(a), "UPI") for o, c, day, a in EDGE_ORDERS], PURCHASES
    )
    return {"shoppers": shoppers, "purchases": purchases}


def orders(spark, rows):
    """Purchases from (order_id, customer_id, date text, amount text) tuples."""
    return spark.createDataFrame([(o, c, d(day), m(a), None) for o, c, day, a in rows], PURCHASES)
