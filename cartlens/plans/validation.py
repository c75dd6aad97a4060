"""Table-level typing and integrity jobs over a dataset root.

Each function takes ``(spark, root)`` and returns a DataFrame.
``clean_purchases`` also writes the conflicting rows to a conflict folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import integrity as ig
from cartlens.plans.loading import FEED_LOAD_SUMMARY_SQL
from cartlens.plans.loading import feed_load_summary as summary
from cartlens.plans.storage import run_folder
from cartlens.sources import tables as t


def conform_order_feed(spark: SparkSession, root: str) -> DataFrame:
    return ig.conform_order_feed(t.order_feed(spark, root))


def conform_shopper_feed(spark: SparkSession, root: str) -> DataFrame:
    return ig.conform_shopper_feed(t.shopper_feed(spark, root))


def conform_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return ig.conform_purchase_lines(t.purchase_lines(spark, root))


def purchase_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return ig.purchase_key_violations(t.purchases(spark, root))


def order_feed_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return ig.order_feed_key_violations(t.order_feed(spark, root), t.purchases(spark, root))


def orphan_purchases(spark: SparkSession, root: str) -> DataFrame:
    return ig.orphan_purchases(t.purchases(spark, root), t.shoppers(spark, root))


def orphan_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return ig.orphan_purchase_lines(t.purchase_lines(spark, root), t.purchases(spark, root))


def feed_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records per table and load decision if both feeds under ``root`` were loaded now."""
    return summary(t.shopper_feed(spark, root), t.order_feed(spark, root), t.shoppers(spark, root), t.purchases(spark, root))


def clean_purchases(spark: SparkSession, root: str, conflict_path: str | None = None) -> DataFrame:
    """Clean purchases; conflicting rows are written to ``conflict_path``.

    Without a path, the conflicts go to a new folder under the shared
    checkpoint root.  Returns the clean rows.
    """
    clean, conflicts = ig.clean_purchases(t.purchases(spark, root))
    conflicts.write.mode("errorifexists").parquet(conflict_path or run_folder(spark, "purchase-conflicts"))
    return clean


VALIDATION_SQL = {
    "conform_order_feed": ig.CONFORM_ORDER_FEED_SQL,
    "conform_shopper_feed": ig.CONFORM_SHOPPER_FEED_SQL,
    "conform_purchase_lines": ig.CONFORM_PURCHASE_LINES_SQL,
    "purchase_key_violations": ig.PURCHASE_KEY_VIOLATIONS_SQL,
    "order_feed_key_violations": ig.ORDER_FEED_KEY_VIOLATIONS_SQL,
    "orphan_purchases": ig.ORPHAN_PURCHASES_SQL,
    "orphan_purchase_lines": ig.ORPHAN_PURCHASE_LINES_SQL,
    "clean_purchases": ig.CLEAN_PURCHASES_SQL,
    "feed_load_summary": FEED_LOAD_SUMMARY_SQL,
}
