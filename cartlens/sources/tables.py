"""Reading the shop tables.

A dataset root holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Tables are read with their declared
schema, so no inference pass runs and column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under dataset root ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def shoppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shoppers")


def purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_lines")


def order_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_feed")


def shopper_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shopper_feed")
