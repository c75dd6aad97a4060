"""Stored tables that loads only ever add to.

A table is the dataset it started from, read in place, plus one Parquet partition per
loaded batch.  A batch is added by writing those of its rows that its partition lacks.  So
loading it again after success adds nothing, and after a stop it adds what is missing.  No
file is overwritten or removed.

``OrderSummary`` keeps counts and sums of the orders up to date in the same way: for each
batch it adds the difference between what the orders say and what it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartlens.functions.exact import money
from cartlens.plans.storage import path_exists
from cartlens.sources.schemas import CUSTOMER_ROLLUP, SCHEMAS
from cartlens.sources.tables import read_table

#: The batch that rows of the starting dataset belong to.
START = "start"


def batch_id(df: DataFrame, key: str = "ingest_id") -> str:
    """A name for a feed batch derived from its content.

    The same records give the same name however they are partitioned: it
    combines the row count and key range with an order-independent XOR of
    row hashes.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(*[F.col(c) for c in df.columns])).alias("h"),
        F.min(key).alias("lo"),
        F.max(key).alias("hi"),
    ).first()
    return f"{row['lo']}-{row['hi']}-{row['n']}-{(row['h'] or 0) & ((1 << 64) - 1):x}"


class TableStore:
    """Tables under ``root``, some of which start from the dataset root ``start``.

    One writer per table at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, start: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.start = start

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def added(self, name: str, schema: StructType) -> DataFrame:
        """All rows that loads have added to ``name``, with their ``batch``."""
        schema = StructType([*schema.fields, StructField("batch", StringType())])
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def rows(self, table: str) -> DataFrame:
        """All rows of a shop table, with their ``batch``."""
        added = self.added(table, SCHEMAS[table])
        if self.start is None or not path_exists(self.spark, f"{self.start}/{table}.parquet"):
            return added
        return read_table(self.spark, self.start, table).withColumn("batch", F.lit(START)).unionByName(added)

    def read(self, table: str, without: str | None = None) -> DataFrame:
        """A shop table, or what it was ``without`` one batch."""
        rows = self.rows(table)
        if without is not None:
            rows = rows.where(F.col("batch") != without)
        return rows.drop("batch")

    def add(self, name: str, batch: str, rows: DataFrame, key: str | list[str]) -> DataFrame:
        """Write those ``rows`` of ``batch`` that are not stored yet; returns the whole batch, read back.

        ``key`` tells the rows of a batch apart and is never NULL.
        """
        stored = lambda: self.added(name, rows.schema).where(F.col("batch") == batch).drop("batch")
        missing = rows.join(stored().select(key), key, "left_anti").select(*rows.columns, F.lit(batch).alias("batch"))
        missing.write.mode("append").partitionBy("batch").parquet(self.path(name))
        return stored()


class OrderSummary:
    """Counts, revenue and dates of the stored orders per customer or per month.

    The stored parts of a batch add up to its figures.  ``refresh`` compares them with the
    orders and adds the difference, for changed keys only, so that it can be repeated and
    stopped at any time.
    """

    #: Name, type and meaning of each summary's key.
    KEYS = {
        "customer_rollup": ("customer_id", "long", "customer_id"),
        "month_rollup": ("month", "date", "trunc(order_date, 'month')"),
    }
    SUMS = ["n_orders", "n_amounts", "n_dates", "revenue"]

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name
        self.key, kind, self.of_order = self.KEYS[name]
        self.schema = StructType([*StructType.fromDDL(f"{self.key} {kind}").fields, *CUSTOMER_ROLLUP.fields[1:]])

    def _merged(self, parts: DataFrame, *keys: str) -> DataFrame:
        """Parts of the summary put together: counts and revenue add up, dates take the extremes."""
        sums = [(money(F.sum(c)) if c == "revenue" else F.sum(c)).alias(c) for c in self.SUMS]
        return parts.groupBy(*keys).agg(*sums, F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))

    def _stored(self, batches: Column) -> DataFrame:
        return self.store.added(self.name, self.schema).where(batches)

    def refresh(self, batch: str | None = None) -> DataFrame:
        """Bring the summary up to date with ``batch``, or with all orders; returns it.

        A summary that was never finished before is compared with all orders in any case.
        """
        if not path_exists(self.store.spark, f"{self.store.path(self.name)}/_SUCCESS"):
            batch = None
        chosen = F.lit(True) if batch is None else F.col("batch") == batch
        orders = self.store.rows("purchases").where(chosen)
        wanted = orders.groupBy(F.expr(self.of_order).alias(self.key), "batch").agg(
            F.count("*").alias("n_orders"),
            F.count("order_amount").alias("n_amounts"),
            F.count("order_date").alias("n_dates"),
            money(F.sum("order_amount")).alias("revenue"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        held = self._stored(chosen).select(self.key, "batch", *[(-F.col(c)).alias(c) for c in self.SUMS], "first_date", "last_date")
        missing = self._merged(wanted.unionByName(held), self.key, "batch").where("n_orders <> 0")
        missing.write.mode("append").partitionBy("batch").parquet(self.store.path(self.name))
        return self.read()

    def read(self, without: str | None = None) -> DataFrame:
        """One row per key, or what the summary was ``without`` one batch."""
        chosen = F.lit(True) if without is None else F.col("batch") != without
        return self._merged(self._stored(chosen), self.key).select(*self.schema.names)
