"""The raw order feed read as a stream: the first record of every order, monthly revenue
and customer activity, kept up to date as records arrive.

Spark's state store holds the first record seen per order id.  A record that arrived before
it replaces it, so results don't depend on how the feed is split into batches.  Every such
change is written as rows that count +1 (the new first record) or -1 (the one it replaces).
Two further streams read these changes and keep running totals per month and per customer
and day in the state store; each batch writes the totals that changed, and the latest count.

State under the state root::

    _checkpoint/   progress and state of the four streams
    rejected/      records set aside, with their reason
    changes/       first records added (+1) and replaced (-1)
    months/        totals per month, a new row for every change
    customers/     totals per customer and order date, a new row for every change

``rejected`` and ``changes`` are file sinks, which hold each record once whatever stops.  A
batch of totals that is written again after a stop repeats equal rows, which changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from cartlens.functions.exact import money
from cartlens.plans.integrity import CONFORM_ORDER_FEED_SQL, conform_order_feed
from cartlens.plans.storage import is_directory, path_exists, run_folder
from cartlens.sources.schemas import ORDER_FEED
from cartlens.sources.tables import table_path

RECORD = "customer_id long, order_date date, order_amount decimal(10,2), payment_method string"
#: An arrival in microseconds and the record number order the records of an id.
CHANGE = "order_id long, arrived long, ingest_id long, record string, sign int"
#: Keys are dealt to this many groups, each with one state: a call of Python per key would take far longer than its
#: work.  A batch writes the states of the groups it touches anew, so they should stay small.
KEY_GROUPS = 1 << 12
_TOTALS = "orders long, amounts long, revenue decimal(20,2)"
#: The keys that totals are kept by, in each live table.
_KEYS = {"months": "month date", "customers": "customer_id long, order_date date"}


def typed_feed(source: DataFrame, conform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The records of a feed as typed by ``conform``, for streams that filter them.

    Typing takes most of the time, so records are spread over all tasks first, however few files
    they arrive in.  Filters can't be moved below ``inline``, where they would type each record again.
    """
    typed = conform(source.repartition("ingest_id"))
    return typed.select(F.inline(F.array(F.struct(*typed.columns))))


def first_changes(clean: DataFrame, key: str) -> DataFrame:
    """Changes to the first record of every ``key``, which the state store holds.

    ``clean`` is a stream of ``key``, ``arrived``, ``ingest_id`` and ``record``.
    """
    columns = [key, "arrived", "ingest_id", "record"]

    def first_of_keys(_: tuple, records: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first = {row[0]: tuple(row) for row in json.loads(state.get[0])} if state.exists else {}
        before = {}
        for part in records:
            for row in part[columns].itertuples(index=False, name=None):
                held = first.get(row[0])
                if held is None or row[1:3] < held[1:3]:
                    before.setdefault(row[0], held)
                    first[row[0]] = row
        if before:
            state.update((json.dumps(list(first.values())),))
            rows = [(*first[k], 1) for k in before] + [(*held, -1) for held in before.values() if held]
            yield pd.DataFrame(rows, columns=[*columns, "sign"])

    grouped = clean.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))).groupBy("_group")
    changes = f"{key} long, arrived long, ingest_id long, record string, sign int"
    # The state is one JSON text, as Spark takes far longer to convert arrays from and to Python.
    return grouped.applyInPandasWithState(first_of_keys, changes, "first string", "append", GroupStateTimeout.NoTimeout)


class OrderFeedState:
    """Folders holding the streams' state and results."""

    COLUMNS = ["order_id", "customer_id", "order_date", "order_amount", "payment_method", "received_at"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def part(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stream(self, name: str, rows: DataFrame):
        """A writer that stops when all input there is has been read, and goes on from there next time."""
        return rows.writeStream.option("checkpointLocation", self.part(f"_checkpoint/{name}")).trigger(availableNow=True)

    def run(self, source: DataFrame) -> None:
        """Process everything available in ``source`` (a streaming DataFrame), then stop."""
        self.keep_first(source)
        if path_exists(self.spark, self.part("changes")):
            for query in [self._keep_totals(name) for name in _KEYS]:
                query.awaitTermination()

    def keep_first(self, source: DataFrame) -> None:
        """Bring the first records and the rejected ones up to date, but no totals."""
        typed = typed_feed(source, conform_order_feed)
        record = F.to_json(F.struct(*StructType.fromDDL(RECORD).names)).alias("record")
        clean = typed.where("reject_reason IS NULL").select("order_id", F.unix_micros("received_at").alias("arrived"), "ingest_id", record)
        rejected = typed.where("reject_reason IS NOT NULL")
        self.write({"changes": first_changes(clean, "order_id"), "rejected": rejected})

    def write(self, results: dict[str, DataFrame]) -> None:
        """Append all there is of some streams to their folders."""
        for query in [self.stream(name, rows).format("parquet").start(self.part(name)) for name, rows in results.items()]:
            query.awaitTermination()

    def _keep_totals(self, name: str):
        """Start a stream that keeps totals of the first records by the keys of live table ``name``."""
        rows = self.records(self.spark.readStream.schema(CHANGE).parquet(self.part("changes")))
        amount = F.col("order_amount") * F.col("sign")
        totals = rows.groupBy(*StructType.fromDDL(_KEYS[name]).names).agg(
            F.sum("sign").alias("orders"),
            F.sum(F.when(amount.isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
            money(F.sum(amount)).alias("revenue"),
        )

        def write(changed: DataFrame, batch: int) -> None:
            changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(self.part(name))

        return self.stream(name, totals).outputMode("update").foreachBatch(write).start()

    @staticmethod
    def records(changes: DataFrame) -> DataFrame:
        """The typed records of ``changes``, with their month."""
        return changes.withColumn("_r", F.from_json("record", RECORD)).select(
            "*", "_r.*", F.trunc("_r.order_date", "month").alias("month"), F.timestamp_micros("arrived").alias("received_at")
        )

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """A folder of results; empty before the first batch."""
        if not path_exists(self.spark, self.part(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.part(name))

    def _totals(self, name: str) -> DataFrame:
        """The latest totals of a live table, for keys that have orders."""
        rows = self.read(name, f"{_KEYS[name]}, {_TOTALS}, batch long")
        latest = F.max_by(F.struct(*StructType.fromDDL(_TOTALS).names), "batch").alias("latest")
        keys = StructType.fromDDL(_KEYS[name]).names
        return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*").where("orders > 0")

    def first_changes(self) -> DataFrame:
        """The change that brought each order's first record, with the typed record."""
        added = self.read("changes", CHANGE).where("sign > 0")
        first = added.groupBy("order_id").agg(F.min(F.struct("arrived", "ingest_id", "record")).alias("first"))
        return self.records(first.select("order_id", "first.*"))

    def first_records(self) -> DataFrame:
        """One typed record per order id: the earliest to arrive."""
        return self.first_changes().select(*self.COLUMNS)

    def rejected(self) -> DataFrame:
        """Records set aside, typed as far as possible, with their reason."""
        return self.read("rejected", conform_order_feed(self.spark.createDataFrame([], ORDER_FEED)).schema)

    def monthly_revenue(self) -> DataFrame:
        """Orders and revenue per calendar month of the first records."""
        revenue = F.when(F.col("amounts") > 0, F.col("revenue")).alias("revenue")
        return self._totals("months").select("month", "orders", revenue).orderBy(F.col("month").asc_nulls_last())

    def customer_activity(self) -> DataFrame:
        """Orders, revenue and last order date of every customer with a first record."""
        return (
            self._totals("customers")
            .where("customer_id IS NOT NULL")
            .groupBy("customer_id")
            .agg(
                F.sum("orders").alias("orders"),
                money(F.sum(F.when(F.col("amounts") > 0, F.col("revenue")))).alias("revenue"),
                F.max("order_date").alias("last_order_date"),
            )
        )


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = ORDER_FEED) -> DataFrame:
    """The order feed (or one of another ``schema``) at ``path`` as a streaming DataFrame.

    ``path`` is a folder that new feed files land in, or a single Parquet
    file (then its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_order_feed_stream(spark: SparkSession, root: str, state_root: str | None = None) -> OrderFeedState:
    """Stream the order feed under dataset root ``root`` to completion.

    State goes to ``state_root``, or to a new folder under the shared
    checkpoint root.  Running again with the same state root continues from
    the recorded progress.
    """
    state = OrderFeedState(spark, state_root or run_folder(spark, "order-feed-stream"))
    state.run(feed_stream(spark, table_path(root, "order_feed")))
    return state


def stream_order_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First typed record per order id after streaming the whole feed."""
    return run_order_feed_stream(spark, root).first_records()


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders and revenue kept by the stream, after the whole feed."""
    return run_order_feed_stream(spark, root).monthly_revenue()


def stream_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer orders, revenue and last order date kept by the stream."""
    return run_order_feed_stream(spark, root).customer_activity()


FIRST_RECORDS_CTE = f"""
WITH t AS ({CONFORM_ORDER_FEED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at, ingest_id) AS rn
      FROM t WHERE reject_reason IS NULL),
first_records AS (SELECT order_id, customer_id, order_date, order_amount, payment_method, received_at
                  FROM r WHERE rn = 1)
"""


STREAM_ORDER_FEED_DEDUP_SQL = FIRST_RECORDS_CTE + "SELECT * FROM first_records"

STREAM_MONTHLY_REVENUE_SQL = (
    FIRST_RECORDS_CTE
    + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS revenue
FROM first_records GROUP BY 1
"""
)

STREAM_CUSTOMER_ACTIVITY_SQL = (
    FIRST_RECORDS_CTE
    + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_amount) AS DECIMAL(20,2)) AS revenue,
       max(order_date) AS last_order_date
FROM first_records WHERE customer_id IS NOT NULL GROUP BY 1
"""
)

STREAM_SQL = {
    "stream_order_feed_dedup": STREAM_ORDER_FEED_DEDUP_SQL,
    "stream_monthly_revenue": STREAM_MONTHLY_REVENUE_SQL,
    "stream_customer_activity": STREAM_CUSTOMER_ACTIVITY_SQL,
}
