"""Orders and signups read as two streams: an order is released once its customer is known.

An order often arrives before the signup of its customer.  A join of the two streams keeps
it in Spark's state store until then, however long that takes.  State under the state root,
beside that of ``streaming.order_feed``::

    signups/            earliest signup per customer; a new row for an earlier one
    rejected_signups/   signup records set aside, with their reason
    released/           order records with the moment their customer was known

Records may be processed in any order, so the first record of an order and the earliest
signup can change later.  Every such change is released too, and ``released`` reports what
holds for the records that are first now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.plans.integrity import CONFORM_SHOPPER_FEED_SQL, conform_shopper_feed
from cartlens.plans.storage import path_exists, run_folder
from cartlens.sources.schemas import SHOPPER_FEED
from cartlens.sources.tables import shoppers, table_path
from cartlens.streaming.order_feed import CHANGE, FIRST_RECORDS_CTE, OrderFeedState, feed_stream, first_changes, typed_feed

#: Orders of one customer are spread over this many tasks.
SPREAD = 8
SIGNUP = "customer_id long, arrived long, ingest_id long, record string, sign int"
RELEASED = "order_id long, arrived long, ingest_id long, known long"


class WaitingOrders(OrderFeedState):
    """Folders holding the state and results of both feeds; ``known`` are customers who need no signup."""

    def __init__(self, spark: SparkSession, root: str, known: DataFrame):
        super().__init__(spark, root)
        self.known = known.where("customer_id IS NOT NULL").select("customer_id").distinct()

    def run_feeds(self, orders: DataFrame, signups: DataFrame) -> None:
        """Process everything available in both streams, then stop."""
        self.keep_first(orders)
        typed = typed_feed(signups, conform_shopper_feed)
        clean = typed.where("reject_reason IS NULL").select(
            "customer_id", F.unix_micros("received_at").alias("arrived"), "ingest_id", F.lit("").alias("record")
        )
        self.write({"signups": first_changes(clean, "customer_id"), "rejected_signups": typed.where("reject_reason IS NOT NULL")})
        if path_exists(self.spark, self.part("changes")) and path_exists(self.spark, self.part("signups")):
            self.write({"released": self._releases()})

    def _releases(self) -> DataFrame:
        """A stream of releases: at once for known customers, else with the signup."""
        parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part")
        changes = self.spark.readStream.schema(CHANGE).parquet(self.part("changes")).where("sign > 0")
        orders = self.records(changes).select(
            "order_id", "arrived", "ingest_id", "customer_id", F.pmod(F.xxhash64("order_id"), F.lit(SPREAD)).cast("int").alias("_part")
        )
        # Spark judges this table by its size before the repeats and would broadcast it through the driver.
        known = self.known.select("customer_id", parts, F.lit(True).alias("_known")).hint("merge")
        signups = self.spark.readStream.schema(SIGNUP).parquet(self.part("signups")).where("sign > 0")
        signups = signups.select("customer_id", F.col("arrived").alias("known"), parts)
        marked = orders.join(known, ["customer_id", "_part"], "left")
        at_once = marked.where("customer_id IS NULL OR _known").withColumn("known", F.col("arrived"))
        waited = marked.where("customer_id IS NOT NULL AND _known IS NULL").join(signups, ["customer_id", "_part"])
        columns = ["order_id", "arrived", "ingest_id", "known"]
        return at_once.select(*columns).unionByName(waited.select(*columns))

    def released(self) -> DataFrame:
        """One row per released order, with ``released_at``: when both it and its customer had arrived."""
        known = self.read("released", RELEASED).groupBy("order_id", "arrived", "ingest_id").agg(F.min("known").alias("known"))
        released_at = F.timestamp_micros(F.greatest("arrived", "known")).alias("released_at")
        keys = ["order_id", "arrived", "ingest_id"]
        return self.first_changes().join(known, keys).select(*self.COLUMNS, released_at)

    def waiting(self) -> DataFrame:
        """First records of orders whose customer has not signed up."""
        keys = ["order_id", "arrived", "ingest_id"]
        return self.first_changes().join(self.read("released", RELEASED), keys, "left_anti").select(*self.COLUMNS)


def run_waiting_orders(spark: SparkSession, root: str, state_root: str | None = None) -> WaitingOrders:
    """Stream both feeds under dataset root ``root`` to completion; the same ``state_root`` continues from there."""
    state = WaitingOrders(spark, state_root or run_folder(spark, "waiting-orders"), shoppers(spark, root))
    feeds = feed_stream(spark, table_path(root, "order_feed")), feed_stream(spark, table_path(root, "shopper_feed"), schema=SHOPPER_FEED)
    state.run_feeds(*feeds)
    return state


def stream_release_waiting_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders released after streaming both feeds, those that arrived before their customer's signup included."""
    return run_waiting_orders(spark, root).released()


STREAM_RELEASE_WAITING_ORDERS_SQL = f"""{FIRST_RECORDS_CTE},
signups AS (SELECT customer_id, min(received_at) AS known FROM ({CONFORM_SHOPPER_FEED_SQL}) WHERE reject_reason IS NULL GROUP BY 1)
SELECT f.*, CASE WHEN f.customer_id IS NULL OR f.customer_id IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
                 THEN f.received_at ELSE greatest(f.received_at, s.known) END AS released_at
FROM first_records f LEFT JOIN signups s USING (customer_id)
WHERE f.customer_id IS NULL OR s.known IS NOT NULL
   OR f.customer_id IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
"""
