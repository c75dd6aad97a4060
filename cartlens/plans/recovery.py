"""A second chance for quarantined feed records that are only written in another notation.

The quarantine is kept like the other stored tables: nothing in it is overwritten.  A record
that is judged again gets a row of the next ``revision``, which has its new reason, or none
once it has left the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cartlens.functions.parsing import plain_amount, plain_day, without_prefix
from cartlens.plans import integrity as ig
from cartlens.plans.loading import decide_orders, decide_shoppers
from cartlens.plans.storage import materialize
from cartlens.plans.store import TableStore, batch_id
from cartlens.sources.schemas import KEYS, ORDER_FEED, SCHEMAS, SHOPPER_FEED

#: How the fields of each feed are rewritten.
NOTATIONS = {
    "shoppers": {"customer_id": lambda c: without_prefix(c, "C-"), "signup_date": plain_day},
    "purchases": {"order_id": lambda c: without_prefix(c, "ORD"), "order_date": plain_day, "order_amount": plain_amount},
}


def _revisions(store: TableStore, table: str) -> DataFrame:
    """The latest row of every record that was ever quarantined; no reason means that it left."""
    empty = {"shoppers": (ig.conform_shopper_feed, SHOPPER_FEED), "purchases": (ig.conform_order_feed, ORDER_FEED)}
    conform, feed = empty[table]
    typed = conform(store.spark.createDataFrame([], feed)).drop("reject_reason").schema
    schema = StructType([*typed.fields, StructField("reason", StringType()), StructField("revision", IntegerType())])
    rows = store.added(f"{table}_quarantine", schema).fillna(0, ["revision"])
    latest = F.max_by(F.struct(*schema.names), "revision").alias("latest")
    return rows.groupBy("batch", "ingest_id").agg(latest).select("latest.*", "batch")


def quarantined(store: TableStore, table: str) -> DataFrame:
    """The records of ``table``'s feed that are in quarantine now, typed as far as possible, with their reason."""
    return _revisions(store, table).where("reason IS NOT NULL").drop("revision")


def _recover(store: TableStore, table: str, feed: DataFrame, batch: str | None, decide) -> DataFrame:
    """Judge the quarantined records of one loaded feed again; returns the rows accepted."""
    batch = batch or batch_id(feed)
    recovered = f"{batch}-recovered"
    held = materialize(_revisions(store, table).where(F.col("batch") == batch))
    fixes: dict[str, Column] = {name: fix(F.col(name)) for name, fix in NOTATIONS[table].items()}
    repaired = feed.join(held.select("ingest_id"), "ingest_id", "left_semi").withColumns(fixes)
    decided = materialize(decide(repaired, store.read(table, without=recovered)))
    accepted = decided.where("decision = 'accepted'").select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])
    rows = store.add(table, recovered, accepted, KEYS[table])

    # Only after the rows are stored do their records leave the quarantine.
    columns = [c for c in held.columns if c not in ("revision", "batch")]
    judged = decided.withColumn("reason", F.expr("CASE WHEN decision NOT IN ('accepted', 'repeat') THEN decision END"))
    before = held.select("ingest_id", "revision", F.struct(*columns).alias("_before"))
    changed = judged.select(*columns).join(before, "ingest_id").where(~F.struct(*columns).eqNullSafe(F.col("_before")))
    changed.select(*columns, (F.col("revision") + 1).alias("revision"), F.lit(batch).alias("batch")).write.mode("append").partitionBy(
        "batch"
    ).parquet(store.path(f"{table}_quarantine"))
    return rows


def recover_quarantined_orders(
    spark: SparkSession,
    shopper_feed: DataFrame,
    order_feed: DataFrame,
    store: TableStore,
    shopper_batch: str | None = None,
    order_batch: str | None = None,
) -> DataFrame:
    """Repair the notation of quarantined records and load what was held back by it.

    Run after ``load_shoppers`` and ``load_order_feed``, with the same feeds and batch names.
    Prefixed ids, dates written DD/MM/YYYY or with a time, and commas between thousands are
    rewritten.  Then every quarantined record, changed or not, is judged by the rules of the
    loads against the tables as they now stand, signups first: an order is accepted, too, when
    its customer's signup was repaired.  Accepted records and their repeats leave the
    quarantine, the others stay with their new reason.

    Returns the orders recovered from this feed.  Running it again, after a stop or after
    success, adds no row twice and returns the same, plus orders whose customers have
    signed up since.
    """
    _recover(store, "shoppers", shopper_feed, shopper_batch, decide_shoppers)
    shoppers = store.read("shoppers")
    return _recover(store, "purchases", order_feed, order_batch, lambda feed, stored: decide_orders(feed, stored, shoppers))
