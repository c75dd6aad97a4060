"""Looking up keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with at least this fraction of the counted rows are handled apart.
PARTS = 1000


def look_up(rows: DataFrame, found: DataFrame, key: str, counted: DataFrame, spread_by: str = "ingest_id") -> DataFrame:
    """Left join of ``rows`` with ``found``, which has one row per ``key`` and at least one more column.

    In a plain join all rows of one key meet in one task, such as the orders of a guest
    account.  Keys that hold at least one in ``PARTS`` of the rows of ``counted`` are at most
    ``PARTS`` many, so what is found for them is broadcast and their rows are spread by
    ``spread_by``, as are rows without a key.  All other keys are shuffled.  ``counted`` has
    the rows whose keys are looked up; pass a written table.
    """
    values = [c for c in found.columns if c != key]
    sizes = counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    least = sizes.agg(F.sum("_n").alias("n")).select(F.col("n") / PARTS).scalar()
    often = sizes.where(F.col("_n") >= least).select(key)
    value = F.struct(*values)
    hot = often.join(found, key, "left").select(key, value.alias("_hot"))
    cold = found.select(key, F.lit(0).alias("_part"), value.alias("_cold"))
    alone = F.col("_hot").isNull() & F.col(key).isNotNull()
    return (
        rows.join(F.broadcast(hot), key, "left")
        .withColumn("_part", F.when(alone, 0).otherwise(1 + F.pmod(F.xxhash64(spread_by), F.lit(997)).cast("int")))
        .join(cold, [key, "_part"], "left")
        .select(*rows.columns, *[F.coalesce("_hot", "_cold")[c].alias(c) for c in values])
    )
