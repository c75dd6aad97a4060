"""A join for keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(
    rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str, parts: int = 1000
) -> DataFrame:
    """Left join of ``rows`` with one row per key, however uneven the keys are.

    ``groups`` has unique values of ``key`` and, in ``size``, how many rows each
    has.  Keys with at least one ``parts``-th of the counted rows are at most
    ``parts`` many, so those are broadcast; rows of such keys are spread by
    ``spread_by`` instead of meeting in one task.  All other keys are shuffled.
    ``groups`` is read three times: pass a written table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = F.struct(*(c for c in groups.columns if c != key))
    often = F.col(size) * F.lit(parts) >= F.lit(total)
    hot = groups.where(often).select(key, values.alias("_hot"))
    cold = groups.where(~often).select(key, F.lit(0).alias("_part"), values.alias("_cold"))
    part = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.hash(spread_by), F.lit(997)))
    found = F.coalesce("_hot", "_cold")
    return (
        rows.join(F.broadcast(hot), key, "left")
        .withColumn("_part", part)
        .join(cold, [key, "_part"], "left")
        .select(*rows.columns, *(found[c].alias(c) for c in groups.columns if c != key))
    )
