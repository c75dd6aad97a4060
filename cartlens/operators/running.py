"""Running totals over a global order without gathering every row in one task.

A window with ``orderBy`` and no ``partitionBy`` moves the whole input into a
single task.  Here the rows are range-partitioned on the sort key, the
partition number is fixed by a reliable checkpoint (so recomputation cannot
move a row to another partition), each partition's totals are summed into
offsets (one row per partition, a proven small table that is broadcast), and
the running total inside each partition is a window partitioned by that
partition number.  Range partitioning on a unique sort key keeps the tasks
balanced even when many rows share a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.plans.storage import ensure_checkpoint_dir

_PART = "_range_part"


def running_totals(
    df: DataFrame,
    order: list[Column],
    sums: dict[str, Column],
) -> DataFrame:
    """Add running totals of ``sums`` (name -> column) in the order ``order``.

    ``order`` must be a total order (end it with a unique key) so the result is
    repeatable.  Each output column ``name`` holds the total from the first row
    through the current one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = df.select("*", *[c.alias(f"_v_{name}") for name, c in sums.items()])
    ranged = (
        values.repartitionByRange(*order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(_PART)
        .agg(*[F.sum(f"_v_{name}").alias(f"_p_{name}") for name in sums])
        .select(
            _PART,
            *[
                F.coalesce(F.sum(f"_p_{name}").over(before), F.lit(0)).alias(f"_o_{name}")
                for name in sums
            ],
        )
    )
    upto = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), _PART).select(
        *df.columns,
        *[(F.sum(f"_v_{name}").over(upto) + F.col(f"_o_{name}")).alias(name) for name in sums],
    )
    return out
