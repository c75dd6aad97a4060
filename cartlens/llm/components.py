"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.plans.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` (numbers).  Returns ``node`` and
    ``root`` for every node that has a link to another node, apart from the
    roots themselves.  Every pass replaces the links of a node by links to the
    smallest node next to it, until each node has one link, to its root.  Each
    pass is written to the checkpoint folder, so a lost executor costs one pass.
    """
    stars = materialize(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while not _are_stars(stars):
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = (
            both.where("root > node")
            .join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        moved = larger.join(least, "node").where("root <> least").select("root", "least")
        stars = materialize(least.union(moved).distinct().toDF("node", "root"))
    return stars


def _are_stars(stars: DataFrame) -> bool:
    """True when every node has one link and no root has a link of its own."""
    repeated = stars.groupBy("node").count().where("count > 1").select("node")
    chained = stars.select(F.col("root").alias("node")).join(stars, "node", "left_semi")
    return repeated.union(chained).isEmpty()
