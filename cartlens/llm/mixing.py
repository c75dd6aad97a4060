"""Mixing documents of several sources to target weights.

How much of each source the mix takes is a min-cost flow.  Documents with the
same memberships (one source, or several that overlap) form one supply node;
each of its words can be taken once for free and again at a growing cost, up to
a limit.  Sources are the sinks, with their targets as capacities.  The flow is
solved over these sums alone.  Documents are then chosen in a seeded order until
their words reach the flow, so a rerun makes the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.plans.storage import materialize

#: Sets of sources that documents can belong to, at most; more raise an error.
MAX_PATTERNS = 100_000
#: Ranges of the seeded order in which sums are taken before single documents are.
RANGES = 4096
#: How often the choice goes on after a document that was too large for what was left.
ROUNDS = 3


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Share out ``share`` x all words by weight; what exceeds ``most`` x a source goes to the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    left = min(share, most) * sizes.sum()
    while open_.any():
        offer = left * np.where(open_, weights, 0) / weights[open_].sum()
        over = open_ & (offer > most * sizes)
        if not over.any():
            return np.where(open_, offer, targets)
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        open_ &= ~over
    return targets


def route_capacity(
    supplies: Sequence[float], members: Sequence[Sequence[int]], targets: Sequence[float], copies: int
) -> np.ndarray:
    """Min-cost flow from supply nodes to sources: words taken per node and copy.

    Node ``i`` offers ``supplies[i]`` words ``copies`` times over to the sources
    ``members[i]``; the k-th copy of a word costs k.  Successive cheapest paths: costs
    rise with the copy only, so for each copy in turn all it can still bring to the
    sources is sent, moving earlier flow between sources where that makes room.
    """
    supplies, room = np.asarray(supplies, float), np.array(targets, float)
    taken = np.zeros((len(supplies), copies))
    flow: list[dict[int, float]] = [dict.fromkeys(m, 0.0) for m in members]
    holders: list[set[int]] = [set() for _ in room]
    tiny = 1e-9 * max(1.0, float(supplies.sum()))
    for copy in range(copies):
        for node in range(len(supplies)):
            left = supplies[node]
            while left > tiny:
                # Breadth first: from the node to a source with room, through flow that can move.
                came: dict[int, tuple[int, int] | None] = {s: (-1, node) for s in members[node]}
                queue, end = list(came), None
                for source in queue:
                    if room[source] > tiny:
                        end = source
                        break
                    for other in holders[source]:
                        for target in members[other]:
                            if target not in came:
                                came[target] = (source, other)
                                queue.append(target)
                if end is None:
                    break
                path, at = [], end
                while at >= 0:
                    before, through = came[at]
                    path.append((before, through, at))
                    at = before
                sent = min([left, room[end], *(flow[t][b] for b, t, _ in path if b >= 0)])
                for before, through, source in path:
                    flow[through][source] += sent
                    holders[source].add(through)
                    if before >= 0:
                        flow[through][before] -= sent
                        if flow[through][before] <= tiny:
                            holders[before].discard(through)
                room[end] -= sent
                left -= sent
                taken[node, copy] += sent
    return taken


def choose_documents(docs: DataFrame, quotas: DataFrame, copies: int, seed: int, id_col: str) -> DataFrame:
    """Add ``copies``: whole documents, in seeded order, until each group's words reach its quota.

    ``docs`` has columns ``group``, ``size`` and the id; ``quotas`` has one row per
    ``group`` and its ``quota``, with at most ``MAX_PATTERNS`` groups.  Every document
    is taken as often as all can be; some are taken once more, to fill what is left.  A
    document too large for the gap that is left ends a round, and the next round goes on
    with those that still fit.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col("size"))
    words = docs.groupBy("group").agg(F.sum("size").alias("words")).join(F.broadcast(quotas), "group")
    base = F.when(F.col("words") > 0, F.least(F.floor(F.col("quota") / F.col("words")), F.lit(copies))).otherwise(0)
    gaps = materialize(
        words.withColumn("base", base).withColumn(
            "gap", F.when(F.col("base") < copies, F.col("quota") - F.col("base") * F.col("words")).otherwise(0.0)
        )
    )
    # Documents that matter much for a gap go first, so that small ones can even it out.
    place = F.pmod(F.shiftright(order, 20), F.lit(RANGES)) - F.when(F.col("size") * 20 > F.col("gap"), RANGES).otherwise(0)
    chosen = docs.join(F.broadcast(gaps), "group").select(
        *docs.columns, "base", order.alias("_order"), place.alias("_range"), F.lit(0).alias("_more")
    )
    gaps = gaps.select("group", "gap")
    for _ in range(ROUNDS):
        chosen, gaps = _fill(chosen, gaps, id_col)
    return chosen.withColumn("copies", (F.col("base") + F.col("_more")).cast("int"))


def _fill(docs: DataFrame, gaps: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """One round: mark documents in order until the next would exceed its group's gap.

    Words are summed over ranges of the order first; only the range where a gap is
    filled is looked at by document.
    """
    fits = (F.col("_more") == 0) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    open_ = docs.join(F.broadcast(gaps), "group").where(fits)
    upto = Window.partitionBy("group").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        open_.groupBy("group", "_range", "gap")
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(upto))
        .where("upto > gap")
        .groupBy("group")
        .agg(F.min(F.struct(F.col("_range").alias("cut"), (F.col("upto") - F.col("words")).alias("before"))).alias("c"))
        .select("group", "c.*")
    )
    cuts = materialize(cuts)
    by_order = Window.partitionBy("group").orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, 0)
    last = (
        open_.join(F.broadcast(cuts), "group")
        .where("_range = cut")
        .withColumn("upto", F.col("before") + F.sum("size").over(by_order))
        .where("upto <= gap")
        .groupBy("group")
        .agg(F.max(F.struct("_order", F.col(id_col).alias("id"))).alias("last"))
    )
    ends = materialize(gaps.join(cuts, "group", "left").join(last, "group", "left"))
    within = F.struct("_order", F.col(id_col).alias("id")) <= F.col("last")
    now = fits & (F.col("cut").isNull() | (F.col("_range") < F.col("cut")) | ((F.col("_range") == F.col("cut")) & F.coalesce(within, F.lit(False))))
    marked = materialize(docs.join(F.broadcast(ends), "group").withColumn("_now", now))
    taken = marked.where("_now").groupBy("group").agg(F.sum("size").alias("taken"))
    left = gaps.join(taken, "group", "left").select("group", (F.col("gap") - F.coalesce("taken", F.lit(0))).alias("gap"))
    return marked.withColumn("_more", F.col("_more") + F.col("_now").cast("int")).select(docs.columns), materialize(left)


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    copies: int = 2,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes.

    Sources (a string column, or an array of strings for documents in several) are
    ordered by code point with null last and weigh ``weights``, repeated.  Together
    they get ``share`` x all words; a source gets at most ``copies`` x its own words.

    Returns one row per row of ``docs``: the id, ``size`` (words; 0 for a null text),
    ``source_size`` and ``target`` (sums over the document's sources), ``copies`` (how often
    the mix holds the document) and ``taken`` (words it takes, ``copies`` x ``size``).  A null or empty list of sources counts as the null
    source.  Rows that repeat an id and text are taken or left together.
    """
    many = docs.schema[source_col].dataType.typeName() == "array"
    column = F.col(source_col) if many else F.array(source_col)
    group = F.array_sort(F.array_distinct(F.when(F.size(column) > 0, column).otherwise(F.array(F.lit(None).cast("string")))))
    sized = materialize(docs.select(F.col(id_col).alias(id_col), word_count(F.col(text_col)).alias("size"), group.alias("group")))
    patterns = sized.groupBy("group").agg(F.sum("size").alias("words")).limit(MAX_PATTERNS + 1).collect()
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"documents have more than {MAX_PATTERNS} different sets of sources")
    patterns.sort(key=lambda row: [(x is None, x or "") for x in row.group])
    names = sorted({x for row in patterns for x in row.group}, key=lambda x: (x is None, x or ""))
    place = {x: i for i, x in enumerate(names)}
    members = [[place[x] for x in row.group] for row in patterns]
    sizes = np.zeros(len(names))
    for row, own in zip(patterns, members, strict=True):
        sizes[own] += row.words / (1 if len(own) == 1 else len(own))
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(names))], share, copies)
    taken = route_capacity([row.words for row in patterns], members, targets, copies).sum(1)
    quotas = docs.sparkSession.createDataFrame(
        [
            (row.group, float(quota), int(round(sizes[own].sum())), float(targets[own].sum()))
            for row, own, quota in zip(patterns, members, taken, strict=True)
        ],
        "group array<string>, quota double, source_size long, target double",
    )
    return choose_documents(sized, quotas.select("group", "quota"), copies, seed, id_col).join(
        F.broadcast(quotas.drop("quota")), "group"
    ).select(id_col, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
