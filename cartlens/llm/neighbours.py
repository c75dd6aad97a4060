"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that
graph is cut into parts of equal size that keep neighbours together.  A small
neural network learns to tell a vector's part.  It places every vector of the
table in its most probable part, and sends a query to as many of its most
probable parts as the sample shows to be enough.  There all inner products are
taken exactly.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.plans.storage import materialize

#: Vectors the partitions are learned from, at most: those with the smallest hashed ids.
FIT_ROWS = 8_000
#: Share of true neighbours, in the sample, that the parts searched must hold.
RECALL = 0.97
#: Vectors, and queries, compared in one task.
BLOCK = 20_000
#: Vectors from which on a part is cut again.
PART_ROWS = 200_000
#: How often a part is cut at most; equal vectors can't be told apart.
LEVELS = 4


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest inner products of each query, largest first; ties to the first."""
    out = []
    # Products taken together are off by so much at most, whatever their order of adding.
    largest = np.sqrt((vectors**2).sum(1).max(initial=0.0))
    for part in np.array_split(queries, max(1, len(queries) * len(vectors) // 4_000_000)):
        scores = part @ vectors.T
        if k < len(vectors):
            least = np.partition(scores, len(vectors) - k, axis=1)[:, -k]
        else:
            least = np.full(len(part), -np.inf)
        slack = 1e-13 * largest * np.sqrt((part**2).sum(1))
        for query, row, limit in zip(part, scores, least - 2 * slack, strict=True):
            near = np.flatnonzero(row >= limit)
            # Taken row by row, equal vectors have equal products, so that they tie.
            exact = (vectors[near] * query).sum(1)
            out.append(near[np.lexsort((near, -exact))[:k]])
    return np.array(out).reshape(len(queries), -1)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with few links between them.

    Starts from the nearest of some random vectors; then each vector moves to the part
    that most of its neighbours are in, strongest wishes first, while there is room.
    """
    n = len(graph)
    rng = np.random.default_rng(seed)
    room = int(np.ceil(1.1 * n / parts))
    wish = vectors @ vectors[rng.choice(n, parts, replace=False)].T
    for step in range(rounds):
        if step:
            wish = 0.01 * (vectors @ np.stack([vectors[part == p].sum(0) / max(1, (part == p).sum()) for p in range(parts)]).T)
            for column in graph.T:
                wish[np.arange(n), part[column]] += 1
                np.add.at(wish, (column, part), 1)
        part, left = np.full(n, -1), np.full(parts, room)
        order = np.argsort(-(wish.max(1) - wish.mean(1)))
        ranked = np.argsort(-wish, axis=1)
        for i in order:
            part[i] = next(p for p in ranked[i] if left[p])
            left[part[i]] -= 1
    return part


@dataclass
class Router:
    """One hidden layer; gives each vector's parts, most probable first."""

    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, target: np.ndarray, hidden: int = 128, epochs: int = 30, seed: int = 5) -> Router:
        """Softmax loss against the share of a vector's neighbours in each part, by Adam."""
        rng = np.random.default_rng(seed)
        x = np.c_[vectors, np.ones(len(vectors))]
        weights = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros((hidden + 1, target.shape[1]))]
        mean, square, step = [0 * w for w in weights], [0 * w for w in weights], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                layer = np.c_[np.maximum(x[rows] @ weights[0], 0), np.ones(len(rows))]
                logits = layer @ weights[1]
                chance = np.exp(logits - logits.max(1, keepdims=True))
                error = (chance / chance.sum(1, keepdims=True) - target[rows]) / len(rows)
                back = (error @ weights[1].T)[:, :-1] * (layer[:, :-1] > 0)
                step += 1
                for i, gradient in enumerate((x[rows].T @ back, layer.T @ error)):
                    mean[i] = 0.9 * mean[i] + 0.1 * gradient
                    square[i] = 0.999 * square[i] + 0.001 * gradient**2
                    weights[i] -= 0.005 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
        return cls(*weights)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        layer = np.maximum(np.c_[vectors, np.ones(len(vectors))] @ self.inner, 0)
        return np.argsort(-(np.c_[layer, np.ones(len(layer))] @ self.outer), axis=1, kind="stable")


def learn_partitions(vectors: np.ndarray, k: int, parts: int) -> tuple[Router, int]:
    """A router to ``parts`` parts, and how many of them a query must visit."""
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = _nearest(vectors, vectors, min(k + 1, len(vectors)))
    part = balanced_parts(near, x, parts)
    target = np.zeros((len(x), parts))
    for column in near.T:
        target[np.arange(len(x)), part[column]] += 1 / near.shape[1]
    # A part of the sample stays out of fitting, to see how many parts queries need.
    fitted = np.arange(len(x)) % 5 > 0
    router = Router.fit(x[fitted], target[fitted])
    ranked = router.ranked(x)
    place = np.argsort(ranked, axis=1)
    asked = np.flatnonzero(~fitted)
    needed = place[asked[:, None], ranked[near[asked], 0]] if len(asked) else np.zeros((1, 1), int)
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return router, int(np.searchsorted(found, RECALL)) + 1


def cut_large_parts(rows: DataFrame, k: int, parts: int) -> DataFrame | None:
    """Move the vectors and queries of large parts to parts of these; None if no part is large.

    ``rows`` is a written table of ``vec_id``, ``vector``, ``part`` and ``asks`` (whether the
    row is a query).  Each large part's router is learned in a task of its own and meets the
    part's rows in blocks.
    """
    large = materialize(rows.where("not asks").groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") > PART_ROWS))
    if large.isEmpty():
        return None

    def learn(sample: pa.Table) -> pa.Table:
        vectors = np.array(sample.column("vector").to_pylist(), float)
        own = max(1, min(parts, len(vectors) // (4 * k)))
        return pa.table({"part": sample.column("part")[:1], "router": [pickle.dumps(learn_partitions(vectors, k, own))]})

    def route(routers: pa.Table, block: pa.Table) -> pa.Table:
        block = block.select(["vec_id", "vector", "part", "asks"])
        if not routers.num_rows or not block.num_rows:
            return block
        router, visits = pickle.loads(routers.column("router")[0].as_py())
        x = np.array(block.column("vector").to_pylist(), float)
        ranked = router.ranked(x / np.linalg.norm(x, axis=1, keepdims=True))
        copies = np.where(block.column("asks").to_numpy(), min(visits, ranked.shape[1]), 1)
        chosen = np.arange(ranked.shape[1]) < copies[:, None]
        # Parts are numbered like the nodes of a tree: no two levels share a number.
        part = (block.column("part")[0].as_py() + 1) * parts + ranked[chosen]
        return block.take(np.repeat(np.arange(len(x)), copies)).set_column(2, "part", pa.array(part, pa.int64()))

    sample = rows.where("not asks").withColumn("_draw", F.rand(5)).join(F.broadcast(large), "part").where(F.col("_draw") * F.col("n") < FIT_ROWS)
    routers = materialize(sample.select("part", "vector").groupBy("part").applyInArrow(learn, "part long, router binary"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = rows.withColumn("_draw", F.rand(6)).join(F.broadcast(large), "part").withColumn("block", F.floor(F.col("_draw") * blocks).cast("int"))
    every = routers.join(large, "part").select("part", "router", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    cut = every.groupBy("part", "block").cogroup(own.drop("_draw", "n").groupBy("part", "block"))
    cut = cut.applyInArrow(route, "vec_id long, vector array<double>, part long, asks boolean")
    return materialize(rows.join(F.broadcast(large), "part", "left_anti").select(cut.columns).union(cut))


def nearest_neighbours(
    table: DataFrame, k: int = 20, every: int = 20, parts: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors, by inner product, of each vector whose id is a multiple of ``every``.

    Returns ``query_id``, ``rank`` (from 1, nearest first, ties to the smaller id), ``vec_id``
    and ``score`` in double precision.  A query's own row is no candidate, rows that repeat
    its id are neither.  Vectors that are null, zero, or hold a null or non-finite number take
    no part, nor do those with a null id, or of another length than most vectors have.
    """
    values = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), values.alias("vector")).where(usable & F.col("vec_id").isNotNull())
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 1
    rows = rows.where(F.size("vector") == size)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toArrow().column("vector").to_pylist()
    vectors = np.array(sample, float).reshape(-1, size)
    parts = max(1, min(parts, len(vectors) // (4 * k)))
    router, visits = learn_partitions(vectors, k, parts) if parts > 1 else (None, 1)

    def route(batches):
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(-1, size)
            ranked = router.ranked(x / np.linalg.norm(x, axis=1, keepdims=True)) if router else np.zeros((len(x), 1), int)
            places = pa.array(list(ranked[:, :visits].astype(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), places], ["vec_id", "vector", "parts"])

    routed = materialize(rows.mapInArrow(route, "vec_id long, vector array<double>, parts array<long>"))
    is_query = F.col("vec_id") % every == 0
    held = routed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    asked = routed.where(is_query).select("vec_id", "vector", F.explode("parts").alias("part"))
    for _ in range(LEVELS):
        cut = cut_large_parts(held.withColumn("asks", F.lit(False)).union(asked.withColumn("asks", F.lit(True))), k, max(parts, 2))
        if cut is None:
            break
        held, asked = cut.where("not asks").drop("asks"), cut.where("asks").drop("asks")
    # Blocks of bounded size: each block of a part's queries meets each block of its vectors.
    blocks = lambda rows, name: rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    grid = F.broadcast(materialize(blocks(held, "rows").join(blocks(asked, "columns"), "part")))
    every_one = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("vec_id"), name).cast("int")
    held = held.join(grid, "part").select("part", own("rows").alias("row"), every_one("columns").alias("column"), "vec_id", "vector")
    asked = asked.join(grid, "part").select("part", every_one("rows").alias("row"), own("columns").alias("column"), "vec_id", "vector")
    asked = asked.toDF("part", "row", "column", "query_id", "query")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("vec_id")
            ids, query_ids = candidates.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
            x, q = (np.array(c.to_pylist(), float) for c in (candidates.column("vector"), queries.column("query")))
            repeats = int(np.unique(ids, return_counts=True)[1].max())
            for query, vector, near in zip(query_ids, q, _nearest(q, x, min(k + repeats, len(x))), strict=True):
                near = near[ids[near] != query]
                out.append((np.full(len(near), query), ids[near], (x[near] * vector).sum(1)))
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    keys = ["part", "row", "column"]
    found = asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
