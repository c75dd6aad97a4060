"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products of vectors in whole numbers.  Anchors are linked into a minimum
spanning tree.  Once all candidates have scores at an anchor, those at its neighbours in the
tree are bounded without any product: they differ by at most the length of the edge times
the candidate's norm.  Only candidates whose bounds reach into the window of scores that an
anchor still needs are scored exactly.

Anchors are handled in chunks of bounded size.  Each chunk passes twice over the table in
place, without a shuffle of vectors: first for the positives, then for the negatives below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.plans.storage import materialize, run_folder

#: Bytes of anchor vectors per chunk, at most.
CHUNK_BYTES = 32 << 20
#: Anchors in one spanning tree.
TREE_SIZE = 1_024
#: Rows whose bounds are kept in memory at once.
BLOCK_ROWS = 4_096


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """Anchors from the first one on as (anchor, parent, edge length); the first is its own parent."""
    n = len(vectors)
    parent, reach, left = np.zeros(n, int), np.full(n, np.inf), np.ones(n, bool)
    out, at = [], 0
    reach[0] = 0.0
    for _ in range(n):
        out.append((at, int(parent[at]), float(reach[at])))
        left[at] = False
        apart = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
        nearer = left & (apart < reach)
        parent[nearer], reach[nearer] = at, apart[nearer]
        at = int(np.argmin(np.where(left, reach, np.inf)))
    return out


def _first(scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:keep]


class Search:
    """The best candidates of each anchor in each of its windows of scores.

    ``windows[i]`` lists (lowest, highest) allowed scores of anchor i.  Candidates have the
    anchor's label if ``same``, another one otherwise, and never its id.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list, keep: int, same: bool):
        self.ids, self.labels, self.vectors, self.windows, self.keep, self.same = ids, labels, vectors, windows, keep, same
        self.trees = []
        for first in range(0, len(ids), TREE_SIZE):
            tree = spanning_tree(vectors[first : first + TREE_SIZE])
            self.trees.append([(first + a, first + p, edge) for a, p, edge in tree])

    def run(self, blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(anchor's place, window's place, candidate ids, scores) over all ``blocks`` of (ids, labels, vectors)."""
        best = [[(np.zeros(0, np.int64), np.zeros(0)) for _ in w] for w in self.windows]
        for ids, labels, x in blocks:
            norms = np.sqrt((x**2).sum(1))
            for tree in self.trees:
                bounds = {}
                for anchor, parent, edge in tree:
                    if anchor == parent:
                        low = high = x @ self.vectors[anchor]
                    else:
                        # Scores are whole numbers, so one more covers the rounding of the bound.
                        reach = edge * norms + 1
                        low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
                    bounds[anchor] = self._score(anchor, ids, labels, x, low, high, best[anchor])
        for anchor, found in enumerate(best):
            for window, (near, scores) in enumerate(found):
                yield anchor, window, near, scores

    def _score(self, anchor, ids, labels, x, low, high, best):
        """Bring ``best`` up to date with one block; returns the bounds, exact where scored."""
        fits = ((labels == self.labels[anchor]) == self.same) & (ids != self.ids[anchor])
        wanted = np.zeros(len(ids), bool)
        for (least, most), (_, kept) in zip(self.windows[anchor], best, strict=True):
            # A score that enough others reach for certain is out of interest below it.
            certain = low[fits & (low >= least) & (high <= most)]
            if len(certain) >= self.keep:
                least = max(least, np.partition(certain, -self.keep)[-self.keep])
            if len(kept) == self.keep:
                least = max(least, kept[-1])
            wanted |= fits & (high >= least) & (low <= most)
        at = np.flatnonzero(wanted)
        scores = x[at] @ self.vectors[anchor]
        low, high = low.copy(), high.copy()
        low[at] = high[at] = scores
        for i, (least, most) in enumerate(self.windows[anchor]):
            inside = (scores >= least) & (scores <= most)
            near, reached = np.append(best[i][0], ids[at][inside]), np.append(best[i][1], scores[inside])
            order = _first(reached, near, self.keep)
            best[i] = near[order], reached[order]
        return low, high


def _arrays(rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors in whole numbers; all vectors have one length."""
    vectors = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
    return rows.column("id").to_numpy(), rows.column("label").to_numpy(), np.floor(scale * vectors)


def _search(rows: DataFrame, search: Search, scale: int) -> DataFrame:
    """The best of all ``rows`` per anchor and window: ``anchor``, ``window``, ``id``, ``score``, ``rank``."""

    def blocks(batches):
        for batch in map(pa.Table.from_batches, ([b] for b in batches)):
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                yield _arrays(batch.slice(first, BLOCK_ROWS), scale)

    def scan(batches):
        for anchor, window, near, scores in search.run(blocks(batches)):
            if len(near):
                places = [np.full(len(near), anchor, np.int32), np.full(len(near), window, np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(near), pa.array(scores.astype(np.int64))], ["anchor", "window", "id", "score"])

    found = rows.mapInArrow(scan, "anchor int, window int, id long, score long")
    best_first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= search.keep)


def hard_negatives(
    table: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and positive, the rows of other labels that score just below the positive.

    Anchors are the rows whose id is a multiple of ``every``.  Components count as
    ``floor(scale * x)``, and a score is the inner product with the anchor: a whole number,
    exact below 2^53.  An anchor's positives are the first ``positives`` other rows of its
    label; higher scores come first, ties by the smaller id.  For each, the first ``negatives``
    rows of other labels are returned that reach ``lowest`` to ``highest`` percent of the
    positive's score: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a null id or label, or a vector that is null, empty or holds a null or non-finite
    number, take no part.  Of rows that share an id, the one with the smallest label, then
    vector, does.  Vectors are only compared with others of their length.
    """
    values = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & (F.size(vector_col) > 0)
    rows = materialize(
        table.where(usable)
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), values.alias("vector"))).alias("row"))
        .select("id", "row.*")
    )
    is_anchor = F.col("id") % every == 0
    lengths = rows.where(is_anchor).groupBy(F.size("vector").alias("size")).count().collect()
    folder = run_folder(table.sparkSession, "hard-negatives")
    for size, count in lengths:
        alike = rows.where(F.size("vector") == size)
        chunks = -(-count * size * 8 // CHUNK_BYTES)
        for chunk in range(chunks):
            chosen = alike.where(is_anchor & (F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk)).toArrow()
            if chosen.num_rows:
                found = _negatives_of(alike, chosen, positives, negatives, lowest, highest, scale)
                found.write.parquet(f"{folder}/size={size}/chunk={chunk}")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not lengths:
        return table.sparkSession.createDataFrame([], schema)
    return table.sparkSession.read.schema(schema).parquet(folder).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _negatives_of(
    rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, lowest: int, highest: int, scale: int
) -> DataFrame:
    """The result for one chunk of anchors."""
    ids, labels, vectors = _arrays(anchors, scale)
    whole = [(-np.inf, np.inf)]
    near = materialize(_search(rows, Search(ids, labels, vectors, [whole] * len(ids), positives, True), scale))
    # At most ``positives`` scores per anchor; equal ones share a window.
    scores = [set() for _ in ids]
    for anchor, score in near.select("anchor", "score").distinct().collect():
        scores[anchor].add(score)
    scores = [sorted(s, reverse=True) for s in scores]
    windows = [[(-(-lowest * s // 100), highest * s // 100) for s in each] for each in scores]
    below = _search(rows, Search(ids, labels, vectors, windows, negatives, False), scale)
    names = near.sparkSession.createDataFrame(
        [(a, int(ids[a]), w, int(s)) for a, each in enumerate(scores) for w, s in enumerate(each)],
        "anchor int, anchor_id long, window int, positive_score long",
    )
    pairs = near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(names, ["anchor", "positive_score"])
    return below.join(pairs, ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
