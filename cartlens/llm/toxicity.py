"""Toxicity of texts, scored by a factorization machine over hashed words.

A linear model adds up single words.  A factorization machine also weighs every
pair of words, through short vectors whose dot products are learned, so that an
insult next to a mention of a group can count more than both on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import NON_LETTERS, text_slices, word_hashes

#: Slots that words are hashed to.
SLOTS = 1 << 20
#: Labelled documents the model is fitted on, at most: those with the smallest hashed ids.
FIT_ROWS = 10_000
#: A toxic document that is missed counts as so many clean ones that are accused.
MISS_COST = 5.0


def word_slots(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: how many, their distinct word slots, and the text of each slot."""
    for first, end, data, offsets in text_slices(texts):
        hashes, rows = word_hashes(data, offsets, NON_LETTERS)
        both = np.sort((rows << 20) | (hashes & np.uint64(SLOTS - 1)).astype(np.int64))
        both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
        yield end - first, both & (SLOTS - 1), both >> 20


@dataclass
class FactorizationMachine:
    """Bias, a weight and a vector per known term; ``scale`` (0: unknown) weighs each slot's presence."""

    scale: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        slots: np.ndarray,
        rows: np.ndarray,
        labels: np.ndarray,
        rank: int = 4,
        epochs: int = 10,
        least_evidence: float = 1.0,
        least_rows: int = 20,
        least_scale: float = 0.5,
        decay: float = 2e-3,
        seed: int = 7,
    ) -> FactorizationMachine:
        """Fit by Adagrad on the logistic loss over batches of rows.

        A term's presence is scaled by the evidence it gives alone: the log odds of the
        label among its rows against those among all rows, drawn towards 0 where rows are
        few.  A term in ``least_rows`` rows has a scale of ``least_scale`` at least, however
        little it tells alone, as it may tell much next to another.  Rarer terms below
        ``least_evidence`` are left out, so the many chance words of long texts can't add up.
        """
        rng = np.random.default_rng(seed)
        share = labels.mean() if len(labels) else 0.0
        if not 0 < share < 1:
            return cls(np.zeros(SLOTS, np.float32), 6.0 if share == 1 else -6.0, np.zeros(SLOTS), np.zeros((SLOTS, 0)))
        prior = 10.0
        ones = np.bincount(slots, labels[rows], SLOTS)
        held = np.bincount(slots, minlength=SLOTS)
        zeros = held - ones
        odds = np.log((ones + prior * share) / (zeros + prior * (1 - share))) - np.log(share / (1 - share))
        alone = np.where(np.abs(odds) >= least_evidence, np.abs(odds), 0)
        scale = np.where(held >= least_rows, np.maximum(np.abs(odds), least_scale), alone).astype(np.float32)
        model = cls(scale, float(np.log(share / (1 - share))), np.zeros(SLOTS), rng.normal(0, 0.01, (SLOTS, rank)))
        used = scale[slots] > 0
        slots, rows = slots[used], rows[used]
        bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
        seen_w, seen_v, seen_b = np.full(SLOTS, 1e-4), np.full((SLOTS, rank), 1e-4), 1e-4
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for part in np.array_split(order, max(1, len(order) // 64)):
                sizes = bounds[part + 1] - bounds[part]
                own = np.repeat(np.arange(len(part)), sizes)
                place = np.repeat(bounds[part] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                terms = slots[place]
                x = scale[terms]
                margin, sums = model._margins(terms, own, len(part))
                error = (1 / (1 + np.exp(-margin)) - labels[part]) / len(part)
                there, back = np.unique(terms, return_inverse=True)
                sum_by_term = lambda v: np.bincount(back, v, len(there)).astype(float)
                vectors = model.vectors[there]
                grad_w = sum_by_term(error[own] * x) + decay * model.weights[there]
                grad_v = np.stack([sum_by_term(error[own] * x * s[own]) for s in sums.T], 1)
                grad_v += vectors * (decay - sum_by_term(error[own] * x**2)[:, None])
                seen_w[there] += grad_w**2
                seen_v[there] += grad_v**2
                seen_b += error.sum() ** 2
                model.weights[there] -= 0.1 * grad_w / np.sqrt(seen_w[there])
                model.vectors[there] -= 0.05 * grad_v / np.sqrt(seen_v[there])
                model.bias -= 0.1 * error.sum() / np.sqrt(seen_b)
        return model

    def _margins(self, terms: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Logits of ``n`` rows, and for each the sum of its terms' vectors."""
        x = self.scale[terms]
        vectors = self.vectors[terms] * x[:, None]
        sums = np.stack([np.bincount(rows, v, n) for v in vectors.T], 1) if vectors.shape[1] else np.zeros((n, 0))
        own = np.bincount(rows, (vectors**2).sum(1), n)
        linear = np.bincount(rows, self.weights[terms] * x, n)
        return np.clip(self.bias + linear + ((sums**2).sum(1) - own) / 2, -30, 30), sums

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score of each text: 0.5 where accusing and clearing it cost the same on average."""
        margins = [np.zeros(0)]
        for n, slots, rows in word_slots(texts):
            known = self.scale[slots] > 0
            margins.append(self._margins(slots[known], rows[known], n)[0])
        return 1 / (1 + np.exp(-np.concatenate(margins)) / MISS_COST)


def held_out(id_col: str = "doc_id"):
    """Condition for the fifth of the ids that fitting never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> FactorizationMachine:
    """Fit on labelled documents outside the held-out fifth, ``FIT_ROWS`` at most.

    Labels that are null, or whose id is null or has no document, are not used.  If an
    id repeats, its rows count as separate examples, within the same limit.
    """
    marked = labels.select(F.col(id_col).cast("long").alias("_id"), F.col("toxic").cast("double").alias("_label"))
    chosen = (
        marked.where(F.col("_id").isNotNull() & F.col("_label").isNotNull() & ~held_out("_id"))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(FIT_ROWS)
    )
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))

    def features(batches):
        for batch in batches:
            parts = []
            for n, slots, rows in word_slots(batch.column("_text")):
                own = np.split(slots.astype(np.int32), np.searchsorted(rows, np.arange(1, n)))
                parts += [x.tobytes() for x in own]
            yield pa.RecordBatch.from_pydict({"_id": batch.column("_id"), "_label": batch.column("_label"), "_slots": pa.array(parts, pa.binary())})

    found = (
        rows.join(F.broadcast(chosen), "_id")
        .select("_id", "_label", "_text")
        .mapInArrow(features, "_id long, _label double, _slots binary")
        # Ids can repeat among the documents, so their rows are limited once more.
        .orderBy(F.xxhash64("_id"), "_id", "_label", F.xxhash64("_slots"), "_slots")
        .limit(FIT_ROWS)
        .toArrow()
        .sort_by([("_id", "ascending"), ("_label", "ascending"), ("_slots", "ascending")])
    )
    parts = [np.frombuffer(x, np.int32) for x in found.column("_slots").to_pylist()]
    slots = np.concatenate([np.zeros(0, np.int32), *parts]).astype(np.int64)
    return FactorizationMachine.fit(slots, np.repeat(np.arange(len(parts)), [len(x) for x in parts]), found.column("_label").to_numpy())


def toxicity_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Score from 0 to 1 as a column of ``docs``, by a model fitted on ``labels`` right away.

    A null or empty text gets the score of a text without known words.  Without any
    usable label all scores are near 0.  Only the whole text enters a score.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, id_col, text_col))
    score = F.arrow_udf(lambda texts: pa.array(model.value.scores(texts)), "double")
    return score(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has the id and ``toxic`` (0 or 1); ``held_out`` tells whether the document's
    label was kept from fitting, ``predicted`` is 1 from a score of 0.5 on.
    """
    scored = docs.select(F.col(id_col).cast("long").alias(id_col), toxicity_score(docs, labels, id_col, text_col).alias("score"))
    return scored.select(id_col, held_out(id_col).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
