"""Quality cut-offs, target-like samples and hard negatives against brute-force versions.

All texts, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm.hard_negatives import Search, hard_negatives, spanning_tree
from cartlens.llm.importance import importance_sample
from cartlens.llm.quality_rules import allowed_losses, quality_verdicts, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, score double, stratum string"
LABELS = "doc_id long, quality int, good string"


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e f g h",
    "a b c d e f g h a b c d e f g h",
    "x " * 30,
    "x\x0by\x0cz w v",
    "same line\nsame line\n\n \nsame line\r\nother",
    "#*$%&|<> é€😀 <b>",
    " ".join(f"w{i % 997}" for i in range(30_000)),
    "p q r s t u v w x " * 2 + "0 1 2 3 4 5 6 7 8 9 " + "q r s t u v w x y",
]


def test_measures_equal_brute_force(spark):
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_measures(rows).collect()}
    assert got == {i: _counts(text) for i, text in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("n", [0, 50, 148, 149, 1000, 5000])
def test_allowed_losses_are_exact(spark, n):
    rate, error = 0.02, 0.05
    tail, want = 0.0, -1
    for k in range(n + 1):
        tail += math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
        if tail > error:
            break
        want = k
    got = spark.range(1).select(allowed_losses(F.lit(n).cast("long"), rate, F.lit(error)).alias("k")).first().k
    assert got == want


def _labelled(spark, n: int):
    rng = np.random.default_rng(3)
    documents, labels = [], []
    for i in range(n):
        good = i % 5 > 0
        words = ["".join(rng.choice(list("abcdefg"), 5)) for _ in range(40)]
        text = " ".join(words if good else [w + "$$$" for w in words])
        documents.append((i, text, ["en", "de", None][i % 3], 0.5, "clash"))
        if i % 2 < 1:
            labels.append((i, int(good), "clash"))
    return documents, labels


def test_cut_offs_keep_good_texts_and_catch_bad_ones(spark):
    documents, labels = _labelled(spark, 6000)
    # An id with two opinions, labels without an id or a verdict, and a repeated row.
    labels += [(0, 1, ""), (None, 0, ""), (2, None, "")]
    documents.append(documents[7])
    got = quality_verdicts(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == len(documents)
    unlabelled = [r for r in got if r.doc_id % 2]
    assert all(r.kept == (r.doc_id % 5 > 0) for r in unlabelled)


def test_few_labels_promise_nothing(spark):
    documents, labels = _labelled(spark, 90)
    for known in (labels, []):
        got = quality_verdicts(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(known, LABELS)).collect()
        assert len(got) == 90 and all(r.kept for r in got)
    empty = spark.createDataFrame([], DOCUMENTS)
    assert quality_verdicts(empty, spark.createDataFrame(labels, LABELS)).count() == 0


def _expected_sample(documents, target, percent, longest, buckets=50, least=3, seed=2024):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def features(text):
        words = split.findall((text or "").translate(lower))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    counted = [[Counter(b for text in texts for b in features(text)[1])][0] for texts in ([t for _, t in documents], target)]
    totals = [sum(c.values()) + buckets for c in counted]
    gain = [math.floor(1000 * math.log((counted[1][b] + 1) * totals[0] / ((counted[0][b] + 1) * totals[1]))) for b in range(buckets)]
    out = []
    for i, text in documents:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        out.append([i, len(found), weight, score, None, n_words])
    pool = sorted((r for r in out if r[3] is not None and r[5] >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(pool[: len(pool) * percent // 100]):
        row[4] = place + 1
    return sorted((tuple(r[:5]) for r in out), key=repr)


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (50, 2), (100, 1), (0, 1)])
def test_sample_equals_brute_force(spark, percent, longest):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["Été", "foo", "BAR", "x1-y", "日本", "q"], rng.integers(0, 9))) for _ in range(400)]
    documents = [*enumerate([None, "", "...", *texts]), (None, "foo bar q foo"), (5, texts[2])]
    target = ["foo bar", None, "日本 Été été"]
    got = importance_sample(
        spark.createDataFrame([(i, t, 1.0) for i, t in documents], "doc_id long, text string, score double"),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=percent, longest=longest, buckets=50, least_words=3,
    )
    assert sorted(map(tuple, got.collect()), key=repr) == _expected_sample(documents, target, percent, longest)


def test_sample_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sample(empty, empty).count() == 0


def _expected_negatives(rows, every, positives, negatives):
    rows = [(i, label, np.floor(256 * np.array(v, float))) for i, v, label in rows]
    out = []
    for anchor, own, vector in rows:
        if anchor % every:
            continue
        alike = [r for r in rows if len(r[2]) == len(vector)]
        scores = sorted((-int(v @ vector), i, label) for i, label, v in alike if i != anchor)
        for s, i, _ in [x for x in scores if x[2] == own][:positives]:
            below = [x for x in scores if x[2] != own and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            out += [(anchor, i, rank + 1, j, -s, -t) for rank, (t, j, _) in enumerate(below)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) / 2], int(rng.integers(0, 3))) for i in range(600)]
    # Equal vectors tie; one vector has another length.
    rows += [(600 + i, rows[10][1], i % 3) for i in range(40)] + [(700, [1.0, 2.0], 0), (701, [1.0, 2.0], 0), (702, [1.0, 1.0], 1)]
    odd = [(None, rows[0][1], 1), (800, None, 1), (900, [], 1), (1000, [None] * 8, 1), (1100, [float("nan")] * 8, 1), (1200, rows[0][1], None)]
    repeated = [rows[0], rows[10], (20, rows[20][1], 9)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd + repeated], "vec_id long, embedding array<double>, label int, id string")
    got = hard_negatives(table.repartition(5), every=20, positives=5, negatives=10)
    assert sorted(map(tuple, got.collect())) == _expected_negatives(rows, 20, 5, 10)
    assert hard_negatives(table.limit(0)).count() == 0


def test_bounds_save_most_scores():
    """Tight groups: nearly all candidates are settled by the bounds of a neighbouring anchor."""
    rng = np.random.default_rng(6)
    centres = 256 * rng.normal(size=(40, 16))
    x = np.floor(centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)))
    anchors = x[:200]
    assert sorted(a for a, _, _ in spanning_tree(anchors)) == list(range(200))

    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += len(self)
            return np.asarray(self) @ np.asarray(other)

    ids, labels = np.arange(4000), np.zeros(4000, int)
    search = Search(ids[:200], labels[:200], anchors, [[(-np.inf, np.inf)]] * 200, 5, True)
    found = {a: list(near) for a, _, near, _ in search.run([(ids, labels, x.view(Counted))])}
    for a in range(200):
        scores = x @ anchors[a]
        assert found[a] == [i for i in np.lexsort((ids, -scores)) if i != a][:5]
    assert Counted.scored < 200 * 4000 / 4
