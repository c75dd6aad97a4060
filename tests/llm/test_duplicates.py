"""Exact and near duplicates against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from cartlens.llm import ngram_join
from cartlens.llm.components import connected_components
from cartlens.llm.exact_dedup import CountingQuotientFilter, exact_duplicates
from cartlens.llm.ngram_join import near_duplicates

SCHEMA = "doc_id long, text string, size long, component_id string"  # names that clash with results


def corpus() -> list[tuple]:
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one two", "One  two", "one two three four five", "x" * 50_000, "wort " * 3000]
    passage = [f"w{rng.randrange(500)}" for _ in range(60)]
    for length in (8, 40, 150):
        for _ in range(12):
            base = [f"w{rng.randrange(2000)}" for _ in range(length)] + passage * rng.randrange(2)
            for _ in range(rng.randrange(1, 6)):
                copy = [w if rng.random() > 0.02 else "changed" for w in base]
                texts.append(" ".join(copy))
    hot = [f"h{i}" for i in range(80)]
    texts += [" ".join(hot[:i] + [f"own{i}"] + hot[i + 1 :]) for i in range(0, 80, 2)]
    texts += ["the same text"] * 60
    return [(3 * i + 1, text, None, "other") for i, text in enumerate(texts)]


def brute_force(rows) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("limit", "value"), [("BLOCK", 2048), ("BLOCK", 7), ("BLOCK_NGRAMS", 300)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, limit, value):
    monkeypatch.setattr(ngram_join, limit, value)  # small blocks: groups are cut and meet again
    rows = corpus()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_exact_duplicates(spark):
    rows = corpus()
    got = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        same = [j for j, other, *_ in rows if (other or "") == (text or "")]
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert exact_duplicates(empty).count() == 0


def test_quotient_filters_merge_without_loss():
    values = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64).repeat(3)
    whole, merged = CountingQuotientFilter(6), CountingQuotientFilter(6)
    whole.add(values)
    for part in np.array_split(np.random.default_rng(2).permutation(values), 7):
        own = CountingQuotientFilter(6)
        own.add(part)
        merged.add(own.values, own.counts)
    assert (whole.values == merged.values).all() and (merged.counts == 3).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_exact_copies_leave_one_row_each(spark):
    rows = [(1, "a b"), (2, "a b"), (2, "a b"), (2, "c"), (3, None), (None, ""), (None, "d"), (4, "c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=repr) == sorted(
        [(2, "a b"), (2, "c"), (3, None), (None, "d"), (4, "c d")], key=repr
    )


def test_rows_without_an_id_of_their_own_are_judged_by_their_text(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, text + " more"), (2, "another text"), (None, text + " end"), (None, "a third text")]
    docs = spark.createDataFrame([(*row, "a") for row in rows], "doc_id long, text string, source string")
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(left, key=repr) == sorted([(1, text), (2, "another text"), (None, "a third text")], key=repr)

    rows = [(None if i % 2 else 7, f"{i} " + "w " * (i % 9)) for i in range(200)]
    docs = spark.createDataFrame([(*row, "a") for row in rows], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    words = sum(len(text.split()) for _, text in rows)
    assert {(r.doc_id, r.text) for r in mixed} == set(rows)
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * words) <= 0.02 * words
