"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Documents are sets of word n-grams.  Two documents are linked when the shared
part of their sets is at least a given share of the union.  The join never
compares all pairs, and loses none that is linked:

1. Of each set, only the rarest n-grams are looked up: so many that a linked
   document must hold some of them.  Documents that share enough there are possible
   partners; most documents have none and need no further work.
2. Possible partners are partitioned into groups around their most common
   n-gram, in blocks of bounded size.  A block keeps its token-group matrix:
   which n-grams occur in it and in which members.
3. A document is held against a whole block first: if too few of its n-grams
   occur anywhere in the block, no member can be linked with it.  Only
   otherwise is the block opened and every member's similarity counted.

Results are the connected groups of linked documents, so a document already
connected with a block's largest group is not compared with its members again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.joins import attach
from cartlens.llm.words import mix, text_slices, word_hashes
from cartlens.plans.storage import materialize

#: Most frequent n-grams whose counts every task knows, to look them up last.
#: This bounds what is broadcast; the result is the same for any number.
FREQUENT = 1 << 18
#: An n-gram is called frequent from this many documents on.
FREQUENT_FROM = 8
#: Members of a block, and documents held against a block in one task.
BLOCK = 2048
#: N-grams of a block's members, on average: 32 MB, and about five times that in the matrix.
BLOCK_NGRAMS = 1 << 22
#: N-grams in one partition of the look-up, on average.
BUCKET_TOKENS = 1 << 20
#: Look-up entries a task keeps before it hands them on.
_FLUSH = 1 << 19
_MEMBER_BITS = 23


def ngram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; one for a text of fewer words, none without words."""
    for first, end, data, offsets in text_slices(texts):
        hashes, rows = word_hashes(data, offsets)
        bounds = np.searchsorted(rows, np.arange(end - first + 1))
        weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
        n = max(len(hashes) - words + 1, 0)
        grams = np.zeros(n, np.uint64)
        for i in range(words):
            grams += hashes[i : i + n] * weights[i]
        grams = mix(grams)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= words:
                own = np.sort(grams[a : b - words + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                yield mix((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _set_id(grams: np.ndarray) -> np.uint64:
    return mix(grams.sum(keepdims=True) + np.uint64(len(grams)))[0]


def _needed(size, similarity: int):
    """Fewest common n-grams of a set of ``size`` with a linked one (``similarity`` in percent)."""
    return (similarity * size + 99) // 100


def _looked_up(size):
    """How many of the rarest n-grams linked sets have in common at least, of those looked up.

    Looking up a few more than one has to tells chance partners from linked ones.
    """
    return 1 + size // 32


def _distinct_sets(batches, words: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """The non-empty sets of a partition, equal ones once."""
    seen = set()
    for batch in batches:
        for grams in ngram_sets(batch.column(0), words):
            if len(grams) and (key := _set_id(grams)) not in seen:
                seen.add(key)
                yield key, grams


class _Buckets:
    """Collects (n-gram, set) entries and hands them on as one row per bucket."""

    def __init__(self, buckets: int, with_sets: bool):
        self.buckets, self.with_sets = buckets, with_sets
        self.tokens: list[np.ndarray] = []
        self.sets: list[np.ndarray] = []
        self.size = 0

    def add(self, key: np.uint64, tokens: np.ndarray) -> bool:
        self.tokens.append(tokens)
        if self.with_sets:
            self.sets.append(np.full(len(tokens), key))
        self.size += len(tokens)
        return self.size >= _FLUSH

    def flush(self) -> pa.RecordBatch:
        tokens = np.concatenate(self.tokens or [np.zeros(0, np.uint64)])
        bucket, low = _split(tokens, self.buckets)
        order = np.argsort(bucket, kind="stable")
        there, starts = np.unique(bucket[order], return_index=True)
        cut = lambda x: [part.tobytes() for part in np.split(x[order], starts[1:])][: len(there)]
        columns = {"bucket": pa.array(there.astype(np.int32)), "tokens": pa.array(cut(low), pa.binary())}
        if self.with_sets:
            columns["sets"] = pa.array(cut(np.concatenate(self.sets or [tokens])), pa.binary())
        self.__init__(self.buckets, self.with_sets)
        return pa.RecordBatch.from_pydict(columns)


def _split(tokens: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = (tokens >> np.uint64(32)) % np.uint64(buckets)
    kind = np.uint16 if buckets <= 1 << 16 else np.int32
    return bucket.astype(kind), tokens.astype(np.uint32)


def _joined(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _frequent_tokens(texts: DataFrame, words: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams (bucket and low bits as one number, sorted) and their counts."""

    def entries(batches):
        out = _Buckets(buckets, with_sets=False)
        for key, grams in _distinct_sets(batches, words):
            if out.add(key, grams):
                yield out.flush()
        yield out.flush()

    def count(table: pa.Table) -> pa.Table:
        low, counts = np.unique(_joined(table, "tokens", np.uint32), return_counts=True)
        often = counts >= FREQUENT_FROM
        bucket = table.column("bucket")[0].as_py()
        token = (np.int64(bucket) << 32) + low[often].astype(np.int64)
        return pa.table({"token": token, "n": counts[often].astype(np.int64)})

    found = (
        texts.mapInArrow(entries, "bucket int, tokens binary")
        .groupBy("bucket")
        .applyInArrow(count, "token long, n long")
        .orderBy(F.desc("n"), "token")
        .limit(FREQUENT)
        .toArrow()
    )
    token, n = found.column("token").to_numpy(), found.column("n").to_numpy()
    order = np.argsort(token)
    return token[order], n[order]


def _shared_tokens(
    texts: DataFrame, words: int, similarity: int, buckets: int, frequent: tuple[np.ndarray, np.ndarray]
) -> DataFrame:
    """Rows (token, set_id, n): each set's rarest n-grams that ``n`` > 1 sets look up."""
    often, counts = frequent
    maybe = np.zeros(1 << 22, bool)
    maybe[often & (len(maybe) - 1)] = True

    def rarest(grams: np.ndarray) -> np.ndarray:
        size = len(grams)
        take = size - _needed(size, similarity) + _looked_up(size)
        hits = np.flatnonzero(maybe[grams & np.uint64(len(maybe) - 1)])
        if len(hits) and len(often):
            bucket, low = _split(grams[hits], buckets)
            token = (bucket.astype(np.int64) << 32) + low
            at = np.minimum(np.searchsorted(often, token), len(often) - 1)
            real = often[at] == token
            hits, at = hits[real], at[real]
            others = np.delete(grams, hits)
            grams = np.concatenate([others, grams[hits[np.lexsort((token[real], counts[at]))]]])
        return grams[:take]

    def entries(batches):
        out = _Buckets(buckets, with_sets=True)
        for key, grams in _distinct_sets(batches, words):
            if out.add(key, rarest(grams)):
                yield out.flush()
        yield out.flush()

    def shared(table: pa.Table) -> pa.Table:
        low, sets = _joined(table, "tokens", np.uint32), _joined(table, "sets", np.uint64)
        order = np.argsort(low, kind="stable")
        low, sets = low[order], sets[order]
        same = low[1:] == low[:-1]
        keep = np.append(same, False) | np.append(False, same)
        low, sets = low[keep], sets[keep]
        order = np.lexsort((sets, low))  # a set that several tasks read comes several times
        low, sets = low[order], sets[order]
        first = np.append(True, (low[1:] != low[:-1]) | (sets[1:] != sets[:-1]))[: len(low)]
        low, sets = low[first], sets[first]
        _, at, n = np.unique(low, return_inverse=True, return_counts=True)
        keep = n[at] > 1
        bucket = table.column("bucket")[0].as_py()
        return pa.table(
            {
                "token": (np.int64(bucket) << 32) + low[keep].astype(np.int64),
                "set_id": sets[keep].view(np.int64),
                "n": n[at][keep].astype(np.int64),
            }
        )

    return (
        texts.mapInArrow(entries, "bucket int, tokens binary, sets binary")
        .groupBy("bucket")
        .applyInArrow(shared, "token long, set_id long, n long")
    )


class TokenGroupMatrix:
    """Which members of a block hold which n-gram."""

    def __init__(self, sets: list[np.ndarray], similarity: int):
        self.similarity = similarity
        self.sizes = np.array([len(x) for x in sets], np.int64)
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.tokens, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def linked(self, query: np.ndarray) -> np.ndarray:
        """Members linked with a set; empty at once if the block's n-grams can't cover enough of it."""
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        if len(at) < _needed(len(query), self.similarity):
            return np.zeros(0, np.int64)
        starts, lengths = self.starts[at], self.ends[at] - self.starts[at]
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(self.members[places], minlength=len(self.sizes))
        union = self.sizes + len(query) - common
        return np.flatnonzero(100 * common >= self.similarity * union)


def _connect(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """Group number of each member, groups being those connected by links.

    Members of the largest group are not looked up unless they have to be: any
    link between two groups is found from the smaller one.
    """
    matrix = TokenGroupMatrix(sets, similarity)
    group = np.arange(len(sets))
    asked = np.zeros(len(sets), bool)
    while True:
        largest = np.bincount(group).argmax()
        left = np.flatnonzero((group != largest) & ~asked)
        if not len(left):
            return group
        asked[left[0]] = True
        found = np.unique(group[np.append(matrix.linked(sets[left[0]]), left[0])])
        group[np.isin(group, found)] = found[0]


def _sets_of(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]


def _open_blocks(similarity: int) -> Callable[[pa.Table], pa.Table]:
    def links(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        group = _connect(_sets_of(table), similarity)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        return pa.table({"a": ids, "b": least[group]})

    return links


def _ask_blocks(similarity: int) -> Callable[[pa.Table], pa.Table]:
    def links(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        ids, roots, sets = table.column("set_id").to_numpy(), table.column("root").to_numpy(), _sets_of(table)
        held = np.flatnonzero(~asks)
        a, b = [], []
        if len(held):
            matrix = TokenGroupMatrix([sets[i] for i in held], similarity)
            for i in np.flatnonzero(asks):
                for root in np.unique(roots[held[matrix.linked(sets[i])]]):
                    a.append(ids[i])
                    b.append(root)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _possible_partners(shared: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Drop sets that share too few n-grams for any link, then n-grams left with one set.

    A partner has at least ``similarity`` percent of a set's size, so ``least`` n-grams
    looked up are common to both.
    """
    least = F.lit(1) + F.floor(F.floor((F.col("size") * similarity + 99) / 100) / 32)
    sizes = sets.select("set_id", F.col("n").alias("size"))
    kept = (
        shared.groupBy("set_id")
        .agg(F.count("*").alias("common"))
        .join(sizes, "set_id")
        .select("set_id", "common", "size", least.alias("least"))
        .where("common >= least")
    )
    kept = materialize(shared.select("token", "set_id").join(kept.drop("common"), "set_id"))
    counts = kept.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    return kept.join(counts, "token")


def _blocks() -> Column:
    """How many blocks the sets of a group make, by their number and their ``ngrams``."""
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("ngrams") / BLOCK_NGRAMS)).cast("int")


def _link_sets(shared: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Rows (node, root): sets connected by links with a set of a smaller number."""
    # Groups of similar sets: those with the same most common n-gram, in blocks.
    group = materialize(
        shared.groupBy("set_id")
        .agg(
            F.max(F.struct("n", "token"))["token"].alias("group_id"),
            F.count("*").alias("common"),
            F.max("least").alias("least"),
            F.max("size").alias("ngrams"),
        )
        .where("common >= least")
        .select("set_id", "group_id", "ngrams")
    )
    sizes = materialize(group.groupBy("group_id").agg(F.count("*").alias("size"), _blocks().alias("blocks"), F.min("set_id").alias("pivot")))
    members = materialize(
        attach(group.drop("ngrams"), sizes, "group_id", "size", "set_id").select(
            "set_id", "group_id", F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("block")
        )
    )

    # The n-grams of these sets. A bitmap of fixed size tells most others apart early.
    bit = F.col("set_id").bitwiseAND((1 << _MEMBER_BITS) - 1)
    rows = (
        group.groupBy(F.shiftright(bit, 5).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(set_id & 31 as int))")).alias("bits"))
        .toArrow()
    )
    wanted = np.zeros(1 << (_MEMBER_BITS - 5), np.int64)
    wanted[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()

    def sets(batches):
        ids, grams, size = [], [], 0
        out = lambda: pa.RecordBatch.from_pydict(
            {"set_id": pa.array(ids, pa.int64()), "grams": pa.array(grams, pa.binary())}
        )
        for key, found in _distinct_sets(batches, words):
            low = int(key) & ((1 << _MEMBER_BITS) - 1)
            if wanted[low >> 5] >> (low & 31) & 1:
                ids.append(key.astype(np.int64))
                grams.append(found.tobytes())
                size += len(grams[-1])
                if size > 1 << 23:
                    yield out()
                    ids, grams, size = [], [], 0
        yield out()

    grams = materialize(
        texts.mapInArrow(sets, "set_id long, grams binary")
        .join(group.select("set_id"), "set_id", "left_semi")
        .dropDuplicates(["set_id"])
    )

    # Links inside each block. A set that all blocks of a group hold connects them.
    pivots = sizes.where("blocks > 1").select(
        F.col("pivot").alias("set_id"), "group_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    inside = (
        members.union(pivots)
        .distinct()
        .join(grams, "set_id")
        .groupBy("group_id", "block")
        .applyInArrow(_open_blocks(similarity), "a long, b long")
    )
    inside = materialize(inside)
    roots = connected_components(inside)
    members = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    members = materialize(members)

    # Links between blocks: a set asks the other blocks that share enough of its rarest
    # n-grams with members of larger connected groups than its own.
    counted = materialize(members.groupBy("root").agg(F.count("*").alias("connected")))
    placed = materialize(
        attach(members, counted, "root", "connected", "set_id")
        .select("set_id", "group_id", "block", F.struct("connected", "root").alias("rank"))
        .join(shared.select("token", "set_id", "least", F.col("size").alias("ngrams")), "set_id")
    )
    holding = placed.groupBy("token", "group_id", "block").agg(
        F.max("rank").alias("largest")
    )
    several = holding.groupBy("token").agg(F.max("largest").alias("top"), F.count("*").alias("blocks"))
    asking = (
        placed.join(several.where("blocks > 1"), "token")
        .where("rank < top")
        .select("token", "set_id", "least", "ngrams", "rank", F.col("group_id").alias("own_group"), F.col("block").alias("own_block"))
    )
    asked = materialize(
        asking.join(holding, "token")
        .where("largest > rank and not (group_id = own_group and block = own_block)")
        .groupBy("set_id", "group_id", "block", F.col("rank.root").alias("root"))
        .agg(F.count("*").alias("common"), F.max("least").alias("least"), F.max("ngrams").alias("ngrams"))
        .where("common >= least")
        .drop("common", "least")
    )
    parts = asked.groupBy("group_id", "block").agg(_blocks().alias("parts"))
    queries = asked.join(parts, ["group_id", "block"]).select(
        "set_id", "group_id", "block", "root", F.lit(True).alias("asks"),
        F.pmod(F.xxhash64("set_id"), "parts").cast("int").alias("part"),
    )
    held = members.join(parts, ["group_id", "block"]).select(
        "set_id", "group_id", "block", "root", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    between = (
        queries.union(held)
        .join(grams, "set_id")
        .groupBy("group_id", "block", "part")
        .applyInArrow(_ask_blocks(similarity), "a long, b long")
    )
    return connected_components(inside.union(between))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: int = 75
) -> DataFrame:
    """Connected groups of documents with similar texts.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    document's set holds its distinct sequences of ``words`` words; a shorter text
    is one sequence as a whole.  Two documents are linked when their sets share at
    least ``similarity`` percent of their union.

    Returns one row per document: its id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, its own included.  A null,
    empty or blank text has an empty set and is linked with nothing; a null id is
    kept and never becomes a ``component_id`` of others; rows that repeat an id and
    text are repeated in the result.  Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), text)

    def keys(batches):
        for batch in batches:
            size, key = [], []
            for grams in ngram_sets(batch.column(1), words):
                size.append(len(grams))
                key.append(_set_id(grams).astype(np.int64) if len(grams) else None)
            yield pa.RecordBatch.from_pydict(
                {
                    id_col: batch.column(0),
                    "n_shingles": pa.array(size, pa.int64()),
                    "set_id": pa.array(key, pa.int64()),
                }
            )

    keyed = materialize(rows.mapInArrow(keys, f"`{id_col}` long, n_shingles long, set_id long"))
    sets = materialize(
        keyed.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min(id_col).alias("least"), F.count("*").alias("size"), F.max("n_shingles").alias("n"))
    )
    buckets = max(16, (sets.agg(F.sum("n")).first()[0] or 0) // BUCKET_TOKENS)
    texts = rows.select("text")
    frequent = _frequent_tokens(texts, words, buckets)
    shared = materialize(_shared_tokens(texts, words, similarity, buckets, frequent))
    shared = materialize(_possible_partners(shared, sets, similarity))
    roots = _link_sets(shared, texts, words, similarity).withColumnRenamed("node", "set_id")

    placed = sets.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialize(placed.join(smallest, "root").select("set_id", "component_id", "size"))
    return attach(keyed, named, "set_id", "size", id_col).select(
        id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id")
    )
