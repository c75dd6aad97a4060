"""Packing tokenized documents into training sequences of a fixed capacity.

Vector best fit, largest pieces first: a sequence has room for tokens, for
documents and for attention cost (the sum of squared lengths).  A piece goes to
the sequence that holds it under all three and has the least room left after,
by a weighted norm.  Pieces of equal length are interchangeable, and so are
sequences with equal room, so both are handled in bulk.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm.words import SLICE_BYTES, text_slices
from cartlens.plans.storage import materialize

#: Words whose ids a worker remembers; beyond, it keeps the half it met first, where common words are.
REMEMBERED_WORDS = 400_000
#: New words given to the tokenizer at once; it takes about three kilobytes for each.
LEARNED_TOGETHER = 8192
#: Pieces packed together by one task, on average. Each task may leave one sequence part empty.
PACKED_TOGETHER = 100_000


#: A full stop or comma after a word is a token of its own, so it can be told apart first.
_ENDING = re.compile(rb"(?<=[a-z0-9])[.,](?=[ \n]|$)")
_WHITE_SPACE = re.compile(rb"[ \t-\r]")


def _runs(text: bytes) -> Iterator[bytes]:
    """A text cut at white space into runs of bounded size; a longer word stays whole."""
    start = 0
    while cut := _WHITE_SPACE.search(text, start + SLICE_BYTES):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class WordTokenizer:
    """Token ids of texts by a tokenizer that lower-cases, and splits at white space and punctuation.

    Each distinct word is tokenized once; texts are put together from those ids.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.codes: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _forget(self) -> None:
        kept = REMEMBERED_WORDS // 2
        self.codes = {word: code for word, code in self.codes.items() if code < kept}
        self.starts, self.lengths = self.starts[:kept], self.lengths[:kept]
        self.ids = self.ids[: int(self.starts[-1] + self.lengths[-1])]

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = [i for i, text in enumerate(texts) if text.isalpha()]
        # Words of letters go in one text; each ends with the one token that closes a word.
        joined = self.tokenizer.encode_batch_fast([" ".join(texts[i] for i in plain)], add_special_tokens=False)
        ids = np.array(joined[0].ids, np.uint32)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(plain):
            plain, ids, ends = [], ids[:0], ends[:0]
        rest = sorted(set(range(len(words))).difference(plain))
        found = self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)
        parts = [np.array(x.ids, np.uint32) for x in found]
        lengths = np.concatenate([np.diff(ends, prepend=0), np.array([len(x) for x in parts], np.int64)])
        order = (words[i] for i in [*plain, *rest])
        self.codes.update(zip(order, range(len(self.codes), len(self.codes) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids, *parts])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each UTF-8 text. A long text is split run by run, as its words take many times its size."""
        if max(map(len, texts), default=0) <= SLICE_BYTES:
            return self._encode(texts)
        return [np.concatenate([self._encode([run])[0] for run in _runs(text)]) for text in texts]

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.codes) > REMEMBERED_WORDS:
            self._forget()
        # Special tokens are written <|...|> and case matters in them.
        words = [(text if b"<|" in text else _ENDING.sub(rb" \g<0>", text.lower())).split() for text in texts]
        flat = list(chain.from_iterable(words))
        codes = list(map(self.codes.get, flat))
        if None in codes:
            new = sorted({word for word, code in zip(flat, codes, strict=True) if code is None})
            for at in range(0, len(new), LEARNED_TOGETHER):
                self._learn(new[at : at + LEARNED_TOGETHER])
            codes = [self.codes[word] if code is None else code for word, code in zip(flat, codes, strict=True)]
        codes = np.array(codes, np.int64)
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[codes] - ends + lengths, lengths)
        places += np.arange(len(places))
        bounds = np.append(0, ends)[np.cumsum([len(own) for own in words])]
        return np.split(self.ids[places], bounds[:-1]) if texts else []


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its words for the later tasks of a Python worker."""
    # Spark runs a task per core already; threads of its own would only cost memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every whole text, ended by ``end_id`` and cut where longer than ``capacity``.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (ids of the text before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  A null or empty text is its
    end id alone.  ``tokenizer_file`` must lower-case, split words as ``WordTokenizer`` does, and exist on every worker.
    """

    def pieces(batches):
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                rows, piece, start, length, ids = [], [], [], [], []
                for row, found in zip(range(first, end), tokenizer.encode(texts), strict=True):
                    found = np.append(found, np.uint32(end_id)).astype("<u4")
                    for i, at in enumerate(range(0, len(found), capacity)):
                        part = found[at : at + capacity]
                        rows.append(row)
                        piece.append(i)
                        start.append(at)
                        length.append(len(part))
                        ids.append(part.tobytes())
                yield pa.RecordBatch.from_pydict(
                    {
                        id_col: batch.column(0).take(pa.array(rows)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array(length, pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias(id_col), text.alias("_text")).mapInArrow(
        pieces, f"`{id_col}` long, piece int, start long, length long, ids binary"
    )


def best_fit(
    lengths: np.ndarray, capacity: int, most_docs: int, most_cost: float, weights: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; none is longer than ``capacity``."""
    limits = np.array([capacity, most_docs, most_cost], float)
    scale = np.asarray(weights, float) / limits**2
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    sizes, first = np.unique(-lengths[order], return_index=True)
    bounds = np.append(first, len(lengths))
    room, open_ = np.zeros((64, 3)), np.zeros(64, np.int64)
    places: dict[tuple, int] = {}
    waiting: list[list[int]] = []
    used = 0

    def keep(left: np.ndarray, numbers: list[int]) -> None:
        nonlocal room, open_
        at = places.setdefault(tuple(left), len(places))
        if at == len(waiting):
            waiting.append([])
            if at == len(room):
                room, open_ = np.concatenate([room, np.zeros_like(room)]), np.concatenate([open_, np.zeros_like(open_)])
            room[at] = left
        waiting[at].extend(numbers)
        open_[at] += len(numbers)

    for size, a, b in zip(-sizes, bounds[:-1], bounds[1:], strict=True):
        need = np.array([size, 1, float(size) ** 2])
        if (need > limits).any():
            raise ValueError(f"a piece of {size} tokens exceeds what a sequence holds")
        while a < b:
            fits = np.flatnonzero((open_[: len(waiting)] > 0) & (room[: len(waiting)] >= need).all(1))
            if len(fits):
                at = fits[((room[fits] - need) ** 2 @ scale).argmin()]
                left, have = room[at].copy(), int(open_[at])
            else:
                at, left, have = -1, limits.copy(), b - a
            each = min(int((left // need).min()), b - a)
            many = min(have, (b - a) // each)
            if at >= 0:
                numbers = waiting[at][-many:]
                del waiting[at][-many:]
                open_[at] -= many
            else:
                numbers = list(range(used, used + many))
                used += many
            rows = order[a : a + many * each]
            sequence[rows] = np.repeat(numbers, each)
            offset[rows] = np.tile(capacity - left[0] + np.arange(each) * size, many)
            keep(left - each * need, numbers)
            a += many * each
    return sequence, offset


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    most_docs: int | None = None,
    most_cost: float | None = None,
    weights: Sequence[float] = (1.0, 0.1, 0.1),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, by its ``length`` (1 to ``capacity``).

    ``most_docs`` and ``most_cost`` (sum of squared lengths) bound a sequence besides its
    tokens; unset, they never bind.  ``weights`` says how much room left in tokens, documents
    and cost counts when choosing.  Pieces fill their sequence without gaps; all columns are
    kept, except that earlier ones of the two names are replaced.  ``pieces`` is read twice;
    pass a written table, whose rows keep their places.
    """
    pieces = pieces.drop("sequence_id", "offset")
    parts = -(-pieces.count() // PACKED_TOGETHER) or 1
    limits = (capacity, most_docs or capacity, most_cost or float(capacity) ** 2)

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), *limits, weights)
        sequence += table.column("_part")[0].as_py() << 40
        return table.drop_columns("_part").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # By place, not by content: rows may repeat any number of times.
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts))
    return pieces.withColumn("_part", spread).groupBy("_part").applyInArrow(pack, f"{columns}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file, capacity, id_col=id_col, text_col=text_col)
    return pack_sequences(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), capacity)
