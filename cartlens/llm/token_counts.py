"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts a word into the pieces with the best total score.  An
Aho-Corasick automaton lists all pieces that end at each character in one pass;
dynamic programming carries the best score and the number of pieces so far.
Ties go to the piece that starts first, as the tokenizers library decides them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts a worker remembers; beyond, it keeps the half it met first, where common words are.
REMEMBERED_WORDS = 400_000
#: White space besides the ASCII characters that split words.
_OTHER_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_WORD_START = "▁"


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with log probabilities by their rank (Zipf's law)."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1)]


class UnigramCounter:
    """Counts pieces; a character without any piece counts once for each of its UTF-8 bytes."""

    def __init__(self, vocabulary: Iterable[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        least = 0.0
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
            least = min(least, score)
        self.pieces.make_automaton()
        self.unknown = least - 10.0
        self.counts: dict[bytes, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, its start marked."""
        text = _WORD_START + word
        score, count = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        done = 0
        single = False

        def unknown(end: int) -> None:
            if score[end - 1] + self.unknown > score[end]:
                score[end] = score[end - 1] + self.unknown
                count[end] = count[end - 1] + len(text[end - 1].encode("utf-8", "replace"))

        for last, (size, value) in self.pieces.iter(text):
            while done <= last:  # characters passed since the match before
                if done and not single:
                    unknown(done)
                done, single = done + 1, False
            start = last + 1 - size
            single |= size == 1
            if score[start] + value > score[last + 1]:
                score[last + 1], count[last + 1] = score[start] + value, count[start] + 1
        while done <= len(text):
            if done and not single:
                unknown(done)
            done, single = done + 1, False
        return count[-1]

    def count(self, text: bytes) -> int:
        """Pieces of a UTF-8 text."""
        words = text.split()
        if len(self.counts) > REMEMBERED_WORDS:
            self.counts = dict(islice(self.counts.items(), REMEMBERED_WORDS // 2))
        for word in set(words).difference(self.counts):
            parts = _OTHER_SPACE.split(word.decode("utf-8", "replace"))
            self.counts[word] = sum(self.count_word(part) for part in parts if part)
        return sum(map(self.counts.__getitem__, words))


@lru_cache(1)
def unigram_counter(model_file: str) -> UnigramCounter:
    """The counter of a vocabulary file, kept with its words for the later tasks of a Python worker."""
    return UnigramCounter(ranked_vocabulary(model_file))


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``n_tokens`` of the whole text (0 for null or blank).

    ``model_file`` is a SentencePiece file that exists on every worker.
    """

    def count(batches):
        counter = unigram_counter(model_file)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_pydict({id_col: batch.column(0), "n_tokens": pa.array(counts, pa.int64())})

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias(id_col), text.alias("_text")).mapInArrow(count, f"`{id_col}` long, n_tokens long")
