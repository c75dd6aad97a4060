"""Secrets in texts: known formats, and values that would cost many guesses.

Known formats are found by pattern.  Other values are judged by how many guesses
they would take: a value is cut into words, dates, repeats, keyboard walks and
stretches that can only be tried out, so that the product of guesses is least.
Placeholders such as ``changeme2024`` or ``qwerty11`` come out cheap, random
strings dear.  Words are those of common passwords and of the texts themselves, the most
widespread first, so that ordinary prose is cheap too.  Only values that a text presents as a
credential are judged.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Formats looked for everywhere, with the fewest characters of the group that counts.
FORMATS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

#: Where a text presents a value as a credential; the name can end in the keyword (``DB_PASSWORD``, ``authToken``).
CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|passcode|pwd|secret|credentials?|token|auth|(?:api|access|private|secret)[ _-]?key)"""
    r"""["']?\s*(?:[:=]|\bis\b)\s*["'`]?([^\s"'`<>,;]{6,})""",
    re.I,
)
_CONTEXT_WORDS = ("pass", "pwd", "secret", "credential", "token", "auth", "key")
#: Guesses (as a power of ten) from which on a value counts as a secret.
LEAST_GUESSES = 10.0
#: Words tried first, most common first.
COMMON_WORDS = (
    "password pass admin root user test guest login welcome letmein secret master hello monkey dragon shadow "
    "sunshine princess football baseball superman batman example sample default change changeme change_me me "
    "your here value string token key none null true false undefined placeholder redacted hidden summer winter "
    "spring autumn love god money qwerty demo temp server database mysql the and for new old my"
).split()
_RANK = {word: i + 1 for i, word in enumerate(COMMON_WORDS)}
#: Words taken from the texts, at most: those that most texts hold, and at least so many.
TEXT_WORDS, LEAST_TEXTS = 50_000, 3
#: Letters of the longest word that is looked up.
_LONGEST = 24
_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {pair for row in _ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")


def guess_cost(value: str, enough: float = math.inf, ranks: Mapping[str, int] = _RANK) -> float:
    """Power of ten of the guesses for the cheapest way to put ``value`` together; ``enough`` if it is no less.

    ``ranks`` says as how many-th guess each word comes.
    """
    low, n = value.lower(), len(value)
    kinds = (any(map(str.islower, value)), any(map(str.isupper, value)), any(map(str.isdigit, value)), not value.isalnum())
    single = math.log10(max(10, sum(k * size for k, size in zip(kinds, (26, 26, 10, 33), strict=True))))
    best, last = [0.0] + [math.inf] * n, [""] * (n + 1)
    cheap = 0

    def reach(end: int, cost: float, kind: str) -> None:
        nonlocal cheap
        if cost < best[end]:
            best[end], last[end] = cost, kind
            if cost < enough:
                cheap = max(cheap, end)

    for start in range(n):
        if start > cheap:
            return enough
        here = best[start]
        reach(start + 1, here + single, "single")
        for end in range(start + 2, min(n, start + _LONGEST) + 1):
            if rank := ranks.get(low[start:end]):
                case = 0 if value[start:end].islower() else 0.3
                reach(end, here + math.log10(rank + 1) + case, "word")
        if date := _DATE.match(value, start):
            reach(date.end(), here + (2.1 if len(date[0]) == 4 else 4.6), "date")
        # A repeat or walk that goes on is never dearer than one that starts anew in its middle.
        if not (start and value[start - 1] == value[start] and last[start] in ("single", "repeat")):
            end = start + 1
            while end < n and value[end] == value[start]:
                end += 1
                reach(end, here + single + math.log10(end - start), "repeat")
        if not (start and low[start - 1 : start + 1] in _NEXT and last[start] in ("single", "walk")):
            end = start + 1
            while end < n and low[end - 1 : end + 1] in _NEXT:
                end += 1
                if end - start > 2:
                    reach(end, here + 1.7 + math.log10(end - start), "walk")
    return min(best[n], enough)


def _joined(spans: list[tuple[int, int, str]]) -> list[list[int]]:
    """Stretches (start, end) that the spans cover together, in order."""
    joined: list[list[int]] = []
    for start, end, _ in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return joined


def find_secrets(text: str, ranks: Mapping[str, int] = _RANK) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in order: the known formats, then ``guess`` for dear values they don't cover whole."""
    low = text.lower()
    found = []
    for kind, (pattern, group, least) in FORMATS.items():
        if kind == "assign" and not any(word in low for word in _ASSIGN_WORDS) or kind == "access" and "AKIA" not in text:
            continue
        found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    kinds = [*FORMATS, "guess"]
    if any(word in low for word in _CONTEXT_WORDS):
        known = _joined(found)
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            at = bisect_right(known, start, key=lambda x: x[0]) - 1
            if (at < 0 or known[at][1] < end) and guess_cost(m[1], LEAST_GUESSES, ranks) >= LEAST_GUESSES:
                found.append((start, end, "guess"))
    return sorted(found, key=lambda x: (x[0], kinds.index(x[2])))


def word_ranks(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """Order in which words are guessed: common passwords, then the words that most texts hold."""
    words = F.array_distinct(F.split(F.lower(text_col), "[^a-z]+"))
    held = (
        docs.select(F.explode(words).alias("word"))
        .where(F.length("word").between(3, _LONGEST))
        .groupBy("word")
        .count()
        .where(F.col("count") >= LEAST_TEXTS)
        # Each part sends its first words to the driver, so their number must not grow with the table.
        .repartition(16)
        .orderBy(F.desc("count"), "word")
        .limit(TEXT_WORDS)
    )
    found = [row["word"] for row in held.collect()]
    return {word: i + 1 for i, word in reversed(list(enumerate([*COMMON_WORDS, *found])))}


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``secrets``, an array of (start, end, kind).

    Positions count code points, the end is exclusive.  Whole texts are read, twice: for the
    words they share, and for secrets.  A null or empty text has none, and rows that repeat each
    have their own.  Other columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text_col))
    kind = "array<struct<start: long, end: long, kind: string>>"
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(texts: pa.Array) -> pa.Array:
        rows = (text.as_py() for text in texts)
        return pa.array([[dict(zip(("start", "end", "kind"), x, strict=True)) for x in find_secrets(text, ranks.value)] for text in rows], arrow)

    return docs.select(F.col(id_col).alias(id_col), F.arrow_udf(scan, kind)(F.coalesce(F.col(text_col), F.lit(""))).alias("secrets"))


def secret_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per known format, a checksum of those spans, and all spans as ``kind:start:end`` joined by commas."""
    spans = secret_spans(docs, id_col, text_col)
    written = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("secrets", lambda x: x["kind"] != "guess")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return spans.select(
        id_col,
        *(count(kind).alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
