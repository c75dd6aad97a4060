"""Words of UTF-8 texts as 64-bit hashes, computed on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone, whole.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32


def _separators(codes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = _separators([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is not a letter.
NON_LETTERS = _separators(i for i in range(128) if not chr(i).isalpha())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary array without nulls into runs of rows of bounded size.

    Yields ``(first row, end row, bytes, offsets)``, offsets starting at 0.
    """
    if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    n = len(texts)
    _, where, data = texts.buffers()
    offsets = (
        np.frombuffer(where, kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
        if where is not None and n
        else np.zeros(n + 1, np.int64)
    )
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), n)
        part = offsets[first : end + 1]
        yield first, end, data[part[0] : part[-1]], part - part[0]
        first = end


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the row it belongs to, in text order."""
    inside = ~separators[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = np.searchsorted(offsets, at, "right") - 1
    letters = _ASCII_LOWER[data[inside]].astype(np.uint64) + np.uint64(1)
    first = (np.cumsum(inside, dtype=np.int64) - 1)[at]
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.add.reduceat(letters * powers[place], first)
    return mix(sums + lengths.astype(np.uint64)), rows
