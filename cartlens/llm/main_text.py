"""The main text of web pages, picked block by block by a recurrent network.

A page is read as a sequence of text blocks.  Each block has a vector made of
its tag path, its hashed words and a few measures.  A bidirectional LSTM passes
over the sequence from both ends, so every block is judged in the light of the
whole page: a short line amid paragraphs is text, the same line in a menu isn't.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.page_layouts import made_up_page

PATH_SLOTS, WORD_SLOTS, MEASURES = 512, 64, 4
WIDTH = PATH_SLOTS + WORD_SLOTS + MEASURES
#: Pages labelled together, and made-up pages the network is fitted on.
TOGETHER, FIT_PAGES = 128, 1500

_HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea", "select", "button"}
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can stand in a head; any other ends it.
_HEAD = set("html head title meta link base basefont bgsound script style noscript noframes template".split())
#: Elements whose end tags may be left out: a new one ends those named, looked for up to the nearest of the others.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup", "tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup", "tr"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup", "tr"}, {"table"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
}
#: Elements around a block that make up its path, from the inside.
DEPTH = 64


class _Blocks(HTMLParser):
    """Collects (tag path, text, share of linked text) of each run of text between block tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str]]] = []
        self.names: Counter[str] = Counter()
        self.found: list[tuple[list[str], str, float]] = []
        self.text: list[str] = []
        self.linked = self.links = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = [token for _, tokens in self.open[-DEPTH:] for token in tokens]
            self.found.append((path, text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def push(self, tag: str, tokens: list[str]) -> None:
        self.open.append((tag, tokens))
        self.names[tag] += 1
        self.hidden += tag in _HIDDEN

    def pop_to(self, place: int) -> None:
        """End the elements from ``place`` on."""
        while len(self.open) > place:
            name, _ = self.open.pop()
            self.names[name] -= 1
            self.hidden -= name in _HIDDEN

    def end_head(self) -> None:
        if self.names["head"]:
            self.end_block()
            self.pop_to(next(i for i, (name, _) in enumerate(self.open) if name == "head"))

    def end_open(self, tag: str) -> None:
        """End the elements that a new ``tag`` ends without an end tag of theirs."""
        if self.open and self.open[-1][0] == "p":
            self.pop_to(len(self.open) - 1)
        ends, within = _ENDS.get(tag, ((), ()))
        if any(self.names[name] for name in ends):
            outermost = len(self.open)
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] in within:
                    break
                if self.open[place][0] in ends:
                    outermost = place
            self.pop_to(outermost)

    def handle_starttag(self, tag, attrs):
        if tag not in _HEAD:
            self.end_head()
        if tag in _HIDDEN:
            self.end_block()
            self.push(tag, [])
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.text.append(" ")
        elif tag not in _INLINE:
            self.end_block()
            if tag == "body":
                self.pop_to(0)
            self.end_open(tag)
            if tag not in _VOID and tag not in ("html", "body"):
                names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
                self.push(tag, [tag, *re.split(r"[\s_-]+", names.lower())] if names else [tag])

    def handle_startendtag(self, tag, attrs):
        if tag in _VOID or tag not in _HIDDEN:
            self.handle_starttag(tag, attrs)
            if tag not in _VOID:
                self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in _INLINE:
            self.end_block()
            if self.names[tag]:
                self.pop_to(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str) -> list[tuple[list[str], str, float]]:
    """Text blocks of a page in order, without what browsers don't show as text."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


@lru_cache(1 << 16)
def _slot(token: str, slots: int) -> int:
    return crc32(token.encode("utf-8", "replace")) % slots


def block_vectors(blocks: Sequence[tuple]) -> np.ndarray:
    """One row per block; 1 for each token of its path, the share of its words in each slot, and measures."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    for row, block in zip(out, blocks, strict=True):
        path, text, linked = block[:3]
        row[[_slot(token, PATH_SLOTS) for token in path]] = 1
        words = [_slot(word, WORD_SLOTS) for word in text.lower().split()]
        row[PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = np.bincount(words, minlength=WORD_SLOTS) / len(words)
        row[-MEASURES:] = linked, np.log1p(len(text)) / 8, text[-1] in ".!?", 1
    return out


def _padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Steps x pages x values, and which steps are real."""
    steps = max(map(len, pages))
    x, real = np.zeros((steps, len(pages), WIDTH), np.float32), np.zeros((steps, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], real[: len(page), i] = page, 1
    return x, real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with a logistic output for every block."""

    def __init__(self, hidden: int = 16, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        scale = 0.1
        self.weights = [rng.normal(0, scale, shape).astype(np.float32) for shape in ((WIDTH, 4 * hidden), (hidden, 4 * hidden)) * 2]
        self.weights.append(np.zeros((2 * hidden, 1), np.float32))

    def _pass(self, x, real, inputs, recurrent):
        """Hidden states along the first axis, and what going back needs."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        states, kept, before = [], [], x @ inputs
        for step, on in zip(before, real, strict=True):
            gates = step + h @ recurrent
            i, f, o = np.split(_sigmoid(gates[:, : 3 * self.hidden]), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.hidden :])
            last_h, last_c = h, c
            new = f * c + i * g
            c = on * new + (1 - on) * c
            h = on * o * np.tanh(new) + (1 - on) * h
            states.append(h)
            kept.append((i, f, o, g, np.tanh(new), last_h, last_c, on))
        return np.stack(states), kept

    def _back(self, x, recurrent, kept, errors):
        """Gradients of the input and recurrent weights."""
        to_h = to_c = np.zeros_like(errors[0])
        gates, grad = np.zeros((*errors.shape[:2], 4 * self.hidden), np.float32), np.zeros_like(recurrent)
        for step in range(len(kept) - 1, -1, -1):
            i, f, o, g, new, last_h, last_c, on = kept[step]
            to_h = to_h + errors[step]
            cell = on * (to_c + to_h * o * (1 - new**2))
            parts = (cell * g * i * (1 - i), cell * last_c * f * (1 - f), on * to_h * new * o * (1 - o), cell * i * (1 - g**2))
            gates[step] = np.concatenate(parts, 1)
            grad += last_h.T @ gates[step]
            to_h = gates[step] @ recurrent.T + (1 - on) * to_h
            to_c = cell * f + (1 - on) * to_c
        return x.reshape(-1, WIDTH).T @ gates.reshape(-1, 4 * self.hidden), grad

    def _both(self, x, real):
        a, kept_a = self._pass(x, real, *self.weights[:2])
        b, kept_b = self._pass(x[::-1], real[::-1], *self.weights[2:4])
        return np.concatenate([a, b[::-1]], 2), kept_a, kept_b

    @classmethod
    def fit(cls, pages: int = FIT_PAGES, epochs: int = 8, seed: int = 11) -> BlockLabeller:
        """Learn from made-up pages, by Adam."""
        rng = np.random.default_rng(seed)
        model = cls(seed=seed)
        made = [made_up_page(rng) for _ in range(pages)]
        made.sort(key=len)
        batches = []
        for at in range(0, pages, 32):
            part = made[at : at + 32]
            x, real = _padded([block_vectors(page) for page in part])
            label = np.zeros_like(real)
            for i, page in enumerate(part):
                label[: len(page), i, 0] = [block[3] for block in page]
            batches.append((x, real, label))
        mean, square, step = [0 * w for w in model.weights], [0 * w for w in model.weights], 0
        for epoch in range(epochs):
            rate = 0.01 * (1 - epoch / epochs)
            for at in rng.permutation(len(batches)):
                x, real, label = batches[at]
                states, kept_a, kept_b = model._both(x, real)
                error = real * (_sigmoid(states @ model.weights[4]) - label) / real.sum()
                back = error * model.weights[4].T
                gradients = [
                    *model._back(x, model.weights[1], kept_a, back[:, :, : model.hidden]),
                    *model._back(x[::-1], model.weights[3], kept_b, back[::-1, :, model.hidden :]),
                    (states * error).sum((0, 1))[:, None],
                ]
                step += 1
                for i, gradient in enumerate(gradients):
                    mean[i] = 0.9 * mean[i] + 0.1 * gradient
                    square[i] = 0.999 * square[i] + 0.001 * gradient**2
                    model.weights[i] -= rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
        return model

    def label(self, pages: Sequence[Sequence[tuple]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        at = 0
        while at < len(order):
            # Long pages go in smaller batches, so that memory stays bounded.
            together = max(1, min(TOGETHER, 8192 // len(pages[order[min(at + TOGETHER, len(order)) - 1]])))
            part = order[at : at + together]
            at += together
            states, _, _ = self._both(*_padded([block_vectors(pages[i]) for i in part]))
            chosen = (states @ self.weights[4])[:, :, 0] > 0
            for column, i in enumerate(part):
                out[i] = chosen[: len(pages[i]), column]
        return out


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", model: BlockLabeller | None = None) -> DataFrame:
    """Add ``text``: the main text of every page, blocks joined by one space.

    Character references are decoded, and white space inside a block becomes one space.
    Nothing else is changed or left out of a block.  A null or empty page, and one without
    main text, gets an empty text.  An earlier column of that name is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or BlockLabeller.fit())

    def extract(html: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(html), 4 * TOGETHER):
            found = [page_blocks(page) for page in html[at : at + 4 * TOGETHER].to_pylist()]
            for blocks, main in zip(found, shared.value.label(found), strict=True):
                out.append(" ".join(block[1] for block, chosen in zip(blocks, main, strict=True) if chosen))
        return pa.array(out, pa.string())

    return pages.withColumn(text_col, F.arrow_udf(extract, "string")(F.coalesce(html_col, F.lit(""))))
