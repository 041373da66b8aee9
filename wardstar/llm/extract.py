"""Main text of web pages from a recurrent block labeller.

A page is read as a sequence of leaf blocks: runs of text between block-level
tags, each with the path of open elements above it. A bidirectional LSTM,
written in numpy, reads a hashed vector of every block's path and words in both
directions and labels the block as article or not, so each decision sees the
whole page.

There are no hand-made labels. The model is trained on a bounded sample of the
pages themselves: pages that mark their article provide labels, and further
pages are composed by wrapping the sample's texts in the usual containers of
articles and of everything around them.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Callable, Iterator, Sequence
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages that the model is trained on.
TRAINING_PAGES = 200
STEPS, BATCH, HIDDEN = 250, 16, 16
_PATH_DIMS, _WORD_DIMS = 96, 24
_DIMS = _PATH_DIMS + _WORD_DIMS + 3
_TOGETHER = 256
#: Blocks labelled at once, padding included (about 5 KB each); a longer page goes alone.
_BLOCKS = 20_000
_PARTS = 1_000_000_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
INVISIBLE = frozenset("head script style template noscript svg iframe object canvas".split())
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu"
    " nav ol p pre section table ul".split()
)

#: Containers of articles, as element names with classes, used to compose pages.
ARTICLE = "article, main, div.content, div.post, div.entry-content, section.article-body, div.main article, div#content"
#: Containers of everything else.
AROUND = (
    "nav ul li, ul.menu li, header, div.header, footer, div.footer, aside, div.sidebar, div.ad, div.advert, div.banner,"
    " div.cookie-notice, div.notice, form, form.search, div.newsletter form, section.comments, div#comments ol li,"
    " div.comment, ul.comment-list li, div.related ul li, div.share, div.promo, div.breadcrumb, div.login form"
)
_LEAVES = ("p", "p", "p", "h2", "li", "blockquote", "")
_OUTSIDE = frozenset("nav header footer aside form menu dialog button select".split())

Block = tuple[tuple[str, ...], str, int]  # path of names, .classes and #ids; text; characters inside links


class _Blocks(HTMLParser):
    """Collects the leaf blocks of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden = self.links = self.linked = 0
        self.parts: list[str] = []
        self.found: list[Block] = []

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((tuple(x for _, names in self.open for x in names), text, self.linked))
        self.parts, self.linked = [], 0

    def _pop_to(self, tag: str) -> None:
        while self.open:
            name, _ = self.open.pop()
            self.hidden -= name in INVISIBLE
            self.links -= name == "a"
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.finish_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag == "body" and self.hidden:  # a head without an end
            self._pop_to("head")
        if tag in CLOSES_PARAGRAPH and any(name == "p" for name, _ in self.open):
            self._pop_to("p")
        if tag in VOID:
            return
        names = [tag]
        if tag not in INLINE:
            for key, value in attrs:
                if key in ("class", "id", "role") and value:
                    names += [("#" if key == "id" else ".") + part for part in value.lower().split()]
        self.open.append((tag, () if tag in INLINE else tuple(names)))
        self.hidden += tag in INVISIBLE
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish_block()
        if any(name == tag for name, _ in self.open):
            self._pop_to(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def blocks_of(html: str) -> list[Block]:
    """The leaf blocks of a page in page order, white space collapsed."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.finish_block()
    return page.found


class _Hashed(dict):
    """Remembers the slot of each name."""

    def __init__(self, slots: int):
        super().__init__()
        self.slots = slots

    def __missing__(self, name: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[name] = slot = zlib.crc32(name.encode(errors="replace")) % self.slots
        return slot


_PATH_SLOTS, _WORD_SLOTS = _Hashed(_PATH_DIMS), _Hashed(_WORD_DIMS)


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words, length, links and stops."""
    out = np.zeros((len(blocks), _DIMS), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        for name in path:
            row[_PATH_SLOTS[name]] = 1.0
        words = text.split(" ")
        row[_PATH_DIMS : _PATH_DIMS + _WORD_DIMS] = np.bincount([_WORD_SLOTS[w] for w in words], minlength=_WORD_DIMS) / len(words)
        row[-3:] = np.log1p(len(words)) / 5, min(1.0, linked / len(text)), text.count(".") / len(words)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with one logistic output per block."""

    def __init__(self, dims: int = _DIMS, hidden: int = HIDDEN, seed: int = 1):
        rnd = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for way in ("forth", "back"):
            self.weights[f"{way}_in"] = rnd.normal(0, dims**-0.5, (dims, 4 * hidden)).astype(np.float32)
            self.weights[f"{way}_state"] = rnd.normal(0, hidden**-0.5, (hidden, 4 * hidden)).astype(np.float32)
            self.weights[f"{way}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)  # gates: in, keep, out, new
        self.weights["out"] = rnd.normal(0, 0.2, 2 * hidden).astype(np.float32)
        self.weights["out_bias"] = np.zeros(1, np.float32)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, training: bool) -> tuple[np.ndarray, list]:
        """States after each block, read from left to right or the other way, and
        what training needs of every step."""
        n, length, _ = x.shape
        h = c = np.zeros((n, self.hidden), np.float32)
        states, steps = np.zeros((n, length, self.hidden), np.float32), []
        inputs = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        for t in range(length) if way == "forth" else reversed(range(length)):
            gates = inputs[:, t] + h @ self.weights[f"{way}_state"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * self.hidden]), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.hidden :])
            new_c, on = f * c + i * g, mask[:, t, None]
            tanh_c = np.tanh(new_c)
            if training:
                steps.append((t, h, c, i, f, o, g, tanh_c, on))
            h, c = on * (o * tanh_c) + (1 - on) * h, on * new_c + (1 - on) * c
            states[:, t] = h
        return states, steps

    def _gradient(self, way: str, x: np.ndarray, steps: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
        state = self.weights[f"{way}_state"]
        d_gates = np.zeros((*x.shape[:2], 4 * self.hidden), np.float32)
        d_state = np.zeros_like(state)
        dh = dc = np.zeros((len(x), self.hidden), np.float32)
        for t, h, c, i, f, o, g, tanh_c, on in reversed(steps):
            dh = dh + d_states[:, t]
            new_dc = on * (dc + dh * o * (1 - tanh_c**2))
            parts = (new_dc * g * i * (1 - i), new_dc * c * f * (1 - f), on * dh * tanh_c * o * (1 - o), new_dc * i * (1 - g**2))
            d_gates[:, t] = step = np.concatenate(parts, axis=1)
            d_state += h.T @ step
            dh, dc = step @ state.T + (1 - on) * dh, new_dc * f + (1 - on) * dc
        flat = d_gates.reshape(-1, 4 * self.hidden)
        return {f"{way}_in": x.reshape(len(flat), -1).T @ flat, f"{way}_state": d_state, f"{way}_bias": flat.sum(0)}

    def probabilities(self, x: np.ndarray, mask: np.ndarray, training: bool = False) -> tuple[np.ndarray, np.ndarray, list]:
        forth, a = self._run("forth", x, mask, training)
        back, b = self._run("back", x, mask, training)
        both = np.concatenate([forth, back], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["out_bias"]), both, [a, b]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy per block."""
        p, both, (a, b) = self.probabilities(x, mask, training=True)
        d = ((p - labels) * mask / mask.sum()).astype(np.float32)
        d_states = d[:, :, None] * self.weights["out"]
        out = {"out": (both * d[:, :, None]).sum((0, 1)), "out_bias": d.sum(keepdims=True)[0]}
        out |= self._gradient("forth", x, a, d_states[:, :, : self.hidden])
        return out | self._gradient("back", x, b, d_states[:, :, self.hidden :])

    def fit(self, batch: Callable[[], list[tuple[np.ndarray, np.ndarray]]], steps: int = STEPS, rate: float = 0.02) -> None:
        """Adam over ``steps`` batches of (vectors, labels) pages."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for n in range(1, steps + 1):
            pages = batch()
            x, mask = padded([v for v, _ in pages])
            labels, _ = padded([y[:, None] for _, y in pages])
            for k, g in self.gradients(x, mask, labels[:, :, 0]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g.reshape(self.weights[k].shape)
                square[k] = 0.99 * square[k] + 0.01 * g.reshape(self.weights[k].shape) ** 2
                self.weights[k] = self.weights[k] - (rate * (1 - n / (steps + 1))) * (mean[k] / (1 - 0.9**n)) / (
                    np.sqrt(square[k] / (1 - 0.99**n)) + 1e-7
                )

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            # The last page is the longest; shorter ones join it while all fit.
            n = max(1, _BLOCKS // len(pages[order[-1]]))
            order, some = order[:-n], order[-n:]
            p = self.probabilities(*padded([block_vectors(pages[i]) for i in some]))[0]
            for i, row in zip(some, p):
                out[i] = row[: len(pages[i])] > 0.5
        return out


def padded(rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side, and 1 where they have an entry."""
    length = max(map(len, rows))
    out = np.zeros((len(rows), length, rows[0].shape[1]), np.float32)
    mask = np.zeros((len(rows), length), np.float32)
    for i, row in enumerate(rows):
        out[i, : len(row)], mask[i, : len(row)] = row, 1
    return out, mask


def _paths(listed: str) -> list[tuple[str, ...]]:
    """Element paths from their short form, such as ``div.menu ul li``."""
    return [
        tuple(x for element in path.split() for x in element.replace(".", " .").replace("#", " #").split())
        for path in listed.split(",")
    ]


class PageSampler:
    """Endless labelled pages made from a sample of real ones."""

    def __init__(self, pages: Sequence[Sequence[Block]], seed: int = 1):
        self.rnd = random.Random(seed)
        self.texts = [b[1] for p in pages for b in p] or ["text"]
        self.inside, self.around = _paths(ARTICLE), _paths(AROUND)
        marks = {x for path in self.around for x in path if x[0] in ".#"} | _OUTSIDE
        self.marked = [
            (block_vectors(p), np.array([bool({"article", "main"} & {*b[0]}) and not marks & {*b[0]} for b in p], float))
            for p in pages
            if any({"article", "main"} & {*b[0]} for b in p)
        ]

    def _group(self, inside: tuple[str, ...], path: tuple[str, ...], size: int) -> Iterator[Block]:
        for _ in range(size):
            text = self.rnd.choice(self.texts)
            leaf = self.rnd.choice(_LEAVES)
            yield (*inside, *path, *([leaf] if leaf else [])), text, len(text) if self.rnd.random() < 0.3 else 0

    def composed(self) -> tuple[np.ndarray, np.ndarray]:
        top = self.rnd.choice([("html", "body"), ("html", "body", "div", ".page"), ("html", "body", "div")])
        home = self.rnd.choice(self.inside)
        blocks: list[Block] = []
        labels: list[float] = []

        def add(found: Iterator[Block], label: float) -> None:
            new = list(found)
            blocks.extend(new)
            labels.extend([label] * len(new))

        for _ in range(self.rnd.randrange(0, 4)):
            add(self._group(top, self.rnd.choice(self.around), self.rnd.randrange(1, 6)), 0)
        for _ in range(self.rnd.randrange(1, 4)):
            add(iter([((*top, *home, "h1"), self.rnd.choice(self.texts), 0)] if self.rnd.random() < 0.4 else []), 1)
            add(self._group((*top, *home), (), self.rnd.randrange(1, 9)), 1)
            if self.rnd.random() < 0.4:  # such as comments or adverts inside the article
                add(self._group((*top, *home), self.rnd.choice(self.around), self.rnd.randrange(1, 4)), 0)
        for _ in range(self.rnd.randrange(0, 4)):
            add(self._group(top, self.rnd.choice(self.around), self.rnd.randrange(1, 6)), 0)
        return block_vectors(blocks), np.array(labels)

    def batch(self, size: int = BATCH) -> list[tuple[np.ndarray, np.ndarray]]:
        real = [self.rnd.choice(self.marked) for _ in range(size // 2)] if self.marked else []
        return real + [self.composed() for _ in range(size - len(real))]


def train_labeller(pages: DataFrame, html_col: str = "html", max_pages: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller fitted on about ``max_pages`` pages, chosen by a hash of their text."""
    known = pages.select(F.col(html_col).alias("html")).where("html is not null")
    share = min(1.0, max_pages / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("html"), F.lit(_PARTS)) < int(share * _PARTS)).dropDuplicates(["html"])
    sample = [blocks_of(h) for h in sorted(r["html"] for r in chosen.collect())]
    labeller = BlockLabeller()
    labeller.fit(PageSampler(sample).batch)
    return labeller


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """The article of each page, one block per line; empty if there is none."""
    shared = SparkContext.getOrCreate().broadcast(labeller)

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        out: list[str] = []
        for at in range(0, len(pages), _TOGETHER):
            some = [blocks_of(h or "") for h in pages.slice(at, _TOGETHER).to_pylist()]
            for blocks, keep in zip(some, shared.value.label(some)):
                out.append("\n".join(b[1] for b, k in zip(blocks, keep) if k))
        return pa.array(out, pa.string())

    return of(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Null html counts as empty, and an empty page has an empty text. Repeated rows
    get the same text. Pages are read whole, however long they are.
    """
    text = main_text(F.col("html"), train_labeller(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
