"""Benchmark decontamination with a generalised suffix automaton.

The benchmark items are normalised to word sequences and put into one suffix
automaton, which accepts every run of words of any item. A document is then
streamed through it once: at each word the automaton knows the longest run
ending there that also occurs in an item. A run of ``window`` words or more is
a leak; an item shorter than the window leaks when it occurs as a whole.

The automaton is broadcast, so its size is bounded: items are split over
blocks of at most ``BLOCK_WORDS`` words and the documents pass through one
block after the other inside the same task, without a shuffle. Documents stay
where they are, so neither a frequent source nor a much copied passage
concentrates in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.tables import free_name

#: Words per item run that count as a leak.
WINDOW = 10
#: Item words per broadcast automaton (about 100 MB in a Python worker).
BLOCK_WORDS = 100_000
#: Documents with a larger share of leaked words are removed as a whole.
MAX_COVERAGE = 0.5

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Byte table for the same words: letters lower-cased, all other ASCII blank.
_FOLD = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)

MATCH_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>,"
    " spans: array<struct<first: int, last: int>>>"
)


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton over the word sequences of the items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = []
        for item, words in items:
            if words:
                codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
                coded.append((str(item), codes))
                self._add(codes)
        self.shortest = min([window, *(len(codes) for _, codes in coded)])
        #: Items by the state of their windows, and whole short items by state.
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for item, codes in coded:
            self._mark(item, codes)
        self._resolve()

    def _state(self, length: int) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """A copy of ``target`` for the runs that ``state`` and ``code`` reach."""
        copy = self._state(self.length[state] + 1)
        self.next[copy] = dict(self.next[target])
        self.link[copy] = self.link[target]
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _add(self, codes: list[int]) -> None:
        last = 0
        for code in codes:
            known = self.next[last].get(code)
            if known is not None:
                exact = self.length[known] == self.length[last] + 1
                last = known if exact else self._split(last, code, known)
                continue
            new, state = self._state(self.length[last] + 1), last
            while state >= 0 and code not in self.next[state]:
                self.next[state][code] = new
                state = self.link[state]
            if state >= 0:
                target = self.next[state][code]
                exact = self.length[target] == self.length[state] + 1
                self.link[new] = target if exact else self._split(state, code, target)
            last = new

    def _mark(self, item: str, codes: list[int]) -> None:
        """Note the item at the states of its windows, or of its whole text."""
        size = min(self.window, len(codes))
        state = 0
        for i, code in enumerate(codes):
            state = self.next[state][code]
            if i + 1 < size:
                continue
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if size == self.window:
                self.items.setdefault(state, set()).add(item)
            else:
                self.short.setdefault(state, {}).setdefault(size, set()).add(item)

    def _resolve(self) -> None:
        """For each state, where its last ``window`` words are marked, and the
        short items that its runs end with."""
        n = len(self.next)
        self.gate = [-1] * n
        self.ending: list[tuple[tuple[int, set[str]], ...]] = [()] * n
        for s in sorted(range(1, n), key=self.length.__getitem__):
            link = self.link[s]
            if self.length[s] >= self.window:
                self.gate[s] = s if self.length[link] < self.window else self.gate[link]
            own = tuple(self.short[s].items()) if s in self.short else ()
            self.ending[s] = own + self.ending[link]

    def _known_runs(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Where at least ``shortest`` item words stand in a row; a leak lies
        within such a run, so only every ``shortest``-th word is looked up."""
        known, need, n = self.vocabulary, self.shortest, len(words)
        at = need - 1
        while at < n:
            end = at + 1
            if words[at] in known:
                first = at
                while first and words[first - 1] in known:
                    first -= 1
                while end < n and words[end] in known:
                    end += 1
                if end - first >= need:
                    yield first, end
                at = end + need
            else:
                at += need

    def match(self, words: list[bytes]) -> tuple[set[str], list[list[int]]]:
        """Items with occurring windows, and the leaked word spans (first and
        last word, both included; ascending and apart from each other)."""
        found: set[str] = set()
        spans: list[list[int]] = []
        following, link, length = self.next, self.link, self.length
        for start, end in self._known_runs(words):
            state = run = 0
            for i in range(start, end):
                code = self.vocabulary[words[i]]
                to = following[state].get(code)
                while to is None:  # the root knows every item word
                    state = link[state]
                    run = length[state]
                    to = following[state].get(code)
                state, run = to, run + 1
                reach = 0
                if run >= self.window:
                    reach = run
                    found |= self.items[self.gate[state]]
                for size, items in self.ending[state]:
                    if size <= run:
                        reach = max(reach, size)
                        found |= items
                if reach:
                    first = i - reach + 1
                    while spans and spans[-1][1] >= first - 1:
                        first = min(first, spans.pop()[0])
                    spans.append([first, i])
        return found, spans


def _merged(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(a + b):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _blocks(items: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of at most ``limit`` words (a longer item alone)."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        words = words_of(text.encode())
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        if words:
            block.append((item if item is not None else "", words))
            size += len(words)
    yield block


def leaks(
    text: Column,
    items: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> Column:
    """What each text shares with the items, as one struct column.

    Fields: ``n_words``, ``n_hit`` (words inside a leak), ``items`` (ids as
    text, sorted) and ``spans`` (first and last leaked word). A null or empty
    text has no words; items without words never match; an item without an id
    counts under the empty string. ``items`` is read once, here.
    """
    spark = items.sparkSession
    automata = [
        spark.sparkContext.broadcast(ItemAutomaton(block, window))
        for block in _blocks(items, item_id, item_text, block_words)
    ]

    @F.arrow_udf(MATCH_TYPE)
    def match(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()).to_pylist():
            words = words_of(text or b"")
            found: set[str] = set()
            spans: list[list[int]] = []
            for automaton in automata:
                more, where = automaton.value.match(words)
                found |= more
                spans = _merged(spans, where) if spans else where
            rows.append(
                {
                    "n_words": len(words),
                    "n_hit": sum(last - first + 1 for first, last in spans),
                    "items": sorted(found),
                    "spans": [{"first": a, "last": b} for a, b in spans],
                }
            )
        span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        return pa.array(
            rows,
            pa.struct(
                [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]
            ),
        )

    # Evaluated once per row even where a filter reads one of its fields.
    return match.asNondeterministic()(text)


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        if text and cuts:
            places = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for cut in cuts:
                kept.append(text[at : places[cut["first"]][0]])
                at = places[cut["last"]][1]
            text = "".join([*kept, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    window: int = WINDOW,
    max_coverage: float = MAX_COVERAGE,
    **names: str,
) -> DataFrame:
    """``docs`` without benchmark passages.

    Leaked spans are cut out of the text; a document of which more than
    ``max_coverage`` of the words leaked is dropped. All other rows, nulls and
    repeated rows included, and all other columns stay as they are.
    """
    found = free_name(docs, "leaks")
    marked = docs.withColumn(found, leaks(F.col(text_col), items, window=window, **names))
    kept = marked.where(F.col(f"{found}.n_hit") <= max_coverage * F.col(f"{found}.n_words"))
    clean = F.when(F.col(f"{found}.n_hit") == 0, F.col(text_col)).otherwise(
        F.arrow_udf(_without_spans, "string")(F.col(text_col), F.col(f"{found}.spans"))
    )
    return kept.withColumn(text_col, clean).drop(found)
