"""Language-model scores from Brown class bigrams.

Words are grouped into classes by exchange clustering: each word moves to the
class that most improves the likelihood of the corpus's class bigrams. A text's
probability is the product of class transitions and of words given their class.

The counts cover the whole training part. Frequent words have numbers of their
own and fit in a bounded table. Every other word keeps its count and class in a
distributed table that is joined to the texts, so the vocabulary may grow without
limit. Texts are tokenised once and stored as word numbers; all later passes
are array operations on those. Exchange clustering starts with the most
frequent units; every other word then moves to the class that suits its own
neighbours best. Only words that never occur in training are read as their ending.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.labelled import fold
from wardstar.llm.tables import stored

#: Words with a number of their own, and endings, which stand for the rest until
#: those have classes, and for unseen words.
#: Together below 65,536, so that a unit takes two bytes.
HEAD_WORDS, ENDINGS = 60_000, 4_000
CLASSES = 16
#: Units that exchange clustering starts with (a table of their bigrams is bounded).
SEED_UNITS = 1_000
SWEEPS = 20
_ENDING_BYTES = 3
_FLUSH = 300_000
_SLICE = 1 << 20
#: Log likelihoods are summed as whole numbers of this size, so that their order does not matter.
_UNIT = 1e-6
#: A word is never empty, so the empty string marks the end of a text.
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words between ASCII white space, then the end mark."""
    return [*(text or b"").lower().split(), END]


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )
        counts.clear()
        return batch

    for batch in batches:
        for text in batch["text"].cast(pa.binary()).to_pylist():
            counts.update(tokens(text))
            if len(counts) > _FLUSH:
                yield flushed()
    yield flushed()


@dataclass
class Units:
    """Numbers of frequent words and of endings, most frequent first."""

    words: dict[bytes, int]
    endings: dict[bytes, int]
    other: int  # the unit of endings without a number
    counts: np.ndarray  # training tokens per unit
    kinds: np.ndarray  # different words per unit; 0 for a frequent word

    def number(self, word: bytes) -> int:
        unit = self.words.get(word)
        return self.endings.get(word[-_ENDING_BYTES:], self.other) if unit is None else unit

    @property
    def rare(self) -> np.ndarray:
        """Whether a unit is an ending."""
        return (self.kinds > 0) | (np.arange(len(self.kinds)) == self.other)


def _most_frequent(counts: DataFrame, most: int) -> Column:
    """Condition that holds for at most ``most`` rows of the largest ``n``; equal
    counts are in or out together. Only the different counts are ordered."""
    so_far = F.sum("rows").over(Window.orderBy(F.desc("n")))
    sizes = counts.groupBy("n").agg(F.count("*").alias("rows")).withColumn("so_far", so_far)
    least = sizes.where(F.col("so_far") <= most).agg(F.min("n")).first()[0]
    return F.col("n") >= least if least is not None else F.lit(False)


def choose_units(vocabulary: DataFrame, head_words: int = HEAD_WORDS, endings: int = ENDINGS) -> Units:
    """Numbers for the most frequent words, and for the endings of all others."""
    head = vocabulary.where(_most_frequent(vocabulary, head_words) | (F.length("word") == 0)).collect()
    known = vocabulary.sparkSession.createDataFrame([(r["word"],) for r in head], "word binary")
    tail = vocabulary.join(F.broadcast(known), "word", "left_anti")  # at most head_words short rows
    ending = F.when(F.length("word") <= _ENDING_BYTES, F.col("word")).otherwise(
        F.substring("word", -_ENDING_BYTES, _ENDING_BYTES)
    )
    by_ending = tail.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    common = by_ending.where(_most_frequent(by_ending, endings)).collect()
    left = tail.agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).first()
    rest = ((left["n"] or 0) - sum(r["n"] for r in common), left["kinds"] - sum(r["kinds"] for r in common))
    rows = [(r["n"], 0, 0, bytes(r["word"])) for r in head] + [(r["n"], r["kinds"], 1, bytes(r["ending"])) for r in common]
    rows.append((*rest, 2, b""))
    if not any(kind == 0 and name == END for _, _, kind, name in rows):
        rows.append((0, 0, 0, END))
    rows.sort(key=lambda r: (-r[0], r[2], r[3]))
    number = [{name: i for i, (_, _, kind, name) in enumerate(rows) if kind == k} for k in range(3)]
    counts, kinds = (np.array([r[i] for r in rows], np.int64) for i in range(2))
    return Units(number[0], number[1], number[2][b""], counts, kinds)


def encoded(text: Column, units: Units) -> Column:
    """Struct of ``units`` (two bytes each) and ``rare``, the words read as endings."""
    shared = SparkContext.getOrCreate().broadcast(units)

    @F.arrow_udf("struct<units: binary, rare: array<binary>>")
    def of(texts: pa.Array) -> pa.Array:
        known = shared.value
        codes, rare = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = tokens(text)
            codes.append(np.fromiter(map(known.number, words), np.uint16, len(words)).tobytes())
            rare.append([w for w in words if w not in known.words])
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.binary()), pa.array(rare, pa.list_(pa.binary()))], ["units", "rare"]
        )

    return of(text)


def _bigram_sums(
    texts: DataFrame, end: int, size: int, code: Callable[[np.ndarray, np.ndarray], np.ndarray], column: str = "units", kind: type = np.uint16
) -> np.ndarray:
    """Counts of ``code(previous, unit)`` below ``size`` over all texts; negative codes are skipped."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for previous, unit in _bigrams(batch[column], end, kind):
                codes = code(previous, unit)
                total += np.bincount(codes[codes >= 0], minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["code", "n"])

    rows = texts.select(column).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    total = np.zeros(size, np.int64)
    for r in rows.collect():  # at most ``size`` pairs of numbers
        total[r["code"]] = r["n"]
    return total


def _bigrams(units: pa.Array, end: int, kind: type = np.uint16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbouring units of a batch of texts, in slices. Texts end with the end
    mark, which therefore also stands before the next text's first word."""
    stream = np.frombuffer(b"".join(units.to_pylist()), kind)
    before = end
    for at in range(0, len(stream), _SLICE):
        part = stream[at : at + _SLICE].astype(np.int64)
        yield np.concatenate([[before], part[:-1]]), part
        before = part[-1]


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each word of a square table of bigram counts.

    Every word in turn moves to the class with the largest likelihood, until
    none moves or after ``sweeps`` rounds.
    """
    size = len(bigrams)
    table = bigrams.astype(float)
    of = np.arange(size) % classes
    member = np.eye(classes)[of]
    joint = member.T @ table @ member
    for _ in range(sweeps):
        moved = False
        for w in range(size):
            itself = table[w, w]
            right = np.bincount(of, table[w], classes)
            left = np.bincount(of, table[:, w], classes)
            old = of[w]
            right[old] -= itself
            left[old] -= itself
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= itself
            own = joint.diagonal()
            # All tokens of a class count, also those beside this word.
            rows, columns = joint.sum(1) + left, joint.sum(0) + right
            gain = (_plogp(joint + right) - _plogp(joint)).sum(1) + (_plogp(joint.T + left) - _plogp(joint.T)).sum(1)
            gain += _plogp(own + right + left + itself) + _plogp(own) - _plogp(own + right) - _plogp(own + left)
            gain -= _plogp(rows + right.sum() + itself) - _plogp(rows) + _plogp(columns + left.sum() + itself) - _plogp(columns)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-9 else old
            moved |= new != old
            of[w] = new
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += itself
        if not moved:
            break
    return of


def _log_conditional(joint: np.ndarray) -> np.ndarray:
    """log10 of the second class given the first, smoothed towards its overall share."""
    share = (joint.sum(0) + 1) / (joint.sum() + len(joint))
    return np.log10((joint + share) / (joint.sum(1, keepdims=True) + 1))


def _assign_rest(texts: DataFrame, end: int, of: np.ndarray, joint: np.ndarray, size: int) -> np.ndarray:
    """Classes for all ``size`` units: those of ``of``, and for each other unit
    the class under which its neighbours of known class are likeliest."""
    seeds, classes = len(of), len(joint)
    following, before = _log_conditional(joint), _log_conditional(joint.T)  # [own class, neighbour's class]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, classes))
        for batch in batches:
            for previous, unit in _bigrams(batch["units"], end):
                for own, other, log in ((unit, previous, before), (previous, unit, following)):
                    use = (own >= seeds) & (other < seeds)
                    seen = np.bincount(own[use] * classes + of[other[use]], minlength=size * classes)
                    total += seen.reshape(size, classes) @ log.T
        at = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(c) for c in total[at].T)], names)

    names = ["unit", *(f"c{k}" for k in range(classes))]
    schema = "unit long, " + ", ".join(f"c{k} double" for k in range(classes))
    sums = texts.select("units").mapInArrow(score, schema).groupBy("unit").agg(*(F.sum(c).alias(c) for c in names[1:]))
    best = F.array_position(F.array(*names[1:]), F.greatest(*names[1:])) - 1 if classes > 1 else F.lit(0)
    result = np.concatenate([of, np.arange(seeds, size) % classes])
    for r in sums.select("unit", best.alias("best")).collect():  # one pair for each unit at most
        result[r["unit"]] = r["best"]
    return result


def train(texts: DataFrame, units: Units, classes: int = CLASSES, seeds: int = SEED_UNITS) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the units of the stored training texts, and the counts of class bigrams."""
    end, size = units.words[END], len(units.counts)
    seeds, classes = min(seeds, size), min(classes, size)
    table = _bigram_sums(
        texts, end, seeds * seeds, lambda a, b: np.where((a < seeds) & (b < seeds), a * seeds + b, -1)
    ).reshape(seeds, seeds)
    of = exchange_classes(table, classes)
    member = np.eye(classes)[of]
    of = _assign_rest(texts, end, of, member.T @ table @ member, size)
    joint = _bigram_sums(texts, end, classes * classes, lambda a, b: of[a] * classes + of[b]).reshape(classes, classes)
    return of, joint


def rare_word_classes(texts: DataFrame, units: Units, of: np.ndarray, joint: np.ndarray) -> DataFrame:
    """``word, n, class`` of every training word without a number of its own.

    A word's class is the one under which all its neighbours are likeliest; a
    neighbour that has no number either counts with the class of its ending.
    """
    classes, rare, end = len(joint), units.rare, of[units.words[END]]

    def around(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.frombuffer(b"".join(batch["units"].to_pylist()), np.uint16)
            at = np.flatnonzero(rare[own])  # never the last place, which has an end mark
            own = np.concatenate([[end], of[own]]).astype(np.int8)
            yield pa.RecordBatch.from_arrays(
                [batch["rare"].flatten(), pa.array(own[at]), pa.array(own[at + 2])], ["word", "before", "after"]
            )

    def likelihood(table: np.ndarray, neighbour: str) -> Column:
        return F.get(F.array(*(F.lit(round(x / _UNIT)) for x in table.tolist())), F.col(neighbour))

    following, before = _log_conditional(joint), _log_conditional(joint.T)
    names = [f"c{k}" for k in range(classes)]
    sums = (
        texts.select("units", "rare")
        .mapInArrow(around, "word binary, before byte, after byte")
        .repartition("word")  # a token is smaller than a row of sums
        .groupBy("word")
        .agg(
            F.count("*").alias("n"),
            *(F.sum(likelihood(before[k], "before") + likelihood(following[k], "after")).alias(c) for k, c in enumerate(names)),
        )
    )
    best = F.array_position(F.array(*names), F.greatest(*names)) - 1 if classes > 1 else F.lit(0)
    return stored(sums.select("word", "n", best.cast("int").alias("class")), "word-classes")


def _text_classes(texts: DataFrame, units: Units, of: np.ndarray, classes: int, known: DataFrame) -> DataFrame:
    """The stored texts as ``classes``, one byte a token, with ``n_tokens``,
    ``n_known`` and ``log_counts``, the sum of log10 (count + 1) of the words."""
    rare = units.rare
    # An ending's class is marked until the word's own class is put in its place.
    code = (of + classes * rare).astype(np.uint8)
    log_count = np.where(rare, 0.0, np.log10(units.counts + 1))
    seen = ~rare & (units.counts > 0)
    shared = SparkContext.getOrCreate().broadcast((code, log_count, seen))

    @F.arrow_udf("struct<classes: binary, n_tokens: long, n_known: long, log_counts: double>")
    def numbered(texts: pa.Array) -> pa.Array:
        code, log_count, seen = shared.value
        found = [np.frombuffer(t, np.uint16) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [
                pa.array([code[u].tobytes() for u in found], pa.binary()),
                pa.array([len(u) for u in found], pa.int64()),
                pa.array([int(seen[u].sum()) for u in found], pa.int64()),
                pa.array([float(log_count[u].sum()) for u in found], pa.float64()),
            ],
            ["classes", "n_tokens", "n_known", "log_counts"],
        )

    @F.arrow_udf("binary")
    def completed(codes: pa.Array, own: pa.Array) -> pa.Array:
        out = []
        for i, text in enumerate(codes.to_pylist()):
            code = np.frombuffer(text, np.uint8)
            done = code % classes
            if own[i].is_valid:
                place, of_word = np.divmod(own[i].values.to_numpy(), classes)
                done[np.flatnonzero(code >= classes)[place]] = of_word
            out.append(done.tobytes())
        return pa.array(out, pa.binary())

    words = (
        texts.select("row", F.posexplode("rare").alias("place", "word"))
        .join(known, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.log10(F.col("n") + 1)).alias("logs"),
            F.collect_list(F.col("place").cast("long") * classes + F.col("class")).alias("own"),
        )
    )
    return stored(
        texts.select("row", "doc_id", "held_out", numbered(F.col("units")).alias("t"))
        .join(words, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "t.n_tokens",
            (F.col("t.n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
            (F.col("t.log_counts") + F.coalesce("logs", F.lit(0.0))).alias("log_counts"),
            completed(F.col("t.classes"), F.col("own")).alias("classes"),
        ),
        "text-classes",
        "zstd",
    )


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2, head_words: int = HEAD_WORDS, **settings: int) -> DataFrame:
    """Log10 probability of every text under the class model and a unigram model.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` for each row. Fold ``held_out`` is not learnt from. Null and empty
    texts consist of the end mark; a document without an id is trained on.
    """
    marked = docs.select("doc_id", "text", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"))
    vocabulary = stored(
        marked.where("not held_out").select("text").mapInArrow(_count_tokens, "word binary, n long")
        .groupBy("word").agg(F.sum("n").alias("n")),
        "vocabulary",
    )
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    units = choose_units(vocabulary, head_words)
    texts = stored(
        marked.select("doc_id", "held_out", encoded(F.col("text"), units).alias("e"))
        .select("doc_id", "held_out", "e.*")
        .withColumn("row", F.monotonically_increasing_id()),
        "encoded-texts",
        "zstd",
    )
    of, joint = train(texts.where("not held_out"), units, **settings)
    classes, end = len(joint), int(of[units.words[END]])
    known = rare_word_classes(texts.where("not held_out"), units, of, joint)
    found = _text_classes(texts, units, of, classes, known)

    joint = _bigram_sums(
        found.where("not held_out"), end, classes * classes, lambda a, b: a * classes + b, "classes", np.uint8
    ).reshape(classes, classes)
    words = np.bincount(of[~units.rare], minlength=classes)
    for r in known.groupBy("class").count().collect():
        words[r["class"]] += r["count"]
    # Each word counts once more than it occurs, and each class has room for an unseen word.
    step = _log_conditional(joint) - np.log10(joint.sum(0) + words + 1)

    @F.arrow_udf("double")
    def steps(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            own = np.frombuffer(text, np.uint8)
            out.append(float(step[np.concatenate([[end], own[:-1]]), own].sum()))
        return pa.array(out, pa.float64())

    return found.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * math.log10(size["tokens"] + size["words"] + 1)).alias("base_score"),
        (F.col("log_counts") + steps(F.col("classes"))).alias("score"),
    )
