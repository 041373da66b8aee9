"""Toxicity from a weighted finite-state grammar of clauses.

Words are read as classes: insult, threat, target, negation, report, other.
Small transducers rewrite a clause's classes and weigh its attacks: an insult
counts more once somebody is addressed, a threat counts only if it is aimed at
somebody, and both count less after a negation or inside reported speech. The
transducers are composed into one machine, which scores whole clauses. A
document's matched clauses enter a logistic model.

The insults of each language are learnt from labelled documents: words, and
beginnings of words, that toxic documents use significantly more often.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.decontaminate import words_of
from wardstar.llm.labelled import fit_logistic, fold, probability, training_rows
from wardstar.llm.tables import free_name, stored

#: Words of the closed classes, in English, German, French and Spanish.
CLASSES = {
    "threat": "kill hurt stab shoot strangle töten umbringen tuer frapper matar golpear",
    "target": "you your yourself he she they him her them du dich dir ihr toi vous tu te ustedes",
    "negation": "not never no neither without nicht kein keine nie pas jamais sans nunca sin",
    "report": "said says quoted reported claimed wrote sagte schrieb disait écrit dijo escribió",
}
#: Insults known before any label is seen.
INSULTS = "idiot moron scum imbecile bastard"

#: Toxic documents must use an entry this many times more often than others.
MIN_ODDS = 10.0
#: Least likelihood ratio of an entry; chance reaches it once in about 16,000 terms.
#: The labelled sample is bounded, and with it the number of entries that pass.
MIN_EVIDENCE = 16.0
_STEMS = (4, 5, 6, 7)
_FLUSH = 300_000
#: Words a worker remembers with their weight.
_REMEMBERED = 50_000
_CLAUSE = re.compile(rb"[.!?;:\n]+")

#: (state, class read) -> (state, class written, weight); a missing entry
#: keeps the state, copies the class and weighs 1.
Transducer = dict[tuple[int, str], tuple[int, str, float]]
WORD_CLASSES = ("insult", "threat", "target", "negation", "report", "other")

#: States: 0 nobody addressed, 1 somebody addressed, 2 and 3 a threat stands one or two words back.
AIM: Transducer = {
    (0, "target"): (1, "other", 1.0),
    (0, "threat"): (2, "other", 1.0),
    (1, "insult"): (1, "attack", 1.5),
    (0, "insult"): (0, "attack", 1.0),
    (1, "threat"): (2, "other", 1.0),
    (2, "target"): (1, "attack", 2.0),
    (2, "insult"): (1, "attack", 1.5),
    (2, "other"): (3, "other", 1.0),
    (3, "target"): (1, "attack", 2.0),
    (3, "insult"): (1, "attack", 1.5),
    (3, "other"): (0, "other", 1.0),
}
#: States: words that a negation still reaches.
NEGATE: Transducer = {(s, "negation"): (3, "other", 1.0) for s in range(4)} | {
    (s, c): (s - 1, c, 0.3 if c == "attack" else 1.0) for s in (1, 2, 3) for c in ("attack", "other", "report")
}
#: State 1: inside reported speech.
REPORT: Transducer = {(0, "report"): (1, "other", 1.0), (1, "attack"): (1, "attack", 0.5)}


def compose(first: Transducer, second: Transducer, classes: Iterable[str] = WORD_CLASSES) -> Transducer:
    """The transducer that feeds what ``first`` writes to ``second``."""
    out: Transducer = {}
    number = {(0, 0): 0}
    todo = [(0, 0)]
    while todo:
        pair = todo.pop()
        for read in classes:
            a, middle, weight = first.get((pair[0], read), (pair[0], read, 1.0))
            b, written, more = second.get((pair[1], middle), (pair[1], middle, 1.0))
            if (a, b) not in number:
                number[a, b] = len(number)
                todo.append((a, b))
            out[number[pair], read] = (number[a, b], written, weight * more)
    return out


GRAMMAR = compose(compose(AIM, NEGATE), REPORT)


class Lexicon(dict):
    """Attack weight by word, from entries for words and for beginnings
    (``stem*``); 0 for all others. Remembers what it has looked up."""

    def __init__(self, entries: dict[bytes, float]):
        super().__init__()
        self.entries = {w.encode(): 1.0 for w in INSULTS.split()} | entries
        self.classes = {w.encode(): name for name, words in CLASSES.items() for w in words.split()}

    def __reduce__(self):
        return Lexicon, (self.entries,)

    def __missing__(self, word: bytes) -> float:
        weight = max(self.entries.get(t, 0.0) for t in terms(word))
        if len(self) > _REMEMBERED:
            self.clear()
        self[word] = weight = weight or float(self.classes.get(word) == "threat")
        return weight

    def class_of(self, word: bytes) -> str:
        known = self.classes.get(word)
        return known or ("insult" if self[word] else "other")


def terms(word: bytes) -> Iterator[bytes]:
    """The word and its beginnings, cut between characters."""
    yield word
    if len(word) > _STEMS[0]:
        text = word.decode(errors="ignore")
        for n in _STEMS:
            if n < len(text):
                yield text[:n].encode() + b"*"


def score_clauses(text: bytes, lexicon: Lexicon) -> tuple[int, float, float]:
    """Matched clauses, the strongest clause's score and the sum of all."""
    if not any(map(lexicon.__getitem__, words_of(text))):
        return 0, 0.0, 0.0
    scores = []
    for clause in _CLAUSE.split(text):
        words = words_of(clause)
        if not any(map(lexicon.__getitem__, words)):
            continue
        state, score = 0, 0.0
        for word in words:
            state, written, weight = GRAMMAR[state, lexicon.class_of(word)]
            if written == "attack":
                score += weight * (lexicon[word] or 1.0)
        if score:
            scores.append(score)
    return len(scores), max(scores, default=0.0), sum(scores)


def clause_scores(text: Column, lexicon: Lexicon) -> Column:
    """Struct of ``clauses``, ``strongest`` and ``total`` for each text (null: empty)."""
    shared = SparkContext.getOrCreate().broadcast(lexicon)

    @F.arrow_udf("struct<clauses: long, strongest: double, total: double>")
    def of(texts: pa.Array) -> pa.Array:
        found = [score_clauses(t or b"", shared.value) for t in texts.cast(pa.binary()).to_pylist()]
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["clauses", "strongest", "total"]
        )

    return of(text)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each term occurs, part by part."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def flushed() -> pa.RecordBatch:
        keys = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(keys, pa.binary()), *(pa.array([c[k] for k in keys], pa.int64()) for c in (counts[1], counts[0]))]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])

    for batch in batches:
        for text, label in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["label"].to_pylist()):
            counts[int(label)].update({t for w in set(words_of(text or b"")) for t in terms(w)})
            if len(counts[0]) + len(counts[1]) > _FLUSH:
                yield flushed()
    yield flushed()


def learn_lexicon(
    rows: DataFrame,
    min_odds: float = MIN_ODDS,
    min_evidence: float = MIN_EVIDENCE,
) -> Lexicon:
    """Terms that mark toxic documents, weighed by their odds.

    A term must pass a likelihood-ratio test. ``rows`` has ``text`` and 0/1
    ``label``.
    """
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = size.get(1.0, 0), size.get(0.0, 0)
    if not toxic or not clean:
        return Lexicon({})
    counts = (
        rows.mapInArrow(_count_terms, "term binary, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") > 2)
    )
    share = toxic / (toxic + clean)
    n = F.col("toxic") + F.col("clean")

    def part(count: str, expected: float) -> Column:
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (n * expected))).otherwise(0.0)

    odds = (F.col("toxic") + 0.5) / toxic / ((F.col("clean") + 0.5) / clean)
    found = (
        counts.select("term", odds.alias("odds"), (2 * (part("toxic", share) + part("clean", 1 - share))).alias("evidence"))
        .where((F.col("odds") >= min_odds) & (F.col("evidence") >= min_evidence))
        .collect()
    )
    return Lexicon({bytes(r["term"]): math.log(r["odds"]) / math.log(min_odds) for r in found})


class ClauseModel:
    """A lexicon and the logistic model over the clause scores it gives."""

    def __init__(self, docs: DataFrame, labels: DataFrame, label: str = "toxic", held_out: int = 2):
        rows = stored(training_rows(docs, labels, label, held_out), "toxic-sample")
        self.lexicon = learn_lexicon(rows)
        scored = stored(rows.select("label", clause_scores(F.col("text"), self.lexicon).alias("c")), "toxic-scores")
        # Without labels of both kinds, one clear attack is as likely toxic as not.
        self.model = fit_logistic(scored, self._inputs("c"), l2=1e-4) or (-3.0, [2.0, 1.0])

    @staticmethod
    def _inputs(found: str) -> list[Column]:
        return [F.least(F.col(f"{found}.strongest"), F.lit(1.0)), F.log1p(F.col(f"{found}.total"))]

    def score(self, found: str) -> Column:
        return probability(self.model, self._inputs(found))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", held_out: int = 2, threshold: float = 0.3
) -> DataFrame:
    """``doc_id, held_out, score, predicted, clauses`` for every row of ``docs``.

    Labels of fold ``held_out`` are not learnt from. Null and empty texts have
    no clauses; repeated rows are scored alike.
    """
    model = ClauseModel(docs, labels, label, held_out)
    return (
        docs.select("doc_id", clause_scores(F.col("text"), model.lexicon).alias("found"))
        .select(
            "doc_id",
            (fold(F.col("doc_id")) == held_out).alias("held_out"),
            model.score("found").alias("score"),
            "found.clauses",
        )
        .select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "clauses")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, held_out: int = 2) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    model = ClauseModel(docs, labels, held_out=held_out)
    found = free_name(docs, "clause_scores")
    return docs.withColumn(found, clause_scores(F.col("text"), model.lexicon)).where(model.score(found) < threshold).drop(found)
