"""Document quality from a sparse ensemble of rules.

Shallow trees are grown on text statistics of labelled documents, and every
path from a root to a node becomes a rule: a conjunction of comparisons. A
logistic model with a lasso penalty then weighs the rules and leaves few of
them. What remains is compiled into one Spark column expression over the
statistics, so that scoring runs inside the JVM once a text is measured.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.labelled import fit_logistic, fold, probability, training_rows
from wardstar.llm.tables import stored

STATISTICS = (
    "words",  # number of words
    "word_length",  # bytes per word
    "distinct",  # share of different words
    "distinct_root",  # different words per square root of the words
    "repeated",  # share of words equal to the word before
    "upper",  # share of capitals among the ASCII letters
    "digits",  # digits per byte
    "symbols",  # marks that prose hardly uses, per word
    "shouts",  # exclamation and question marks per word
    "stops",  # full stops and commas per word
    "line_words",  # words per line
)
_UPPER, _LOWER, _DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
_SYMBOLS = list(b"#$%&*+/<=>@[\\]^_`{|}~")

#: A rule: (statistic, True for "at most" or False for "above", threshold), all of which must hold.
Rule = tuple[tuple[str, bool, float], ...]

TREES, DEPTH, LASSO = 12, 3, 0.001


def measure(text: bytes) -> tuple[float, ...]:
    """The statistics of one UTF-8 text."""
    words = text.split()
    n = max(1, len(words))
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, letters = count[_UPPER].sum(), count[_UPPER].sum() + count[_LOWER].sum()
    distinct = len(set(words))
    return (
        len(words),
        len(text) / n,
        distinct / n,
        distinct / n**0.5,
        sum(map(eq, words, words[1:])) / n,
        upper / max(1, letters),
        count[_DIGITS].sum() / max(1, len(text)),
        count[_SYMBOLS].sum() / n,
        (count[33] + count[63]) / n,
        (count[44] + count[46]) / n,
        n / (1 + count[10]),
    )


def statistics(text: Column) -> Column:
    """The statistics of each text as a struct (null counts as empty)."""

    @F.arrow_udf(f"struct<{', '.join(f'{s}: double' for s in STATISTICS)}>")
    def of(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t or b"") for t in texts.cast(pa.binary()).to_pylist()], float)
        columns = rows.reshape(-1, len(STATISTICS)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(STATISTICS))

    return of(text)


def tree_rules(rows: DataFrame, trees: int = TREES, depth: int = DEPTH) -> list[Rule]:
    """The paths to all nodes of a random forest grown on ``rows.label``."""
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=1, featureSubsetStrategy="onethird"
    ).fit(table)
    rules: dict[Rule, None] = {}

    def walk(node, path: Rule) -> None:
        if path:
            rules[path] = None
        if node.subtreeDepth():
            name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), (*path, (name, True, at)))
            walk(node.rightChild(), (*path, (name, False, at)))

    for tree in forest._java_obj.trees():
        walk(tree.rootNode(), ())
    return list(rules)


def compiled(rule: Rule, stats: str | None = None) -> Column:
    """The rule as a Boolean column over the statistics (fields of ``stats``)."""
    name = (lambda s: f"{stats}.{s}") if stats else str
    return reduce(and_, (F.col(name(s)) <= at if most else F.col(name(s)) > at for s, most, at in rule))


class RuleEnsemble:
    """Weighted rules. ``fit`` needs rows of STATISTICS and a 0/1 ``label``."""

    def __init__(self, intercept: float, weights: dict[Rule, float]):
        self.intercept, self.weights = intercept, weights

    @classmethod
    def fit(cls, rows: DataFrame, lasso: float = LASSO) -> RuleEnsemble:
        rules = tree_rules(rows) if rows.select("label").distinct().count() > 1 else []
        model = fit_logistic(rows, [compiled(r) for r in rules], l1=lasso) if rules else None
        if model is None:  # nothing to tell apart: the share of label 1 for all
            share = min(max(rows.agg(F.avg("label")).first()[0] or 0.0, 0.01), 0.99) if not rows.isEmpty() else 0.5
            return cls(float(np.log(share / (1 - share))), {})
        return cls(model[0], {r: w for r, w in zip(rules, model[1]) if w})

    def score(self, stats: str) -> Column:
        """The probability of label 1 from a struct column of statistics."""
        rules = list(self.weights)
        return probability((self.intercept, list(self.weights.values())), [compiled(r, stats) for r in rules])


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", held_out: int = 2, threshold: float = 0.7
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Labels of fold ``held_out`` are not learnt from. Null and empty texts get
    the score of a text without words; repeated rows are scored alike.
    """
    rows = training_rows(docs, labels, label, held_out)
    sample = stored(rows.select("label", statistics(F.col("text")).alias("s")).select("label", "s.*"), "quality-sample")
    ensemble = RuleEnsemble.fit(sample)
    return (
        docs.select("doc_id", statistics(F.col("text")).alias("stats"))
        .select("doc_id", (fold(F.col("doc_id")) == held_out).alias("held_out"), ensemble.score("stats").alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
