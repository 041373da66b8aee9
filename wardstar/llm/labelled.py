"""Labelled documents for training, and logistic models as Spark columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on; more do not change it much.
MAX_TRAINING_ROWS = 20_000
_PARTS = 1_000_000_000


def fold(doc_id: Column, folds: int = 4) -> Column:
    """The fold of a document; one without an id belongs to fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, held_out: int, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """``text`` and 0/1 ``label`` of about ``max_rows`` labelled documents outside
    the held-out fold, chosen by a hash of the id; equal texts count once.

    Where a document has several labels the smallest counts.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != held_out))
        .groupBy("doc_id")
        .agg(F.min(label).cast("double").alias("label"))
    )
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)) < int(share * _PARTS))
    # At most about max_rows pairs of numbers.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").dropDuplicates(["text"])


def fit_logistic(
    rows: DataFrame, inputs: Sequence[Column], l1: float = 0.0, l2: float = 0.0
) -> tuple[float, list[float]] | None:
    """Intercept and weights of a logistic model of ``rows.label``; None unless
    both labels occur."""
    if rows.select("label").distinct().count() < 2:
        return None
    names = [f"x{i}" for i in range(len(inputs))]
    table = rows.select("label", *(x.cast("double").alias(n) for x, n in zip(inputs, names)))
    penalty = l1 + l2
    model = LogisticRegression(
        regParam=penalty, elasticNetParam=l1 / penalty if penalty else 0.0, maxIter=60, tol=1e-5
    ).fit(VectorAssembler(inputCols=names, outputCol="features").transform(table))
    return float(model.intercept), [float(w) for w in model.coefficients.toArray()]


def probability(model: tuple[float, list[float]], inputs: Sequence[Column]) -> Column:
    """The model's probability of label 1 as a column expression."""
    total = F.lit(model[0])
    for weight, x in zip(model[1], inputs):
        if weight:
            total = total + F.lit(weight) * x.cast("double")
    return 1 / (1 + F.exp(-total))
