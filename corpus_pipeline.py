"""Prepares a text corpus for language-model training.

``STAGES`` run in this order, each on all that the one before kept: toxic
documents go, later copies of repeated line runs are deleted from the texts, one
document of each near-duplicate group stays, passages of benchmark items are
removed, and sources are mixed to target weights by repeating documents. Every
stage is written as Parquet and read again, so a failed stage starts over from
stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.decontaminate import remove_leaks
from wardstar.llm.line_runs import remove_repeated_runs
from wardstar.llm.mixing import mix_sources
from wardstar.llm.simhash import drop_near_duplicates
from wardstar.llm.tables import read_table, stored
from wardstar.llm.toxicity import drop_toxic


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` after the text has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(remove_repeated_runs(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(remove_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus from the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
