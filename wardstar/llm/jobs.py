"""Corpus jobs: each reads the tables of a folder and applies one operator
with production parameters to all of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import brown, decontaminate, exact, extract, line_runs, merkle, mixing, passages, quality, simhash, toxicity
from wardstar.llm.tables import read_table


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document leaked from the benchmark, and from which items."""
    found = decontaminate.leaks(F.col("text"), read_table(spark, folder, "benchmark"))
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", found.alias("found"))
        .select(
            "doc_id",
            "found.n_words",
            "found.n_hit",
            F.size("found.items").cast("long").alias("n_items"),
            F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
            (F.col("found.n_hit") > 0).alias("contaminated"),
        )
    )


def without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text after later copies of repeated line runs are deleted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_runs(docs, removed_col="n_removed_lines")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of all sources at weights 1, 2, 3 in turn."""
    sized = read_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
    )
    return mixing.with_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages whose words all stand in earlier places too, with their offsets and the kept copy."""
    return passages.repeated_passages(read_table(spark, folder, "documents")).drop("text_hash")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which copy of its text stays, and how many there are."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document from the rule ensemble."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document from the clause grammar."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, of an edited version, and how near they are."""
    return merkle.edit_report(read_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under word classes learnt from the corpus."""
    return brown.score_texts(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract.extract_pages(read_table(spark, folder, "pages"))
