"""Exact duplicates through an extendible-hash index of normalised texts.

Texts are hashed to 64-bit keys. A directory sends each key to a bucket by its first
bits and doubles until no bucket holds more than a given number of different texts;
copies share an entry, so they never fill a bucket. The task that owns a
bucket, which is a range of keys, keeps its entries in order. Texts of one key are
compared byte by byte; different ones form a chain of entries told apart by a digest.
The index lies in Parquet files in the session's shared folder, so a lost executor
costs only the tasks it ran.

Copies are counted where they are read, before anything is shuffled: a text that makes
up much of the corpus travels once per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.tables import free_name, joined_by_key, stored

#: Different texts per bucket, whose short entries one task orders at a time.
BUCKET_KEYS = 20_000


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.coalesce(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def text_key(text: Column, key_bits: int = 64) -> Column:
    """The key of a normalised text: the first ``key_bits`` bits of its hash."""
    return F.xxhash64(text).bitwiseAND(F.lit(-1 << (64 - key_bits)))


def bucket_of(key: Column, depth: int) -> Column:
    """The directory slot of a key: its first ``depth`` bits."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory_depth(keys: DataFrame, bucket_keys: int = BUCKET_KEYS, key_bits: int = 64) -> int:
    """Bits of the directory at which no bucket has more than ``bucket_keys`` rows of
    ``keys``, or all bits. Hashed keys fill all buckets alike, so when one is overfull
    the whole directory doubles."""
    depth = 0
    while depth < key_bits:
        fullest = keys.groupBy(bucket_of(F.col("key"), depth).alias("bucket")).count().agg(F.max("count")).first()[0] or 0
        if fullest <= bucket_keys:
            break
        # As many doublings as the fullest bucket needs if its keys split evenly.
        depth = min(key_bits, depth + ((fullest - 1) // bucket_keys).bit_length())
    return depth


def text_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = BUCKET_KEYS, key_bits: int = 64
) -> DataFrame:
    """The index of all different texts: ``bucket``, ``key``, ``chain`` (``digest``,
    ``keep_id`` and ``group_size`` of each text with that key) and ``rows`` of the key.

    ``keep_id`` is the largest id among the copies of a text.
    """
    text = normalised(F.col(text_col)).alias("text")
    # Grouping by the text itself compares the bytes of texts with one key.
    texts = stored(
        docs.select(F.col(id_col).alias("id"), text)
        .groupBy(text_key(F.col("text"), key_bits).alias("key"), "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"),
        "different-texts",
    )
    depth = directory_depth(texts, bucket_keys, key_bits)
    entry = F.struct("digest", "keep_id", "group_size")
    return stored(
        texts.withColumn("bucket", bucket_of(F.col("key"), depth))
        .repartition("bucket")
        .groupBy("bucket", "key")
        .agg(F.sort_array(F.collect_list(entry)).alias("chain"), F.sum("group_size").alias("rows"))
        .sortWithinPartitions("bucket", "key"),
        "text-index",
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = BUCKET_KEYS, key_bits: int = 64
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the copy that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are equal when they differ only in the case of A-Z; a null text equals an
    empty one. The largest id stays, a null id only where no copy has another. Rows that
    repeat an id and its text are one document: all of them count in ``group_size``, and
    all are kept or dropped together.
    """
    text = normalised(F.col(text_col))
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id", text_key(F.col("text"), key_bits).alias("key"), F.sha2("text", 256).alias("text_sha256")
        ),
        "text-keys",
    )
    found = joined_by_key(rows, text_index(docs, id_col, text_col, bucket_keys, key_bits), "key", "rows")
    own = F.filter("chain", lambda entry: entry["digest"] == F.col("text_sha256"))[0]
    return found.withColumn("own", own).select(
        "doc_id",
        "own.keep_id",
        "own.group_size",
        F.col("doc_id").eqNullSafe(F.col("own.keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns as they were."""
    kept_id, kept_digest = free_name(docs, "kept_id"), free_name(docs, "kept_digest")
    kept = exact_duplicates(docs, id_col, text_col, **settings).where("kept").select(
        F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(kept_digest)
    )
    same = F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.sha2(normalised(F.col(text_col)), 256) == F.col(kept_digest))
    return docs.join(kept, same, "left_semi")
