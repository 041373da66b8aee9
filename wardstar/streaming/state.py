"""Exactly-once state for ``foreachBatch`` jobs.

Every micro-batch writes its output into a folder named by its batch id and
a fresh attempt id (``<table>/batch_id=<n>/attempt=<a>``). Structured
Streaming records a batch's offsets in the checkpoint before running it and
replays exactly the same input after a failure, so every complete attempt of
a batch holds the same rows; readers take one attempt per batch (the latest
complete one), so nothing is lost and nothing counted twice, and no earlier
output is ever overwritten or deleted. An attempt that failed mid-write
leaves no committed files. Reads that a batch makes of earlier state are
restricted to batch ids below its own, so a replay sees the same state as
the first attempt.

``compact_state`` folds all batches up to a finished one into a snapshot
(``snapshots/<table>/through=<n>/attempt=<a>``) and then appends a one-row
mark; readers take the newest marked snapshot usable for their bound and
only the batches after it, so the files read stop growing with the number
of batches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
ATTEMPT = "attempt"
BUCKET = "patient_bucket"
# Fixed for the life of a state folder: rows written under one bucket count
# must be looked up under the same count after every restart. Every batch
# writes one folder per bucket, so the count trades per-batch file overhead
# against how much of the history a batch touching few patients can skip.
PATIENT_BUCKETS = 64


def patient_bucket(col: str = "patient_id") -> F.Column:
    """Hash bucket of a patient id, the second partition level of history
    tables; null ids share one bucket."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(PATIENT_BUCKETS)).cast("int")


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _by_bucket(df: DataFrame) -> DataFrame:
    """Rows spread by patient bucket plus a small hash salt before a write
    partitioned by bucket: each bucket folder gets a bounded number of files
    (one on a small session) instead of one file from every task, and a hot
    patient's bucket is still written by several tasks on a large cluster."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = max(1, partitions // 64)
    salt = F.pmod(F.xxhash64(*[c for c in df.columns if c != BUCKET]), F.lit(spread))
    return df.repartition(F.col(BUCKET), salt)


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, by_patient: bool = False) -> None:
    """Write one attempt of one batch's rows of ``table`` into a new folder;
    with ``by_patient`` the rows are also partitioned by patient bucket."""
    attempt = _new_attempt()
    target = f"{table_path(root, table)}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"
    if by_patient:
        _by_bucket(df.withColumn(BUCKET, patient_bucket())).write.partitionBy(BUCKET).parquet(target)
    else:
        df.write.parquet(target)


def _new_attempt() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def snapshot_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{table}"


def marks_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/snapshot_marks/{table}"


_MARK = T.StructType([
    T.StructField("through", T.LongType(), False),
    T.StructField(ATTEMPT, T.StringType(), False),
])


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


def _state_schema(schema: T.StructType, by_patient: bool, with_attempt: bool) -> T.StructType:
    extra = [T.StructField(BATCH, T.LongType(), True)]
    if with_attempt:
        extra.append(T.StructField(ATTEMPT, T.StringType(), True))
    if by_patient:
        extra.append(T.StructField(BUCKET, T.IntegerType(), True))
    return T.StructType(list(schema.fields) + extra)


def latest_snapshot(spark: SparkSession, root: str, table: str, below: int | None = None):
    """``(through, attempt)`` of the newest complete snapshot of ``table``
    covering only batches below ``below``, or None. Reads the marks table:
    one row per compaction."""
    try:
        marks = spark.read.schema(_MARK).parquet(marks_path(root, table))
    except Exception as err:
        if not _missing(err):
            raise
        return None
    if below is not None:
        marks = marks.where(F.col("through") < F.lit(below))
    newest = marks.agg(F.max(F.struct("through", ATTEMPT)).alias("m")).first()["m"]
    return None if newest is None else (int(newest["through"]), str(newest[ATTEMPT]))


def _state_parts(
    spark: SparkSession, root: str, table: str, schema: T.StructType, below: int | None, by_patient: bool
) -> list[DataFrame]:
    """The newest usable snapshot (if any) and the raw batches after it, as
    separate scans, each pruned to its own folders by literal filters."""
    parts = []
    after = None
    snap = latest_snapshot(spark, root, table, below)
    if snap is not None:
        after, attempt = snap
        folder = f"{snapshot_path(root, table)}/through={after}/{ATTEMPT}={attempt}"
        parts.append(spark.read.schema(_state_schema(schema, by_patient, False)).parquet(folder))
    full = _state_schema(schema, by_patient, True)
    try:
        df = spark.read.schema(full).option("basePath", table_path(root, table)).parquet(table_path(root, table))
    except Exception as err:
        if not _missing(err):
            raise
        df = spark.createDataFrame([], full)
    if below is not None:
        df = df.where(F.col(BATCH) < F.lit(below))
    if after is not None:
        df = df.where(F.col(BATCH) > F.lit(after))
    # One attempt per batch: the latest that committed. The list of attempts
    # has one row per batch and is broadcast: a shuffle by batch would send all
    # rows of a batch to one task.
    attempts = df.select(BATCH, ATTEMPT).distinct().groupBy(BATCH).agg(F.max(ATTEMPT).alias("__keep"))
    parts.append(df.join(F.broadcast(attempts), BATCH).where(F.col(ATTEMPT) == F.col("__keep")).drop(ATTEMPT, "__keep"))
    return parts


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_state(
    spark: SparkSession, root: str, table: str, schema: T.StructType, below: int | None = None,
    by_patient: bool = False,
) -> DataFrame:
    """All stored rows of ``table`` (from batches with id below ``below`` when
    given), with a ``batch_id`` column (and ``patient_bucket`` for tables
    written ``by_patient``); empty before the first batch. Batches folded
    into a snapshot are read from the snapshot instead."""
    return _union(_state_parts(spark, root, table, schema, below, by_patient))


def compact_state(
    spark: SparkSession, root: str, table: str, schema: T.StructType, through: int,
    fold=None, by_patient: bool = False,
) -> None:
    """Fold every stored batch of ``table`` up to ``through`` into one new
    snapshot, so readers scan the snapshot and only the batches after it.

    ``fold`` reduces the rows (keeping ``batch_id``) without changing what
    the table's reader returns, such as summing additive parts or keeping
    each key's latest row; by default the rows are kept as they are and only
    their files are merged. ``through`` must be a batch that has finished
    (the stream's last reported batch id). The snapshot's data is written
    first and its mark last, so a compaction stopped halfway is ignored; the
    folded batches stay where they are, for a retention policy to remove.
    """
    rows = read_state(spark, root, table, schema, below=through + 1, by_patient=by_patient)
    if fold is not None:
        rows = fold(rows)
    attempt = _new_attempt()
    folder = f"{snapshot_path(root, table)}/through={through}/{ATTEMPT}={attempt}"
    columns = schema.names + [BATCH]
    if by_patient:
        _by_bucket(rows.select(*columns, BUCKET)).write.partitionBy(BUCKET).parquet(folder)
    else:
        rows.select(*columns).write.parquet(folder)
    spark.createDataFrame([(through, attempt)], _MARK).write.mode("append").parquet(marks_path(root, table))


def history_of(
    spark: SparkSession, root: str, table: str, schema: T.StructType, below: int, patients: DataFrame
) -> DataFrame:
    """Rows of a ``by_patient`` history table for the given patients only.

    The semi-join on the bucket partition column, applied to each scan (the
    snapshot and the later batches), lets dynamic partition pruning skip the
    files of every other bucket."""
    buckets = F.broadcast(patients.select(patient_bucket().alias(BUCKET)).distinct())
    ids = patients.select("patient_id")
    parts = [
        part.join(buckets, BUCKET, "left_semi").join(ids, "patient_id", "left_semi")
        for part in _state_parts(spark, root, table, schema, below, True)
    ]
    return _union(parts).drop(BATCH, BUCKET)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key's most recent batch (an aggregate and a join, no
    window over the key)."""
    last = df.groupBy(*keys).agg(F.max(BATCH).alias("__last"))
    return df.join(last, keys).where(F.col(BATCH) == F.col("__last")).drop("__last")


def source_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None):
    """Parquet files arriving in ``landing`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
