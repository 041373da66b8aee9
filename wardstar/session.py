"""Session construction and shared-storage locations.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared
storage (HDFS, S3, ABFS, ...) so that a lost executor, or a restarted driver,
finds the data again. Only a single-machine (``local``) session without such
a setting gets a folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the warehouse jobs at any size: adaptive execution
# (coalescing small shuffles, splitting skewed join partitions), a session
# time zone pinned to UTC so dates derived from zone-less timestamps never
# shift, and ANSI mode so that decimal overflow raises instead of wrapping.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "wardstar",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the warehouse defaults applied.

    On a cluster, leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB for the
    largest shuffle); adaptive execution coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Read from the session: ``spark.checkpoint.dir`` in the configuration, or
    the folder set with ``SparkContext.setCheckpointDir``. A single-machine
    session (``local`` master) without either gets a fresh folder of its own,
    since there the local disk is all the storage there is; on a cluster a
    missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="wardstar-"))
    raise RuntimeError(
        "No checkpoint folder is configured; set spark.checkpoint.dir to a "
        "folder on shared storage."
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set.

    Meant for tests and single-machine runs; a cluster names its own folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint folder.

    Each call names a new folder, so concurrent or repeated runs never write
    into each other's output.
    """
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the session's
    checkpoint folder, so later plans start from stored data and a lost
    executor does not recompute the whole history."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def stored(df):
    """The rows written as Parquet under the checkpoint folder and read back. Like
    :func:`materialize` it computes them once, but the data is compressed and later
    plans read only the columns they need; the order of rows is not kept."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
