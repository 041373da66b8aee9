"""Publishing a warehouse as one unit.

Layout under a warehouse root::

    runs/<run_id>/<table>/     one folder per table of a load or refresh
    _published/                append-only Parquet table (run_id, published_at, reused)
    error_log/run_id=<run_id>/ append-only Parquet table of findings

A load writes all its tables into a fresh ``runs/<run_id>`` folder, checks
them, and only then appends one row to ``_published``. Readers resolve the
latest published run and read all tables from it, so they see either the old
or the new set of tables, never a mix. A failed or interrupted run leaves a
folder nobody points to; rerunning writes a new folder. Nothing is deleted.

A run that changes only some tables writes those and names, in ``reused``,
the earlier run that holds each of the others. The same goes for the months of a
partitioned table: a run writes the months it changes, and readers take every
month from the run that wrote it last.

Findings are stored with their run. Readers of the log see those of published
runs and the blocking ones of failed runs, so a stopped run that is started
again does not report its findings twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstar.schemas import CRITICAL, ERROR_LOG_SCHEMA
from wardstar.sources.tables import read_if_present

PUBLISHED = "_published"
ERROR_LOG = "error_log"

# Tables stored in partitions, so that month filters prune files.
PARTITION_COLUMNS = {"fact_encounters": ["encounter_year", "encounter_month"]}
_SALT = "__salt"

_PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("published_at", T.TimestampNTZType(), False),
        T.StructField("reused", T.MapType(T.StringType(), T.StringType()), True),
    ]
)
_LOG_SCHEMA = T.StructType([*ERROR_LOG_SCHEMA.fields, T.StructField("run_id", T.StringType(), True)])


@dataclass(frozen=True)
class Run:
    """A published run and, per table or partition (``table/partition``) it did
    not write itself, the run that did."""

    run_id: str
    reused: dict[str, str] = field(default_factory=dict)

    def home(self, table: str) -> str:
        return self.reused.get(table, self.run_id)

    def parts(self, table: str) -> dict[str, str]:
        """Partitions of ``table`` held by other runs than its home."""
        return {name.split("/", 1)[1]: run for name, run in self.reused.items() if name.startswith(f"{table}/")}

    def kept(self, tables: Iterable[str]) -> dict[str, str]:
        """What a later run names as reused to keep ``tables`` as they are."""
        names = set(tables)
        return {t: self.home(t) for t in names} | {n: r for n, r in self.reused.items() if n.split("/")[0] in names}


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_timestamp(run_id: str) -> dt.datetime:
    """The (UTC, zone-less) time a run id was made."""
    return dt.datetime.strptime(run_id.split("-")[0], "%Y%m%dT%H%M%S")


def run_path(root: str, run_id: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/runs/{run_id}"
    return base if table is None else f"{base}/{table}"


def files_per_partition(spark: SparkSession) -> int:
    """Files written per table partition (month): enough spread that no month
    is written by a single task on a large cluster, few enough to avoid small
    files; scales with the configured shuffle parallelism."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")) // 64)


def _spread(df: DataFrame, parts: list[str], *salted_by: str) -> DataFrame:
    """Rows dealt by table partition and a hash of ``salted_by``, kept as a column."""
    salt = F.pmod(F.xxhash64(*salted_by), F.lit(files_per_partition(df.sparkSession)))
    return df.withColumn(_SALT, salt).repartition(*parts, _SALT)


def write_table(df: DataFrame, root: str, run_id: str, table: str) -> None:
    """Write one warehouse table into its run folder, which the same run made.

    A partitioned table is first spread by its partition columns plus a hash
    salt, so each month is written as a bounded number of files by as many
    tasks, instead of every task writing a small file for every month.
    """
    parts = PARTITION_COLUMNS.get(table)
    if parts:
        df = _spread(df, parts, *df.columns[:2]).drop(_SALT)
        df.write.partitionBy(*parts).parquet(run_path(root, run_id, table))
    else:
        df.write.parquet(run_path(root, run_id, table))


def read_run_table(spark: SparkSession, root: str, run_id: str, table: str, columns=None) -> DataFrame:
    df = spark.read.parquet(run_path(root, run_id, table))
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, root: str, run: Run, table: str, columns=None) -> DataFrame:
    """A table as a published run shows it, with its partitions from several runs."""
    df = read_run_table(spark, root, run.home(table), table)
    moved: dict[str, list[str]] = {}
    for part, home in run.parts(table).items():
        moved.setdefault(home, []).append(part)
    for home, parts in moved.items():
        base = run_path(root, home, table)
        df = df.unionByName(spark.read.option("basePath", base).parquet(*(f"{base}/{part}" for part in parts)))
    return df.select(*columns) if columns else df


def write_changed_partitions(
    spark: SparkSession, root: str, run_id: str, prior: Run, table: str, changed: DataFrame, key: str
) -> dict[str, str]:
    """Write the partitions of a table that ``changed`` rows fall into: those rows,
    and the prior run's rows of the same partitions with another ``key``.

    Returns what the new run reuses of the table. A changed row stays in its
    partition; ``changed`` is read several times, so it should be stored.
    """
    columns = PARTITION_COLUMNS[table]

    def partitions(df: DataFrame) -> set[tuple]:
        return {tuple(row) for row in df.select(*columns).distinct().collect()}

    touched = partitions(changed)
    if not touched:
        return prior.kept([table])
    before = read_table(spark, root, prior, table, changed.columns)
    inside = reduce(
        lambda a, b: a | b, (reduce(lambda a, b: a & b, (F.col(c) == v for c, v in zip(columns, part))) for part in touched)
    )
    # Both sides are spread as they will be stored, so no row is shuffled twice.
    before_here, changed_here = (_spread(df, columns, key) for df in (before.where(inside), changed))
    same_place = before_here.join(changed_here.select(*columns, _SALT, key), [*columns, _SALT, key], "left_anti")
    rows = same_place.unionByName(changed_here).drop(_SALT)
    rows.write.partitionBy(*columns).parquet(run_path(root, run_id, table))
    held = prior.parts(table)
    names = ("/".join(f"{c}={v}" for c, v in zip(columns, part)) for part in partitions(before) - touched)
    return {f"{table}/{name}": held.get(name, prior.home(table)) for name in names}


def mark_published(spark: SparkSession, root: str, run_id: str, reused: dict[str, str] | None = None) -> None:
    """Make ``run_id`` the current warehouse (one appended row). ``reused``
    names the run that holds each table ``run_id`` did not write."""
    row = [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), reused or {})]
    spark.createDataFrame(row, _PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/{PUBLISHED}"
    )


def current_run(spark: SparkSession, root: str) -> Run | None:
    """The latest published run, or None before the first publish."""
    pointers = read_if_present(spark, f"{root.rstrip('/')}/{PUBLISHED}", _PUBLISHED_SCHEMA)
    if pointers is None:
        return None
    latest = pointers.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    return None if latest is None else Run(latest["run_id"], latest["reused"] or {})


def require_run(spark: SparkSession, root: str) -> Run:
    run = current_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return run


def read_published(spark: SparkSession, root: str, table: str, columns=None) -> DataFrame:
    return read_table(spark, root, require_run(spark, root), table, columns)


def append_error_log(rows: DataFrame, root: str, run_id: str) -> None:
    """Append a run's findings to the warehouse's error log; earlier rows never change."""
    rows.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(
        f"{root.rstrip('/')}/{ERROR_LOG}"
    )


def last_error_id(spark: SparkSession, root: str) -> int:
    """Largest error id ever written to the log, also by runs that failed
    (0 when there is none yet)."""
    log = read_if_present(spark, f"{root.rstrip('/')}/{ERROR_LOG}", _LOG_SCHEMA)
    return 0 if log is None else log.agg(F.coalesce(F.max("error_id"), F.lit(0))).first()[0]


def read_error_log(spark: SparkSession, root: str) -> DataFrame:
    """Findings of all published runs, and the CRITICAL ones that kept a run
    from being published."""
    log = read_if_present(spark, f"{root.rstrip('/')}/{ERROR_LOG}", _LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], ERROR_LOG_SCHEMA)
    runs = read_if_present(spark, f"{root.rstrip('/')}/{PUBLISHED}", _PUBLISHED_SCHEMA)
    if runs is None:
        runs = spark.createDataFrame([], _PUBLISHED_SCHEMA)
    published = runs.select("run_id").distinct().withColumn("__published", F.lit(True))
    return (
        log.join(published, "run_id", "left")
        .where(F.col("__published") | (F.col("error_severity") == CRITICAL))
        .select(*ERROR_LOG_SCHEMA.fieldNames())
    )
