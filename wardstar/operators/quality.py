"""Data-quality checks and the error log.

Parquet enforces no keys or lengths, so the declared constraints of the
source schema are audited after the fact (:func:`source_constraint_audit`).
The load checks run on the built fact: an orphan patient key fails the load,
negative allowed totals and discharges before admission are flagged and the
load goes on. Every finding becomes one row of the error log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import year_month
from wardstar.functions.keys import assign_surrogate_keys
from wardstar.operators.facts import billing_totals, dimension_key_lookup
from wardstar.schemas import (
    CRITICAL,
    ERROR,
    ERROR_LOG_SCHEMA,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    MONEY_TOTAL,
    PRIMARY_KEYS,
    UNIQUE_COLUMNS,
    WARNING,
)


def _audit_row(table: str, column: str, rule: str, violations: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
    ]


def _repeats(df: DataFrame, table: str, column: str, rule: str, nulls_violate: bool) -> DataFrame:
    """Rows whose value occurs more than once (and null rows, for keys).

    One grouped count per value; map-side partial counts keep a very common
    value from landing whole on one task.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    bad = (F.col("n") > 1) & F.col(column).isNotNull()
    if nulls_violate:
        bad = bad | F.col(column).isNull()
    return counts.agg(*_audit_row(table, column, rule, F.sum(F.when(bad, F.col("n")))))


def source_constraint_audit(src: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column, rule) with at least one offending row.

    Rules: ``primary_key`` (null or repeated), ``unique`` (repeated non-null
    values), ``length`` (over the declared limit, in characters) and
    ``foreign_key`` (non-null value without a parent row). For repeats every
    row whose value occurs more than once counts.
    """
    parts: list[DataFrame] = []
    for table, column in PRIMARY_KEYS.items():
        parts.append(_repeats(src[table], table, column, "primary_key", nulls_violate=True))
    for table, column in UNIQUE_COLUMNS:
        parts.append(_repeats(src[table], table, column, "unique", nulls_violate=False))

    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in LENGTH_LIMITS:
        by_table.setdefault(table, []).append((column, limit))
    for table, limits in by_table.items():
        # All length rules of a table in a single scan.
        counts = src[table].agg(
            *[F.count_if(F.char_length(column) > limit).alias(column) for column, limit in limits]
        )
        for column, _ in limits:
            parts.append(counts.select(*_audit_row(table, column, "length", F.col(column))))

    for child, column, parent, parent_column in FOREIGN_KEYS:
        # Reduce the child to one row per referenced value first, so a value
        # referenced by a third of all rows is a single row in the anti-join.
        refs = (
            src[child].where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        )
        parents = src[parent].select(F.col(parent_column).alias(column)).distinct()
        missing = refs.join(parents, column, "left_anti")
        parts.append(missing.agg(*_audit_row(child, column, "foreign_key", F.sum("n"))))

    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


def orphan_facts(fact: DataFrame, dim_patient: DataFrame, encounters: DataFrame) -> DataFrame:
    """Fact rows whose patient key has no row in the patient dimension, with
    the encounter's source patient id. Any row fails the load."""
    orphans = fact.select("encounter_id", "patient_key").join(
        dim_patient.select("patient_key"), "patient_key", "left_anti"
    )
    return orphans.join(encounters.select("encounter_id", "patient_id"), "encounter_id", "left").select(
        "encounter_id", "patient_id"
    )


def negative_amounts(fact: DataFrame) -> DataFrame:
    """Fact rows with a negative allowed total, for review."""
    return fact.where(F.col("total_allowed_amount") < 0).select("encounter_id", "total_allowed_amount")


def discharge_before_admission(fact: DataFrame) -> DataFrame:
    """Fact rows discharged strictly before admission (full timestamps)."""
    return fact.where(F.col("discharge_date") < F.col("encounter_date")).select(
        "encounter_id", "encounter_date", "discharge_date"
    )


def missing_data_triage(src: dict[str, DataFrame]) -> DataFrame:
    """A load disposition for every source encounter.

    ``skipped_unknown_patient`` when the patient is null or unknown, else
    ``skipped_missing_reference`` when another lookup fails, else ``loaded``;
    loaded rows are flagged ``needs_review`` without any claim and
    ``is_open`` without a discharge.
    """
    enc = src["encounters"]
    known = src["patients"].select("patient_id").distinct().withColumn("known_patient", F.lit(True))
    accepted = dimension_key_lookup(
        enc, src["patients"], src["providers"], src["specialties"], src["departments"]
    ).select("encounter_id", F.lit(True).alias("accepted"))
    billed = (
        src["billing"].where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id").agg(F.lit(True).alias("billed"))
    )
    joined = (
        enc.select("encounter_id", "patient_id", "discharge_date")
        .join(known, "patient_id", "left")
        .join(accepted, "encounter_id", "left")
        .join(billed, "encounter_id", "left")
    )
    loaded = F.coalesce(F.col("accepted"), F.lit(False))
    return joined.select(
        "encounter_id",
        F.when(~F.coalesce(F.col("known_patient"), F.lit(False)), F.lit("skipped_unknown_patient"))
        .when(~loaded, F.lit("skipped_missing_reference"))
        .otherwise(F.lit("loaded"))
        .alias("disposition"),
        (loaded & F.col("billed").isNull()).alias("needs_review"),
        (loaded & F.col("discharge_date").isNull()).alias("is_open"),
    )


def findings(
    encounters: DataFrame, fact: DataFrame, dim_patient: DataFrame, malformed: DataFrame | None = None
) -> DataFrame:
    """All findings of a load or refresh, as (source_table, source_record_id,
    error_message, error_severity) with ``position`` and ``rule_order`` to
    number them by.

    An encounter counts as skipped when the fact that was written lacks it.
    ``malformed`` holds the extract lines that were set aside, as
    ``sources.csv_ingest`` returns them.
    """

    def tag(df, table, message, severity, order):
        return df.select(
            F.lit(table).alias("source_table"),
            F.col("encounter_id").alias("source_record_id"),
            (message if isinstance(message, Column) else F.lit(message)).alias("error_message"),
            F.lit(severity).alias("error_severity"),
            F.col("encounter_id").alias("position"),
            F.lit(order).alias("rule_order"),
        )

    known = dim_patient.select("patient_id", F.lit(True).alias("known")).distinct()
    skipped = encounters.join(fact.select("encounter_id"), "encounter_id", "left_anti").join(
        known, "patient_id", "left"
    )
    reason = F.when(
        F.col("known"), F.lit("encounter skipped: missing provider, specialty, department, type or date")
    ).otherwise(F.lit("encounter skipped: unknown or missing patient"))
    parts = [
        tag(skipped, "encounters", reason, ERROR, 0),
        tag(orphan_facts(fact, dim_patient, encounters), "fact_encounters",
            "patient key has no patient dimension row", CRITICAL, 1),
        tag(negative_amounts(fact), "fact_encounters", "negative total allowed amount", WARNING, 2),
        tag(discharge_before_admission(fact), "fact_encounters",
            "discharge before admission", WARNING, 3),
        tag(fact.where(F.col("billing_count") == 0), "fact_encounters",
            "loaded without any claim; amounts set to 0.00", WARNING, 4),
    ]
    if malformed is not None:
        parts.append(malformed.select(
            F.col("table_name").alias("source_table"),
            F.lit(None).cast("long").alias("source_record_id"),
            F.concat(F.lit("extract line set aside: "), F.col("reason"), F.lit(" at "),
                     F.col("source_file"), F.lit(":"), F.col("line_number").cast("string"))
            .alias("error_message"),
            F.lit(ERROR).alias("error_severity"),
            F.col("line_number").cast("long").alias("position"),
            F.lit(5).alias("rule_order"),
        ))
    return reduce(DataFrame.unionByName, parts)


def error_log_rows(
    found: DataFrame, job_name: str, run_ts: Column, offset: int = 0, bounds_from: DataFrame | None = None
) -> DataFrame:
    """Shape findings as error-log rows with ids above ``offset``, the
    largest id already in the log, so appending them never changes earlier
    rows. ``bounds_from`` (a table with a ``position`` column, such as the
    encounter ids) spares computing the findings twice for the id ranges."""
    keyed = assign_surrogate_keys(
        found, ["position", "rule_order", "source_table", "error_message"], "error_id", offset=offset,
        bounds_from=bounds_from,
    )
    return keyed.select(
        "error_id",
        F.lit(job_name).alias("etl_job_name"),
        run_ts.cast("timestamp_ntz").alias("error_timestamp"),
        "source_table", "source_record_id", "error_message", "error_severity",
    ).select(*[F.col(f.name).cast(f.dataType) for f in ERROR_LOG_SCHEMA.fields])


def load_outcome(
    encounters: DataFrame, fact: DataFrame, diagnoses: DataFrame, procedures: DataFrame, log: DataFrame
) -> DataFrame:
    """What became of every source encounter: its rows in the fact and in both
    bridges, and its findings in the error log by severity (0 where none)."""
    def rows(df, name):
        return df.groupBy("encounter_id").agg(F.count(F.lit(1)).alias(name))

    findings_of = (
        log.where(F.col("source_record_id").isNotNull())
        .groupBy(F.col("source_record_id").alias("encounter_id"))
        .agg(
            F.count_if(F.col("error_severity") == ERROR).alias("error_findings"),
            F.count_if(F.col("error_severity") == WARNING).alias("warning_findings"),
        )
    )
    parts = [rows(fact, "fact_rows"), rows(diagnoses, "diagnosis_links"), rows(procedures, "procedure_links"),
             findings_of]
    joined = reduce(lambda a, b: a.join(b, "encounter_id", "left"), parts, encounters.select("encounter_id"))
    return joined.na.fill(0)


def scd2_integrity_audit(versions: DataFrame, key: str = "patient_id") -> DataFrame:
    """Problems of a versioned dimension, one row per (key, problem):
    ``current_count`` (not exactly one current row), ``current_closed``,
    ``inverted`` (end before start) and ``overlap`` (two versions sharing a
    day under half-open ``[start, end)``; zero-length versions never overlap).
    """
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    counts = versions.groupBy(key).agg(F.count_if(F.col("is_current")).alias("n_current"))
    current_count = counts.where(F.col("n_current") != 1).select(key, F.lit("current_count").alias("problem"))
    closed = versions.where(F.col("is_current") & end.isNotNull()).select(
        key, F.lit("current_closed").alias("problem")
    )
    inverted = versions.where(end < start).select(key, F.lit("inverted").alias("problem"))
    # Sort each key's non-empty versions by start; one overlaps an earlier one
    # exactly when it starts before the latest end seen so far.
    far = F.lit("9999-12-31").cast("date")
    spans = versions.where(end.isNull() | (end > start)).select(
        key, start.alias("s"), F.coalesce(end, far).alias("e")
    )
    earlier = Window.partitionBy(key).orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    overlap = (
        spans.withColumn("prev_end", F.max("e").over(earlier))
        .where(F.col("s") < F.col("prev_end"))
        .select(key, F.lit("overlap").alias("problem"))
    )
    return current_count.unionByName(closed).unionByName(inverted).unionByName(overlap).distinct()


def star_reconciliation(encounters: DataFrame, billing: DataFrame, fact: DataFrame) -> DataFrame:
    """Per admission month: encounters and allowed totals in the sources and
    in the fact, and how many encounters the load dropped."""
    zero = F.lit(0).cast(MONEY_TOTAL)
    source = (
        encounters.where(F.col("encounter_date").isNotNull())
        .select("encounter_id", year_month(F.col("encounter_date")).alias("encounter_month"))
        .join(billing_totals(billing).select("encounter_id", "total_allowed_amount"), "encounter_id", "left")
        .groupBy("encounter_month")
        .agg(
            F.count(F.lit(1)).alias("source_encounters"),
            F.sum("total_allowed_amount").alias("source_allowed"),
        )
    )
    loaded = (
        fact.select(year_month(F.col("encounter_date")).alias("encounter_month"), "total_allowed_amount")
        .groupBy("encounter_month")
        .agg(F.count(F.lit(1)).alias("fact_encounters"), F.sum("total_allowed_amount").alias("fact_allowed"))
    )
    return source.join(loaded, "encounter_month", "left").select(
        "encounter_month",
        "source_encounters",
        F.coalesce("fact_encounters", F.lit(0)).cast("long").alias("fact_encounters"),
        F.coalesce(F.col("source_allowed"), zero).cast(MONEY_TOTAL).alias("source_allowed"),
        F.coalesce(F.col("fact_allowed"), zero).cast(MONEY_TOTAL).alias("fact_allowed"),
        (F.col("source_encounters") - F.coalesce("fact_encounters", F.lit(0))).cast("long").alias("dropped"),
    )
