"""Continuous versions of the warehouse jobs, on Structured Streaming.

Each job reads a source table as it arrives (Parquet files landing in a
folder, in any order and any batch split), updates its state with
``foreachBatch`` (see ``streaming.state`` for the exactly-once scheme) and
offers a ``read_*`` function returning the current result. Arrival order
never matters: state that depends on history (readmissions, versions) is
recomputed for the patients a batch touches, over all their rows so far.

``start_*`` returns the running ``StreamingQuery``; by default it processes
what has arrived and stops (``availableNow``), which suits a scheduler, and a
restart with the same checkpoint folder resumes where it stopped.

``compact_*`` folds a job's state up to a finished batch into snapshots
(sums for additive parts, the latest row for replaced ones), so the readers
and later batches scan one snapshot plus the batches after it rather than
every batch since the start; the readers' results do not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstar.functions.dates import year_month
from wardstar.functions.keys import assign_surrogate_keys, keys_above
from wardstar.functions.spread import spread_by
from wardstar.operators import incremental as inc
from wardstar.operators.facts import assemble_fact, keyed_encounters
from wardstar.operators.readmission import completed_stays, readmission_columns
from wardstar.plans.normalized import with_provider_specialty
from wardstar.operators.dimensions import patient_version
from wardstar.schemas import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    MONEY,
    PATIENT_DIM_COLUMNS,
    PATIENT_DIM_SCHEMA,
    SOURCE_SCHEMAS,
)
from wardstar.streaming.state import (
    BATCH,
    compact_state,
    history_of,
    latest_per_key,
    read_state,
    source_stream,
    write_batch,
)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# Billing totals ---------------------------------------------------------------

_BILLING_PART = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("claim", T.DecimalType(22, 2)),
    T.StructField("allowed", T.DecimalType(22, 2)),
    T.StructField("claims", T.LongType()),
])


def start_billing_stream_rollup(
    spark: SparkSession, landing: str, encounters: DataFrame, state_root: str, checkpoint: str,
    trigger: dict | None = None, files_per_batch: int | None = None,
):
    """Keep per-encounter billing totals as claims arrive. Claims of
    unknown or null encounters go to the ``unmatched_claims`` table."""
    static_ids = encounters.select("encounter_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The static ids are first cut down to this batch's ids (a semi-join
        # that adaptive execution broadcasts while the batch is small), so a
        # micro-batch scans one column of the encounters and never shuffles
        # or deduplicates all of it.
        batch_ids = batch.where(F.col("encounter_id").isNotNull()).select("encounter_id").distinct()
        known = static_ids.join(batch_ids, "encounter_id", "left_semi").distinct()
        claims = spread_by(batch, "encounter_id")
        tagged = claims.join(known.withColumn("__known", F.lit(True)), "encounter_id", "left")
        matched = tagged.where(F.col("__known")).drop("__known")
        part = matched.groupBy("encounter_id").agg(
            F.sum("claim_amount").cast("decimal(22,2)").alias("claim"),
            F.sum("allowed_amount").cast("decimal(22,2)").alias("allowed"),
            F.count(F.lit(1)).alias("claims"),
        )
        write_batch(part, state_root, "billing_parts", batch_id)
        write_batch(tagged.where(F.col("__known").isNull()).drop("__known"), state_root, "unmatched_claims", batch_id)

    stream = source_stream(spark, landing, SOURCE_SCHEMAS["billing"], files_per_batch)
    return _start(stream, handle, checkpoint, trigger)


def read_billing_stream_rollup(spark: SparkSession, state_root: str) -> DataFrame:
    """Current totals for every encounter with at least one claim."""
    zero = F.lit(0).cast(MONEY)
    parts = read_state(spark, state_root, "billing_parts", _BILLING_PART)
    return parts.groupBy("encounter_id").agg(
        F.coalesce(F.sum("claim"), zero).cast(MONEY).alias("total_claim_amount"),
        F.coalesce(F.sum("allowed"), zero).cast(MONEY).alias("total_allowed_amount"),
        F.sum("claims").cast("long").alias("billing_count"),
    )


def read_unmatched_claims(spark: SparkSession, state_root: str) -> DataFrame:
    return read_state(spark, state_root, "unmatched_claims", SOURCE_SCHEMAS["billing"])


def _sum_billing_parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("encounter_id").agg(
        F.sum("claim").cast("decimal(22,2)").alias("claim"),
        F.sum("allowed").cast("decimal(22,2)").alias("allowed"),
        F.sum("claims").cast("long").alias("claims"),
        F.max(BATCH).alias(BATCH),
    )


def compact_billing_stream_rollup(spark: SparkSession, state_root: str, through: int) -> None:
    """Sum the billing parts of batches up to ``through`` per encounter."""
    compact_state(spark, state_root, "billing_parts", _BILLING_PART, through, fold=_sum_billing_parts)
    compact_state(spark, state_root, "unmatched_claims", SOURCE_SCHEMAS["billing"], through)


# Monthly counts -----------------------------------------------------------------

_COUNT_PART = T.StructType([
    T.StructField("encounter_month", T.StringType()),
    T.StructField("specialty_name", T.StringType()),
    T.StructField("encounter_type", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("n", T.LongType()),
])


def start_encounter_stream_monthly_counts(
    spark: SparkSession, landing: str, providers: DataFrame, specialties: DataFrame,
    state_root: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None,
):
    """Keep monthly encounter and distinct-patient counts per specialty and
    type. Late rows count in their admission month; none are dropped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        enc = batch.select("provider_id", "patient_id", "encounter_type",
                           year_month(F.col("encounter_date")).alias("encounter_month"))
        part = (
            with_provider_specialty(enc, providers, specialties)
            .groupBy("encounter_month", "specialty_name", "encounter_type", "patient_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        write_batch(part, state_root, "count_parts", batch_id)

    stream = source_stream(spark, landing, SOURCE_SCHEMAS["encounters"], files_per_batch)
    return _start(stream, handle, checkpoint, trigger)


def read_encounter_stream_monthly_counts(spark: SparkSession, state_root: str) -> DataFrame:
    parts = read_state(spark, state_root, "count_parts", _COUNT_PART)
    return parts.groupBy("encounter_month", "specialty_name", "encounter_type").agg(
        F.sum("n").cast("long").alias("total_encounters"),
        F.count_distinct("patient_id").alias("unique_patients"),
    )


def compact_encounter_stream_monthly_counts(spark: SparkSession, state_root: str, through: int) -> None:
    """Sum the count parts of batches up to ``through`` per month, specialty,
    type and patient."""
    keys = ["encounter_month", "specialty_name", "encounter_type", "patient_id"]

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("n").cast("long").alias("n"), F.max(BATCH).alias(BATCH))

    compact_state(spark, state_root, "count_parts", _COUNT_PART, through, fold=fold)


# Readmission alerts ---------------------------------------------------------------

_ALERT = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("previous_discharge_date", T.TimestampNTZType()),
    T.StructField("days_since_last_discharge", T.IntegerType()),
    T.StructField("is_readmission", T.BooleanType()),
])


def start_readmission_stream_alerts(
    spark: SparkSession, landing: str, state_root: str, checkpoint: str,
    trigger: dict | None = None, files_per_batch: int | None = None,
):
    """Raise, and withdraw, 30-day readmission alerts as stays arrive.

    Each batch stores its completed stays, then recomputes the readmission
    columns of every stay of the patients it touched, over all their stays
    so far; a late predecessor can raise an alert on a later stay, or a late
    stay can withdraw one."""
    schema = SOURCE_SCHEMAS["encounters"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(completed_stays(batch), state_root, "stays", batch_id, by_patient=True)
        touched = completed_stays(batch).where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
        history = history_of(spark, state_root, "stays", schema, batch_id + 1, touched)
        write_batch(readmission_columns(history), state_root, "alerts", batch_id)

    stream = source_stream(spark, landing, schema, files_per_batch)
    return _start(stream, handle, checkpoint, trigger)


def read_readmission_stream_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current alerts: the latest assessment of each stay, kept when it is a
    readmission."""
    latest = latest_per_key(read_state(spark, state_root, "alerts", _ALERT), ["encounter_id"])
    # A stay is reassessed whenever its patient is touched, so the latest
    # assessment of a patient's batch is authoritative for all their stays.
    last_patient_batch = latest.groupBy("patient_id").agg(F.max(BATCH).alias("__p"))
    current = latest.join(last_patient_batch, "patient_id").where(F.col(BATCH) == F.col("__p"))
    return current.where(F.col("is_readmission")).select(
        "encounter_id", "patient_id", "previous_discharge_date", "days_since_last_discharge"
    )


def compact_readmission_stream_alerts(spark: SparkSession, state_root: str, through: int) -> None:
    """Keep each stay's latest assessment up to ``through``; merge the stay
    history's files per patient bucket."""
    compact_state(spark, state_root, "alerts", _ALERT, through,
                  fold=lambda rows: latest_per_key(rows, ["encounter_id"]))
    compact_state(spark, state_root, "stays", SOURCE_SCHEMAS["encounters"], through, by_patient=True)


# Encounter fact -------------------------------------------------------------------

_TYPE_SCHEMA = T.StructType([
    T.StructField("encounter_type_key", T.LongType()), T.StructField("encounter_type_name", T.StringType())
])


def start_encounter_stream_fact_upsert(
    spark: SparkSession, landing: str, src: dict[str, DataFrame], dims: dict[str, DataFrame],
    state_root: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None,
):
    """Maintain the encounter fact as encounters arrive.

    ``src`` holds the lookup tables (links and billing); ``dims`` the
    patient, provider, specialty and department dimensions. Encounter types
    get keys as they first appear. Each batch writes fact rows for its own
    encounters and for every stay of the patients it touched, so that
    readmission columns are right whatever the arrival order.
    """
    schema = SOURCE_SCHEMAS["encounters"]
    type_schema = _TYPE_SCHEMA

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_root, "encounters", batch_id, by_patient=True)
        types = read_state(spark, state_root, "encounter_types", type_schema, below=batch_id).drop(BATCH)
        new_types = (
            batch.where(F.col("encounter_type").isNotNull())
            .select(F.col("encounter_type").alias("encounter_type_name")).distinct()
            .join(types, "encounter_type_name", "left_anti")
        )
        keyed_types = keys_above(types, "encounter_type_key", new_types, ["encounter_type_name"],
                                     "encounter_type_key", buckets=1)
        write_batch(keyed_types.select("encounter_type_key", "encounter_type_name"), state_root,
                    "encounter_types", batch_id)
        all_types = read_state(spark, state_root, "encounter_types", type_schema, below=batch_id + 1).drop(BATCH)

        touched = batch.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
        history = history_of(spark, state_root, "encounters", schema, batch_id + 1, touched)
        scope = history.unionByName(batch.where(F.col("patient_id").isNull()))
        keyed = keyed_encounters(scope, {**dims, "dim_encounter_type": all_types})
        ids = scope.select("encounter_id")
        fact = assemble_fact(
            keyed, history,
            src["encounter_diagnoses"].join(ids, "encounter_id", "left_semi"),
            src["encounter_procedures"].join(ids, "encounter_id", "left_semi"),
            src["billing"].join(ids, "encounter_id", "left_semi"),
        )
        write_batch(fact, state_root, "fact", batch_id)

    stream = source_stream(spark, landing, schema, files_per_batch)
    return _start(stream, handle, checkpoint, trigger)


def read_encounter_stream_fact(spark: SparkSession, state_root: str) -> DataFrame:
    """The current fact: each encounter's latest written row."""
    rows = read_state(spark, state_root, "fact", FACT_SCHEMA)
    return latest_per_key(rows, ["encounter_id"]).select(*FACT_COLUMNS)


def compact_encounter_stream_fact_upsert(spark: SparkSession, state_root: str, through: int) -> None:
    """Keep each encounter's latest fact row up to ``through``; merge the
    encounter history and the type keys."""
    compact_state(spark, state_root, "fact", FACT_SCHEMA, through,
                  fold=lambda rows: latest_per_key(rows, ["encounter_id"]))
    compact_state(spark, state_root, "encounters", SOURCE_SCHEMAS["encounters"], through, by_patient=True)
    compact_state(spark, state_root, "encounter_types", _TYPE_SCHEMA, through)


# Patient versions -----------------------------------------------------------------

_KEYMAP = T.StructType([T.StructField("change_id", T.LongType()), T.StructField("patient_key", T.LongType())])


def start_patient_update_stream_scd2(
    spark: SparkSession, landing: str, dim_patient: DataFrame, state_root: str, checkpoint: str,
    trigger: dict | None = None, files_per_batch: int | None = None,
):
    """Apply the patient change feed to the versioned patient dimension as
    it arrives, in change id order even when rows come late or twice.

    Each batch stores its change rows, gives change ids it has not seen
    keys above every key in use (a persistent map, so a version keeps its key
    across batches), and rebuilds the versions of the patients it touched
    from their base version and all their changes so far."""
    schema = SOURCE_SCHEMAS["patient_updates"]
    # The base dimension does not change while the stream runs: its largest
    # key is read once (a single number), not aggregated in every batch.
    base_max = int(dim_patient.agg(F.coalesce(F.max("patient_key"), F.lit(0))).first()[0])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_root, "changes", batch_id, by_patient=True)
        keymap = read_state(spark, state_root, "keymap", _KEYMAP, below=batch_id).drop(BATCH)
        fresh = batch.select("change_id").distinct().join(keymap, "change_id", "left_anti")
        offset = keymap.agg(F.greatest(F.coalesce(F.max("patient_key"), F.lit(0)), F.lit(base_max))).scalar()
        write_batch(
            assign_surrogate_keys(fresh, ["change_id"], "patient_key", offset=offset).select(*_KEYMAP.names),
            state_root, "keymap", batch_id,
        )
        all_keys = read_state(spark, state_root, "keymap", _KEYMAP, below=batch_id + 1).drop(BATCH)
        touched = batch.select("patient_id").distinct()
        base = dim_patient.join(touched, "patient_id", "left_semi")
        changes = history_of(spark, state_root, "changes", schema, batch_id + 1, touched)
        versions = _replay_with_keys(base, changes, all_keys)
        write_batch(versions, state_root, "versions", batch_id)

    stream = source_stream(spark, landing, schema, files_per_batch)
    return _start(stream, handle, checkpoint, trigger)


def _replay_with_keys(base: DataFrame, changes: DataFrame, keymap: DataFrame) -> DataFrame:
    """Versions of the given patients, new ones keyed from the key map."""
    current = base.where(F.col("is_current"))
    opens = inc.opening_changes(current, inc.distinct_changes(changes), "patient_id", inc.PATIENT_TRACKED)
    versions = patient_version(opens, F.col("updated_date"), carry=["change_id"])
    return inc.apply_versions(base, versions, "patient_id", "patient_key", PATIENT_DIM_COLUMNS, keymap)


def read_patient_update_stream_scd2(spark: SparkSession, state_root: str, dim_patient: DataFrame) -> DataFrame:
    """Every current version: patients never touched keep their base rows;
    touched patients take the versions of the latest batch that touched them."""
    versions = read_state(spark, state_root, "versions", PATIENT_DIM_SCHEMA)
    last = versions.groupBy("patient_id").agg(F.max(BATCH).alias("__last"))
    current = versions.join(last, "patient_id").where(F.col(BATCH) == F.col("__last")).select(*PATIENT_DIM_COLUMNS)
    untouched = dim_patient.join(last, "patient_id", "left_anti").select(*PATIENT_DIM_COLUMNS)
    return untouched.unionByName(current)


def compact_patient_update_stream_scd2(spark: SparkSession, state_root: str, through: int) -> None:
    """Keep, per patient, the versions of the latest batch up to ``through``;
    merge the change history and the key map."""

    def fold(rows: DataFrame) -> DataFrame:
        last = rows.groupBy("patient_id").agg(F.max(BATCH).alias("__last"))
        return rows.join(last, "patient_id").where(F.col(BATCH) == F.col("__last")).drop("__last")

    compact_state(spark, state_root, "versions", PATIENT_DIM_SCHEMA, through, fold=fold)
    compact_state(spark, state_root, "changes", SOURCE_SCHEMAS["patient_updates"], through, by_patient=True)
    compact_state(spark, state_root, "keymap", _KEYMAP, through)
