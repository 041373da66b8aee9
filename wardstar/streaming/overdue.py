"""Alerts for inpatient stays that are still open long after admission.

The input is a stream of ``encounter_id, event, event_time`` rows, where ``event``
is ``admission`` or ``discharge``. The latest event time seen so far is the clock. A stay
is due ``OPEN_HOURS`` after its admission; when the clock reaches that time and no
discharge at or before it is known, a finding is raised, without any further event of
that stay. A later discharge withdraws the finding. One that arrives late but
shows that the stay ended in time removes it.

Each micro-batch assesses only the stays that fell due since the batch before and those it
brings events of. Event order and batch split don't matter, and a
restart resumes from the checkpoint (see ``streaming.state`` for the exactly-once scheme).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstar.operators.readmission import INPATIENT
from wardstar.streaming.state import BATCH, compact_state, latest_per_key, read_state, source_stream, write_batch

OPEN_HOURS = 720
ADMISSION, DISCHARGE = "admission", "discharge"

EVENT_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
])
_STAY_EVENT = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("due_at", T.TimestampNTZType()),
    T.StructField("discharged_at", T.TimestampNTZType()),
])
_CLOCK = T.StructType([T.StructField("latest", T.TimestampNTZType())])
_FINDING = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("due_at", T.TimestampNTZType()),
    T.StructField("withdrawn_at", T.TimestampNTZType()),
    T.StructField("overdue", T.BooleanType()),
])


def stay_events(encounters: DataFrame) -> DataFrame:
    """Admission and discharge events of the inpatient stays of an encounter table."""
    event = F.explode(F.array(
        F.struct(F.lit(ADMISSION).alias("event"), F.col("encounter_date").alias("event_time")),
        F.struct(F.lit(DISCHARGE).alias("event"), F.col("discharge_date").alias("event_time")),
    ))
    stays = encounters.where((F.col("encounter_type") == INPATIENT) & F.col("encounter_date").isNotNull())
    return stays.select("encounter_id", event.alias("e")).select("encounter_id", "e.*").where("event_time is not null")


def _moment(time: dt.datetime | None) -> Column:
    """A literal without a zone, whatever zone the session or this machine has."""
    return F.lit(None if time is None else time.isoformat()).cast("timestamp_ntz")


def start_overdue_discharge_alerts(
    spark: SparkSession, landing: str, state_root: str, checkpoint: str,
    trigger: dict | None = None, files_per_batch: int | None = None, open_hours: int = OPEN_HOURS,
):
    """Raise, withdraw and remove findings as admissions and discharges arrive.

    Events without an encounter id or a time are ignored. An admission or a discharge
    that is sent twice counts once; of different ones, the latest counts.
    """
    due = F.col("event_time") + F.make_dt_interval(hours=F.lit(open_hours))

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("encounter_id").isNotNull() & F.col("event_time").isNotNull())
        write_batch(
            events.select(
                "encounter_id",
                F.when(F.col("event") == ADMISSION, due).alias("due_at"),
                F.when(F.col("event") == DISCHARGE, F.col("event_time")).alias("discharged_at"),
            ),
            state_root, "stay_events", batch_id,
        )
        before = read_state(spark, state_root, "clock", _CLOCK, below=batch_id).agg(F.max("latest")).first()[0]
        latest = events.agg(F.max("event_time")).first()[0]
        now = max((t for t in (before, latest) if t is not None), default=None)
        write_batch(spark.createDataFrame([(now,)], _CLOCK), state_root, "clock", batch_id)

        known = read_state(spark, state_root, "stay_events", _STAY_EVENT, below=batch_id + 1)
        # Both bounds are literals, so files of other periods are skipped.
        fell_due = known.where(F.col("due_at") <= _moment(now))
        if before is not None:
            fell_due = fell_due.where(F.col("due_at") > _moment(before))
        assess = fell_due.select("encounter_id").union(events.select("encounter_id")).distinct()
        stays = known.join(assess, "encounter_id", "left_semi").groupBy("encounter_id").agg(
            F.max("due_at").alias("due_at"), F.max("discharged_at").alias("withdrawn_at")
        )
        in_time = F.coalesce(F.col("withdrawn_at") <= F.col("due_at"), F.lit(False))
        write_batch(
            stays.where(F.col("due_at") <= _moment(now)).withColumn("overdue", ~in_time),
            state_root, "overdue", batch_id,
        )

    stream = source_stream(spark, landing, EVENT_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_overdue_discharge_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current findings: ``encounter_id``, ``due_at`` and, once the patient has left, ``withdrawn_at``."""
    latest = latest_per_key(read_state(spark, state_root, "overdue", _FINDING), ["encounter_id"])
    return latest.where("overdue").select("encounter_id", "due_at", "withdrawn_at")


def compact_overdue_discharge_alerts(spark: SparkSession, state_root: str, through: int) -> None:
    """Keep each stay's latest assessment and one row per stay up to ``through``."""

    def one_per_stay(rows: DataFrame) -> DataFrame:
        return rows.groupBy("encounter_id").agg(
            F.max("due_at").alias("due_at"), F.max("discharged_at").alias("discharged_at"), F.max(BATCH).alias(BATCH)
        )

    compact_state(spark, state_root, "stay_events", _STAY_EVENT, through, fold=one_per_stay)
    compact_state(spark, state_root, "overdue", _FINDING, through, fold=lambda rows: latest_per_key(rows, ["encounter_id"]))
    compact_state(spark, state_root, "clock", _CLOCK, through,
                  fold=lambda rows: rows.agg(F.max("latest").alias("latest"), F.max(BATCH).alias(BATCH)))
