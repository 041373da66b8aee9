"""Loading, reloading and refreshing a named warehouse: what readers see after
stops and failures, and the log of findings."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstar.__main__ import parse
from wardstar.operators.quality import load_outcome
from wardstar.plans.loads import LoadFailed, check_and_log, load_fact, warehouse_full_load
from wardstar.plans.refresh import claim_feed_refresh, warehouse_daily_refresh
from wardstar.schemas import SOURCE_SCHEMAS
from wardstar.session import scratch_path
from wardstar.sources import publish
from wardstar.sources.tables import read_if_present, read_sources, read_table

from tests.conftest import rows_of

BRIDGES = ("bridge_encounter_diagnoses", "bridge_encounter_procedures")


def _outcome(spark, src, root):
    tables = [publish.read_published(spark, root, t) for t in ("fact_encounters", *BRIDGES)]
    return rows_of(load_outcome(src["encounters"], *tables, publish.read_error_log(spark, root)))


def test_stopped_load_leaves_nothing_and_refresh_logs_only_missing_encounters(spark, sf0001):
    src = read_sources(spark, sf0001)
    root = scratch_path(spark, "stopped")
    load_fact(spark, src, root, publish.new_run_id())
    assert publish.current_run(spark, root) is None
    assert publish.read_error_log(spark, root).isEmpty()
    warehouse_full_load(spark, src, root)
    clean = scratch_path(spark, "clean")
    warehouse_full_load(spark, src, clean)
    assert _outcome(spark, src, root) == _outcome(spark, src, clean)

    # The feed's claims outlive the daily refresh, which reads the source's again.
    before = publish.read_published(spark, root, "fact_encounters")
    updates = read_table(spark, sf0001, "claim_updates")
    after = claim_feed_refresh(spark, src["billing"], updates, root)
    measures = ["encounter_id", "total_claim_amount", "total_allowed_amount", "billing_count"]
    fed = rows_of(after.select(measures))
    assert fed != rows_of(before.select(measures))
    assert rows_of(claim_feed_refresh(spark, src["billing"], updates, root).select(measures)) == fed
    assert publish.read_published(spark, root, "dim_patient").count() > 0

    fact = warehouse_daily_refresh(spark, src, root, "2024-01-01")
    kept = fact.select(measures).join(after.select("encounter_id"), "encounter_id", "left_semi")
    assert rows_of(kept) == fed
    log = publish.read_error_log(spark, root)
    skipped = log.where((F.col("source_table") == "encounters") & (F.col("etl_job_name") == "warehouse_daily_refresh"))
    present = skipped.join(fact, skipped["source_record_id"] == fact["encounter_id"], "left_semi")
    assert skipped.count() > 0 and present.isEmpty()
    assert log.select("error_id").distinct().count() == log.count()


def test_orphan_patient_key_fails_the_load_and_stays_in_the_log(spark):
    root = scratch_path(spark, "orphans")
    day = dt.datetime(2024, 1, 1)
    fact = spark.createDataFrame(
        [(1, 10, decimal.Decimal(1), day, day, 1), (2, 99, decimal.Decimal(-1), day, day, 1)],
        "encounter_id long, patient_key long, total_allowed_amount decimal(12,2), "
        "encounter_date timestamp_ntz, discharge_date timestamp_ntz, billing_count long")
    patients = spark.createDataFrame([(10, 5)], "patient_key long, patient_id long")
    encounters = spark.createDataFrame([(1, 5), (2, 6)], "encounter_id long, patient_id long")
    with pytest.raises(LoadFailed):
        check_and_log(spark, root, publish.new_run_id(), encounters, fact, patients, "load")
    found = publish.read_error_log(spark, root).collect()
    assert [(r["source_record_id"], r["error_severity"]) for r in found] == [(2, "CRITICAL")]


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    schema = SOURCE_SCHEMAS["specialties"]
    assert read_if_present(spark, str(tmp_path / "none"), schema) is None
    # Any other fault is raised: here a schema that names a column twice.
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "table"))
    twice = T.StructType([*schema.fields, schema.fields[0]])
    with pytest.raises(AnalysisException):
        read_if_present(spark, str(tmp_path / "table"), twice)


def test_command_line_names_extracts_and_warehouse():
    args = parse(["refresh", "in", "wh", "--since", "2024-01-01", "--csv"])
    assert (args.extracts, args.target, args.since, args.csv) == ("in", "wh", "2024-01-01", True)
    assert parse(["load", "in", "wh"]).action.__name__ == "load"
    assert parse(["revenue_star", "in", "out", "--format", "csv"]).action.__name__ == "run_job"
