"""Steps that need much memory keep their tasks, however small their shuffles look.
All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.test_plans import plan_text
from wardstar.functions.spread import spread_by
from wardstar.plans.reports import diagnosis_prevalence_by_month


def tasks_of(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_spread_rows_are_not_merged_into_fewer_tasks(spark):
    rows = spark.range(1000).withColumn("k", F.col("id") % 500)
    counted = spread_by(rows, "k").groupBy("k").agg(F.count("id").alias("n"))
    assert tasks_of(counted) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows_of(counted) == [(k, 2) for k in range(500)]


def test_codes_per_month_are_counted_by_all_tasks(spark):
    visits = [(1, 7, datetime(2024, 1, 5)), (2, 7, datetime(2024, 1, 9)), (3, None, datetime(2024, 2, 1)), (4, 8, None)]
    encounters = spark.createDataFrame(visits, "encounter_id long, patient_id long, encounter_date timestamp_ntz")
    links = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 1), (2, 2), (3, 1), (4, 1), (None, 1)], "encounter_id long, diagnosis_id long")
    codes = spark.createDataFrame([(1, "a1 "), (2, "A1")], "diagnosis_id long, icd10_code string")
    counts = diagnosis_prevalence_by_month(encounters, links, codes)
    assert rows_of(counts) == [("2024-01", "A1", 2, 1), ("2024-02", "A1", 1, 0)]
    assert "REPARTITION_BY_NUM" in plan_text(counts)
