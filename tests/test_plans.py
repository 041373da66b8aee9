"""Plan shape: no Cartesian products or row-at-a-time Python in the core jobs,
no joins when the star questions read a stored fact, filters pushed into the
Parquet scans, and the star and normalized forms agreeing where they must."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from wardstar import jobs
from wardstar.plans import star
from wardstar.schemas import FACT_COLUMNS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    jobs.fact_encounters, jobs.monthly_encounters_normalized, jobs.code_pairs_normalized,
    jobs.readmissions_normalized, jobs.revenue_normalized, jobs.top_code_pairs_star,
    jobs.previous_discharge, jobs.source_constraint_audit, jobs.daily_inpatient_census,
    jobs.scd2_patient, jobs.provider_as_of_lookup,
]


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_no_cartesian_product_or_python_rows(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_star_questions_read_the_fact_without_joins(spark, sf0001, tmp_path):
    path = str(tmp_path / "fact")
    jobs.fact_encounters(spark, sf0001).write.partitionBy("encounter_year", "encounter_month").parquet(path)
    fact = spark.read.parquet(path).select(*FACT_COLUMNS)
    for question in (star.monthly_encounters_star, star.readmission_rate_star, star.revenue_star):
        assert "Join" not in plan_text(question(fact))


def test_change_capture_filter_reaches_the_scan(spark, sf0001):
    text = jobs.changed_encounters_since(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in text


def test_monthly_star_equals_normalized_on_loaded_encounters(spark, sf001):
    fact = jobs.fact_encounters(spark, sf001)
    star_counts = star.monthly_encounters_star(fact).select(
        F.format_string("%04d-%02d", "encounter_year", "encounter_month").alias("encounter_month"),
        "specialty_name", F.col("encounter_type_name").alias("encounter_type"), "total_encounters",
    )
    from wardstar.plans.normalized import monthly_encounters_normalized
    from wardstar.sources.tables import read_sources

    src = read_sources(spark, sf001, ["encounters", "providers", "specialties"])
    accepted = src["encounters"].join(fact.select("encounter_id"), "encounter_id", "left_semi")
    normalized = monthly_encounters_normalized(accepted, src["providers"], src["specialties"]).select(
        "encounter_month", "specialty_name", "encounter_type", "total_encounters"
    )
    assert rows_of(star_counts) == rows_of(normalized)


def test_billing_totals_are_conserved(spark, sf001):
    from wardstar.sources.tables import read_sources

    billing = read_sources(spark, sf001, ["billing", "encounters"])
    known = billing["billing"].join(billing["encounters"].select("encounter_id"), "encounter_id", "left_semi")
    total = known.agg(F.sum("allowed_amount")).first()[0]
    rolled = jobs.billing_rollup(spark, sf001).agg(F.sum("total_allowed_amount")).first()[0]
    assert total == rolled


def test_encounters_of_one_type_are_not_gathered_in_one_task(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin [encounter_type" not in plan_text(jobs.fact_encounters(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
