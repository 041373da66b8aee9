"""The four business questions asked of the star schema.

Three of them read only the encounter fact: the names they group by were
copied onto it at load time, so they need no join at all. Partitioning the
published fact by admission year and month lets month filters prune files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.numeric import percent_half_up, ratio_half_up


def monthly_encounters_star(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct patient versions per year, month, specialty and type."""
    return (
        fact.groupBy(
            "encounter_year", "encounter_month", "encounter_month_name",
            "specialty_name", "encounter_type_name",
        )
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
        )
        .orderBy("encounter_year", "encounter_month", "specialty_name", "encounter_type_name")
    )


def top_code_pairs_star(
    bridge_diagnoses: DataFrame,
    bridge_procedures: DataFrame,
    dim_diagnosis: DataFrame,
    dim_procedure: DataFrame,
    k: int = 20,
) -> DataFrame:
    """The ``k`` (code, description) pairs found on the most distinct loaded
    encounters; ties broken by the codes and descriptions, nulls first.

    Each side is reduced to its distinct code groups per encounter first, so
    every encounter counts once per pair however often a code repeats.
    """
    dx = (
        bridge_diagnoses.select("encounter_key", "diagnosis_key")
        .join(F.broadcast(dim_diagnosis.select("diagnosis_key", "icd10_code", "icd10_description")),
              "diagnosis_key")
        .select("encounter_key", "icd10_code", "icd10_description")
        .distinct()
    )
    px = (
        bridge_procedures.select("encounter_key", "procedure_key")
        .join(F.broadcast(dim_procedure.select("procedure_key", "cpt_code", "cpt_description")),
              "procedure_key")
        .select("encounter_key", "cpt_code", "cpt_description")
        .distinct()
    )
    counts = (
        dx.join(px, "encounter_key")
        .groupBy("icd10_code", "icd10_description", "cpt_code", "cpt_description")
        .agg(F.count(F.lit(1)).alias("encounter_count"))
    )
    return (
        counts.orderBy(
            F.col("encounter_count").desc(),
            F.col("icd10_code").asc_nulls_first(),
            F.col("cpt_code").asc_nulls_first(),
            F.col("icd10_description").asc_nulls_first(),
            F.col("cpt_description").asc_nulls_first(),
        )
        .limit(k)
        .select("icd10_code", "icd10_description", "cpt_code", "cpt_description", "encounter_count")
    )


def completed_stay_facts(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_inpatient") & F.col("discharge_date").isNotNull())


def readmission_rate_star(fact: DataFrame) -> DataFrame:
    """Completed inpatient discharges, 30-day readmissions and the rate in
    percent per specialty, highest rate first."""
    return (
        completed_stay_facts(fact)
        .groupBy("specialty_name")
        .agg(
            F.count(F.lit(1)).alias("total_inpatient_discharges"),
            F.count_if(F.col("is_readmission")).alias("readmission_count"),
        )
        .withColumn(
            "readmission_rate_pct",
            percent_half_up(F.col("readmission_count"), F.col("total_inpatient_discharges")),
        )
        .orderBy(F.col("readmission_rate_pct").desc())
    )


def revenue_star(fact: DataFrame) -> DataFrame:
    """Encounters, allowed total and average per admission year, month and
    specialty; unbilled encounters add 0.00 and still count in the average."""
    return (
        fact.groupBy("encounter_year", "encounter_month", "encounter_month_name", "specialty_name")
        .agg(
            F.count(F.lit(1)).alias("encounter_count"),
            F.sum("total_allowed_amount").cast("decimal(22,2)").alias("total_revenue"),
        )
        .withColumn(
            "avg_revenue_per_encounter",
            ratio_half_up(F.col("total_revenue"), F.col("encounter_count"), 6, 16),
        )
        .orderBy("encounter_year", "encounter_month", F.col("total_revenue").desc())
    )


def facts_by_specialty_name(fact: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """Fact rows per specialty and the name they were loaded with, beside the
    name the dimension has now: shows which facts predate a renaming."""
    current = dim_specialty.select("specialty_key", "specialty_id", F.col("specialty_name").alias("current_name"))
    counts = fact.groupBy("specialty_key", F.col("specialty_name").alias("fact_name")).agg(
        F.count(F.lit(1)).alias("encounters"))
    return counts.join(current, "specialty_key").select("specialty_id", "fact_name", "current_name", "encounters")
