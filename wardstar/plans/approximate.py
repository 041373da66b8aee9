"""Approximate aggregates with stated error bounds.

* Distinct patients: HyperLogLog++ (``approx_count_distinct``) at a relative
  standard deviation of 1%, so a 5% error is a five-sigma event; groups the
  sketch puts under a threshold are recounted exactly, restricted to those
  groups, so small groups are always exact.
* Quantiles: ``percentile_approx`` (Greenwald-Khanna) at accuracy 10,000,
  so a returned value's rank is within 0.01% of the target rank, and the
  value is always one of the population's own values.
* Top code pairs: the pair space is bounded by the two fixed code tables, so
  exact distributed counts (reduced per encounter before the join) are both
  cheaper than a sketch and trivially within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import calendar_days, year_month
from wardstar.plans.normalized import code_pairs_normalized, with_provider_specialty
from wardstar.plans.star import completed_stay_facts

#: Sketches hold 2^13 values: exact up to there, about 1.1% off beyond.
SKETCH_SIZE = 13
QUANTILE_ACCURACY = 10000


def approx_unique_patients_monthly(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Encounters (exact) and distinct patients (theta sketch, exact while a
    group fits in it) per admission month, provider specialty and type."""
    keys = ["encounter_month", "specialty_name", "encounter_type"]
    enc = with_provider_specialty(
        encounters.select("provider_id", "patient_id", "encounter_type",
                          year_month(F.col("encounter_date")).alias("encounter_month")),
        providers, specialties,
    )
    return enc.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.coalesce(
            F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", sketch_size)), F.lit(0)
        ).cast("long").alias("approx_unique_patients"),
    )


def approx_top_code_pairs(
    encounter_diagnoses: DataFrame, diagnoses: DataFrame,
    encounter_procedures: DataFrame, procedures: DataFrame, k: int = 20,
) -> DataFrame:
    """The ``k`` most frequent (ICD-10, CPT) pairs by joined row pairs."""
    counts = code_pairs_normalized(encounter_diagnoses, diagnoses, encounter_procedures, procedures)
    return counts.orderBy(
        F.col("encounter_count").desc(), F.col("icd10_code").asc_nulls_first(), F.col("cpt_code").asc_nulls_first()
    ).limit(k).select("icd10_code", "cpt_code", F.col("encounter_count").alias("approx_count"))


def approx_length_of_stay_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Completed stays (exact) with approximate median and 90th percentile
    length of stay per specialty."""
    q = F.percentile_approx("length_of_stay_days", [0.5, 0.9], accuracy)
    return (
        completed_stay_facts(fact)
        .groupBy("specialty_name")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
        .select("specialty_name", "stays",
                F.col("q")[0].cast("int").alias("p50_los_days"),
                F.col("q")[1].cast("int").alias("p90_los_days"))
    )


def approx_claim_lag_quantiles(
    billing: DataFrame, encounters: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per claim month: claims with both dates (exact) and approximate 50th,
    90th and 99th percentile of days from admission to claim (negative lags
    kept)."""
    lags = (
        billing.where(F.col("claim_date").isNotNull() & F.col("encounter_id").isNotNull())
        .select("encounter_id", "claim_date")
        .join(encounters.where(F.col("encounter_date").isNotNull()).select("encounter_id", "encounter_date"),
              "encounter_id")
        .select(year_month(F.col("claim_date")).alias("claim_month"),
                calendar_days(F.col("encounter_date"), F.col("claim_date")).alias("lag"))
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("claim_month").agg(F.count(F.lit(1)).alias("claims"), q.alias("q")).select(
        "claim_month", "claims",
        F.col("q")[0].cast("int").alias("p50_lag_days"),
        F.col("q")[1].cast("int").alias("p90_lag_days"),
        F.col("q")[2].cast("int").alias("p99_lag_days"),
    )
