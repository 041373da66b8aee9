"""The four business questions asked of the normalized tables.

Shared shape: an encounter's specialty is its provider's (inner matches,
null ids never match). Specialties are a fixed-size table and broadcast; the
provider table grows with the data and is left to adaptive execution. Large
child tables are reduced per encounter before they meet the encounters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import year_month

READMISSION_HOURS = 720


def with_provider_specialty(
    df: DataFrame, providers: DataFrame, specialties: DataFrame, name: bool = True
) -> DataFrame:
    """Attach the provider's specialty id (and name) by inner joins."""
    spec_cols = ["specialty_id", "specialty_name"] if name else ["specialty_id"]
    return df.join(providers.select("provider_id", "specialty_id"), "provider_id").join(
        F.broadcast(specialties.select(*spec_cols)), "specialty_id"
    )


def monthly_encounters_normalized(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Encounters and distinct patients per admission month (``yyyy-MM``),
    provider specialty and encounter type, grouped exactly as stored."""
    enc = encounters.select(
        "provider_id", "patient_id", "encounter_type",
        year_month(F.col("encounter_date")).alias("encounter_month"),
    )
    return (
        with_provider_specialty(enc, providers, specialties)
        .groupBy("encounter_month", "specialty_name", "encounter_type")
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
        .orderBy("encounter_month", "specialty_name")
    )


def code_pairs_normalized(
    encounter_diagnoses: DataFrame,
    diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    procedures: DataFrame,
) -> DataFrame:
    """Diagnosis-link by procedure-link row pairs per (ICD-10, CPT) code.

    Counting joined row pairs equals summing, per encounter, the product of
    the two codes' link counts, so each side is first reduced to one row per
    (encounter, code); only distinct code pairs of an encounter are formed.
    """
    dx = (
        encounter_diagnoses.where(F.col("encounter_id").isNotNull())
        .join(F.broadcast(diagnoses.select("diagnosis_id", "icd10_code")), "diagnosis_id")
        .groupBy("encounter_id", "icd10_code")
        .agg(F.count(F.lit(1)).alias("dx_rows"))
    )
    px = (
        encounter_procedures.where(F.col("encounter_id").isNotNull())
        .join(F.broadcast(procedures.select("procedure_id", "cpt_code")), "procedure_id")
        .groupBy("encounter_id", "cpt_code")
        .agg(F.count(F.lit(1)).alias("px_rows"))
    )
    return (
        dx.join(px, "encounter_id")
        .groupBy("icd10_code", "cpt_code")
        .agg(F.sum(F.col("dx_rows") * F.col("px_rows")).cast("long").alias("encounter_count"))
        .orderBy(F.col("encounter_count").desc())
    )


def _window_bucket(ts: str, length_micros: int) -> F.Column:
    """Index of the ``length_micros``-long time bucket holding the zone-less
    timestamp ``ts``, in exact integer arithmetic and independent of the
    session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col(ts))
    return ((micros - F.pmod(micros, F.lit(length_micros))) / F.lit(length_micros)).cast("long")


def readmission_pairs(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame,
    hours: int = READMISSION_HOURS,
) -> DataFrame:
    """Distinct (stay, return-visit specialty id) for every inpatient stay
    followed by a visit of that specialty within ``hours`` after discharge.

    Time is cut into buckets as long as the window, so the window
    ``(discharge, discharge + hours]`` touches exactly two buckets: in the
    discharge's own bucket any visit after the discharge qualifies, and in
    the next one any visit up to the window's end. Visits are therefore
    reduced (map-side) to their earliest and latest time per patient,
    specialty and bucket, and each stay probes its two buckets with an
    equi-join: no pairing of a stay with every visit of a busy patient, and
    no window over a patient's whole history.
    """
    if hours <= 0:
        raise ValueError("the readmission window must be at least one hour")
    length = hours * 3_600_000_000
    visits = with_provider_specialty(
        encounters.where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
        .select("patient_id", "provider_id", "encounter_date"),
        providers, specialties, name=False,
    )
    spans = (
        visits.withColumn("bucket", _window_bucket("encounter_date", length))
        .groupBy("patient_id", "bucket", "specialty_id")
        .agg(F.min("encounter_date").alias("first_visit"), F.max("encounter_date").alias("last_visit"))
    )
    stays = encounters.where(
        (F.col("encounter_type") == F.lit("Inpatient"))
        & F.col("patient_id").isNotNull()
        & F.col("discharge_date").isNotNull()
    ).select("encounter_id", "patient_id", "discharge_date")
    own = _window_bucket("discharge_date", length)
    probes = stays.select(
        "encounter_id", "patient_id", "discharge_date",
        F.explode(F.array(
            F.struct(own.alias("bucket"), F.lit(False).alias("is_next")),
            F.struct((own + 1).alias("bucket"), F.lit(True).alias("is_next")),
        )).alias("probe"),
    ).select("encounter_id", "patient_id", "discharge_date", "probe.bucket", "probe.is_next")
    window_end = F.col("discharge_date") + F.make_dt_interval(F.lit(0), F.lit(hours))
    hit = F.when(F.col("is_next"), F.col("first_visit") <= window_end).otherwise(
        F.col("last_visit") > F.col("discharge_date")
    )
    return (
        probes.join(spans, ["patient_id", "bucket"])
        .where(hit)
        .select("encounter_id", "specialty_id")
        .distinct()
    )


def readmissions_normalized(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame,
    hours: int = READMISSION_HOURS,
) -> DataFrame:
    """Per return-visit specialty name, distinct inpatient stays followed by
    any visit of the same patient within ``hours`` hours after discharge."""
    pairs = readmission_pairs(encounters, providers, specialties, hours)
    return (
        pairs.join(F.broadcast(specialties.select("specialty_id", "specialty_name")), "specialty_id")
        .groupBy("specialty_name")
        .agg(F.count_distinct("encounter_id").alias("readmissions"))
        .orderBy(F.col("readmissions").desc())
    )


def revenue_normalized(
    billing: DataFrame, encounters: DataFrame, providers: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Allowed amounts per claim month and provider specialty; every status
    and reversal counts; null when a group has only null amounts."""
    per_encounter = (
        billing.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id", year_month(F.col("claim_date")).alias("claim_month"))
        .agg(F.sum("allowed_amount").alias("allowed"))
    )
    enc = encounters.select("encounter_id", "provider_id")
    return (
        with_provider_specialty(per_encounter.join(enc, "encounter_id"), providers, specialties)
        .groupBy("claim_month", "specialty_name")
        .agg(F.sum("allowed").cast("decimal(22,2)").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc())
    )
