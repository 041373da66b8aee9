"""Operational reports over the warehouse and the normalized tables.

Every report aggregates before it joins where it can (claims per encounter,
stays per patient), so a busy patient, provider or code becomes one partial
row per task instead of one very large group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import year_month
from wardstar.functions.numeric import percent_half_up
from wardstar.functions.spread import spread_by
from wardstar.operators.facts import billing_totals
from wardstar.operators.incremental import provider_as_of_lookup
from wardstar.operators.readmission import completed_stays, readmission_columns, readmission_episodes
from wardstar.plans.normalized import with_provider_specialty
from wardstar.plans.star import completed_stay_facts
from wardstar.schemas import MONEY_TOTAL


def readmission_rate_by_age_group(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Completed discharges, 30-day readmissions and rate per age band of the
    patient version the fact row points to."""
    per_patient = (
        completed_stay_facts(fact)
        .groupBy("patient_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_readmission")).alias("r"))
    )
    return (
        per_patient.join(dim_patient.select("patient_key", "age_group"), "patient_key")
        .groupBy("age_group")
        .agg(F.sum("n").cast("long").alias("discharges"), F.sum("r").cast("long").alias("readmissions"))
        .withColumn("rate_pct", percent_half_up(F.col("readmissions"), F.col("discharges")))
    )


def readmission_rate_by_month(encounters: DataFrame) -> DataFrame:
    """Monthly completed stays (by admission month) and 30-day readmissions
    among them, over all source stays, loaded or not."""
    stays = readmission_columns(encounters).join(
        encounters.select("encounter_id", "encounter_date"), "encounter_id"
    )
    return (
        stays.groupBy(year_month(F.col("encounter_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("stays"), F.count_if(F.col("is_readmission")).alias("readmissions"))
        .withColumn("rate_pct", percent_half_up(F.col("readmissions"), F.col("stays")))
    )


def length_of_stay_by_specialty(fact: DataFrame) -> DataFrame:
    """Completed stays and their mean, shortest and longest length (calendar
    days, negative lengths included) per specialty."""
    return completed_stay_facts(fact).groupBy("specialty_name").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(F.col("length_of_stay_days").cast("double")).alias("avg_los_days"),
        F.min("length_of_stay_days").alias("min_los_days"),
        F.max("length_of_stay_days").alias("max_los_days"),
    )


def provider_monthly_workload(encounters: DataFrame, provider_versions: DataFrame) -> DataFrame:
    """Encounters and distinct patients per provider, the specialty the
    provider held at admission, and admission month."""
    picked = provider_as_of_lookup(encounters, provider_versions).select(
        "encounter_id", "specialty_id"
    )
    return (
        encounters.select("encounter_id", "provider_id", "patient_id",
                          year_month(F.col("encounter_date")).alias("month"))
        .join(picked, "encounter_id")
        .groupBy("provider_id", "specialty_id", "month")
        .agg(F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients"))
    )


def daily_inpatient_census(encounters: DataFrame, departments: DataFrame) -> DataFrame:
    """Completed inpatient stays in house at midnight, per department and day,
    against the department's capacity.

    A stay is in house on day D when admitted before D 00:00 and discharged
    at or after it. Instead of exploding every stay into its days, each stay
    adds +1 on its first census day and -1 the day after its last; a running
    sum per department over the change days gives the census, and only the
    resulting runs of equal census are expanded into output rows. The window
    holds one row per department and change day, bounded by the calendar.
    """
    days = stays_in_house(encounters, ["department_id"])
    cap = departments.select("department_id", "capacity").dropDuplicates(["department_id"])
    return days.join(F.broadcast(cap), "department_id", "left").select(
        "department_id", "census_date", "census", "capacity",
        F.when(F.col("capacity").isNotNull(), F.col("census") > F.col("capacity")).alias("over_capacity"),
    )


def provider_version_census(encounters: DataFrame, provider_versions: DataFrame) -> DataFrame:
    """The daily census of each department, split by the provider version
    valid at each stay's admission (see ``provider_as_of_lookup``).

    A stay counts for that version on all its days, even if the provider moves
    meanwhile. Stays without such a version form a group of their own with
    null version columns, so the parts add up to the department's census.
    """
    version = provider_as_of_lookup(completed_stays(encounters), provider_versions).select(
        "encounter_id", F.col("provider_id").alias("version_provider"), "specialty_id",
        F.col("effective_start_date").alias("version_start"),
    )
    keys = ["department_id", "version_provider", "version_start", "specialty_id"]
    return stays_in_house(encounters.join(version, "encounter_id", "left"), keys).select(
        "department_id", "census_date", F.col("version_provider").alias("provider_id"),
        "version_start", "specialty_id", "census",
    )


def stays_in_house(encounters: DataFrame, keys: list[str]) -> DataFrame:
    """Completed inpatient stays in house at midnight, per ``keys`` and day
    (days without any are left out)."""
    stays = completed_stays(encounters).where(
        F.col("department_id").isNotNull()
        & F.col("patient_id").isNotNull()
        & F.col("encounter_date").isNotNull()
        & (F.col("discharge_date") >= F.col("encounter_date"))
    ).select(
        *keys,
        F.date_add(F.to_date("encounter_date"), 1).alias("first_day"),
        F.to_date("discharge_date").alias("last_day"),
    ).where(F.col("first_day") <= F.col("last_day"))
    deltas = (
        stays.select(*keys, F.col("first_day").alias("day"), F.lit(1).alias("d"))
        .unionByName(stays.select(*keys, F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("d")))
        .groupBy(*keys, "day")
        .agg(F.sum("d").alias("d"))
    )
    order = Window.partitionBy(*keys).orderBy("day")
    runs = (
        deltas.withColumn("census", F.sum("d").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_day", F.lead("day").over(order))
        .where((F.col("census") > 0) & F.col("next_day").isNotNull())
    )
    return runs.select(
        *keys,
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("census_date"),
        F.col("census").cast("long").alias("census"),
    )


def readmission_episode_cost(
    encounters: DataFrame, billing: DataFrame, provider_versions: DataFrame
) -> DataFrame:
    """Per specialty of an episode's first stay: episodes, the readmissions
    that followed, and the allowed amounts of both.

    The specialty is that of the provider version valid at the first stay's
    admission, null where there is none. Each episode is reduced to one row
    before the lookup, so only first stays take part in it.
    """
    cost = billing_totals(billing).select("encounter_id", F.col("total_allowed_amount").alias("cost"))
    stays = readmission_episodes(encounters).join(cost, "encounter_id", "left")
    first = F.col("position") == 1
    paid = F.coalesce("cost", F.lit(0)).cast(MONEY_TOTAL)
    none = F.lit(0).cast(MONEY_TOTAL)
    episodes = stays.groupBy("episode_id").agg(
        F.max(F.when(first, F.col("encounter_id"))).alias("encounter_id"),
        F.count_if(~first).alias("later_stays"),
        F.sum(F.when(first, paid).otherwise(none)).alias("first_cost"),
        F.sum(F.when(first, none).otherwise(paid)).alias("later_cost"),
    )
    opening = encounters.join(episodes.select("encounter_id"), "encounter_id", "left_semi")
    specialty = provider_as_of_lookup(opening, provider_versions).select("encounter_id", "specialty_id")
    return episodes.join(specialty, "encounter_id", "left").groupBy("specialty_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("later_stays").alias("readmissions"),
        F.sum("first_cost").cast(MONEY_TOTAL).alias("first_stay_allowed"),
        F.sum("later_cost").cast(MONEY_TOTAL).alias("readmission_allowed"),
    )


def revenue_by_department_month(billing: DataFrame, encounters: DataFrame) -> DataFrame:
    """Claims, claimed and allowed totals per encounter department and claim
    month; every status counts, unknown departments are kept."""
    zero = F.lit(0).cast(MONEY_TOTAL)
    per_encounter = (
        billing.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id", year_month(F.col("claim_date")).alias("claim_month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("claim_amount").alias("claimed"),
            F.sum("allowed_amount").alias("allowed"),
        )
    )
    return (
        per_encounter.join(encounters.select("encounter_id", "department_id"), "encounter_id")
        .groupBy("department_id", "claim_month")
        .agg(
            F.sum("claims").cast("long").alias("claims"),
            F.coalesce(F.sum("claimed"), zero).cast(MONEY_TOTAL).alias("claimed"),
            F.coalesce(F.sum("allowed"), zero).cast(MONEY_TOTAL).alias("allowed"),
        )
    )


def diagnosis_prevalence_by_month(
    encounters: DataFrame, encounter_diagnoses: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Distinct encounters and patients per admission month and diagnosis
    code (blanks trimmed, upper case, so spelling variants merge)."""
    codes = diagnoses.select("diagnosis_id", F.upper(F.trim("icd10_code")).alias("icd10_code"))
    enc = encounters.where(F.col("encounter_date").isNotNull()).select(
        "encounter_id", "patient_id", year_month(F.col("encounter_date")).alias("month")
    )
    links = (
        encounter_diagnoses.select("encounter_id", "diagnosis_id")
        .join(F.broadcast(codes), "diagnosis_id")
        .select("encounter_id", "icd10_code")
    )
    return (
        spread_by(links, "encounter_id")
        .distinct()
        .join(enc, "encounter_id")
        .groupBy("month", "icd10_code")
        .agg(F.count_distinct("encounter_id").alias("encounters"), F.count_distinct("patient_id").alias("patients"))
    )


def top_diagnoses_by_specialty(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame,
    encounter_diagnoses: DataFrame, diagnoses: DataFrame, k: int = 10,
) -> DataFrame:
    """Per provider specialty, the ``k`` codes on the most distinct
    encounters (ties by code). The ranking window holds at most one row per
    code of the fixed code table for each specialty."""
    enc = with_provider_specialty(encounters.select("encounter_id", "provider_id"), providers, specialties)
    links = (
        encounter_diagnoses.select("encounter_id", "diagnosis_id")
        .join(F.broadcast(diagnoses.select("diagnosis_id", "icd10_code")), "diagnosis_id")
        .select("encounter_id", "icd10_code")
        .distinct()
    )
    counts = (
        links.join(enc.select("encounter_id", "specialty_name"), "encounter_id")
        .groupBy("specialty_name", "icd10_code")
        .agg(F.count(F.lit(1)).alias("encounters"))
    )
    order = Window.partitionBy("specialty_name").orderBy(F.col("encounters").desc(), F.col("icd10_code").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("specialty_name", "rank", "icd10_code", "encounters")
    )


def patient_utilization_summary(encounters: DataFrame, billing: DataFrame) -> DataFrame:
    """Per patient: visits, completed stays, readmissions, first and last
    admission and total allowed amount over all their encounters."""
    readmit = readmission_columns(encounters).select("encounter_id", "is_readmission")
    allowed = billing_totals(billing).select("encounter_id", "total_allowed_amount")
    zero = F.lit(0).cast(MONEY_TOTAL)
    stay = (F.col("encounter_type") == F.lit("Inpatient")) & F.col("discharge_date").isNotNull()
    return (
        encounters.where(F.col("patient_id").isNotNull())
        .select("encounter_id", "patient_id", "encounter_type", "encounter_date", "discharge_date")
        .join(readmit, "encounter_id", "left")
        .join(allowed, "encounter_id", "left")
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(stay).alias("inpatient_stays"),
            F.count_if(F.coalesce(F.col("is_readmission"), F.lit(False))).alias("readmissions"),
            F.min("encounter_date").alias("first_visit"),
            F.max("encounter_date").alias("last_visit"),
            F.coalesce(F.sum("total_allowed_amount"), zero).cast(MONEY_TOTAL).alias("total_allowed"),
        )
    )



def claim_status_by_month(billing: DataFrame) -> DataFrame:
    """Claims per claim month and status, with the status trimmed and in
    lower case so spelling variants merge (null status is its own group):
    claim count, claimed and allowed totals, and the share of the month's
    claims in percent. Shows how much of a month is still pending or denied."""
    zero = F.lit(0).cast(MONEY_TOTAL)
    per_status = (
        billing.select(
            year_month(F.col("claim_date")).alias("claim_month"),
            F.lower(F.trim("claim_status")).alias("claim_status"),
            "claim_amount", "allowed_amount",
        )
        .groupBy("claim_month", "claim_status")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.coalesce(F.sum("claim_amount"), zero).cast(MONEY_TOTAL).alias("claimed"),
            F.coalesce(F.sum("allowed_amount"), zero).cast(MONEY_TOTAL).alias("allowed"),
        )
    )
    # Month totals: one small row per month, joined back on the month.
    months = per_status.groupBy(F.col("claim_month").alias("__month")).agg(
        F.sum("claims").alias("__month_claims")
    )
    return per_status.join(months, F.col("claim_month").eqNullSafe(F.col("__month"))).select(
        "claim_month", "claim_status", "claims", "claimed", "allowed",
        percent_half_up(F.col("claims"), F.col("__month_claims")).alias("share_pct"),
    )
