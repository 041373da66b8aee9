"""Reports on what happens after a visit: time to readmission, patients who
return from quarter to quarter, and claims still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.asof import nearest_point
from wardstar.functions.dates import calendar_days
from wardstar.operators.facts import dimension_key_lookup
from wardstar.operators.readmission import completed_stays

#: Sketches keep 2 ** SKETCH_BITS hashes, which gives a standard error of 0.8%.
SKETCH_BITS = 14


def time_to_readmission(
    encounters: DataFrame, patients: DataFrame, providers: DataFrame, specialties: DataFrame, departments: DataFrame
) -> DataFrame:
    """Per specialty and day after discharge, the share of stays without a
    readmission so far (product-limit estimate).

    A stay that ends shortly before the data does may still be followed by a
    readmission nobody has seen yet. It counts as at risk up to the last admission
    day of the data and then leaves the estimate, instead of passing for a
    success. Only days on which somebody returned are listed.
    """
    stays = completed_stays(encounters).where("patient_id is not null and encounter_date <= discharge_date")
    accepted = dimension_key_lookup(encounters, patients, providers, specialties, departments)
    followed = stays.select("encounter_id", "patient_id", "discharge_date").join(
        accepted.select("encounter_id", "specialty_id"), "encounter_id"
    )
    returns = nearest_point(
        followed,
        stays.select("patient_id", "encounter_date"),
        keys=["patient_id"],
        probe_time="discharge_date",
        point_time="encounter_date",
        out_col="return_date",
        direction="forward",
        strict=True,
    )
    end = encounters.agg(F.max("encounter_date")).scalar()
    days = (
        returns.withColumn("day", calendar_days(F.col("discharge_date"), F.coalesce("return_date", end)).cast("int"))
        .where("day >= 0")
        .groupBy("specialty_id", "day")
        .agg(F.count(F.lit(1)).alias("left"), F.count("return_date").alias("readmitted"))
    )
    # One row per specialty and day is left to be ordered.
    from_day = Window.partitionBy("specialty_id").orderBy(F.desc("day"))
    up_to_day = Window.partitionBy("specialty_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.withColumn("at_risk", F.sum("left").over(from_day))
        .where("readmitted > 0")
        .withColumn("share_free", F.product(1 - F.col("readmitted") / F.col("at_risk")).over(up_to_day))
        .select("specialty_id", "day", "at_risk", "readmitted", "share_free")
    )


def monthly_patient_sketches(encounters: DataFrame) -> DataFrame:
    """Per admission month, the encounters and a theta sketch of their patients.

    A sketch takes at most 128 KB, whatever the month's size. Sketches of any
    months can be merged or intersected, so distinct patients of any set of
    months are known without reading the encounters again.
    """
    known = encounters.where("patient_id is not null and encounter_date is not null")
    return known.groupBy(F.date_format("encounter_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("encounters"), F.theta_sketch_agg("patient_id", SKETCH_BITS).alias("patients")
    )


def patient_retention_by_quarter(months: DataFrame) -> DataFrame:
    """Patients per quarter and how many of them were seen in the quarter before,
    both estimated from the summaries of :func:`monthly_patient_sketches`."""
    first = F.to_date(F.concat("month", F.lit("-01")))
    quarters = months.groupBy(F.trunc(first, "quarter").alias("start")).agg(
        F.sum("encounters").alias("encounters"), F.theta_union_agg("patients", SKETCH_BITS).alias("patients")
    )
    before = quarters.select(F.add_months("start", 3).alias("start"), F.col("patients").alias("earlier"))
    common = F.theta_sketch_estimate(F.theta_intersection("patients", "earlier"))
    return quarters.join(before, "start", "left").select(
        F.concat(F.year("start"), F.lit("-Q"), F.quarter("start")).alias("quarter"),
        "encounters",
        F.theta_sketch_estimate("patients").alias("patients"),
        F.when(F.col("earlier").isNull(), 0).otherwise(common).cast("long").alias("returning_patients"),
    )


def outstanding_claims_estimate(encounters: DataFrame, billing: DataFrame, known_before: str) -> DataFrame:
    """Per admission month, the allowed amount known before ``known_before`` (the
    first day of a month) and what it should grow to once all claims are in.

    Earlier months tell by what factor the claims of a month grow from one month
    after admission to the next; a young month is multiplied by all factors still
    ahead of it (chain ladder). ``later_allowed`` are the claims that did come
    later, to judge the estimate by.
    """
    cut = F.to_date(F.lit(known_before))
    month = F.trunc("encounter_date", "month")
    admitted = encounters.where(F.col("encounter_date").isNotNull() & (F.to_date("encounter_date") < cut))
    age = F.months_between(F.add_months(cut, -1), F.col("month")).cast("int")
    lag = F.greatest(F.months_between(F.trunc("claim_date", "month"), F.col("month")).cast("int"), F.lit(0))
    claims = (
        billing.where("claim_date is not null")
        .join(admitted.select("encounter_id", month.alias("month")), "encounter_id")
        .groupBy("month", lag.alias("lag"), (F.col("claim_date") >= cut).alias("later"))
        .agg(F.sum("allowed_amount").alias("allowed"))
    )
    months = admitted.select(month.alias("month")).distinct().withColumn("age", age)
    known = claims.where("not later").select("month", "lag", F.coalesce("allowed", F.lit(0)).alias("allowed"))
    # From here on there are only months and lags, a few thousand rows.
    grid = months.select("month", "age", F.explode(F.sequence(F.lit(0), "age")).alias("lag"))
    so_far = Window.partitionBy("month").orderBy("lag")
    ladder = grid.join(known, ["month", "lag"], "left").withColumn("total", F.coalesce(F.sum("allowed").over(so_far), F.lit(0)))
    ladder = ladder.withColumn("next_total", F.lead("total").over(so_far)).where("next_total is not null")
    grown, base = (F.sum(c).cast("double") for c in ("next_total", "total"))
    factors = ladder.groupBy("lag").agg(F.when(base == 0, 1.0).otherwise(F.try_divide(grown, base)).alias("factor"))
    growth = F.coalesce(F.product("factor"), F.lit(1.0)).alias("growth")
    ahead = months.join(factors, F.col("lag") >= F.col("age"), "left").groupBy("month").agg(growth)
    money = "decimal(22,2)"
    totals = claims.groupBy("month").agg(
        *(F.sum(F.when(part, F.col("allowed"))).alias(name) for part, name in ((~F.col("later"), "known"), (F.col("later"), "later_sum")))
    )
    return ahead.join(totals, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("admission_month"),
        F.coalesce("known", F.lit(0)).cast(money).alias("known_allowed"),
        (F.coalesce("known", F.lit(0)).cast("double") * F.col("growth")).alias("expected_allowed"),
        F.coalesce("later_sum", F.lit(0)).cast(money).alias("later_allowed"),
    )
