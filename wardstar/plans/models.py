"""Predictive jobs: 30-day readmission risk and monthly volume forecasts.

Readmission risk
    Every completed stay gets a risk score from features known at
    admission: the patient's age and gender, their earlier visits (all types,
    emergency visits and inpatient admissions over the previous 90 and 365
    days, days since the previous admission), their earlier claims, and the
    stay's specialty, department and type of provider. The stay's own
    previous-discharge columns are never used. History features are built
    from per-(patient, day) aggregates and windows over days, so a window
    holds at most one row per calendar day a patient was seen, however busy
    the patient. A gradient-boosted tree model (Spark ML) is trained on stays
    admitted before a cut-off date and scores every stay.

Volume forecast
    Monthly encounter counts per provider specialty are fitted, per
    specialty, with a linear trend plus month-of-year effects (least squares)
    in a grouped pandas function; each group is one specialty's monthly
    series, bounded by the calendar. The next ``horizon`` months after the
    last month in the data are forecast with an 80% band from the residuals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import as_column, completed_years, year_month
from wardstar.operators.readmission import completed_stays, readmission_flag
from wardstar.plans.normalized import with_provider_specialty
from wardstar.session import materialize

TRAIN_BEFORE = "2024-07-01"
SEED = 42
_NUMERIC = [
    "age", "is_female", "visits_90", "visits_365", "er_90", "er_365",
    "inpatient_90", "inpatient_365", "days_since_admission", "claims_allowed_365",
    "admission_month", "prior_visits_total",
]


def _daily_history(encounters: DataFrame, billing: DataFrame) -> DataFrame:
    """Per (patient, day): visit counts by kind and allowed claim amounts,
    with rolling sums over the previous 90 and 365 days (the day itself
    excluded) and the day of the previous visit."""
    enc = encounters.where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
    visits = enc.groupBy("patient_id", F.unix_date(F.to_date("encounter_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("v"),
        F.count_if(F.col("encounter_type") == "ER").alias("er"),
        F.count_if(F.col("encounter_type") == "Inpatient").alias("ip"),
    )
    claims = (
        billing.where(F.col("claim_date").isNotNull() & F.col("allowed_amount").isNotNull())
        .join(enc.select("encounter_id", "patient_id"), "encounter_id")
        .groupBy("patient_id", F.unix_date("claim_date").alias("day"))
        .agg(F.sum("allowed_amount").cast("double").alias("allowed"))
    )
    days = visits.join(claims, ["patient_id", "day"], "full_outer").na.fill(0, ["v", "er", "ip", "allowed"])
    per_patient = Window.partitionBy("patient_id").orderBy("day")

    def rolling(col, span):
        return F.coalesce(F.sum(col).over(per_patient.rangeBetween(-span, -1)), F.lit(0))

    return days.select(
        "patient_id", "day",
        rolling("v", 90).alias("visits_90"), rolling("v", 365).alias("visits_365"),
        rolling("er", 90).alias("er_90"), rolling("er", 365).alias("er_365"),
        rolling("ip", 90).alias("inpatient_90"), rolling("ip", 365).alias("inpatient_365"),
        rolling("allowed", 365).alias("claims_allowed_365"),
        F.coalesce(F.sum("v").over(per_patient.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("prior_visits_total"),
        F.max(F.when(F.col("v") > 0, F.col("day"))).over(per_patient.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous_visit_day"),
    )


def readmission_features(src: dict[str, DataFrame]) -> DataFrame:
    """One row per completed stay: label, admission-time features and the
    admission timestamp. A stay without a patient or admission time has no
    history."""
    enc = src["encounters"]
    stays = completed_stays(enc).select(
        "encounter_id", "patient_id", "provider_id", "department_id", "encounter_date"
    )
    labels = readmission_flag(enc)
    history = _daily_history(enc, src["billing"])
    patients = src["patients"].select("patient_id", "date_of_birth", "gender")
    spec = with_provider_specialty(
        stays.select("encounter_id", "provider_id"), src["providers"], src["specialties"]
    ).select("encounter_id", "specialty_name")
    day = F.unix_date(F.to_date("encounter_date"))
    return (
        stays.withColumn("day", day)
        .join(history, ["patient_id", "day"], "left")
        .join(patients, "patient_id", "left")
        .join(spec, "encounter_id", "left")
        .join(labels, "encounter_id")
        .select(
            "encounter_id", "encounter_date",
            F.col("is_readmission").cast("double").alias("label"),
            F.coalesce(completed_years(F.col("date_of_birth"), F.to_date("encounter_date")), F.lit(-1))
            .cast("double").alias("age"),
            (F.upper(F.trim("gender")) == "F").cast("double").alias("is_female"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in (
                "visits_90", "visits_365", "er_90", "er_365", "inpatient_90", "inpatient_365",
                "claims_allowed_365", "prior_visits_total")],
            F.coalesce(F.col("day") - F.col("previous_visit_day"), F.lit(9999)).cast("double")
            .alias("days_since_admission"),
            F.coalesce(F.month("encounter_date"), F.lit(0)).cast("double").alias("admission_month"),
            F.coalesce(F.col("specialty_name"), F.lit("unknown")).alias("specialty_name"),
            F.coalesce(F.col("department_id").cast("string"), F.lit("unknown")).alias("department"),
        )
        .na.fill(0.0, ["is_female"])
    )


def readmission_risk_model(src: dict[str, DataFrame], train_before=TRAIN_BEFORE, seed: int = SEED) -> DataFrame:
    """Risk in [0, 1] for every completed stay, and whether it was trained on."""
    data = readmission_features(src).withColumn(
        "is_training",
        F.coalesce(F.col("encounter_date") < as_column(train_before).cast("timestamp_ntz"), F.lit(False)),
    )
    # Kept, as every stage of the model and the scoring read the features. A checkpoint keeps
    # the rows' order, on which sums, and so splits of equal gain, depend.
    data = materialize(data)
    stages = [
        StringIndexer(inputCol="specialty_name", outputCol="specialty_ix", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        StringIndexer(inputCol="department", outputCol="department_ix", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["specialty_ix", "department_ix"], outputCols=["specialty_vec", "department_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*_NUMERIC, "specialty_vec", "department_vec"], outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1,
                      seed=seed, subsamplingRate=1.0, featureSubsetStrategy="all"),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("is_training")))
    scored = model.transform(data)
    return scored.select(
        "encounter_id",
        vector_to_array("probability")[1].alias("risk"),
        "is_training",
    )


# Forecast ---------------------------------------------------------------------

_FORECAST_SCHEMA = (
    "specialty_name string, forecast_month string, forecast_encounters double, "
    "lower_80 double, upper_80 double, history_months int"
)


def _fit_and_forecast(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        last = int(pdf["last_t"].iloc[0])
        # Months without encounters count as zero.
        t = np.arange(int(pdf["t"].min()), last + 1)
        y = pd.Series(0.0, index=t)
        y.loc[pdf["t"].to_numpy()] = pdf["n"].to_numpy(dtype=float)
        future = np.arange(last + 1, last + 1 + horizon)

        def design(ts):
            cols = [np.ones(len(ts)), ts - t[0]]
            if len(t) >= 24:
                cols += [(ts % 12 == m).astype(float) for m in range(1, 12)]
            return np.column_stack(cols)

        coef, *_ = np.linalg.lstsq(design(t), y.to_numpy(), rcond=None)
        resid = y.to_numpy() - design(t) @ coef
        sigma = float(np.std(resid, ddof=min(len(t) - 1, design(t).shape[1]))) if len(t) > 2 else 0.0
        pred = np.clip(design(future) @ coef, 0.0, None)
        return pd.DataFrame({
            "specialty_name": pdf["specialty_name"].iloc[0],
            "forecast_month": [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in future],
            "forecast_encounters": pred,
            "lower_80": np.clip(pred - 1.2816 * sigma, 0.0, None),
            "upper_80": pred + 1.2816 * sigma,
            "history_months": len(t),
        })

    return fit


def encounter_volume_forecast(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame, horizon: int = 6,
    through=None,
) -> DataFrame:
    """Monthly encounter forecasts per provider specialty for the ``horizon``
    months after the last month with data (or after ``through``, a
    ``yyyy-MM`` month, using only data up to it)."""
    month_index = F.year("encounter_date") * 12 + F.month("encounter_date") - 1
    enc = encounters.where(F.col("encounter_date").isNotNull()).select(
        "provider_id", month_index.alias("t"), year_month(F.col("encounter_date")).alias("m")
    )
    if through is not None:
        enc = enc.where(F.col("m") <= F.lit(through))
    counts = (
        with_provider_specialty(enc, providers, specialties)
        .where(F.col("specialty_name").isNotNull())
        .groupBy("specialty_name", "t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    last_t = enc.agg(F.max("t")).scalar()
    series = counts.withColumn("last_t", last_t)
    return series.groupBy("specialty_name").applyInPandas(_fit_and_forecast(horizon), _FORECAST_SCHEMA)
