"""An extract of the encounter fact for research, without identities."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import calendar_days

#: A row is published only if this many patients share its visible attributes.
MIN_PATIENTS = 11
GROUP = ["age_group", "gender", "encounter_type_name", "encounter_year"]
_BLOCK = 64


def keyed_code(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of ``value`` as lowercase hex: equal values get equal codes, and
    without ``secret`` nobody can compute the code of a known value."""
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def research_extract(fact: DataFrame, dim_patient: DataFrame, secret: bytes, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """One row per fact row whose group of equal age band, gender, encounter type and
    year holds at least ``min_patients`` patients; smaller groups are withheld.

    ``person`` is a keyed code of the patient, the same in every extract made with one
    ``secret``. Dates appear only as days since the patient's first encounter.
    """
    patient = dim_patient.select("patient_key", "patient_id", "age_group", "gender")
    rows = fact.join(patient, "patient_key")
    first = rows.groupBy("patient_id").agg(F.min("encounter_date").alias("first_date"))
    large = (
        rows.select(*GROUP, "patient_id").distinct()
        .groupBy(*(F.col(c).alias(f"of_{c}") for c in GROUP)).count().where(F.col("count") >= min_patients)
    )
    same_group = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in GROUP]
    return rows.join(large, same_group, "left_semi").join(first, "patient_id").select(
        keyed_code(F.col("patient_id"), secret).alias("person"),
        "age_group", "gender", "encounter_year",
        calendar_days(F.col("first_date"), F.col("encounter_date")).cast("int").alias("visit_day"),
        "encounter_type_name", "specialty_name", "length_of_stay_days", "diagnosis_count", "procedure_count",
        "total_allowed_amount", "is_readmission",
    )
