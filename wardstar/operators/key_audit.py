"""Foreign keys of the star schema, all checked in one pass over each table.

The keys of a referenced table are packed into bitmaps of 32,768 keys (4 KB)
each. Surrogate keys are dense, so the bitmaps of 80 million patient versions
take 10 MB: small enough to send to every task, which then looks up all keys of
a row where the row is read. Larger key sets, such as the encounters that the
bridges refer to, are joined by bitmap instead; the planner decides by their
stored size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.session import scratch_path

#: (table, column) -> (referenced table, its key).
FOREIGN_KEYS = {
    ("fact_encounters", "encounter_date_key"): ("dim_date", "date_key"),
    ("fact_encounters", "discharge_date_key"): ("dim_date", "date_key"),
    ("fact_encounters", "patient_key"): ("dim_patient", "patient_key"),
    ("fact_encounters", "provider_key"): ("dim_provider", "provider_key"),
    ("fact_encounters", "specialty_key"): ("dim_specialty", "specialty_key"),
    ("fact_encounters", "department_key"): ("dim_department", "department_key"),
    ("fact_encounters", "encounter_type_key"): ("dim_encounter_type", "encounter_type_key"),
    ("bridge_encounter_diagnoses", "encounter_key"): ("fact_encounters", "encounter_key"),
    ("bridge_encounter_diagnoses", "diagnosis_key"): ("dim_diagnosis", "diagnosis_key"),
    ("bridge_encounter_procedures", "encounter_key"): ("fact_encounters", "encounter_key"),
    ("bridge_encounter_procedures", "procedure_key"): ("dim_procedure", "procedure_key"),
}


def key_bitmaps(keys: DataFrame, key: str) -> DataFrame:
    """The positive keys of a table as ``part`` and ``bits``."""
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(F.col(key))).alias("bits")
    found = keys.where(F.col(key) > 0).groupBy(F.bitmap_bucket_number(F.col(key)).alias("part")).agg(bits)
    # Stored, so that the planner knows the true size.
    path = scratch_path(keys.sparkSession, f"{key}-bitmaps")
    found.write.parquet(path)
    return keys.sparkSession.read.schema(found.schema).parquet(path)


def has_bit(bits: Column, key: Column) -> Column:
    """Whether the bitmap (null: empty) holds the key."""
    place = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    # Shifts take no column, so the bit is isolated by dividing.
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key of the warehouse, the rows whose key has no parent.

    ``tables`` holds the eleven warehouse tables by name. Returns
    ``table_name``, ``column_name`` and ``violations``, one row per key even if
    nothing breaks it. A null key refers to nothing and breaks nothing.
    """
    parents = {parent: key_bitmaps(tables[parent[0]], parent[1]) for parent in set(FOREIGN_KEYS.values())}
    counts = []
    for table in dict.fromkeys(name for name, _ in FOREIGN_KEYS):
        columns = [column for name, column in FOREIGN_KEYS if name == table]
        rows = tables[table].select(*columns)
        for column in columns:
            bitmaps = parents[FOREIGN_KEYS[table, column]].toDF(f"__part_{column}", f"__bits_{column}")
            rows = rows.join(bitmaps, F.bitmap_bucket_number(F.col(column)) == F.col(f"__part_{column}"), "left")
            broken = F.col(column).isNotNull() & ~has_bit(F.col(f"__bits_{column}"), F.col(column))
            # Only the verdict goes on to the next key, not the bitmap.
            rows = rows.withColumn(f"__broken_{column}", broken).drop(f"__part_{column}", f"__bits_{column}")
        found = rows.agg(*(F.count_if(F.col(f"__broken_{column}")).alias(column) for column in columns))
        named = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns)))
        counts.append(found.select(F.lit(table).alias("table_name"), named.alias("x")).select("table_name", "x.*"))
    return reduce(DataFrame.unionByName, counts)
