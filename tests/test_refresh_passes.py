"""Refreshes compute each step once, however many later steps use it. All rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from wardstar.operators import incremental as inc
from wardstar.schemas import FACT_SCHEMA, SOURCE_SCHEMAS


def test_late_billing_reads_the_claims_once(spark, tmp_path):
    def fact(i):
        values = {"encounter_id": i, "load_date": date(2023, 1, 1), "billing_count": 9}
        return tuple(values.get(n) for n in FACT_SCHEMA.names)

    def claim(i, encounter, day):
        values = {"billing_id": i, "encounter_id": encounter, "claim_date": day}
        return tuple(values.get(n) for n in SOURCE_SCHEMAS["billing"].names)

    facts = spark.createDataFrame([fact(i) for i in (1, 2, 3, 4)], FACT_SCHEMA)
    late, early = date(2023, 1, 2), date(2023, 1, 1)
    claims = [claim(1, 1, late), claim(2, 1, early), claim(3, 2, early), claim(4, 3, None), claim(5, None, late)]
    spark.createDataFrame(claims, SOURCE_SCHEMAS["billing"]).write.parquet(f"{tmp_path}/billing")
    billing = spark.read.parquet(f"{tmp_path}/billing")
    stamp = F.lit(datetime(2023, 2, 1))
    for undated, counts in ((False, {1: 2, 2: 9, 3: 9, 4: 9}), (True, {1: 2, 2: 9, 3: 1, 4: 9})):
        out = inc.late_billing_refresh(facts, billing, stamp, include_undated=undated)
        rows = {r["encounter_id"]: r for r in out.collect()}
        assert {i: r["billing_count"] for i, r in rows.items()} == counts
        assert {i for i, r in rows.items() if r["last_updated"]} == {i for i, n in counts.items() if n != 9}
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [billing_id") == 1
