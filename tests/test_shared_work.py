"""Work that several later steps use is done once. All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.test_plans import plan_text
from wardstar.operators.facts import bridge_diagnoses, bridge_procedures
from wardstar.plans.models import readmission_risk_model
from wardstar.schemas import SOURCE_SCHEMAS


def test_bridge_links_are_shuffled_once_for_numbering_and_rows(spark, tmp_path):
    fact = spark.createDataFrame([(i, i + 100) for i in range(1, 6)], "encounter_id long, encounter_key long")
    for build, code, third in ((bridge_diagnoses, "diagnosis", "diagnosis_sequence int"),
                               (bridge_procedures, "procedure", "procedure_date date")):
        # Encounter 9 is not loaded, code 8 is unknown, and a link comes twice.
        links = [(1, 1), (1, 1), (1, 2), (3, 2), (5, 8), (9, 1), (None, 1), (5, None), (5, 1)]
        spark.createDataFrame([(*x, None) for x in links], f"encounter_id long, {code}_id long, {third}").write.parquet(
            f"{tmp_path}/{code}")
        codes = spark.createDataFrame([(1, 11), (2, 12)], f"{code}_id long, {code}_key long")
        bridge = build(spark.read.parquet(f"{tmp_path}/{code}"), fact, codes)
        rows = sorted(tuple(r)[:5] for r in bridge.collect())
        assert rows == [(1, 101, 11, 1, 1), (2, 101, 12, 1, 2), (3, 103, 12, 3, 2), (4, 105, 11, 5, 1)]
        plan = plan_text(bridge).split("Initial Plan")[0]
        assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") <= 1
        assert "ReusedExchange" in plan


def test_risk_model_computes_its_features_once(spark):
    def table(name, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in SOURCE_SCHEMAS[name].names) for r in rows], SOURCE_SCHEMAS[name])

    start = datetime(2024, 1, 1, 8)
    stays = [
        {"encounter_id": i, "patient_id": i % 4, "encounter_type": "Inpatient", "department_id": 1, "provider_id": 1,
         "encounter_date": start + timedelta(days=i * (5 if i % 4 else 20)),
         "discharge_date": start + timedelta(days=i * (5 if i % 4 else 20) + 1)}
        for i in range(1, 41)
    ]
    scored = readmission_risk_model({
        "encounters": table("encounters", [s | {"updated_date": start.date()} for s in stays]),
        "patients": table("patients", [{"patient_id": i, "updated_date": start.date()} for i in range(4)]),
        "providers": table("providers", [{"provider_id": 1, "specialty_id": 1, "updated_date": start.date()}]),
        "specialties": table("specialties", [{"specialty_id": 1, "specialty_name": "Cardiology"}]),
        "billing": table("billing", [{"billing_id": 1, "encounter_id": 1}]),
    })
    assert scored.count() == 40
    assert "Join" not in plan_text(scored)
