"""Follow-up reports against plain Python over rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from wardstar.plans.follow_up import (
    monthly_patient_sketches,
    outstanding_claims_estimate,
    patient_retention_by_quarter,
    time_to_readmission,
)

ENCOUNTER = (
    "encounter_id long, patient_id long, provider_id long, encounter_type string, "
    "encounter_date timestamp_ntz, discharge_date timestamp_ntz, department_id long"
)


def made_up_encounters(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * rnd.randrange(1200))
        end = rnd.choice([None, start + dt.timedelta(hours=9 * rnd.randrange(-1, 60))] + [start + dt.timedelta(days=3)] * 3)
        kind = rnd.choice(["Inpatient"] * 4 + ["ER", None])
        rows.append((i, rnd.choice([None, *range(n // 6)]), rnd.randrange(5), kind, start, end, rnd.randrange(3)))
    return rows


def test_share_without_readmission_matches_plain_python(spark):
    rows = made_up_encounters(700, 1)
    known = {"patients": ("patient_id", range(1, 110)), "specialties": ("specialty_id", range(3)), "departments": ("department_id", range(2))}
    tables = {t: spark.createDataFrame([(i,) for i in ids], f"{c} long") for t, (c, ids) in known.items()}
    tables["providers"] = spark.createDataFrame([(p, p % 4) for p in range(5)], "provider_id long, specialty_id long")
    found = time_to_readmission(spark.createDataFrame(rows, ENCOUNTER), **tables).collect()

    stays = [r for r in rows if r[3] == "Inpatient" and r[1] is not None and r[5] and r[5] >= r[4]]
    last, times = max(r[4] for r in rows), {}
    for _, patient, provider, _, _, end, department in stays:
        if patient in range(1, 110) and provider % 4 < 3 and department < 2:
            back = min((s[4] for s in stays if s[1] == patient and s[4] > end), default=None)
            day = ((back or last).date() - end.date()).days
            if day >= 0:
                times.setdefault(provider % 4, []).append((day, back is not None))
    expected = {}
    for specialty, seen in times.items():
        share = 1.0
        for day in sorted({d for d, back in seen if back}):
            at_risk, returned = sum(d >= day for d, _ in seen), sum(d == day and back for d, back in seen)
            share *= 1 - returned / at_risk
            expected[specialty, day] = (at_risk, returned, pytest.approx(share))
    assert {(r["specialty_id"], r["day"]): tuple(r)[2:] for r in found} == expected and len(expected) > 50


def test_returning_patients_from_monthly_summaries(spark):
    rows = made_up_encounters(9000, 2)
    months = monthly_patient_sketches(spark.createDataFrame(rows, ENCOUNTER))
    seen = {}
    for _, patient, _, _, start, _, _ in rows:
        if patient is not None:
            seen.setdefault((start.year, (start.month - 1) // 3 + 1), []).append(patient)
    found = {r["quarter"]: r for r in patient_retention_by_quarter(months).collect()}
    assert len(found) == len(seen)
    for (year, q), patients in seen.items():
        row, before = found[f"{year}-Q{q}"], set(seen.get((year, q - 1) if q > 1 else (year - 1, 4), []))
        assert row["encounters"] == len(patients)
        assert row["patients"] == pytest.approx(len(set(patients)), rel=0.05)
        assert abs(row["returning_patients"] - len(before & set(patients))) <= 0.05 * len(before | set(patients))


def test_claims_to_come_match_a_plain_chain_ladder(spark):
    rnd = random.Random(3)
    encounters = made_up_encounters(400, 3)
    claims = []
    for i in range(1500):
        e = rnd.choice(encounters)
        day = (e[4] + dt.timedelta(rnd.choice([-40, 3, 20, 50, 90, 200]))).date()
        claims.append((i, e[0], rnd.choice([None, Decimal(rnd.randrange(-500, 9000)) / 100]), rnd.choice([day] * 9 + [None])))
    bills = spark.createDataFrame(claims, "billing_id long, encounter_id long, allowed_amount decimal(12,2), claim_date date")
    found = outstanding_claims_estimate(spark.createDataFrame(encounters, ENCOUNTER), bills, "2024-12-01").collect()

    def number(day):
        return day.year * 12 + day.month - 1

    end, start = number(dt.date(2024, 11, 1)), {e[0]: number(e[4]) for e in encounters}
    months = sorted(m for m in set(start.values()) if m <= end)
    paid, later = {}, dict.fromkeys(months, 0)
    for _, encounter, allowed, day in claims:
        m = start[encounter]
        if day and m <= end:
            if number(day) > end:
                later[m] += allowed or 0
            else:
                lag = max(0, number(day) - m)
                paid[m, lag] = paid.get((m, lag), 0) + (allowed or 0)

    def total(m, k):
        return sum(v for (month, lag), v in paid.items() if month == m and lag <= k)

    def factor(k):
        old = [m for m in months if m <= end - k - 1]
        base = sum(total(m, k) for m in old)
        return float(sum(total(m, k + 1) for m in old)) / float(base) if base else 1.0

    expected = {}
    for m in months:
        grown = float(total(m, 999))
        for k in range(end - m, 14):
            grown *= factor(k)
        expected[f"{m // 12}-{m % 12 + 1:02}"] = (total(m, 999), pytest.approx(grown), later[m])
    assert {r["admission_month"]: tuple(r)[1:] for r in found} == expected
