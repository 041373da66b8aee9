"""Provider versions and late claims, each against a loop over rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from wardstar.operators.dimensions import dim_provider
from wardstar.operators.incremental import late_billing_refresh, scd2_provider

START = dt.date(2023, 1, 1)
PROVIDER = (
    "provider_id long, first_name string, last_name string, credential string, specialty_id long, department_id long, updated_date date"
)


def test_provider_versions_match_a_replay_change_by_change(spark):
    rnd = random.Random(1)
    places = [None, 1, 2, 3]
    base = [(p, "A", "B", "MD", rnd.choice(places), rnd.choice(places), START) for p in range(1, 25)]
    days = sorted(START + dt.timedelta(rnd.randrange(1, 200)) for _ in range(150))
    changes = [
        (i, rnd.randrange(1, 32), "A", "B", rnd.choice(["MD", "DO"]), rnd.choice(places), rnd.choice(places), day)
        for i, day in enumerate(days)
    ]
    specialties = spark.createDataFrame([(i, f"s{i}", f"c{i}") for i in (1, 2, 3)], "specialty_id long, specialty_name string, specialty_code string")
    departments = spark.createDataFrame([(i, f"d{i}", 1, 1) for i in (1, 2, 3)], "department_id long, department_name string, floor int, capacity int")
    dim = dim_provider(spark.createDataFrame(base, PROVIDER), specialties, departments, str(START))
    feed = spark.createDataFrame([*changes, *changes[::7]], f"change_id long, {PROVIDER}")

    def shown(df):
        columns = ["provider_id", "specialty_id", "department_id", "effective_start_date", "effective_end_date", "is_current"]
        return [list(r) for r in df.select(columns).collect()]

    versions = {row[0]: [row] for row in shown(dim)}
    for _, provider, _, _, _, specialty, department, day in changes:
        known = versions.setdefault(provider, [])
        if known and known[-1][1:3] == [specialty, department]:
            continue
        if known:
            known[-1][4:] = [day, False]
        known.append([provider, specialty, department, day, None, True])
    expected = sorted((row for rows in versions.values() for row in rows), key=str)
    assert sorted(shown(scd2_provider(dim, feed, specialties, departments)), key=str) == expected


def test_late_claims_bill_their_encounter_anew(spark):
    rnd = random.Random(2)
    loaded = dt.date(2024, 1, 1)
    old = Decimal("1.00")
    facts = [(i, loaded + dt.timedelta(i % 3), old, old, 1, None) for i in range(60)]
    money = [None, Decimal("-5.25"), Decimal("10.10"), Decimal("99.99")]
    dates = [None, loaded, loaded + dt.timedelta(1), loaded + dt.timedelta(2), loaded + dt.timedelta(30)]
    claims = [(k, rnd.choice([None, *range(80)]), rnd.choice(money), rnd.choice(money), rnd.choice(dates)) for k in range(150)]
    fact = spark.createDataFrame(
        facts,
        "encounter_id long, load_date date, total_claim_amount decimal(12,2), total_allowed_amount decimal(12,2), "
        "billing_count long, last_updated timestamp_ntz",
    )
    billing = spark.createDataFrame(
        claims, "billing_id long, encounter_id long, claim_amount decimal(12,2), allowed_amount decimal(12,2), claim_date date"
    )
    for undated in (False, True):
        found = {r["encounter_id"]: r for r in late_billing_refresh(fact, billing, F.localtimestamp(), undated).collect()}
        assert len(found) == len(facts)
        for i, day, *_ in facts:
            own = [c for c in claims if c[1] == i]
            late = any(c[4] > day if c[4] else undated for c in own)
            totals = (sum(c[2] or 0 for c in own), sum(c[3] or 0 for c in own), len(own)) if late else (old, old, 1)
            assert tuple(found[i])[2:5] == totals and (found[i]["last_updated"] is not None) == late
