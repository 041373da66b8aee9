"""Operators against brute-force Python versions on small rows built here,
including odd rows: nulls, ties, overlaps, inversions and repeated keys."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardstar.functions.asof import nearest_point
from wardstar.functions.graph import connected_components
from wardstar.functions.keys import assign_surrogate_keys
from wardstar.functions.numeric import percent_half_up, ratio_half_up
from wardstar.operators.readmission import previous_discharge, readmission_episodes, readmission_flag
from wardstar.plans.normalized import readmissions_normalized
from wardstar.plans.reports import daily_inpatient_census
from wardstar.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def encounters_df(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["encounters"])


def random_encounters(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        patient = rnd.choice([1, 1, 1, 2, 3, 4, None])  # patient 1 is deliberately busy
        start = T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 200))
        kind = rnd.choice(["Inpatient", "Inpatient", "ER", "Outpatient", "inpatient", None])
        r = rnd.random()
        if r < 0.1:
            end = None
        elif r < 0.15:
            end = start - dt.timedelta(hours=rnd.randrange(1, 48))  # discharged before admission
        elif r < 0.25:
            end = start  # discharged at the instant of admission
        else:
            end = start + dt.timedelta(hours=rnd.randrange(1, 24 * 40))
        if rnd.random() < 0.05:
            start = None
        rows.append((i, patient, rnd.choice([1, 2, None]), kind, start, end, 1, dt.date(2024, 1, 1)))
    return rows


def brute_previous(rows):
    stays = [r for r in rows if r[3] == "Inpatient" and r[5] is not None]
    out = {}
    for s in stays:
        if s[1] is None or s[4] is None:
            continue
        earlier = [p[5] for p in stays if p[1] == s[1] and p[5] < s[4]]
        prev = max(earlier) if earlier else None
        days = (s[4].date() - prev.date()).days if prev else None
        out[s[0]] = (prev, days)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_previous_discharge_matches_brute_force(spark, seed):
    rows = random_encounters(seed)
    got = {r["encounter_id"]: (r["previous_discharge_date"], r["days_since_last_discharge"])
           for r in previous_discharge(encounters_df(spark, rows)).collect()}
    assert got == brute_previous(rows)


def test_readmission_flag_matches_brute_force(spark):
    rows = random_encounters(7)
    expected = {i: False for i in (r[0] for r in rows)}
    for k, (_, days) in brute_previous(rows).items():
        expected[k] = days is not None and days <= 30
    got = {r["encounter_id"]: r["is_readmission"] for r in readmission_flag(encounters_df(spark, rows)).collect()}
    assert got == expected


def test_nearest_point_forward_and_inclusive(spark):
    rnd = random.Random(5)
    probes = [(i, rnd.choice([1, 2, None]), rnd.randrange(0, 50)) for i in range(60)]
    points = [(rnd.choice([1, 2]), rnd.choice([rnd.randrange(0, 50), None])) for _ in range(40)]
    base = dt.datetime(2024, 3, 1)

    def ts(h):
        return None if h is None else base + dt.timedelta(hours=h * 7)

    pdf = spark.createDataFrame([(i, k, ts(h)) for i, k, h in probes], "id long, k long, t timestamp_ntz")
    qdf = spark.createDataFrame([(k, ts(h)) for k, h in points], "k long, t2 timestamp_ntz")
    for direction, strict in [("forward", True), ("backward", False), ("forward", False)]:
        got = {r["id"]: r["hit"] for r in nearest_point(pdf, qdf, ["k"], "t", "t2", "hit", direction, strict).collect()}
        for i, k, h in probes:
            cands = [ts(q) for kk, q in points if kk == k and q is not None and k is not None]
            t = ts(h)
            if direction == "forward":
                ok = [c for c in cands if (c > t if strict else c >= t)]
                want = min(ok) if ok else None
            else:
                ok = [c for c in cands if (c < t if strict else c <= t)]
                want = max(ok) if ok else None
            assert got[i] == want, (direction, strict, i)


def edge_case_encounters():
    """The ten stays with known answers (dates in 2024)."""
    def t(m, d, h, mi=0):
        return dt.datetime(2024, m, d, h, mi)

    spec = {"Cardiology": 1, "Neurology": 2}
    rows = [
        (1, 1, "Cardiology", "Inpatient", t(1, 1, 8), t(1, 5, 10)),
        (2, 1, "Neurology", "Inpatient", t(2, 4, 18), t(2, 6, 9)),
        (3, 1, "Cardiology", "Inpatient", t(3, 8, 9), t(3, 9, 9)),
        (4, 2, "Cardiology", "Inpatient", t(1, 10, 8), t(1, 12, 12)),
        (5, 2, "Cardiology", "Inpatient", t(1, 12, 12), t(1, 13, 1)),
        (6, 2, "Neurology", "ER", t(1, 20, 23), t(1, 21, 1)),
        (7, 2, "Cardiology", "Inpatient", t(1, 25, 8), None),
        (8, 3, "Cardiology", "Inpatient", t(1, 1, 8), t(3, 1, 8)),
        (9, 3, "Neurology", "Inpatient", t(1, 10, 8), t(1, 11, 8)),
        (10, 3, "Cardiology", "Inpatient", t(3, 1, 20), t(3, 2, 8)),
    ]
    return [(i, p, spec[s], kind, a, b, 1, dt.date(2024, 3, 3)) for i, p, s, kind, a, b in rows]


def test_edge_cases_with_known_answers(spark):
    enc = encounters_df(spark, edge_case_encounters())
    prev = {r["encounter_id"]: r["days_since_last_discharge"] for r in previous_discharge(enc).collect()}
    assert prev == {1: None, 2: 30, 3: 31, 4: None, 5: None, 8: None, 9: None, 10: 0}
    flags = {r["encounter_id"]: r["is_readmission"] for r in readmission_flag(enc).collect()}
    assert {k for k, v in flags.items() if v} == {2, 10}

    providers = spark.createDataFrame([(1, "a", "b", "MD", 1, 1, None), (2, "c", "d", "MD", 2, 1, None)],
                                      SOURCE_SCHEMAS["providers"])
    specialties = spark.createDataFrame([(1, "Cardiology", "C"), (2, "Neurology", "N")],
                                        SOURCE_SCHEMAS["specialties"])
    n3 = {r["specialty_name"]: r["readmissions"] for r in readmissions_normalized(enc, providers, specialties).collect()}
    assert n3 == {"Cardiology": 3, "Neurology": 2}


def test_episodes_link_through_shared_discharges(spark):
    enc = encounters_df(spark, edge_case_encounters())
    ep = {r["encounter_id"]: (r["episode_id"], r["episode_size"], r["position"])
          for r in readmission_episodes(enc).collect()}
    assert ep[1] == (1, 2, 1) and ep[2] == (1, 2, 2)
    assert ep[8] == (8, 2, 1) and ep[10] == (8, 2, 2)
    assert ep[3] == (3, 1, 1) and ep[9] == (9, 1, 1)


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    ids = rnd.sample(range(1, 10**9), 3000) + [None, 42, 42]
    df = spark.createDataFrame([(i, rnd.random()) for i in ids], "id long, x double")
    expected = sorted(ids, key=lambda v: (v is None, v or 0))
    for parts in (1, 7):
        keyed = assign_surrogate_keys(df.repartition(parts), ["id", "x"], "k", offset=100, buckets=16)
        got = [r["id"] for r in keyed.orderBy("k").collect()]
        keys = [r["k"] for r in keyed.orderBy("k").collect()]
        assert got == expected and keys == list(range(101, 101 + len(ids)))


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_connected_components_match_union_find(spark):
    # Hundreds of small random graphs side by side, plus a chain whose ids
    # rise and fall along it and a long path.
    rnd = random.Random(11)
    edges = [(5, 5), (7, None), (1, 4), (4, 5), (5, 6), (6, 3)]
    edges += [(100 + i, 101 + i) for i in range(150)]
    vertices = list(range(10)) + list(range(100, 251))
    for g in range(800):
        base = 1000 + 10 * g
        vertices += range(base, base + 8)
        edges += [(base + rnd.randrange(8), base + rnd.randrange(8)) for _ in range(rnd.randrange(3, 9))]
    vdf = spark.createDataFrame([(v,) for v in vertices], "id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = connected_components(vdf, edf).collect()
    assert len(got) == len(vertices)
    assert {r["id"]: r["component"] for r in got} == union_find(vertices, edges)


def test_daily_census_matches_day_by_day_count(spark):
    rows = random_encounters(9, 300)
    enc = encounters_df(spark, rows)
    deps = spark.createDataFrame([(1, "Ward", 1, 3)], SOURCE_SCHEMAS["departments"])
    got = {(r["department_id"], r["census_date"]): (r["census"], r["over_capacity"])
           for r in daily_inpatient_census(enc, deps).collect()}
    expected = {}
    for r in rows:
        if r[3] != "Inpatient" or r[5] is None or r[4] is None or r[1] is None or r[5] < r[4]:
            continue
        day = r[4].date() + dt.timedelta(days=1)
        while dt.datetime.combine(day, dt.time()) <= r[5]:
            expected[(1, day)] = expected.get((1, day), 0) + 1
            day += dt.timedelta(days=1)
    assert got == {k: (v, v > 3) for k, v in expected.items()}


def test_half_up_ratios_are_exact(spark):
    cases = [(1, 8), (1, 3), (2, 3), (5, 6), (125, 1000), (-1, 8), (0, 5), (7, 0)]
    df = spark.createDataFrame([(a, b) for a, b in cases], "a long, b long")
    out = df.select(percent_half_up(F.col("a"), F.col("b")).alias("p"),
                    ratio_half_up(F.col("a").cast("decimal(22,2)"), F.col("b"), 6, 16).alias("r")).collect()
    for (a, b), row in zip(cases, out):
        if b == 0:
            assert row["p"] is None
            continue
        exact = Decimal(100 * a) / Decimal(b)
        want = exact.copy_abs().quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert row["p"] == (want if a >= 0 else -want)


def _pair_rows(seed: int, hours: int):
    """Stays and visits around window edges: visits exactly at a discharge,
    one microsecond either side of it and of the window's end, before 1970,
    with null patients, unknown providers and repeated rows."""
    rnd = random.Random(seed)
    window = dt.timedelta(hours=hours)
    micro = dt.timedelta(microseconds=1)
    rows = []
    next_id = 0
    for _ in range(60):
        patient = rnd.choice([1, 1, 1, 2, 3, None])
        base = rnd.choice([dt.datetime(1969, 12, 31, 23), T0, dt.datetime(2024, 2, 29)])
        discharge = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 90))
        rows.append((next_id, patient, rnd.choice([1, 2]), "Inpatient",
                     discharge - dt.timedelta(hours=rnd.randrange(0, 72)), discharge, 1, dt.date(2024, 1, 1)))
        next_id += 1
        for offset in rnd.sample([dt.timedelta(0), micro, -micro, window, window + micro, window - micro,
                                  dt.timedelta(minutes=rnd.randrange(1, 60 * hours))], 3):
            visit = (next_id, patient if rnd.random() < 0.9 else rnd.choice([1, 2, 3]),
                     rnd.choice([1, 2, 3, None]), rnd.choice(["ER", "Outpatient", "Inpatient"]),
                     discharge + offset, None, 1, dt.date(2024, 1, 1))
            rows.append(visit)
            next_id += 1
            if rnd.random() < 0.1:
                rows.append(visit)  # a repeated row
    return rows


@pytest.mark.parametrize("seed,hours", [(1, 720), (2, 720), (3, 5), (4, 1), (5, 30)])
def test_readmission_pairs_match_brute_force(spark, seed, hours):
    from wardstar.plans.normalized import readmission_pairs

    rows = _pair_rows(seed, hours)
    specialty_of_provider = {1: 1, 2: 2}  # provider 3 names a specialty not in the table
    providers = spark.createDataFrame([(1, "a", "b", "MD", 1, 1, None), (2, "c", "d", "MD", 2, 1, None),
                                       (3, "e", "f", "MD", 9, 1, None)], SOURCE_SCHEMAS["providers"])
    specialties = spark.createDataFrame([(1, "Cardiology", "C"), (2, "Neurology", "N")],
                                        SOURCE_SCHEMAS["specialties"])
    window = dt.timedelta(hours=hours)
    expected = set()
    for s in rows:
        if s[3] != "Inpatient" or s[1] is None or s[5] is None:
            continue
        for v in rows:
            if v[1] == s[1] and v[4] is not None and v[2] in specialty_of_provider and s[5] < v[4] <= s[5] + window:
                expected.add((s[0], specialty_of_provider[v[2]]))
    assert expected
    got = readmission_pairs(encounters_df(spark, rows), providers, specialties, hours).collect()
    assert len(got) == len(set(got))
    assert {(r["encounter_id"], r["specialty_id"]) for r in got} == expected
