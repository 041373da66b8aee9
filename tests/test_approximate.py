"""Approximate aggregates stay within their stated bounds of the exact values."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from wardstar import jobs


def _rank_ok(values_sorted, value, q, tolerance=0.01):
    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, value)
    hi = bisect.bisect_right(values_sorted, value) - 1
    target = q * n
    return value in values_sorted[lo:hi + 1] and lo - tolerance * n <= target <= hi + 1 + tolerance * n


def test_unique_patients_within_five_percent(spark, sf001):
    keys = ["encounter_month", "specialty_name", "encounter_type"]
    approx = jobs.approx_unique_patients_monthly(spark, sf001)
    exact = jobs.monthly_encounters_normalized(spark, sf001)
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys]).collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert r["total_encounters"] == r[8]
        exact_n, est = r["unique_patients"], r["approx_unique_patients"]
        if exact_n < 100:
            assert est == exact_n
        else:
            assert abs(est - exact_n) <= 0.05 * exact_n


def test_length_of_stay_quantiles_rank_within_one_percent(spark, sf001):
    fact = jobs.fact_encounters(spark, sf001).where(F.col("is_inpatient") & F.col("discharge_date").isNotNull())
    population = {}
    for r in fact.select("specialty_name", "length_of_stay_days").collect():
        population.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_length_of_stay_quantiles(spark, sf001).collect():
        values = sorted(population[r["specialty_name"]])
        assert r["stays"] == len(values)
        assert _rank_ok(values, r["p50_los_days"], 0.5)
        assert _rank_ok(values, r["p90_los_days"], 0.9)


def test_claim_lag_quantiles_rank_within_one_percent(spark, sf001):
    from wardstar.sources.tables import read_sources

    s = read_sources(spark, sf001, ["billing", "encounters"])
    lags = (
        s["billing"].where(F.col("claim_date").isNotNull())
        .join(s["encounters"].where(F.col("encounter_date").isNotNull()), "encounter_id")
        .select(F.date_format("claim_date", "yyyy-MM").alias("m"),
                F.datediff(F.col("claim_date"), F.to_date("encounter_date")).alias("lag"))
    )
    population = {}
    for r in lags.collect():
        population.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_claim_lag_quantiles(spark, sf001).collect():
        values = sorted(population[r["claim_month"]])
        assert r["claims"] == len(values)
        for q, col in ((0.5, "p50_lag_days"), (0.9, "p90_lag_days"), (0.99, "p99_lag_days")):
            assert _rank_ok(values, r[col], q)


def test_top_code_pairs_bounds(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in jobs.code_pairs_normalized(spark, sf001).collect()}
    total = sum(exact.values())
    top = jobs.approx_top_code_pairs(spark, sf001).collect()
    assert len(top) == 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    returned = {(r[0], r[1]) for r in top}
    for pair, count in exact.items():
        if count > 0.01 * total:
            assert pair in returned
    for r in top:
        assert abs(r["approx_count"] - exact[(r[0], r[1])]) <= 0.01 * total
        assert exact[(r[0], r[1])] >= twentieth - 0.01 * total
