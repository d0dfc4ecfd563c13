"""Approximate and sampling queries on real tables, against exact values computed here."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.functions.durations import duration_minutes
from strata.plans import checks, conformed, derived, rollups, storage


@pytest.fixture(scope="module")
def silver_rows(spark, sf01):
    cols = ["_partition_month", "pickup_location_id", "dropoff_location_id"]
    return [tuple(r) for r in derived.silver_all_months(spark, sf01).select(*cols, duration_minutes().alias("d")).collect()]


def test_distinct_pairs_within_five_percent(spark, sf01, silver_rows):
    exact = defaultdict(set)
    for month, pu, do, _ in silver_rows:
        if pu is not None and do is not None:
            exact[month].add((pu, do))
    for r in rollups.approx_distinct_od_pairs(spark, sf01).collect():
        n = len(exact[r["_partition_month"]])
        assert abs(r["approx_pairs"] - n) <= 0.05 * n


def test_heavy_dropoff_zones_bounds(spark, sf01, silver_rows):
    per_month = Counter(m for m, *_ in silver_rows)
    per_zone = Counter((m, do) for m, _, do, _ in silver_rows if do is not None)
    got = {(r["_partition_month"], r["dropoff_location_id"]): r["approx_trips"] for r in rollups.approx_heavy_dropoff_zones(spark, sf01).collect()}
    for (m, z), c in per_zone.items():
        share = c / per_month[m]
        if share >= 0.05:
            assert (m, z) in got
        if share < 0.04:
            assert (m, z) not in got
    for (m, z), c in got.items():
        assert abs(c - per_zone[(m, z)]) <= 0.01 * per_month[m]


def test_deciles_within_rank_bound(spark, sf01, silver_rows):
    values = defaultdict(list)
    for m, _, _, d in silver_rows:
        values[m].append(d)
    for r in rollups.approx_duration_deciles(spark, sf01).collect():
        s = sorted(values[r["_partition_month"]])
        n = len(s)
        k = round(r["q"] * 10)
        exact_rank = next(i for i in range(1, n + 1) if i * 10 >= k * n)
        ranks = [i for i, v in enumerate(s, 1) if v == r["minutes"]]
        assert min(abs(i - exact_rank) for i in ranks) <= math.ceil(n / 1000)


def test_sample_size_per_month(spark, sf01, silver_rows):
    n = Counter(m for m, *_ in silver_rows)
    got = Counter(r[0] for r in rollups.stratified_trip_sample(spark, sf01).select("_partition_month").collect())
    for m, count in n.items():
        assert abs(got.get(m, 0) - count * 0.01) <= 4 * math.sqrt(count * 0.01 * 0.99) + 1


def test_quarantine_plus_kept_equals_input(spark, sf001):
    held = storage.quarantine_invalid_trips(spark, sf001)
    assert held.where(F.size("reasons") == 0).count() == 0
    kept = conformed.filter_valid_trips(spark, sf001).groupBy("_partition_month").count()
    held_n = held.groupBy("_partition_month").count()
    total = derived.bronze_all_months(spark, sf001).groupBy("_partition_month").count()
    k = {r[0]: r[1] for r in kept.collect()}
    h = {r[0]: r[1] for r in held_n.collect()}
    for m, c in {r[0]: r[1] for r in total.collect()}.items():
        assert k.get(m, 0) + h.get(m, 0) == c


def test_gate_dry_run_agrees_with_backfill_outcome(spark, sf001):
    dry = {r["_partition_month"]: (r["gate_passed"], r["failed_checks"]) for r in checks.gate_dry_run_all_months(spark, sf001).collect()}
    run = {r["month"]: (r["gate_passed"], r["failed_checks"]) for r in storage.backfill_all_months(spark, sf001).collect()}
    assert dry == run
