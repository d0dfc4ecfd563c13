import math
import random

import pytest
from pyspark.sql import functions as F

import frames
from clock import ts
from strata.functions.durations import duration_minutes
from strata.functions.money import cent_mean, cent_sum
from strata.operators import rollups


def test_gold_fixture_values(spark):
    silver = frames.silver(spark)
    revenue = {r["pickup_location_id"]: tuple(r)[2:] for r in rollups.zone_revenue(silver).collect()}
    assert revenue == {41: (3, 48.75, 16.25, 2.75), 203: (1, 8.65, 8.65, 0.9)}
    for percentiles in (rollups.zone_duration_percentiles, rollups.zone_duration_percentiles_exact):
        minutes = {r["pickup_location_id"]: (r["p50_minutes"], r["p75_minutes"], r["p95_minutes"]) for r in percentiles(silver).collect()}
        assert minutes == {41: (11.0, 24.0, 24.0), 203: (9.0, 9.0, 9.0)}


@pytest.mark.parametrize("revenue", [rollups.zone_revenue, rollups.gold_rollup])
@pytest.mark.parametrize("totals, want", [([1e17, 5.0], 1e17 + 5.0), ([math.inf, 5.0], math.inf), ([-math.inf, 2.0, None], -math.inf), ([-1e300], -1e300)])
def test_no_amount_leaves_the_revenue(spark, revenue, totals, want):
    # Trips of several lengths: gold adds up the revenue of each length.
    rows = [(1, t, 1.0, ts("2023-05-01 10:00"), ts(f"2023-05-01 10:0{i + 1}"), "2023-05") for i, t in enumerate(totals)]
    df = spark.createDataFrame(rows, "pickup_location_id int, total_amount double, trip_distance double, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, _partition_month string")
    row = revenue(df).first()
    assert row["total_revenue"] == want
    assert row["avg_revenue"] == want / sum(t is not None for t in totals)


def test_duration_cuts_each_timestamp_to_whole_seconds(spark):
    for kind in ("timestamp_ntz", "timestamp"):
        df = spark.createDataFrame(
            [(ts("2024-01-01 00:00:00.9"), ts("2024-01-01 00:00:03.1")), (ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:09")),
             (ts("2024-01-01 00:10:00"), ts("2024-01-01 00:00:00")), (None, ts("2024-01-01 00:00:00"))],
            f"a {kind}, b {kind}",
        )
        got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
        assert got == [0.1, 0.2, -10.0, None]


def test_cent_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.00,), (1.01,)], "x double")
    row = df.agg(cent_mean("x").alias("m"), cent_sum("x").alias("s")).first()
    assert row["m"] == 1.01 and row["s"] == 2.01
    neg = spark.createDataFrame([(-1.00,), (-1.01,)], "x double").agg(cent_mean("x")).first()[0]
    assert neg == -1.01


def test_nan_total_makes_group_revenue_nan(spark):
    df = spark.createDataFrame([(1, float("nan"), 1.0, "2024-01"), (1, 2.0, 1.0, "2024-01")],
                               "pickup_location_id int, total_amount double, trip_distance double, _partition_month string")
    row = rollups.zone_revenue(df).first()
    assert math.isnan(row["total_revenue"]) and math.isnan(row["avg_revenue"]) and row["avg_distance_miles"] == 1.0


def test_null_zone_is_its_own_group(spark):
    df = frames.silver(spark).unionByName(
        spark.createDataFrame([(None, ts("2024-01-02 10:00"), ts("2024-01-02 10:30"), 3.0, 1.0, "2024-01")], frames.SILVER_SCHEMA)
    )
    zones = {r["pickup_location_id"] for r in rollups.zone_revenue(df).collect()}
    assert None in zones


def _exact(values, p_num, p_den):
    s = sorted(values)
    n = len(s)
    for i, v in enumerate(s, start=1):
        if i * p_den >= p_num * n:
            return v


def test_discrete_quantiles_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in range(6):
        n = rng.choice([1, 2, 3, 10, 20, 101])
        rows += [(g, float(rng.randint(0, 40)) / 2) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in rollups.discrete_quantiles(df, ["g"], "v", rollups.DURATION_PERCENTILES).collect()}
    for g in {r[0] for r in rows}:
        values = [v for gg, v in rows if gg == g]
        for name, num, den in rollups.DURATION_PERCENTILES:
            assert got[g][name] == _exact(values, num, den)


def test_approx_percentiles_within_rank_bound(spark):
    rng = random.Random(5)
    values = [float(rng.randint(0, 3000)) / 10 for _ in range(30000)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, d double")
    probs = F.array(F.lit(0.5), F.lit(0.75), F.lit(0.95))
    got = df.groupBy("g").agg(F.percentile_approx("d", probs, 10000).alias("p")).first()["p"]
    s = sorted(values)
    n = len(s)
    bound = math.ceil(n / 10000)
    for value, (num, den) in zip(got, [(50, 100), (75, 100), (95, 100)]):
        exact = _exact(values, num, den)
        exact_rank = s.index(exact) + 1
        lo = s.index(value) + 1
        hi = n - s[::-1].index(value)
        assert min(abs(r - exact_rank) for r in (lo, hi)) <= bound or lo <= exact_rank <= hi


def test_row_accounting(spark):
    bronze = frames.bronze(spark).withColumn("_partition_month", F.lit("2024-01"))
    out = rollups.row_accounting(bronze).first()
    assert (out["rows_in"], out["rows_valid"], out["rows_out"], out["rows_dropped"]) == (8, 4, 3, 5)
    assert out["pct_dropped"] == 62.5


def test_approx_method_agrees_on_small_groups(spark):
    silver = frames.silver(spark)
    exact = sorted(map(repr, rollups.zone_duration_percentiles(silver).collect()))
    approx = sorted(map(repr, rollups.zone_duration_percentiles(silver, method="approx").collect()))
    assert exact == approx
