import math
import random

import numpy as np
from pyspark.sql import functions as F

from clock import ts
from strata.operators import models, sketches

SILVER = ("vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_location_id int, dropoff_location_id int, "
          "_partition_month string, trip_distance double, fare_amount double, total_amount double, payment_type bigint")


def _silver(spark, n=3000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        month = rng.choice(["2024-01", "2024-02", "2024-03"])
        start = ts(f"{month}-{rng.randint(1, 28):02d} {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}")
        minutes = rng.choice([5, 7, 9, 11, 13, 15, 300]) if rng.random() < 0.99 else 0
        end = start + (ts("2024-01-01 00:01") - ts("2024-01-01 00:00")) * minutes
        dist = round(rng.uniform(0.1, 30.0), 2)
        zone = rng.choice([1, 2, 3, 161, 161, 161, None])
        rows.append((rng.choice([1, 2, None]), start, end, zone, rng.randint(1, 30), month, dist,
                     round(3 + 2.5 * dist + rng.uniform(-1, 1), 2), round(5 + 2.5 * dist, 2), rng.choice([1, 2])))
    return rows, spark.createDataFrame(rows, SILVER)


def test_fare_fit_matches_numpy(spark):
    rows, df = _silver(spark)
    got = {r["pickup_location_id"]: r for r in models.fare_per_mile_fit(df).collect()}
    for zone in {r[3] for r in rows if r[3] is not None}:
        x = np.array([r[6] for r in rows if r[3] == zone and r[7] > 0 and r[6] <= 100])
        y = np.array([r[7] for r in rows if r[3] == zone and r[7] > 0 and r[6] <= 100])
        slope, intercept = np.polyfit(x, y, 1)
        r2 = 1 - ((y - (slope * x + intercept)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert got[zone]["n"] == len(x)
        assert math.isclose(got[zone]["slope"], slope, rel_tol=1e-9)
        assert math.isclose(got[zone]["intercept"], intercept, rel_tol=1e-9)
        assert math.isclose(got[zone]["r2"], r2, rel_tol=1e-9)


def test_fare_fit_degenerate_groups(spark):
    df = spark.createDataFrame([(None, None, None, 9, None, "2024-01", 2.0, 5.0, 6.0, 1),
                                (None, None, None, 9, None, "2024-01", 2.0, 7.0, 8.0, 1),
                                (None, None, None, 8, None, "2024-01", 2.0, 7.0, 8.0, 1)], SILVER)
    got = {r["pickup_location_id"]: r for r in models.fare_per_mile_fit(df).collect()}
    assert got[9]["slope"] is None and got[9]["r2"] is None and got[8]["n"] == 1 and got[8]["slope"] is None


def test_sample_is_reproducible_and_near_rate(spark):
    _, df = _silver(spark, n=20000, seed=2)
    a = models.stratified_trip_sample(df, 0.01, seed=7)
    b = models.stratified_trip_sample(df.repartition(7), 0.01, seed=7)
    key = ["vendor_id", "pickup_ts", "dropoff_ts", "pickup_location_id", "dropoff_location_id", "_partition_month", "trip_distance"]
    assert sorted(map(repr, a.select(*key).collect())) == sorted(map(repr, b.select(*key).collect()))
    for month, n in {r[0]: r[1] for r in df.groupBy("_partition_month").count().collect()}.items():
        k = a.where(F.col("_partition_month") == month).count()
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_distinct_pairs_within_five_percent(spark):
    rows, df = _silver(spark, n=20000, seed=3)
    got = {r["_partition_month"]: r["approx_pairs"] for r in sketches.approx_distinct_od_pairs(df).collect()}
    for month in got:
        exact = len({(r[3], r[4]) for r in rows if r[5] == month and r[3] is not None and r[4] is not None})
        assert abs(got[month] - exact) <= 0.05 * exact


def test_deciles_within_rank_bound(spark):
    rows, df = _silver(spark, n=5000, seed=4)
    got = sketches.approx_duration_deciles(df).collect()
    assert len(got) == 27
    for r in got:
        values = sorted(round((d[2] - d[1]).total_seconds() / 60, 1) for d in rows if d[5] == r["_partition_month"])
        n = len(values)
        k = next(i for i, v in enumerate(values, 1) if i * 10 >= round(r["q"] * 10) * n)
        ranks = [i for i, v in enumerate(values, 1) if v == r["minutes"]]
        assert min(abs(i - k) for i in ranks) <= math.ceil(n / 1000)


def test_forecast_is_mean_of_three_previous_months(spark):
    rows, df = _silver(spark, n=3000, seed=5)
    got = models.zone_demand_forecast(df).where("pickup_location_id = 161 AND hour = 10").collect()
    counts = {}
    for r in rows:
        if r[3] == 161 and r[1].hour == 10:
            counts[r[5]] = counts.get(r[5], 0) + 1
    by_month = {r["forecast_month"]: r for r in got}
    assert set(by_month) == {"2024-02", "2024-03", "2024-04"}
    assert by_month["2024-04"]["forecast_trips"] == sum(counts.get(m, 0) for m in ["2024-01", "2024-02", "2024-03"]) / 3
    assert by_month["2024-04"]["actual_trips"] is None
    assert by_month["2024-03"]["actual_trips"] == counts.get("2024-03", 0)


def test_forecast_leaves_absent_months_out(spark):
    # Two trips in January, four in February, none delivered in March, six in April; zone 2 starts in April.
    trips = [("2024-01", 1)] * 2 + [("2024-02", 1)] * 4 + [("2024-04", 1)] * 6 + [("2024-04", 2)]
    rows = [(zone, ts(f"{month}-05 10:00"), month) for month, zone in trips]
    df = spark.createDataFrame(rows, "pickup_location_id int, pickup_ts timestamp_ntz, _partition_month string")
    got = {(r[0], r["forecast_month"]): (r["forecast_trips"], r["actual_trips"]) for r in models.zone_demand_forecast(df).collect()}
    assert got == {
        (1, "2024-02"): (2.0, 4),
        (1, "2024-04"): (3.0, 6),
        (1, "2024-05"): (5.0, None),
        (2, "2024-04"): (0.0, 1),
        (2, "2024-05"): (0.5, None),
    }


def test_forecast_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "pickup_location_id int, pickup_ts timestamp_ntz, _partition_month string")
    assert models.zone_demand_forecast(df).count() == 0


def test_clusters_refine_until_they_stop_changing(spark):
    _, df = _silver(spark, n=3000, seed=6)
    few, many = (models.zone_profile_clusters(df, k=2, rounds=n).collect() for n in (1, 100))
    assert sorted(map(repr, few)) == sorted(map(repr, many))


def test_clusters_cover_every_zone(spark):
    _, df = _silver(spark, n=3000, seed=6)
    got = models.zone_profile_clusters(df, k=2).collect()
    assert {r["pickup_location_id"] for r in got} == {1, 2, 3, 161}
    assert all(abs(sum(r["profile"]) - 1) < 1e-9 for r in got)
