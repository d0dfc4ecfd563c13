"""Values that lie exactly at a limit, worked out by hand. All trips are made up."""

import datetime as dt
import math

from pyspark.sql import functions as F

from strata.operators import analytics, models
from strata.streaming import trips


def test_five_deviations_are_no_anomaly_and_a_tenth_more_is(spark):
    """Minutes 10.1, 10.3 (three times), 10.5, 11.3 and 11.4: median 10.3, deviation 0.2, so 11.3 lies at exactly five."""
    start = dt.datetime(2023, 5, 1, 9)
    minutes = [10.1, 10.1, 10.3, 10.3, 10.3, 10.5, 10.5, 11.3, 11.4]
    rows = [(1, start, start + dt.timedelta(seconds=round(60 * m)), 4, i, "2023-05") for i, m in enumerate(minutes)]
    silver = spark.createDataFrame(rows, "vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_location_id int, dropoff_location_id int, _partition_month string")
    for bound in (None, 1):
        found = models.trip_duration_anomalies(silver, groups_bound=bound).collect()
        assert [(r["dropoff_location_id"], r["group_median"], r["mad"], r["score"]) for r in found] == [(8, 10.3, 0.2, 5.5)]


def test_equal_distances_have_no_slope(spark):
    rows = [(1, 0.3, 5.0 + i % 7) for i in range(148)] + [(2, 1.0, 4.1), (2, 3.0, 4.1)]
    silver = spark.createDataFrame(rows, "pickup_location_id int, trip_distance double, fare_amount double").repartition(4)
    fits = {r["pickup_location_id"]: (r["intercept"], r["slope"], r["r2"]) for r in models.fare_per_mile_fit(silver).collect()}
    assert fits[1] == (None, None, None)
    assert math.isclose(fits[2][0], 4.1) and abs(fits[2][1]) < 1e-12 and fits[2][2] is None


def test_first_month_has_no_change_even_if_its_revenue_is_nan(spark):
    rows = [(1, "2023-05", math.nan), (1, "2023-06", 7.0), (1, "2023-07", 9.5)]
    revenue = spark.createDataFrame(rows, "pickup_location_id int, _partition_month string, total_revenue double")
    changes = [r["change"] for r in analytics.zone_revenue_month_over_month(revenue).orderBy("_partition_month").collect()]
    assert changes[0] is None and math.isnan(changes[1]) and changes[2] == 2.5


def test_fares_below_half_a_cent_have_no_tip_rate(spark):
    silver = spark.createDataFrame([(1, "2023-05", 1, 0.004, 1.0)], "pickup_location_id int, _partition_month string, payment_type long, fare_amount double, tip_amount double")
    assert [tuple(r) for r in analytics.tip_rate_by_zone(silver).collect()] == [(1, "2023-05", 1, None)]


def test_a_clock_in_the_future_does_not_close_the_hours_before_it(spark, tmp_path):
    """A pickup of 2099 arrives first; each of three later files holds one hour's pickups."""
    schema = "tpep_pickup_datetime timestamp_ntz, PULocationID int"
    hours = [dt.datetime(2099, 1, 1), *(dt.datetime(2023, 5, 1, h) for h in (8, 9, 15))]
    for i, hour in enumerate(hours):
        rows = [(hour + dt.timedelta(minutes=m), 4) for m in range(3)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"part={i}"))
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
    query = trips.hourly_pickups_stream(arriving).writeStream.format("memory").queryName("hours").outputMode("append")
    query.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    found = spark.table("hours").orderBy("window_start").select(F.hour("window_start"), "pickups").collect()
    assert [tuple(r) for r in found] == [(8, 3), (9, 3)]
