"""Streaming jobs over small made-up trip files arriving in two waves."""

import os
import tempfile

from pyspark.sql import functions as F

from clock import ts
from strata.operators import conform, rollups
from strata.sources.raw import TRIP_SOURCE_SCHEMA
from strata.streaming import trips as streams


def _record(month, vendor, start, end, total=10.0, zone=5):
    return (vendor, ts(start), ts(end), 1.0, 1.5, 1.0, "N", zone, 7, 1, total - 2, 0.5, 0.5, 1.0, 0.0, 0.0,
            total, 0.0, None, month)


JAN = [
    _record("2024-01", 1, "2024-01-05 10:00", "2024-01-05 10:12"),
    _record("2024-01", 1, "2024-01-05 10:00", "2024-01-05 10:12"),  # repeat
    _record("2024-01", None, "2024-01-06 11:00", "2024-01-06 11:30", total=float("nan")),
    _record("2024-01", 2, "2024-01-06 12:00", "2024-01-06 11:30"),  # invalid
]
FEB = [
    _record("2024-02", 1, "2024-02-01 09:00", "2024-02-01 09:10", total=7.5),
    _record("2024-02", None, "2024-01-06 11:00", "2024-01-06 11:30", total=3.0),  # same trip as in January
    _record("2024-02", None, "2024-01-06 11:00", "2024-01-06 11:30", total=3.0),
]


def _deliver(spark, landing, rows, name):
    # Files land in one folder per file month, as a partitioned layout.
    spark.createDataFrame(rows, TRIP_SOURCE_SCHEMA).coalesce(1).write.mode("append").partitionBy("file_month").parquet(landing)


def _waves(spark, start):
    landing = tempfile.mkdtemp(prefix="landing-")
    _deliver(spark, landing, JAN, "jan")
    start(landing).awaitTermination()
    _deliver(spark, landing, FEB, "feb")
    start(landing).awaitTermination()
    start(landing).awaitTermination()  # restart with nothing new


def _batch_bronze(spark):
    rows = spark.createDataFrame(JAN + FEB, TRIP_SOURCE_SCHEMA)
    return conform.to_bronze(rows, "u", "r", F.col("file_month"))


def test_bronze_stream_lands_every_record_once(spark):
    out, ckpt = tempfile.mkdtemp(prefix="bronze-"), tempfile.mkdtemp(prefix="ckpt-")
    _waves(spark, lambda landing: streams.start_bronze_ingest(spark, landing, os.path.join(out, "t"), ckpt, "s", 1))
    got = {r[0]: r[1] for r in spark.read.parquet(os.path.join(out, "t")).groupBy("_partition_month").count().collect()}
    assert got == {"2024-01": 4, "2024-02": 3}
    uris = {r[0] for r in spark.read.parquet(os.path.join(out, "t")).select("_source_uri").collect()}
    assert len(uris) == 2


def test_dedup_stream_matches_batch_key_set(spark):
    out, ckpt = tempfile.mkdtemp(prefix="dedup-"), tempfile.mkdtemp(prefix="ckpt-")
    _waves(spark, lambda landing: streams.start_dedup(spark, landing, os.path.join(out, "t"), ckpt, 1))
    keys = conform.TRIP_KEY + ["_partition_month"]
    streamed = sorted(map(repr, (tuple(r) for r in spark.read.parquet(os.path.join(out, "t")).select(*keys).collect())))
    batch = conform.deduplicate_trips(conform.filter_valid_trips(conform.cast_trip_columns(_batch_bronze(spark))))
    assert streamed == sorted(map(repr, (tuple(r) for r in batch.select(*keys).collect())))


def test_running_revenue_matches_batch(spark):
    out, ckpt = tempfile.mkdtemp(prefix="rev-"), tempfile.mkdtemp(prefix="ckpt-")
    _waves(spark, lambda landing: streams.start_running_revenue(spark, landing, os.path.join(out, "t"), ckpt, 1))
    got = {(r[0], r[1]): (r[2], r[3]) for r in streams.latest_running_revenue(spark, os.path.join(out, "t")).collect()}
    valid = conform.filter_valid_trips(conform.cast_trip_columns(_batch_bronze(spark)))
    want = {(r["pickup_location_id"], r["_partition_month"]): (r["trip_count"], r["total_revenue"])
            for r in rollups.zone_revenue(valid).collect()}
    assert got.keys() == want.keys()
    for k, (n, rev) in got.items():
        assert n == want[k][0]
        assert repr(rev) == repr(want[k][1])


def test_hourly_windows_use_wall_clock_hours(spark):
    out, ckpt = tempfile.mkdtemp(prefix="hourly-"), tempfile.mkdtemp(prefix="ckpt-")
    _waves(spark, lambda landing: streams.start_hourly_pickups(spark, landing, os.path.join(out, "t"), ckpt, 1))
    rows = spark.read.parquet(os.path.join(out, "t")).collect()
    for r in rows:
        assert r["window_start"].minute == 0 and (r["window_end"] - r["window_start"]).seconds == 3600


def test_dedup_with_bounded_state_keeps_the_same_keys_when_nothing_is_that_late(spark):
    out, ckpt = tempfile.mkdtemp(prefix="dedup-"), tempfile.mkdtemp(prefix="ckpt-")
    _waves(spark, lambda landing: streams.start_dedup(spark, landing, os.path.join(out, "t"), ckpt, 1, forget_after="3650 days"))
    keys = conform.TRIP_KEY + ["_partition_month"]
    streamed = sorted(map(repr, (tuple(r) for r in spark.read.parquet(os.path.join(out, "t")).select(*keys).collect())))
    batch = conform.deduplicate_trips(conform.filter_valid_trips(conform.cast_trip_columns(_batch_bronze(spark))))
    assert streamed == sorted(map(repr, (tuple(r) for r in batch.select(*keys).collect())))


def test_dedup_keeps_its_keys_on_disk_and_leaves_the_session_as_it_was(spark):
    landing, out, ckpt = (tempfile.mkdtemp(prefix="dedup-") for _ in range(3))
    _deliver(spark, landing, JAN, "jan")
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = streams.start_dedup(spark, landing, os.path.join(out, "t"), ckpt)
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.recentProgress[0].stateOperators[0].customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_dedup_goes_on_from_keys_that_were_kept_in_memory(spark):
    landing, out, ckpt = (tempfile.mkdtemp(prefix="dedup-") for _ in range(3))
    _deliver(spark, landing, JAN, "jan")
    rows = streams.dedup_stream(streams.read_arriving_trips(spark, landing))
    earlier = rows.writeStream.format("parquet").option("path", os.path.join(out, "t")).option("checkpointLocation", ckpt)
    earlier.trigger(availableNow=True).start().awaitTermination()
    _deliver(spark, landing, JAN + FEB, "feb")
    streams.start_dedup(spark, landing, os.path.join(out, "t"), ckpt).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "t")).groupBy("_partition_month").count().collect()
    assert {r[0]: r[1] for r in got} == {"2024-01": 2, "2024-02": 2}
