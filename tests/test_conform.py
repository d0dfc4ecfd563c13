import datetime as dt
import math

from pyspark.sql import functions as F

import frames
from clock import ts
from strata.functions import casting
from strata.operators import conform


def test_filter_then_deduplicate_fixture(spark):
    bronze = frames.bronze(spark)
    valid = conform.filter_valid_trips(conform.cast_trip_columns(bronze))
    assert valid.count() == 4
    totals = {r["total_amount"] for r in conform.deduplicate_trips(valid).collect()}
    assert totals == {27.4, 8.65, 38.2}


def test_deduplicate_is_idempotent(spark):
    once = conform.deduplicate_trips(conform.filter_valid_trips(frames.bronze(spark)))
    twice = conform.deduplicate_trips(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_cast_edge_values(spark):
    df = spark.createDataFrame([(1.9,), (-0.5,), (float("nan"),), (1e12,), (4294967297.0,), (None,), (float("inf"),)], "x double")
    got = [r[0] for r in df.select(casting.to_int("x")).collect()]
    assert got == [1, 0, None, None, None, None, None]


def test_cast_keeps_other_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, "a")], "vendor_id double, passenger_count double, other string")
    out = conform.cast_trip_columns(df)
    assert dict(out.dtypes) == {"vendor_id": "int", "passenger_count": "int", "other": "string"}


def _trip(vendor, start, end, passengers, distance, total, zone=1):
    return (vendor, ts(start), ts(end), zone, 2, passengers, distance, 1.0, total)


def test_filter_bounds(spark):
    rows = [
        _trip(1, "2024-01-01 10:00", "2024-01-01 10:10", 8, 1.0, 5.0),  # 8 passengers kept
        _trip(1, "2024-01-01 10:00", "2024-01-01 10:10", 9, 1.0, 5.0),  # 9 dropped
        _trip(1, "2024-01-01 10:00", "2024-01-01 10:00", 1, 1.0, 5.0),  # pickup == dropoff dropped
        _trip(1, "2024-01-01 10:00", "2024-01-01 10:10", 1, 0.004, 5.0),  # tiny distance kept
        _trip(1, "2024-01-01 10:00", "2024-01-01 10:10", 1, 1.0, float("nan")),  # NaN total kept
        _trip(1, "2024-01-01 10:00", "2024-01-01 10:10", None, 1.0, 5.0),  # null passengers dropped
        _trip(1, "2024-01-01 10:00", None, 1, 1.0, 5.0),  # null dropoff dropped
    ]
    kept = conform.filter_valid_trips(spark.createDataFrame(rows, frames.BRONZE_SCHEMA)).collect()
    assert len(kept) == 3
    assert any(math.isnan(r["total_amount"]) for r in kept)


def test_invalid_copy_never_displaces_valid_one(spark):
    rows = [
        _trip(1, "2024-01-01 10:00", "2024-01-01 10:10", 1, 1.0, 5.0),
        _trip(1, "2024-01-01 10:00", "2024-01-01 10:10", 0, 1.0, 1.0),  # cheaper but invalid
    ]
    df = spark.createDataFrame(rows, frames.BRONZE_SCHEMA)
    out = conform.to_candidate_silver(df.withColumn("_partition_month", F.lit("2024-01"))).collect()
    assert len(out) == 1 and out[0]["total_amount"] == 5.0


def test_survivor_is_smallest_total_and_null_vendor_keys_are_equal(spark):
    rows = [
        _trip(None, "2024-01-01 10:00", "2024-01-01 10:10", 1, 1.0, 6.0),
        _trip(None, "2024-01-01 10:00", "2024-01-01 10:10", 1, 1.0, 5.0),
        _trip(None, "2024-01-01 10:00", "2024-01-01 10:10", 1, 1.0, None),
    ]
    df = spark.createDataFrame(rows, frames.BRONZE_SCHEMA)
    out = conform.deduplicate_trips(df).collect()
    assert len(out) == 1 and out[0]["total_amount"] == 5.0


def test_same_trip_in_two_months_survives_twice(spark):
    rows = [_trip(1, "2024-01-31 23:50", "2024-02-01 00:10", 1, 1.0, 5.0)] * 2
    df = spark.createDataFrame(rows, frames.BRONZE_SCHEMA)
    months = df.limit(1).withColumn("_partition_month", F.lit("2024-01")).unionByName(
        df.limit(1).withColumn("_partition_month", F.lit("2024-02"))
    )
    assert conform.deduplicate_trips(months).count() == 2


def test_deduplicate_without_key_columns_raises(spark):
    import pytest

    with pytest.raises(ValueError):
        conform.deduplicate_trips(spark.createDataFrame([(1,)], "x int"))


def test_lineage_stamps(spark):
    when = dt.datetime(2024, 2, 1, 3, 4, 5)
    # A December pickup delivered in January's file is labeled January.
    raw = spark.createDataFrame([(ts("2023-12-31 23:00"),)], "tpep_pickup_datetime timestamp_ntz")
    out = conform.to_bronze(raw, "/landing/2024-01.parquet", "run-1", "2024-01", when).first()
    assert out["_source_uri"] == "/landing/2024-01.parquet"
    assert out["_run_id"] == "run-1" and out["_partition_month"] == "2024-01"
    assert out["_ingested_at"] == when
    silver = conform.stamp_refine_lineage(
        conform.to_bronze(raw, "u", "r", "2023-12", when), "s-1", "2024-01", when
    ).first()
    assert silver["_partition_month"] == "2024-01" and silver["_run_id"] == "r" and silver["_silver_run_id"] == "s-1"


def test_legacy_text_parsing(spark):
    from strata.plans.conformed import type_legacy_records
    from strata.sources.raw import LEGACY_TRIP_SOURCE_SCHEMA

    texts = [" 3 ", "1.0", "", "x", "NaN", "n/a", "-", "1e12", "4294967297", "١", "0" * 40 + "1", "9" * 320, "+2", "-0.5", "1d"]
    expected_int = [3, 1, None, None, None, None, None, None, None, None, 1, None, 2, 0, None]
    expected_double = [3.0, 1.0, None, None, None, None, None, 1e12, 4294967297.0, None, 1.0, None, 2.0, -0.5, None]
    rows = [(1, None, None, t, t, t, "N", 1, 1, t, t, t, t, t, "2022-07") for t in texts]
    out = type_legacy_records(spark.createDataFrame(rows, LEGACY_TRIP_SOURCE_SCHEMA)).collect()
    assert [r["passenger_count"] for r in out] == expected_int
    assert [r["trip_distance"] for r in out] == expected_double
    assert [r["payment_type"] for r in out][8] == 4294967297
