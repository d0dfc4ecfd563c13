"""Plan shapes the design relies on: pushdown, pruning, map-side reduction, bounded broadcasts."""

import tempfile
import uuid

import frames
from strata.operators import conform, rollups
from strata.plans import derived
from strata.sources import tables
from strata.sources.tables import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_reduces_hot_keys_before_the_shuffle(spark):
    plan = _plan(conform.deduplicate_trips(frames.bronze(spark)))
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:], plan


def test_all_month_silver_filters_at_the_scan_and_broadcasts_months(spark, sf001):
    plan = _plan(derived.silver_all_months(spark, sf001))
    assert "PushedFilters: [IsNotNull(passenger_count)" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_reports_read_only_the_columns_they_need(spark, sf001):
    from strata.plans.rollups import zone_revenue

    plan = _plan(zone_revenue(spark, sf001))
    assert "tpep_pickup_datetime" in plan and "tolls_amount" not in plan and "store_and_fwd_flag" not in plan


def test_gold_reads_one_partition_and_few_columns(spark):
    from pyspark.sql import functions as F

    wh = Warehouse(root=tempfile.mkdtemp(prefix="wh-"), namespace=f"p_{uuid.uuid4().hex[:8]}")
    silver = frames.silver(spark).withColumn("unused_note", F.lit("x"))
    tables.overwrite_partitions(spark, wh, "silver", silver)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(rollups.gold_rollup(tables.scan_month(spark, wh, "silver", "2024-01")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(_partition_month" in plan
    schema = plan[plan.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "trip_distance" in schema and "unused_note" not in schema


def test_results_do_not_depend_on_partitioning(spark):
    silver = frames.silver(spark)
    a = sorted(map(repr, rollups.gold_rollup(silver).collect()))
    b = sorted(map(repr, rollups.gold_rollup(silver.repartition(5)).collect()))
    assert a == b


def test_lookup_is_broadcast_after_a_size_check(spark):
    from strata.operators import analytics
    from strata.operators.joins import broadcast_if_small

    zones = spark.createDataFrame([(1, "A", "z1", "Core Zone"), (2, "B", "z2", "Airports")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    trips = frames.silver(spark)
    plan = _plan(analytics.with_zone_lookup(trips, zones, "pickup_location_id", {"Borough": "borough"}))
    assert "BroadcastHashJoin" in plan
    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(broadcast_if_small(zones, max_bytes=200))
    assert not hinted(broadcast_if_small(zones, max_bytes=100))  # two rows of some 70 bytes


def test_anomaly_statistics_are_broadcast_under_a_proven_bound(spark, sf001):
    from strata.plans import rollups as jobs

    plan = _plan(jobs.trip_duration_anomalies(spark, sf001))
    assert "SortMergeJoin" not in plan
