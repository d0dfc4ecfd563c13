"""The layer jobs over a small folder of made-up delivered trip files."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

import frames
from clock import ts
from strata.operators import conform
from strata.plans import layers
from strata.sources import raw, tables
from strata.sources.tables import Warehouse


def _record(month, vendor, start, end, passengers=1.0, distance=1.5, total=10.0, zone=5):
    return (vendor, ts(start), ts(end), passengers, distance, 1.0, "N", zone, 7, 1, total - 2, 0.5, 0.5, 1.0, 0.0, 0.0,
            total, 0.0, None, month)


def _source(spark, rows):
    folder = tempfile.mkdtemp(prefix="src-")
    spark.createDataFrame(rows, raw.TRIP_SOURCE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "trip_records.parquet"))
    return folder


def _sorted(rows):
    return sorted(rows, key=lambda r: repr(tuple(r)))


def _warehouse():
    return Warehouse(root=tempfile.mkdtemp(prefix="wh-"), namespace=f"l_{uuid.uuid4().hex[:8]}")


GOOD = [
    _record("2024-01", 1, "2024-01-05 10:00", "2024-01-05 10:12", total=10.0),
    _record("2024-01", 1, "2024-01-05 10:00", "2024-01-05 10:12", total=10.0),  # exact repeat
    _record("2024-01", 2, "2024-01-06 11:00", "2024-01-06 11:30", total=20.01, zone=None),  # null zone
    _record("2024-01", 2, "2024-01-06 12:00", "2024-01-06 11:30"),  # ends before it starts
    _record("2024-02", 1, "2024-02-01 09:00", "2024-02-01 09:10", total=7.5),
    # A December pickup delivered late in January's file.
    _record("2024-01", 1, "2023-12-31 23:50", "2024-01-01 00:05", total=12.0),
]


def test_month_run_writes_each_layer_and_reruns_converge(spark):
    src, wh = _source(spark, GOOD), _warehouse()
    counts = dict(layers.month_layers_run(spark, wh, src, "2024-01", run_id="r1"))
    assert counts == {"bronze": 5, "silver": 3, "gold_revenue": 2, "gold_durations": 2}
    first = _sorted(layers.gold_month(spark, wh, "2024-01").collect())
    layers.month_layers_run(spark, wh, src, "2024-01", run_id="r2")
    assert tables.read_table(spark, wh, layers.BRONZE).count() == 10  # bronze appends twice
    assert tables.read_table(spark, wh, layers.SILVER).count() == 3
    assert _sorted(layers.gold_month(spark, wh, "2024-01").collect()) == first
    # The late December pickup counts in January.
    months = {r[0] for r in tables.read_table(spark, wh, layers.SILVER).select("_partition_month").collect()}
    assert months == {"2024-01"}


def test_other_months_untouched(spark):
    src, wh = _source(spark, GOOD), _warehouse()
    layers.month_layers_run(spark, wh, src, "2024-02", run_id="a")
    before = _sorted(tables.scan_month(spark, wh, layers.GOLD_REVENUE, "2024-02").collect())
    layers.month_layers_run(spark, wh, src, "2024-01", run_id="b")
    assert _sorted(tables.scan_month(spark, wh, layers.GOLD_REVENUE, "2024-02").collect()) == before


def test_backfill_records_failures_and_restarts_cleanly(spark):
    rows = GOOD + [_record("2024-03", None, "2024-03-01 09:00", "2024-03-01 09:10")]  # all vendors null
    src, wh = _source(spark, rows), _warehouse()
    first = {r["month"]: r for r in layers.backfill_all_months(spark, wh, src, run_id="a").collect()}
    assert first["2024-03"]["gate_passed"] is False and first["2024-03"]["failed_checks"] == ["null_rate(vendor_id)"]
    assert first["2024-01"]["silver_rows"] == 3 and first["2024-01"]["bronze_rows"] == 5
    snapshot = _sorted(tables.read_table(spark, wh, layers.SILVER).drop("_silver_run_id", "_silver_at", "_run_id", "_ingested_at").collect())
    again = {r["month"]: r for r in layers.backfill_all_months(spark, wh, src, run_id="b").collect()}
    assert again == first
    assert tables.read_table(spark, wh, layers.BRONZE).count() == len(rows)
    after = _sorted(tables.read_table(spark, wh, layers.SILVER).drop("_silver_run_id", "_silver_at", "_run_id", "_ingested_at").collect())
    assert after == snapshot


def test_backfill_reports_malformed_months(spark):
    src, wh = _source(spark, GOOD + [_record("2024-1", 1, "2024-01-01 09:00", "2024-01-01 09:10")]), _warehouse()
    outcome = {r["month"]: r for r in layers.backfill_all_months(spark, wh, src, run_id="a").collect()}
    assert tuple(outcome["2024-1"]) == ("2024-1", 1, False, None, None, None, ["month_label"])
    assert tables.read_table(spark, wh, layers.BRONZE).count() == len(GOOD)


def test_silver_action_count(spark):
    """Silver runs as two jobs: stage with observed gate metrics, then publish."""
    src, wh = _source(spark, GOOD), _warehouse()
    layers.bronze_ingest_month(spark, wh, src, "2024-01", run_id="a")
    result = layers.silver_promote_month(spark, wh, "2024-01", run_id="a", clock=dt.datetime(2025, 1, 1))
    assert (result.rows_in, result.rows_out) == (5, 3)
    assert abs(result.pct_dropped - 40.0) < 1e-12


def test_write_log_after_backfill(spark):
    src, wh = _source(spark, GOOD), _warehouse()
    layers.backfill_all_months(spark, wh, src, run_id="a")
    hist = {r["table_name"]: r for r in tables.write_history(spark, wh).collect()}
    assert hist[layers.BRONZE]["rows_written"] == len(GOOD) and hist[layers.BRONZE]["months_written"] == 2
    assert hist[layers.SILVER]["rows_written"] == 4


@pytest.mark.parametrize("most", [0, layers.MAX_REPEATED])
def test_silver_is_the_same_whether_all_rows_are_shuffled_or_only_repeated_trips(spark, monkeypatch, most):
    monkeypatch.setattr(layers, "MAX_REPEATED", most)
    src, wh = _source(spark, GOOD * 2), _warehouse()
    layers.backfill_all_months(spark, wh, src, run_id="r")
    want = conform.to_candidate_silver(tables.read_table(spark, wh, layers.BRONZE))
    silver = tables.read_table(spark, wh, layers.SILVER).select(*want.columns)
    assert _sorted(silver.collect()) == _sorted(want.collect())


def test_only_repeated_trips_are_compared_with_each_other(spark):
    trips = conform.filter_valid_trips(frames.bronze(spark)).withColumn("_partition_month", F.lit("2023-05"))
    once, again = conform.split_repeated(trips, conform.repeated_keys(trips))
    assert {r.vendor_id for r in once.collect()} == {2, 6}
    assert [r.vendor_id for r in again.collect()] == [7, 7]
