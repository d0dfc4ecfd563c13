"""Layers kept current by a stream, against one clean batch run. All trips are made up."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from clock import ts
from strata.operators import conform
from strata.plans import layers
from strata.sources import raw, tables
from strata.sources.tables import Warehouse
from strata.streaming import layers as streams

MONTH = "_partition_month"


def _record(month, day, vendor=1, total=10.0, passengers=1.0):
    start, end = ts(f"{month}-{day:02} 10:00"), ts(f"{month}-{day:02} 10:12")
    return (vendor, start, end, passengers, 1.5, 1.0, "N", 5, 7, 1, total - 2, 0.5, 0.5, 1.0, 0.0, 0.0, total, 0.0, None, month)


#: January's first file passes alone but not with the second, whose vendors are missing; February is the other way round.
FILES = [
    [_record("2024-01", d) for d in (3, 4, 4)] + [_record("2024-02", 5, vendor=None)],
    [_record("2024-02", d) for d in range(6, 28)] + [_record("2024-03", 1)],
    [_record("2024-01", d, vendor=None) for d in (8, 9)] + [_record("2024-03", 1), _record("2024-03", 2, passengers=0.0)],
]


def _warehouse():
    return Warehouse(root=tempfile.mkdtemp(prefix="wh-"), namespace=f"s_{uuid.uuid4().hex[:8]}")


def _deliver(spark, landing, rows):
    spark.createDataFrame(rows, raw.TRIP_SOURCE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _gold(spark, warehouse):
    return sorted(map(repr, tables.read_table(spark, warehouse, layers.GOLD_REVENUE).collect()))


def _bronze(spark, warehouse):
    return sorted(map(repr, tables.read_table(spark, warehouse, layers.BRONZE).drop(*conform.LINEAGE_COLUMNS).collect()))


def test_files_in_any_order_and_restarts_equal_a_clean_run(spark):
    source, clean = tempfile.mkdtemp(prefix="src-"), _warehouse()
    spark.createDataFrame(sum(FILES, []), raw.TRIP_SOURCE_SCHEMA).write.parquet(os.path.join(source, "trip_records.parquet"))
    outcome = {r.month: r.gate_passed for r in layers.backfill_all_months(spark, clean, source).collect()}
    assert outcome == {"2024-01": False, "2024-02": True, "2024-03": True}
    for waves in (FILES, FILES[::-1]):
        warehouse, landing, checkpoint = _warehouse(), tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="ckpt-")
        for rows in waves:
            _deliver(spark, landing, rows)
            streams.start_layers(spark, warehouse, landing, checkpoint, "s", 1).awaitTermination()
        streams.start_layers(spark, warehouse, landing, checkpoint, "s", 1).awaitTermination()
        assert _bronze(spark, warehouse) == _bronze(spark, clean)
        assert _gold(spark, warehouse) == _gold(spark, clean)


@pytest.mark.parametrize("stopped", ["before", "while", "after"])
def test_a_repeated_batch_adds_nothing(spark, monkeypatch, stopped):
    warehouse, notes = _warehouse(), tempfile.mkdtemp(prefix="notes-")

    def rows(records):
        return conform.to_bronze(spark.createDataFrame(records, raw.TRIP_SOURCE_SCHEMA), "u", "r", F.col("file_month"))

    streams.land_batch(spark, warehouse, rows(FILES[0]), "s-0", notes)
    # The second batch stops before its rows are appended, or when they are but nothing says so.
    write = tables.write_note
    if stopped != "after":
        with monkeypatch.context() as broken:
            if stopped == "before":
                broken.setattr(tables, "append", lambda *a, **k: 1 / 0)
            else:
                broken.setattr(tables, "write_note", lambda s, at, text: 1 / 0 if at.endswith("s-1.landed") else write(s, at, text))
            with pytest.raises(ZeroDivisionError):
                streams.land_batch(spark, warehouse, rows(FILES[1]), "s-1", notes)
    for _ in range(2):
        assert streams.land_batch(spark, warehouse, rows(FILES[1]), "s-1", notes) == ["2024-02", "2024-03"]
    counts = dict(tables.read_table(spark, warehouse, layers.BRONZE).groupBy(MONTH).count().collect())
    assert counts == {"2024-01": 3, "2024-02": 23, "2024-03": 1}


def test_a_month_in_several_files_is_landed_by_several_tasks(spark):
    warehouse, landing, checkpoint = _warehouse(), tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="ckpt-")
    for day in range(1, 5):
        _deliver(spark, landing, [_record("2024-01", day)])
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))  # a task for each file
    try:
        streams.start_layers(spark, warehouse, landing, checkpoint, "s", refresh=False).awaitTermination()
    finally:
        spark.conf.set(cost, before)
    stored = spark.read.parquet(warehouse.location(layers.BRONZE))
    assert stored.count() == 4
    assert stored.select(F.input_file_name()).distinct().count() > 1
