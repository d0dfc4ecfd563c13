"""A withdrawn run leaves every table as if it had never run."""

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from strata.operators import conform
from strata.plans import builds, layers, withdrawal
from strata.sources import raw, tables
from strata.sources.scratch import scratch_warehouse

NOW = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def warehouses(spark, sf001):
    """One warehouse that a faulty run reached, and one that it never did."""
    clean, reached = scratch_warehouse(spark, "clean"), scratch_warehouse(spark, "reached")
    for warehouse in (clean, reached):
        layers.backfill_all_months(spark, warehouse, sf001, run_id="good", clock=NOW)
    # Made-up faults: a month delivered twice with other totals, and one that no other run delivered.
    trips = raw.read_trip_file(spark, sf001, "2024-05").withColumn("total_amount", F.col("total_amount") + 1)
    faulty = trips.union(trips.withColumn("file_month", F.lit("2031-01")))
    tables.append(spark, reached, layers.BRONZE, conform.to_bronze(faulty, "faulty", "bad", F.col("file_month"), NOW), run_id="bad")
    layers.refresh_months(spark, reached, ["2024-05", "2031-01"], "bad", NOW)
    return clean, reached, trips.count()


def test_all_layers_are_as_before(spark, warehouses):
    clean, reached, rows = warehouses
    found = {r["_partition_month"]: r for r in withdrawal.withdraw_run(spark, reached, "bad", NOW).collect()}
    assert {m: r["removed_rows"] for m, r in found.items()} == {"2024-05": rows, "2031-01": rows}
    assert found["2031-01"]["trips_before"] > 0 and found["2031-01"]["trips_after"] is None
    gold = tables.scan_month(spark, clean, layers.GOLD_REVENUE, "2024-05").agg(F.sum("trip_count")).first()[0]
    assert found["2024-05"]["trips_after"] == gold

    for warehouse in (clean, reached):
        builds.store_fingerprints(spark, warehouse)
    compared = builds.compare_builds(spark, clean, reached)
    assert compared.count() > 0 and compared.where("not same").count() == 0
    assert tables.read_table(spark, reached, layers.GOLD_DURATIONS).where("_partition_month = '2031-01'").count() == 0
    assert withdrawal.withdraw_run(spark, reached, "bad", NOW).count() == 0


def test_remaining_rows_are_staged_without_a_sort(spark, warehouses, monkeypatch):
    open_files, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        if re.search(r"/staging-[0-9a-f]+$", path):
            open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) or 0))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    withdrawal.withdraw_run(spark, warehouses[0], "never ran", NOW)
    assert open_files == [tables.OPEN_PARTITIONS]
