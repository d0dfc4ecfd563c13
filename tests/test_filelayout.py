import datetime as dt
import random
import tempfile
import uuid
from collections import Counter

import pytest

from clock import ts
from strata.operators import filelayout
from strata.sources import tables
from strata.sources.tables import Warehouse

SCHEMA = "pickup_location_id int, pickup_ts timestamp_ntz, total_amount double, _partition_month string"


def _trips(rng, month, n, busy):
    """Made-up trips; ``busy`` is the share of them that starts in one zone on one day."""
    start = ts(f"{month}-01 00:00")
    for _ in range(n):
        hot = rng.random() < busy
        zone = 161 if hot else rng.choice([None, *range(1, 60)])
        yield zone, start + dt.timedelta(days=3 if hot else rng.randrange(28), seconds=rng.randrange(86400)), 9.5, month


def _written(spark, rows, files=16):
    warehouse = Warehouse(root=tempfile.mkdtemp(prefix="wh-"), namespace=f"t_{uuid.uuid4().hex[:8]}")
    laid_out = filelayout.by_zone_and_day(spark.createDataFrame(rows, SCHEMA).repartition(5), files)
    tables.overwrite_partitions(spark, warehouse, "t", laid_out, rebalance=False)
    return tables.read_table(spark, warehouse, "t")


@pytest.mark.parametrize("busy", [0.0, 0.4])
def test_reads_open_few_files_and_rows_stay(spark, busy):
    rng = random.Random(3)
    rows = [r for month in ("2024-01", "2024-02") for r in _trips(rng, month, 3000, busy)]
    rows += rows[:40]
    stored = _written(spark, rows)
    assert Counter(map(tuple, stored.collect())) == Counter(rows)
    found = filelayout.files_opened(stored).collect()
    assert {(r["_partition_month"], r["files"]) for r in found} == {("2024-01", 16), ("2024-02", 16)}
    assert all(r["files_per_zone"] <= 8 and r["files_per_day"] <= 8 and r["files_per_zone_day"] <= 4 for r in found)


def test_files_are_of_equal_size_even_if_all_rows_tie(spark):
    rows = [(161, ts("2024-01-05 08:00"), 9.5, "2024-01")] * 1000
    sizes = [r[0] for r in _written(spark, rows, 10).groupBy(filelayout.F.input_file_name()).count().select("count").collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 3


def test_small_months_have_a_file_per_row(spark):
    rows = [(z, ts("2024-01-05 08:00"), 1.0, "2024-01") for z in range(5)] + [(None, ts("2024-02-01 00:00"), 1.0, "2024-02")]
    found = filelayout.files_opened(_written(spark, rows)).collect()
    assert {(r["_partition_month"], r["rows"], r["files"], r["files_per_zone"]) for r in found} == {("2024-01", 5, 5, 1.0), ("2024-02", 1, 1, None)}
