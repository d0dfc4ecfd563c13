import tempfile
import uuid

from pyspark.sql import functions as F

import frames
from strata.operators import conform
from strata.plans import upsert
from strata.sources import tables
from strata.sources.tables import Warehouse


def _load(spark, rows, month):
    return spark.createDataFrame(rows, frames.BRONZE_SCHEMA).withColumn("_partition_month", F.lit(month)).withColumn(
        "_run_id", F.lit(str(uuid.uuid4()))
    )


def _contents(spark, wh):
    cols = [*conform.TRIP_KEY, "_partition_month", "total_amount", "fare_amount"]
    return sorted(map(repr, tables.read_table(spark, wh, upsert.KEYED_SILVER).select(*cols).collect()))


def test_merge_result_is_deduplicated_rows_in_any_load_order(spark):
    a, b = frames.BRONZE_ROWS[:3], frames.BRONZE_ROWS[3:] + [frames.BRONZE_ROWS[0][:8] + (11.0,)]
    results = []
    for order in ([a, b], [b, a]):
        wh = Warehouse(root=tempfile.mkdtemp(prefix="wh-"), namespace=f"u_{uuid.uuid4().hex[:8]}")
        for rows in order:
            upsert.merge_load(spark, wh, _load(spark, rows, "2024-01"))
        results.append(_contents(spark, wh))
    assert results[0] == results[1]
    want = conform.deduplicate_trips(conform.filter_valid_trips(_load(spark, a + b, "2024-01")))
    cols = [*conform.TRIP_KEY, "_partition_month", "total_amount", "fare_amount"]
    assert results[0] == sorted(map(repr, want.select(*cols).collect()))


def test_reload_is_a_no_op_and_other_months_untouched(spark):
    wh = Warehouse(root=tempfile.mkdtemp(prefix="wh-"), namespace=f"u_{uuid.uuid4().hex[:8]}")
    upsert.merge_load(spark, wh, _load(spark, frames.BRONZE_ROWS, "2024-01").unionByName(_load(spark, frames.BRONZE_ROWS[:2], "2024-02")))
    before = tables.read_table(spark, wh, upsert.KEYED_SILVER).collect()
    upsert.merge_load(spark, wh, _load(spark, frames.BRONZE_ROWS, "2024-01"))
    after = tables.read_table(spark, wh, upsert.KEYED_SILVER).collect()
    assert sorted(map(repr, before)) == sorted(map(repr, after))
