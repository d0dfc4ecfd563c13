import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from strata.sources import tables
from strata.sources.tables import SchemaMismatchError, Warehouse


def _warehouse():
    suffix = uuid.uuid4().hex[:8]
    return Warehouse(root=tempfile.mkdtemp(prefix="wh-"), namespace=f"t_{suffix}")


def _rows(spark, month, n, value=1.0):
    return spark.createDataFrame([(i, value, month) for i in range(n)], "id int, v double, _partition_month string")


def test_overwrite_keeps_other_months_and_empty_write_changes_nothing(spark):
    wh = _warehouse()
    tables.overwrite_partitions(spark, wh, "t", _rows(spark, "2024-01", 3).unionByName(_rows(spark, "2024-02", 2)))
    tables.overwrite_partitions(spark, wh, "t", _rows(spark, "2024-02", 5, 2.0))
    tables.overwrite_partitions(spark, wh, "t", _rows(spark, "2024-02", 5, 2.0))
    tables.overwrite_partitions(spark, wh, "t", _rows(spark, "2024-03", 0))
    counts = {r[0]: r[1] for r in tables.read_table(spark, wh, "t").groupBy("_partition_month").count().collect()}
    assert counts == {"2024-01": 3, "2024-02": 5}
    assert tables.read_table(spark, wh, "t").columns == ["id", "v", "_partition_month"]


def test_append_adds_rows_and_rejects_type_change(spark):
    wh = _warehouse()
    assert tables.append(spark, wh, "t", _rows(spark, "2024-01", 2)) == 2
    assert tables.append(spark, wh, "t", _rows(spark, "2024-01", 2)) == 2
    assert tables.read_table(spark, wh, "t").count() == 4
    bad = spark.createDataFrame([(1, "x", "2024-01")], "id int, v string, _partition_month string")
    with pytest.raises(SchemaMismatchError):
        tables.append(spark, wh, "t", bad)
    assert tables.read_table(spark, wh, "t").count() == 4


def test_scan_month_prunes_partitions(spark):
    wh = _warehouse()
    tables.overwrite_partitions(spark, wh, "t", _rows(spark, "2024-01", 3).unionByName(_rows(spark, "2024-02", 2)))
    scan = tables.scan_month(spark, wh, "t", "2024-02")
    assert scan.count() == 2
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_partition_month" in plan and "2024-02" in plan
    assert tables.scan_month(spark, wh, "t", "1999-01").count() == 0


def test_sorted_write_orders_rows_within_partitions(spark):
    wh = _warehouse()
    df = spark.createDataFrame([(i, float((i * 7919) % 101), "2024-01" if i % 3 else "2024-02") for i in range(300)],
                               "id int, v double, _partition_month string")
    tables.append(spark, wh, "t", df, sort_by=("v",))
    assert tables.layout_of(spark, wh, "t")["sort_by"] == ["v"]
    files = spark.read.parquet(wh.location("t")).withColumn("_f", F.input_file_name())
    for month in ("2024-01", "2024-02"):
        part = files.where(F.col("_partition_month") == month)
        # Files of a partition cover disjoint ranges, each sorted.
        ranges = sorted((r["lo"], r["hi"]) for r in part.groupBy("_f").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect())
        for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
            assert a_hi <= b_lo
    assert spark.read.parquet(wh.location("t")).count() == 300


def test_replace_table_drops_vanished_months(spark):
    wh = _warehouse()
    tables.replace_table(spark, wh, "m", _rows(spark, "2024-01", 2).unionByName(_rows(spark, "2024-02", 2)))
    tables.replace_table(spark, wh, "m", _rows(spark, "2024-02", 1))
    assert tables.read_table(spark, wh, "m").count() == 1


def test_write_log_records_every_write(spark):
    wh = _warehouse()
    tables.append(spark, wh, "t", _rows(spark, "2024-01", 2), run_id="a")
    tables.overwrite_partitions(spark, wh, "t", _rows(spark, "2024-01", 3), run_id="b")
    hist = tables.write_history(spark, wh).first()
    assert hist["writes"] == 2 and hist["rows_written"] == 5


def test_writing_many_months_sorts_no_rows(spark):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    rows = spark.range(1000).withColumn("_partition_month", F.concat(F.lit("2024-"), F.lpad((F.col("id") % 12 + 1).cast("string"), 2, "0")))
    with tables.unsorted_writes(spark):
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == str(tables.OPEN_PARTITIONS)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == before
    warehouse = Warehouse(root=tempfile.mkdtemp(prefix="wh-"), namespace=f"t_{uuid.uuid4().hex[:8]}")
    assert tables.append(spark, warehouse, "many", rows, rebalance=False) == 1000
    assert tables.read_table(spark, warehouse, "many").groupBy("_partition_month").count().count() == 12
