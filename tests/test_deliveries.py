"""Monthly files that change their columns, and months that are sent again. All rows are made up."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from clock import ts
from strata.plans import deliveries, layers
from strata.sources import raw, tables
from strata.sources.tables import Warehouse

MONTH = "_partition_month"


def _record(month, day, vendor=1, total=10.0, zone=5, passengers=1.0):
    start, end = ts(f"{month}-{day:02} 10:00"), ts(f"{month}-{day:02} 10:12")
    return (vendor, start, end, passengers, 1.5, 1.0, "N", zone, 7, 1, total - 2, 0.5, 0.5, 1.0, 0.0, 0.0, total, 0.0, None, month)


def _files(spark, **months):
    """A template and one file for each month, with an SQL expression for the columns after the usual ones."""
    root = tempfile.mkdtemp(prefix="files-")
    for name, more in months.items():
        month = name[1:].replace("_", "-")
        rows = spark.createDataFrame([_record(month, 3), _record(month, 3), _record(month, 4)], raw.TRIP_SOURCE_SCHEMA)
        rows.selectExpr(*more).coalesce(1).write.parquet(f"{root}/{month}/trips-{month}.parquet")
    return f"{root}/{{month}}/trips-{{month}}.parquet"


def _warehouse():
    return Warehouse(root=tempfile.mkdtemp(prefix="wh-"), namespace=f"d_{uuid.uuid4().hex[:8]}")


def _rows(df):
    return sorted(map(repr, (r.asDict() for r in df.select(*sorted(df.columns)).collect())))


def test_months_in_any_order_with_new_and_missing_columns(spark):
    template = _files(spark, m2024_01=["*"], m2024_02=["*", "0.75 + 0D as Night_access_fee"], m2024_03=["* except (extra)"])
    first, second = _warehouse(), _warehouse()
    assert deliveries.stored_months(spark, template) == ["2024-01", "2024-02", "2024-03"]
    written = deliveries.ingest_month_files(spark, first, template, run_id="r", ingested_at=ts("2025-01-01 00:00"))
    assert written == {"2024-01": 3, "2024-02": 3, "2024-03": 3}
    for month in ("2024-03", "2024-02", "2024-01"):
        deliveries.ingest_month_files(spark, second, template, [month], "r", ts("2025-01-01 00:00"))
    bronze = tables.read_table(spark, first, layers.BRONZE)
    assert _rows(bronze) == _rows(tables.read_table(spark, second, layers.BRONZE)) and bronze.count() == 9
    assert bronze.columns[bronze.columns.index("airport_fee") + 1 :][:2] == ["file_month", "night_access_fee"]
    fees = {(r[0], r[1], r[2]) for r in bronze.select(MONTH, "night_access_fee", "extra").collect()}
    assert fees == {("2024-01", None, 0.5), ("2024-02", 0.75, 0.5), ("2024-03", None, None)}
    assert {r[0] for r in bronze.select("_source_uri").distinct().collect()} == {template.replace("{month}", f"2024-0{m}") for m in (1, 2, 3)}


def test_another_type_refuses_that_month_only(spark):
    template = _files(spark, m2024_01=["*"], m2024_02=["* except (extra)", "'x' as extra"], m2024_03=["*"])
    warehouse = _warehouse()
    with pytest.raises(deliveries.MonthsNotIngested) as refused:
        deliveries.ingest_month_files(spark, warehouse, template)
    assert refused.value.reasons.keys() == {"2024-02"} and refused.value.rows == {"2024-01": 3, "2024-03": 3}
    assert {r[0] for r in tables.read_table(spark, warehouse, layers.BRONZE).select(MONTH).collect()} == {"2024-01", "2024-03"}


def test_reissued_months_replace_what_passes_and_keep_the_rest(spark):
    source = tempfile.mkdtemp(prefix="src-")
    old = [_record("2024-01", 3), _record("2024-01", 4, zone=None, total=7.0), _record("2024-02", 3), _record("2024-03", 3)]
    spark.createDataFrame(old, raw.TRIP_SOURCE_SCHEMA).write.parquet(f"{source}/trip_records.parquet")
    warehouse = _warehouse()
    layers.backfill_all_months(spark, warehouse, source)
    # January loses a zone and gains one; February's trips are no longer valid.
    again = [_record("2024-01", 3, total=12.5), _record("2024-01", 3, total=12.5), _record("2024-01", 5, zone=6), _record("2024-02", 3, passengers=0.0)]
    reissued = spark.createDataFrame(again, raw.TRIP_SOURCE_SCHEMA).withColumn("Night_access_fee", F.lit(0.75))
    untouched = _rows(tables.scan_month(spark, warehouse, layers.SILVER, "2024-03"))

    def refresh():
        return {tuple(r)[:2]: tuple(r)[2:] for r in deliveries.refresh_reissued_months(spark, warehouse, reissued, "again").collect()}

    assert refresh() == {
        ("2024-01", 5): (1, 10.0, 1, 12.5, True),
        ("2024-01", 6): (None, None, 1, 10.0, True),
        ("2024-01", None): (1, 7.0, None, None, True),
        ("2024-02", 5): (1, 10.0, 1, 10.0, False),
    }
    assert tables.read_table(spark, warehouse, layers.BRONZE).groupBy(MONTH).count().orderBy(MONTH).collect() == [("2024-01", 3), ("2024-02", 1), ("2024-03", 1)]
    silver = tables.read_table(spark, warehouse, layers.SILVER)
    assert {(r[0], r[1]) for r in silver.select(MONTH, "night_access_fee").collect()} == {("2024-01", 0.75), ("2024-02", None), ("2024-03", None)}
    assert _rows(silver.where(f"{MONTH} = '2024-03'").drop("night_access_fee")) == untouched
    stored = {t: _rows(tables.read_table(spark, warehouse, t).drop("_run_id", "_ingested_at", "_silver_run_id", "_silver_at")) for t in (layers.BRONZE, layers.SILVER, layers.GOLD_REVENUE)}
    assert refresh()["2024-01", 5] == (1, 12.5, 1, 12.5, True)
    assert stored == {t: _rows(tables.read_table(spark, warehouse, t).drop("_run_id", "_ingested_at", "_silver_run_id", "_silver_at")) for t in stored}
