"""Jobs that write warehouse tables, each into a fresh warehouse of its own.

Every job here creates a new warehouse (folder and catalog namespace) under
the session's shared folder, runs the layer job or sink against it and
returns what the job wrote, read back from the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import audits, conform, drift, filelayout
from strata.plans import derived, layers
from strata.plans.conformed import latest_file_month, type_legacy_records
from strata.plans.derived import bronze_all_months, typed_bronze
from strata.sources import raw, tables
from strata.sources.scratch import scratch_warehouse
from strata.sources.tables import Warehouse

MONTH = tables.MONTH_COLUMN
QUARANTINE = "yellow_trips_quarantine"


def ingest_all_months(spark: SparkSession, warehouse: Warehouse, source_dir: str, run_id: str, sort_by=()) -> int:
    """Append every delivered record to bronze in one partitioned write."""
    rows = bronze_all_months(spark, source_dir, run_id=run_id, ingested_at=dt.datetime.now())
    return tables.append(spark, warehouse, layers.BRONZE, rows, sort_by=sort_by, run_id=run_id, rebalance=False)


def _rows_per_month(df: DataFrame) -> DataFrame:
    return df.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"))


def create_month_partitioned_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create bronze (and its namespace) from every file month; rows per partition read back."""
    warehouse = scratch_warehouse(spark, "bronze")
    ingest_all_months(spark, warehouse, source_dir, run_id="create")
    return _rows_per_month(tables.read_table(spark, warehouse, layers.BRONZE))


def sorted_month_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze written sorted by (pickup_ts, dropoff_ts) inside each month partition.

    Read back: rows and the earliest and latest pickup per partition.
    """
    warehouse = scratch_warehouse(spark, "sorted")
    ingest_all_months(spark, warehouse, source_dir, run_id="sorted", sort_by=("pickup_ts", "dropoff_ts"))
    table = tables.read_table(spark, warehouse, layers.BRONZE)
    return table.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("rows"), F.min("pickup_ts").alias("min_pickup_ts"), F.max("pickup_ts").alias("max_pickup_ts")
    )


def scan_table_month(spark: SparkSession, source_dir: str, month: str | None = None) -> DataFrame:
    """One month of the bronze table read by name, touching only its partition."""
    warehouse = scratch_warehouse(spark, "scan")
    ingest_all_months(spark, warehouse, source_dir, run_id="scan")
    return tables.scan_month(spark, warehouse, layers.BRONZE, month or latest_file_month(spark, source_dir))


def preview_table(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Any five rows of the bronze table (which rows is open)."""
    warehouse = scratch_warehouse(spark, "preview")
    ingest_all_months(spark, warehouse, source_dir, run_id="preview")
    return tables.preview(spark, warehouse, layers.BRONZE, n)


def bronze_ingest_month(spark: SparkSession, source_dir: str, month: str | None = None, run_id: str = "bronze") -> DataFrame:
    """Land one month (default: the newest file month) in bronze; the appended rows."""
    warehouse = scratch_warehouse(spark, "bronze")
    month = month or latest_file_month(spark, source_dir)
    layers.bronze_ingest_month(spark, warehouse, source_dir, month, run_id)
    return tables.read_table(spark, warehouse, layers.BRONZE).where(F.col("_run_id") == run_id)


def silver_promote_month(spark: SparkSession, source_dir: str, month: str | None = None, run_id: str = "silver") -> DataFrame:
    """Bronze then silver for one month; the silver rows written."""
    warehouse = scratch_warehouse(spark, "silver")
    month = month or latest_file_month(spark, source_dir)
    layers.bronze_ingest_month(spark, warehouse, source_dir, month, run_id)
    layers.silver_promote_month(spark, warehouse, month, run_id)
    return tables.scan_month(spark, warehouse, layers.SILVER, month)


def gold_publish_month(spark: SparkSession, source_dir: str, month: str | None = None, run_id: str = "gold") -> DataFrame:
    """Bronze, silver and gold for one month; both gold tables' rows for it."""
    warehouse = scratch_warehouse(spark, "gold")
    month = month or latest_file_month(spark, source_dir)
    layers.month_layers_run(spark, warehouse, source_dir, month, run_id)
    return layers.gold_month(spark, warehouse, month)


def month_layers_run(spark: SparkSession, source_dir: str, month: str | None = None, run_id: str = "run") -> DataFrame:
    """Bronze, silver and gold in order for one month; rows written per table."""
    warehouse = scratch_warehouse(spark, "layers")
    month = month or latest_file_month(spark, source_dir)
    return layers.layer_report(spark, layers.month_layers_run(spark, warehouse, source_dir, month, run_id))


def backfill_all_months(spark: SparkSession, source_dir: str, run_id: str = "backfill") -> DataFrame:
    """Every file month through bronze, silver and gold; one outcome row per month."""
    warehouse = scratch_warehouse(spark, "backfill")
    return layers.backfill_all_months(spark, warehouse, source_dir, run_id)


def warehouse_write_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill every month, then summarize the sinks' write log per table."""
    warehouse = scratch_warehouse(spark, "history")
    layers.backfill_all_months(spark, warehouse, source_dir, run_id="history")
    return tables.write_history(spark, warehouse)


def hold_back_invalid_trips(spark: SparkSession, warehouse: Warehouse, typed: DataFrame, run_id: str | None = None) -> int:
    """Replace the quarantine of every month in ``typed`` bronze rows; returns the rows held back.

    A month whose rows are all valid, as after a corrected delivery, ends up without any.
    """
    held = audits.quarantine_rows(typed)
    written = tables.overwrite_partitions(spark, warehouse, QUARANTINE, held, run_id=run_id)
    invalid = F.count_if(~F.coalesce(conform.valid_trip_condition(), F.lit(False)))
    clean = typed.groupBy(MONTH).agg(invalid.alias("invalid")).where("invalid = 0").collect()  # one row per month
    tables.clear_months(spark, warehouse, QUARANTINE, [r[0] for r in clean], run_id)
    return written


def quarantine_invalid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every row the validity filter drops, with its reasons, to a month-partitioned table."""
    warehouse = scratch_warehouse(spark, "quarantine")
    hold_back_invalid_trips(spark, warehouse, typed_bronze(spark, source_dir), run_id="quarantine")
    return tables.read_table(spark, warehouse, QUARANTINE)


MONTH_SUMMARIES = "yellow_trips_month_summaries"


def month_drift_check(spark: SparkSession, source_dir: str, limit: float = 0.05) -> DataFrame:
    """Store a summary of each monthly file, then flag months distributed unlike the one before."""
    warehouse = scratch_warehouse(spark, "drift")
    tables.overwrite_partitions(spark, warehouse, MONTH_SUMMARIES, drift.month_summaries(typed_bronze(spark, source_dir)), run_id="drift")
    return drift.month_drift(tables.read_table(spark, warehouse, MONTH_SUMMARIES), limit)


BY_ZONE_AND_DAY = "yellow_trips_by_zone_and_day"


def zone_time_layout(spark: SparkSession, source_dir: str, files: int = 16) -> DataFrame:
    """Silver of every month stored for reads of a zone or a day, and how many files such reads open."""
    warehouse = scratch_warehouse(spark, "layout")
    tables.overwrite_partitions(spark, warehouse, layers.SILVER, derived.silver_all_months(spark, source_dir), run_id="layout")
    laid_out = filelayout.by_zone_and_day(tables.read_table(spark, warehouse, layers.SILVER), files)
    tables.overwrite_partitions(spark, warehouse, BY_ZONE_AND_DAY, laid_out, run_id="layout", rebalance=False)
    return filelayout.files_opened(tables.read_table(spark, warehouse, BY_ZONE_AND_DAY))


# Trips of all vintages in one table: names and types that both can hold.
_ALL_VINTAGES = (
    "vendor_id", "pickup_ts", "dropoff_ts", "pickup_location_id", "dropoff_location_id", "passenger_count", "trip_distance",
    "payment_type", "fare_amount", "total_amount", "rate_code_id", "store_and_fwd_flag", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee", MONTH,
)


def all_vintages_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """One silver table of the older text files and the current files, gated month by month.

    Columns that the older files lack are null in their rows.
    """
    warehouse = scratch_warehouse(spark, "vintages")
    legacy = type_legacy_records(raw.read_legacy_trip_records(spark, source_dir))
    zones = {c: F.col(c).cast("long") for c in ("pickup_location_id", "dropoff_location_id")}
    typed = typed_bronze(spark, source_dir).withColumns(zones).unionByName(legacy, allowMissingColumns=True).select(*_ALL_VINTAGES)
    tables.overwrite_partitions(spark, warehouse, layers.SILVER, derived.silver_from_typed(typed), run_id="vintages")
    return tables.read_table(spark, warehouse, layers.SILVER)


# DuckDB reference SQL over the delivered tables, registered as views by name.
CREATE_MONTH_PARTITIONED_TABLE_DUCKDB = """
SELECT file_month AS _partition_month, count(*) AS rows FROM trip_records GROUP BY ALL
"""

SORTED_MONTH_WRITE_DUCKDB = """
SELECT file_month AS _partition_month, count(*) AS rows, min(tpep_pickup_datetime) AS min_pickup_ts,
       max(tpep_pickup_datetime) AS max_pickup_ts
FROM trip_records GROUP BY ALL
"""

MONTH_LAYERS_RUN_DUCKDB = derived.SILVER_DUCKDB_CTES + """
, m AS (SELECT max(file_month) AS month FROM trip_records)
SELECT 'bronze' AS layer_table, (SELECT count(*) FROM bronze, m WHERE _partition_month = m.month) AS rows_written
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver, m WHERE _partition_month = m.month)
UNION ALL SELECT 'gold_revenue', (SELECT count(DISTINCT coalesce(pickup_location_id, -2147483648)) FROM silver, m WHERE _partition_month = m.month)
UNION ALL SELECT 'gold_durations', (SELECT count(DISTINCT coalesce(pickup_location_id, -2147483648)) FROM silver, m WHERE _partition_month = m.month)
"""

BACKFILL_ALL_MONTHS_DUCKDB = derived.SILVER_DUCKDB_CTES + """
, b AS (SELECT _partition_month, count(*) AS bronze_rows FROM bronze GROUP BY ALL),
g AS (SELECT _partition_month, count(DISTINCT coalesce(pickup_location_id, -2147483648)) AS groups_ FROM silver GROUP BY ALL)
SELECT b._partition_month AS month, b.bronze_rows, coalesce(len(f.failed_checks) = 0, false) AS gate_passed,
       CASE WHEN len(f.failed_checks) = 0 THEN f.total_rows END AS silver_rows,
       CASE WHEN len(f.failed_checks) = 0 THEN g.groups_ END AS revenue_rows,
       CASE WHEN len(f.failed_checks) = 0 THEN g.groups_ END AS duration_rows,
       coalesce(f.failed_checks, ['not_empty']) AS failed_checks
FROM b LEFT JOIN gate_failures f USING (_partition_month) LEFT JOIN g USING (_partition_month)
"""
