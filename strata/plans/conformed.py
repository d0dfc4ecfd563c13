"""Jobs exposing each conforming step over every delivered record.

Each function reads the source folder and returns a lazy DataFrame; nothing is
written. They show what bronze and silver do to the data, step by step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import casting
from strata.functions.durations import duration_minutes
from strata.functions.names import bronze_names
from strata.operators import conform, rollups
from strata.plans import derived
from strata.plans.derived import bronze_all_months
from strata.sources import raw, tables
from strata.sources.scratch import scratch_warehouse


def latest_file_month(spark: SparkSession, source_dir: str) -> str:
    """The newest delivered file month (one small aggregate)."""
    row = raw.read_trip_records(spark, source_dir).agg(F.max("file_month").alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("no delivered trip records")
    return row["m"]


def cast_trip_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze row with the five typed silver columns cast, never failing."""
    return conform.cast_trip_columns(bronze_all_months(spark, source_dir))


def filter_valid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every typed bronze row that passes the validity filter, repeats kept."""
    return conform.filter_valid_trips(cast_trip_columns(spark, source_dir))


def deduplicate_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """One valid row per (trip key, month), the survivor chosen deterministically."""
    return conform.deduplicate_trips(filter_valid_trips(spark, source_dir))


def stamp_refine_lineage(
    spark: SparkSession,
    source_dir: str,
    month: str | None = None,
    run_id: str = "silver",
    refined_at: dt.datetime | None = None,
) -> DataFrame:
    """Deduplicated rows of one month stamped with silver lineage."""
    month = month or latest_file_month(spark, source_dir)
    rows = deduplicate_trips(spark, source_dir).where(F.col("_partition_month") == month)
    return conform.stamp_refine_lineage(rows, run_id, month, refined_at or dt.datetime.now())


def silver_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: bronze rows, valid rows, rows after deduplication and share dropped."""
    bronze = bronze_all_months(spark, source_dir).select("_partition_month", *conform.SURVIVOR_ORDER, *conform.TRIP_KEY)
    return rollups.row_accounting(conform.cast_trip_columns(bronze))


def trip_duration_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze row's trip minutes, one decimal (null if a time is missing)."""
    bronze = bronze_all_months(spark, source_dir)
    return bronze.select("_partition_month", "pickup_ts", "dropoff_ts", duration_minutes().alias("duration_minutes"))


def normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source column names of both trip vintages mapped to their bronze names.

    Reads only the files' schemas (Parquet footers); a collision raises.
    """
    rows = []
    for table in ("trip_records", "legacy_trip_records"):
        names = raw.read_table(spark, source_dir, table).columns
        for pos, (source, target) in enumerate(zip(names, bronze_names(names)), start=1):
            rows.append((table, pos, source, target))
    return spark.createDataFrame(rows, "source_table string, position int, source_name string, target_name string")


def stamp_ingest_lineage(
    spark: SparkSession,
    source_dir: str,
    month: str | None = None,
    run_id: str = "ingest",
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """One month's records, names normalized, with the four lineage columns."""
    month = month or latest_file_month(spark, source_dir)
    rows = raw.read_trip_file(spark, source_dir, month)
    return conform.to_bronze(
        rows, raw.table_path(source_dir, "trip_records"), run_id, month, ingested_at or dt.datetime.now()
    )


def type_legacy_records(legacy: DataFrame) -> DataFrame:
    """Older text vintage to typed bronze: strict number parsing, bad text to null."""
    named = conform.normalize_columns(legacy)
    return named.select(
        casting.to_int("vendor_id").alias("vendor_id"),
        "pickup_ts",
        "dropoff_ts",
        casting.text_to_int("passenger_count").alias("passenger_count"),
        casting.text_to_double("trip_distance").alias("trip_distance"),
        casting.text_to_double("rate_code_id").alias("rate_code_id"),
        "store_and_fwd_flag",
        "pickup_location_id",
        "dropoff_location_id",
        casting.text_to_long("payment_type").alias("payment_type"),
        casting.text_to_double("fare_amount").alias("fare_amount"),
        casting.text_to_double("tip_amount").alias("tip_amount"),
        casting.text_to_double("total_amount").alias("total_amount"),
        casting.text_to_double("airport_fee").alias("airport_fee"),
        "file_month",
        F.col("file_month").alias("_partition_month"),
    )


LEGACY_BRONZE = "legacy_trips_bronze"


def legacy_vintage_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the text vintage in a month-partitioned bronze table, typed; read it back."""
    warehouse = scratch_warehouse(spark, "legacy")
    typed = type_legacy_records(raw.read_legacy_trip_records(spark, source_dir))
    tables.append(spark, warehouse, LEGACY_BRONZE, typed, run_id="legacy")
    return tables.read_table(spark, warehouse, LEGACY_BRONZE)


# DuckDB reference SQL over the delivered tables, registered as views by name.
SILVER_ROW_ACCOUNTING_DUCKDB = derived.SILVER_DUCKDB_CTES + """
, i AS (SELECT _partition_month, count(*) AS rows_in FROM bronze GROUP BY ALL),
v AS (SELECT _partition_month, count(*) AS rows_valid FROM valid GROUP BY ALL),
o AS (SELECT _partition_month, count(*) AS rows_out FROM candidate GROUP BY ALL)
SELECT i._partition_month, rows_in, coalesce(rows_valid, 0) AS rows_valid, coalesce(rows_out, 0) AS rows_out,
       rows_in - coalesce(rows_out, 0) AS rows_dropped,
       CASE WHEN rows_in > 0 THEN (rows_in - coalesce(rows_out, 0)) * 100.0::DOUBLE / rows_in ELSE 0.0 END AS pct_dropped
FROM i LEFT JOIN v USING (_partition_month) LEFT JOIN o USING (_partition_month)
"""

TRIP_DURATION_MINUTES_DUCKDB = derived.SILVER_DUCKDB_CTES + f"""
SELECT _partition_month, pickup_ts, dropoff_ts, {derived.duckdb_minutes()} AS duration_minutes FROM bronze
"""


# Strict number text in DuckDB: the same grammar as the Spark parser.
_TEXT = r"^[ \t\n\r\f\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\r\f\v]*$"


def duckdb_text_to_double(col: str) -> str:
    """DuckDB: strictly parsed number text to double; anything else (and overflow) is null."""
    v = f"TRY_CAST(regexp_extract({col}, '{_TEXT}', 1) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({col}, '{_TEXT}') AND isfinite({v}) THEN {v} END)"


def duckdb_text_to_long(col: str) -> str:
    """DuckDB: strictly parsed number text to bigint, truncating toward zero; null if out of range."""
    clean = f"regexp_extract({col}, '{_TEXT}', 1)"
    d = duckdb_text_to_double(col)
    return (
        f"(CASE WHEN NOT regexp_matches({col}, '{_TEXT}') THEN NULL "
        f"WHEN regexp_full_match({clean}, '[+-]?[0-9]+') THEN TRY_CAST({clean} AS BIGINT) "
        f"WHEN trunc({d}) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN TRY_CAST(trunc({d}) AS BIGINT) END)"
    )


def duckdb_text_to_int(col: str) -> str:
    """DuckDB: strictly parsed number text to int, truncating toward zero; null if out of range."""
    v = duckdb_text_to_long(col)
    return f"(CASE WHEN {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END)"


NORMALIZE_COLUMN_NAMES_DUCKDB = """
WITH c AS (
  SELECT table_name AS source_table, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name
  FROM information_schema.columns WHERE table_name IN ('trip_records', 'legacy_trip_records'))
SELECT source_table, position, source_name,
       CASE source_name
         WHEN 'tpep_pickup_datetime' THEN 'pickup_ts' WHEN 'tpep_dropoff_datetime' THEN 'dropoff_ts'
         WHEN 'VendorID' THEN 'vendor_id' WHEN 'RatecodeID' THEN 'rate_code_id'
         WHEN 'PULocationID' THEN 'pickup_location_id' WHEN 'DOLocationID' THEN 'dropoff_location_id'
         ELSE lower(left(source_name, 1) || regexp_replace(substr(source_name, 2), '([A-Z])', '_\\1', 'g'))
       END AS target_name
FROM c
"""
