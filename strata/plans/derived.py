"""Bronze and silver over every delivered month, derived lazily from the sources.

Reports over "the silver table of all months" do not need the tables to be
materialized first: silver of a month is a pure function of its delivered file
and the gate, so it is expressed here as one Spark plan over ``trip_records``:

1. bronze: normalized names and lineage, ``_partition_month = file_month``;
2. candidate silver: cast, filter, deduplicate per (trip key, month);
3. the seven-check gate as one aggregate per month (partial + final);
4. silver: candidate rows of months whose gate passed.

Step 4 is a semi join against the passing months. That side holds at most one
row per well-formed ``YYYY-MM`` label (fewer than 120,000 strings, well under a
megabyte), so broadcasting it is safe at any data size and the large side is
never shuffled by month, which would put a whole month into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.names import valid_month_column
from strata.operators import conform, quality
from strata.sources import raw

MONTH = "_partition_month"


def bronze_all_months(
    spark: SparkSession,
    source_dir: str,
    run_id: str = "bronze",
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Every delivered record as a bronze row, repeats kept, month = its file month."""
    trips = raw.read_trip_records(spark, source_dir)
    return conform.to_bronze(
        trips,
        source_uri=raw.table_path(source_dir, "trip_records"),
        run_id=run_id,
        month=F.col("file_month"),
        ingested_at=ingested_at,
    )


def typed_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze of all months with the five typed silver columns cast."""
    return conform.cast_trip_columns(bronze_all_months(spark, source_dir))


def candidate_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, valid rows deduplicated per (trip key, month), before the gate."""
    return conform.to_candidate_silver(bronze_all_months(spark, source_dir))


def delivered_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered file month, also those without a valid record."""
    return raw.file_months(raw.read_trip_records(spark, source_dir)).select(F.col("file_month").alias(MONTH))


def gate_by_month(candidate: DataFrame, as_of: dt.datetime | None = None, months: DataFrame | None = None) -> DataFrame:
    """Per-check outcomes of the silver contract for every month at once, ``months`` without rows included."""
    return quality.check_report(candidate, quality.silver_contract(as_of), by=[MONTH], groups=months)


def passing_months(report: DataFrame) -> DataFrame:
    """Well-formed months whose every check passed (one row each)."""
    return (
        report.groupBy(MONTH)
        .agg(F.bool_and("passed").alias("_ok"))
        .where(F.col("_ok") & valid_month_column(MONTH))
        .select(F.col(MONTH).alias("_passing_month"))
    )


def silver_from_typed(typed: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Silver rows (without silver lineage) from already typed bronze rows of any vintage."""
    candidate = conform.deduplicate_trips(conform.filter_valid_trips(typed))
    months = passing_months(gate_by_month(candidate, as_of))
    return candidate.join(F.broadcast(months), candidate[MONTH] == months["_passing_month"], "left_semi")


def silver_all_months(
    spark: SparkSession,
    source_dir: str,
    run_id: str = "silver",
    refined_at: dt.datetime | None = None,
    as_of: dt.datetime | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Silver rows of every month whose gate passes, with silver lineage.

    Choosing a trip's surviving copy compares all of its columns. With ``narrow``,
    only the trip key and the columns of the survivor preference are read, shuffled
    and returned. Copies that tie in these are equal in them, so the values are the
    same as without it.
    """
    bronze = bronze_all_months(spark, source_dir)
    if narrow:
        bronze = bronze.select(*conform.TRIP_KEY, *conform.SURVIVOR_ORDER, MONTH)
    candidate = conform.to_candidate_silver(bronze)
    months = passing_months(gate_by_month(candidate, as_of))
    kept = candidate.join(F.broadcast(months), candidate[MONTH] == months["_passing_month"], "left_semi")
    return conform.stamp_refine_lineage(kept, run_id, F.col(MONTH), refined_at)


# DuckDB reference for the derivation above, as CTEs over the delivered table
# ``trip_records``: bronze, typed, valid, candidate, gate_failures and silver.
# Queries append their own SELECT after these definitions.
SILVER_DUCKDB_CTES = """
WITH bronze AS (
  SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         passenger_count, trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, Airport_fee AS airport_fee, file_month, file_month AS _partition_month
  FROM trip_records
),
typed AS (
  SELECT * REPLACE (
    CASE WHEN isfinite(passenger_count) AND trunc(passenger_count) BETWEEN -2147483648 AND 2147483647
         THEN CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count)
  FROM bronze
),
valid AS (
  SELECT * FROM typed
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pickup_ts < dropoff_ts
    AND passenger_count BETWEEN 1 AND 8 AND trip_distance > 0 AND total_amount > 0
),
candidate AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id, _partition_month
      ORDER BY total_amount NULLS LAST, fare_amount NULLS LAST, trip_distance NULLS LAST,
               passenger_count NULLS LAST, payment_type NULLS LAST, rate_code_id NULLS LAST,
               store_and_fwd_flag NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST,
               tolls_amount NULLS LAST, improvement_surcharge NULLS LAST, congestion_surcharge NULLS LAST,
               airport_fee NULLS LAST, file_month NULLS LAST) AS rn
    FROM valid)
  WHERE rn = 1
),
gate AS (
  SELECT _partition_month,
         count(pickup_ts) AS total_rows,
         [count(pickup_ts) = 0,
          count(*) FILTER (WHERE pickup_ts IS NOT NULL AND vendor_id IS NULL) / count(*) > 0.05,
          false,  -- a candidate has a pickup time
          count(*) FILTER (WHERE total_amount < 0.01) > 0,
          count(*) FILTER (WHERE passenger_count < 1 OR passenger_count > 8) > 0,
          count(*) FILTER (WHERE trip_distance < 0.01) > 0,
          count(*) FILTER (WHERE pickup_ts > localtimestamp) > 0] AS failed
  FROM (SELECT DISTINCT _partition_month FROM bronze) LEFT JOIN candidate USING (_partition_month) GROUP BY _partition_month
),
gate_failures AS (
  SELECT _partition_month, total_rows,
         list_filter(['not_empty', 'null_rate(vendor_id)', 'null_rate(pickup_ts)', 'value_range(total_amount)',
                      'value_range(passenger_count)', 'value_range(trip_distance)', 'no_future_timestamps(pickup_ts)'],
                     lambda name, i: failed[i]) AS failed_checks
  FROM gate
),
silver AS (
  SELECT c.* FROM candidate c JOIN gate_failures g USING (_partition_month)
  WHERE len(g.failed_checks) = 0 AND regexp_full_match(c._partition_month, '[0-9]{4}-(0[1-9]|1[0-2])')
)
"""


def duckdb_is_nan(col: str) -> str:
    """DuckDB: NaN test through the value's text, which plan rewrites based on
    Parquet statistics cannot drop (a stored NaN is missing from those statistics)."""
    return f"(CAST({col} AS VARCHAR) = 'nan')"


def duckdb_cents(col: str) -> str:
    """DuckDB: whole cents of a dollar column, half away from zero; NaN/inf give null."""
    return f"(CASE WHEN CAST({col} AS VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN CAST(round({col} * 100) AS BIGINT) END)"


def duckdb_cent_sum(col: str) -> str:
    """DuckDB: cent-exact sum in dollars, NaN if any NaN."""
    return f"(CASE WHEN count(*) FILTER (WHERE {duckdb_is_nan(col)}) > 0 THEN 'NaN'::DOUBLE ELSE sum({duckdb_cents(col)}) / 100.0::DOUBLE END)"


def duckdb_cent_sum_or_zero(col: str) -> str:
    """DuckDB: like :func:`duckdb_cent_sum` but an all-null input sums to 0."""
    return f"(CASE WHEN count(*) FILTER (WHERE {duckdb_is_nan(col)}) > 0 THEN 'NaN'::DOUBLE ELSE coalesce(sum({duckdb_cents(col)}), 0) / 100.0::DOUBLE END)"


def duckdb_cent_mean(col: str) -> str:
    """DuckDB: mean of whole cents rounded half away from zero, in dollars; NaN if any NaN."""
    s, n = f"sum({duckdb_cents(col)})", f"count({duckdb_cents(col)})"
    return (
        f"(CASE WHEN count(*) FILTER (WHERE {duckdb_is_nan(col)}) > 0 THEN 'NaN'::DOUBLE "
        f"WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0::DOUBLE END)"
    )


def duckdb_minutes(start: str = "pickup_ts", end: str = "dropoff_ts") -> str:
    """DuckDB: whole-second difference / 60, half away from zero to one decimal."""
    s = f"(epoch_us({end}) // 1000000 - epoch_us({start}) // 1000000)"
    return f"(sign({s}) * ((abs({s}) + 3) // 6) / 10.0::DOUBLE)"
