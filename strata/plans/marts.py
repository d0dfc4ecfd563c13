"""The SQL layer: a staging view over silver, two marts and post-build assertions.

The marts restate the gold rollups in Spark SQL over the staging view and are
rebuilt whole on every run, so months that vanished from silver vanish from
the marts. Money is aggregated in whole cents and rounded half away from zero
with integer arithmetic, and durations use the same integer rounding as the
DataFrame jobs, so marts and gold agree in values and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import derived
from strata.plans.derived import silver_all_months
from strata.sources import tables
from strata.sources.scratch import scratch_warehouse
from strata.sources.tables import Warehouse

STAGING_VIEW = "stg_silver_trips"
REVENUE_MART = "zone_revenue"
DURATION_MART = "zone_duration_percentiles"
SILVER = "yellow_trips_silver"

# Whole seconds between two timestamps, each floored to its second, wall clock.
_EPOCH_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST({ts} AS TIMESTAMP_NTZ))"
_SECONDS = (
    f"(({_EPOCH_MICROS.format(ts='dropoff_ts')} - pmod({_EPOCH_MICROS.format(ts='dropoff_ts')}, 1000000)) div 1000000"
    f" - ({_EPOCH_MICROS.format(ts='pickup_ts')} - pmod({_EPOCH_MICROS.format(ts='pickup_ts')}, 1000000)) div 1000000)"
)

# The staging view: ten silver columns plus trip minutes to one decimal place.
STAGING_VIEW_SQL = f"""
SELECT vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id,
       passenger_count, trip_distance, fare_amount, total_amount, _partition_month,
       (CASE WHEN {_SECONDS} < 0 THEN -1 ELSE 1 END) * ((abs({_SECONDS}) + 3) div 6) / 10.0D
         AS duration_minutes
FROM {{silver}}
"""


def _cents(col: str) -> str:
    return f"try_cast(round({col} * 100) AS BIGINT)"


def _beyond(col: str) -> str:
    """Sum of infinities and of amounts too large for 64-bit cents; null if there are none."""
    return f"sum(CASE WHEN {_cents(col)} IS NULL AND NOT isnan({col}) THEN {col} END)"


def _cent_sum(col: str) -> str:
    return (
        f"CASE WHEN count_if(isnan({col})) > 0 THEN double('NaN') "
        f"WHEN {_beyond(col)} IS NULL THEN sum({_cents(col)}) / 100.0D "
        f"ELSE coalesce(sum({_cents(col)}) / 100.0D, 0.0D) + {_beyond(col)} END"
    )


def _cent_mean(col: str) -> str:
    s, n = f"sum({_cents(col)})", f"count({_cents(col)})"
    return (
        f"CASE WHEN count_if(isnan({col})) > 0 THEN double('NaN') "
        f"WHEN {_beyond(col)} IS NOT NULL THEN (coalesce({s} / 100.0D, 0.0D) + {_beyond(col)}) / count({col}) "
        f"WHEN {n} > 0 THEN (CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * ((2 * abs({s}) + {n}) div (2 * {n})) / 100.0D END"
    )


# Revenue per pickup zone and month over the staging view.
REVENUE_MART_SQL = f"""
SELECT pickup_location_id, _partition_month,
       count(1) AS trip_count,
       {_cent_sum('total_amount')} AS total_revenue,
       {_cent_mean('total_amount')} AS avg_revenue,
       {_cent_mean('trip_distance')} AS avg_distance_miles
FROM {STAGING_VIEW}
GROUP BY pickup_location_id, _partition_month
"""

# Duration percentiles per pickup zone and month over the staging view: for p
# in 0.5, 0.75, 0.95 the smallest duration with at least p of the group's
# durations at or below it, from counts per distinct duration.
DURATION_MART_SQL = f"""
WITH counted AS (
  SELECT pickup_location_id, _partition_month, duration_minutes, count(1) AS k
  FROM {STAGING_VIEW}
  GROUP BY pickup_location_id, _partition_month, duration_minutes
),
ranked AS (
  SELECT *,
         sum(CASE WHEN duration_minutes IS NOT NULL THEN k ELSE 0 END) OVER (
           PARTITION BY pickup_location_id, _partition_month ORDER BY duration_minutes ASC NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(CASE WHEN duration_minutes IS NOT NULL THEN k ELSE 0 END) OVER (
           PARTITION BY pickup_location_id, _partition_month) AS n
  FROM counted
)
SELECT pickup_location_id, _partition_month, sum(k) AS trip_count,
       min(CASE WHEN duration_minutes IS NOT NULL AND cum * 100 >= n * 50 THEN duration_minutes END) AS p50_minutes,
       min(CASE WHEN duration_minutes IS NOT NULL AND cum * 100 >= n * 75 THEN duration_minutes END) AS p75_minutes,
       min(CASE WHEN duration_minutes IS NOT NULL AND cum * 100 >= n * 95 THEN duration_minutes END) AS p95_minutes
FROM ranked
GROUP BY pickup_location_id, _partition_month
"""

# Post-build assertions: (name, table, condition of a failing row).
ASSERTIONS = [
    ("silver_pickup_ts_not_null", "silver", "pickup_ts IS NULL"),
    ("silver_dropoff_ts_not_null", "silver", "dropoff_ts IS NULL"),
    ("silver_partition_month_not_null", "silver", "_partition_month IS NULL"),
    ("revenue_zone_not_null", "revenue", "pickup_location_id IS NULL"),
    ("revenue_month_not_null", "revenue", "_partition_month IS NULL"),
    ("revenue_trip_count_not_null", "revenue", "trip_count IS NULL"),
    ("durations_zone_not_null", "durations", "pickup_location_id IS NULL"),
    ("durations_month_not_null", "durations", "_partition_month IS NULL"),
    ("durations_trip_count_not_null", "durations", "trip_count IS NULL"),
    ("revenue_nonnegative", "revenue", "total_revenue < 0"),
    ("percentile_order", "durations", "p50_minutes > p75_minutes OR p75_minutes > p95_minutes"),
]

# Assertions whose failing rows are listed per mart row.
ROW_ASSERTIONS = ["revenue_nonnegative", "percentile_order", "revenue_zone_not_null", "durations_zone_not_null"]


def register_staging_view(spark: SparkSession, silver_table: str) -> DataFrame:
    """Create or replace the temp view ``stg_silver_trips`` over a silver table name."""
    view = spark.sql(STAGING_VIEW_SQL.format(silver=silver_table))
    view.createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def materialize_model(
    spark: SparkSession, warehouse: Warehouse, name: str, sql: str, materialized: str = "view"
) -> DataFrame:
    """Store a named SQL model as a view (recomputed on read) or a table (rebuilt whole)."""
    model = spark.sql(sql)
    if materialized == "view":
        model.createOrReplaceTempView(name)
        return spark.table(name)
    if materialized == "table":
        tables.replace_table(spark, warehouse, name, model, run_id=name)
        return tables.read_table(spark, warehouse, name)
    raise ValueError(f"materialized must be 'view' or 'table', got {materialized!r}")


def build_marts(spark: SparkSession, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Register the staging view over the warehouse's silver table and rebuild both marts."""
    register_staging_view(spark, warehouse.qualified(SILVER))
    revenue = materialize_model(spark, warehouse, REVENUE_MART, REVENUE_MART_SQL, "table")
    durations = materialize_model(spark, warehouse, DURATION_MART, DURATION_MART_SQL, "table")
    return revenue, durations


def join_marts(revenue: DataFrame, durations: DataFrame) -> DataFrame:
    """Both marts side by side per (zone, month), null zone included."""
    keys = ["pickup_location_id", "_partition_month"]
    cond = [revenue[k].eqNullSafe(durations[k]) for k in keys]
    return revenue.join(durations, cond, "full").select(
        *[F.coalesce(revenue[k], durations[k]).alias(k) for k in keys],
        F.coalesce(revenue["trip_count"], durations["trip_count"]).alias("trip_count"),
        revenue["total_revenue"],
        revenue["avg_revenue"],
        revenue["avg_distance_miles"],
        durations["p50_minutes"],
        durations["p75_minutes"],
        durations["p95_minutes"],
    )


def run_assertions(silver: DataFrame, revenue: DataFrame, durations: DataFrame) -> DataFrame:
    """Failing rows per assertion: one aggregate per table, eleven report rows."""
    sources = {"silver": silver, "revenue": revenue, "durations": durations}
    parts = []
    for table, df in sources.items():
        mine = [(name, cond) for name, t, cond in ASSERTIONS if t == table]
        counts = df.agg(*[F.count_if(F.expr(cond)).alias(name) for name, cond in mine])
        rows = F.array(*[F.struct(F.lit(name).alias("assertion"), F.col(name).alias("failing_rows")) for name, _ in mine])
        parts.append(counts.select(F.inline(rows)))
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return report.withColumn("passed", F.col("failing_rows") == 0)


def assertion_failures(revenue: DataFrame, durations: DataFrame) -> DataFrame:
    """The mart rows breaking each row-level assertion (a row may appear twice)."""
    sources = {"revenue": revenue, "durations": durations}
    parts = []
    for name, table, cond in ASSERTIONS:
        if name in ROW_ASSERTIONS:
            parts.append(
                sources[table].where(F.expr(cond)).select(F.lit(name).alias("assertion"), "pickup_location_id", "_partition_month")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def materialize_silver(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    """A fresh warehouse whose silver table holds every month that passes the gate.

    Same rows as running the silver job for each passing month, written in one
    partitioned write.
    """
    warehouse = scratch_warehouse(spark, purpose)
    tables.overwrite_partitions(spark, warehouse, SILVER, silver_all_months(spark, source_dir), run_id=purpose)
    return warehouse


def staging_trips_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging view over a silver table of all passing months."""
    warehouse = materialize_silver(spark, source_dir, "staging")
    return register_staging_view(spark, warehouse.qualified(SILVER))


def sql_revenue_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone revenue mart, rebuilt whole from the staging view."""
    warehouse = materialize_silver(spark, source_dir, "marts")
    register_staging_view(spark, warehouse.qualified(SILVER))
    return materialize_model(spark, warehouse, REVENUE_MART, REVENUE_MART_SQL, "table")


def sql_duration_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone duration-percentile mart, rebuilt whole from the staging view."""
    warehouse = materialize_silver(spark, source_dir, "marts")
    register_staging_view(spark, warehouse.qualified(SILVER))
    return materialize_model(spark, warehouse, DURATION_MART, DURATION_MART_SQL, "table")


def sql_marts_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view and both marts rebuilt; the marts joined per (zone, month)."""
    warehouse = materialize_silver(spark, source_dir, "marts")
    revenue, durations = build_marts(spark, warehouse)
    return join_marts(revenue, durations)


def sql_assertions_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven assertions on silver and the marts, with failing row counts."""
    warehouse = materialize_silver(spark, source_dir, "marts")
    revenue, durations = build_marts(spark, warehouse)
    return run_assertions(tables.read_table(spark, warehouse, SILVER), revenue, durations)


def sql_assertion_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows that break the row-level assertions."""
    warehouse = materialize_silver(spark, source_dir, "marts")
    revenue, durations = build_marts(spark, warehouse)
    return assertion_failures(revenue, durations)


def materialize_staging_and_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the staging model as a view and the revenue model as a table.

    Returns the table-stored revenue model read back. The view stays
    registered and is recomputed whenever it is read.
    """
    warehouse = materialize_silver(spark, source_dir, "models")
    materialize_model(spark, warehouse, STAGING_VIEW, STAGING_VIEW_SQL.format(silver=warehouse.qualified(SILVER)), "view")
    return materialize_model(spark, warehouse, REVENUE_MART, REVENUE_MART_SQL, "table")


# DuckDB reference SQL over the delivered tables, registered as views by name.
STAGING_TRIPS_VIEW_DUCKDB = derived.SILVER_DUCKDB_CTES + f"""
SELECT vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id, passenger_count,
       trip_distance, fare_amount, total_amount, _partition_month, {derived.duckdb_minutes()} AS duration_minutes
FROM silver
"""

_MART_CTES = derived.SILVER_DUCKDB_CTES + f"""
, revenue AS (SELECT pickup_location_id, _partition_month, count(*) AS trip_count,
                     {derived.duckdb_cent_sum('total_amount')} AS total_revenue FROM silver GROUP BY ALL)
"""

SQL_ASSERTIONS_RUN_DUCKDB = _MART_CTES + """
, counts AS (
  SELECT 'silver_pickup_ts_not_null' AS assertion, (SELECT count(*) FROM silver WHERE pickup_ts IS NULL) AS failing_rows
  UNION ALL SELECT 'silver_dropoff_ts_not_null', (SELECT count(*) FROM silver WHERE dropoff_ts IS NULL)
  UNION ALL SELECT 'silver_partition_month_not_null', (SELECT count(*) FROM silver WHERE _partition_month IS NULL)
  UNION ALL SELECT 'revenue_zone_not_null', (SELECT count(*) FROM revenue WHERE pickup_location_id IS NULL)
  UNION ALL SELECT 'revenue_month_not_null', (SELECT count(*) FROM revenue WHERE _partition_month IS NULL)
  UNION ALL SELECT 'revenue_trip_count_not_null', (SELECT count(*) FROM revenue WHERE trip_count IS NULL)
  UNION ALL SELECT 'durations_zone_not_null', (SELECT count(*) FROM revenue WHERE pickup_location_id IS NULL)
  UNION ALL SELECT 'durations_month_not_null', (SELECT count(*) FROM revenue WHERE _partition_month IS NULL)
  UNION ALL SELECT 'durations_trip_count_not_null', (SELECT count(*) FROM revenue WHERE trip_count IS NULL)
  UNION ALL SELECT 'revenue_nonnegative', (SELECT count(*) FROM revenue WHERE total_revenue < 0)
  UNION ALL SELECT 'percentile_order', 0)
SELECT assertion, failing_rows, failing_rows = 0 AS passed FROM counts
"""

SQL_ASSERTION_FAILURES_DUCKDB = _MART_CTES + """
SELECT 'revenue_nonnegative' AS assertion, pickup_location_id, _partition_month FROM revenue WHERE total_revenue < 0
UNION ALL SELECT 'revenue_zone_not_null', pickup_location_id, _partition_month FROM revenue WHERE pickup_location_id IS NULL
UNION ALL SELECT 'durations_zone_not_null', pickup_location_id, _partition_month FROM revenue WHERE pickup_location_id IS NULL
"""
