"""Quality reports over every delivered month: checks, gates and audits.

These jobs report instead of raising, so an operator can see every month's
outcome at once before any layer job runs or writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.names import valid_month_column
from strata.operators import audits, conform, quality
from strata.plans import derived
from strata.plans.derived import bronze_all_months, candidate_silver, delivered_months, gate_by_month, passing_months, typed_bronze
from strata.sources import raw

MONTH = "_partition_month"


def check_null_rate(spark: SparkSession, source_dir: str, limit: float = 0.05) -> DataFrame:
    """Per month and source column: null share in typed bronze and whether it is within ``limit``."""
    return audits.null_rates(typed_bronze(spark, source_dir), audits.SOURCE_COLUMNS, limit)


def vendor_feed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and monthly file: days without a pickup and the longest run of them."""
    return audits.vendor_feed_gaps(bronze_all_months(spark, source_dir))


def silver_run_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that differ between the silver of first deliveries and that of reissued files.

    Only months that were delivered twice and pass the gate both times are compared.
    """
    names = raw.read_trip_records(spark, source_dir).columns
    runs = []
    for table in ("trip_records", "reissued_trip_records"):
        records = raw.read_table(spark, source_dir, table).select(*names)
        bronze = conform.to_bronze(records, raw.table_path(source_dir, table), table, F.col("file_month"))
        runs.append(conform.to_candidate_silver(bronze))
    first, second = (passing_months(gate_by_month(run)) for run in runs)
    # At most one row per month label: a bounded broadcast.
    months = F.broadcast(first.join(second, "_passing_month"))
    return audits.silver_run_diff(*(run.join(months, run[MONTH] == months["_passing_month"], "left_semi") for run in runs))


# Inclusive bounds checked on typed bronze: (column, lo, hi); None is open.
VALUE_BOUNDS = [("passenger_count", 1.0, 8.0), ("trip_distance", 0.01, None), ("total_amount", 0.01, None)]


def check_value_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: values outside bounds for passengers, distance and total (nulls pass)."""
    return audits.value_ranges(typed_bronze(spark, source_dir), VALUE_BOUNDS).select(
        MONTH, "column_name", "lo", "hi", "bad_rows", "passed"
    )


def check_no_future_pickups(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per month: pickups and dropoffs later than ``as_of`` (default: now)."""
    return audits.future_timestamps(typed_bronze(spark, source_dir), as_of or dt.datetime.now())


def check_not_empty_requested_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each distinct well-formed requested month: its trip file's rows and whether any exist."""
    requests = raw.read_table(spark, source_dir, "run_requests")
    months = requests.where(valid_month_column("requested_month")).select(F.col("requested_month").alias("month")).distinct()
    counts = raw.read_trip_records(spark, source_dir).groupBy(F.col("file_month").alias("_fm")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    joined = months.join(counts, months["month"] == counts["_fm"], "left")
    rows = F.coalesce("_rows", F.lit(0).cast("long"))
    return joined.select("month", rows.alias("rows"), (rows > 0).alias("passed"))


def silver_gate_report(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The seven silver checks for every month's candidate rows, reported not raised."""
    return gate_by_month(candidate_silver(spark, source_dir), as_of or dt.datetime.now(), delivered_months(spark, source_dir))


def gate_dry_run_all_months(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per month: would the gate pass, which checks fail (in order), candidate rows."""
    report = silver_gate_report(spark, source_dir, as_of)
    failed = F.filter(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "check", "passed"))), lambda s: F.when(~s["passed"], s["check"])),
        lambda c: c.isNotNull(),
    )
    return report.groupBy(MONTH).agg(
        F.bool_and("passed").alias("gate_passed"), failed.alias("failed_checks"), F.max("total_rows").alias("candidate_rows")
    )


# Rules that one gate applies at most; each adds an aggregate to the plan.
MAX_RULES = 1000


def rule_checks(rules: list) -> list[tuple[int, str, int, quality.Check]]:
    """Checks built from rows of the rule table: (rule_id, layer, position, check)."""
    out = []
    for r in rules:
        kind = r["check_kind"]
        if kind == quality.NOT_EMPTY:
            check = quality.not_empty()
        elif r["column_name"] is None:
            check = quality.Check(kind, None, unusable="no column named")
        elif kind == quality.NULL_RATE:
            check = quality.null_rate(r["column_name"], r["max_rate"] if r["max_rate"] is not None else 0.0)
        elif kind == quality.VALUE_RANGE:
            check = quality.value_range(r["column_name"], r["lo"], r["hi"])
        elif kind == quality.NO_FUTURE:
            check = quality.no_future_timestamps(r["column_name"], as_of=None)
        else:
            check = quality.Check(kind, r["column_name"], unusable=f"unknown check kind {kind!r}")
        out.append((int(r["rule_id"]), r["layer"], int(r["position"]), check))
    return out


def _layer_report(df: DataFrame, months: DataFrame, layer: str, checks: list[tuple[int, str, int, quality.Check]]) -> DataFrame | None:
    mine = [c for c in checks if c[1] == layer]
    if not mine:
        return None
    report = quality.check_report(df, [c[3] for c in mine], by=[MONTH], groups=months)
    ids = F.array(*[F.struct(F.lit(i + 1).alias("_p"), F.lit(rid).alias("rule_id"), F.lit(pos).alias("position"), F.lit(ch.kind).alias("check_kind"), F.lit(ch.column).cast("string").alias("column_name")) for i, (rid, _, pos, ch) in enumerate(mine)])
    meta = df.sparkSession.range(1).select(F.inline(ids))
    # One row per rule of this layer, counted above: a bounded broadcast.
    return report.join(F.broadcast(meta), report["position"] == meta["_p"]).select(
        MONTH, "rule_id", F.lit(layer).alias("layer"), meta["position"], "check_kind", "column_name",
        "bad_rows", "total_rows", "passed",
    )


def rule_driven_gate(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Apply the rules stored in ``quality_rules`` to bronze and candidate silver months.

    The rule table is configuration (a handful of rows), read once to build the
    aggregates; every layer's rules then run as one aggregate per layer.
    """
    rules = raw.read_table(spark, source_dir, "quality_rules").orderBy("position", "rule_id").limit(MAX_RULES + 1).collect()
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules are no configuration")
    checks = rule_checks(rules)
    when = as_of or dt.datetime.now()
    checks = [
        (rid, layer, pos, quality.Check(c.kind, c.column, c.lo, c.hi, c.max_rate, when, c.unusable))
        for rid, layer, pos, c in checks
    ]
    months = delivered_months(spark, source_dir)
    parts = [
        _layer_report(typed_bronze(spark, source_dir), months, "bronze", checks),
        _layer_report(candidate_silver(spark, source_dir), months, "silver", checks),
    ]
    parts = [p for p in parts if p is not None]
    if not parts:
        schema = "_partition_month string, rule_id int, layer string, position int, check_kind string, column_name string, bad_rows bigint, total_rows bigint, passed boolean, layer_passed boolean"
        return spark.createDataFrame([], schema)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    layer_ok = F.bool_and("passed").over(Window.partitionBy(MONTH, "layer"))
    return report.withColumn("layer_passed", layer_ok)


def invalid_trip_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and validity rule: typed bronze rows breaking it, zeros kept."""
    return audits.invalid_trip_reasons(typed_bronze(spark, source_dir))


def duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: valid rows, distinct rows, distinct trip keys and conflicting keys."""
    return audits.duplicate_trip_report(conform.filter_valid_trips(typed_bronze(spark, source_dir)))


def late_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per (file month, pickup month), with late and ahead flags."""
    return audits.late_row_report(bronze_all_months(spark, source_dir))


def cross_file_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trip keys delivered in two or more monthly files."""
    return audits.cross_file_repeats(conform.filter_valid_trips(typed_bronze(spark, source_dir)))


def fare_component_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: trips whose total differs from the sum of its parts, in cents."""
    return audits.fare_component_reconciliation(typed_bronze(spark, source_dir))


def unknown_zone_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup and dropoff zone ids the lookup does not know, with row counts."""
    return audits.unknown_zone_report(
        raw.read_trip_records(spark, source_dir).select(
            F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id")
        ),
        raw.read_table(spark, source_dir, "taxi_zones"),
    )


# DuckDB reference SQL over the delivered tables, registered as views by name.
_S = derived.SILVER_DUCKDB_CTES

CHECK_NULL_RATE_DUCKDB = _S + """
, cols AS (
  UNPIVOT (SELECT _partition_month,
                  {counts}
           FROM typed GROUP BY _partition_month)
  ON COLUMNS(* EXCLUDE (_partition_month, total)) INTO NAME column_name VALUE nulls)
SELECT _partition_month, column_name, nulls, total,
       CASE WHEN total > 0 THEN nulls / total ELSE 0.0 END AS null_rate,
       CASE WHEN total > 0 THEN nulls / total ELSE 0.0 END <= 0.05 AS passed
FROM cols
""".replace(
    "{counts}",
    "count(*) AS total, " + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in audits.SOURCE_COLUMNS),
)

CHECK_VALUE_RANGE_DUCKDB = _S + """
SELECT _partition_month, 'passenger_count' AS column_name, 1.0::DOUBLE AS lo, 8.0::DOUBLE AS hi,
       count(*) FILTER (WHERE passenger_count < 1 OR passenger_count > 8) AS bad_rows FROM typed GROUP BY ALL
UNION ALL
SELECT _partition_month, 'trip_distance', 0.01::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE trip_distance < 0.01) FROM typed GROUP BY ALL
UNION ALL
SELECT _partition_month, 'total_amount', 0.01::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE total_amount < 0.01) FROM typed GROUP BY ALL
""".strip()
CHECK_VALUE_RANGE_DUCKDB = f"SELECT *, bad_rows = 0 AS passed FROM ({CHECK_VALUE_RANGE_DUCKDB})"

CHECK_NO_FUTURE_PICKUPS_DUCKDB = _S + """
SELECT _partition_month, count(*) FILTER (WHERE pickup_ts > localtimestamp) AS future_pickups,
       count(*) FILTER (WHERE dropoff_ts > localtimestamp) AS future_dropoffs,
       count(*) FILTER (WHERE pickup_ts > localtimestamp) = 0 AS passed
FROM typed GROUP BY ALL
"""

CHECK_NOT_EMPTY_REQUESTED_MONTHS_DUCKDB = """
WITH m AS (SELECT DISTINCT requested_month AS month FROM run_requests
           WHERE regexp_full_match(requested_month, '[0-9]{4}-(0[1-9]|1[0-2])')),
c AS (SELECT file_month, count(*) AS n FROM trip_records GROUP BY ALL)
SELECT m.month, coalesce(c.n, 0) AS rows, coalesce(c.n, 0) > 0 AS passed
FROM m LEFT JOIN c ON m.month = c.file_month
"""

GATE_DRY_RUN_ALL_MONTHS_DUCKDB = _S + """
SELECT _partition_month, len(failed_checks) = 0 AS gate_passed, failed_checks, total_rows AS candidate_rows
FROM gate_failures
"""

INVALID_TRIP_REASONS_DUCKDB = _S + """
, r AS (SELECT _partition_month,
               count(*) FILTER (WHERE pickup_ts IS NULL) AS pickup_null,
               count(*) FILTER (WHERE dropoff_ts IS NULL) AS dropoff_null,
               count(*) FILTER (WHERE pickup_ts >= dropoff_ts) AS not_before_dropoff,
               count(*) FILTER (WHERE passenger_count IS NULL OR passenger_count NOT BETWEEN 1 AND 8) AS passengers_out_of_range,
               count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance <= 0) AS distance_not_positive,
               count(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0) AS total_not_positive
        FROM typed GROUP BY ALL)
UNPIVOT r ON COLUMNS(* EXCLUDE (_partition_month)) INTO NAME rule VALUE failing_rows
"""

DUPLICATE_TRIP_REPORT_DUCKDB = _S + """
, rows_ AS (SELECT _partition_month, vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id,
                   count(*) AS copies
            FROM valid GROUP BY _partition_month, vendor_id, pickup_ts, dropoff_ts, pickup_location_id,
                     dropoff_location_id, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, payment_type,
                     fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
                     congestion_surcharge, airport_fee, file_month),
keys AS (SELECT _partition_month, vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id,
                sum(copies) AS rows_, count(*) AS distinct_rows FROM rows_ GROUP BY ALL)
SELECT _partition_month, sum(rows_) AS valid_rows, sum(distinct_rows) AS distinct_rows,
       count(*) AS distinct_keys, count(*) FILTER (WHERE distinct_rows >= 2) AS conflicting_keys
FROM keys GROUP BY ALL
"""

LATE_ROW_REPORT_DUCKDB = _S + """
SELECT file_month, strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS rows,
       strftime(pickup_ts, '%Y-%m') < file_month AS is_late, strftime(pickup_ts, '%Y-%m') > file_month AS is_ahead
FROM bronze GROUP BY ALL
"""

CROSS_FILE_REPEAT_REPORT_DUCKDB = _S + """
SELECT vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id,
       list_sort(list(DISTINCT file_month)) AS months, CAST(count(DISTINCT file_month) AS INTEGER) AS files
FROM valid GROUP BY ALL HAVING count(DISTINCT file_month) >= 2
"""

FARE_COMPONENT_RECONCILIATION_DUCKDB = _S + """
, p AS (SELECT _partition_month, coalesce({nan_total}, false) AS nan_total,
               {cents_total} AS t,
               {parts} AS parts
        FROM typed)
SELECT _partition_month, count(*) AS rows,
       count(*) FILTER (WHERE NOT nan_total AND t <> parts) AS mismatched_rows,
       count(*) FILTER (WHERE nan_total) AS nan_totals,
       coalesce(sum(t - parts) FILTER (WHERE NOT nan_total AND t <> parts), 0) / 100.0::DOUBLE AS mismatch_amount
FROM p GROUP BY ALL
""".replace("{nan_total}", derived.duckdb_is_nan("total_amount")).replace("{cents_total}", derived.duckdb_cents("total_amount")).replace(
    "{parts}", " + ".join(f"coalesce({derived.duckdb_cents(c)}, 0)" for c in audits.FARE_PARTS)
)

UNKNOWN_ZONE_REPORT_DUCKDB = """
WITH r AS (SELECT 'pickup' AS role, PULocationID AS location_id FROM trip_records
           UNION ALL SELECT 'dropoff', DOLocationID FROM trip_records)
SELECT role, location_id, count(*) AS trips FROM r
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY ALL
"""

# The numeric part of silver_gate_report (its detail column is free text).
SILVER_GATE_REPORT_COUNTS_DUCKDB = _S + """
, counts AS (
  SELECT _partition_month, count(pickup_ts) AS total_rows,
         [0,
          count(*) FILTER (WHERE pickup_ts IS NOT NULL AND vendor_id IS NULL),
          0,  -- a candidate has a pickup time
          count(*) FILTER (WHERE total_amount < 0.01),
          count(*) FILTER (WHERE passenger_count < 1 OR passenger_count > 8),
          count(*) FILTER (WHERE trip_distance < 0.01),
          count(*) FILTER (WHERE pickup_ts > localtimestamp)] AS bad
  FROM (SELECT DISTINCT _partition_month FROM bronze) LEFT JOIN candidate USING (_partition_month) GROUP BY _partition_month)
SELECT _partition_month, position, "check", passed, bad_rows, total_rows FROM (
  SELECT _partition_month, total_rows, position,
         ['not_empty', 'null_rate(vendor_id)', 'null_rate(pickup_ts)', 'value_range(total_amount)',
          'value_range(passenger_count)', 'value_range(trip_distance)', 'no_future_timestamps(pickup_ts)'][position] AS "check",
         CASE position WHEN 1 THEN total_rows > 0
                       WHEN 2 THEN total_rows = 0 OR bad[2] / total_rows <= 0.05
                       ELSE bad[position] = 0 END AS passed,
         CAST(bad[position] AS BIGINT) AS bad_rows
  FROM (SELECT *, UNNEST(range(1, 8)) AS position FROM counts))
"""
