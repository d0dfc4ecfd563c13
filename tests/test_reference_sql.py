"""Every query with reference SQL equals DuckDB's answer on the edge-case tables."""

import pytest

import compare
from strata.plans import checks, commits, conformed, marts, rollups, storage

CASES = {
    "zone_revenue": (rollups.zone_revenue, rollups.ZONE_REVENUE_DUCKDB),
    "zone_duration_percentiles": (rollups.zone_duration_percentiles, rollups.ZONE_DURATION_PERCENTILES_EXACT_DUCKDB),
    "sql_duration_mart": (marts.sql_duration_mart, rollups.ZONE_DURATION_PERCENTILES_EXACT_DUCKDB),
    "sql_marts_build": (marts.sql_marts_build, rollups.GOLD_ALL_MONTHS_DUCKDB),
    "gold_publish_month": (storage.gold_publish_month, rollups.GOLD_NEWEST_MONTH_DUCKDB),
    "hourly_pickup_profile": (rollups.hourly_pickup_profile, rollups.HOURLY_PICKUP_PROFILE_DUCKDB),
    "fare_per_mile_fit": (rollups.fare_per_mile_fit, rollups.FARE_PER_MILE_FIT_DUCKDB),
    "normalize_column_names": (conformed.normalize_column_names, conformed.NORMALIZE_COLUMN_NAMES_DUCKDB),
    "late_trip_revenue_shift": (rollups.late_trip_revenue_shift, rollups.LATE_TRIP_REVENUE_SHIFT_DUCKDB),
    "legacy_zone_revenue": (rollups.legacy_zone_revenue, rollups.LEGACY_ZONE_REVENUE_DUCKDB),
    "legacy_vintage_ingest": (conformed.legacy_vintage_ingest, rollups.LEGACY_VINTAGE_INGEST_DUCKDB),
    "sql_revenue_mart": (marts.sql_revenue_mart, rollups.ZONE_REVENUE_DUCKDB),
    "zone_duration_percentiles_exact": (rollups.zone_duration_percentiles_exact, rollups.ZONE_DURATION_PERCENTILES_EXACT_DUCKDB),
    "daily_zone_trips": (rollups.daily_zone_trips, rollups.DAILY_ZONE_TRIPS_DUCKDB),
    "rolling_7day_zone_trips": (rollups.rolling_7day_zone_trips, rollups.ROLLING_7DAY_ZONE_TRIPS_DUCKDB),
    "od_pair_flows": (rollups.od_pair_flows, rollups.OD_PAIR_FLOWS_DUCKDB),
    "payment_type_mix": (rollups.payment_type_mix, rollups.PAYMENT_TYPE_MIX_DUCKDB),
    "vendor_month_summary": (rollups.vendor_month_summary, rollups.VENDOR_MONTH_SUMMARY_DUCKDB),
    "tip_rate_by_zone": (rollups.tip_rate_by_zone, rollups.TIP_RATE_BY_ZONE_DUCKDB),
    "airport_trip_summary": (rollups.airport_trip_summary, rollups.AIRPORT_TRIP_SUMMARY_DUCKDB),
    "distance_band_histogram": (rollups.distance_band_histogram, rollups.DISTANCE_BAND_HISTOGRAM_DUCKDB),
    "speed_outlier_trips": (rollups.speed_outlier_trips, rollups.SPEED_OUTLIER_TRIPS_DUCKDB),
    "zone_revenue_named": (rollups.zone_revenue_named, rollups.ZONE_REVENUE_NAMED_DUCKDB),
    "borough_month_revenue": (rollups.borough_month_revenue, rollups.BOROUGH_MONTH_REVENUE_DUCKDB),
    "revenue_rollup_cube": (rollups.revenue_rollup_cube, rollups.REVENUE_ROLLUP_CUBE_DUCKDB),
    "top_zones_by_revenue": (rollups.top_zones_by_revenue, rollups.TOP_ZONES_BY_REVENUE_DUCKDB),
    "zone_revenue_month_over_month": (rollups.zone_revenue_month_over_month, rollups.ZONE_REVENUE_MONTH_OVER_MONTH_DUCKDB),
    "approx_heavy_dropoff_zones": (rollups.approx_heavy_dropoff_zones, rollups.APPROX_HEAVY_DROPOFF_ZONES_DUCKDB),
    "trip_duration_anomalies": (rollups.trip_duration_anomalies, rollups.TRIP_DURATION_ANOMALIES_DUCKDB),
    "silver_row_accounting": (conformed.silver_row_accounting, conformed.SILVER_ROW_ACCOUNTING_DUCKDB),
    "trip_duration_minutes": (conformed.trip_duration_minutes, conformed.TRIP_DURATION_MINUTES_DUCKDB),
    "check_null_rate": (checks.check_null_rate, checks.CHECK_NULL_RATE_DUCKDB),
    "check_value_range": (checks.check_value_range, checks.CHECK_VALUE_RANGE_DUCKDB),
    "check_no_future_pickups": (checks.check_no_future_pickups, checks.CHECK_NO_FUTURE_PICKUPS_DUCKDB),
    "check_not_empty_requested_months": (checks.check_not_empty_requested_months, checks.CHECK_NOT_EMPTY_REQUESTED_MONTHS_DUCKDB),
    "gate_dry_run_all_months": (checks.gate_dry_run_all_months, checks.GATE_DRY_RUN_ALL_MONTHS_DUCKDB),
    "invalid_trip_reasons": (checks.invalid_trip_reasons, checks.INVALID_TRIP_REASONS_DUCKDB),
    "duplicate_trip_report": (checks.duplicate_trip_report, checks.DUPLICATE_TRIP_REPORT_DUCKDB),
    "late_row_report": (checks.late_row_report, checks.LATE_ROW_REPORT_DUCKDB),
    "cross_file_repeat_report": (checks.cross_file_repeat_report, checks.CROSS_FILE_REPEAT_REPORT_DUCKDB),
    "fare_component_reconciliation": (checks.fare_component_reconciliation, checks.FARE_COMPONENT_RECONCILIATION_DUCKDB),
    "unknown_zone_report": (checks.unknown_zone_report, checks.UNKNOWN_ZONE_REPORT_DUCKDB),
    "table_write_history": (commits.table_write_history, commits.TABLE_WRITE_HISTORY_DUCKDB),
    "snapshot_month_coverage": (commits.snapshot_month_coverage, commits.SNAPSHOT_MONTH_COVERAGE_DUCKDB),
    "snapshot_lineage_chains": (commits.snapshot_lineage_chains, commits.SNAPSHOT_LINEAGE_CHAINS_DUCKDB),
    "run_request_validation": (commits.run_request_validation, commits.RUN_REQUEST_VALIDATION_DUCKDB),
    "run_request_resubmissions": (commits.run_request_resubmissions, commits.RUN_REQUEST_RESUBMISSIONS_DUCKDB),
    "run_request_outcomes": (commits.run_request_outcomes, commits.RUN_REQUEST_OUTCOMES_DUCKDB),
    "staging_trips_view": (marts.staging_trips_view, marts.STAGING_TRIPS_VIEW_DUCKDB),
    "sql_assertions_run": (marts.sql_assertions_run, marts.SQL_ASSERTIONS_RUN_DUCKDB),
    "sql_assertion_failures": (marts.sql_assertion_failures, marts.SQL_ASSERTION_FAILURES_DUCKDB),
    "create_month_partitioned_table": (storage.create_month_partitioned_table, storage.CREATE_MONTH_PARTITIONED_TABLE_DUCKDB),
    "sorted_month_write": (storage.sorted_month_write, storage.SORTED_MONTH_WRITE_DUCKDB),
    "month_layers_run": (storage.month_layers_run, storage.MONTH_LAYERS_RUN_DUCKDB),
    "backfill_all_months": (storage.backfill_all_months, storage.BACKFILL_ALL_MONTHS_DUCKDB),
}


@pytest.fixture(scope="module")
def odd_duckdb(odd):
    return compare.duckdb_over(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_edge_case_tables(spark, odd, odd_duckdb, name):
    job, sql = CASES[name]
    got = compare.spark_rows(job(spark, odd))
    want = compare.duckdb_rows(odd_duckdb, sql)
    assert not compare.diff(got, want), compare.diff(got, want)
