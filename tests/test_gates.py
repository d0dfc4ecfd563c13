"""The gate reports against DuckDB counts and a brute-force rule evaluation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import compare
from strata.plans import checks, derived


def test_silver_gate_counts_match_duckdb(spark, odd):
    got = compare.spark_rows(checks.silver_gate_report(spark, odd).drop("detail"))
    want = compare.duckdb_rows(compare.duckdb_over(odd), checks.SILVER_GATE_REPORT_COUNTS_DUCKDB)
    assert not compare.diff(got, want), compare.diff(got, want)


def _ge(v, bound):
    return v != v or v >= bound  # NaN is above every number


def _le(v, bound):
    return v == v and v <= bound


def _brute_force(rules: list, rows: list, delivered: set, layer: str, as_of: dt.datetime) -> dict:
    """Evaluate each rule of ``layer`` per month, one Python row at a time."""
    months = {m: [] for m in delivered}
    for row in rows:
        months.setdefault(row["_partition_month"], []).append(row)
    out = {}
    for month, mine in months.items():
        n = len(mine)
        for r in (r for r in rules if r["layer"] == layer):
            col, kind = r["column_name"], r["check_kind"]
            if kind == "not_empty":
                bad, ok = 0, n > 0
            elif col is None or col not in rows[0]:
                bad, ok = None, False
            else:
                values = [row[col] for row in mine]
                if kind == "null_rate":
                    bad = sum(v is None for v in values)
                    ok = n == 0 or bad / n <= r["max_rate"]
                elif kind == "value_range":
                    def inside(v):
                        return (r["lo"] is None or _ge(v, r["lo"])) and (r["hi"] is None or _le(v, r["hi"]))
                    bad = sum(1 for v in values if v is not None and not inside(v))
                    ok = bad == 0
                else:
                    bad = sum(1 for v in values if v is not None and v > as_of)
                    ok = bad == 0
            out[(month, r["rule_id"])] = (bad, ok)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rule_driven_gate_matches_brute_force(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    as_of = dt.datetime(2026, 1, 1)
    got = {(r["_partition_month"], r["rule_id"]): (r["bad_rows"], r["passed"])
           for r in checks.rule_driven_gate(spark, sf001, as_of=as_of).collect()}
    rules = [r.asDict() for r in spark.read.parquet(f"{sf001}/quality_rules.parquet").collect()]
    bronze = [r.asDict() for r in derived.typed_bronze(spark, sf001).drop("_ingested_at").collect()]
    silver = [r.asDict() for r in derived.candidate_silver(spark, sf001).drop("_ingested_at").collect()]
    delivered = {r.file_month for r in spark.read.parquet(f"{sf001}/trip_records.parquet").select("file_month").distinct().collect()}
    want = {**_brute_force(rules, bronze, delivered, "bronze", as_of), **_brute_force(rules, silver, delivered, "silver", as_of)}
    assert got == want


def test_a_month_without_valid_rows_fails_in_every_report(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/trip_records.parquet")
    # Made up for this test: a file whose trips all lack their end.
    broken = trips.where("file_month = '2023-02'").withColumn("tpep_dropoff_datetime", F.lit(None).cast("timestamp_ntz"))
    trips.where("file_month = '2023-01'").unionByName(broken).write.parquet(f"{tmp_path}/trip_records.parquet")
    spark.read.parquet(f"{sf001}/quality_rules.parquet").write.parquet(f"{tmp_path}/quality_rules.parquet")
    report = {(r[0], r["check"]): (r["passed"], r["total_rows"]) for r in checks.silver_gate_report(spark, str(tmp_path)).collect()}
    assert len(report) == 14 and report["2023-02", "not_empty"] == (False, 0) and report["2023-01", "not_empty"][0]
    outcome = {r[0]: (r["gate_passed"], r["failed_checks"], r["candidate_rows"]) for r in checks.gate_dry_run_all_months(spark, str(tmp_path)).collect()}
    assert outcome["2023-02"] == (False, ["not_empty"], 0) and len(outcome) == 2
    rules = checks.rule_driven_gate(spark, str(tmp_path)).where("layer = 'silver' and check_kind = 'not_empty'").collect()
    assert {r[0]: (r["passed"], r["layer_passed"]) for r in rules}["2023-02"] == (False, False)
