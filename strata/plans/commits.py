"""Reports over the commit log and the run-request log read from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import commits
from strata.sources import raw
from strata.sources.scratch import shared_root


def table_write_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: commits by kind, rows added and deleted, first and last commit."""
    return commits.table_write_history(raw.read_table(spark, source_dir, "table_snapshots"))


def snapshot_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and month: the latest commit that wrote it and how many did."""
    return commits.snapshot_month_coverage(raw.read_table(spark, source_dir, "table_snapshots"))


def snapshot_lineage_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: the chain from its newest snapshot back through listed parents."""
    shared_root(spark)
    return commits.snapshot_lineage_chains(raw.read_table(spark, source_dir, "table_snapshots"))


def run_request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every run request with whether its month argument is well-formed."""
    return commits.run_request_validation(raw.read_table(spark, source_dir, "run_requests"))


def run_request_resubmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run requests submitted more than once with the same layer, month and run id."""
    return commits.run_request_resubmissions(raw.read_table(spark, source_dir, "run_requests"))


# DuckDB reference SQL over the delivered tables, registered as views by name.
TABLE_WRITE_HISTORY_DUCKDB = """
WITH s AS (SELECT DISTINCT * FROM table_snapshots)
SELECT table_name, count(*) AS snapshot_count,
       count(*) FILTER (WHERE operation = 'append') AS appends,
       count(*) FILTER (WHERE operation = 'overwrite') AS overwrites,
       count(*) FILTER (WHERE operation = 'delete') AS deletes,
       sum(added_records) AS rows_added, coalesce(sum(deleted_records), 0) AS rows_deleted,
       min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at
FROM s GROUP BY ALL
"""

SNAPSHOT_MONTH_COVERAGE_DUCKDB = """
WITH s AS (SELECT DISTINCT * FROM table_snapshots WHERE partition_month IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, partition_month ORDER BY committed_at DESC, snapshot_id DESC) AS rn,
             count(*) OVER (PARTITION BY table_name, partition_month) AS commits FROM s)
SELECT table_name, partition_month, snapshot_id AS last_snapshot_id, operation AS last_operation,
       committed_at AS last_committed_at, run_id AS last_run_id, commits
FROM r WHERE rn = 1
"""

SNAPSHOT_LINEAGE_CHAINS_DUCKDB = """
WITH RECURSIVE s AS (SELECT DISTINCT snapshot_id, parent_snapshot_id, table_name, committed_at FROM table_snapshots),
heads AS (SELECT table_name, arg_max(snapshot_id, (committed_at, snapshot_id)) AS head FROM s GROUP BY ALL),
walk(table_name, head, node, parent, len, seen) AS (
  SELECT h.table_name, h.head, s.snapshot_id, s.parent_snapshot_id, 1, [s.snapshot_id]
  FROM heads h JOIN s ON s.snapshot_id = h.head
  UNION ALL
  SELECT w.table_name, w.head, p.snapshot_id, p.parent_snapshot_id, w.len + 1, list_append(w.seen, p.snapshot_id)
  FROM walk w JOIN s p ON p.snapshot_id = w.parent AND p.table_name = w.table_name
  WHERE NOT list_contains(w.seen, p.snapshot_id)),
last AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY len DESC) AS rn FROM walk)
SELECT l.table_name, l.head AS head_snapshot_id, CAST(l.len AS BIGINT) AS chain_length, l.node AS root_snapshot_id,
       l.parent IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s WHERE s.snapshot_id = l.parent AND s.table_name = l.table_name) AS broken
FROM last l WHERE rn = 1
"""

RUN_REQUEST_VALIDATION_DUCKDB = """
SELECT request_id, requested_month,
       coalesce(regexp_full_match(requested_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS month_valid
FROM run_requests
"""

RUN_REQUEST_RESUBMISSIONS_DUCKDB = """
SELECT layer, requested_month, run_id, arg_min(request_id, (requested_at, request_id)) AS first_request_id,
       count(*) AS submissions, max(requested_at) AS last_requested_at
FROM run_requests GROUP BY ALL HAVING count(*) >= 2
"""


def run_request_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run request with the commits, tables and rows its run id produced."""
    return commits.run_request_outcomes(
        raw.read_table(spark, source_dir, "run_requests"), raw.read_table(spark, source_dir, "table_snapshots")
    )


RUN_REQUEST_OUTCOMES_DUCKDB = """
WITH s AS (SELECT DISTINCT * FROM table_snapshots WHERE run_id IS NOT NULL),
per_run AS (SELECT run_id, count(*) AS commits, count(DISTINCT table_name) AS tables, sum(added_records) AS rows_added
            FROM s GROUP BY ALL)
SELECT r.request_id, r.layer, r.requested_month, r.run_id, coalesce(p.commits, 0) AS commits,
       coalesce(p.tables, 0) AS tables, CAST(coalesce(p.rows_added, 0) AS BIGINT) AS rows_added,
       p.commits IS NOT NULL AS wrote_anything
FROM run_requests r LEFT JOIN per_run p ON r.run_id = p.run_id
"""
