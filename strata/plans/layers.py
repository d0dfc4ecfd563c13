"""The layer jobs: bronze ingest, silver promote and gold publish for one month.

Each job reads only its month (a pushed-down file filter for bronze, a
partition filter for silver and gold), writes with the idempotent sinks of
:mod:`strata.sources.tables`, and returns the rows it wrote. Tables are the
only hand-off between layers.

Action counts per run (not counting the write log): bronze 1 (the write, its
row count observed during it); silver 2 (stage the candidate rows while
observing all seven gate metrics in the same pass, then publish the staged
rows); gold 2 (one shared aggregate, persisted, written to two tables).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.names import valid_month_column, validate_month
from strata.operators import conform, quality, rollups
from strata.sources import raw, tables
from strata.sources.scratch import fresh_folder, remove_own_folder
from strata.sources.tables import Warehouse

BRONZE = "yellow_trips_bronze"
SILVER = "yellow_trips_silver"
GOLD_REVENUE = "yellow_trips_gold_revenue"
GOLD_DURATIONS = "yellow_trips_gold_durations"
MONTH = tables.MONTH_COLUMN

log = logging.getLogger(__name__)


def new_run_id() -> str:
    return str(uuid.uuid4())


@dataclass
class SilverResult:
    """What a silver run did: rows in, rows out and share dropped."""

    month: str
    rows_in: int
    rows_out: int
    failed: list[quality.FailedCheck] = field(default_factory=list)

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_out

    @property
    def pct_dropped(self) -> float:
        return 100.0 * self.rows_dropped / self.rows_in if self.rows_in else 0.0

    @property
    def gate_passed(self) -> bool:
        return not self.failed


def bronze_ingest_month(
    spark: SparkSession,
    warehouse: Warehouse,
    source_dir: str,
    month: str,
    run_id: str | None = None,
    source_uri: str | None = None,
    ingested_at: dt.datetime | None = None,
    replace: bool = False,
) -> int:
    """Land one month's delivered file in bronze; returns rows written.

    The month is checked before anything is read. Every record is appended as
    delivered, repeats included, so running a month twice appends it twice;
    ``replace=True`` replaces the month instead (used by backfills).
    """
    month = validate_month(month)
    run_id = run_id or new_run_id()
    uri = source_uri or raw.table_path(source_dir, "trip_records")
    rows = conform.to_bronze(
        raw.read_trip_file(spark, source_dir, month),
        source_uri=uri,
        run_id=run_id,
        month=month,
        ingested_at=ingested_at or dt.datetime.now(),
    )
    # A delivered file holds one month: scan tasks already write one partition.
    if replace:
        written = tables.overwrite_partitions(spark, warehouse, BRONZE, rows, run_id=run_id, rebalance=False)
    else:
        written = tables.append(spark, warehouse, BRONZE, rows, run_id=run_id, rebalance=False)
    log.info("bronze %s: %d rows written (run %s)", month, written, run_id)
    return written


def _stage(spark: SparkSession, df: DataFrame, checks: list[quality.Check]) -> tuple[str, dict]:
    """Write ``df`` to a fresh staging folder, observing gate metrics and row count."""
    folder = fresh_folder(spark, "staging")
    obs = Observation()
    # Observed after the rebalance exchange, in the write stage itself: metrics of
    # result tasks count once even when tasks are retried.
    df.hint("rebalance").observe(obs, *quality.metric_columns(checks)).write.mode("errorifexists").parquet(folder)
    return folder, obs.get


def silver_promote_month(
    spark: SparkSession,
    warehouse: Warehouse,
    month: str,
    run_id: str | None = None,
    clock: dt.datetime | None = None,
    raise_on_failure: bool = True,
) -> SilverResult:
    """Type, filter, deduplicate and gate one bronze month, then replace it in silver.

    All seven checks are evaluated on the exact rows that would be written:
    the candidate rows are staged once in the shared folder while the gate
    metrics are observed in that same pass. If any check fails nothing is
    written to silver and one :class:`quality.ChecksFailed` lists every
    failure in order (or, with ``raise_on_failure=False``, the result carries
    the violations). Otherwise the staged rows replace month ``month``.
    """
    month = validate_month(month)
    run_id = run_id or new_run_id()
    clock = clock or dt.datetime.now()
    bronze = tables.scan_month(spark, warehouse, BRONZE, month)
    count_in = Observation()
    observed_bronze = bronze.observe(count_in, F.count(F.lit(1)).alias("rows"))
    candidate = conform.stamp_refine_lineage(conform.to_candidate_silver(observed_bronze), run_id, month, clock)
    checks = quality.silver_contract(as_of=clock)
    folder, metrics = _stage(spark, candidate, checks)
    rows_in = int(count_in.get.get("rows", 0))
    rows_out = int(metrics["_total"])
    failed = quality.failed_checks(metrics, checks)
    result = SilverResult(month, rows_in, rows_out, failed)
    log.info(
        "silver %s: %d rows in, %d out, %.2f%% dropped as invalid or duplicate (run %s)",
        month, rows_in, rows_out, result.pct_dropped, run_id,
    )
    if failed:
        log.warning("silver %s: gate failed: %s", month, "; ".join(f"{f.check}: {f.detail}" for f in failed))
        remove_own_folder(spark, folder)
        if raise_on_failure:
            raise quality.ChecksFailed(failed)
        return result
    try:
        staged = spark.read.schema(candidate.schema).parquet(folder)
        tables.overwrite_partitions(spark, warehouse, SILVER, staged, run_id=run_id, rebalance=False)
    finally:
        remove_own_folder(spark, folder)
    return result


def gold_publish_month(
    spark: SparkSession,
    warehouse: Warehouse,
    month: str,
    run_id: str | None = None,
) -> dict[str, int]:
    """Aggregate one silver month per pickup zone; replace that month in both gold tables.

    One pipeline computes revenue measures and exact duration percentiles
    together; the result is tiny (one row per zone) and persisted so the two
    writes share it.
    An empty month writes no rows and replaces nothing.
    """
    month = validate_month(month)
    run_id = run_id or new_run_id()
    silver = tables.scan_month(spark, warehouse, SILVER, month)
    gold = rollups.gold_rollup(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        revenue_rows = tables.overwrite_partitions(
            spark, warehouse, GOLD_REVENUE, gold.select(*rollups.REVENUE_COLUMNS), run_id=run_id
        )
        duration_rows = tables.overwrite_partitions(
            spark, warehouse, GOLD_DURATIONS, gold.select(*rollups.DURATION_COLUMNS), run_id=run_id
        )
    finally:
        gold.unpersist()
    log.info("gold %s: %d revenue rows, %d duration rows (run %s)", month, revenue_rows, duration_rows, run_id)
    return {"revenue_rows": revenue_rows, "duration_rows": duration_rows}


def month_layers_run(
    spark: SparkSession,
    warehouse: Warehouse,
    source_dir: str,
    month: str,
    run_id: str | None = None,
) -> list[tuple[str, int]]:
    """Bronze, then silver, then gold for one month; rows written per table.

    A malformed month runs nothing. A failed silver gate stops the run with the
    gate's error after bronze has appended; silver and gold stay untouched.
    """
    month = validate_month(month)
    run_id = run_id or new_run_id()
    bronze_rows = bronze_ingest_month(spark, warehouse, source_dir, month, run_id)
    silver = silver_promote_month(spark, warehouse, month, run_id)
    gold = gold_publish_month(spark, warehouse, month, run_id)
    return [
        ("bronze", bronze_rows),
        ("silver", silver.rows_out),
        ("gold_revenue", gold["revenue_rows"]),
        ("gold_durations", gold["duration_rows"]),
    ]


def layer_report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """Rows written per table as a DataFrame (a handful of rows)."""
    return spark.createDataFrame(counts, "layer_table string, rows_written bigint")


BACKFILL_SCHEMA = (
    "month string, bronze_rows bigint, gate_passed boolean, silver_rows bigint, "
    "revenue_rows bigint, duration_rows bigint, failed_checks array<string>"
)


def backfill_all_months(
    spark: SparkSession,
    warehouse: Warehouse,
    source_dir: str,
    run_id: str | None = None,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild bronze, silver and gold for every delivered month, one pass per layer.

    Bronze *replaces* every delivered month, so a redo never doubles it; then
    :func:`refresh_months` carries them through silver and gold.

    Every step replaces exactly the months it covers, so stopping at any point
    and running again, any number of times, leaves the same tables as one
    clean run (apart from run ids and times). Files with a malformed month
    label are not loaded and fail the check ``month_label``. Returns one row per
    delivered month with its outcome.
    """
    run_id = run_id or new_run_id()
    clock = clock or dt.datetime.now()
    records = raw.read_trip_records(spark, source_dir)
    well_formed = valid_month_column("file_month")
    malformed = records.where(~well_formed).groupBy("file_month").agg(F.count(F.lit(1)).alias("bronze_rows"))
    bronze_rows = conform.to_bronze(
        records.where(well_formed), raw.table_path(source_dir, "trip_records"), run_id, F.col("file_month"), clock
    )
    # Delivered records come ordered by file month, so scan tasks hold one month
    # each and can write their partition without a shuffle.
    tables.overwrite_partitions(spark, warehouse, BRONZE, bronze_rows, run_id=run_id, rebalance=False)
    refused = malformed.select(
        F.col("file_month").alias("month"),
        "bronze_rows",
        F.lit(False).alias("gate_passed"),
        *(F.lit(None).cast("long").alias(c) for c in ("silver_rows", "revenue_rows", "duration_rows")),
        F.array(F.lit("month_label")).alias("failed_checks"),
    )
    return refresh_months(spark, warehouse, None, run_id, clock).unionByName(refused)


#: Most repeated trips whose hashes are sent to every task; with more, all rows are shuffled instead.
MAX_REPEATED = 20_000_000


def _distinct_valid_trips(bronze: DataFrame, folder: str) -> DataFrame:
    """The rows of :func:`conform.to_candidate_silver`, cheap to read more than once.

    Most trips are delivered once, and their rows are taken from bronze as they are.
    The survivors among the others are kept in ``folder`` until it is removed.
    """
    spark, valid = bronze.sparkSession, conform.filter_valid_trips(conform.cast_trip_columns(bronze))
    conform.repeated_keys(valid).write.parquet(f"{folder}/repeated")
    repeated = spark.read.schema("group int, hashes array<int>").parquet(f"{folder}/repeated")
    count = repeated.agg(F.sum(F.size("hashes"))).first()[0] or 0
    once, again = conform.split_repeated(valid, repeated) if count <= MAX_REPEATED else (None, valid)
    conform.deduplicate_trips(again).write.parquet(f"{folder}/survivors")
    survivors = spark.read.schema(valid.schema).parquet(f"{folder}/survivors")
    return survivors if once is None else once.unionByName(survivors)


def refresh_months(
    spark: SparkSession,
    warehouse: Warehouse,
    months: Sequence[str] | None = None,
    run_id: str | None = None,
    clock: dt.datetime | None = None,
    clear_failed: bool = False,
) -> DataFrame:
    """Promote and publish ``months`` (default: all) again from all their bronze rows, in one pass per layer.

    1. The seven checks run as one aggregate per month over the candidate silver
       rows. Only trips that occur more than once are shuffled and staged for it.
    2. Candidate rows of passing months replace those months in silver.
    3. Gold is aggregated once for the passing months and replaces them.

    A month whose gate fails keeps its old silver and gold rows, or loses them with
    ``clear_failed``. Months of ``months`` without bronze rows are left alone. Columns
    that bronze has gained are added to silver. Returns one row per month that has
    bronze rows, with its outcome.
    """
    run_id = run_id or new_run_id()
    clock = clock or dt.datetime.now()
    bronze = tables.read_table(spark, warehouse, BRONZE)
    if months is not None:
        bronze = bronze.where(F.col(MONTH).isin([validate_month(m) for m in months]))
    bronze_counts = bronze.groupBy(MONTH).agg(F.count(F.lit(1)).alias("bronze_rows"))

    folder = fresh_folder(spark, "staging")
    try:
        candidate = conform.stamp_refine_lineage(_distinct_valid_trips(bronze, folder), run_id, F.col(MONTH), clock)
        report = quality.check_report(candidate, quality.silver_contract(as_of=clock), by=[MONTH])
        failed = F.filter(
            F.transform(
                F.sort_array(F.collect_list(F.struct("position", "check", "passed"))),
                lambda c: F.when(~c["passed"], c["check"]),
            ),
            lambda c: c.isNotNull(),
        )
        outcome = report.groupBy(MONTH).agg(
            F.bool_and("passed").alias("gate_passed"), failed.alias("failed_checks"), F.max("total_rows").alias("silver_rows")
        ).persist()
        passing = outcome.where("gate_passed").select(F.col(MONTH).alias("_passing_month"))
        # At most one row per month label: a bounded broadcast.
        silver_rows = candidate.join(F.broadcast(passing), candidate[MONTH] == passing["_passing_month"], "left_semi")
        # Bronze keeps each month in files of its own, so its scan tasks hold few months.
        tables.overwrite_partitions(spark, warehouse, SILVER, silver_rows, run_id=run_id, rebalance=False, add_columns=True)

        silver = tables.read_table(spark, warehouse, SILVER)
        fresh = silver.join(F.broadcast(passing), silver[MONTH] == passing["_passing_month"], "left_semi")
        gold = rollups.gold_rollup(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tables.overwrite_partitions(spark, warehouse, GOLD_REVENUE, gold.select(*rollups.REVENUE_COLUMNS), run_id=run_id)
            tables.overwrite_partitions(spark, warehouse, GOLD_DURATIONS, gold.select(*rollups.DURATION_COLUMNS), run_id=run_id)
            groups = gold.groupBy(MONTH).agg(F.count(F.lit(1)).alias("_groups"))
            result = (
                bronze_counts.join(outcome, MONTH, "left")
                .join(groups, MONTH, "left")
                .select(
                    F.col(MONTH).alias("month"),
                    "bronze_rows",
                    F.coalesce("gate_passed", F.lit(False)).alias("gate_passed"),
                    F.when(F.col("gate_passed"), F.col("silver_rows")).alias("silver_rows"),
                    F.when(F.col("gate_passed"), F.col("_groups")).alias("revenue_rows"),
                    F.when(F.col("gate_passed"), F.col("_groups")).alias("duration_rows"),
                    F.coalesce("failed_checks", F.array(F.lit(quality.NOT_EMPTY))).alias("failed_checks"),
                )
            )
            outcomes = result.collect()  # one row per month
        finally:
            gold.unpersist()
            outcome.unpersist()
    finally:
        # Last: cached outcomes may have to be computed again from the staged survivors.
        remove_own_folder(spark, folder)
    if clear_failed:
        lost = [r.month for r in outcomes if not r.gate_passed]
        for table in (SILVER, GOLD_REVENUE, GOLD_DURATIONS):
            tables.clear_months(spark, warehouse, table, lost, run_id)
    return spark.createDataFrame(outcomes, BACKFILL_SCHEMA)


def resume_publish(spark: SparkSession, warehouse: Warehouse, month: str, run_id: str | None = None) -> DataFrame:
    """Rerun silver and gold for a month after a stop part-way through publishing.

    Both jobs replace exactly month ``month``, so whatever the first run left
    behind is overwritten and the tables equal one clean run. Returns the gold
    rows of the month (revenue and percentiles side by side).
    """
    silver_promote_month(spark, warehouse, month, run_id)
    gold_publish_month(spark, warehouse, month, run_id)
    return gold_month(spark, warehouse, month)


def gold_month(spark: SparkSession, warehouse: Warehouse, month: str) -> DataFrame:
    """Both gold tables' rows for a month, joined per zone (null zone included)."""
    rev = tables.scan_month(spark, warehouse, GOLD_REVENUE, month)
    dur = tables.scan_month(spark, warehouse, GOLD_DURATIONS, month)
    cond = rev["pickup_location_id"].eqNullSafe(dur["pickup_location_id"]) & (rev[MONTH] == dur[MONTH])
    return rev.join(dur, cond, "full").select(
        F.coalesce(rev["pickup_location_id"], dur["pickup_location_id"]).alias("pickup_location_id"),
        F.coalesce(rev[MONTH], dur[MONTH]).alias(MONTH),
        F.coalesce(rev["trip_count"], dur["trip_count"]).alias("trip_count"),
        rev["total_revenue"],
        rev["avg_revenue"],
        rev["avg_distance_miles"],
        dur["p50_minutes"],
        dur["p75_minutes"],
        dur["p95_minutes"],
    )
