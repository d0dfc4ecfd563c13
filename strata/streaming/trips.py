"""Structured Streaming versions of ingest, deduplication and running rollups.

Sources are folders where monthly trip files arrive, read with the declared
source schema (never inferred). Each job keeps its progress in a checkpoint
folder on shared storage, so it can stop and restart any number of times:

* sinks are Spark's file sink, whose commit log makes every batch land exactly
  once, or ``foreachBatch`` writers that replace a folder named by the batch id
  (so a replayed batch overwrites itself instead of adding rows);
* stateful operators (deduplication, aggregation) keep their state in the
  checkpoint, so a restart resumes with every key seen so far.

``trigger(availableNow=True)`` processes whatever has arrived and stops, which
is how a scheduled run consumes the backlog; a long-running deployment uses a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.durations import epoch_micros
from strata.functions.money import beyond_cents, nan_count, to_cents, with_beyond
from strata.operators import conform
from strata.sources.raw import TRIP_SOURCE_SCHEMA
from strata.sources.settings import settings

MONTH = "_partition_month"
ZONE = "pickup_location_id"

_STATE = "spark.sql.streaming.stateStore"

#: State kept on the executors' disks, with a fixed share of their memory.
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    # Each batch saves files of sorted keys; a log of changes would have to be replayed after a stop.
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "false",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_arriving_trips(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip files arriving in ``landing_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(TRIP_SOURCE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def bronze_stream(arriving: DataFrame, run_id: str) -> DataFrame:
    """Arriving records as bronze rows: names normalized, lineage stamped per file.

    ``_source_uri`` is the path of the file each record came in; it is taken
    from the scan's file metadata before any projection hides it.
    """
    with_file = arriving.select("*", F.col("_metadata.file_path").alias("_source_file"))
    stamped = conform.stamp_ingest_lineage(
        conform.normalize_columns(with_file), source_uri="", run_id=run_id, month=F.col("file_month")
    )
    return stamped.withColumn("_source_uri", F.col("_source_file")).drop("_source_file")


def start_bronze_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    run_id: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Land arriving files in a month-partitioned bronze folder, exactly once.

    The file sink records each committed batch in ``bronze_dir/_spark_metadata``;
    readers of ``bronze_dir`` by path see only committed files, and a restart
    replays no committed batch.
    """
    rows = bronze_stream(read_arriving_trips(spark, landing_dir, files_per_batch), run_id)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(MONTH)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedup_stream(arriving: DataFrame, forget_after: str | None = None) -> DataFrame:
    """Valid trips emitted the first time their (trip key, month) is seen.

    Keys are kept in the checkpointed state store, so later copies are dropped
    however late they arrive and across restarts. The state then grows with the
    number of distinct trips; :func:`start_dedup` keeps it on disk.
    ``forget_after`` (for example ``"40 days"``) bounds the state instead: keys
    are dropped once the event-time watermark passes them by that much, and a
    copy arriving later than that is emitted again.
    """
    bronze = conform.stamp_ingest_lineage(
        conform.normalize_columns(arriving), source_uri="", run_id="", month=F.col("file_month")
    )
    valid = conform.filter_valid_trips(conform.cast_trip_columns(bronze))
    key = [*conform.TRIP_KEY, MONTH]
    if forget_after:
        timed = valid.withColumn("_event_time", _wall_clock_instant(F.col("pickup_ts")))
        kept = timed.withWatermark("_event_time", forget_after).dropDuplicatesWithinWatermark(key)
        return kept.select(*key, "total_amount")
    return valid.dropDuplicates(key).select(*key, "total_amount")


def start_dedup(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Write each trip once to ``out_dir`` as records stream in (file sink, exactly once).

    The keys seen so far are kept on disk, so memory does not limit their number. A
    checkpoint that began with keys in memory goes on with them there.
    """
    rows = dedup_stream(read_arriving_trips(spark, landing_dir, files_per_batch), forget_after)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with settings(spark, STATE_ON_DISK):  # a query keeps the settings it started with
        return writer.start()


def running_revenue_stream(arriving: DataFrame) -> DataFrame:
    """Running valid trips and revenue state per pickup zone and month (not deduplicated)."""
    bronze = conform.stamp_ingest_lineage(
        conform.normalize_columns(arriving), source_uri="", run_id="", month=F.col("file_month")
    )
    valid = conform.filter_valid_trips(conform.cast_trip_columns(bronze))
    return valid.groupBy(ZONE, MONTH).agg(
        F.count(F.lit(1)).alias("valid_trips"),
        F.sum(to_cents("total_amount")).alias("revenue_cents"),
        nan_count(F.col("total_amount")).alias("nan_totals"),
        beyond_cents(F.col("total_amount")).alias("beyond_cents"),
    )


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Replacing the batch's own folder makes a replayed batch idempotent.
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id}"
        )

    return write


def start_running_revenue(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> StreamingQuery:
    """Emit the groups each batch updated (update mode) into per-batch folders."""
    rows = running_revenue_stream(read_arriving_trips(spark, landing_dir, files_per_batch))
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def latest_running_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current value of every group: its row from the latest batch that updated it."""
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy(ZONE, MONTH).agg(
        F.max_by(F.struct("valid_trips", "revenue_cents", "nan_totals", "beyond_cents"), F.col("_batch")).alias("_v")
    )
    return latest.select(
        ZONE,
        MONTH,
        F.col("_v.valid_trips").alias("valid_trips"),
        F.when(F.col("_v.nan_totals") > 0, F.lit(float("nan")))
        .otherwise(with_beyond(F.col("_v.revenue_cents") / 100.0, F.col("_v.beyond_cents")))
        .alias("total_revenue"),
    )


def _wall_clock_instant(ts: F.Column) -> F.Column:
    """A wall-clock ``TIMESTAMP_NTZ`` as the instant with the same reading in UTC.

    Watermarks need ``TIMESTAMP`` event times; reading the wall clock as UTC
    keeps hour windows on wall-clock hours whatever the session time zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def _wall_clock(instant: F.Column) -> F.Column:
    """Inverse of :func:`_wall_clock_instant`, back to ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def hourly_pickups_stream(arriving: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Pickups per zone in hourly event-time windows; records later than the watermark are dropped.

    A pickup after the present moment is a faulty clock. It is left out before the
    watermark, which it would otherwise move past all records still to come.
    """
    arrived = conform.normalize_columns(arriving).where(F.col("pickup_ts").cast("timestamp_ntz") <= F.localtimestamp())
    bronze = arrived.withColumn("_event_time", _wall_clock_instant(F.col("pickup_ts")))
    return (
        bronze.withWatermark("_event_time", watermark)
        .groupBy(F.window("_event_time", "1 hour").alias("w"), F.col(ZONE))
        .agg(F.count(F.lit(1)).alias("pickups"))
        .select(
            ZONE,
            _wall_clock(F.col("w.start")).alias("window_start"),
            _wall_clock(F.col("w.end")).alias("window_end"),
            "pickups",
        )
    )


def start_hourly_pickups(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> StreamingQuery:
    """Emit each hourly window once the watermark closes it (append mode, file sink)."""
    rows = hourly_pickups_stream(read_arriving_trips(spark, landing_dir, files_per_batch))
    return (
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
