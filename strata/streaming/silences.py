"""Alarms for meter vendors whose records stop while trip files stream in.

Files arrive in any order, so a silence can be split or ended by a record that comes
much later. Each batch therefore leaves, for every vendor and span of time, only the
first and the last pickup in it. These few rows merge with those of later batches in
any order, and all silences follow from them.

Batch ``n`` writes two folders named by its number, ``seen`` (first and last pickups so
far) and ``alarms`` (what changed). A batch that is repeated after a stop reads what
the batch before it left and replaces its own folders, so no alarm is raised twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.durations import epoch_micros
from strata.streaming.trips import read_arriving_trips

SEEN_SCHEMA = "vendor_id int, span long, first timestamp_ntz, last timestamp_ntz"
ALARM_SCHEMA = "vendor_id int, silent_since timestamp_ntz, heard_again timestamp_ntz, change string"

_HOUR = 3_600_000_000


def first_and_last_pickups(arriving: DataFrame, hours: float = 3) -> DataFrame:
    """Per vendor and span of ``hours``: the first and last pickup of source records.

    Records count if they have a vendor and their pickup lies in the month that their file is named for.
    """
    pickup = F.col("tpep_pickup_datetime")
    length = F.lit(round(hours * _HOUR))
    at = epoch_micros(pickup)
    counted = arriving.where(F.col("VendorID").isNotNull() & (F.substring(pickup.cast("string"), 1, 7) == F.col("file_month")))
    spans = counted.groupBy(F.col("VendorID").alias("vendor_id"), ((at - F.pmod(at, length)) / length).cast("long").alias("span"))
    return spans.agg(F.min(pickup).alias("first"), F.max(pickup).alias("last"))


def silences(seen: DataFrame, hours: float = 3) -> DataFrame:
    """Every time that a vendor had no pickup for more than ``hours``.

    ``heard_again`` is null while a silence lasts: the vendor's last pickup lies more than
    ``hours`` before the latest one of all vendors. Pickups of one span are never so far
    apart, so only the ends of spans are compared.
    """
    latest = seen.agg(F.max("last")).first()[0]
    heard_again = F.lead("first").over(Window.partitionBy("vendor_id").orderBy("span"))
    gaps = seen.select("vendor_id", F.col("last").alias("silent_since"), heard_again.alias("heard_again"))
    until = F.coalesce("heard_again", F.lit(latest).cast("timestamp_ntz"))
    return gaps.where(epoch_micros(until) - epoch_micros(F.col("silent_since")) > round(hours * _HOUR))


def _changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What became of each alarm: ``raised``, ``ended`` (or its end moved), ``withdrawn``."""
    key = ["vendor_id", "silent_since"]
    old = before.select(*key, F.col("heard_again").alias("old_end"), F.lit(True).alias("was"))
    new = now.select(*key, "heard_again", F.lit(True).alias("is"))
    change: Column = F.when(F.col("was").isNull(), "raised").when(F.col("is").isNull(), "withdrawn").when(~F.col("old_end").eqNullSafe(F.col("heard_again")), "ended")
    return old.join(new, key, "full").select(*key, "heard_again", change.alias("change")).where("change is not null")


def start_silence_alarms(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None, hours: float = 3
) -> StreamingQuery:
    """Watch the trip files that have arrived; alarms are raised, ended and withdrawn batch by batch.

    Start it again with the same folders to go on. How records are split into files, their
    order, repeats and stops don't change what :func:`alarms` returns in the end.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = session.createDataFrame([], SEEN_SCHEMA)
        if batch_id:
            known = session.read.schema(SEEN_SCHEMA).parquet(f"{out_dir}/seen/batch={batch_id - 1}")
        both = known.union(first_and_last_pickups(batch, hours)).groupBy("vendor_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        folder = f"{out_dir}/seen/batch={batch_id}"
        both.coalesce(1).write.mode("overwrite").parquet(folder)
        seen = session.read.schema(SEEN_SCHEMA).parquet(folder)
        _changes(silences(known, hours), silences(seen, hours)).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/alarms/batch={batch_id}")

    arriving = read_arriving_trips(spark, landing_dir, files_per_batch)
    return arriving.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alarms that stand after the last batch: ``vendor_id``, ``silent_since`` and ``heard_again`` (null while it lasts)."""
    changes = spark.read.schema(f"{ALARM_SCHEMA}, batch long").parquet(f"{out_dir}/alarms")
    last = changes.groupBy("vendor_id", "silent_since").agg(F.max_by(F.struct("heard_again", "change"), "batch").alias("last"))
    return last.where("last.change <> 'withdrawn'").select("vendor_id", "silent_since", "last.heard_again")
