"""Bronze, silver and gold kept current while trip files arrive.

Each micro-batch appends its records to the bronze table that the other jobs
read, then promotes and publishes the months it touched from all their rows.

Two notes beside the stream's checkpoint make a batch safe to repeat: one before
its rows are appended and one after. A batch found with the first note only was
stopped half-way, so its rows are taken out of its months before they are
appended again; they are known by the batch's run id.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.names import is_valid_month
from strata.plans import layers
from strata.sources import tables
from strata.sources.tables import MONTH_COLUMN as MONTH
from strata.sources.tables import Warehouse
from strata.streaming.trips import bronze_stream, read_arriving_trips

log = logging.getLogger(__name__)


def _withdraw(spark: SparkSession, warehouse: Warehouse, months: list[str], run_id: str, staging: str) -> None:
    """Take the rows of one run out of some bronze months. The others are copied first, so a stop here loses none."""
    done = f"{staging}.complete"
    if tables.read_note(spark, done) is None:
        bronze = tables.read_table(spark, warehouse, layers.BRONZE).where(F.col(MONTH).isin(months))
        bronze.where(~F.col("_run_id").eqNullSafe(run_id)).write.mode("overwrite").parquet(staging)
        tables.write_note(spark, done, "")
    kept = spark.read.schema(tables.stored_schema(spark, warehouse, layers.BRONZE)).parquet(staging)
    held = {r[0] for r in kept.select(MONTH).distinct().collect()}
    tables.overwrite_partitions(spark, warehouse, layers.BRONZE, kept, run_id=run_id)
    tables.clear_months(spark, warehouse, layers.BRONZE, [m for m in months if m not in held], run_id)


def land_batch(spark: SparkSession, warehouse: Warehouse, batch: DataFrame, run_id: str, notes: str) -> list[str]:
    """Append a batch of bronze rows once, however often it is repeated; returns its well-formed months.

    ``run_id`` must be the batch's own, and ``notes`` a folder of the stream's own.
    """
    # Reading the months first and the rows again for the write costs less than keeping the rows.
    months = sorted(r[0] for r in batch.select(MONTH).distinct().collect() if is_valid_month(r[0]))
    started, landed = f"{notes}/{run_id}.started", f"{notes}/{run_id}.landed"
    if tables.read_note(spark, landed) is None:
        if tables.read_note(spark, started) is not None and tables.table_exists(spark, warehouse, layers.BRONZE):
            _withdraw(spark, warehouse, months, run_id, f"{notes}/{run_id}.kept")
        tables.write_note(spark, started, "")
        rows = batch.withColumn("_run_id", F.lit(run_id)).where(F.col(MONTH).isin(months))
        # Files hold one month or few, and a shuffle by month would give each month to a single task.
        tables.append(spark, warehouse, layers.BRONZE, rows, run_id=run_id, rebalance=False, add_columns=True)
        tables.write_note(spark, landed, "")
    return months


def start_layers(
    spark: SparkSession,
    warehouse: Warehouse,
    landing_dir: str,
    checkpoint_dir: str,
    run_id: str,
    files_per_batch: int | None = None,
    refresh: bool = True,
    clock: Callable[[], dt.datetime] = dt.datetime.now,
) -> StreamingQuery:
    """Land the files that have arrived, each record once, and refresh the months that gained records.

    A month that fails the gate on the rows it has so far is absent from silver and gold
    until more of its rows let it pass, and the stream goes on. Months without new
    records are not touched. Records whose file month is malformed are left out.
    With ``refresh=False`` only bronze is written.

    The result does not depend on how records are split into files, on their order or
    on stops: start it again with the same ``checkpoint_dir`` and ``run_id``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch's own session plans without adaptive execution. Only the batch needs it;
        # the tables are read and written in the caller's session.
        batch_run = f"{run_id}-{batch_id}"
        months = land_batch(spark, warehouse, batch, batch_run, f"{checkpoint_dir}/batches")
        if months and refresh:
            outcome = layers.refresh_months(spark, warehouse, months, batch_run, clock(), clear_failed=True)
            log.info("batch %d: %d months refreshed", batch_id, outcome.count())

    rows = bronze_stream(read_arriving_trips(spark, landing_dir, files_per_batch), run_id)
    return rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint_dir}/stream").trigger(availableNow=True).start()
