"""Taking a faulty ingest run back out of every layer."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import cent_sum
from strata.functions.names import is_valid_month
from strata.plans import layers
from strata.sources import tables
from strata.sources.scratch import fresh_folder, remove_own_folder, written
from strata.sources.tables import MONTH_COLUMN as MONTH
from strata.sources.tables import Warehouse

_BELOW_BRONZE = (layers.SILVER, layers.GOLD_REVENUE, layers.GOLD_DURATIONS)


def withdraw_run(spark: SparkSession, warehouse: Warehouse, run_id: str, clock: dt.datetime | None = None) -> DataFrame:
    """Remove the bronze rows of ``run_id`` and rebuild the months they had reached, as if it had never run.

    The remaining rows of these months pass the gate again. Where they fail, or none are
    left, the month loses its silver and gold rows. Other months are not touched, and a
    second withdrawal finds nothing to do. If one is stopped after bronze was written, the
    next takes up all of its months. A stop while bronze is being written can leave a
    month short of rows; their copy is then still in the staging folder.

    Returns a row per reached month: ``removed_rows``, and the trips and revenue of its
    gold rows before and after (null where it has none).
    """
    theirs = F.col("_run_id").eqNullSafe(F.lit(run_id))
    bronze = tables.read_table(spark, warehouse, layers.BRONZE)
    found = bronze.where(theirs).groupBy(MONTH).count().collect()  # one row per month
    note = f"{warehouse.root.rstrip('/')}/_withdrawals/{hashlib.sha256(run_id.encode()).hexdigest()}.json"
    removed = dict(found) | json.loads(tables.read_note(spark, note) or "{}")
    tables.write_note(spark, note, json.dumps(removed))
    before = written(_gold(spark, warehouse, list(removed), "before"), "gold-before")

    left = bronze.where(F.col(MONTH).isin(list(removed)) & ~theirs)
    folder = fresh_folder(spark, "staging")
    with tables.unsorted_writes(spark):
        left.write.partitionBy(MONTH).parquet(folder)
    try:
        staged = spark.read.schema(left.schema).parquet(folder)
        remaining = {r[0] for r in staged.select(MONTH).distinct().collect()}
        tables.overwrite_partitions(spark, warehouse, layers.BRONZE, staged, rebalance=False)
    finally:
        remove_own_folder(spark, folder)
    emptied = sorted(removed.keys() - remaining)
    for table in (layers.BRONZE, *_BELOW_BRONZE):
        tables.clear_months(spark, warehouse, table, emptied)
    if again := sorted(filter(is_valid_month, remaining)):
        layers.refresh_months(spark, warehouse, again, clock=clock, clear_failed=True)
    tables.write_note(spark, note, "{}")

    months = spark.createDataFrame(list(removed.items()), f"{MONTH} string, removed_rows bigint")
    return months.join(before, MONTH, "left").join(_gold(spark, warehouse, list(removed), "after"), MONTH, "left")


def _gold(spark: SparkSession, warehouse: Warehouse, months: list[str], when: str) -> DataFrame:
    rows = tables.read_table(spark, warehouse, layers.GOLD_REVENUE).where(F.col(MONTH).isin(months))
    return rows.groupBy(MONTH).agg(F.sum("trip_count").alias(f"trips_{when}"), cent_sum("total_revenue").alias(f"revenue_{when}"))
