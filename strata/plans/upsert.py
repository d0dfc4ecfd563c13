"""Merge bronze loads into a keyed silver table.

Parquet tables have no MERGE statement, so a merge rewrites exactly the month
partitions the load touches: the stored rows of those months and the incoming
valid rows are combined, one row per (trip key, month) is kept by the survivor
preference, and the result replaces those months. Stored rows win ties, so
reloading data that is already merged changes nothing, and because the
preference is a total order the final table does not depend on load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import conform
from strata.sources import tables
from strata.sources.tables import Warehouse

MONTH = "_partition_month"
KEYED_SILVER = "yellow_trips_silver_keyed"


def merge_load(spark: SparkSession, warehouse: Warehouse, load: DataFrame, table: str = KEYED_SILVER) -> int:
    """Merge one bronze load into the keyed silver table; returns rows now in the touched months.

    New keys are inserted; an existing row is replaced only by an incoming row
    with a strictly preferred (total, fare, distance, passengers, payment type,
    then the other source columns), nulls last. Months absent from the load are
    not read or rewritten.
    """
    incoming = conform.filter_valid_trips(conform.cast_trip_columns(load)).withColumn("_stored", F.lit(0))
    if not tables.table_exists(spark, warehouse, table):
        merged = _keep_preferred(incoming)
        return tables.overwrite_partitions(spark, warehouse, table, merged.drop("_stored"), run_id="merge")
    stored_all = tables.read_table(spark, warehouse, table)
    months = _load_months(incoming)
    # A static partition filter: only the touched months are listed and read.
    stored = stored_all.where(F.col(MONTH).isin(months)).withColumn("_stored", F.lit(1))
    merged = _keep_preferred(stored.unionByName(incoming.select(*stored.columns)))
    # Materialize before replacing the partitions the merge reads from.
    checkpointed = merged.drop("_stored").checkpoint()
    return tables.overwrite_partitions(spark, warehouse, table, checkpointed, run_id="merge")


# Most month labels one load may touch (10,000 years of months).
MAX_LOAD_MONTHS = 120_000


def _load_months(incoming: DataFrame) -> list[str]:
    """Distinct month labels of a load, brought to the driver with a checked bound."""
    rows = incoming.select(MONTH).distinct().limit(MAX_LOAD_MONTHS + 1).collect()
    if len(rows) > MAX_LOAD_MONTHS:
        raise ValueError(f"a load touching more than {MAX_LOAD_MONTHS} month labels is not a month load")
    return [r[0] for r in rows]


def _keep_preferred(rows: DataFrame) -> DataFrame:
    key = [*conform.TRIP_KEY, MONTH]
    lineage = set(conform.LINEAGE_COLUMNS) | {"_stored"}
    preferred = [c for c in conform.SURVIVOR_ORDER if c in rows.columns]
    order = preferred + [c for c in rows.columns if c not in key and c not in lineage and c not in preferred]
    window = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order], F.col("_stored").desc())
    return rows.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")
