"""Comparing a rebuilt warehouse with the one in service, month by month.

Each build stores a fingerprint of every month of its tables. Builds are compared
from these alone, so no row is read or shuffled again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.names import bronze_names
from strata.operators import conform, rollups
from strata.operators.fingerprints import month_fingerprints
from strata.plans import layers
from strata.sources import raw, tables
from strata.sources.tables import MONTH_COLUMN as MONTH
from strata.sources.tables import Warehouse

FINGERPRINTS = "build_fingerprints"

#: What has to be equal in each layer. Run ids, times and file names differ between builds.
COMPARED = {
    "bronze": (layers.BRONZE, bronze_names(raw.TRIP_SOURCE_SCHEMA.fieldNames())),
    "silver": (layers.SILVER, [*conform.TRIP_KEY, *conform.SURVIVOR_ORDER]),
    "gold_revenue": (layers.GOLD_REVENUE, rollups.REVENUE_COLUMNS),
}


def store_fingerprints(spark: SparkSession, warehouse: Warehouse, run_id: str | None = None) -> int:
    """Fingerprint every month of bronze, silver and gold revenue beside the tables; returns the months written."""
    found = [
        month_fingerprints(tables.read_table(spark, warehouse, table), columns).select(F.lit(layer).alias("layer_table"), MONTH, "rows", "fingerprint")
        for layer, (table, columns) in COMPARED.items()
        if tables.table_exists(spark, warehouse, table)
    ]
    return tables.replace_table(spark, warehouse, FINGERPRINTS, reduce(DataFrame.unionByName, found), run_id=run_id)


def compare_builds(spark: SparkSession, a: Warehouse, b: Warehouse) -> DataFrame:
    """Per layer and month of either build: rows and fingerprint of both, and whether they hold the ``same`` rows."""
    key = ["layer_table", MONTH]

    def of(warehouse: Warehouse, side: str) -> DataFrame:
        stored = tables.read_table(spark, warehouse, FINGERPRINTS)
        return stored.select(*key, F.col("rows").alias(f"rows_{side}"), F.col("fingerprint").alias(f"fingerprint_{side}"))

    same = F.col("rows_a").eqNullSafe(F.col("rows_b")) & F.col("fingerprint_a").eqNullSafe(F.col("fingerprint_b"))
    both = of(a, "a").join(of(b, "b"), key, "full").withColumn("same", same)
    return both.fillna(0, ["rows_a", "rows_b"]).select(*key, "rows_a", "rows_b", "fingerprint_a", "fingerprint_b", "same")
