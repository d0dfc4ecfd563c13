"""Approximate, mergeable summaries of silver trips.

Each summary is built per map task and merged in the final aggregate, so its
size per month is bounded by the sketch, not by the month's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.durations import duration_minutes

MONTH = "_partition_month"

# Deciles reported for trip minutes: (q as text-exact tenths).
DECILES = [i / 10 for i in range(1, 10)]


def approx_distinct_od_pairs(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact rows and a HyperLogLog++ estimate of distinct (pickup, dropoff) pairs.

    Only pairs with both ids present count. ``rsd`` is the sketch's relative
    standard deviation; at 0.01 a 5% error is five standard deviations away.
    """
    pair = F.when(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull(),
        F.struct("pickup_location_id", "dropoff_location_id"),
    )
    return silver.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(pair, rsd).alias("approx_pairs")
    )


def heavy_dropoff_zones(silver: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per month, dropoff zones receiving at least ``min_share`` of the month's trips.

    The per-(month, zone) count is itself a mergeable summary: partial counts
    from every map task are summed in the final aggregate, and there is one
    entry per zone, so it stays small whatever the row count. Counts are exact,
    well within any allowed error.
    """
    per_zone = silver.groupBy(MONTH, "dropoff_location_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    # The month total sums the per-zone counts (null zone included): a window
    # over the aggregate, at most one row per zone.
    joined = per_zone.withColumn("_n", F.sum("approx_trips").over(Window.partitionBy(MONTH)))
    return joined.where(
        F.col("dropoff_location_id").isNotNull() & (F.col("approx_trips") >= F.col("_n") * F.lit(min_share))
    ).select(MONTH, "dropoff_location_id", "approx_trips")


def approx_duration_deciles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month, approximate deciles of trip minutes from one quantile sketch."""
    probs = F.array(*[F.lit(q) for q in DECILES])
    agg = silver.groupBy(MONTH).agg(F.percentile_approx(duration_minutes(), probs, accuracy).alias("_d"))
    rows = F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("_d").alias("minutes"))
    return agg.select(MONTH, F.inline(rows)).select(
        MONTH, F.col("q").cast("double").alias("q"), F.col("minutes").cast("double").alias("minutes")
    )
