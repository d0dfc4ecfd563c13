"""Fitted summaries of silver trips: price per mile, duration anomalies,
demand forecasts, zone clusters and a reproducible audit sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.durations import duration_minutes
from strata.operators.analytics import month_index
from strata.operators.joins import BROADCAST_MAX_BYTES
from strata.operators.rollups import discrete_quantiles
from strata.sources.scratch import shared_root

# One (zone, hour) with its median and deviation: four numbers of fixed width.
_GROUP_BYTES = 64
MONTH = "_partition_month"
ZONE = "pickup_location_id"
TRIP_KEY_AND_MONTH = ["vendor_id", "pickup_ts", "dropoff_ts", ZONE, "dropoff_location_id", MONTH]


def fare_per_mile_fit(silver: DataFrame, max_distance: float = 100.0) -> DataFrame:
    """Ordinary least squares of fare on distance per pickup zone.

    Uses Spark's ``regr_*`` aggregates, which merge centered moments and so stay
    numerically stable on large groups. Fewer than two rows or a constant
    distance give null slope, intercept and r2; a constant fare gives null r2.
    """
    rows = silver.where(
        F.col(ZONE).isNotNull() & (F.col("fare_amount") > 0) & (F.col("trip_distance") <= max_distance)
    )
    y, x = F.col("fare_amount"), F.col("trip_distance")
    agg = rows.groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_slope(y, x).alias("_slope"),
        (F.min(x) < F.max(x)).alias("_sloped"),
        (F.min(y) < F.max(y)).alias("_varied"),
        F.regr_r2(y, x).alias("_r2"),
    )
    fitted = (F.col("n") >= 2) & F.col("_sloped")
    return agg.select(
        ZONE,
        "n",
        F.when(fitted, F.col("_intercept")).alias("intercept"),
        F.when(fitted, F.col("_slope")).alias("slope"),
        F.when(fitted & F.col("_varied"), F.col("_r2")).alias("r2"),
    )


def _on_group(df: DataFrame, zone: str, hour: str) -> F.Column:
    """Null-safe match of ``df``'s (zone, hour) with renamed statistics columns."""
    return df[ZONE].eqNullSafe(F.col(zone)) & (df["hour"] == F.col(hour))


def _tenths(minutes: F.Column | str) -> F.Column:
    """Minutes of one decimal as a whole number of tenths, which compare exactly."""
    return F.round((F.col(minutes) if isinstance(minutes, str) else minutes) * 10).cast("long")


def trip_duration_anomalies(
    silver: DataFrame, threshold: float = 5.0, groups_bound: int | None = None
) -> DataFrame:
    """Trips whose minutes are far from the median of their pickup zone and hour.

    ``m`` is the group's lower median and ``mad`` the lower median of
    ``|d - m|``; a trip is anomalous when ``mad > 0`` and ``|d - m| > threshold * mad``.

    Plan: counts per (group, minutes) bound everything before the final join by
    the number of distinct durations per group. The per-group statistics (one
    row per zone and hour) are joined back to the trips. ``groups_bound`` is a
    proven upper bound on the number of groups (for example the distinct
    (zone, hour) pairs of the raw records silver came from); when it is within
    the broadcast limit the statistics are broadcast and the trips are never
    shuffled. Without a bound the optimizer chooses, and AQE splits a hot group.
    """
    group = [ZONE, "hour"]
    trips = silver.select(*TRIP_KEY_AND_MONTH, F.hour("pickup_ts").alias("hour"), duration_minutes().alias("duration_minutes"))
    counts = trips.groupBy(*group, "duration_minutes").agg(F.count(F.lit(1)).alias("_w"))
    medians = discrete_quantiles(counts, group, "duration_minutes", [("group_median", 1, 2)], weight="_w").select(
        F.col(ZONE).alias("_mz"), F.col("hour").alias("_mh"), "group_median"
    )
    deviations = counts.join(medians, _on_group(counts, "_mz", "_mh")).select(
        ZONE, "hour", (_tenths(F.abs(F.col("duration_minutes") - F.col("group_median"))) / 10).alias("_dev"), "_w"
    )
    mads = discrete_quantiles(deviations, group, "_dev", [("mad", 1, 2)], weight="_w").select(
        F.col(ZONE).alias("_sz"), F.col("hour").alias("_sh"), "mad"
    )
    stats = medians.join(mads, F.col("_mz").eqNullSafe(F.col("_sz")) & (F.col("_mh") == F.col("_sh"))).where(
        F.col("mad") > 0
    ).select("_sz", "_sh", "group_median", "mad")
    if groups_bound is not None and groups_bound * _GROUP_BYTES <= BROADCAST_MAX_BYTES:
        stats = F.broadcast(stats)
    flagged = trips.join(stats, _on_group(trips, "_sz", "_sh"))
    dev = _tenths(F.abs(F.col("duration_minutes") - F.col("group_median")))
    return flagged.where(dev > F.lit(threshold) * _tenths("mad")).select(
        *TRIP_KEY_AND_MONTH,
        "duration_minutes",
        "group_median",
        "mad",
        (dev / _tenths("mad")).alias("score"),
    )


def month_label(index) -> F.Column:
    """Inverse of :func:`strata.operators.analytics.month_index`."""
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def zone_demand_forecast(silver: DataFrame, history: int = 3) -> DataFrame:
    """Forecast trips per pickup zone, hour of day and month from the months before it.

    The forecast for month m is the mean over those of the ``history`` calendar
    months before m that silver holds. An absent month (not delivered, or failed
    at the gate) says nothing about demand, so it neither counts as history nor
    gets a row; a zone and hour without trips in a present month counts 0 there.
    Forecasts cover every present month with history and the one after the last;
    a zone and hour first seen in such a month has a forecast of 0.

    The counts per zone, hour and month are checkpointed: silver is derived once
    for the list of months (one short row each) and the result.
    """
    shared_root(silver.sparkSession)
    counts = silver.groupBy(ZONE, F.hour("pickup_ts").alias("hour"), month_index(F.col(MONTH)).alias("_m")).agg(
        F.count(F.lit(1)).alias("trips")
    ).checkpoint()
    present = {row["_m"] for row in counts.select("_m").distinct().collect() if row["_m"] is not None}
    targets = present | {max(present, default=0) + 1}
    known = [(m, len(present.intersection(range(m - history, m)))) for m in targets]
    months = silver.sparkSession.createDataFrame([(m, n, m in present) for m, n in known if n], "_m int, _known int, _present boolean")
    ahead = counts.select(
        ZONE, "hour", F.explode(F.sequence(F.col("_m") + 1, F.col("_m") + history)).alias("_m"), F.col("trips").alias("before"), F.lit(0).alias("trips")
    )
    both = ahead.unionByName(counts.withColumn("before", F.lit(0)))
    totals = both.groupBy(ZONE, "hour", "_m").agg(F.sum("before").alias("before"), F.sum("trips").alias("trips"))
    # One row per month label: a bounded broadcast.
    return totals.join(F.broadcast(months), "_m").select(
        ZONE,
        "hour",
        month_label(F.col("_m")).alias("forecast_month"),
        (F.col("before") / F.col("_known")).alias("forecast_trips"),
        F.when(F.col("_present"), F.col("trips")).alias("actual_trips"),
    )


def zone_hour_profiles(silver: DataFrame) -> DataFrame:
    """Each pickup zone's share of its trips in each hour of day, as a 24-long array."""
    counts = silver.where(F.col(ZONE).isNotNull()).groupBy(ZONE).agg(
        *[F.count_if(F.hour("pickup_ts") == h).alias(f"h{h}") for h in range(24)], F.count(F.lit(1)).alias("_n")
    )
    return counts.select(ZONE, "_n", F.array(*[F.col(f"h{h}") / F.col("_n") for h in range(24)]).alias("profile"))


def zone_profile_clusters(silver: DataFrame, k: int = 5, seed: int = 7, rounds: int = 100) -> DataFrame:
    """Cluster pickup zones by their normalized 24-hour pickup profile (k-means).

    MLlib's k-means iterates until the centers stop moving (tolerance 0), that
    is until assignments stop changing. If ``rounds`` are too few for that, the
    fit is repeated with twice as many. Points are zones, one row each, so the
    data clustered is bounded by the number of zones.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    shared_root(silver.sparkSession)
    profiles = zone_hour_profiles(silver).checkpoint().withColumn("features", array_to_vector("profile"))
    means = KMeans(k=k, seed=seed, maxIter=rounds, tol=0.0, featuresCol="features", predictionCol="cluster")
    model = means.fit(profiles)
    while model.summary.numIter >= means.getMaxIter():
        means.setMaxIter(2 * means.getMaxIter())
        model = means.fit(profiles)
    assigned = model.transform(profiles)
    return assigned.select(ZONE, F.col("_n").alias("trips"), F.col("cluster").cast("int"), "profile")


def stratified_trip_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each silver row independently with probability ``fraction``, reproducibly.

    The decision hashes the row's trip key, month and ``seed``, so it does not
    depend on partitioning or task order; the same seed and input give the same
    sample, and each month is sampled at the same rate.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(*[F.col(c) for c in TRIP_KEY_AND_MONTH], F.lit(seed)), F.lit(buckets))
    return silver.where(h < F.lit(int(fraction * buckets)))
