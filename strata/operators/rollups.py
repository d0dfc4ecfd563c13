"""Grouped rollups of silver trips: revenue, duration percentiles, accounting.

All rollups are partial + final hash aggregates, so a hot group (one pickup
zone can hold a large share of all trips) is combined map-side and never sent
to one task whole. Exact percentiles first count rows per distinct duration,
which bounds every later step by the number of distinct durations of a group
(tenths of a minute), not by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.durations import duration_minutes
from strata.functions.money import beyond_cents, cent_mean, cent_sum, nan_count, round_ratio_half_away, to_cents, with_beyond
from strata.operators.conform import TRIP_KEY, valid_trip_condition

ZONE_MONTH = ["pickup_location_id", "_partition_month"]

# Percentiles published for trip durations: (column, numerator, denominator).
DURATION_PERCENTILES = [("p50_minutes", 50, 100), ("p75_minutes", 75, 100), ("p95_minutes", 95, 100)]


def with_duration_minutes(df: DataFrame, column: str = "duration_minutes") -> DataFrame:
    """Add trip minutes (whole seconds / 60, one decimal, half away from zero)."""
    return df.withColumn(column, duration_minutes("pickup_ts", "dropoff_ts"))


def revenue_measures() -> list[Column]:
    """Row count, revenue sum and mean, and mean distance, all on whole cents."""
    return [
        F.count(F.lit(1)).alias("trip_count"),
        cent_sum("total_amount").alias("total_revenue"),
        cent_mean("total_amount").alias("avg_revenue"),
        cent_mean("trip_distance").alias("avg_distance_miles"),
    ]


def zone_revenue(silver: DataFrame, by: Sequence[str] = ZONE_MONTH) -> DataFrame:
    """Trips, total and mean revenue and mean distance per pickup zone and month.

    A null zone is its own group; ``trip_count`` counts rows with null measures
    too; any NaN total makes the group's revenue sum and mean NaN.
    """
    return silver.groupBy(*by).agg(*revenue_measures())


def approx_duration_percentiles(accuracy: int = 10000) -> Column:
    """Aggregate: approximate p50, p75, p95 of trip minutes as one array.

    One array-valued call shares a single sketch for the three percentiles. The
    returned values are always input values; with ``accuracy`` A the rank error
    is at most n / A.
    """
    probs = F.array(*[F.lit(num / den) for _, num, den in DURATION_PERCENTILES])
    return F.percentile_approx(duration_minutes("pickup_ts", "dropoff_ts"), probs, accuracy)


def zone_duration_percentiles(
    silver: DataFrame, by: Sequence[str] = ZONE_MONTH, method: str = "exact", accuracy: int = 10000
) -> DataFrame:
    """Trips and p50/p75/p95 trip minutes per pickup zone and month.

    ``method="exact"`` (default) computes discrete percentiles from counts per
    (group, minutes): a plain hash aggregate whose output per group is bounded
    by the group's distinct durations, which meets any allowed rank error with
    none. ``method="approx"`` uses one ``percentile_approx`` sketch per group
    with rank error at most n / ``accuracy``; it runs as an object-hash
    aggregate, which falls back to sorting once a task holds many groups.
    """
    if method == "exact":
        return zone_duration_percentiles_exact(silver, by)
    agg = silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("trip_count"), approx_duration_percentiles(accuracy).alias("_p")
    )
    return agg.select(
        *by,
        "trip_count",
        *[F.col("_p")[i].cast("double").alias(name) for i, (name, _, _) in enumerate(DURATION_PERCENTILES)],
    )


def discrete_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    fractions: Sequence[tuple[str, int, int]],
    count_column: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact discrete quantiles per group.

    For each ``(name, num, den)`` the result is the smallest value ``v`` of the
    group such that at least ``num/den`` of the group's non-null values are
    ``<= v`` (compared in integers, so 0.95 * 20 is exactly 19). With
    ``count_column`` the group's row count (nulls included) is returned too.
    With ``weight`` each input row stands for that many rows (pre-counted input).

    Plan: count rows per (group, value) with a partial aggregate, then a
    running sum over each group's distinct values. Only distinct values reach
    the window, so a group with many rows but few distinct values stays small;
    the final aggregate reuses the window's partitioning (no extra shuffle).
    """
    by = list(by)
    size = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(*by, value).agg(size.alias("_c"))
    present = F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(F.lit(0))
    running = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*by)
    ranked = counts.withColumns({"_cum": F.sum(present).over(running), "_n": F.sum(present).over(whole)})
    aggs = [
        F.min(F.when(F.col(value).isNotNull() & (F.col("_cum") * den >= F.col("_n") * num), F.col(value))).alias(name)
        for name, num, den in fractions
    ]
    if count_column:
        aggs.insert(0, F.sum("_c").alias(count_column))
    return ranked.groupBy(*by).agg(*aggs)


def zone_duration_percentiles_exact(silver: DataFrame, by: Sequence[str] = ZONE_MONTH) -> DataFrame:
    """Trips and exact discrete p50/p75/p95 trip minutes per pickup zone and month."""
    durations = with_duration_minutes(silver.select(*by, "pickup_ts", "dropoff_ts"))
    out = discrete_quantiles(durations, by, "duration_minutes", DURATION_PERCENTILES, count_column="trip_count")
    return out.select(*by, "trip_count", *[n for n, _, _ in DURATION_PERCENTILES])


def _money_parts(amount: str, prefix: str) -> list[Column]:
    """Aggregates of an amount that add up over groups: cents, their count, NaNs, all values and amounts beyond cents."""
    cents, value = to_cents(amount), F.col(amount)
    return [
        F.sum(cents).alias(f"{prefix}_cents"),
        F.count(cents).alias(f"{prefix}_counted"),
        nan_count(value).alias(f"{prefix}_nans"),
        F.count(value).alias(f"{prefix}_values"),
        beyond_cents(value).alias(f"{prefix}_beyond"),
    ]


def _money_totals(prefix: str) -> list[Column]:
    """The sums of :func:`_money_parts` over groups, under the same names."""
    return [F.sum(f"{prefix}_{part}").alias(f"{prefix}_{part}") for part in ("cents", "counted", "nans", "values", "beyond")]


def _sum_and_mean(prefix: str) -> tuple[Column, Column]:
    """Dollars as :func:`cent_sum` and :func:`cent_mean` give them, from :func:`_money_totals`."""
    cents, counted, nans, values, beyond = (F.col(f"{prefix}_{part}") for part in ("cents", "counted", "nans", "values", "beyond"))
    total = with_beyond(cents / 100.0, beyond)
    exact = F.when(counted > 0, round_ratio_half_away(cents, counted) / 100.0)
    mean = F.when(beyond.isNull(), exact).otherwise(total / values)
    nan = F.lit(float("nan"))
    return F.when(nans > 0, nan).otherwise(total), F.when(nans > 0, nan).otherwise(mean)


def gold_rollup(silver: DataFrame, by: Sequence[str] = ZONE_MONTH) -> DataFrame:
    """Revenue measures and exact duration percentiles per zone and month, in one pipeline.

    The first aggregate groups by (zone, month, minutes) and keeps, besides the
    row count, the partial cent sums and counts the revenue measures need; they
    add up exactly in the second aggregate per (zone, month). A running sum of
    the counts over each group's distinct minutes gives the percentiles, so no
    join and no sketch is needed, and every step is bounded per group by its
    distinct durations.
    """
    by = list(by)
    zero = F.lit(0).cast("long")
    parts = silver.withColumn("_d", duration_minutes()).groupBy(*by, "_d").agg(
        F.count(F.lit(1)).alias("_c"), *_money_parts("total_amount", "_total"), *_money_parts("trip_distance", "_distance")
    )
    present = F.when(F.col("_d").isNotNull(), F.col("_c")).otherwise(zero)
    running = Window.partitionBy(*by).orderBy(F.col("_d").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = parts.withColumns({"_cum": F.sum(present).over(running), "_n": F.sum(present).over(Window.partitionBy(*by))})
    pct = [
        F.min(F.when(F.col("_d").isNotNull() & (F.col("_cum") * den >= F.col("_n") * num), F.col("_d"))).alias(name)
        for name, num, den in DURATION_PERCENTILES
    ]
    agg = ranked.groupBy(*by).agg(F.sum("_c").alias("trip_count"), *_money_totals("_total"), *_money_totals("_distance"), *pct)
    revenue, mean_revenue = _sum_and_mean("_total")
    return agg.select(
        *by,
        "trip_count",
        revenue.alias("total_revenue"),
        mean_revenue.alias("avg_revenue"),
        _sum_and_mean("_distance")[1].alias("avg_distance_miles"),
        *[F.col(name) for name, _, _ in DURATION_PERCENTILES],
    )


REVENUE_COLUMNS = ["pickup_location_id", "_partition_month", "trip_count", "total_revenue", "avg_revenue", "avg_distance_miles"]
DURATION_COLUMNS = ["pickup_location_id", "_partition_month", "trip_count", "p50_minutes", "p75_minutes", "p95_minutes"]


def row_accounting(typed_bronze: DataFrame, by: str = "_partition_month") -> DataFrame:
    """Rows in, valid rows, distinct valid trips (rows out) and share dropped per month.

    Typed bronze rows are counted once per trip key, then per month, so the table
    is read once and shuffled as one small row of counts per key.
    """
    per_trip = typed_bronze.groupBy(*[c for c in TRIP_KEY if c in typed_bronze.columns], by).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(valid_trip_condition()).alias("_valid")
    )
    counts = per_trip.groupBy(by).agg(
        F.sum("_rows").alias("rows_in"), F.sum("_valid").alias("rows_valid"), F.count_if(F.col("_valid") > 0).alias("rows_out")
    )
    dropped = F.col("rows_in") - F.col("rows_out")
    return counts.select("*", dropped.alias("rows_dropped"), (dropped * 100.0 / F.col("rows_in")).alias("pct_dropped"))
