"""Analytics over silver trips: time profiles, flows, mixes, lookups and rankings.

Every report is a grouped aggregate (partial + final, so a hot pickup zone is
combined map-side), optionally followed by a window over the *aggregated*
rows, which are few per partition key. Joins with the zone lookup go through
:func:`with_zone_lookup`, which broadcasts the lookup only after counting its
rows, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.durations import duration_minutes, whole_seconds_between
from strata.functions.money import cent_mean, cent_sum, cent_sum_or_zero, to_cents
from strata.operators.joins import broadcast_if_small

MONTH = "_partition_month"
ZONE = "pickup_location_id"


def hourly_pickup_profile(silver: DataFrame) -> DataFrame:
    """Trips and mean trip minutes per pickup zone, month and hour of day."""
    return (
        silver.withColumn("hour", F.hour("pickup_ts"))
        .groupBy(ZONE, MONTH, "hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(duration_minutes()).alias("avg_minutes"))
    )


def daily_zone_trips(silver: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and pickup calendar date (wall clock)."""
    return (
        silver.withColumn("pickup_date", F.to_date("pickup_ts"))
        .groupBy(ZONE, "pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), cent_sum("total_amount").alias("total_revenue"))
    )


def rolling_7day_zone_trips(daily: DataFrame) -> DataFrame:
    """Trips over each day and the six calendar days before it, per zone.

    A range frame over the day number counts calendar days, so gaps shorten
    nothing. The window runs over the daily aggregate: at most one row per zone
    and day reaches it.
    """
    days = daily.where(F.col(ZONE).isNotNull()).withColumn("_day", F.unix_date("pickup_date"))
    frame = Window.partitionBy(ZONE).orderBy("_day").rangeBetween(-6, 0)
    return days.select(ZONE, "pickup_date", "trips", F.sum("trips").over(frame).alias("trips_7d"))


def od_pair_flows(silver: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per origin-destination pair and month."""
    return silver.groupBy(ZONE, "dropoff_location_id", MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        cent_sum("total_amount").alias("total_revenue"),
        cent_mean("trip_distance").alias("avg_distance"),
    )


def payment_type_mix(silver: DataFrame) -> DataFrame:
    """Trips, share of the month's trips, revenue and tips per month and payment type."""
    by_type = silver.groupBy(MONTH, "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        cent_sum("total_amount").alias("total_revenue"),
        cent_sum_or_zero("tip_amount").alias("total_tips"),
    )
    month_total = F.sum("trips").over(Window.partitionBy(MONTH))
    return by_type.select(
        MONTH, "payment_type", "trips", (F.col("trips") / month_total).alias("trip_share"), "total_revenue", "total_tips"
    )


def vendor_month_summary(silver: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per meter vendor and month (null vendor kept)."""
    return silver.groupBy("vendor_id", MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        cent_sum("total_amount").alias("total_revenue"),
        cent_mean("trip_distance").alias("avg_distance"),
    )


def tip_rate_by_zone(silver: DataFrame) -> DataFrame:
    """Card-paid tip rate per pickup zone and month: tips over fares, in whole cents."""
    card = silver.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    tips = F.sum(F.coalesce(to_cents("tip_amount"), F.lit(0).cast("long")))
    fares = F.sum(to_cents("fare_amount"))
    return card.groupBy(ZONE, MONTH).agg(
        F.count(F.lit(1)).alias("card_trips"), F.try_divide(tips, fares).alias("tip_rate")
    )


# Distance bands in miles, lower bound inclusive, upper exclusive; None is open.
DISTANCE_BANDS = [("0-1", None, 1.0), ("1-2", 1.0, 2.0), ("2-5", 2.0, 5.0), ("5-10", 5.0, 10.0), ("10-20", 10.0, 20.0), ("20+", 20.0, None)]


def distance_band_histogram(silver: DataFrame) -> DataFrame:
    """Trips per month in fixed distance bands, all six bands for every month.

    One aggregate per month counts every band at once (so empty bands are 0),
    then the six counts are unpivoted into rows. No join is needed.
    """
    d = F.col("trip_distance")
    counts = []
    for name, lo, hi in DISTANCE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo)
        if hi is not None:
            cond = cond & (d < hi)
        counts.append(F.count_if(cond).alias(name))
    per_month = silver.groupBy(MONTH).agg(*counts)
    rows = F.array(*[F.struct(F.lit(name).alias("band"), F.col(f"`{name}`").alias("trips")) for name, _, _ in DISTANCE_BANDS])
    return per_month.select(MONTH, F.inline(rows))


def speed_outlier_trips(silver: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Trips whose implied average speed is above ``max_mph`` or whose duration is 0 s."""
    seconds = whole_seconds_between("pickup_ts", "dropoff_ts")
    with_speed = silver.select(
        "vendor_id", "pickup_ts", "dropoff_ts", ZONE, "dropoff_location_id", MONTH, "trip_distance",
        seconds.alias("seconds"),
    ).withColumn("mph", F.when(F.col("seconds") != 0, F.col("trip_distance") / (F.col("seconds") / 3600.0)))
    return with_speed.where((F.col("seconds") == 0) | (F.col("mph") > max_mph))


def with_zone_lookup(df: DataFrame, zones: DataFrame, id_column: str, columns: dict[str, str]) -> DataFrame:
    """Left-join zone attributes on ``id_column = LocationID``; unknown ids get nulls.

    The lookup is broadcast after its row count has been checked, so the trip
    side is never shuffled for it; a lookup over the limit joins by shuffle.
    """
    picked = zones.select(F.col("LocationID").alias("_zone_id"), *[F.col(s).alias(t) for s, t in columns.items()])
    picked = broadcast_if_small(picked)
    return df.join(picked, df[id_column] == picked["_zone_id"], "left").drop("_zone_id")


def zone_revenue_named(zone_revenue: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone revenue rows with the zone's borough, name and service zone attached."""
    named = with_zone_lookup(
        zone_revenue, zones, ZONE, {"Borough": "borough", "Zone": "zone_name", "service_zone": "service_zone"}
    )
    return named.select(ZONE, MONTH, "borough", "zone_name", "service_zone", "trip_count", "total_revenue")


def borough_month_revenue(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and zones with trips per borough and month (unknown zones: null borough)."""
    with_borough = with_zone_lookup(silver.select(ZONE, MONTH, "total_amount"), zones, ZONE, {"Borough": "borough"})
    return with_borough.groupBy("borough", MONTH).agg(
        F.count(F.lit(1)).alias("trip_count"),
        cent_sum("total_amount").alias("total_revenue"),
        F.count_distinct(ZONE).alias("zones"),
    )


def revenue_rollup_cube(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue at zone, borough, month and grand-total level in one result.

    Trips are summed per zone and month first, so the grouping sets expand those
    few rows and not the trips. The sums are whole cents and add up exactly.
    ``grouping_id`` tells a real null borough or zone apart from a rolled-up column.
    """
    by_zone = silver.groupBy(ZONE, MONTH).agg(F.count(F.lit(1)).alias("trips"), cent_sum("total_amount").alias("revenue"))
    with_borough = with_zone_lookup(by_zone, zones, ZONE, {"Borough": "borough"})
    sets = [[F.col("borough"), F.col(ZONE), F.col(MONTH)], [F.col("borough"), F.col(MONTH)], [F.col(MONTH)], []]
    agg = with_borough.groupingSets(sets, "borough", ZONE, MONTH).agg(
        F.grouping_id().alias("_g"),
        F.sum("trips").alias("trip_count"),
        cent_sum("revenue").alias("total_revenue"),
    )
    level = F.when(F.col("_g") == 0, "zone").when(F.col("_g") == 2, "borough").when(F.col("_g") == 6, "month").otherwise("all")
    return agg.select(level.alias("level"), "borough", ZONE, MONTH, "trip_count", "total_revenue")


def top_zones_by_revenue(zone_revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the highest revenue per month, ranked 1..k.

    Runs over the zone-month aggregate; ``row_number() <= k`` becomes a
    partial ``WindowGroupLimit`` before the shuffle.
    """
    eligible = zone_revenue.where(F.col(ZONE).isNotNull() & ~F.isnan("total_revenue"))
    w = Window.partitionBy(MONTH).orderBy(F.col("total_revenue").desc(), F.col(ZONE).asc())
    ranked = eligible.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(MONTH, "rank", ZONE, "total_revenue", "trip_count")


def month_index(month: Column) -> Column:
    """Months since year 0 for a 'YYYY-MM' label, so calendar neighbours differ by 1."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def zone_revenue_month_over_month(zone_revenue: DataFrame) -> DataFrame:
    """Each zone's monthly revenue beside the previous calendar month's.

    A range frame of exactly one month back means a gap month gives null
    rather than the revenue of an older month.
    """
    rows = zone_revenue.where(F.col(ZONE).isNotNull()).withColumn("_m", month_index(F.col(MONTH)))
    prev_frame = Window.partitionBy(ZONE).orderBy("_m").rangeBetween(-1, -1)
    with_prev = rows.withColumn("prev_revenue", F.first("total_revenue").over(prev_frame))
    cents = to_cents("total_revenue") - to_cents("prev_revenue")
    nan = F.isnan("total_revenue") | F.isnan("prev_revenue")
    rounded = F.when(F.col("prev_revenue").isNotNull(), F.when(nan, F.lit(float("nan"))).otherwise(cents / 100.0))
    return with_prev.select(
        ZONE,
        MONTH,
        "total_revenue",
        "prev_revenue",
        rounded.alias("change"),
        F.when(F.col("prev_revenue") != 0, rounded * 100.0 / F.col("prev_revenue")).alias("pct_change"),
    )


def airport_trip_summary(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from and to airport zones per month, with airport fees collected.

    Airport ids come from the lookup; each trip contributes a 'from' row for an
    airport pickup and a 'to' row for an airport dropoff (both for a trip
    between airports). The airport list is joined, not collected.
    """
    airports = broadcast_if_small(
        zones.where(F.col("service_zone") == "Airports").select(F.col("LocationID").alias("airport_zone"))
    )
    legs = silver.select(
        MONTH,
        "airport_fee",
        F.inline(
            F.array(
                F.struct(F.col(ZONE).alias("zone"), F.lit("from").alias("direction")),
                F.struct(F.col("dropoff_location_id").alias("zone"), F.lit("to").alias("direction")),
            )
        ),
    )
    hits = legs.join(airports, legs["zone"] == airports["airport_zone"], "inner")
    return hits.groupBy(MONTH, "airport_zone", "direction").agg(
        F.count(F.lit(1)).alias("trips"), cent_sum_or_zero("airport_fee").alias("airport_fees")
    )


def late_trip_revenue_shift(silver: DataFrame) -> DataFrame:
    """Silver trips counted in a file month other than their pickup month.

    Rows keep their file month in every layer, so a late delivery moves trips
    and revenue into a later month's numbers. Per (file month, pickup month)
    with a difference: trips and revenue (whole cents, NaN if any NaN).
    """
    pickup_month = F.date_format("pickup_ts", "yyyy-MM")
    moved = silver.withColumn("pickup_month", pickup_month).where(F.col("pickup_month") != F.col(MONTH))
    return moved.groupBy(MONTH, "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"), cent_sum("total_amount").alias("total_revenue")
    )
