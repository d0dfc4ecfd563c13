"""Rollups, analytics, sketches and models over silver trips of all months.

Each job reads the source folder, derives silver lazily (see
:mod:`strata.plans.derived`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import analytics, models, progress, rollups, sketches
from strata.plans import derived
from strata.plans.derived import silver_all_months
from strata.sources import raw


def _trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips of all months with their key, total, fare, distance, passengers and payment type."""
    return silver_all_months(spark, source_dir, narrow=True)


def zone_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, total and mean revenue and mean distance per pickup zone and month."""
    return rollups.zone_revenue(_trips(spark, source_dir))


def zone_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and approximate p50/p75/p95 minutes per pickup zone and month."""
    return rollups.zone_duration_percentiles(_trips(spark, source_dir))


def zone_duration_percentiles_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and exact discrete p50/p75/p95 minutes per pickup zone and month."""
    return rollups.zone_duration_percentiles_exact(_trips(spark, source_dir))


def _zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.read_table(spark, source_dir, "taxi_zones")


def hourly_pickup_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean minutes per pickup zone, month and hour of day."""
    return analytics.hourly_pickup_profile(_trips(spark, source_dir))


def daily_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone and pickup date."""
    return analytics.daily_zone_trips(_trips(spark, source_dir))


def rolling_7day_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per zone and day beside the trips of that day and the six before it."""
    return analytics.rolling_7day_zone_trips(daily_zone_trips(spark, source_dir))


def od_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per origin-destination pair and month."""
    return analytics.od_pair_flows(_trips(spark, source_dir))


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, share, revenue and tips per month and payment type."""
    return analytics.payment_type_mix(silver_all_months(spark, source_dir))


def vendor_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per vendor and month."""
    return analytics.vendor_month_summary(_trips(spark, source_dir))


def tip_rate_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card tip rate per pickup zone and month."""
    return analytics.tip_rate_by_zone(silver_all_months(spark, source_dir))


def airport_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips from and to airport zones per month, with airport fees."""
    return analytics.airport_trip_summary(silver_all_months(spark, source_dir), _zones(spark, source_dir))


def distance_band_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per month in six distance bands, empty bands included."""
    return analytics.distance_band_histogram(_trips(spark, source_dir))


def speed_outlier_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips faster than 100 mph (or with zero seconds)."""
    return analytics.speed_outlier_trips(_trips(spark, source_dir))


def zone_revenue_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone revenue with borough, zone name and service zone attached."""
    return analytics.zone_revenue_named(zone_revenue(spark, source_dir), _zones(spark, source_dir))


def borough_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and zones per borough and month."""
    return analytics.borough_month_revenue(_trips(spark, source_dir), _zones(spark, source_dir))


def revenue_rollup_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue at zone, borough, month and overall level."""
    return analytics.revenue_rollup_cube(_trips(spark, source_dir), _zones(spark, source_dir))


def top_zones_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten highest-revenue pickup zones per month, ranked."""
    return analytics.top_zones_by_revenue(zone_revenue(spark, source_dir))


def zone_revenue_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each zone's monthly revenue beside the previous calendar month's."""
    return analytics.zone_revenue_month_over_month(zone_revenue(spark, source_dir))


def approx_distinct_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: silver rows and estimated distinct origin-destination pairs."""
    return sketches.approx_distinct_od_pairs(_trips(spark, source_dir))


def approx_heavy_dropoff_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: dropoff zones with at least 5% of trips."""
    return sketches.heavy_dropoff_zones(_trips(spark, source_dir))


def approx_duration_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: approximate deciles of trip minutes."""
    return sketches.approx_duration_deciles(_trips(spark, source_dir))


def fare_per_mile_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone: least-squares line of fare against distance."""
    return models.fare_per_mile_fit(_trips(spark, source_dir))


def trip_duration_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips whose minutes are far from their zone and hour's median.

    Silver's (zone, hour) groups are a subset of the delivered records' (pickup
    zone, pickup hour) pairs; counting those pairs (two columns, a partial
    aggregate) bounds the statistics table, so it can be broadcast safely.
    """
    pairs = raw.read_trip_records(spark, source_dir).select("PULocationID", F.hour("tpep_pickup_datetime"))
    bound = pairs.distinct().count()
    return models.trip_duration_anomalies(_trips(spark, source_dir), groups_bound=bound)


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast trips per zone, hour and month from the three months before."""
    return models.zone_demand_forecast(_trips(spark, source_dir))


def zone_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zones clustered by their 24-hour pickup profile."""
    return models.zone_profile_clusters(_trips(spark, source_dir))


def stratified_trip_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of silver trips (every month at the same rate)."""
    return models.stratified_trip_sample(
        silver_all_months(spark, source_dir, refined_at=None), fraction=fraction, seed=seed
    )


# DuckDB reference SQL over the delivered tables, registered as views by name.
_S = derived.SILVER_DUCKDB_CTES
_sum, _sum0, _mean, _mins = derived.duckdb_cent_sum, derived.duckdb_cent_sum_or_zero, derived.duckdb_cent_mean, derived.duckdb_minutes

ZONE_REVENUE_DUCKDB = _S + f"""
SELECT pickup_location_id, _partition_month, count(*) AS trip_count,
       {_sum('total_amount')} AS total_revenue, {_mean('total_amount')} AS avg_revenue,
       {_mean('trip_distance')} AS avg_distance_miles
FROM silver GROUP BY ALL
"""

ZONE_DURATION_PERCENTILES_EXACT_DUCKDB = _S + f"""
, d AS (SELECT pickup_location_id, _partition_month, {_mins()} AS m FROM silver),
c AS (SELECT pickup_location_id, _partition_month, m, count(*) AS k FROM d GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY pickup_location_id, _partition_month ORDER BY m
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               sum(k) OVER (PARTITION BY pickup_location_id, _partition_month) AS n FROM c)
SELECT pickup_location_id, _partition_month, max(n) AS trip_count,
       min(m) FILTER (WHERE cum * 100 >= 50 * n) AS p50_minutes,
       min(m) FILTER (WHERE cum * 100 >= 75 * n) AS p75_minutes,
       min(m) FILTER (WHERE cum * 100 >= 95 * n) AS p95_minutes
FROM r GROUP BY ALL
"""

DAILY_ZONE_TRIPS_DUCKDB = _S + f"""
SELECT pickup_location_id, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips,
       {_sum('total_amount')} AS total_revenue
FROM silver GROUP BY ALL
"""

ROLLING_7DAY_ZONE_TRIPS_DUCKDB = _S + """
, daily AS (SELECT pickup_location_id, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips
            FROM silver WHERE pickup_location_id IS NOT NULL GROUP BY ALL)
SELECT a.pickup_location_id, a.pickup_date, a.trips, sum(b.trips) AS trips_7d
FROM daily a JOIN daily b ON a.pickup_location_id = b.pickup_location_id
 AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_location_id, a.pickup_date, a.trips
"""

OD_PAIR_FLOWS_DUCKDB = _S + f"""
SELECT pickup_location_id, dropoff_location_id, _partition_month, count(*) AS trips,
       {_sum('total_amount')} AS total_revenue, {_mean('trip_distance')} AS avg_distance
FROM silver GROUP BY ALL
"""

PAYMENT_TYPE_MIX_DUCKDB = _S + f"""
, t AS (SELECT _partition_month, payment_type, count(*) AS trips,
               {_sum('total_amount')} AS total_revenue, {_sum0('tip_amount')} AS total_tips
        FROM silver GROUP BY ALL)
SELECT _partition_month, payment_type, trips,
       trips / sum(trips) OVER (PARTITION BY _partition_month) AS trip_share, total_revenue, total_tips
FROM t
"""

VENDOR_MONTH_SUMMARY_DUCKDB = _S + f"""
SELECT vendor_id, _partition_month, count(*) AS trips, {_sum('total_amount')} AS total_revenue,
       {_mean('trip_distance')} AS avg_distance
FROM silver GROUP BY ALL
"""

TIP_RATE_BY_ZONE_DUCKDB = _S + f"""
SELECT pickup_location_id, _partition_month, count(*) AS card_trips,
       sum(coalesce({derived.duckdb_cents('tip_amount')}, 0)) / sum({derived.duckdb_cents('fare_amount')}) AS tip_rate
FROM silver WHERE payment_type = 1 AND fare_amount > 0 GROUP BY ALL
"""

AIRPORT_TRIP_SUMMARY_DUCKDB = _S + f"""
, airports AS (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
legs AS (SELECT _partition_month, pickup_location_id AS zone, 'from' AS direction, airport_fee FROM silver
         UNION ALL
         SELECT _partition_month, dropoff_location_id AS zone, 'to' AS direction, airport_fee FROM silver)
SELECT _partition_month, zone AS airport_zone, direction, count(*) AS trips, {_sum0('airport_fee')} AS airport_fees
FROM legs JOIN airports ON zone = LocationID GROUP BY ALL
"""

DISTANCE_BAND_HISTOGRAM_DUCKDB = _S + """
, per_month AS (
  SELECT _partition_month,
         count(*) FILTER (WHERE trip_distance < 1) AS "0-1",
         count(*) FILTER (WHERE trip_distance >= 1 AND trip_distance < 2) AS "1-2",
         count(*) FILTER (WHERE trip_distance >= 2 AND trip_distance < 5) AS "2-5",
         count(*) FILTER (WHERE trip_distance >= 5 AND trip_distance < 10) AS "5-10",
         count(*) FILTER (WHERE trip_distance >= 10 AND trip_distance < 20) AS "10-20",
         count(*) FILTER (WHERE trip_distance >= 20) AS "20+"
  FROM silver GROUP BY _partition_month)
UNPIVOT per_month ON COLUMNS(* EXCLUDE (_partition_month)) INTO NAME band VALUE trips
"""

SPEED_OUTLIER_TRIPS_DUCKDB = _S + """
, s AS (SELECT vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id, _partition_month,
               trip_distance, epoch_us(dropoff_ts) // 1000000 - epoch_us(pickup_ts) // 1000000 AS seconds FROM silver),
m AS (SELECT *, CASE WHEN seconds <> 0 THEN trip_distance / (seconds / 3600.0::DOUBLE) END AS mph FROM s)
SELECT * FROM m WHERE seconds = 0 OR mph > 100
"""

ZONE_REVENUE_NAMED_DUCKDB = _S + f"""
, zr AS (SELECT pickup_location_id, _partition_month, count(*) AS trip_count, {_sum('total_amount')} AS total_revenue
         FROM silver GROUP BY ALL)
SELECT zr.pickup_location_id, zr._partition_month, z.Borough AS borough, z.Zone AS zone_name,
       z.service_zone, zr.trip_count, zr.total_revenue
FROM zr LEFT JOIN taxi_zones z ON zr.pickup_location_id = z.LocationID
"""

BOROUGH_MONTH_REVENUE_DUCKDB = _S + f"""
SELECT z.Borough AS borough, s._partition_month, count(*) AS trip_count, {_sum('s.total_amount')} AS total_revenue,
       count(DISTINCT s.pickup_location_id) AS zones
FROM silver s LEFT JOIN taxi_zones z ON s.pickup_location_id = z.LocationID GROUP BY ALL
"""

REVENUE_ROLLUP_CUBE_DUCKDB = _S + f"""
, b AS (SELECT z.Borough AS borough, s.pickup_location_id, s._partition_month, s.total_amount
        FROM silver s LEFT JOIN taxi_zones z ON s.pickup_location_id = z.LocationID)
SELECT CASE grouping(borough, pickup_location_id, _partition_month)
         WHEN 0 THEN 'zone' WHEN 2 THEN 'borough' WHEN 6 THEN 'month' ELSE 'all' END AS level,
       borough, pickup_location_id, _partition_month, count(*) AS trip_count, {_sum('total_amount')} AS total_revenue
FROM b GROUP BY GROUPING SETS ((borough, pickup_location_id, _partition_month), (borough, _partition_month), (_partition_month), ())
"""

TOP_ZONES_BY_REVENUE_DUCKDB = _S + f"""
, zr AS (SELECT pickup_location_id, _partition_month, count(*) AS trip_count, {_sum('total_amount')} AS total_revenue
         FROM silver GROUP BY ALL),
r AS (SELECT _partition_month, row_number() OVER (PARTITION BY _partition_month
                                                 ORDER BY total_revenue DESC, pickup_location_id) AS rank,
             pickup_location_id, total_revenue, trip_count
      FROM zr WHERE pickup_location_id IS NOT NULL AND NOT isnan(total_revenue))
SELECT * FROM r WHERE rank <= 10
"""

ZONE_REVENUE_MONTH_OVER_MONTH_DUCKDB = _S + f"""
, zr AS (SELECT pickup_location_id, _partition_month, {_sum('total_amount')} AS total_revenue,
                CAST(left(_partition_month, 4) AS INTEGER) * 12 + CAST(right(_partition_month, 2) AS INTEGER) - 1 AS mi
         FROM silver WHERE pickup_location_id IS NOT NULL GROUP BY ALL),
j AS (SELECT a.pickup_location_id, a._partition_month, a.total_revenue, p.total_revenue AS prev_revenue,
             CASE WHEN isnan(a.total_revenue) OR isnan(p.total_revenue) THEN 'NaN'::DOUBLE
                  ELSE (CAST(round(a.total_revenue * 100) AS BIGINT) - CAST(round(p.total_revenue * 100) AS BIGINT)) / 100.0::DOUBLE END AS change
      FROM zr a LEFT JOIN zr p ON a.pickup_location_id = p.pickup_location_id AND p.mi = a.mi - 1)
SELECT pickup_location_id, _partition_month, total_revenue, prev_revenue, change,
       CASE WHEN prev_revenue <> 0 THEN change * 100.0::DOUBLE / prev_revenue END AS pct_change
FROM j
"""

APPROX_HEAVY_DROPOFF_ZONES_DUCKDB = _S + """
, c AS (SELECT _partition_month, dropoff_location_id, count(*) AS approx_trips FROM silver GROUP BY ALL),
n AS (SELECT _partition_month, count(*) AS n FROM silver GROUP BY ALL)
SELECT c._partition_month, c.dropoff_location_id, c.approx_trips
FROM c JOIN n USING (_partition_month)
WHERE c.dropoff_location_id IS NOT NULL AND c.approx_trips >= n.n * 0.05
"""

TRIP_DURATION_ANOMALIES_DUCKDB = _S + f"""
, t AS (SELECT vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id, _partition_month,
               hour(pickup_ts) AS hr, {_mins()} AS d FROM silver),
c AS (SELECT pickup_location_id, hr, d, count(*) AS k FROM t GROUP BY ALL),
cm AS (SELECT *, sum(k) OVER (PARTITION BY pickup_location_id, hr ORDER BY d ROWS UNBOUNDED PRECEDING) AS cum,
              sum(k) OVER (PARTITION BY pickup_location_id, hr) AS n FROM c),
med AS (SELECT pickup_location_id, hr, min(d) FILTER (WHERE cum * 2 >= n) AS m FROM cm GROUP BY ALL),
dv AS (SELECT c.pickup_location_id, c.hr, round(abs(c.d - med.m) * 10) / 10 AS dev, sum(c.k) AS k
       FROM c JOIN med ON c.pickup_location_id IS NOT DISTINCT FROM med.pickup_location_id AND c.hr = med.hr GROUP BY ALL),
dm AS (SELECT *, sum(k) OVER (PARTITION BY pickup_location_id, hr ORDER BY dev ROWS UNBOUNDED PRECEDING) AS cum,
              sum(k) OVER (PARTITION BY pickup_location_id, hr) AS n FROM dv),
mad AS (SELECT pickup_location_id, hr, min(dev) FILTER (WHERE cum * 2 >= n) AS mad FROM dm GROUP BY ALL)
SELECT t.vendor_id, t.pickup_ts, t.dropoff_ts, t.pickup_location_id, t.dropoff_location_id, t._partition_month,
       t.d AS duration_minutes, med.m AS group_median, mad.mad, round(abs(t.d - med.m) * 10) / round(mad.mad * 10) AS score
FROM t JOIN med ON t.pickup_location_id IS NOT DISTINCT FROM med.pickup_location_id AND t.hr = med.hr
       JOIN mad ON t.pickup_location_id IS NOT DISTINCT FROM mad.pickup_location_id AND t.hr = mad.hr
WHERE mad.mad > 0 AND round(abs(t.d - med.m) * 10) > 5 * round(mad.mad * 10)
"""


def late_trip_revenue_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue that sit in a file month other than their pickup month."""
    return analytics.late_trip_revenue_shift(silver_all_months(spark, source_dir))


def peak_trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each date, the most silver trips under way at one moment, and when."""
    return progress.peak_trips(_trips(spark, source_dir))


PEAK_TRIPS_IN_PROGRESS_DUCKDB = _S + """
, trips AS (SELECT DISTINCT vendor_id, pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id FROM silver),
changes AS (
  SELECT pickup_ts AS moment, 1 AS change FROM trips UNION ALL SELECT dropoff_ts, -1 FROM trips UNION ALL
  SELECT DISTINCT unnest(generate_series(date_trunc('day', pickup_ts), dropoff_ts, INTERVAL 1 DAY)), 0 FROM trips),
counts AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS trips FROM changes GROUP BY moment)
SELECT CAST(moment AS DATE) AS trip_date, CAST(max(trips) AS BIGINT) AS peak_trips, arg_max(moment, (trips, -epoch_us(moment))) AS peak_at
FROM counts GROUP BY ALL HAVING max(trips) > 0
"""


def legacy_zone_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone revenue of the older text vintage, through the same filter, dedup and gate."""
    from strata.plans.conformed import type_legacy_records

    typed = type_legacy_records(raw.read_legacy_trip_records(spark, source_dir))
    return rollups.zone_revenue(derived.silver_from_typed(typed))


LATE_TRIP_REVENUE_SHIFT_DUCKDB = _S + f"""
SELECT _partition_month, strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS trips,
       {_sum('total_amount')} AS total_revenue
FROM silver WHERE strftime(pickup_ts, '%Y-%m') <> _partition_month GROUP BY ALL
"""


def _legacy_typed_duckdb() -> str:
    from strata.plans.conformed import duckdb_text_to_double as dbl
    from strata.plans.conformed import duckdb_text_to_int as int_
    from strata.plans.conformed import duckdb_text_to_long as long_

    return f"""
WITH typed AS (
  SELECT CASE WHEN VendorID BETWEEN -2147483648 AND 2147483647 THEN CAST(VendorID AS INTEGER) END AS vendor_id,
         tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         {int_('passenger_count')} AS passenger_count, {dbl('trip_distance')} AS trip_distance,
         {dbl('RatecodeID')} AS rate_code_id, StoreAndFwdFlag AS store_and_fwd_flag,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, {long_('PaymentType')} AS payment_type,
         {dbl('fare_amount')} AS fare_amount, NULL::DOUBLE AS extra, NULL::DOUBLE AS mta_tax,
         {dbl('TipAmount')} AS tip_amount, NULL::DOUBLE AS tolls_amount, NULL::DOUBLE AS improvement_surcharge,
         {dbl('total_amount')} AS total_amount, NULL::DOUBLE AS congestion_surcharge, {dbl('Airport_fee')} AS airport_fee,
         file_month, file_month AS _partition_month
  FROM legacy_trip_records
),
"""


# Legacy vintage: typed text, then the same filter, deduplication and gate as silver.
LEGACY_ZONE_REVENUE_DUCKDB = _legacy_typed_duckdb() + _S[_S.index("valid AS ("):].replace("FROM bronze", "FROM typed") + f"""
SELECT pickup_location_id, _partition_month, count(*) AS trip_count,
       {_sum('total_amount')} AS total_revenue, {_mean('total_amount')} AS avg_revenue,
       {_mean('trip_distance')} AS avg_distance_miles
FROM silver GROUP BY ALL
"""


# The older text vintage typed as bronze, every row kept.
LEGACY_VINTAGE_INGEST_DUCKDB = _legacy_typed_duckdb().rstrip().rstrip(",") + """
SELECT vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
       pickup_location_id, dropoff_location_id, payment_type, fare_amount, tip_amount, total_amount, airport_fee,
       file_month, _partition_month
FROM typed
"""


HOURLY_PICKUP_PROFILE_DUCKDB = _S + f"""
SELECT pickup_location_id, _partition_month, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS trips,
       avg({_mins()}) AS avg_minutes
FROM silver GROUP BY ALL
"""

FARE_PER_MILE_FIT_DUCKDB = _S + """
, f AS (SELECT pickup_location_id, count(*) AS n, regr_intercept(fare_amount, trip_distance) AS b,
               regr_slope(fare_amount, trip_distance) AS a, regr_r2(fare_amount, trip_distance) AS r2,
               var_pop(trip_distance) AS vx, var_pop(fare_amount) AS vy
        FROM silver WHERE pickup_location_id IS NOT NULL AND fare_amount > 0 AND trip_distance <= 100 GROUP BY ALL)
SELECT pickup_location_id, n,
       CASE WHEN n >= 2 AND vx > 0 THEN b END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN a END AS slope,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r2 END AS r2
FROM f
"""


def _gold_duckdb(where: str = "") -> str:
    """DuckDB: revenue measures and exact percentiles per zone and month of silver."""
    return _S + f"""
, s AS (SELECT * FROM silver {where}),
rev AS (SELECT pickup_location_id, _partition_month, count(*) AS trip_count,
               {_sum('total_amount')} AS total_revenue, {_mean('total_amount')} AS avg_revenue,
               {_mean('trip_distance')} AS avg_distance_miles
        FROM s GROUP BY ALL),
c AS (SELECT pickup_location_id, _partition_month, {_mins()} AS m, count(*) AS k FROM s GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY pickup_location_id, _partition_month ORDER BY m
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               sum(k) OVER (PARTITION BY pickup_location_id, _partition_month) AS n FROM c),
pct AS (SELECT pickup_location_id, _partition_month,
               min(m) FILTER (WHERE cum * 100 >= 50 * n) AS p50_minutes,
               min(m) FILTER (WHERE cum * 100 >= 75 * n) AS p75_minutes,
               min(m) FILTER (WHERE cum * 100 >= 95 * n) AS p95_minutes
        FROM r GROUP BY ALL)
SELECT rev.*, pct.p50_minutes, pct.p75_minutes, pct.p95_minutes
FROM rev JOIN pct ON rev.pickup_location_id IS NOT DISTINCT FROM pct.pickup_location_id
                 AND rev._partition_month = pct._partition_month
"""


# Revenue and exact duration percentiles per zone, every passing month.
GOLD_ALL_MONTHS_DUCKDB = _gold_duckdb()

# The same for the newest file month only.
GOLD_NEWEST_MONTH_DUCKDB = _gold_duckdb("WHERE _partition_month = (SELECT max(file_month) FROM trip_records)")
