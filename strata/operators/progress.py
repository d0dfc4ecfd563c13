"""How many trips were under way at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.durations import epoch_micros
from strata.operators.conform import TRIP_KEY

_HOUR, _DAY = 3_600_000_000, 86_400_000_000


def _whole(micros: Column, unit: int) -> Column:
    return F.floor(micros / F.lit(unit)).cast("long")


def peak_trips(trips: DataFrame) -> DataFrame:
    """For each date on which a trip is under way, the most at one moment and the earliest such moment.

    A trip counts from its pickup up to, but not including, its dropoff, by wall
    clock. Copies of a trip key count once, nulls in it equal. Rows need both times,
    pickup first.

    Pickups and dropoffs are changes of a running count. The count with which an hour
    begins is the sum of the changes before it, from a table with one row per hour;
    inside the hour it runs over the distinct moments. So a task holds the moments of
    an hour at most, however many trips share them.
    """
    spans = trips.select(*TRIP_KEY).distinct().select(epoch_micros(F.col("pickup_ts")).alias("start"), epoch_micros(F.col("dropoff_ts")).alias("end"))
    change = F.inline(F.array(*(F.struct(F.col(at).alias("at"), F.lit(by).alias("change")) for at, by in (("start", 1), ("end", -1)))))
    # Each midnight counts as a moment: trips carried over may make the date's peak.
    days = spans.select(F.explode(F.sequence(_whole(F.col("start"), _DAY), _whole(F.col("end"), _DAY))).alias("day")).distinct()
    midnights = days.select((F.col("day") * _DAY).alias("at"), F.lit(0).alias("change"))
    moments = spans.select(change).unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("hour", _whole(F.col("at"), _HOUR))

    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change"))
    carried = hours.select("hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    counts = moments.join(carried, "hour").select("at", (F.col("carried") + so_far).alias("trips"))

    peaks = counts.groupBy(_whole(F.col("at"), _DAY).alias("day")).agg(F.max(F.struct("trips", (-F.col("at")).alias("earliest"))).alias("peak"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return peaks.where("peak.trips > 0").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("trip_date"),
        F.col("peak.trips").alias("peak_trips"),
        F.timestamp_add("MICROSECOND", -F.col("peak.earliest"), epoch).alias("peak_at"),
    )
