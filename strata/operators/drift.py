"""Whether a month's values are distributed unlike those of the month before.

Each month leaves a small summary: counts of rows, nulls and NaN, and a quantile
sketch for every column. Months are compared from these alone, so no earlier
record is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH = "_partition_month"
COLUMNS = ("vendor_id", "passenger_count", "trip_distance", "fare_amount", "total_amount")

#: Size of a sketch: its ranks are off by about 0.13 % of the values; up to so many values they are exact.
ACCURACY = 4096
#: Steps that stand for a month's distribution when it is compared.
_STEPS = 1000


def month_summaries(typed_bronze: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """One row per month and column: ``rows``, ``nulls``, ``nans`` and the ``sketch`` of all other values."""
    found = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        value = F.col(c).cast("double")
        number = F.when(~F.isnan(value), value)
        found.append(F.struct(F.count_if(value.isNull()).alias("nulls"), F.count_if(F.isnan(value)).alias("nans"), F.kll_sketch_agg_double(number, ACCURACY).alias("sketch")).alias(c))
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("of")) for c in columns))).alias("each")
    return typed_bronze.groupBy(MONTH).agg(*found).select("rows", each, MONTH).select("each.column_name", "rows", "each.of.*", MONTH)


def _steps(month: str, sign: int) -> Column:
    """A month's numbers as equal steps of its distribution: where each lies and how much it adds."""
    rows, sketch = F.col(f"{month}.rows"), F.col(f"{month}.sketch")
    numbers = rows - F.col(f"{month}.nulls") - F.col(f"{month}.nans")
    ranks = F.array(*(F.lit((i + 0.5) / _STEPS) for i in range(_STEPS)))
    at = F.when(numbers > 0, F.kll_sketch_get_quantile_double(sketch, ranks)).otherwise(F.array().cast("array<double>"))
    return F.transform(at, lambda x: F.struct(x.alias("x"), (sign * numbers / rows / _STEPS).alias("share")))


def month_drift(summaries: DataFrame, limit: float = 0.05) -> DataFrame:
    """Each month but the first against the nearest earlier one, for every column.

    ``shift`` is the largest difference, over all numbers, between the shares of
    records that are null or at most that number; NaN is above every number. It is
    right to 0.01. A month has ``drifted`` if its shift is above ``limit``.
    """
    months = Window.partitionBy("column_name").orderBy(MONTH)
    now = F.struct("rows", "nulls", "nans", "sketch", MONTH)
    pairs = summaries.select("column_name", now.alias("now"), F.lag(now).over(months).alias("before")).where("before is not null")
    # Below every number only nulls count. From there the difference changes at each step of either month.
    nulls = F.col("now.nulls") / F.col("now.rows") - F.col("before.nulls") / F.col("before.rows")
    key = ["column_name", MONTH, "previous_month", "rows"]
    pairs = pairs.select("column_name", f"now.{MONTH}", F.col(f"before.{MONTH}").alias("previous_month"), "now.rows", nulls.alias("nulls"), F.concat(_steps("now", 1), _steps("before", -1)).alias("steps"))
    steps = pairs.select(*key, "nulls", F.inline_outer("steps")).groupBy(*key, "nulls", "x").agg(F.sum("share").alias("share"))
    so_far = F.coalesce(F.sum("share").over(Window.partitionBy("column_name", MONTH).orderBy("x")), F.lit(0.0))
    apart = steps.select(*key, F.greatest(F.abs("nulls"), F.abs(F.col("nulls") + so_far)).alias("apart"))
    shifts = apart.groupBy(*key).agg(F.least(F.max("apart"), F.lit(1.0)).alias("shift"))
    return shifts.select(MONTH, "column_name", "previous_month", "rows", "shift", (F.col("shift") > limit).alias("drifted"))
