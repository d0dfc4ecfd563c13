"""Spreading a month's trips over files so that reads of a zone or a day open few of them."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.scratch import written

MONTH, ZONE = "_partition_month", "pickup_location_id"
_PLACE = [MONTH, "_zone", "_day"]


def by_zone_and_day(trips: DataFrame, files: int = 16) -> DataFrame:
    """``trips`` with each task holding one file of a month: ``files`` for a month, or one a row if it has fewer.

    A month is cut into slabs of about equally many rows by zone, and each slab into
    files by day. With 16 files there are four slabs of four, so a zone lies in about
    four files, a day in four others, and both together in one. Busy zones and days
    are cut where the slab or file is full, so all files of a month have nearly
    the same size, however skewed it is.

    Write the result without another shuffle. Where each row goes follows from counts per
    month, zone and day; no task sees a whole month.
    """
    placed = trips.withColumns({"_zone": F.col(ZONE), "_day": F.to_date("pickup_ts")})
    pieces = written(_pieces(placed.groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("rows")), files), "layout")
    months = [r[0] for r in pieces.select(MONTH).distinct().orderBy(MONTH).collect()]  # one row per month
    number = F.array_position(F.array(*map(F.lit, months)), F.col(MONTH)) - 1 if months else F.lit(0)
    pieces = pieces.withColumn("_month_number", F.coalesce(number, F.lit(0)))

    # The hash settles ties, so that a task that runs again numbers its rows alike.
    order = Window.partitionBy(*_PLACE).orderBy("pickup_ts", F.xxhash64(*trips.columns))
    numbered = placed.withColumn("_row", F.row_number().over(order) - 1)
    where = [numbered[c].eqNullSafe(pieces[c]) for c in _PLACE]
    inside = (numbered["_row"] >= pieces["first"]) & (numbered["_row"] < pieces["first"] + pieces["size"])
    found = numbered.join(pieces, [*where, inside]).select(
        *(numbered[c] for c in trips.columns),
        F.expr(f"_month_number * {files} + first_file + ((before + _row - first) * slab_files) div slab_rows").cast("int").alias("_file"),
    )
    return found.repartitionById(max(1, len(months)) * files, "_file").drop("_file").sortWithinPartitions(MONTH, ZONE, "pickup_ts")


def _pieces(counts: DataFrame, files: int) -> DataFrame:
    """For the rows of each month, zone and day: which of them (``first``, ``size``) lie in which slab, and after how many others."""
    slabs, month = isqrt(files), Window.partitionBy(MONTH)
    earlier = (Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("rows").over(month.orderBy("_zone", "_day").rowsBetween(*earlier)), F.lit(0))
    counts = counts.withColumns({"total": F.sum("rows").over(month), "start": start}).withColumn("files", F.least("total", F.lit(files)))

    each = counts.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))))
    each = each.withColumns({"first_file": F.expr(f"slab * files div {slabs}"), "next_file": F.expr(f"(slab + 1) * files div {slabs}")})
    each = each.withColumns({"slab_start": F.expr("first_file * total div files"), "slab_end": F.expr("next_file * total div files")})
    begin, end = F.greatest("start", "slab_start"), F.least(F.col("start") + F.col("rows"), "slab_end")
    within = Window.partitionBy(MONTH, "slab").orderBy("_day", "_zone").rowsBetween(*earlier)
    return (
        each.withColumns({"first": begin - F.col("start"), "size": end - begin})
        .where("size > 0")
        .select(
            *_PLACE, "first", "size", "first_file",
            (F.col("next_file") - F.col("first_file")).alias("slab_files"),
            (F.col("slab_end") - F.col("slab_start")).alias("slab_rows"),
            F.coalesce(F.sum("size").over(within), F.lit(0)).alias("before"),
        )
    )


def files_opened(stored: DataFrame) -> DataFrame:
    """Per month of a stored table: its rows and files, and how many of these a read opens on average.

    ``files_per_zone`` is for reads of one of the month's pickup zones, ``files_per_day`` of
    one of its pickup dates, ``files_per_zone_day`` of one zone on one date. A file is
    opened if the values asked for lie between its smallest and largest.
    """
    cells = stored.groupBy(MONTH, F.input_file_name().alias("file"), F.col(ZONE).alias("zone"), F.to_date("pickup_ts").alias("day"))
    cells = written(cells.agg(F.count(F.lit(1)).alias("rows")), "layout")
    ends = [end(c).alias(f"{name}_{c}") for c in ("zone", "day") for name, end in (("least", F.min), ("most", F.max))]
    ranges = cells.groupBy(MONTH, "file").agg(F.sum("rows").alias("rows"), *ends)
    result = ranges.groupBy(MONTH).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("files"))
    for name, asked in (("files_per_zone", ["zone"]), ("files_per_day", ["day"]), ("files_per_zone_day", ["zone", "day"])):
        values = cells.select(MONTH, *asked).dropna().distinct()
        hits = values.join(ranges, MONTH).where(" and ".join(f"{c} between least_{c} and most_{c}" for c in asked))
        result = result.join(hits.groupBy(MONTH).agg((F.count(F.lit(1)) / F.count_distinct(*asked)).alias(name)), MONTH, "left")
    return result
