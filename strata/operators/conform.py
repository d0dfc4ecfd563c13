"""Conforming transforms between raw records and silver trips.

Each function is DataFrame in, DataFrame out, and lazy. Together they turn
delivered trip records into typed, valid, deduplicated rows:

``normalize_columns`` -> ``stamp_ingest_lineage`` (bronze) ->
``cast_trip_columns`` -> ``filter_valid_trips`` -> ``deduplicate_trips`` ->
``stamp_refine_lineage`` (silver).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import casting
from strata.functions.names import bronze_names

# Natural key of a trip: the same meter, times and zones is the same trip.
TRIP_KEY = ["vendor_id", "pickup_ts", "dropoff_ts", "pickup_location_id", "dropoff_location_id"]

# Survivor preference among copies of one trip: smallest first, nulls last.
SURVIVOR_ORDER = ["total_amount", "fare_amount", "trip_distance", "passenger_count", "payment_type"]

LINEAGE_COLUMNS = ["_source_uri", "_run_id", "_ingested_at", "_partition_month"]
SILVER_LINEAGE_COLUMNS = ["_silver_run_id", "_silver_at"]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its bronze name in one projection.

    The alias map is applied first, every other name is snake-cased, and a
    collision between two resulting names raises
    :class:`strata.functions.names.ColumnCollisionError`.
    """
    return df.toDF(*bronze_names(df.columns))


def _timestamp_literal(value: dt.datetime | Column | None, default: Column) -> Column:
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def stamp_ingest_lineage(
    df: DataFrame,
    source_uri: str,
    run_id: str,
    month: str | Column,
    ingested_at: dt.datetime | Column | None = None,
) -> DataFrame:
    """Add ``_source_uri``, ``_run_id``, ``_ingested_at`` and ``_partition_month``.

    ``month`` is the job's argument, never derived from pickup time, so a late
    record keeps the month of the file it came in. It may also be a column (for
    example ``file_month``) to stamp many months in one pass. ``ingested_at``
    defaults to the query's start time.
    """
    month_col = month if isinstance(month, Column) else F.lit(month)
    return df.withColumns(
        {
            "_source_uri": F.lit(source_uri).cast("string"),
            "_run_id": F.lit(run_id).cast("string"),
            "_ingested_at": _timestamp_literal(ingested_at, F.current_timestamp()),
            "_partition_month": month_col.cast("string"),
        }
    )


def cast_trip_columns(df: DataFrame) -> DataFrame:
    """Give the typed silver columns their types, never failing on a value.

    ``vendor_id`` and ``passenger_count`` become int, truncated toward zero, with
    NaN, infinities and out-of-range values turned into null;
    ``trip_distance``, ``fare_amount`` and ``total_amount`` become double with
    their values unchanged. Columns absent from the input are skipped and every
    other column is carried along untouched.
    """
    casts = {
        "vendor_id": casting.to_int,
        "passenger_count": casting.to_int,
        "trip_distance": casting.to_double,
        "fare_amount": casting.to_double,
        "total_amount": casting.to_double,
    }
    present = {name: fn(name) for name, fn in casts.items() if name in df.columns}
    return df.withColumns(present)


def validity_rules() -> list[tuple[str, Column]]:
    """Named conditions under which a row is *invalid*, in reporting order.

    Every condition is null-safe (never null), so the rules can be counted and
    listed. NaN compares above every number, so a NaN total is positive.
    """
    pickup, dropoff = F.col("pickup_ts"), F.col("dropoff_ts")
    passengers, distance, total = F.col("passenger_count"), F.col("trip_distance"), F.col("total_amount")
    return [
        ("pickup_null", pickup.isNull()),
        ("dropoff_null", dropoff.isNull()),
        ("not_before_dropoff", F.coalesce(pickup >= dropoff, F.lit(False))),
        ("passengers_out_of_range", F.coalesce(~passengers.between(1, 8), F.lit(True))),
        ("distance_not_positive", F.coalesce(distance <= 0, F.lit(True))),
        ("total_not_positive", F.coalesce(total <= 0, F.lit(True))),
    ]


def valid_trip_condition() -> Column:
    """True exactly for rows that break none of :func:`validity_rules`."""
    return (
        F.col("pickup_ts").isNotNull()
        & F.col("dropoff_ts").isNotNull()
        & (F.col("pickup_ts") < F.col("dropoff_ts"))
        & F.col("passenger_count").between(1, 8)
        & (F.col("trip_distance") > 0)
        & (F.col("total_amount") > 0)
    )


def filter_valid_trips(df: DataFrame) -> DataFrame:
    """Keep rows with both times, pickup before dropoff, 1-8 passengers, positive
    distance and positive total. A null in any of those columns drops the row."""
    return df.where(valid_trip_condition())


def broken_rules(df: DataFrame, column: str = "reasons") -> DataFrame:
    """Add an array of the names of the validity rules each row breaks, in order."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in validity_rules()])
    return df.withColumn(column, F.filter(names, lambda x: x.isNotNull()))


def deduplicate_trips(
    df: DataFrame,
    key: list[str] | None = None,
    order: list[str] | None = None,
    per_month: bool = True,
) -> DataFrame:
    """One row per natural trip key, the survivor chosen deterministically.

    The survivor has the smallest ``order`` values, nulls last (NaN sorts above
    every number, so it comes after real values too). Remaining ties are broken
    by the other columns so reruns pick the same row. Nulls in the key compare
    equal. Key columns missing from the input are skipped; if none is left this
    raises rather than collapsing the table to one row. With ``per_month`` the
    key includes ``_partition_month`` so each month keeps its own copy.

    Plan: ``row_number() == 1`` over the key becomes a partial
    ``WindowGroupLimit`` before the shuffle, so even a key holding a large share
    of the rows is reduced to one row per map task before it is exchanged.
    """
    wanted = list(key if key is not None else TRIP_KEY)
    if per_month and "_partition_month" in df.columns and "_partition_month" not in wanted:
        wanted.append("_partition_month")
    present = [c for c in wanted if c in df.columns]
    if not present:
        raise ValueError(f"none of the key columns {wanted} is in the input")
    preferred = [c for c in (order if order is not None else SURVIVOR_ORDER) if c in df.columns]
    tie_break = [c for c in df.columns if c not in present and c not in preferred]
    ordering = [F.col(c).asc_nulls_last() for c in preferred + tie_break]
    window = Window.partitionBy(*present).orderBy(*ordering)
    return df.withColumn("_survivor_rank", F.row_number().over(window)).where(
        F.col("_survivor_rank") == 1
    ).drop("_survivor_rank")


def repeated_keys(trips: DataFrame) -> DataFrame:
    """Short hashes of the (trip key, month) pairs that occur more than once, in lists by ``group``.

    A small table to give to :func:`split_repeated`. Making it moves one hash for each
    trip instead of its row.
    """
    hashes = trips.select(F.xxhash64(*TRIP_KEY, "_partition_month").alias("hash")).groupBy("hash").count().where("count > 1")
    group, short = _hash_parts(F.col("hash"))
    return hashes.groupBy(group.alias("group")).agg(F.collect_list(short).alias("hashes"))


def split_repeated(trips: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``trips`` whose key occurs once, and the others, which :func:`deduplicate_trips` has to see.

    All copies of a trip are on one side. A few single trips whose hash is that of another
    trip are among the others. ``repeated`` comes from :func:`repeated_keys` and is sent to every task.
    """
    group, short = _hash_parts(F.xxhash64(*TRIP_KEY, "_partition_month"))
    looked_up = trips.join(F.broadcast(repeated), group == repeated["group"], "left")
    again = F.coalesce(F.array_contains(repeated["hashes"], short), F.lit(False))
    return looked_up.where(~again).select(*trips.columns), looked_up.where(again).select(*trips.columns)


def _hash_parts(value: Column) -> tuple[Column, Column]:
    """One of 2^17 groups and the upper 32 bits of a hash."""
    return F.pmod(value, F.lit(1 << 17)).cast("int"), F.shiftright(value, 32).cast("int")


def stamp_refine_lineage(
    df: DataFrame,
    run_id: str,
    month: str | Column,
    refined_at: dt.datetime | Column | None = None,
) -> DataFrame:
    """Add ``_silver_run_id`` and ``_silver_at``; set ``_partition_month`` to ``month``.

    Bronze lineage (``_source_uri``, ``_run_id``, ``_ingested_at``) is kept.
    """
    month_col = month if isinstance(month, Column) else F.lit(month)
    return df.withColumns(
        {
            "_partition_month": month_col.cast("string"),
            "_silver_run_id": F.lit(run_id).cast("string"),
            "_silver_at": _timestamp_literal(refined_at, F.current_timestamp()),
        }
    )


def to_bronze(
    raw: DataFrame,
    source_uri: str,
    run_id: str,
    month: str | Column,
    ingested_at: dt.datetime | Column | None = None,
) -> DataFrame:
    """Raw records to bronze rows: normalized names plus ingest lineage."""
    return stamp_ingest_lineage(normalize_columns(raw), source_uri, run_id, month, ingested_at)


def to_candidate_silver(bronze: DataFrame) -> DataFrame:
    """Bronze rows to typed, valid, deduplicated rows (before silver lineage).

    Filtering comes before deduplication, so an invalid copy never displaces a
    valid one.
    """
    return deduplicate_trips(filter_valid_trips(cast_trip_columns(bronze)))
