"""Audits of delivered records: why rows are dropped, repeated, late or unknown.

All audits are grouped aggregates over bronze-shaped rows. Where several
measures come from one table they are computed in a single aggregate, and where
a report needs "every month x every rule" rows the zeros come from counting all
rules at once and unpivoting, not from a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import to_cents
from strata.functions.names import valid_month_column
from strata.operators.joins import broadcast_if_small
from strata.operators.conform import TRIP_KEY, broken_rules, validity_rules
from strata.operators.quality import wall_clock

MONTH = "_partition_month"

# The twenty delivered columns of a trip record, by their bronze names.
SOURCE_COLUMNS = [
    "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "rate_code_id",
    "store_and_fwd_flag", "pickup_location_id", "dropoff_location_id", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "file_month",
]

# Fare parts whose cents should add up to the charged total.
FARE_PARTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee",
]


def invalid_trip_reasons(typed_bronze: DataFrame) -> DataFrame:
    """Rows breaking each validity rule per month; every (month, rule) present, zeros kept."""
    rules = validity_rules()
    per_month = typed_bronze.groupBy(MONTH).agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("failing_rows")) for name, _ in rules])
    return per_month.select(MONTH, F.inline(rows))


def quarantine_rows(typed_bronze: DataFrame) -> DataFrame:
    """Exactly the rows the validity filter drops, with the rules each breaks, in order."""
    with_reasons = broken_rules(typed_bronze)
    return with_reasons.where(F.size("reasons") > 0)


def late_row_report(bronze: DataFrame) -> DataFrame:
    """Rows per (file month, pickup month), flagging pickups before or after the file's month."""
    pickup_month = F.date_format("pickup_ts", "yyyy-MM")
    counts = bronze.groupBy(F.col("file_month"), pickup_month.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        "file_month",
        "pickup_month",
        "rows",
        (F.col("pickup_month") < F.col("file_month")).alias("is_late"),
        (F.col("pickup_month") > F.col("file_month")).alias("is_ahead"),
    )


def cross_file_repeats(valid_rows: DataFrame) -> DataFrame:
    """Trip keys that occur in at least two distinct file months, with those months.

    A first aggregate collapses each key to its distinct (key, month) pairs
    (partial aggregation removes repeats map-side); the second collects the
    months per key, which are at most the number of files.
    """
    pairs = valid_rows.select(*TRIP_KEY, "file_month").distinct()
    per_key = pairs.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("file_month")).alias("months")
    )
    return per_key.where(F.col("files") >= 2).select(*TRIP_KEY, "months", F.col("files").cast("int"))


def duplicate_trip_report(valid_rows: DataFrame) -> DataFrame:
    """Per month: valid rows, distinct rows, distinct trip keys, keys whose copies differ.

    Distinct rows are taken over the twenty source columns with nulls equal
    (grouping treats nulls and NaN as equal values). Two aggregates: distinct
    rows per (key, month), then per month.
    """
    source = [c for c in SOURCE_COLUMNS if c in valid_rows.columns]
    by_row = valid_rows.groupBy(MONTH, *source).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = by_row.groupBy(MONTH, *TRIP_KEY).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return by_key.groupBy(MONTH).agg(
        F.sum("_rows").alias("valid_rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_distinct") >= 2).alias("conflicting_keys"),
    )


def fare_component_reconciliation(typed_bronze: DataFrame) -> DataFrame:
    """Per month: rows, rows whose total differs from the sum of its parts in cents, NaN totals.

    Null parts count as 0. A NaN total is counted apart; a null total cannot be
    compared, so it is neither a mismatch nor NaN.
    """
    zero = F.lit(0).cast("long")
    parts = sum((F.coalesce(to_cents(c), zero) for c in FARE_PARTS), zero)
    total = to_cents("total_amount")
    nan_total = F.isnan("total_amount")
    mismatch = F.coalesce(~nan_total & (total != parts), F.lit(False))
    diff = F.when(mismatch, total - parts)
    return typed_bronze.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(mismatch).alias("mismatched_rows"),
        F.count_if(nan_total).alias("nan_totals"),
        (F.coalesce(F.sum(diff), zero) / 100.0).alias("mismatch_amount"),
    )


def unknown_zone_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff zone ids (null included) missing from the lookup, with row counts.

    Each record yields one (role, id) pair per role; the pairs are aggregated
    first (partial + final), and only the aggregate is anti-joined with the
    lookup, so the join sees one row per distinct id.
    """
    roles = trips.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").cast("int").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").cast("int").alias("location_id")),
            )
        )
    )
    counts = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    known = broadcast_if_small(zones.select(F.col("LocationID").alias("_known")))
    return counts.join(known, counts["location_id"] == known["_known"], "left_anti")


def null_rates(typed_bronze: DataFrame, columns: list[str], limit: float = 0.05) -> DataFrame:
    """Per month and column: nulls (NaN is not null), rows, rate, and whether rate <= limit."""
    per_month = typed_bronze.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(columns)])
    exploded = per_month.select(MONTH, "total", F.inline(rows))
    rate = F.when(F.col("total") > 0, F.col("nulls") / F.col("total")).otherwise(F.lit(0.0))
    return exploded.select(
        MONTH, "column_name", "nulls", "total", rate.alias("null_rate"), (rate <= F.lit(limit)).alias("passed")
    )


def value_ranges(typed_bronze: DataFrame, bounds: list[tuple[str, float | None, float | None]]) -> DataFrame:
    """Per month and column: values outside inclusive bounds (nulls pass, NaN above all)."""
    aggs = []
    for i, (c, lo, hi) in enumerate(bounds):
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (F.col(c) >= lo)
        if hi is not None:
            inside = inside & (F.col(c) <= hi)
        aggs.append(F.count_if(~inside).alias(f"_b{i}"))
    per_month = typed_bronze.groupBy(MONTH).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(lo).cast("double").alias("lo"),
                F.lit(hi).cast("double").alias("hi"),
                F.col(f"_b{i}").alias("bad_rows"),
            )
            for i, (c, lo, hi) in enumerate(bounds)
        ]
    )
    out = per_month.select(MONTH, F.inline(rows))
    return out.withColumn("passed", F.col("bad_rows") == 0)


def future_timestamps(typed_bronze: DataFrame, as_of) -> DataFrame:
    """Per month: pickups and dropoffs strictly after ``as_of``; passes with no future pickup."""
    limit = F.localtimestamp() if as_of is None else wall_clock(as_of)
    per_month = typed_bronze.groupBy(MONTH).agg(
        F.count_if(F.col("pickup_ts") > limit).alias("future_pickups"),
        F.count_if(F.col("dropoff_ts") > limit).alias("future_dropoffs"),
    )
    return per_month.withColumn("passed", F.col("future_pickups") == 0)


def vendor_feed_gaps(bronze: DataFrame) -> DataFrame:
    """Days without a pickup of a vendor, for every vendor and well-formed file month.

    A vendor without any record in a month's file misses all of its days. Pickups
    outside the file's month cover none. The covered days of a month are the bits
    of one integer, so all records are reduced in a single partial aggregate.
    """
    day = F.when(F.date_format("pickup_ts", "yyyy-MM") == F.col("file_month"), F.dayofmonth("pickup_ts"))
    seen = bronze.where(valid_month_column("file_month")).groupBy("vendor_id", "file_month").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(F.call_function("shiftleft", F.lit(1), day - 1)).alias("days")
    )
    found = F.collect_list(F.struct("file_month", "rows", "days"))
    by_vendor = bronze.where("vendor_id is not null").select("vendor_id").distinct().join(
        seen.groupBy("vendor_id").agg(found.alias("files")), "vendor_id", "left"
    )
    # At most one short row per month label comes to the driver.
    months = sorted(row[0] for row in seen.select("file_month").distinct().collect())
    every = by_vendor.select("vendor_id", "files", F.explode(F.array(*map(F.lit, months)).cast("array<string>")).alias("file_month"))
    own = every.withColumn("own", F.expr("filter(files, f -> f.file_month = file_month)"))
    first = F.to_date(F.concat("file_month", F.lit("-01")))
    gaps = own.select(
        "vendor_id",
        "file_month",
        F.coalesce(F.expr("get(own, 0).rows"), F.lit(0)).alias("rows"),
        first.alias("first"),
        F.coalesce(F.expr("get(own, 0).days"), F.lit(0)).alias("days"),
    ).withColumn("gap", F.expr("""
        aggregate(sequence(1, day(last_day(first))), struct(0 as missing, 0 as run, 0 as longest, 0 as start),
          (s, d) -> case
            when getbit(days, d - 1) = 1 then struct(s.missing as missing, 0 as run, s.longest as longest, s.start as start)
            else struct(s.missing + 1 as missing, s.run + 1 as run, greatest(s.longest, s.run + 1) as longest,
                        if(s.run + 1 > s.longest, d - s.run, s.start) as start) end)"""))
    return gaps.select(
        "vendor_id",
        "file_month",
        "rows",
        F.col("gap.missing").alias("missing_days"),
        F.col("gap.longest").alias("longest_gap_days"),
        F.expr("if(gap.longest > 0, date_add(first, gap.start - 1), null)").alias("gap_start"),
    )


def silver_run_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Trips added, removed and changed between two silver runs, keyed by trip and month.

    Each run holds a trip once a month. Both are stacked and grouped by the trip, in
    which nulls are equal, so a skewed zone or month is spread over its trips. Values
    are compared with nulls and NaN equal to themselves; lineage isn't compared.
    """
    key = [*TRIP_KEY, MONTH]
    compared = [c for c in SOURCE_COLUMNS if c not in key and c != "file_month"]

    def rows(run: DataFrame, old: bool) -> DataFrame:
        return run.select(*key, F.lit(old).alias("_old"), F.struct(*compared).alias("_trip"))

    def of(old: bool) -> F.Column:
        return F.first(F.when(F.col("_old") == old, F.col("_trip")), ignorenulls=True)

    both = rows(earlier, True).unionByName(rows(later, False)).groupBy(*key).agg(of(True).alias("_was"), of(False).alias("_is"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"_was.{c}").eqNullSafe(F.col(f"_is.{c}")), F.lit(c)) for c in compared)))
    change = F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed").when(F.size("_differing") > 0, "changed")
    return both.withColumn("_differing", differing).withColumn("change", change).where("change is not null").select(
        *key,
        "change",
        F.when(F.col("change") == "changed", F.col("_differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("_was.total_amount").alias("old_total"),
        F.col("_is.total_amount").alias("new_total"),
    )
