"""Trips that were sent more than once with meter clocks a few seconds apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.durations import epoch_micros
from strata.operators.components import smallest_reachable
from strata.operators.conform import TRIP_KEY
from strata.sources.scratch import written

SAME = ["vendor_id", "pickup_location_id", "dropoff_location_id"]

#: Half of a cell's eight neighbours; the other half are found from the other side.
_STEPS = ((1, 0), (0, 1), (1, 1), (1, -1))

#: Width of the areas in which trips look for company, as a multiple of a link's reach.
_WIDE = 16


def _cell(column: int | Column = 0, row: int | Column = 0) -> Column:
    return F.struct(*SAME, (F.col("column") + column).alias("column"), (F.col("row") + row).alias("row"))


def near_equal_trips(trips: DataFrame, seconds: float = 5) -> DataFrame:
    """Every trip key that is linked to another one, with its group's earliest trip and size.

    Trips of one vendor and the same zones (nulls equal) are linked if their pickups and
    their dropoffs are both at most ``seconds`` apart. Links carry on: a group can be
    longer than ``seconds``. Repeated keys count once. Trips without both times are
    left out.

    Pickup and dropoff place a trip in a grid with cells ``seconds`` wide. Trips of one
    cell are linked, so only neighbouring cells have to be compared and a group is a
    set of linked cells. Two cells are compared by one pass over their sorted trips,
    never by pairs of trips. Most trips have no other anywhere near and are left out
    before that.
    """
    reach = round(seconds * 1_000_000)
    if reach <= 0:
        raise ValueError(f"seconds must be positive, not {seconds}")
    keys = trips.where("pickup_ts is not null and dropoff_ts is not null").select(*TRIP_KEY).distinct()
    times = _in_company(keys, reach).withColumns({"x": epoch_micros(F.col("pickup_ts")), "y": epoch_micros(F.col("dropoff_ts"))})
    places = {name: ((F.col(at) - F.pmod(at, F.lit(reach))) / reach).cast("long") for name, at in (("column", "x"), ("row", "y"))}
    placed = written(times.withColumns(places).select(*TRIP_KEY, "x", "y", _cell().alias("cell")), "near-trips")

    groups = smallest_reachable(_linked_cells(placed, reach))
    grouped = placed.join(groups, placed["cell"] == groups["node"], "left").select(*TRIP_KEY, F.coalesce("component", "cell").alias("group"))
    first = F.min(F.struct("pickup_ts", "dropoff_ts")).alias("first")
    sizes = grouped.groupBy("group").agg(first, F.count(F.lit(1)).alias("group_trips")).where("group_trips > 1")
    return grouped.join(sizes, "group").select(
        *TRIP_KEY, F.col("first.pickup_ts").alias("first_pickup_ts"), F.col("first.dropoff_ts").alias("first_dropoff_ts"), "group_trips"
    )


def _in_company(keys: DataFrame, reach: int) -> DataFrame:
    """Distinct ``keys`` without most of those that have no link; no linked one is lost.

    A trip is sent to every wide area that it or a trip up to ``reach`` later would lie
    in: mostly one, never more than four. Linked trips meet in at least one of them.
    """
    wide = F.lit(_WIDE * reach)

    def areas(at: Column) -> Column:
        return F.explode(F.array_distinct(F.array(*(((t - F.pmod(t, wide)) / wide).cast("long") for t in (at, at + reach)))))

    sent = keys.select("*", areas(epoch_micros(F.col("pickup_ts"))).alias("across")).select("*", areas(epoch_micros(F.col("dropoff_ts"))).alias("along"))
    others = F.count(F.lit(1)).over(Window.partitionBy(*SAME, "across", "along"))
    return sent.withColumn("trips", others).where("trips > 1").select(*keys.columns).distinct()


def _linked_cells(placed: DataFrame, reach: int) -> DataFrame:
    """Neighbouring cells ``a`` and ``b`` that hold a trip each within ``reach`` microseconds of the other."""
    cells = placed.select("cell").distinct()
    steps = F.explode(F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _STEPS))).alias("step")
    ahead = cells.select("cell.*", F.col("cell").alias("a"), steps).select("a", _cell(F.col("step.dx"), F.col("step.dy")).alias("b"), "step.*")
    pairs = ahead.join(cells, ahead["b"] == cells["cell"], "left_semi")

    # Along each step, b lies ahead of a. A trip of b is near if, of the trips of a that reach
    # as far as it does in pickup time, the one that reaches furthest in dropoff time gets to it.
    x, y = F.col("dx") * F.col("x"), F.col("dy") * F.col("y")
    behind = pairs.join(placed, pairs["a"] == placed["cell"]).select("a", "b", (x + reach).alias("x"), (y + reach).alias("reached"), F.lit(None).cast("long").alias("y"))
    before = pairs.join(placed, pairs["b"] == placed["cell"]).select("a", "b", x.alias("x"), F.lit(None).cast("long").alias("reached"), y.alias("y"))
    furthest = F.max("reached").over(Window.partitionBy("a", "b").orderBy(F.desc("x")))
    return behind.union(before).withColumn("furthest", furthest).where("y <= furthest").select("a", "b").distinct()
