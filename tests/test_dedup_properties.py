"""Deduplication on random rows against a brute-force survivor choice."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.operators import conform

SCHEMA = ("vendor_id int, pickup_ts int, dropoff_ts int, pickup_location_id int, dropoff_location_id int, "
          "total_amount double, fare_amount double, trip_distance double, passenger_count int, payment_type bigint, "
          "_partition_month string")

KEY = st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 2), st.integers(3, 4), st.sampled_from([7, None]),
                st.just(9), st.sampled_from(["2024-01", "2024-02"]))
NUMBER = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.0, 2.5, 10.0]))
ROW = st.tuples(KEY, NUMBER, NUMBER, NUMBER, st.sampled_from([1, 2, None]), st.sampled_from([1, 2, None]))


def _rank(v):
    """Sort position of a value: numbers, then NaN, then null."""
    if v is None:
        return (2, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    return (0, v)


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=60))
def test_survivor_has_the_smallest_preference(spark, rows):
    flat = [(k[0], k[1], k[2], k[3], k[4], t, f, d, p, pay, k[5]) for k, t, f, d, p, pay in rows]
    df = spark.createDataFrame(flat, SCHEMA)
    got = {}
    for r in conform.deduplicate_trips(df.repartition(3)).collect():
        key = (r["vendor_id"], r["pickup_ts"], r["dropoff_ts"], r["pickup_location_id"], r["dropoff_location_id"], r["_partition_month"])
        assert key not in got
        got[key] = tuple(_norm(r[c]) for c in conform.SURVIVOR_ORDER)
    want = {}
    for row in flat:
        key = (row[0], row[1], row[2], row[3], row[4], row[10])
        pref = (row[5], row[6], row[7], row[8], row[9])
        if key not in want or tuple(map(_rank, pref)) < tuple(map(_rank, want[key])):
            want[key] = pref
    assert got == {k: tuple(_norm(v) for v in p) for k, p in want.items()}
