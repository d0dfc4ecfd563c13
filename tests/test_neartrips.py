"""Near-equal trips against a version that compares all pairs."""

import datetime as dt
import random

import pytest

from clock import ts
from strata.operators import neartrips

SCHEMA = "vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_location_id int, dropoff_location_id int"


def _by_all_pairs(trips, seconds):
    """Groups found by comparing every trip with every other one."""
    trips = sorted(set(trips), key=repr)
    group = {t: {t} for t in trips}
    for t in trips:
        for u in trips:
            near = all(abs((t[i] - u[i]).total_seconds()) <= seconds for i in (1, 2))
            if near and (t[0], *t[3:]) == (u[0], *u[3:]) and group[t] is not group[u]:
                group[t] |= group[u]
                for member in group[u]:
                    group[member] = group[t]
    return {(*t, *min((m[1], m[2]) for m in group[t]), len(group[t])) for t in trips if len(group[t]) > 1}


@pytest.mark.parametrize("step", [1_000_000, 700_001])
def test_groups_equal_those_of_all_pairs(spark, step):
    rng, start = random.Random(step), ts("2024-03-01 08:00")

    def moment():
        return start + dt.timedelta(microseconds=step * rng.randrange(90))

    # Made-up trips, crowded enough for chains, cells of several trips and near misses.
    trips = [(rng.choice([1, None]), moment(), moment(), rng.choice([4, None]), 7) for _ in range(900)]
    found = neartrips.near_equal_trips(spark.createDataFrame(trips + trips[:50], SCHEMA), 5).collect()
    assert {tuple(r) for r in found} == _by_all_pairs(trips, 5)
    assert len(found) == len(set(found))


def test_limit_is_inclusive_and_chains_carry_on(spark):
    day = "2024-03-01 "
    chain = [(1, ts(day + f"08:00:{s:02d}"), ts(day + f"08:10:{s:02d}"), 4, 7) for s in range(0, 60, 5)]
    apart = [(2, ts(day + "08:00:00"), ts(day + "08:10:00"), 4, 7), (2, ts(day + "08:00:05.000001"), ts(day + "08:10:00"), 4, 7)]
    found = neartrips.near_equal_trips(spark.createDataFrame(chain + apart, SCHEMA), 5).collect()
    assert {tuple(r) for r in found} == {(*t, chain[0][1], chain[0][2], len(chain)) for t in chain}


def test_no_trips_give_no_groups(spark):
    assert neartrips.near_equal_trips(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        neartrips.near_equal_trips(spark.createDataFrame([], SCHEMA), 0)


def test_only_trips_with_others_near_are_compared(spark):
    alone = [(1, ts(f"2024-03-01 {hour:02d}:00"), ts(f"2024-03-01 {hour:02d}:09"), 4, 7) for hour in range(20)]
    pair = [(1, ts("2024-03-02 08:00:00"), ts("2024-03-02 08:10:00"), 4, 7), (1, ts("2024-03-02 08:00:04"), ts("2024-03-02 08:10:04"), 4, 7)]
    left = neartrips._in_company(spark.createDataFrame(alone + pair, SCHEMA), 5_000_000)
    assert sorted(tuple(r) for r in left.collect()) == pair
