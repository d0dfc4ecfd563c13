"""Gaps in vendors' feeds and differences between two silver runs, on made-up trips."""

import datetime as dt

import pytest

from clock import ts
from strata.operators import audits
from strata.plans import checks, derived


def test_feed_gaps(spark):
    days = {1: [1, 2, 5, 6, 28], 2: range(1, 29)}
    rows = [(vendor, ts(f"2023-02-{day:02d} 23:59"), "2023-02") for vendor, found in days.items() for day in found]
    rows += [(1, ts("2023-01-31 12:00"), "2023-02"), (2, ts("2023-04-01 00:00"), "2023-04"), (None, ts("2023-04-02 00:00"), "2023-04"),
             (3, ts("2023-02-03 00:00"), "2023-2")]
    df = spark.createDataFrame(rows, "vendor_id int, pickup_ts timestamp_ntz, file_month string")
    assert sorted(map(tuple, audits.vendor_feed_gaps(df).collect())) == [
        (1, "2023-02", 6, 23, 21, dt.date(2023, 2, 7)),
        (1, "2023-04", 0, 30, 30, dt.date(2023, 4, 1)),
        (2, "2023-02", 28, 0, 0, None),
        (2, "2023-04", 1, 29, 29, dt.date(2023, 4, 2)),
        (3, "2023-02", 0, 28, 28, dt.date(2023, 2, 1)),
        (3, "2023-04", 0, 30, 30, dt.date(2023, 4, 1)),
    ]


@pytest.fixture(scope="module")
def changes(spark, sf001):
    return checks.silver_run_diff(spark, sf001).collect()


def test_run_diff_finds_every_kind_of_change_once(changes):
    assert {r["change"] for r in changes} == {"added", "removed", "changed"}
    assert len({tuple(r)[:6] for r in changes}) == len(changes)
    for r in changes:
        assert bool(r["changed_columns"]) == (r["change"] == "changed")
        assert (r["old_total"] is None, r["new_total"] is None) == (r["change"] == "added", r["change"] == "removed")


def test_run_diff_against_itself_and_swapped(spark, sf001):
    silver = derived.silver_all_months(spark, sf001)
    assert audits.silver_run_diff(silver, silver).count() == 0
    some = silver.where("pickup_location_id <> 161")
    kinds = [{r["change"] for r in audits.silver_run_diff(*runs).collect()} for runs in ((some, silver), (silver, some))]
    assert kinds == [{"added"}, {"removed"}]
