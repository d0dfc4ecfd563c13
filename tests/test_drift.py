"""Drift from stored summaries against comparing every value."""

import math
import random

import pytest

from strata.operators import drift
from strata.plans import derived, storage

MONTH = "_partition_month"


def exact(before, now):
    """The largest difference between two months' shares of values that are null or at most x."""
    order = {v: (-1, 0) if v is None else (1, 0) if math.isnan(v) else (0, v) for v in {*before, *now} if v is None or v == v}

    def shares(values):
        counts = dict.fromkeys(order, 0)
        for v in values:
            if v is None or v == v:
                counts[v] += 1
        total, found = 0, {}
        for v in sorted(order, key=order.get):
            total += counts[v]
            found[v] = total / len(values)
        return found

    a, b = shares(before), shares(now)
    return max((abs(a[v] - b[v]) for v in order), default=0.0)


def check(rows, found):
    """rows: {column: {month: values}}"""
    months = sorted(next(iter(rows.values())))
    assert {(r[MONTH], r.column_name) for r in found} == {(m, c) for m in months[1:] for c in rows}
    for r in found:
        values = rows[r.column_name]
        assert r.previous_month == months[months.index(r[MONTH]) - 1] and r.rows == len(values[r[MONTH]])
        assert 0 <= r["shift"] <= 1 and r.drifted == (r["shift"] > 0.05)
        assert abs(r["shift"] - exact(values[r.previous_month], values[r[MONTH]])) <= 0.01, r


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_delivered_files(spark, data_root, table):
    source, rows = f"{data_root}/{table}", {c: {} for c in drift.COLUMNS}
    for r in derived.typed_bronze(spark, source).select(MONTH, *drift.COLUMNS).collect():
        for c in drift.COLUMNS:
            rows[c].setdefault(r[MONTH], []).append(r[c])
    check(rows, storage.month_drift_check(spark, source).collect())


def test_large_months_nulls_nan_and_infinities(spark):
    made = random.Random(8)  # months larger than a sketch, made up with known shifts
    values = {
        "2024-01": [made.gauss(0, 1) for _ in range(40_000)],
        "2024-02": [made.gauss(0.3, 1) for _ in range(30_000)],
        "2024-05": [None] * 10,
        "2024-06": [math.nan, math.inf, -math.inf, None],
        "2024-07": [math.nan] * 3,
    }
    df = spark.createDataFrame([(m, v) for m, vs in values.items() for v in vs], f"{MONTH} string, x double")
    check({"x": values}, drift.month_drift(drift.month_summaries(df, ["x"])).collect())
