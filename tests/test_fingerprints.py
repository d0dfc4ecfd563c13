import math

from strata.operators.fingerprints import month_fingerprints

SCHEMA = "a double, b double, _partition_month string"
NAN = math.nan


def _print(spark, rows):
    found = month_fingerprints(spark.createDataFrame([(*r, "2024-01") for r in rows], SCHEMA).repartition(3), ["a", "b"]).first()
    assert found["rows"] == len(rows) and len(found["fingerprint"]) == 40
    return found["fingerprint"]


def test_order_does_not_matter_but_repeats_do(spark):
    rows = [(1.0, 2.0), (3.0, None), (1.0, 2.0), (None, None)]
    assert _print(spark, rows) == _print(spark, rows[::-1])
    assert len({_print(spark, r) for r in (rows, rows[1:], rows + rows[:1], [*rows[:3], (3.0, None)])}) == 4


def test_nulls_keep_their_place_and_equal_numbers_are_equal(spark):
    assert _print(spark, [(None, 1.0)]) != _print(spark, [(1.0, None)])
    assert _print(spark, [(None, 0.0)]) != _print(spark, [(None, None)])
    assert _print(spark, [(0.0, NAN)]) == _print(spark, [(-0.0, -NAN)])
