"""The integer rounding helpers against exact Python arithmetic on random inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.durations import minutes_from_seconds
from strata.functions.money import round_ratio_half_away, to_cents


def _half_away(numerator: int, denominator: int) -> int:
    return int((Decimal(numerator) / Decimal(denominator)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_ratio_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_away(F.col("n"), F.col("d"))).collect()]
    assert got == [_half_away(n, d) for n, d in pairs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-10**7, 10**7), min_size=1, max_size=200))
def test_minutes_rounding(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    got = [r[0] for r in df.select(minutes_from_seconds(F.col("s"))).collect()]
    want = [_half_away(s, 6) / 10 for s in seconds]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=200))
def test_cents_of_cent_values_are_exact(spark, cents):
    df = spark.createDataFrame([(c / 100,) for c in cents], "x double")
    assert [r[0] for r in df.select(to_cents("x")).collect()] == cents
