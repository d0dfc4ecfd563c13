"""Exact money arithmetic on double columns.

Amounts arrive as doubles holding cent values. Summing doubles and rounding the
result makes half-cent means depend on summation order, so every money
aggregate here works on whole cents in 64-bit integers and rounds half away
from zero with integer arithmetic. A NaN input is counted on the side and turns
the result into NaN, as a double sum would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: Column | str) -> Column:
    """Whole cents of a dollar amount, rounded half away from zero.

    NaN and infinities give null (they are tracked separately by the
    aggregates below); so does an amount too large for 64 bits.
    """
    return F.round(_col(amount) * 100).try_cast("long")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long."""
    return F.call_function("div", a, b)


def round_ratio_half_away(numerator: Column, denominator: Column) -> Column:
    """``round(numerator / denominator)`` for longs, half away from zero, exact."""
    n = numerator
    d = denominator
    magnitude = floor_div(F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def nan_count(amount: Column) -> Column:
    return F.count_if(F.isnan(amount))


def beyond_cents(amount: Column) -> Column:
    """Aggregate: sum of infinities and of amounts too large for 64-bit cents; null if there are none."""
    return F.sum(F.when(to_cents(amount).isNull() & ~F.isnan(amount), amount))


def with_beyond(dollars: Column, beyond: Column) -> Column:
    """``dollars`` from whole cents plus the amounts that :func:`beyond_cents` added up apart."""
    return F.when(beyond.isNull(), dollars).otherwise(F.coalesce(dollars, F.lit(0.0)) + beyond)


def cent_sum(amount: Column | str) -> Column:
    """Aggregate: sum of the amount in whole cents, in dollars.

    Nulls are skipped; all-null input gives null; any NaN gives NaN. Infinities
    and amounts too large for cents are added as they are.
    """
    a = _col(amount)
    total = with_beyond(F.sum(to_cents(a)) / 100.0, beyond_cents(a))
    return F.when(nan_count(a) > 0, F.lit(NAN)).otherwise(total)


def cent_sum_or_zero(amount: Column | str) -> Column:
    """Aggregate: like :func:`cent_sum` but null-only input sums to 0."""
    a = _col(amount)
    return F.coalesce(cent_sum(a), F.lit(0.0))


def cent_mean(amount: Column | str, nan_propagates: bool = True) -> Column:
    """Aggregate: mean of the non-null amounts in whole cents, rounded to a cent.

    The mean ``S / n`` of integer cents is rounded half away from zero with
    integer arithmetic, so ``(1.00 + 1.01) / 2`` is exactly 1.01. With
    ``nan_propagates`` any NaN input gives NaN.
    """
    a = _col(amount)
    cents = to_cents(a)
    s = F.sum(cents)
    n = F.count(cents)
    beyond = beyond_cents(a)
    exact = F.when(n > 0, round_ratio_half_away(s, n) / 100.0)
    mean = F.when(beyond.isNull(), exact).otherwise(with_beyond(s / 100.0, beyond) / F.count(a))
    if nan_propagates:
        return F.when(nan_count(a) > 0, F.lit(NAN)).otherwise(mean)
    return mean
