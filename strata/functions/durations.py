"""Trip durations from two timestamps.

A duration is measured between the two timestamps each cut down to its whole
second, as wall-clock time (no time-zone shift). Minutes are rounded half away
from zero to one place with integer arithmetic, so 9 seconds is exactly 0.2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def epoch_micros(ts: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00:00.

    ``timestampdiff`` between two ``TIMESTAMP_NTZ`` values applies no zone
    rules. A ``TIMESTAMP`` column is first read as its wall-clock value in the
    session time zone, so both types measure wall-clock time.
    """
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts.cast("timestamp_ntz")
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970, cutting the fraction down (floor)."""
    m = epoch_micros(ts)
    return ((m - F.pmod(m, F.lit(_MICROS))) / _MICROS).cast("long")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in seconds, each cut to its whole second first."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return epoch_seconds(e) - epoch_seconds(s)


def minutes_from_seconds(seconds: Column) -> Column:
    """Seconds / 60 rounded half away from zero to one decimal place, as double.

    Tenths of a minute are ``round(seconds / 6)``; for ``s >= 0`` that is
    ``floor((s + 3) / 6)``, mirrored for negative values.
    """
    s = seconds
    mag = F.abs(s) + 3
    tenths = ((mag - F.pmod(mag, F.lit(6))) / 6).cast("long")
    signed = F.when(s < 0, -tenths).otherwise(tenths)
    return signed / 10.0


def duration_minutes(start: Column | str = "pickup_ts", end: Column | str = "dropoff_ts") -> Column:
    """Trip minutes to one decimal place; null if either time is null."""
    return minutes_from_seconds(whole_seconds_between(start, end))
