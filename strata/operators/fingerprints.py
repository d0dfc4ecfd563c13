"""Small fingerprints that tell whether two tables hold the same rows in a month."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "_partition_month"

_SEEDS = (17, 92_821)
_RANGE = Decimal(2**64)


def month_fingerprints(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per month: how many ``rows`` there are and a ``fingerprint`` of 40 digits of their ``columns``.

    A fingerprint is made of two sums of 64-bit row hashes. It depends on the rows and
    how often each occurs, not on their order or files. Nulls are equal to each
    other, NaN to NaN and 0.0 to -0.0. Two unlike months get the same fingerprint with
    a chance of about one in 2^128.
    """
    kinds = {f.name: f.dataType for f in rows.schema.fields}

    def value(name: str) -> Column:
        return F.col(name) + F.lit(0.0) if isinstance(kinds[name], T.DoubleType) else F.col(name)

    # A hash passes over nulls, so each value comes with whether it is one.
    parts = [part for name in columns for part in (F.col(name).isNull(), value(name))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")) for seed in _SEEDS]
    digits = [F.lpad(F.pmod(total, F.lit(_RANGE)).cast("decimal(20,0)").cast("string"), 20, "0") for total in sums]
    return rows.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"), F.concat(*digits).alias("fingerprint"))
