"""Small helpers that the operators on vectors share."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and holds only finite numbers."""
    usable = f"`{column}` is not null and forall(`{column}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return df.where(usable)


def for_each_length(df: DataFrame, column: str, apply: Callable[[DataFrame, int], DataFrame], schema: str) -> DataFrame:
    """``apply(rows, length)`` for the vectors of each length, together; tables hold one length or a few."""
    lengths = [r[0] for r in df.select(F.size(column)).distinct().collect()]
    parts = [apply(df.where(F.size(column) == n), n) for n in sorted(lengths) if n > 0]
    return reduce(DataFrame.union, parts) if parts else df.sparkSession.createDataFrame([], schema)
