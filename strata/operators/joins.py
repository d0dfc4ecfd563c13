"""Join helpers that broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table sent to every task, as text; beyond it a join shuffles both sides.
BROADCAST_MAX_BYTES = 64_000_000


def broadcast_if_small(lookup: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``lookup`` with a broadcast hint if its rows, written as JSON, have at most ``max_bytes``.

    Measuring reads the table once, so this is meant for lookups and small
    results. A larger one is returned as it is and joins by shuffling both sides
    (with adaptive skew handling).
    """
    size = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(lookup) if size <= max_bytes else lookup
