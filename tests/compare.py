"""Compare a Spark DataFrame with a DuckDB query over the same source tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()])


def duckdb_rows(con, sql: str) -> list[tuple]:
    return normalized_rows(con.execute(sql).fetchall())


def diff(spark_side: list[tuple], duck_side: list[tuple], limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the first differences."""
    if spark_side == duck_side:
        return ""
    a, b = set(spark_side), set(duck_side)
    only_spark = sorted(a - b, key=_key)[:limit]
    only_duck = sorted(b - a, key=_key)[:limit]
    return (
        f"rows spark={len(spark_side)} duckdb={len(duck_side)}\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
