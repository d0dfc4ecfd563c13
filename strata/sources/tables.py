"""Month-partitioned Parquet tables: create, append, overwrite partitions, scan.

A :class:`Warehouse` is a folder plus a catalog namespace. Each table is a
Parquet directory partitioned by an identity column (``_partition_month``),
registered in the session catalog so it can be read by name.

Writes go by path with ``partitionOverwriteMode=dynamic`` set on the write
itself, so replacing one month never deletes the other months whatever the
session's default is. After every write the catalog's partition list is
refreshed. Every sink counts the rows it wrote with an ``Observation`` during
the write (no second pass) and appends one row to the warehouse's write log.

Parquet directories give no atomic commit: a table has a single writer at a
time. A rerun of an interrupted write replaces the same partitions, so reruns
converge to the contents of one clean run.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.settings import settings

MONTH_COLUMN = "_partition_month"
WRITE_LOG = "_write_log"
LAYOUTS = "_layouts"

#: Partitions that one writing task keeps open at a time; it sorts its rows only beyond these.
OPEN_PARTITIONS = 40

_LAYOUT_PROPERTY = "strata.layout"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_LOG_SCHEMA = "table_name string, operation string, run_id string, partition_months array<string>, rows bigint, committed_at timestamp"


class SchemaMismatchError(ValueError):
    """An append or overwrite whose column names or types differ from the table's."""


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables registered under one catalog namespace."""

    root: str
    namespace: str

    def location(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"


def ensure_namespace(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create the warehouse's namespace if it does not exist yet."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{warehouse.namespace}` LOCATION '{warehouse.root.rstrip('/')}'"
    )


def table_exists(spark: SparkSession, warehouse: Warehouse, table: str) -> bool:
    """Whether the table exists, in the catalog or as files that another session wrote.

    Files without a catalog entry are registered first, so that sessions with
    catalogs of their own share a warehouse. Errors of the probe propagate.
    """
    if spark.catalog.tableExists(f"{warehouse.namespace}.{table}"):
        return True
    if not _holds_files(spark, warehouse.location(table)):
        return False
    schema, layout = _stored_layout(spark, warehouse, table)
    ensure_namespace(spark, warehouse)
    _register(spark, warehouse, table, schema, layout["partition_by"], layout["sort_by"])
    _refresh(spark, warehouse, table, bool(layout["partition_by"]))
    return True


def _path(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _holds_files(spark: SparkSession, location: str) -> bool:
    path, fs = _path(spark, location)
    return fs.exists(path) and any(not s.getPath().getName().startswith(("_SUCCESS", ".", "_temporary")) for s in fs.listStatus(path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a pattern with ``*``, without scheme and host."""
    path, fs = _path(spark, pattern)
    return [s.getPath().toUri().getPath() for s in fs.globStatus(path) or []]


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Write a short text file from the driver to any storage that the session reaches."""
    path, fs = _path(spark, location)
    out = fs.create(path, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_note(spark: SparkSession, location: str) -> str | None:
    """The text written by :func:`write_note`, or None if there is none."""
    path, fs = _path(spark, location)
    if not fs.exists(path):
        return None
    file = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    finally:
        file.close()


def _stored_layout(spark: SparkSession, warehouse: Warehouse, table: str) -> tuple[T.StructType, dict]:
    """Schema and layout as written when the table was created, or else as the folder shows them."""
    note = read_note(spark, f"{warehouse.root.rstrip('/')}/{LAYOUTS}/{table}.json")
    if note:
        layout = json.loads(note)
        return T.StructType.fromJson(layout.pop("schema")), layout
    location = warehouse.location(table)
    inside = spark.read.option("recursiveFileLookup", "true").parquet(location).schema
    parts = [f.name for f in spark.read.parquet(location).schema.fields if f.name not in inside.fieldNames()]
    return T.StructType([*inside.fields, *(T.StructField(c, T.StringType()) for c in parts)]), {"partition_by": parts, "sort_by": []}


def _layout(spark: SparkSession, warehouse: Warehouse, table: str) -> dict:
    rows = spark.sql(f"SHOW TBLPROPERTIES {warehouse.qualified(table)} ('{_LAYOUT_PROPERTY}')").collect()
    value = rows[0]["value"] if rows else None
    try:
        return json.loads(value) if value else {}
    except ValueError:
        return {}


def _register(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
) -> None:
    layout = {"columns": schema.fieldNames(), "partition_by": list(partition_by), "sort_by": list(sort_by)}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    props = json.dumps(layout).replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {warehouse.qualified(table)} ({columns}) USING parquet {parts} "
        f"LOCATION '{warehouse.location(table)}' TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{props}')"
    )


def _note_layout(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
) -> None:
    """Keep a new table's schema and layout beside it, for sessions that don't share this catalog."""
    note = json.dumps({"schema": schema.jsonValue(), "partition_by": list(partition_by), "sort_by": list(sort_by)})
    write_note(spark, f"{warehouse.root.rstrip('/')}/{LAYOUTS}/{table}.json", note)


def _refresh(spark: SparkSession, warehouse: Warehouse, table: str, partitioned: bool) -> None:
    if partitioned:
        spark.catalog.recoverPartitions(f"{warehouse.namespace}.{table}")
    spark.catalog.refreshTable(f"{warehouse.namespace}.{table}")


def _prepare(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str], rebalance: bool = True) -> DataFrame:
    """Lay rows out for a partitioned write.

    With a sort order, rows are range-partitioned on (partition columns, sort
    columns) and sorted inside each task, so every file of a partition covers a
    disjoint, ordered slice and a hot month is split across many tasks. Without
    one, a ``rebalance`` hint lets adaptive execution co-locate each month's rows
    while splitting skewed months and merging small ones.

    ``rebalance=False`` skips that shuffle for input whose tasks already hold
    one partition value each (monthly delivered files, or staged data read
    back from per-month folders); the writer then only sorts within tasks.
    """
    if sort_by:
        keys = [*partition_by, *sort_by]
        return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    if not rebalance:
        return df
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df.hint("rebalance")


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Let tasks write their partitions side by side while this lasts.

    A task that writes one partition after the other first sorts all its rows, which
    takes memory for every row and spills them once there is no more.
    """
    return settings(spark, {_OPEN_FILES: str(OPEN_PARTITIONS)})


def _observed(df: DataFrame, partition_by: Sequence[str]) -> tuple[DataFrame, Observation]:
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if partition_by:
        metrics.append(F.collect_set(F.col(partition_by[0]).cast("string")).alias("partitions"))
    return df.observe(obs, *metrics), obs


def _align(df: DataFrame, stored: T.StructType, table: str, add_columns: bool = False) -> DataFrame:
    """Select ``df``'s columns in the stored order, raising on any difference.

    With ``add_columns`` only a difference in type raises: stored columns that
    ``df`` lacks are null, and its own further columns are kept.
    """
    incoming = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in stored.fields}
    if add_columns:
        lacking = {n: F.lit(None).cast(t) for n, t in expected.items() if n not in incoming}
        df = df.withColumns(lacking) if lacking else df
        stored = T.StructType([*stored.fields, *(f for f in df.schema.fields if f.name not in expected)])
        expected = {n: t for n, t in expected.items() if n in incoming}
    elif set(incoming) != set(expected):
        missing = sorted(set(expected) - set(incoming))
        extra = sorted(set(incoming) - set(expected))
        raise SchemaMismatchError(f"{table}: columns differ (missing {missing}, unexpected {extra})")
    wrong = [n for n, t in expected.items() if incoming[n] != t]
    if wrong:
        detail = ", ".join(f"{n}: {incoming[n].simpleString()} vs stored {expected[n].simpleString()}" for n in wrong)
        raise SchemaMismatchError(f"{table}: column types differ ({detail})")
    return df.select(*stored.fieldNames())


def _add_new_columns(spark: SparkSession, warehouse: Warehouse, table: str, incoming: T.StructType) -> None:
    """Add columns that only ``incoming`` has to the stored table, each after the column it follows there."""
    stored = stored_schema(spark, warehouse, table)
    order, types = stored.fieldNames(), {f.name: f.dataType for f in incoming.fields}
    new = [n for n in types if n not in order]
    if not new:
        return
    names = incoming.fieldNames()
    for name in new:
        before = names[: names.index(name)]
        order.insert(order.index(before[-1]) + 1 if before else 0, name)
    columns = ", ".join(f"`{n}` {types[n].simpleString()}" for n in new)
    spark.sql(f"ALTER TABLE {warehouse.qualified(table)} ADD COLUMNS ({columns})")
    layout = _layout(spark, warehouse, table) | {"columns": order}
    props = json.dumps(layout).replace("'", "\\'")
    spark.sql(f"ALTER TABLE {warehouse.qualified(table)} SET TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{props}')")
    schema = stored_schema(spark, warehouse, table)
    _note_layout(spark, warehouse, table, schema, layout.get("partition_by", []), layout.get("sort_by", []))


def stored_schema(spark: SparkSession, warehouse: Warehouse, table: str) -> T.StructType:
    """The table's columns in the order they were written (partition columns included)."""
    schema = spark.table(warehouse.qualified(table)).schema
    order = _layout(spark, warehouse, table).get("columns") or schema.fieldNames()
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[n] for n in order if n in by_name])


def read_table(spark: SparkSession, warehouse: Warehouse, table: str) -> DataFrame:
    """A stored table by name, columns restored to their written order."""
    table_exists(spark, warehouse, table)  # registers files of another session
    order = stored_schema(spark, warehouse, table).fieldNames()
    return spark.table(warehouse.qualified(table)).select(*order)


def scan_month(spark: SparkSession, warehouse: Warehouse, table: str, month: str, column: str = MONTH_COLUMN) -> DataFrame:
    """One month of a month-partitioned table; only that partition is listed and read.

    The equality on the partition column becomes a ``PartitionFilters`` entry of
    the scan. A month with no partition yields no rows.
    """
    return read_table(spark, warehouse, table).where(F.col(column) == F.lit(month))


def preview(spark: SparkSession, warehouse: Warehouse, table: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a stored table for an ad-hoc look (which rows is open)."""
    return read_table(spark, warehouse, table).limit(n)


def _log_write(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    operation: str,
    run_id: str | None,
    obs: Observation,
) -> int:
    got = obs.get
    rows = int(got.get("rows", 0) or 0)
    months = sorted(got.get("partitions") or [])
    _log(spark, warehouse, table, operation, run_id, months, rows)
    return rows


def _log(spark: SparkSession, warehouse: Warehouse, table: str, operation: str, run_id: str | None, months: list[str], rows: int) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    entry = {"table_name": table, "operation": operation, "run_id": run_id, "partition_months": months, "rows": rows, "committed_at": now.isoformat()}
    write_note(spark, f"{warehouse.location(WRITE_LOG)}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json", json.dumps(entry))


def _create(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    run_id: str | None,
    operation: str,
    rebalance: bool = True,
) -> int:
    ensure_namespace(spark, warehouse)
    observed, obs = _observed(_prepare(df, partition_by, sort_by, rebalance), partition_by)
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.parquet(warehouse.location(table))
    _note_layout(spark, warehouse, table, df.schema, partition_by, sort_by)
    _register(spark, warehouse, table, df.schema, partition_by, sort_by)
    _refresh(spark, warehouse, table, bool(partition_by))
    return _log_write(spark, warehouse, table, operation, run_id, obs)


def append(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    partition_by: Sequence[str] = (MONTH_COLUMN,),
    sort_by: Sequence[str] = (),
    run_id: str | None = None,
    rebalance: bool = True,
    add_columns: bool = False,
) -> int:
    """Append rows, creating the table (partitioned, optionally sorted) on first write.

    Later appends keep the layout chosen at creation and ignore the layout
    arguments; their columns are matched to the stored ones by name and a type
    difference raises :class:`SchemaMismatchError` before anything is written.
    With ``add_columns``, columns new to the table are added to it (null in earlier
    rows) and columns that ``df`` lacks are null; a type difference still raises.
    Nothing is deduplicated. Returns the number of rows written.
    """
    if not table_exists(spark, warehouse, table):
        return _create(spark, warehouse, table, df, partition_by, sort_by, run_id, "create", rebalance)
    layout = _layout(spark, warehouse, table)
    stored_parts = layout.get("partition_by", list(partition_by))
    stored_sort = layout.get("sort_by", [])
    aligned = _align(df, stored_schema(spark, warehouse, table), table, add_columns)
    if add_columns:
        _add_new_columns(spark, warehouse, table, df.schema)
    observed, obs = _observed(_prepare(aligned, stored_parts, stored_sort, rebalance), stored_parts)
    writer = observed.write.mode("append")
    if stored_parts:
        writer = writer.partitionBy(*stored_parts)
    with unsorted_writes(df.sparkSession):
        writer.parquet(warehouse.location(table))
    _refresh(spark, warehouse, table, bool(stored_parts))
    return _log_write(spark, warehouse, table, "append", run_id, obs)


def overwrite_partitions(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    partition_by: Sequence[str] = (MONTH_COLUMN,),
    sort_by: Sequence[str] = (),
    run_id: str | None = None,
    rebalance: bool = True,
    add_columns: bool = False,
) -> int:
    """Replace exactly the partitions present in ``df``; keep every other one.

    Creates the table, partitioned, if it is absent. Writing the same rows
    twice leaves the same contents, and a write with no rows changes nothing.
    ``add_columns`` works as in :func:`append`. Returns the number of rows written.
    """
    if not table_exists(spark, warehouse, table):
        return _create(spark, warehouse, table, df, partition_by, sort_by, run_id, "create", rebalance)
    layout = _layout(spark, warehouse, table)
    stored_parts = layout.get("partition_by", list(partition_by))
    stored_sort = layout.get("sort_by", [])
    aligned = _align(df, stored_schema(spark, warehouse, table), table, add_columns)
    if add_columns:
        _add_new_columns(spark, warehouse, table, df.schema)
    observed, obs = _observed(_prepare(aligned, stored_parts, stored_sort, rebalance), stored_parts)
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if stored_parts:
        writer = writer.partitionBy(*stored_parts)
    with unsorted_writes(df.sparkSession):
        writer.parquet(warehouse.location(table))
    _refresh(spark, warehouse, table, bool(stored_parts))
    return _log_write(spark, warehouse, table, "overwrite", run_id, obs)


def clear_months(spark: SparkSession, warehouse: Warehouse, table: str, months: Sequence[str], run_id: str | None = None) -> None:
    """Replace whole months of a month-partitioned table with no rows.

    Overwriting partitions touches only those with new rows, so a month that is to
    end up empty needs this. Months that the table lacks are left alone.
    """
    if not months or not table_exists(spark, warehouse, table):
        return
    held = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {warehouse.qualified(table)}").collect()}
    months = sorted(held & set(months))
    schema = T.StructType([f for f in stored_schema(spark, warehouse, table).fields if f.name != MONTH_COLUMN])
    for month in months:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{warehouse.location(table)}/{MONTH_COLUMN}={month}")
    if months:
        spark.catalog.refreshTable(f"{warehouse.namespace}.{table}")
        _log(spark, warehouse, table, "clear", run_id, months, 0)


def replace_table(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    run_id: str | None = None,
) -> int:
    """Rebuild a table whole: every old row and partition is replaced.

    Used for SQL marts, where months that vanished from the input must vanish
    from the table. Returns the number of rows written.
    """
    ensure_namespace(spark, warehouse)
    if table_exists(spark, warehouse, table):
        spark.sql(f"DROP TABLE {warehouse.qualified(table)}")
    observed, obs = _observed(_prepare(df, partition_by, ()), partition_by)
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.parquet(warehouse.location(table))
    _note_layout(spark, warehouse, table, df.schema, partition_by, ())
    _register(spark, warehouse, table, df.schema, partition_by, ())
    _refresh(spark, warehouse, table, bool(partition_by))
    return _log_write(spark, warehouse, table, "replace", run_id, obs)


def write_history(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per table: writes logged, rows written, distinct months written, first and last write."""
    log = spark.read.schema(_LOG_SCHEMA).json(warehouse.location(WRITE_LOG))
    months = log.select("table_name", F.explode("partition_months").alias("month")).distinct().groupBy("table_name").agg(F.count("month").alias("months_written"))
    writes = log.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("writes"),
        F.sum("rows").alias("rows_written"),
        F.min("committed_at").alias("first_write_at"),
        F.max("committed_at").alias("last_write_at"),
    )
    return writes.join(months, "table_name", "left").select(
        "table_name", "writes", "rows_written", F.coalesce("months_written", F.lit(0).cast("long")).alias("months_written"), "first_write_at", "last_write_at"
    )


def layout_of(spark: SparkSession, warehouse: Warehouse, table: str) -> dict:
    """The layout recorded at creation: column order, partition and sort columns."""
    return _layout(spark, warehouse, table)
