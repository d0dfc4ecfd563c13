"""Monthly files as they are delivered: found by a path template, with whatever columns they have, or sent again.

Files change over the years. A column that appears in one month is added to the
stored tables and stays null in the months without it. A column that comes back
with another type stops that month only, before anything of it is written.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.names import is_valid_month, valid_month_column, validate_month
from strata.operators import conform
from strata.plans import layers
from strata.sources import tables
from strata.sources.tables import MONTH_COLUMN as MONTH
from strata.sources.tables import SchemaMismatchError, Warehouse

PLACE = "{month}"
ZONE = "pickup_location_id"

log = logging.getLogger(__name__)


class MonthsNotIngested(ValueError):
    """``reasons`` says for each refused month why; ``rows`` what was appended of the others."""

    def __init__(self, reasons: dict[str, str], rows: dict[str, int]) -> None:
        self.reasons, self.rows = reasons, rows
        super().__init__("; ".join(f"{month}: {why}" for month, why in sorted(reasons.items())))


def month_path(template: str, month: str) -> str:
    """The path of a month's file. A malformed month raises."""
    if PLACE not in template:
        raise ValueError(f"no {PLACE} in the path template {template!r}")
    return template.replace(PLACE, validate_month(month))


def stored_months(spark: SparkSession, template: str) -> list[str]:
    """The well-formed months that have a file under a path template, in order."""
    first, *rest = map(re.escape, urlsplit(template).path.rstrip("/").split(PLACE))
    named = re.compile(first + "([^/]*)" + r"\1".join(rest))
    found = (named.fullmatch(path) for path in tables.matching_paths(spark, template.replace(PLACE, "*")))
    return sorted({m[1] for m in found if m and is_valid_month(m[1])})


def ingest_month_files(
    spark: SparkSession,
    warehouse: Warehouse,
    template: str,
    months: Sequence[str] | None = None,
    run_id: str | None = None,
    ingested_at: dt.datetime | None = None,
) -> dict[str, int]:
    """Append the files of ``months`` (default: all there are) to bronze; returns rows written per month.

    Each file is read from ``template`` with the columns and types found in it.
    Columns match by their bronze name: one that is new to the table is added to it,
    one that a file lacks is null. Nothing is deduplicated.

    A malformed month or one without a file raises before anything is read. Months
    with a column of another type than the stored one are not appended; the others
    are, and then :class:`MonthsNotIngested` names them.
    """
    paths = {m: month_path(template, m) for m in (stored_months(spark, template) if months is None else months)}
    if missing := [path for path in paths.values() if not tables.matching_paths(spark, path)]:
        raise FileNotFoundError(f"no file at {', '.join(missing)}")
    run_id, ingested_at = run_id or layers.new_run_id(), ingested_at or dt.datetime.now()
    alike: dict[str, dict[str, DataFrame]] = {}
    for month, path in sorted(paths.items()):
        rows = conform.to_bronze(spark.read.parquet(path), path, run_id, month, ingested_at)
        alike.setdefault(rows.schema.simpleString(), {})[month] = rows
    written: dict[str, int] = {}
    refused: dict[str, str] = {}
    for files in alike.values():  # one write for all files with the same columns
        counts = Observation()
        rows = reduce(DataFrame.unionByName, files.values()).observe(counts, *(F.count_if(F.col(MONTH) == m).alias(m) for m in files))
        try:
            tables.append(spark, warehouse, layers.BRONZE, rows, run_id=run_id, rebalance=False, add_columns=True)
        except SchemaMismatchError as error:
            refused |= dict.fromkeys(files, str(error))
        else:
            written |= counts.get
    log.info("bronze: %d rows of %d months written (run %s)", sum(written.values()), len(written), run_id)
    if refused:
        raise MonthsNotIngested(refused, written)
    return written


def refresh_reissued_months(
    spark: SparkSession,
    warehouse: Warehouse,
    reissued: DataFrame,
    source_uri: str,
    run_id: str | None = None,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Replace months that were delivered again, carry them to gold and show how each zone's revenue changed.

    ``reissued`` holds whole months in source columns, with their ``file_month``. Its
    rows replace those months in bronze. Silver and gold follow where the gate
    passes; elsewhere they stay as they were. Other months are not touched, and a
    second refresh with the same rows changes nothing but run ids and times. Rows
    with a malformed month are left out, with a warning.

    Returns one row per month and pickup zone that gold revenue held before or holds
    after: ``old_trips``, ``old_revenue``, ``new_trips``, ``new_revenue`` (null where
    there was no such row) and whether the month ``gate_passed``.
    """
    run_id, clock = run_id or layers.new_run_id(), clock or dt.datetime.now()
    labels = [r[0] for r in reissued.select("file_month").distinct().collect()]  # one for each monthly file
    months = sorted(filter(is_valid_month, labels))
    if len(months) < len(labels):
        log.warning("months not refreshed: %s", [label for label in labels if label not in months])

    def revenue(side: str) -> DataFrame:
        columns = [MONTH, ZONE, F.col("trip_count").alias(f"{side}_trips"), F.col("total_revenue").alias(f"{side}_revenue")]
        return tables.read_table(spark, warehouse, layers.GOLD_REVENUE).where(F.col(MONTH).isin(months)).select(*columns)

    # Kept apart, as the table it comes from is about to change.
    old = revenue("old").checkpoint()
    rows = conform.to_bronze(reissued.where(valid_month_column("file_month")), source_uri, run_id, F.col("file_month"), clock)
    tables.overwrite_partitions(spark, warehouse, layers.BRONZE, rows, run_id=run_id, add_columns=True)
    outcome = layers.refresh_months(spark, warehouse, months, run_id, clock)
    new = revenue("new")
    both = old.join(new, (old[MONTH] == new[MONTH]) & old[ZONE].eqNullSafe(new[ZONE]), "full").select(
        F.coalesce(old[MONTH], new[MONTH]).alias(MONTH),
        F.coalesce(old[ZONE], new[ZONE]).alias(ZONE),
        "old_trips", "old_revenue", "new_trips", "new_revenue",
    )
    passed = outcome.select(F.col("month").alias(MONTH), "gate_passed")
    return both.join(F.broadcast(passed), MONTH, "left")  # one row per month
