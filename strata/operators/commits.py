"""Reports over the table commit log and over submitted run requests.

Commit-chain walks use pointer jumping: every snapshot keeps a pointer to an
ancestor and the distance to it, and each round joins the pointers with
themselves, doubling the distance covered. A chain of length L needs about
log2(L) rounds of distributed joins, and no chain is ever gathered into one
task or onto the driver. Each round's result is checkpointed to the shared
checkpoint folder to keep plans short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.names import valid_month_column


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """The commit log with listed-twice rows counted once (equal ids are identical rows)."""
    return snapshots.dropDuplicates(["snapshot_id"])


def table_write_history(snapshots: DataFrame) -> DataFrame:
    """Per table: commits, commits per kind, rows added and deleted, first and last commit."""
    snaps = distinct_snapshots(snapshots)
    return snaps.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.count_if(F.col("operation") == "append").alias("appends"),
        F.count_if(F.col("operation") == "overwrite").alias("overwrites"),
        F.count_if(F.col("operation") == "delete").alias("deletes"),
        F.sum("added_records").alias("rows_added"),
        F.coalesce(F.sum("deleted_records"), F.lit(0).cast("long")).alias("rows_deleted"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
    )


def snapshot_month_coverage(snapshots: DataFrame) -> DataFrame:
    """Per (table, month): the latest commit that wrote the month, and how many did."""
    snaps = distinct_snapshots(snapshots).where(F.col("partition_month").isNotNull())
    latest = F.max_by(
        F.struct("snapshot_id", "operation", "committed_at", "run_id"),
        F.struct("committed_at", "snapshot_id"),
    )
    agg = snaps.groupBy("table_name", "partition_month").agg(
        latest.alias("_last"), F.count(F.lit(1)).alias("commits")
    )
    return agg.select(
        "table_name",
        "partition_month",
        F.col("_last.snapshot_id").alias("last_snapshot_id"),
        F.col("_last.operation").alias("last_operation"),
        F.col("_last.committed_at").alias("last_committed_at"),
        F.col("_last.run_id").alias("last_run_id"),
        "commits",
    )


def _links(snaps: DataFrame) -> DataFrame:
    """Each snapshot with its parent if listed for the same table, else null."""
    ids = snaps.select(F.col("snapshot_id").alias("_pid"), F.col("table_name").alias("_ptable"))
    return snaps.join(
        ids,
        (snaps["parent_snapshot_id"] == ids["_pid"]) & (snaps["table_name"] == ids["_ptable"]),
        "left",
    ).select(
        "table_name",
        "snapshot_id",
        F.col("_pid").alias("next"),
        (F.col("parent_snapshot_id").isNotNull() & F.col("_pid").isNull()).alias("dangling"),
    )


def _jump_to_roots(links: DataFrame, nodes: int, checkpoint: bool) -> DataFrame:
    """Pointer jumping: every snapshot's root (end of its parent chain) and distance.

    State per snapshot: ``ptr`` is ``dist`` steps up the chain; ``done`` once
    ``ptr`` has no listed parent. Each round joins the unfinished snapshots
    with the state of their pointers, doubling the distance, so
    ``log2(longest chain)`` rounds finish every acyclic chain. Finished
    snapshots leave the join: they would all point at their root, one hot key
    per chain, while along a path the unfinished pointers are distinct.
    Snapshots still unfinished once the distance exceeds the number of
    snapshots lie on or lead into a cycle.
    """
    state = links.select(
        "snapshot_id",
        F.coalesce("next", "snapshot_id").alias("ptr"),
        F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.col("next").isNull().alias("done"),
    )
    reach = 1
    while True:
        if checkpoint:
            state = state.checkpoint()
        pending = state.where(~F.col("done"))
        if pending.limit(1).count() == 0 or reach > nodes:
            return state
        up = state.select(
            F.col("snapshot_id").alias("_u"), F.col("ptr").alias("_uptr"), F.col("dist").alias("_udist"), F.col("done").alias("_udone")
        )
        advanced = pending.join(up, pending["ptr"] == up["_u"], "inner").select(
            "snapshot_id",
            F.col("_uptr").alias("ptr"),
            (F.col("dist") + F.col("_udist")).alias("dist"),
            F.col("_udone").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(advanced)
        reach *= 2


def _walk_cycles(heads: DataFrame, links: DataFrame, checkpoint: bool) -> DataFrame:
    """Step-by-step walk for the rare heads whose chain loops back on itself.

    One frontier row per such head; the walk stops at the first snapshot seen
    again. Only heads whose chains contain a cycle ever come here.
    """
    nxt = links.select(F.col("snapshot_id").alias("_id"), F.col("next").alias("_next"))
    frontier = heads.select(
        "table_name",
        "head_snapshot_id",
        F.col("head_snapshot_id").alias("current"),
        F.lit(1).cast("long").alias("chain_length"),
        F.array(F.col("head_snapshot_id")).alias("_seen"),
    )
    finished = None
    while True:
        step = frontier.join(nxt, frontier["current"] == nxt["_id"], "left")
        stops = F.col("_next").isNull() | F.array_contains("_seen", F.col("_next"))
        ended = step.where(stops).select(
            "table_name", "head_snapshot_id", "chain_length", F.col("current").alias("root_snapshot_id"), F.lit(False).alias("broken")
        )
        finished = ended if finished is None else finished.unionByName(ended)
        frontier = step.where(~stops).select(
            "table_name",
            "head_snapshot_id",
            F.col("_next").alias("current"),
            (F.col("chain_length") + 1).alias("chain_length"),
            F.concat("_seen", F.array(F.col("_next"))).alias("_seen"),
        )
        if checkpoint:
            frontier = frontier.checkpoint()
            finished = finished.checkpoint()
        if frontier.limit(1).count() == 0:
            return finished


def snapshot_lineage_chains(snapshots: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Walk each table's chain from its newest snapshot back through listed parents.

    The head is the table's latest commit (ties: larger id). The walk follows
    parents listed for the same table and stops at a null parent, an unlisted
    parent (``broken``) or a snapshot already visited. Output per table: head,
    snapshots visited, root (the last visited) and ``broken``.

    ``checkpoint`` cuts each round's lineage into the session's checkpoint
    folder (see :mod:`strata.sources.scratch`).
    """
    snaps = distinct_snapshots(snapshots).select("snapshot_id", "parent_snapshot_id", "table_name", "committed_at")
    links = _links(snaps)
    if checkpoint:
        links = links.checkpoint()
    heads = snaps.groupBy("table_name").agg(
        F.max_by("snapshot_id", F.struct("committed_at", "snapshot_id")).alias("head_snapshot_id")
    )
    nodes = links.count()
    roots = _jump_to_roots(links.select("snapshot_id", "next"), nodes, checkpoint)
    dangling = links.select(F.col("snapshot_id").alias("_root"), F.col("dangling").alias("broken"))
    at_head = heads.join(roots, heads["head_snapshot_id"] == roots["snapshot_id"], "inner")
    acyclic = at_head.where("done").join(dangling, F.col("ptr") == F.col("_root"), "left").select(
        "table_name",
        "head_snapshot_id",
        (F.col("dist") + 1).alias("chain_length"),
        F.col("ptr").alias("root_snapshot_id"),
        F.coalesce("broken", F.lit(False)).alias("broken"),
    )
    cyclic_heads = at_head.where(~F.col("done")).select("table_name", "head_snapshot_id")
    if cyclic_heads.limit(1).count() == 0:
        return acyclic
    return acyclic.unionByName(_walk_cycles(cyclic_heads, links, checkpoint))


def run_request_validation(requests: DataFrame) -> DataFrame:
    """Every request with whether its month argument is exactly 'YYYY-MM' (01..12)."""
    return requests.select(
        "request_id", "requested_month", valid_month_column("requested_month").alias("month_valid")
    )


def run_request_resubmissions(requests: DataFrame) -> DataFrame:
    """Groups of requests with the same layer, month and run id (nulls equal), submitted twice or more."""
    first = F.min_by("request_id", F.struct("requested_at", "request_id"))
    agg = requests.groupBy("layer", "requested_month", "run_id").agg(
        first.alias("first_request_id"),
        F.count(F.lit(1)).alias("submissions"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return agg.where(F.col("submissions") >= 2)


def run_request_outcomes(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each run request beside the commits its run id produced.

    Snapshots are aggregated per run id first (partial + final), so the join
    sees one row per run id on that side; requests without a run id match
    nothing. ``wrote_anything`` is false for requests whose run id committed
    nothing (or that had no run id).
    """
    snaps = distinct_snapshots(snapshots).where(F.col("run_id").isNotNull())
    per_run = snaps.groupBy(F.col("run_id").alias("_run")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("table_name").alias("tables"),
        F.sum("added_records").alias("rows_added"),
    )
    joined = requests.join(per_run, requests["run_id"] == per_run["_run"], "left")
    return joined.select(
        "request_id",
        "layer",
        "requested_month",
        "run_id",
        F.coalesce("commits", F.lit(0).cast("long")).alias("commits"),
        F.coalesce("tables", F.lit(0).cast("long")).alias("tables"),
        F.coalesce("rows_added", F.lit(0).cast("long")).alias("rows_added"),
        F.col("commits").isNotNull().alias("wrote_anything"),
    )
