"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self
    links don't matter, links with a null are left out. Each round sends every
    node's larger neighbours, then its smaller ones, to the smallest node among
    them; the links end as stars around the components' smallest nodes after a
    number of rounds that grows with the logarithm of the longest chain. Every
    round is a written table, and no node gathers its neighbours in one row.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        large = _towards_smallest(edges.union(edges.select("b", "a")), only_larger=True)
        new = stored(_towards_smallest(large, only_larger=False), "links")
        # The set of links is final once a round leaves it as it was.
        found = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        edges, state = new, found
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _towards_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Links from neighbours of each node ``a`` to the smallest of ``a`` and its neighbours."""
    smallest = edges.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
    joined = edges.join(smallest, "a")
    if only_larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()
