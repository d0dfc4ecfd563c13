"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.scratch import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every linked node.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered, such as a
    number or a struct. Direction, repeats and self links don't matter; links with a
    null are left out. Each round sends every node's larger neighbours, then its
    smaller ones, to the smallest node among them. The links end as stars around the
    components' smallest nodes, after a number of rounds that grows with the logarithm
    of the longest chain. Every round is a written table.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        larger = _to_smallest(edges.union(edges.select("b", "a"))).where("neighbour > node")
        stars = larger.select(F.col("neighbour").alias("a"), F.col("smallest").alias("b")).where("a <> b").distinct()
        smaller = _to_smallest(stars)
        moved = smaller.select("neighbour", "smallest").union(smaller.select("node", "smallest")).toDF("a", "b")
        edges = written(moved.where("a <> b").distinct(), "links")
        # The set of links is final once a round leaves it as it was.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b", "b").distinct()
    return edges.union(roots).toDF("node", "component")


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each link from ``a`` to ``b`` as ``node`` and ``neighbour``, with the ``smallest`` of the node and all its neighbours."""
    smallest = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("smallest"))
    return edges.join(smallest, "a").toDF("node", "neighbour", "smallest")
