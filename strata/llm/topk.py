"""Exact nearest vectors by inner product, over one KD-tree a shard.

A tree splits its vectors at the median of their widest dimension and keeps the
tight box around each node. No vector in a box has a larger inner product with a
query than the box's best corner, so nodes are visited best bound first until no
bound reaches the query's k-th score. Each query first searches the shard it
falls in; its k-th score there goes with it to the other shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import read_table, stored

LEAF = 256
#: Vectors in one tree, and queries that search it in one call, about.
SHARD_VECTORS = 20_000
BLOCK_QUERIES = 2_000

_FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """Integer vectors of one length with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        spans, self.children = [(0, len(ids))], []
        for node, (start, end) in enumerate(spans):  # grows while it is read
            part = self.vectors[start:end]
            widths = np.ptp(part, axis=0) if part.size else np.zeros(1)
            if end - start <= LEAF or not widths.max():
                self.children.append(None)
                continue
            middle = (end - start) // 2
            order = np.argsort(part[:, widths.argmax()], kind="stable")
            self.vectors[start:end], self.ids[start:end] = part[order], self.ids[start:end][order]
            self.children.append((len(spans), len(spans) + 1))
            spans += [(start, start + middle), (start + middle, end)]
        self.spans = spans
        self.low = np.array([self.vectors[a:b].min(axis=0) for a, b in spans])
        self.high = np.array([self.vectors[a:b].max(axis=0) for a, b in spans])
        self.least_id = np.array([self.ids[a:b].min() for a, b in spans])

    def search(self, query_id: int, query: np.ndarray, k: int, least: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors with another id, of those that score ``least`` or more."""
        bounds = (np.maximum(query * self.low, query * self.high)).sum(axis=1)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        queue = [(-bounds[0], self.least_id[0], 0)]
        while queue:
            bound, least_id, node = heapq.heappop(queue)
            if least is not None and -bound < least:
                break
            if len(ids) == k and -bound == scores[-1] and least_id > ids[-1]:
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], self.least_id[child], child))
                continue
            start, end = self.spans[node]
            own, found = self.ids[start:end], self.vectors[start:end] @ query
            good = own != query_id
            if least is not None:
                good &= found >= least
            ids, scores = np.r_[ids, own[good]], np.r_[scores, found[good]]
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = int(scores[-1])
        return ids, scores


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _search(points: DataFrame, queries: DataFrame, blocks: int, k: int) -> DataFrame:
    """The k best of each query's shard. ``points`` and ``queries`` have ``dims`` and ``shard``."""

    def find(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple[np.ndarray, ...]] = []
        if len(points) and len(queries):
            tree = KDTree(points["vec_id"].to_numpy(), _matrix(points["vector"]))
            for query_id, query, least in zip(queries["vec_id"], _matrix(queries["vector"]), queries["least"], strict=True):
                ids, scores = tree.search(query_id, query, k, None if pd.isna(least) else int(least))
                rows.append((np.full(len(ids), query_id), ids, scores))
        columns = map(np.concatenate, zip(*rows, strict=True)) if rows else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    by = ["dims", "shard", "block"]
    points = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    queries = queries.toDF(*queries.columns)  # columns of its own, as both may come from one table
    return points.groupBy(*by).cogroup(queries.groupBy(*by)).applyInPandas(find, _FOUND)


def top_inner_products(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k largest inner products of each query.

    ``vectors`` has a long ``vec_id`` and ``vector``, an array of whole numbers whose
    inner products fit in 64 bits; ``is_query`` says in SQL which rows are queries.
    Every row but those with the query's id is a candidate; ties go to the smaller
    id. Rows with a null id take no part, repeated rows count once, and vectors are
    only compared with those of their length.
    """
    points = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", F.size("vector").alias("dims")).distinct()
    shards = 1 + points.count() // SHARD_VECTORS
    points = stored(points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")), "vectors")
    queries = points.where(is_query)
    blocks = 1 + queries.count() // BLOCK_QUERIES
    # Each query meets its own shard first, in blocks of as many queries as a shard has of its own.
    home = stored(_search(points, queries.withColumn("least", F.lit(None).cast("long")), 1 + blocks // shards, k), "found")
    bounds = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))
    away = (
        queries.withColumnRenamed("shard", "home")
        .join(bounds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        .select("vec_id", "vector", "dims", "least", F.explode(others).alias("shard"))
    )
    found = home.union(_search(points, away, blocks, k)) if shards > 1 else home
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best others for every fiftieth embedding, in steps of 1/256.

    Vectors that are null or hold nulls, infinities or NaN take no part.
    """
    usable = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = read_table(spark, source_dir, "embeddings").where(usable)
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return top_inner_products(vectors.select("vec_id", steps.alias("vector")), "vec_id % 50 = 0", k=5)
