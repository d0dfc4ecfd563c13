"""Approximate nearest vectors by cosine, with a forest of random-projection trees.

Each level of a tree projects vectors on one random direction and splits every
node at its median, so near vectors mostly end in one leaf. A query walks all
trees through one shared priority queue: the leaf whose region lies closest, of
whichever tree, comes next, until the leaves visited hold a set share of the
forest. The vectors in these leaves are then compared exactly.

The forest is fitted to a sample of bounded size. Every vector is indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import read_table, stored
from strata.llm.vectors import finite_vectors, for_each_length

TREES = 4
#: Share of the forest's leaves that a query visits. Vectors without any clusters need this
#: many for nine of ten neighbours; clustered ones need far fewer.
VISITED = 0.3
#: Leaves visited at least, as chance weighs more in small forests.
LEAST_VISITS = 24
#: Vectors that the trees are fitted to, at most about, and of these in one leaf.
SAMPLE = 16_384
LEAF_SAMPLE = 32
#: Vectors of one leaf, and queries that visit it, compared in one call, about.
BLOCK = 4096

_NEAREST = "query_id long, vec_id long, score double"


class Forest:
    """Complete trees of one depth; leaves are numbered through from tree to tree."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, seed: int = 20):
        made = np.random.default_rng(seed)
        self.depth = max(0, int(np.log2(max(len(sample), 1) / LEAF_SAMPLE)))
        self.leaves = trees << self.depth
        ends = sample[made.integers(len(sample), size=(2, trees, self.depth))] if len(sample) else np.zeros((2, trees, 0, 1))
        across = ends[0] - ends[1]
        self.directions = across / np.maximum(np.linalg.norm(across, axis=2, keepdims=True), 1e-300)
        #: medians[tree][level][node]
        self.medians: list[list[np.ndarray]] = []
        for directions in self.directions:
            node, levels = np.zeros(len(sample), int), []
            for level, at in enumerate(directions @ sample.T):
                parts = [at[node == i] for i in range(1 << level)]
                levels.append(np.array([np.median(p) if len(p) else 0.0 for p in parts]))
                node = 2 * node + (at > levels[-1][node])
            self.medians.append(levels)

    def leaf(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(units), len(self.medians)), int)
        for tree, (directions, levels) in enumerate(zip(self.directions, self.medians, strict=True)):
            for direction, medians in zip(directions, levels, strict=True):
                node = found[:, tree]
                found[:, tree] = 2 * node + (units @ direction > medians[node])
        return found + (np.arange(len(self.medians)) << self.depth)

    def visit(self, unit: np.ndarray, leaves: int) -> list[int]:
        """The nearest leaves of all trees, by the squared distances to the splits on the way."""
        at = self.directions @ unit
        queue = [(0.0, tree, 0, 0) for tree in range(len(self.medians))]
        found: list[int] = []
        while queue and len(found) < leaves:
            distance, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                beyond = at[tree, level] - self.medians[tree][level][node]
                near = 2 * node + (beyond > 0)
                level += 1
                heapq.heappush(queue, (distance + beyond * beyond, tree, level, near ^ 1))
                node = near
            found.append((tree << self.depth) + node)
        return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def _units(vectors: pd.Series) -> np.ndarray:
    rows = _matrix(vectors)
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def _nearest(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    ids, rows = points["vec_id"].to_numpy(), _matrix(points["vector"])
    lengths = np.sqrt((rows * rows).sum(axis=1))
    for start in range(0, len(queries), 256):
        some = queries.iloc[start : start + 256]
        asked = _matrix(some["vector"])
        about = asked @ (rows / lengths[:, None]).T
        for query_id, query, near in zip(some["vec_id"], asked, about, strict=True):
            near[ids == query_id] = -np.inf
            length = np.sqrt((query * query).sum())
            # Products of matrices may differ in the last digits for equal vectors: they only choose what is measured.
            least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
            chosen = np.flatnonzero((near >= least - 1e-9 * length) & (near > -np.inf))
            scores = (rows[chosen] * query).sum(axis=1) / (lengths[chosen] * length)
            best = np.lexsort((ids[chosen], -scores))[:k]
            yield np.full(len(best), query_id), ids[chosen][best], scores[best]


def _search(points: DataFrame, is_query: str, k: int, visited: float) -> DataFrame:
    # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    indexed = points.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    indexed, queries = stored(indexed, "vectors"), points.where(is_query)
    chance = SAMPLE / max(indexed.count(), SAMPLE)
    sample = indexed.where(F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(1 << 30)) < chance * (1 << 30)).orderBy("vec_id").toPandas()
    forest = Forest(_units(sample["vector"]) if len(sample) else np.zeros((0, 1)))
    visits = max(int(np.ceil(visited * forest.leaves)), LEAST_VISITS)

    def leaves_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaves=list(forest.leaf(_units(batch["vector"]))) if len(batch) else [])

    def visited_by(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaves=[forest.visit(unit, visits) for unit in _units(batch["vector"])] if len(batch) else [])

    placed = "vec_id long, vector array<double>, leaves array<int>"
    indexed = stored(indexed.mapInPandas(leaves_of, placed), "leaves").withColumn("leaf", F.explode("leaves")).drop("leaves")
    queries = stored(queries.mapInPandas(visited_by, placed), "visits").withColumn("leaf", F.explode("leaves")).drop("leaves")

    def parts(rows: DataFrame, name: str) -> DataFrame:  # one row for each leaf: as many as the sample allows
        return F.broadcast(rows.groupBy("leaf").agg((1 + F.floor(F.count("*") / BLOCK)).cast("int").alias(name)))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to its own part and meets every part of the other side there."""
        at = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        return rows.select("vec_id", "vector", "leaf", at.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    sizes = parts(indexed, "part").join(parts(queries, "block"), "leaf")
    by = ["leaf", "part", "block"]

    def find(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = list(_nearest(points, queries, k)) if len(points) and len(queries) else []
        columns = map(np.concatenate, zip(*rows, strict=True)) if rows else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    left = dealt(indexed.join(F.broadcast(sizes), "leaf"), "part", "block")
    right = dealt(queries.join(F.broadcast(sizes), "leaf"), "block", "part")
    found = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(find, _NEAREST)
    return found.distinct()


def nearest_by_cosine(vectors: DataFrame, is_query: str, k: int, visited: float = VISITED) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of about the k nearest vectors of each query.

    ``vectors`` has a long ``vec_id`` and ``vector``, an array of finite numbers; other
    columns are left out. ``is_query`` says in SQL which rows are queries. Every row but
    those with the query's id is a candidate. Scores are exact cosines; ties go to the
    smaller id. ``visited`` sets how much of the forest is searched, and so how many true
    neighbours are found; 1 finds all.

    Null vectors, zero vectors and rows with a null id take no part, repeated rows count
    once, and vectors are only compared with those of their length. An empty table gives
    no rows.
    """
    points = vectors.where("vec_id is not null and vector is not null").select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    points = points.where(F.exists("vector", lambda x: x != 0)).distinct()
    found = for_each_length(points, "vector", lambda rows, _: _search(rows, is_query, k, visited), _NEAREST)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the five nearest others of every fiftieth embedding.

    Vectors that are null, zero or hold nulls, infinities or NaN take no part.
    """
    vectors = finite_vectors(read_table(spark, source_dir, "embeddings"), "embedding")
    return nearest_by_cosine(vectors.select("vec_id", F.col("embedding").alias("vector")), "vec_id % 50 = 0", k=5)
