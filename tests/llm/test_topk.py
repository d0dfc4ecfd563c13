"""Search by trees against scoring every pair."""

import math

import numpy as np
import pytest

from strata.llm import topk
from strata.llm.texts import read_table


def plain(rows, is_query, k):
    """rows: {id: vector}"""
    result = []
    for query in filter(is_query, rows):
        scores = [(-sum(a * b for a, b in zip(rows[query], v, strict=True)), i) for i, v in rows.items() if i != query and len(v) == len(rows[query])]
        result += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("shard_vectors", [20_000, 60])
def test_whole_table(spark, sf01, monkeypatch, shard_vectors):
    monkeypatch.setattr(topk, "SHARD_VECTORS", shard_vectors)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(topk, "LEAF", 8)
    rows = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in read_table(spark, sf01, "embeddings").collect()}
    assert sorted(map(tuple, topk.nearest_embeddings(spark, sf01).collect())) == plain(rows, lambda i: i % 50 == 0, 5)


def test_ties_repeats_nulls_and_few_rows(spark):
    rows = [(i, [1, -2]) for i in range(9, 0, -1)] + [(20, [0, 0]), (30, [5, 5, 5]), (31, [1, 1, 1]), (40, [7])]
    made = [*rows, (3, [1, -2]), (None, [9, 9]), (50, None)]
    df = spark.createDataFrame(made, "vec_id long, vector array<long>").selectExpr("*", "1 as rank", "2 as shard")
    assert sorted(map(tuple, topk.top_inner_products(df, "true", 3).collect())) == plain(dict(rows), lambda i: True, 3)
    assert topk.top_inner_products(df.where("false"), "true", 3).count() == 0


def test_tree_of_many_equal_vectors(monkeypatch):
    monkeypatch.setattr(topk, "LEAF", 4)
    made = np.random.default_rng(5)
    vectors = made.integers(-9, 9, (300, 3))
    vectors[100:250] = 8
    ids = made.permutation(300)
    tree = topk.KDTree(ids, vectors)
    for query in vectors[::17]:
        scores = vectors @ query
        want = np.lexsort((ids, -scores))[:7]
        got = tree.search(-1, query, 7)
        assert got[0].tolist() == ids[want].tolist() and got[1].tolist() == scores[want].tolist()
        least = int(scores[want[3]])
        assert tree.search(-1, query, 7, least)[1][:4].tolist() == scores[want[:4]].tolist()
