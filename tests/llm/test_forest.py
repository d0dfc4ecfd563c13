"""Search by a forest against comparing every pair."""

import numpy as np
import pytest

from strata.llm import forest
from strata.llm.texts import read_table


def plain(rows, is_query, k):
    """rows: {id: vector}; cosines are rounded so that equal vectors tie."""
    found = {}
    for query in filter(is_query, rows):
        a = np.array(rows[query], float)
        others = [(i, np.array(v, float)) for i, v in rows.items() if i != query and len(v) == len(a)]
        scores = sorted((-round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12), i) for i, b in others)
        found[query] = [i for _, i in scores[:k]]
    return found


def nearest(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.mark.parametrize("table", ["sf0.01", "sf0.1"])
def test_recall_on_whole_tables(spark, data_root, table):
    source = f"{data_root}/{table}"
    rows = {r.vec_id: list(r.embedding) for r in read_table(spark, source, "embeddings").collect()}
    want, got = plain(rows, lambda i: i % 50 == 0, 5), nearest(forest.similar_embeddings(spark, source))
    assert {q: len(v) for q, v in got.items()} == {q: 5 for q in want}
    assert np.mean([len({*got[q]} & {*want[q]}) / 5 for q in want]) >= 0.9


def test_scores_are_cosines(spark, sf001):
    rows = {r.vec_id: np.array(r.embedding, float) for r in read_table(spark, sf001, "embeddings").collect()}
    for r in forest.similar_embeddings(spark, sf001).collect():
        a, b = rows[r.query_id], rows[r.vec_id]
        assert abs(r.score - a @ b / np.sqrt((a @ a) * (b @ b))) < 1e-12


def test_full_search_with_copies_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_SAMPLE", 8)
    monkeypatch.setattr(forest, "BLOCK", 16)
    made = np.random.default_rng(3)
    rows = {i: made.integers(-9, 9, 3).tolist() for i in range(300)}
    rows |= {i: [1, 2, 3] for i in range(300, 500)} | {900: [4, 4], 901: [1, 0], 902: [7]}
    odd = [(1000, [0, 0, 0]), (1001, None), (None, [1, 1, 1]), (5, rows[5]), (1002, [])]
    df = spark.createDataFrame([*rows.items(), *odd], "vec_id long, vector array<int>").selectExpr("*", "1 as leaf", "2 as rank", "3 as copy")
    rows = {i: v for i, v in rows.items() if any(v)}
    want = plain(rows, lambda i: i % 10 == 0, 4)
    got = nearest(forest.nearest_by_cosine(df, "vec_id % 10 = 0", 4, visited=1))
    close = {q: [round(float(np.dot(rows[q], rows[i]) / np.linalg.norm(rows[q]) / np.linalg.norm(rows[i])), 9) for i in v] for q, v in got.items()}
    best = {q: [round(float(np.dot(rows[q], rows[i]) / np.linalg.norm(rows[q]) / np.linalg.norm(rows[i])), 9) for i in v] for q, v in want.items() if v}
    assert close == best
    assert got[310] == [300, 301, 302, 303]  # of two hundred equal vectors, the smallest ids


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<float>")
    assert forest.nearest_by_cosine(empty, "true", 3).count() == 0
    assert forest.nearest_by_cosine(spark.createDataFrame([(1, [1.0])], "vec_id long, vector array<float>"), "true", 3).count() == 0
