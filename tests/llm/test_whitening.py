"""Whitening by distributed blocks against one matrix in memory."""

import math

import numpy as np
import pytest

from strata.llm import whitening
from strata.llm.texts import read_table


def check(found, vectors, components):
    """found: collected rows; vectors: {id: whole numbers}"""
    ids, x = list(vectors), np.array(list(vectors.values()))
    n, sums = len(x), x.sum(axis=0)
    deviations = dict(zip(ids, [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x], strict=True))
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert len(found) == n * min(components, x.shape[1])
    assert all(r.n == n and r.deviation == deviations[r.vec_id] for r in found)
    whitened = np.zeros((n, components))
    for r in found:
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        whitened[ids.index(r.vec_id), r.component - 1] = r.whitened
    error = np.abs(whitened.T @ whitened / n - np.eye(components)).max()
    assert error < 1e-9 and all(abs(r.identity_error - error) < 1e-9 for r in found)
    # Back through the covariance, each component is an eigenvector with its eigenvalue.
    directions = centred.T @ whitened / n / np.sqrt(values[:components])
    assert np.allclose(covariance @ directions, directions * values[:components], atol=1e-6 * values[0])


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_whole_table(spark, sf001, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    rows = {r.vec_id: [math.floor(1024 * x) + 100_000 for x in r.embedding] for r in read_table(spark, sf001, "embeddings").collect()}
    check(whitening.whitened_embeddings(spark, sf001).collect(), rows, 8)


def test_null_equal_short_and_clashing(spark):
    rows = [(1, [1, 5]), (2, [4, 5]), (3, [7, 5]), (4, None), (5, [9]), (6, [9])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "1 as row", "2 as task", "3 as n")
    found = {(r.vec_id, r.component): (r.n, r.deviation, r.whitened, r.explained) for r in whitening.whitened_components(df, 3).collect()}
    assert found.keys() == {(i, c) for i in (1, 2, 3) for c in (1, 2)} | {(5, 1), (6, 1)}
    assert found[1, 1][:2] == (3, 81) and math.isclose(abs(found[1, 1][2]), math.sqrt(1.5))
    assert found[1, 2] == (3, 81, None, 0.0)  # the second place never differs
    assert found[5, 1] == (2, 0, None, 0.0)
    assert whitening.whitened_components(df.where("false")).count() == 0


def test_distances_beyond_64_bits_are_null(spark):
    df = spark.createDataFrame([(1, [0, 1]), (2, [4_000_000_000, 5])], "vec_id long, vector array<long>")
    assert {r.deviation for r in whitening.whitened_components(df).collect()} == {None}
