"""Whitening: the small solver against numpy's, the whole against a covariance in one place, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from geohousing.llm.bidiagonal import leading_directions
from geohousing.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, component string, steps long"


def rotation(rng, n):
    return np.linalg.qr(rng.normal(size=(n, n)))[0]


def matrices():
    rng = np.random.default_rng(4)
    for n in (1, 2, 3, 20, 64):
        yield f"random {n}", rng.normal(size=(n, n))
    yield "zero", np.zeros((4, 4))
    yield "identity", np.eye(30)
    yield "equal values", rotation(rng, 30) @ np.diag([5.0] * 8 + [3.0] * 8 + [1.0] * 14) @ rotation(rng, 30)
    yield "close values", rotation(rng, 30) @ np.diag(1 + 1e-10 * np.arange(30)) @ rotation(rng, 30)
    yield "few directions", np.vstack([rng.normal(size=(3, 30)), np.zeros((27, 30))])
    yield "falling values", rotation(rng, 30) @ np.diag(10.0 ** -np.arange(0, 7.5, 0.25)) @ rotation(rng, 30)
    wilkinson = np.diag(np.abs(np.arange(21) - 10.0) + 2) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    yield "pairs of nearly equal values", np.linalg.cholesky(wilkinson).T


@pytest.mark.parametrize("matrix", [pytest.param(m, id=name) for name, m in matrices()])
def test_directions(matrix):
    squares, vectors = leading_directions(matrix, 16)
    size = max(np.linalg.norm(matrix, 2) ** 2, 1e-300)
    expected = np.linalg.svd(matrix, compute_uv=False)[:16] ** 2
    assert np.abs(squares - expected).max() <= 1e-12 * size
    assert np.abs(vectors @ vectors.T - np.eye(len(vectors))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors.T) - vectors.T * squares).max() <= 1e-12 * size


def test_same_as_one_covariance(spark):
    rng = np.random.default_rng(6)
    made = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    made[200:] = made[7]  # copies of one vector count once
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(made)]
    got = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(6)).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * made.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, away = len(distinct), len(distinct) * x - distinct.sum(0)
    centred = (n * distinct - distinct.sum(0)) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    expected = away / n @ vectors / np.sqrt(values)
    white = got["whitened"].to_numpy().reshape(-1, 16)
    assert len(white) == 300 and set(got["n"]) == {n}
    assert np.abs(white * np.sign((white * expected).sum(0)) - expected).max() < 1e-9
    assert (got["deviation"].to_numpy().reshape(-1, 16) == (away ** 2).sum(1)[:, None]).all()
    assert np.allclose(got["explained"][:16], values / (centred ** 2).sum() * n, rtol=1e-12)
    assert got["identity_error"].max() < 1e-10


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0], None, 1), (1, [1.0, 2.0, 3.0], None, 1), (None, [1.0, 4.0, 3.0], None, 1), (3, None, None, 1),
            (4, [1.0, None, 3.0], None, 1), (5, [nan, 0.0, 0.0], None, 1), (6, [0.0, 0.0, inf], None, 1), (7, [1.0], None, 1), (8, [], None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = whitened_vectors(docs).collect()
    assert sorted((str(r.vec_id), r.component) for r in got) == [("1", c) for c in (1, 1, 2, 2, 3, 3)] + [("None", c) for c in (1, 2, 3)]
    assert all((abs(r.whitened) == pytest.approx(1)) if r.component == 1 else r.whitened is None for r in got)
    assert {r.deviation for r in got} == {128 ** 2} and {r.n for r in got} == {2}
    same = whitened_vectors(docs.where("vec_id = 1")).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 for r in same)
    huge = whitened_vectors(spark.createDataFrame([(1, [1e30], None, 1), (2, [-1e30], None, 1)], SCHEMA)).collect()
    assert [r.deviation for r in huge] == [None, None] and abs(huge[0].whitened) == pytest.approx(1)
    for none in (docs.limit(0), docs.where("vec_id = 3")):
        assert whitened_vectors(none).collect() == []
