"""Eigenvectors against numpy's, and whitened vectors against a direct calculation."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.llm import whitening


def _matrices():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 17, 64):
        a = rng.normal(size=(n, n))
        yield a @ a.T
    yield np.eye(6)
    yield np.diag([5.0, 5.0, 5.0, 1.0, 0.0, 0.0])
    block = np.kron(np.eye(4), np.array([[2.0, 1.0], [1.0, 2.0]]))  # eigenvalues 3 and 1, four times each
    yield block
    close = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    yield close @ np.diag([1e6, 1e6 * (1 - 1e-13), 1e6 * (1 - 1e-9), *np.linspace(2, 1, 27)]) @ close.T


@pytest.mark.parametrize("matrix", list(_matrices()), ids=lambda m: f"{len(m)}")
def test_components_are_eigenvectors(matrix):
    values, vectors = whitening.components(matrix, 4)
    true = np.linalg.eigvalsh(matrix)[::-1][:4]
    size = np.abs(matrix).max()
    assert np.allclose(values, true[: len(values)], atol=1e-13 * len(matrix) * size, rtol=0) and (true[len(values):] < 1e-10 * size).all()
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * len(matrix) * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8))
    vectors[50:150] = vectors[3]  # one vector many times weighs as one
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (905, [1.0] * 3)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, rows[7], (None, rows[8][1]), *odd], "vec_id long, embedding array<double>")
    got = whitening.whitened(frame.repartition(5)).toPandas()
    assert len(got) == 4 * 302 and set(got["vec_id"].dropna()) == set(range(300))

    x = np.floor(256 * vectors).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    exact = [int(((n * row - sums) ** 2).sum()) for row in x]
    assert (got["n"] == n).all() and (got["identity_error"] < 1e-9).all()
    for component in range(1, 5):
        own = got[(got["component"] == component) & got["vec_id"].notna()].drop_duplicates("vec_id").sort_values("vec_id")
        true = (x - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(true @ own["whitened"])
        assert np.allclose(own["whitened"], sign * true, atol=1e-8)
        assert np.allclose(own["explained"], values[-component] / values.sum()) and [int(d) for d in own["deviation"]] == exact


def test_exact_deviations_beyond_64_bits(spark):
    big = [(i, [float(i * 2 ** 24), 1.0]) for i in range(3000)]
    got = whitening.whitened(spark.createDataFrame(big, "vec_id long, embedding array<double>"), count=1).collect()
    total = sum(i * 2 ** 32 for i in range(3000))
    assert {r.vec_id: int(r.deviation) for r in got} == {i: (3000 * i * 2 ** 32 - total) ** 2 for i in range(3000)}


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened(same).count() == 0 and whitening.whitened(same.limit(0)).count() == 0
    line = whitening.whitened(same.union(spark.createDataFrame([(3, [3.0, 2.0])], same.schema))).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]
