"""Whitened vectors against numpy's eigenvectors and whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from saldo.llm.whitening import leading_components, whitened_embeddings, whitened_vectors
from tests.conftest import data_dir


def expected(vectors: list[list[float]], components: int = 4):
    x = np.array([[math.floor(256 * c) for c in v] for v in vectors], dtype=np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    apart = fit - total / n
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviation = [sum(int(n * a - s) ** 2 for a, s in zip(row, total, strict=True)) for row in x.tolist()]
    return n, deviation, (x - total / n) @ axes / np.sqrt(values), values / np.trace(apart.T @ apart / n)


def compare(found, ids, vectors):
    n, deviation, whitened, explained = expected(vectors)
    place = {i: k for k, i in enumerate(ids)}
    assert len(found) == len(ids) * whitened.shape[1]
    signs = {}
    for row in found:
        k, c = place[row[0]], row.component - 1
        signs.setdefault(c, np.sign(row.whitened * whitened[k, c]) if abs(whitened[k, c]) > 1e-3 else None)
        assert (row.n, row.deviation) == (n, deviation[k])
        assert abs(abs(row.whitened) - abs(whitened[k, c])) < 1e-7
        if signs[c] and abs(whitened[k, c]) > 1e-3:
            assert np.sign(row.whitened * whitened[k, c]) == signs[c]
        assert row.explained == pytest.approx(explained[c], rel=1e-9)
        assert row.identity_error < 1e-9


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delivered_embeddings(spark, name):
    rows = spark.read.parquet(data_dir(f"{name}/embeddings.parquet")).where("embedding is not null").collect()
    found = whitened_embeddings(spark, data_dir(name)).collect()
    compare(found, [r.vec_id for r in rows], [r.embedding for r in rows])


def test_broken_repeated_and_short_vectors(spark):
    rng = np.random.default_rng(5)
    good = [(i, [float(c) for c in rng.normal(size=5) * [9, 4, 2, 1, 0.5] + 40]) for i in range(60)]
    good += [(100 + i, good[3][1]) for i in range(30)]
    broken = [(200, None), (201, []), (202, [1.0, None, 2.0, 3.0, 4.0]), (203, [math.nan] * 5), (204, [math.inf, 0.0, 0.0, 0.0, 0.0]), (205, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, v, 1, 2) for i, v in good + broken], "name int, v array<double>, x int, n int")
    compare(whitened_vectors(rows, "name", "v").collect(), [i for i, _ in good], [v for _, v in good])


def test_few_vectors(spark):
    schema = "id long, v array<float>"
    assert whitened_vectors(spark.createDataFrame([], schema), "id", "v").collect() == []
    assert whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema), "id", "v").collect() == []
    line = whitened_vectors(spark.createDataFrame([(None, [0.0, 0.0]), (2, [1.0, 1.0])], schema), "id", "v").collect()
    assert [(r.id, r.component, r.n) for r in sorted(line, key=repr)] == [(2, 1, 2), (None, 1, 2)]
    assert sorted(abs(r.whitened) for r in line) == pytest.approx([1.0, 1.0])


def test_huge_entries_have_no_exact_deviation(spark):
    rows = spark.createDataFrame([(1, [1e12, 0.0]), (2, [0.0, 1.0]), (3, [5.0, 7.0])], "id long, v array<double>")
    found = whitened_vectors(rows, "id", "v").collect()
    assert {r.deviation for r in found} == {None}
    assert all(math.isfinite(r.whitened) for r in found)


@pytest.mark.parametrize(
    "values",
    [
        np.arange(1.0, 41.0),
        np.array([5.0] * 10 + [1.0] * 10),
        10.0 ** -np.arange(12.0),
        np.array([1.0, 1 + 1e-13, 2.0, 3.0, 3.0]),
        np.array([3.0, 2.0, 1.0]),
        np.zeros(4),
    ],
)
def test_components_of_known_matrices(values):
    size = len(values)
    basis = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 4)
    wanted = min(4, size)
    assert np.allclose(found, np.sort(values)[::-1][:wanted], rtol=0, atol=1e-13 * max(1, values.max()))
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found) <= 1e-13 * max(1, np.linalg.norm(matrix))
