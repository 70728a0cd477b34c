"""Whitening against numpy's eigenvectors and plain exact sums."""

import math

import numpy as np
import pytest

from weblens.llm import whitening


@pytest.mark.parametrize("name", ["random", "equal", "few directions", "zero", "tiny values", "one"])
def test_components_are_eigenvectors(name):
    rng = np.random.default_rng(3)
    matrix = {
        "random": lambda: np.cov(rng.standard_normal((300, 40)).T),
        "equal": lambda: np.kron(np.eye(10), np.cov(rng.standard_normal((50, 4)).T)),
        "few directions": lambda: np.cov((rng.standard_normal((90, 3)) @ rng.standard_normal((3, 20))).T),
        "zero": lambda: np.zeros((5, 5)),
        "tiny values": lambda: 1e-200 * np.cov(rng.standard_normal((300, 20)).T),
        "one": lambda: np.array([[3.0]]),
    }[name]()
    values, vectors = whitening.leading_components(matrix, 8)
    scale = np.abs(matrix).max() or 1.0
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:8] / scale, atol=1e-13)
    assert np.allclose(matrix @ vectors / scale, vectors * values / scale, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def whitened(spark, vectors, components=8):
    rows = [(i, None if v is None else [*map(lambda c: None if c is None else float(c), v)], "extra") for i, v in enumerate(vectors)]
    return whitening.whiten(spark.createDataFrame(rows, "id long, vector array<double>, n string").repartition(3), components).collect()


def test_whitened_rows_are_uncorrelated(spark):
    rng = np.random.default_rng(4)
    good = [*rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)), np.zeros(6), *[np.ones(6)] * 200]
    bad = [None, [], [1.0] * 5, [1.0] * 5 + [None], [math.nan] * 6, [math.inf] * 6, [1e300] * 6]
    found = whitened(spark, [*good, *bad], 4)
    assert sorted(row.id for row in found) == [*range(len(good))]
    grid = np.floor(1024 * np.array(good)).astype(int) + 100_000
    n, total = len(grid), grid.sum(axis=0)
    covariance = np.cov(grid.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    for row in found:
        assert row.n == n and row.deviation == ((n * grid[row.id] - total) ** 2).sum()
        assert np.allclose(row.explained, values[:4] / values.sum(), rtol=1e-9) and row.identity_error < 1e-9
    own = np.array([row.whitened for row in sorted(found, key=lambda row: row.id)])
    assert np.allclose(np.cov(own.T, bias=True), np.eye(4), atol=1e-9)
    assert np.allclose(np.abs(own), np.abs((grid - total / n) @ np.linalg.eigh(covariance)[1][:, ::-1][:, :4] / np.sqrt(values[:4])), atol=1e-7)


def test_vectors_in_few_directions_have_few_components(spark):
    assert {len(row.whitened) for row in whitened(spark, [[i, 2 * i, 0] for i in range(50)])} == {1}
    assert [(row.whitened, row.deviation, row.identity_error) for row in whitened(spark, [[1, 2]] * 3)] == [([], 0, None)] * 3
    assert whitened(spark, [None, [], [math.nan]]) == []
    huge = whitened(spark, [[1e11 * i, 0] for i in range(4)])
    assert all(row.deviation is None and len(row.whitened) == 1 for row in huge)
