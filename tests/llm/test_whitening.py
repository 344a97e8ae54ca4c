"""Whitening against numpy's own covariance, on made-up vectors."""

from fractions import Fraction

import numpy as np

from gridmix.llm import whitening

VECTORS = "vec_id long, embedding array<float>, component int, x string"


def test_whitened_vectors_agree_with_a_plain_covariance(spark):
    random = np.random.default_rng(3)
    points = (random.normal(size=(200, 20)) @ random.normal(size=(20, 20)) * 0.3 + 5).astype(np.float32).tolist()
    points += points[:50] * 3
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 3, [1e30] * 20]
    rows = [(i, point, 1, "x") for i, point in enumerate([*points, *odd])] + [(None, points[0], None, None)]
    found = whitening.whitened(spark.createDataFrame(rows, VECTORS).repartition(3)).collect()
    assert len(found) == 16 * (len(points) + 1)
    x = np.floor(np.array(points, np.float64) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    centred = fit - fit.mean(axis=0)
    matrix = centred.T @ centred / n
    values = np.linalg.eigvalsh(matrix)[::-1]
    for row in found:
        if row.vec_id is not None and row.vec_id % 40 == 0:
            assert (row.n, row.deviation) == (n, sum((n * int(v) - s) ** 2 for v, s in zip(x[row.vec_id], sums)))
        assert abs(row.explained / (values[row.component - 1] / values.sum()) - 1) < 1e-9 and row.identity_error < 1e-9
    own = {(row.vec_id, row.component): row.whitened for row in found}
    first = {tuple(vector): i for i, vector in reversed(list(enumerate(x.tolist())))}
    white = np.array([[own[i, c] for c in range(1, 17)] for i in first.values()])
    assert np.allclose(white.T @ white / n, np.eye(16), atol=1e-9) and np.allclose(white.mean(axis=0), 0, atol=1e-9)
    # each column is the projection on an eigenvector: V times the direction is the eigenvalue times it
    directions = np.linalg.lstsq(np.array([np.array(v) for v in first]) - fit.mean(axis=0), white, rcond=None)[0]
    assert np.allclose(matrix @ directions, directions * values[:16], atol=1e-6 * values[0])


def test_covariances_are_exact(spark):
    vectors = [[3, 1_000_000], [4, 1_000_007], [9, 999_999], [4, 1_000_000]]
    frame = spark.createDataFrame([(v,) for v in vectors], "x array<long>")
    _, _, matrix = whitening.covariance(frame, 4)
    means = [Fraction(sum(v[i] for v in vectors), 4) for i in (0, 1)]
    exact = [[sum((v[i] - means[i]) * (v[j] - means[j]) for v in vectors) / 4 for j in (0, 1)] for i in (0, 1)]
    assert matrix.tolist() == [[float(c) for c in row] for row in exact]


def test_vectors_without_variance_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = whitening.whitened(frame).collect()
    assert len(found) == 4 and all(row.whitened is None and row.n == 1 and row.deviation == 0 for row in found)
    assert whitening.whitened(frame.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {(row.component, row.whitened is None) for row in whitening.whitened(flat).collect()} == {(1, False), (2, True)}
