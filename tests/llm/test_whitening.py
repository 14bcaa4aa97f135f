"""Whitened embeddings against numpy's eigenvectors of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from ddtledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(200, 12)),
    np.random.default_rng(2).normal(size=(5, 12)),  # fewer rows than dimensions
    np.vstack([np.eye(6), -np.eye(6)]),  # all directions alike
    np.random.default_rng(3).normal(size=(90, 1)) * np.ones(4),  # one component only
    np.random.default_rng(4).normal(size=(300, 40)) * 10.0 ** -np.arange(0, 8, 0.2),
])
def test_singular_values_and_directions(rows):
    centred = rows - rows.mean(axis=0)
    r = np.zeros((rows.shape[1],) * 2)
    found = np.linalg.qr(centred, mode="r")
    r[:len(found)] = found
    values, directions = whitening.principal(r, 6)
    want = np.linalg.svd(r, compute_uv=False) ** 2
    assert len(values) == min(6, (want > 1e-20 * want[0]).sum())
    assert np.allclose(values, want[:len(values)], rtol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(r.T @ (r @ directions), directions * values, atol=1e-12 * want[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=8) * [4, 3, 2, 1, 1, 1, 1, 1]], "clash")
               for i in range(120)]
    odd = [(200, None, ""), (201, [], ""), (202, [1.0] * 7 + [None], ""), (203, [1.0] * 3, ""),
           (204, [1.0] * 7 + [float("nan")], ""), (205, [float("-inf")] * 8, "")]
    copies = [(300 + i, vectors[0][1], "") for i in range(40)]
    table = spark.createDataFrame([*vectors, *odd, *copies, vectors[1]], SCHEMA).repartition(5)
    got = whitening.whiten(table).collect()
    kept = [v for v in [*vectors, *copies, vectors[1]]]
    assert len(got) == 4 * len(kept)
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in kept}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    for k in range(4):
        rows = [r for r in got if r.component == k + 1]
        want = np.array([(x[r.vec_id] - sums / n) @ axes[:, k] / np.sqrt(values[k]) for r in rows])
        white = np.array([r.whitened for r in rows])
        assert min(np.abs(white - want).max(), np.abs(white + want).max()) < 1e-11
        assert all(r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
                   and r.n == n and r.identity_error < 1e-12
                   and abs(r.explained - values[k] / values.sum()) < 1e-12 for r in rows)


def test_tables_without_variance(spark):
    equal = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(3)], SCHEMA)
    for table in (equal, equal.limit(0), equal.selectExpr("vec_id", "array(null) embedding", "n")):
        assert whitening.whiten(table).collect() == []


def test_deviations_that_a_long_cannot_hold_are_null():
    fitted = whitening.Whitening(10 ** 9, np.zeros(2, np.int64), np.zeros((2, 0)), np.zeros(0))
    assert fitted.deviations(np.array([[1, 1], [10 ** 4, 0]])).to_pylist() == [2 * 10 ** 18, None]
