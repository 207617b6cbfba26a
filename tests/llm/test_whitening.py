"""Whitening against a dense computation on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x string, component string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, *["clash"] * 3) for i, v in rows], SCHEMA)


def test_equals_a_dense_computation(spark):
    random = np.random.default_rng(2)
    points = (random.standard_normal((400, 20)) * np.linspace(1, 3, 20)).astype(np.float32)
    points[300:] = points[0]        # many equal vectors count once
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 19]
    found = whitening.whitened(vectors(spark, rows + [(1000 + i, v) for i, v in enumerate(bad)])).toPandas()
    assert len(found) == 400 * 16 and found.vec_id.max() == 399

    x = np.floor(64 * points.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    value, basis = np.linalg.eigh(centred.T @ centred / len(fit))
    value, basis = value[::-1], basis[:, ::-1]
    far = [[len(fit) * int(a) - int(b) for a, b in zip(row, fit.sum(axis=0))] for row in x]
    assert (found.n == len(fit)).all() and (found.identity_error < 1e-10).all()
    for component, own in found.groupby("component"):
        own = own.sort_values("vec_id")
        want = (x - fit.mean(axis=0)) @ basis[:, component - 1] / np.sqrt(value[component - 1])
        sign = np.sign(want @ own.whitened)
        assert np.allclose(own.whitened, sign * want, atol=1e-9)
        assert np.allclose(own.explained, value[component - 1] / value.sum(), rtol=1e-9)
        assert own.deviation.tolist() == [sum(v * v for v in row) for row in far]


@pytest.mark.parametrize("values", [
    [5.0, 1.0, 1.0 - 1e-12, 1.0 - 2e-12, 0.5, 1e-9, 0.0, 0.0], [3.0] * 8, [1.0 + 1e-7 * i for i in range(8)],
])
def test_close_eigenvalues_are_told_apart(values):
    high = whitening.HIGH
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((8, 8)))[0].astype(high)
    for _ in range(3):
        basis = basis + basis @ (np.eye(8, dtype=high) - basis.T @ basis) / 2
    matrix = (basis * np.array(values, high)) @ basis.T
    value, found = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found.T @ found - np.eye(8)).max() < 1e-16
    assert np.abs(matrix @ found - found * value).max() < 1e-16 * max(values)
    assert np.allclose(value.astype(float), sorted(values, reverse=True), atol=1e-15)


def test_large_entries_are_summed_exactly(spark):
    rows = [(i, [float((i * 7919) % 1000) * 2.0**36, i * 2.0**36]) for i in range(50)]
    found = whitening.whitened(vectors(spark, rows)).toPandas()
    assert len(found) == 100 and found.identity_error.max() < 1e-6
    assert found.deviation.isna().any()         # beyond 64 bits


def test_without_variance_there_are_no_components(spark):
    assert whitening.whitened(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whitening.whitened(vectors(spark, [(1, None)])).collect() == []
    flat = whitening.whitened(vectors(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()
    assert [(r.vec_id, r.component, abs(r.whitened)) for r in sorted(flat)] == [(1, 1, 1.0), (2, 1, 1.0)]
