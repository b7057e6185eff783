"""Components equal those of the covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetline.llm.whitening import bidiagonalise, embedding_whitening, fit_whitening, whiten


def exact(x):
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    return values[::-1], vectors.T[::-1]


@pytest.mark.parametrize("spectrum", [np.ones(12), 2.0 ** -np.arange(12), np.array([5, 5, 5, 1, 1, 1, 0, 0, 0, 0, 0, 0.0]), np.array([1e6, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1])])
def test_repeated_and_missing_values(spectrum):
    rng = np.random.default_rng(2)
    x = np.linalg.qr(rng.standard_normal((80, 12)))[0] * spectrum @ np.linalg.qr(rng.standard_normal((12, 12)))[0]
    vectors, values = bidiagonalise(lambda w: (float((x @ w) @ (x @ w)), x.T @ (x @ w)), 12, float((x**2).sum()), 4)
    assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=1e-9, atol=1e-9 * spectrum.max())
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-10)
    assert np.allclose((x.T @ (x @ vectors.T)).T, values[:, None] ** 2 * vectors, atol=1e-8 * spectrum.max() ** 2)


def test_embeddings(spark, tables):
    folder = str(tables / "sf0.01")
    given = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    given = {i: v for i, v in given.items() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in given.values()])
    n, place = len(x), {i: k for k, i in enumerate(given)}
    values, vectors = exact(x - x.sum(axis=0) / n)
    apart = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    white = (x - x.sum(axis=0) / n) @ vectors[:8].T / np.sqrt(values[:8])
    got = embedding_whitening(spark, folder).collect()
    assert len(got) == 8 * n and {r.component for r in got} == set(range(1, 9))
    own = np.zeros((n, 8))
    for r in got:
        own[place[r.vec_id], r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, apart[place[r.vec_id]])
        assert abs(r.explained * values.sum() / values[r.component - 1] - 1) < 1e-9 and r.identity_error < 1e-9
    signs = np.sign((own * white).sum(axis=0))
    assert np.abs(own * signs - white).max() < 1e-6


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0, 0.0], "a"), (1, [1.0, 2.0, 0.0], "a"), (2, [3.0, 1.0, 0.0], "b"), (3, None, "c"), (4, [None, 1.0, 1.0], "d"), (5, [float("nan"), 1.0, 1.0], None), (6, [1.0], "e"), (None, [0.0, 0.0, 0.0], "f")]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    model = fit_whitening(docs)
    assert model.n == 4 and len(model.components) == 2
    got = whiten(docs, model)
    assert got.columns == docs.columns
    white = np.array([r.whitened for r in got.collect() if r.whitened])
    assert len(white) == 4 and np.allclose(np.cov(white.T, bias=True), np.eye(2)) and got.count() == len(rows)
    assert fit_whitening(docs.where("vec_id > 2")).components.shape == (0, 1)
    assert fit_whitening(docs.limit(0)) is None
