"""Whitened components against numpy's own eigenvectors, and hand-made hard cases."""

from __future__ import annotations

import numpy as np
import pytest

from dbatlas.llm import jobs, whitening


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_whitened_vectors_equal_a_direct_computation(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None]
    rows = [r for r in rows if all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.floor(1024 * np.array([r.embedding for r in rows], float)).astype(int) + 100000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = centred @ vectors / np.sqrt(values)
    explained = values / np.trace(centred.T @ centred / n)
    want = sorted((r.vec_id, k + 1, n, sum(int(d) ** 2 for d in n * x[i] - sums), white[i, k]) for i, r in enumerate(rows) for k in range(8))
    found = jobs.whitened_vectors(spark, folder)
    assert found.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    found = sorted(tuple(r) for r in found.collect())
    assert [f[:4] for f in found] == [w[:4] for w in want]
    got, wanted = (np.array([r[4] for r in rows]).reshape(-1, 8) for rows in (found, want))
    signs = np.sign((got * wanted).sum(0))
    assert np.abs(got * signs - wanted).max() < 1e-8
    assert np.allclose([f[5] for f in found[:8]], explained, rtol=1e-9)
    assert max(f[6] for f in found) < 1e-9


@pytest.mark.parametrize("spectrum", [[5.0], [3.0, 3.0, 3.0, 3.0], [9.0, 4.0 + 1e-12, 4.0, 4.0, 1.0], [1e12, 1.0, 1e-3, 1e-12], [7.0, 0.0, 0.0], range(40, 0, -1)])
def test_eigenpairs_of_known_spectra(spectrum):
    """Repeated, nearly equal and vanishing eigenvalues, mixed by a random rotation or not at all."""
    values = np.array(spectrum, float)
    for turn in (np.eye(len(values)), np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]):
        v = turn * values @ turn.T
        v = (v + v.T) / 2
        found, vectors = whitening.principal(v, 8)
        kept = values[values > 1e-12 * values.sum()][:8]
        assert np.allclose(found, kept, rtol=1e-12, atol=1e-14 * values[0] * len(values))
        assert np.allclose(vectors.T @ vectors, np.eye(len(kept)), atol=1e-10)
        assert np.abs(v @ vectors - vectors * found).max() < 1e-12 * values[0] * len(values)


def test_odd_vectors(spark, tmp_path):
    # Made-up vectors: null, with a null, not finite, empty, too short, and equal ones.
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, []), (6, [1.0]), (7, [1.0, 2.0]), (8, [3.0, 2.0]), (8, [3.0, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "a" / "embeddings.parquet"))
    found = jobs.whitened_vectors(spark, str(tmp_path / "a")).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in found) == [(7, 1, 3), (8, 1, 3), (8, 1, 3)]
    assert all(r.identity_error < 1e-12 and r.explained == pytest.approx(1, rel=1e-12) for r in found)
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "b" / "embeddings.parquet"))
    assert jobs.whitened_vectors(spark, str(tmp_path / "b")).collect() == []
