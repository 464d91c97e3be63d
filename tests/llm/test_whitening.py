"""Whitened vectors and eigenvectors, against plain calculations over small tables made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from lodgeflow.llm.eigen import eigenvalues_above, leading_eigenpairs
from lodgeflow.llm.whitening import whitened_vectors


@pytest.mark.parametrize("values", [
    np.linspace(1, 60, 40), [1.0] * 30 + [5.0] * 10, [1.0] * 30 + [5 + 1e-10 * i for i in range(10)], [0.0] * 37 + [1.0, 2.0, 3.0],
    np.geomspace(1e-3, 1e9, 40), [4.0], [0.0] * 5,
], ids=["apart", "equal", "close", "few", "far apart", "one", "none"])
def test_eigenpairs_are_certified(values):
    values = np.array(values)
    axes, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 16)
    assert len(found) == min(16, (values > 0).sum())
    top = values.max()
    assert np.allclose(found, np.sort(values)[::-1][: len(found)], rtol=0, atol=1e-14 * top)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-14 * top
    assert eigenvalues_above(matrix, top / 2 + 1e-6) == (values > top / 2 + 1e-6).sum()


def test_equal_to_a_plain_fit(spark):
    rng = np.random.default_rng(2)
    values = np.round(rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)), 2)
    values[100:180] = values[0]
    odd = [None, [None, *[1.0] * 5], [float("nan")] * 6, [float("inf"), *[1.0] * 5], [3e38] * 6]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(values)] + [(900, v, "x", 1) for v in odd] + [(None, [0.5], "x", 1)]
    got = whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, component int"), 4).collect()
    whole = np.floor(np.vstack([values, [0.5, 0, 0, 0, 0, 0]]) * 64).astype(int)
    fit = np.unique(whole, axis=0)
    n, variance, axes = len(fit), *np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(whole)
    signs = set()
    for r in got:
        own = whole[-1 if r.vec_id is None else r.vec_id]
        at = -r.component
        want = (own - fit.mean(axis=0)) @ axes[:, at] / variance[at] ** 0.5
        assert abs(abs(r.whitened) - abs(want)) < 1e-9
        signs.add((r.component, r.whitened * want > 0))
        assert (r.n, int(r.deviation)) == (n, int(((n * own - fit.sum(axis=0)) ** 2).sum()))
        assert abs(r.explained - variance[at] / variance.sum()) < 1e-12 and r.identity_error < 1e-10
    assert len(signs) == 4


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[]]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert whitened_vectors(rows).count() == 0
