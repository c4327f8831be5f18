"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from ledgerlens.llm.whitening import leading_eigenvectors, whitened_embeddings

VECTORS = "vec_id long, embedding array<float>"


def whole(vectors) -> np.ndarray:
    return np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000


def test_whitened_values_equal_a_dense_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((400, 24)) * np.linspace(3, 1, 24)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [float("inf")] * 24), (904, []), (905, [1.0])]
    out = whitened_embeddings(spark.createDataFrame(rows, VECTORS), components=6).toPandas().sort_values(["vec_id", "component"])
    x = whole(vectors)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    wanted = (centred @ directions / np.sqrt(values))[:, ::-1][:, :6]
    found = out["whitened"].to_numpy().reshape(400, 6)
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert out["component"].tolist() == [1, 2, 3, 4, 5, 6] * 400 and set(out["n"]) == {400}
    assert out["deviation"].tolist() == np.repeat(((400 * x - x.sum(axis=0)) ** 2).sum(axis=1), 6).tolist()
    assert np.allclose(out["explained"][:6], values[::-1][:6] / values.sum(), rtol=1e-9)
    assert out["identity_error"].nunique() == 1 and out["identity_error"].iloc[0] < 1e-9


@pytest.mark.parametrize("values", [np.linspace(10, 9, 90), 1 / np.arange(1, 91), np.ones(90), np.r_[np.ones(21), np.zeros(69)], np.r_[1e6, np.linspace(2, 1, 89)]])
def test_eigenvectors_are_certified_whatever_the_spectrum(values):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((90, 90)))[0]
    matrix = basis * values @ basis.T
    found, vectors = leading_eigenvectors(lambda block: matrix @ block, 90, 12, guard=6)
    assert np.allclose(found, np.sort(values)[::-1][:12], rtol=1e-10)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * found[0]
    assert np.allclose(vectors.T @ vectors, np.eye(12))


def test_odd_tables(spark):
    assert whitened_embeddings(spark.createDataFrame([], VECTORS)).count() == 0
    assert whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0])] * 3, VECTORS)).count() == 0  # nothing varies
    flat = [(None, [1.0, 5.0]), (2, [2.0, 5.0]), (2, [2.0, 5.0])]  # the second entry never varies
    out = whitened_embeddings(spark.createDataFrame([(*r, 0.5) for r in flat], VECTORS + ", whitened double")).collect()
    assert sorted((r["vec_id"] or 0, r["component"], round(abs(r["whitened"]), 6)) for r in out) == [(0, 1, 1.414214), (2, 1, 0.707107), (2, 1, 0.707107)]
