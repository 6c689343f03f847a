from __future__ import annotations

import numpy as np
import pytest

from partwise.llm.whitening import eigenvectors, fit_whitening, on_grid, refine_eigenvectors, whiten

COLUMNS = "vec_id long, embedding array<float>, label int, whitened string, deviation string, grid string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, None, "a", None, "c") for i, v in vectors], COLUMNS)


def residual(matrix, values, vectors):
    wide, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    return float(np.abs(wide @ x - x * values).max() / np.abs(matrix).max())


@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(1, 50, 40),
        np.r_[np.full(5, 7.0), np.linspace(8, 9, 20)],  # equal eigenvalues
        np.r_[3 + np.arange(6) * 1e-9, 20 + np.arange(6) * 1e-5, 100.0],  # too close for single precision
        np.zeros(4),
    ],
)
def test_eigenvectors_reach_double_precision(spectrum):
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.normal(size=(len(spectrum), len(spectrum))))[0]
    matrix = turn * spectrum @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = eigenvectors(matrix)
    assert np.allclose(values, np.sort(spectrum)[::-1], rtol=1e-13, atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(len(spectrum))).max() < 1e-14
    if matrix.any():
        assert residual(matrix, values, vectors) < 1e-14


def test_refining_squares_the_error():
    random = np.random.default_rng(6)
    matrix = random.normal(size=(30, 30))
    matrix = matrix + matrix.T
    rough = np.linalg.eigh(matrix.astype(np.float32))[1]
    errors = [residual(matrix, *refine_eigenvectors(matrix, rough, rounds)) for rounds in (0, 1, 3)]
    assert errors[0] > 1e-8 and errors[1] < 1e-10 and errors[2] < 1e-14


def test_whitened_vectors_match_a_plain_computation(spark):
    random = np.random.default_rng(7)
    vectors = (random.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 10).astype(np.float32).tolist()
    rows = [*enumerate(vectors), (300, vectors[0]), (300, vectors[0]), (301, None), (302, [1.0, None] * 3)]
    rows += [(303, [float("nan")] * 6), (304, [float("inf")] * 6)]
    gridded = on_grid(frame(spark, rows))
    fit = fit_whitening(gridded)
    result = {r["vec_id"]: r for r in whiten(gridded, fit).collect()}
    assert whiten(gridded, fit).count() == 302 and sorted(result) == list(range(301))

    whole = np.floor(np.array(vectors, float) * 256).astype(int)
    fitted = np.unique(whole, axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert fit.n == len(fitted) and fit.sums == tuple(fitted.sum(axis=0))
    assert np.allclose(fit.values, values[::-1][:4]) and np.allclose(fit.explained, values[::-1][:4] / values.sum())
    assert fit.identity_error < 1e-9
    for at, x in enumerate(whole):
        expected = (x - fitted.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(result[at]["whitened"]), np.abs(expected))
        assert result[at]["deviation"] == sum((fit.n * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sums))


@pytest.mark.parametrize("vectors", [[], [[]], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 3.0], [1.0]], [[5.0], [5.0]]])
def test_few_or_flat_vectors_have_components_without_scale(spark, vectors):
    gridded = on_grid(frame(spark, list(enumerate(vectors))))
    fit = fit_whitening(gridded)
    rows = whiten(gridded, fit).collect()
    assert [r["vec_id"] for r in rows] == list(range(len(vectors)))
    assert {len(r["whitened"]) for r in rows} <= {max(map(len, vectors), default=0)}
