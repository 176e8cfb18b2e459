"""Test whitening and its eigensolver against NumPy's dense routines."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firstlook.llm import eigenpairs, whitening
from tests.llm.corpus import get_physical_plan, make_embeddings_df
from tests.support import rows


def make_matrix_with_eigenvalues(eigenvalues, seed: int = 0) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )[0]
    return basis * eigenvalues @ basis.T


def make_wilkinson_matrix(size: int) -> np.ndarray:
    """Build a Wilkinson matrix, whose leading eigenvalues come in nearly equal pairs."""
    return (
        np.diag(np.abs(np.arange(size) - size // 2))
        + np.eye(size, k=1)
        + np.eye(size, k=-1)
    )


MATRICES = {
    "spread": make_matrix_with_eigenvalues(np.linspace(-1, 5, 40)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "repeated": make_matrix_with_eigenvalues([3.0] * 6 + [1.0] * 14),
    "clustered": make_matrix_with_eigenvalues(1 + 1e-15 * np.arange(30)),
    "all equal": make_matrix_with_eigenvalues([1.0] * 100),
    "close pairs": make_wilkinson_matrix(41),
    "equal blocks": np.kron(np.eye(4), make_wilkinson_matrix(5)),
    "diagonal": np.diag([1.0, 4.0, 4.0, 0.0, 2.0]),
    "identity": np.eye(9),
    "rank one": np.ones((70, 70)),
    "huge": 1e200 * make_matrix_with_eigenvalues([1.0, 2.0, 3.0]),
    "tiny": 1e-200 * make_matrix_with_eigenvalues([1.0, 2.0, 3.0]),
    "one cell": np.array([[2.0]]),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("count", [8, 100])
@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name, count):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = eigenpairs.leading_eigenpairs(matrix, count)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-13 * np.abs(expected).max()
    assert np.abs(eigenvalues - expected[:count]).max() <= tolerance
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= tolerance
    )
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() <= 1e-12
    )


def test_sturm_sequence_counts_eigenvalues_below_thresholds():
    tridiagonal, _ = eigenpairs.tridiagonalise(
        make_matrix_with_eigenvalues([1.0, 2.0, 2.0, 5.0, 9.0])
    )
    counts = eigenpairs.count_eigenvalues_below(
        tridiagonal, np.array([0, 1.5, 3, 6, 10])
    )
    assert counts.tolist() == [0, 1, 3, 4, 5]


def test_whitening_is_numerically_stable_with_large_mean(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) + 1e8
    points[600:] = points[0]
    invalid_vectors = [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 40]
    df = make_embeddings_df(
        spark, [*points, *invalid_vectors], pa.float64()
    ).withColumn("Whitened", F.lit("x"))
    model = whitening.fit_whitening(df.repartition(7), 5)
    whitened_df = whitening.whiten(df, model)

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-6:-1
    ]
    ids, actual = zip(*sorted(rows(whitened_df.drop("embedding"))))
    assert ids == tuple(range(900)) and "Exchange" not in get_physical_plan(whitened_df)
    assert np.allclose(
        np.array(actual) * np.sign(actual[1] * expected[1]), expected, atol=1e-5
    )
    assert np.allclose(
        model.explained, eigenvalues[:-6:-1] / eigenvalues.sum(), rtol=1e-9
    )
    assert (
        whitening.identity_error(whitened_df)
        < 1e-9
        < whitening.identity_error(df, "embedding")
    )


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        ([[], []], 0),
        ([[0.1, 0.7]] * 30, 0),
        ([[0.0, 0.0, 1.0], [1.0, 1.0, 1.0], [2.0, 2.0, 1.0]], 1),
        ([[1.0], [-1.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_whitening_drops_zero_variance_components(spark, vectors, components):
    df = make_embeddings_df(spark, vectors, pa.float64())
    whitened_df = whitening.whiten(df, whitening.fit_whitening(df, 8))
    assert rows(whitened_df.select(F.size("whitened"))) == [(components,)] * len(
        vectors
    )
    assert whitening.identity_error(whitened_df) < 1e-12


def test_fit_rejects_too_many_dimensions_before_allocating_matrices(spark):
    with pytest.raises(ValueError, match="dimensions"):
        whitening.fit_whitening(make_embeddings_df(spark, [[1.0] * 5000]), 8)
