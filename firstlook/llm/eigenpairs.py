"""Partial eigendecomposition of a symmetric matrix, computing only the leading eigenpairs.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then
isolates each requested eigenvalue, and inverse iteration finds its eigenvector. See Parlett, "The
symmetric eigenvalue problem", 1998.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
# Eigenvalues closer than this fraction of the matrix norm form a cluster. Inverse iteration alone
# would not keep their eigenvectors orthogonal.
_CLUSTER_GAP = 1e-3
_BISECTION_STEPS = 64
_INVERSE_ITERATION_STEPS = 4


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix; ``beside[i]`` is the off-diagonal entry at (i, i + 1)."""

    diagonal: np.ndarray
    beside: np.ndarray

    def norm(self) -> float:
        """Return an upper bound on the magnitude of every eigenvalue."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the unit Householder vectors.

    A Householder vector of length m acts on the last m coordinates.
    """
    work, reflectors = np.array(matrix, float), []
    for row in range(len(work) - 2):
        tail = work[row, row + 1 :]
        submatrix = work[row + 1 :, row + 1 :]
        if not np.linalg.norm(tail[1:]):
            continue
        alpha = -np.copysign(np.linalg.norm(tail), tail[0])
        reflector = tail.copy()
        reflector[0] -= alpha
        reflector /= np.abs(reflector).max()
        reflector /= np.linalg.norm(reflector)
        update = submatrix @ reflector
        update -= (update @ reflector) * reflector
        submatrix -= (
            2 * np.stack([reflector, update], axis=1) @ np.stack([update, reflector])
        )
        tail[0] = alpha
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(1).copy()), reflectors


def count_eigenvalues_below(matrix: Tridiagonal, shifts: np.ndarray) -> np.ndarray:
    """Return the number of eigenvalues below each shift (the Sturm count)."""
    min_pivot = _EPSILON**2 * matrix.norm()
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for diag_entry, off_diag_squared in zip(matrix.diagonal, [0.0, *matrix.beside**2]):
        pivots = diag_entry - shifts - off_diag_squared / pivots
        pivots[np.abs(pivots) < min_pivot] = min_pivot
        counts += pivots < 0
    return counts


def _bisect_eigenvalues(matrix: Tridiagonal, k: int) -> np.ndarray:
    """Return the ``k`` largest eigenvalues in descending order."""
    target_indices = len(matrix.diagonal) - 1 - np.arange(k)
    low = np.full(k, -matrix.norm())
    high = np.full(k, matrix.norm())
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        is_above = count_eigenvalues_below(matrix, middle) > target_indices
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return (low + high) / 2


def _solve_shifted(matrix: Tridiagonal, shift: float, rhs: np.ndarray) -> np.ndarray:
    """Solve ``(matrix - shift * I) x = rhs`` with partial pivoting, even if it is singular."""
    diagonal = (matrix.diagonal - shift).tolist()
    rhs = rhs.tolist()
    off_diagonal = [*matrix.beside.tolist(), 0.0]
    min_pivot = _EPSILON * matrix.norm()

    def clamp_pivot(pivot: float, *rest: float) -> tuple[float, ...]:
        return pivot if abs(pivot) >= min_pivot else min_pivot, *rest

    # Each row holds three entries starting at the pivot column, then its right-hand side.
    upper, row = [], (diagonal[0], off_diagonal[0], 0.0, rhs[0])
    for next_row in zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]):
        if abs(next_row[0]) > max(abs(row[0]), min_pivot):
            row, next_row = next_row, row
        upper.append(row := clamp_pivot(*row))
        _, first, second, value = (
            b - next_row[0] / row[0] * a for a, b in zip(row, next_row)
        )
        row = (first, second, 0.0, value)
    solution = [0.0, 0.0]
    for pivot, first, second, value in reversed([*upper, clamp_pivot(*row)]):
        solution.append((value - first * solution[-1] - second * solution[-2]) / pivot)
    return np.array(solution[:1:-1])


def _inverse_iteration(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Return one unit eigenvector per row for ``eigenvalues``, given in descending order."""
    eigenvectors = np.random.default_rng(0).uniform(
        -1, 1, (len(eigenvalues), len(matrix.diagonal))
    )
    cluster_start = 0
    for i, eigenvalue in enumerate(eigenvalues):
        if i and eigenvalues[i - 1] - eigenvalue > _CLUSTER_GAP * matrix.norm():
            cluster_start = i
        cluster = eigenvectors[cluster_start:i]
        vector = eigenvectors[i]
        # Perturb the shift so a repeated eigenvalue's eigenspace is amplified about evenly.
        shift = eigenvalue + 16 * _EPSILON * matrix.norm()
        for _ in range(_INVERSE_ITERATION_STEPS):
            vector = _solve_shifted(matrix, shift, vector)
            # Orthogonalise twice; the second pass removes rounding error left by the first.
            for _ in range(2):
                vector -= (cluster @ vector) @ cluster
            vector /= np.linalg.norm(vector)
        eigenvectors[i] = vector
    return eigenvectors


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` largest eigenvalues, descending, and orthonormal eigenvectors as rows.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(k, len(matrix))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = _bisect_eigenvalues(tridiagonal, k)
    eigenvectors = _inverse_iteration(tridiagonal, eigenvalues)
    for reflector in reversed(reflectors):
        tails = eigenvectors[:, -len(reflector) :]
        tails -= 2 * np.outer(tails @ reflector, reflector)
    signs = np.sign(eigenvectors[np.arange(k), np.abs(eigenvectors).argmax(axis=1)])
    return eigenvalues * scale, eigenvectors * signs[:, None]
