"""Eigendecomposition of a positive semidefinite matrix via its Cholesky factor.

Orthogonalising the factor's columns with Jacobi rotations computes small eigenvalues about as accurately as
large ones; see Veselić and Hari, "A note on a one-sided Jacobi algorithm" (1989).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps
_MAX_SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray, tolerances: np.ndarray) -> np.ndarray:
    """Return a factor ``L`` of shape ``(n, rank)``, triangular in pivot order, with ``L @ L.T == matrix``.

    Each step pivots on the largest residual diagonal entry. Entries within their ``tolerances`` are treated as zero.
    """
    factor = np.zeros(matrix.shape)
    residual_diag = matrix.diagonal().copy()
    is_pivoted = np.zeros(len(matrix), bool)
    for rank in range(len(matrix)):
        candidates = np.flatnonzero(~is_pivoted & (residual_diag > tolerances))
        if not len(candidates):
            return factor[:, :rank]
        pivot = candidates[residual_diag[candidates].argmax()]
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(
            residual_diag[pivot]
        )
        factor[:, rank] = np.where(is_pivoted, 0, column)
        residual_diag -= factor[:, rank] ** 2
        is_pivoted[pivot] = True
    return factor


def _round_robin_pairs(n_columns: int) -> Iterator[np.ndarray]:
    """Yield batches of disjoint column pairs in round-robin order, covering every pair exactly once."""
    indices = np.arange(n_columns + n_columns % 2)
    for _ in indices[1:]:
        pairs = np.stack([indices, indices[::-1]])[:, : len(indices) // 2]
        yield pairs[:, pairs.max(axis=0) < n_columns]
        indices[1:] = np.roll(indices[1:], 1)


def one_sided_jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues of ``factor @ factor.T`` in descending order, and unit eigenvectors as rows."""
    columns = factor.T.copy()
    tolerance = len(factor) * EPSILON
    for _ in range(_MAX_SWEEPS):
        n_rotations = 0
        for pairs in _round_robin_pairs(len(columns)):
            left, right = columns[pairs]
            left_sq_norm = np.vecdot(left, left)
            right_sq_norm = np.vecdot(right, right)
            dot = np.vecdot(left, right)
            needs_rotation = np.abs(dot) > tolerance * np.sqrt(left_sq_norm) * np.sqrt(
                right_sq_norm
            )
            ratio = (right_sq_norm - left_sq_norm)[needs_rotation] / (
                2 * dot[needs_rotation]
            )
            tan = (np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio)))[
                :, None
            ]
            left = left[needs_rotation]
            right = right[needs_rotation]
            columns[pairs[:, needs_rotation]] = np.stack(
                [left - tan * right, right + tan * left]
            ) / np.hypot(1, tan)
            n_rotations += len(tan)
        if not n_rotations:
            eigenvalues = np.vecdot(columns, columns)
            order = np.argsort(-eigenvalues, kind="stable")
            return eigenvalues[order], (columns / np.sqrt(eigenvalues)[:, None])[order]
    raise ArithmeticError(f"the columns are not orthogonal after {_MAX_SWEEPS} sweeps")
