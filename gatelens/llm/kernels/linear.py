"""Linear models for sparse features: a support vector machine and cumulative-link ordinal regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gatelens.llm.kernels.arrays import list_array, split, unpack_lists
from gatelens.llm.kernels.optimise import Adam

SPARSE_FIELDS = "features array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with column indices in ``features`` and row offsets in ``bounds``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_entries(
        cls, rows: np.ndarray, features: np.ndarray, values: np.ndarray, n_rows: int
    ) -> SparseRows:
        """Build a matrix from coordinate (COO) entries, which must be sorted by row."""
        return cls(
            features.astype(np.int32),
            values.astype(np.float32),
            rows.searchsorted(np.arange(n_rows + 1)),
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SparseRows:
        """Build a matrix from an Arrow table with the ``SPARSE_FIELDS`` columns."""
        return cls(unpack_lists(table["features"])[0], *unpack_lists(table["values"]))

    def to_arrow(self) -> dict[str, pa.Array]:
        """Convert to Arrow columns matching the ``SPARSE_FIELDS`` schema."""
        return {
            "features": list_array(self.features, self.bounds),
            "values": list_array(self.values, self.bounds),
        }

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows(self, start: int, end: int) -> SparseRows:
        """Return the rows in ``[start, end)``."""
        offsets = self.bounds[start : end + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            self.features[entries], self.values[entries], offsets - offsets[0]
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        sums = np.add.reduceat(np.append(entry_values, 0.0), self.bounds[:-1])
        return np.where(np.diff(self.bounds) > 0, sums, 0.0)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return self.row_sums(weights.take(self.features) * self.values)


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_svm(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Fit linear SVM weights by minimising half their squared L2 norm plus ``cost`` times the squared hinge loss.

    Labels are -1 or +1, with balanced class weights. Uses the dual coordinate descent of Hsieh et al. (2008).
    """
    features = split(rows.features.astype(np.intp), rows.bounds)
    values = split(rows.values.astype(float), rows.bounds)
    class_freqs = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    diag_penalty = (class_freqs / cost).tolist()
    hessian_diag = (rows.row_sums(rows.values**2) + diag_penalty).tolist()
    weights = np.zeros(n_features)
    duals = [0.0] * len(rows)
    labels = labels.tolist()
    rng = np.random.default_rng(0)
    for _ in range(200):
        max_violation = 0.0
        for row in rng.permutation(len(rows)).tolist():
            grad = (
                labels[row] * float(weights.take(features[row]) @ values[row])
                - 1
                + diag_penalty[row] * duals[row]
            )
            if grad < 0 or duals[row] > 0:
                delta = max(-grad / hessian_diag[row], -duals[row])
                duals[row] += delta
                weights[features[row]] += delta * labels[row] * values[row]
                max_violation = max(max_violation, abs(grad))
        if max_violation < tolerance:
            break
    return weights


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each threshold index ``k``."""
    return logistic(scores[:, None] - thresholds)


def _thresholds(steps: np.ndarray) -> np.ndarray:
    """Build increasing thresholds from ``steps``: the first threshold followed by the log of each increment."""
    return np.cumsum(np.append(steps[:1], np.exp(steps[1:])))


def ordinal_gradients(
    rows: SparseRows, grades: np.ndarray, weights: np.ndarray, steps: np.ndarray
) -> dict:
    """Return the gradients of the mean negative log-likelihood of grades 0, 1, ... under a cumulative logit link."""
    cutpoints = np.concatenate([[-np.inf], _thresholds(steps), [np.inf]])
    scores = rows.dot(weights)
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    # The likelihood factors into P(above lower cutpoint), P(below upper cutpoint) and a term for the gap between them.
    p_below = logistic(lower - scores)
    p_above = logistic(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    grad_cutpoints = np.bincount(
        grades, p_below + gap_term, len(cutpoints)
    ) - np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    grad_steps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
        1, np.exp(steps[1:])
    )
    grad_weights = np.bincount(
        rows.features, rows.per_entry(p_above - p_below) * rows.values, len(weights)
    )
    return {"weights": grad_weights / len(rows), "steps": grad_steps / len(rows)}


def fit_ordinal(
    rows: SparseRows,
    grades: np.ndarray,
    n_features: int,
    lasso: float,
    n_steps: int,
    batch_size: int = 512,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L1-regularised ordinal regression on pre-shuffled rows and return shared weights and ascending thresholds."""
    initial_params = {"weights": np.zeros(n_features), "steps": np.zeros(grades.max())}
    optimiser = Adam(initial_params, 0.3, n_steps)
    batch_offsets = np.linspace(0, len(rows), -(-len(rows) // batch_size) + 1).astype(
        int
    )
    for step in range(n_steps):
        start, end = batch_offsets[step % (len(batch_offsets) - 1) :][:2]
        grads = ordinal_gradients(
            rows.rows(start, end), grades[start:end], **optimiser.weights
        )
        optimiser.step(grads, {"weights": lasso})
    return optimiser.weights["weights"], _thresholds(optimiser.weights["steps"])
