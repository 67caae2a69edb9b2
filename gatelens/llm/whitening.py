"""PCA whitening of embeddings: project onto the principal components and scale each to unit variance.

Tasks centre their vectors and accumulate outer products, returning only partial sums the size of one covariance
matrix. That matrix is decomposed on the Spark driver, at a cost independent of the row count.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.llm.corpus import make_arrow_udf
from gatelens.llm.kernels.arrays import lengths_to_offsets
from gatelens.llm.kernels.jacobi import EPSILON, one_sided_jacobi, pivoted_cholesky
from gatelens.models.arrays import Arrays, add_up, to_array_blocks

# Tolerance, in machine epsilons per dimension, that a variance must exceed to count as non-zero.
_NOISE_ROUNDINGS = 64


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite values. The result is never null."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


class Moments(NamedTuple):
    """Vector count, mean, population covariance (divisor ``n``) and the covariance's rounding error."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray
    noise: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> Moments:
        """Compute the moments of the finite vectors with the most common length. Ties go to the greater length."""
        vectors_df = rows.select(
            F.col(column).cast("array<double>").alias("vector")
        ).filter(is_finite(F.col("vector")))
        mode_df = (
            vectors_df.groupBy(F.size("vector").alias("width"))
            .count()
            .agg(F.max(F.struct("count", "width")))
        )
        n, width = mode_df.first()[0] or (0, 0)
        if not n:
            return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
        vectors_df = vectors_df.filter(F.size("vector") == width)
        mean = (
            add_up(
                to_array_blocks(
                    vectors_df, lambda block: {"sums": block["vector"].sum(axis=0)}
                )
            )["sums"]
            / n
        )

        def compute_scatter(block: Arrays) -> Arrays:
            centred = block["vector"] - mean
            return {"sums": centred.sum(axis=0), "products": centred.T @ centred}

        totals = add_up(to_array_blocks(vectors_df, compute_scatter))
        # The first-pass mean carries rounding error from the summation; the second pass measures and corrects it.
        correction = totals["sums"] / n
        products = totals["products"] / n
        noise = _NOISE_ROUNDINGS * width * EPSILON * products.diagonal()
        return cls(
            n, mean + correction, products - np.outer(correction, correction), noise
        )


@dataclass(frozen=True)
class Whitening:
    """The ``mean`` of ``n`` vectors and their principal ``components``, one per row, by descending ``variances``.

    Each component has unit norm, and its largest-magnitude entry is positive.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        column: str = "embedding",
        max_components: int | None = None,
    ) -> Whitening:
        """Fit the transform, skipping vectors that are null, empty, non-finite or not of the most common length.

        Duplicate rows are all counted. Zero-variance directions cannot be scaled and are dropped, so an empty
        table or identical vectors yield no components. Where variances are equal, the basis is arbitrary.
        """
        n, mean, covariance, noise = Moments.of(rows, column)
        variances, components = one_sided_jacobi(pivoted_cholesky(covariance, noise))
        for component in components:
            component *= np.sign(component[np.abs(component).argmax()])
        return cls(
            n,
            mean,
            components[:max_components],
            variances[:max_components],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` column with one value per component, or null for vectors that a fit would skip."""
        vector = F.col(column).cast("array<double>")
        valid_vector = F.when(
            is_finite(vector) & (F.size(vector) == len(self.mean)), vector
        )
        return rows.withColumn(
            "whitened", make_arrow_udf(self._project, "array<double>")(valid_vector)
        )

    def _project(self, vectors: pa.Array) -> pa.Array:
        is_valid = np.array(vectors.is_valid())
        matrix = (
            pc.list_flatten(vectors).to_numpy().reshape(is_valid.sum(), len(self.mean))
        )
        whitened = (matrix - self.mean) @ self.components.T / np.sqrt(self.variances)
        offsets = pa.array(
            lengths_to_offsets(is_valid * len(self.variances)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=pa.array(~is_valid)
        )


def identity_error(rows: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity; 0 if there are no vectors."""
    covariance = Moments.of(rows, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
