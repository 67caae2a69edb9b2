"""Feature standardisation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.domain import FEATURES
from gatelens.functions.numbers import as_double_array
from gatelens.functions.search import array_literal
from gatelens.operators.quantiles import exact_medians
from gatelens.sources.files import Folder

_FILE = "scaler.json"


@dataclass(frozen=True)
class Scaler:
    """Maps features to z-scores. Unlike MLlib's scaler, it uses the population standard deviation."""

    columns: Sequence[str]
    means: Sequence[float | None]
    scales: Sequence[float | None]
    n_events: int

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str] = FEATURES) -> Scaler:
        """Fit means and scales in one pass. Constant columns get scale 1; empty input gives null means and scales."""
        if rows.isEmpty():
            return cls(list(columns), [None] * len(columns), [None] * len(columns), 0)
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        summary = metrics.summary(array_to_vector(as_double_array(columns)))
        n, means, variances, min_values, max_values = rows.agg(summary).first()[0]
        is_constant = min_values.toArray() == max_values.toArray()
        scales = np.where(is_constant, 1.0, np.sqrt(variances.toArray() * (n - 1) / n))
        return cls(
            list(columns),
            np.where(is_constant, min_values.toArray(), means.toArray()).tolist(),
            scales.tolist(),
            n,
        )

    @classmethod
    def from_statistics(cls, statistics: DataFrame) -> Scaler:
        """Build a scaler from the output of :func:`describe_features`."""
        rows = sorted(statistics.collect(), key=lambda row: row["position"])
        return cls(
            *[[row[field] for row in rows] for field in ("feature", "mean", "scale")],
            rows[0]["n_events"],
        )

    def z_scores(self) -> Column:
        """Return the standardised column values as an array."""
        if self.n_events == 0:
            return F.lit(None).cast("array<double>")
        parameters = zip(self.columns, self.means, self.scales)
        terms = [
            f"(`{name}` - {mean!r}D) / {scale!r}D" for name, mean, scale in parameters
        ]
        return F.expr(f"array({', '.join(terms)})")

    def save(self, folder: Folder) -> None:
        """Save the scaler to a model folder."""
        folder.write_json(_FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Scaler:
        """Load a scaler written by :meth:`save`."""
        return cls(**folder.read_json(_FILE))


def describe_features(
    features: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the mean, scale and exact median of each feature. ``features`` is scanned several times."""
    scaler = Scaler.fit(features, columns)
    medians = exact_medians(features, columns)

    def lookup_by_position(values: Sequence, element_type: str = "double") -> Column:
        return F.element_at(
            array_literal(values, element_type), F.col("id").cast("int")
        )

    return features.sparkSession.range(1, len(columns) + 1, numPartitions=1).select(
        lookup_by_position(columns, "string").alias("feature"),
        F.col("id").alias("position"),
        F.lit(scaler.n_events).cast("long").alias("n_events"),
        lookup_by_position(scaler.means).alias("mean"),
        lookup_by_position(scaler.scales).alias("scale"),
        lookup_by_position(list(medians.values())).alias("median"),
    )
