"""Ensemble anomaly score: detector scores are normalised to percentile ranks and then averaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.quantiles import sketch_quantiles, value_counts
from gatelens.operators.ranks import (
    freeze_distribution,
    frozen_ranks,
    with_approximate_ranks,
    with_percentile_ranks,
)
from gatelens.sources.scratch import materialize

# Maps each detector's rank column to its raw score column.
RANKS = {
    "reconstruction_rank": "reconstruction_error",
    "isolation_rank": "isolation_score",
}


def _available_rank_columns(scores: DataFrame) -> dict[str, str]:
    return {
        rank_col: score_col
        for rank_col, score_col in RANKS.items()
        if score_col in scores.columns
    }


def _with_mean_rank(ranked_df: DataFrame) -> DataFrame:
    first_rank, *other_ranks = [
        F.col(rank_col) for rank_col in RANKS if rank_col in ranked_df.columns
    ]
    return ranked_df.withColumn(
        "anomaly_score", sum(other_ranks, first_rank) / (1 + len(other_ranks))
    )


def with_anomaly_score(scores: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Add each available raw score's exact percentile rank within the batch, and the mean of those ranks."""
    return _with_mean_rank(
        with_percentile_ranks(scores, _available_rank_columns(scores), id_col)
    )


def with_approximate_anomaly_score(scores: DataFrame) -> DataFrame:
    """Approximate :func:`with_anomaly_score` to within 0.003 without a shuffle."""
    return _with_mean_rank(
        with_approximate_ranks(scores, _available_rank_columns(scores))
    )


def fit_score_scale(scores: DataFrame, points: int | None = None) -> DataFrame:
    """Build a reference distribution from a batch's raw scores, for ranking later events.

    The exact scale has one entry per distinct score. It is sorted once, so ranking only needs a scan.
    For frequent batches against a very large scale, ``points`` quantiles give ranks within ``1 / points``.
    """
    score_cols = list(_available_rank_columns(scores).values())
    if points is None:
        return freeze_distribution(materialize(value_counts(scores, score_cols)))
    sketches = sketch_quantiles(
        scores, score_cols, [(i + 0.5) / points for i in range(points)], 4 * points
    )
    quantiles = sketches.select("measure", F.explode("quantiles").alias("value"))
    return freeze_distribution(
        materialize(quantiles.groupBy("measure", "value").agg(F.count("*").alias("n")))
    )


def frozen_anomaly_scores(scores: DataFrame, scale: DataFrame) -> DataFrame:
    """Rank each event independently against a saved scale from :func:`fit_score_scale`, and add the mean rank."""
    return _with_mean_rank(frozen_ranks(scores, scale, _available_rank_columns(scores)))


def separation_by_label(scored_df: DataFrame) -> DataFrame:
    """Return the mean anomaly score and reconstruction error per label; both should be higher for attacks."""
    score_cols = [
        name
        for name in ("anomaly_score", "reconstruction_error")
        if name in scored_df.columns
    ]
    return scored_df.groupBy(
        F.coalesce("label", F.lit("unlabelled")).alias("label")
    ).agg(
        F.count("*").alias("n_events"),
        *[F.avg(name).alias(f"mean_{name}") for name in score_cols],
    )
