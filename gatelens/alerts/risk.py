"""Risk scoring that combines model outputs and behavioural signals into a score from 0 to 100."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.domain import CLASSES, LEVELS, NORMAL
from gatelens.features.behaviour import IMPLAUSIBLE_SPEED_KMH
from gatelens.functions.labels import score_to_level, argmax_class
from gatelens.functions.numbers import safe_divide, fast_bround

# Unrounded score column, used to assign the risk level and select events to explain.
EXACT_RISK = "exact_risk"

# Input columns for the risk score.
RISK_INPUTS = (
    "anomaly_score",
    "attack_probability",
    "geo_velocity_kmh",
    "authentication_change",
    "failed_login_count_1h",
    "device_novelty",
    "device_trust_score",
    "cold_start",
    "resource_novelty",
    "sensitive_resource_flag",
)


@dataclass(frozen=True)
class RiskWeights:
    """Weights of the six score components, and the exponent that boosts strong signals into higher risk levels."""

    anomaly: float = 0.35
    attack: float = 0.20
    travel: float = 0.15
    sign_in: float = 0.10
    device: float = 0.10
    history: float = 0.10
    stretch: float = 0.65


DEFAULT_WEIGHTS = RiskWeights()


def compute_risk_score(
    get_input: Callable[[str], Column] = F.col, weights: RiskWeights = DEFAULT_WEIGHTS
) -> Column:
    """Compute the unrounded risk score. ``get_input`` maps each name in ``RISK_INPUTS`` to a column."""
    component_scores = {
        "anomaly": 100 * get_input("anomaly_score"),
        "attack": 100 * get_input("attack_probability"),
        "travel": get_input("geo_velocity_kmh") / (IMPLAUSIBLE_SPEED_KMH / 100),
        "sign_in": 60 * get_input("authentication_change")
        + 8 * F.least(get_input("failed_login_count_1h"), F.lit(5)),
        "device": 70 * get_input("device_novelty")
        + 30 * (1 - get_input("device_trust_score")),
        "history": 40 * get_input("cold_start")
        + 30 * (get_input("resource_novelty") + get_input("sensitive_resource_flag")),
    }
    max_score = F.lit(100.0)
    weighted_sum = sum(
        getattr(weights, component) * F.least(score, max_score)
        for component, score in component_scores.items()
    )
    return 100 * F.pow(
        F.greatest(F.least(weighted_sum, max_score), F.lit(0.0)) / 100, weights.stretch
    )


def with_prediction(df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add the predicted class, its probability and the overall attack probability, without rounding."""
    probabilities = F.col("probabilities")
    return df.withColumns(
        {
            "predicted_attack_type": argmax_class(probabilities, classes),
            "prediction_confidence": F.array_max(probabilities),
            "attack_probability": 1 - probabilities[list(classes).index(NORMAL)],
        }
    )


def with_risk(df: DataFrame, weights: RiskWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Add ``EXACT_RISK``, ``risk_level`` and ``risk_score``. Probabilities are rounded only after scoring."""
    probability_columns = [
        name
        for name in ("prediction_confidence", "attack_probability")
        if name in df.columns
    ]
    rounded_probabilities = {name: fast_bround(name, 4) for name in probability_columns}
    return df.withColumn(EXACT_RISK, compute_risk_score(weights=weights)).withColumns(
        {
            "risk_score": fast_bround(EXACT_RISK, 1),
            "risk_level": score_to_level(F.col(EXACT_RISK)),
            **rounded_probabilities,
        }
    )


def triage_order() -> list[Column]:
    """Return sort keys for descending risk, then ``event_id``.

    Scores are compared to nine decimal places so that floating-point noise does not break ties.
    """
    return [F.rint(F.col(EXACT_RISK) * 1e9).desc(), F.col("event_id")]


def compute_precision_by_level(scored: DataFrame) -> DataFrame:
    """Compute label counts and precision per risk level, plus cumulative precision and recall at or above it."""

    def count_label(label: str, levels: Sequence[str]) -> Column:
        return F.count_if((F.col("label") == label) & F.col("risk_level").isin(*levels))

    def compute_precision(levels: Sequence[str]) -> Column:
        return safe_divide(
            count_label("anomaly", levels),
            count_label("anomaly", levels) + count_label(NORMAL, levels),
        )

    level_metrics = [
        F.struct(
            F.lit(level).alias("risk_level"),
            F.count_if(F.col("risk_level") == level).alias("n_events"),
            count_label("anomaly", [level]).alias("attacks"),
            count_label(NORMAL, [level]).alias("normals"),
            compute_precision([level]).alias("precision"),
            compute_precision(LEVELS[:rank]).alias("cumulative_precision"),
            safe_divide(
                count_label("anomaly", LEVELS[:rank]), count_label("anomaly", LEVELS)
            ).alias("cumulative_recall"),
        )
        for rank, level in enumerate(LEVELS, start=1)
    ]
    return scored.agg(F.array(*level_metrics).alias("levels")).select(
        F.inline("levels")
    )
