"""Which inputs drove an alert."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.alerts.risk import (
    DEFAULT_WEIGHTS,
    EXACT_RISK,
    RISK_INPUTS,
    RiskWeights,
    compute_risk_score,
    triage_order,
)
from gatelens.functions import strict_json
from gatelens.functions.labels import class_index
from gatelens.functions.numbers import as_double_array, mean_of_tenths
from gatelens.functions.search import array_literal
from gatelens.models.arrays import evaluate
from gatelens.models.boosting import BoostedTrees
from gatelens.models.classifier import Classifier
from gatelens.models.shapley import shapley_values
from gatelens.models.trees import ROUTED_ROWS
from gatelens.operators.quantiles import exact_medians
from gatelens.operators.top import top_n

# How many of the riskiest events are explained, and by how many factors each.
MAX_EXPLAINED_EVENTS = 600
FACTORS_PER_EVENT = 4

RAISES = "increases risk"
LOWERS = "decreases risk"
FACTORS_TYPE = (
    "array<struct<feature: string, contribution_pct: double, direction: string>>"
)

_EPSILON = 1e-9


def decode_factors(text: Column) -> Column:
    """Stored factors from their JSON text; none where that is null, empty or no valid array."""
    decoded = F.when(
        text != "[]", strict_json.decode_records(text, FACTORS_TYPE, "feature")
    )
    return F.coalesce(decoded, F.array().cast(FACTORS_TYPE))


def with_decoded_factors(alerts: DataFrame) -> DataFrame:
    """Replace ``top_features_json`` with the nested ``top_features``."""
    return alerts.withColumn(
        "top_features", decode_factors(F.col("top_features_json"))
    ).drop("top_features_json")


def select_top_factors(
    contributions: Column, names: Sequence[str], tolerance: float = 0.0
) -> Column:
    """The largest contributions by magnitude, each with its share of all magnitudes and its direction.

    Magnitudes within ``tolerance`` tie and keep the order of ``names``, and a contribution must
    exceed ``tolerance`` to count as raising the risk.
    """

    def stronger_first(one: Column, other: Column) -> Column:
        lead = F.abs(one["value"]) - F.abs(other["value"])
        return (
            F.when(lead > tolerance, -1)
            .when(lead < -tolerance, 1)
            .otherwise(one["place"] - other["place"])
        )

    def describe(entry: Column) -> Column:
        magnitudes = F.aggregate(
            contributions, F.lit(0.0), lambda total, value: total + F.abs(value)
        )
        return F.struct(
            F.get(array_literal(names, "string"), entry["place"]).alias("feature"),
            F.bround(100 * F.abs(entry["value"]) / (magnitudes + _EPSILON), 1).alias(
                "contribution_pct"
            ),
            F.when(entry["value"] > tolerance, RAISES)
            .otherwise(LOWERS)
            .alias("direction"),
        )

    entries = F.transform(
        contributions,
        lambda value, place: F.struct(place.alias("place"), value.alias("value")),
    )
    return F.transform(
        F.slice(F.array_sort(entries, stronger_first), 1, FACTORS_PER_EVENT), describe
    )


def get_top_risk_events(
    scored: DataFrame, limit: int = MAX_EXPLAINED_EVENTS
) -> DataFrame:
    """The events that get an explanation."""
    return scored.orderBy(F.desc(EXACT_RISK), "event_id").limit(limit)


def get_top_risk_candidates(
    scored: DataFrame,
    limit: int = MAX_EXPLAINED_EVENTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Of events that are not yet classified, all that can be among the :func:`riskiest`.

    An event's risk lies between those that it would have if it were surely normal and surely an attack. It is
    left out if ``limit`` others have more at the least than it has at the most.
    """

    def risk_if(probability: float) -> Column:
        return compute_risk_score(
            lambda name: (
                F.lit(probability) if name == "attack_probability" else F.col(name)
            ),
            weights,
        )

    ends = risk_if(0.0), risk_if(1.0)
    surest = (
        scored.select(F.least(*ends).alias("least"))
        .orderBy(F.desc("least"))
        .limit(limit)
    )
    return scored.filter(
        F.greatest(*ends) >= F.lit(surest.agg(F.min("least")).first()[0])
    )


def _build_ablation_vectors(
    medians: Mapping[str, float], names: Sequence[str]
) -> Column:
    """One copy of the column ``vector`` per input, with that input at its median."""

    def reset(median: Column, chosen: Column) -> Column:
        return F.transform(
            "vector",
            lambda value, place: F.when(place == chosen, median).otherwise(value),
        )

    return F.transform(
        array_literal([medians[name] for name in names], "double"), reset
    )


def compute_risk_factors(
    inputs: DataFrame,
    limit: int = MAX_EXPLAINED_EVENTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """``top_features`` of the riskiest events: how far the score falls with one input at its median."""
    chosen = (
        inputs.withColumn(EXACT_RISK, compute_risk_score(weights=weights))
        .orderBy(*triage_order())
        .limit(limit)
    )
    falls = F.transform(
        _build_ablation_vectors(exact_medians(inputs, RISK_INPUTS), RISK_INPUTS),
        lambda variant: F.col(EXACT_RISK)
        - compute_risk_score(lambda name: variant[RISK_INPUTS.index(name)], weights),
    )
    contributions = chosen.withColumn("vector", as_double_array(RISK_INPUTS)).select(
        "event_id", falls.alias("falls")
    )
    factors = select_top_factors(F.col("falls"), RISK_INPUTS, tolerance=_EPSILON)
    return contributions.select("event_id", factors.alias("top_features"))


def compute_input_medians(
    population: DataFrame, classifier: Classifier
) -> dict[str, float]:
    """The medians that :func:`classifier_factors` needs for this classifier; none for boosted trees."""
    return (
        {}
        if isinstance(classifier.ensemble, BoostedTrees)
        else exact_medians(population, classifier.inputs)
    )


def compute_classifier_factors(
    chosen: DataFrame, medians: Mapping[str, float], classifier: Classifier
) -> DataFrame:
    """``top_features`` of each chosen event: the inputs that weigh most on its predicted class.

    Boosted trees are explained by Shapley values. A forest is explained by how far the class's
    probability falls with one input at its value in ``medians``.
    """
    target = class_index(F.col("predicted_attack_type"), classifier.classes).alias(
        "target"
    )
    cases = chosen.select(
        "event_id", target, as_double_array(classifier.inputs).alias("vector")
    )
    cases = cases.repartition(
        chosen.sparkSession.sparkContext.defaultParallelism, "event_id"
    )
    if isinstance(classifier.ensemble, BoostedTrees):
        contributions = _compute_shapley_contributions(cases, classifier.ensemble)
    else:
        contributions = _compute_ablation_contributions(cases, medians, classifier)
    factors = select_top_factors(F.col("contributions"), classifier.inputs)
    return contributions.select(
        "event_id", "contributions", factors.alias("top_features")
    )


def _compute_shapley_contributions(cases: DataFrame, model: BoostedTrees) -> DataFrame:
    def explain(rows: np.ndarray) -> list[np.ndarray]:
        return [shapley_values(model, rows[:, :-1], rows[:, -1].astype(int))]

    values = evaluate(
        explain,
        F.array_append("vector", F.col("target").cast("double")),
        "contributions array<double>",
    )
    return cases.select("event_id", values["contributions"].alias("contributions"))


def _compute_ablation_contributions(
    cases: DataFrame, medians: Mapping[str, float], classifier: Classifier
) -> DataFrame:
    """Score every event as it is and once per input that a reset changes. The variants exist only inside a task."""
    vote = classifier.ensemble.nodes.voter()
    usual = np.array([medians[name] for name in classifier.inputs], float)

    def explain(rows: np.ndarray) -> list[np.ndarray]:
        vectors = rows[:, :-1]
        targets = rows[:, -1].astype(int)
        events, places = np.nonzero(vectors != usual)
        trials = np.concatenate([np.arange(len(rows)), events])
        variants = vectors[trials]
        variants[np.arange(len(rows), len(trials)), places] = usual[places]
        outcomes = vote(variants)[np.arange(len(trials)), targets[trials]]
        falls = np.zeros(vectors.shape)
        falls[events, places] = outcomes[events] - outcomes[len(rows) :]
        return [falls]

    rows = F.array_append("vector", F.col("target").cast("double"))
    values = evaluate(
        explain, rows, "contributions array<double>", max(ROUTED_ROWS // len(usual), 1)
    )
    return cases.select("event_id", values["contributions"].alias("contributions"))


def explode_factors(explained: DataFrame, *columns: str) -> DataFrame:
    """One row per event and entry of ``top_features``, with its ``position`` from 1."""
    entries = explained.select(
        "event_id", *columns, F.posexplode("top_features").alias("place", "factor")
    )
    return entries.select(
        "event_id",
        (F.col("place") + 1).cast("long").alias("position"),
        "factor.*",
        *columns,
    )


def compute_feature_importance(alerts: DataFrame, limit: int = 15) -> DataFrame:
    """The features that drove stored alerts most: by mean share of an alert times number of alerts."""
    per_feature = (
        alerts.filter(F.col("top_features_json") != "[]")
        .select(F.inline(decode_factors(F.col("top_features_json"))))
        .groupBy("feature")
        .agg(
            mean_of_tenths("contribution_pct", decimals=2).alias(
                "avg_contribution_pct"
            ),
            F.count("*").alias("n_alerts"),
        )
    )
    weight = F.rint(F.col("avg_contribution_pct") * 100).cast("long") * F.col(
        "n_alerts"
    )
    ranked = top_n(per_feature, [weight.desc(), "feature"], limit)
    return ranked.select("feature", "position", "avg_contribution_pct", "n_alerts")
