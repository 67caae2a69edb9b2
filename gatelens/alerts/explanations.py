"""Alert enrichment with explanation text, MITRE tactic and technique, and a recommended response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.alerts.attribution import MAX_EXPLAINED_EVENTS, FACTORS_PER_EVENT, RAISES
from gatelens.alerts.risk import triage_order
from gatelens.domain import LOW, NORMAL
from gatelens.operators.lookups import broadcast_if_small
from gatelens.operators.top import top_n

# Text for the three kinds of explanation. Placeholders are the risk level, attack type and reasons.
NORMAL_EXPLANATION = (
    "This event is consistent with the entity's established behavioral baseline."
)
GENERIC_EXPLANATION_TEMPLATE = "This event is flagged as %s risk, resembling %s activity based on overall behavioral deviation."
DETAILED_EXPLANATION_TEMPLATE = (
    "This login is considered %s risk, resembling %s activity, because of: %s."
)

# Defaults for explained events whose predicted class has no playbook entry.
PLAYBOOK_DEFAULTS = {
    "mitre_tactic": "-",
    "mitre_technique": "-",
    "recommended_response": "Review manually.",
}
PLAYBOOK_COLUMNS = tuple(PLAYBOOK_DEFAULTS)

# Defaults for events that were not selected for explanation.
EXPLANATION_DEFAULTS = {
    "explanation": "",
    "mitre_tactic": "-",
    "mitre_technique": "-",
    "recommended_response": "",
    "top_features_json": "[]",
}


def with_playbook(alerts: DataFrame, playbook: DataFrame) -> DataFrame:
    """Add the tactic, technique and recommended response for the predicted class."""
    lookup = broadcast_if_small(playbook).withColumnRenamed(
        "attack_type", "predicted_attack_type"
    )
    joined = alerts.join(lookup, "predicted_attack_type", "left").fillna(
        PLAYBOOK_DEFAULTS
    )
    return joined.select(*alerts.columns, *PLAYBOOK_COLUMNS)


def with_explanation(alerts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add an ``explanation`` column describing the ``top_features`` that increase risk."""
    risk_increasing_features = F.filter(
        "top_features", lambda factor: factor["direction"] == RAISES
    )["feature"]
    enriched = alerts.withColumn("_raising", risk_increasing_features)
    reasons = []
    phrases = broadcast_if_small(phrases)
    # Join once per factor index to keep one row per alert. Exploding and regrouping would require a shuffle.
    for index in range(FACTORS_PER_EVENT):
        feature_col = f"_feature_{index}"
        phrase_col = f"_phrase_{index}"
        lookup = phrases.select(
            F.col("feature").alias(feature_col), F.col("phrase").alias(phrase_col)
        )
        enriched = enriched.withColumn(feature_col, F.get("_raising", index)).join(
            lookup, feature_col, "left"
        )
        reasons.append(F.coalesce(phrase_col, feature_col))

    level = F.lower("risk_level")
    attack_type = F.translate("predicted_attack_type", "_", " ")
    explanation = (
        F.when(
            (F.col("predicted_attack_type") == NORMAL) & (F.col("risk_level") == LOW),
            NORMAL_EXPLANATION,
        )
        .when(
            F.size("_raising") == 0,
            F.format_string(GENERIC_EXPLANATION_TEMPLATE, level, attack_type),
        )
        .otherwise(
            F.format_string(
                DETAILED_EXPLANATION_TEMPLATE,
                level,
                attack_type,
                F.concat_ws("; ", *reasons),
            )
        )
    )
    return enriched.select(*alerts.columns, explanation.alias("explanation"))


def join_explanations(events: DataFrame, explanations: DataFrame) -> DataFrame:
    """Left-join explanations to events on ``event_id``, filling in defaults for unmatched events."""
    defaults = {
        name: value
        for name, value in EXPLANATION_DEFAULTS.items()
        if name in explanations.columns
    }
    return events.join(broadcast_if_small(explanations), "event_id", "left").fillna(
        defaults
    )


def with_triage_advice(
    scored: DataFrame, playbook: DataFrame, limit: int = MAX_EXPLAINED_EVENTS
) -> DataFrame:
    """Add ``triage_rank`` and playbook columns to the highest-risk events, using defaults for the rest."""
    ranked = top_n(scored, triage_order(), limit, "triage_rank")
    return join_explanations(
        scored,
        with_playbook(ranked, playbook).select(
            "event_id", "triage_rank", *PLAYBOOK_COLUMNS
        ),
    )
