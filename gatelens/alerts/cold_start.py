"""Heuristic scoring of individual events whose entity has no history, so features and models do not apply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.alerts.risk import DEFAULT_WEIGHTS
from gatelens.features.log import with_sensitivity
from gatelens.functions.clock import is_off_hours
from gatelens.functions.labels import score_to_level
from gatelens.functions.numbers import as_indicator
from gatelens.functions.strict_json import decode_object, string_value
from gatelens.functions.text import command_tokens, entropy_bits

# Keys that must be present in the request body. Their values are not validated.
REQUIRED_KEYS = (
    "entity_id",
    "resource_accessed",
    "authentication_method",
    "session_duration",
)


def score_cold_start_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score a batch or streaming DataFrame of requests, returning one row per request.

    Requests that lack required keys are not scored, and those keys are listed in ``missing_fields``.
    All others are scored on resource sensitivity, time of day and command entropy.
    """
    body = F.col("fields")
    decoded = requests.withColumn(
        "fields", decode_object(F.col("body"), [*REQUIRED_KEYS, "command_sequence"])
    )
    parsed_requests = decoded.select(
        "request_id",
        "received_at",
        F.array_compact(
            F.array(*[F.when(body[key].isNull(), key) for key in REQUIRED_KEYS])
        ).alias("missing_fields"),
        *[
            string_value(body[key]).alias(key)
            for key in ("entity_id", "resource_accessed", "command_sequence")
        ],
    )
    context_risk = 0.3 * F.col("sensitive_resource_flag") + 0.2 * as_indicator(
        is_off_hours("received_at")
    )
    scaled_entropy = entropy_bits(command_tokens(F.col("command_sequence"))) / 3
    unscaled_risk = F.pow(
        0.5 * F.col("anomaly") + context_risk, DEFAULT_WEIGHTS.stretch
    )
    scored = (
        with_sensitivity(parsed_requests, catalog)
        .withColumn(
            "anomaly", F.least(0.3 + context_risk + 0.1 * scaled_entropy, F.lit(1.0))
        )
        .withColumn("risk", F.least(130 * unscaled_risk, F.lit(100.0)))
    )
    response_fields = {
        "entity_id": F.col("entity_id"),
        "anomaly_score": F.bround("anomaly", 3),
        "risk_score": F.bround("risk", 1),
        "risk_level": score_to_level(F.col("risk")),
    }
    is_complete = F.size("missing_fields") == 0
    response_columns = [
        F.when(is_complete, value).alias(name)
        for name, value in response_fields.items()
    ]
    return scored.select(
        "request_id", "received_at", "missing_fields", *response_columns
    )
