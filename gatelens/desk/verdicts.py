"""Analyst verdicts: submission validation, verdict history and alert precision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.domain import VERDICTS
from gatelens.functions.clock import to_micros
from gatelens.functions.labels import is_flagged
from gatelens.functions.strict_json import decode_object, string_value
from gatelens.operators.slices import Slices
from gatelens.operators.top import newest

# Optional submission keys and the defaults used when they are absent.
FEEDBACK_DEFAULTS = {"analyst": "anonymous", "note": ""}


def validate_submissions(requests: DataFrame) -> DataFrame:
    """Decode each request body and set a rejection ``reason`` on invalid submissions."""
    body = F.col("fields")

    def get_or_default(key: str) -> Column:
        return F.when(body[key].isNull(), FEEDBACK_DEFAULTS[key]).otherwise(
            string_value(body[key])
        )

    fields = decode_object(F.col("body"), ["event_id", "verdict", *FEEDBACK_DEFAULTS])
    values = {key: string_value(body[key]) for key in ("event_id", "verdict")}
    values |= {key: get_or_default(key) for key in FEEDBACK_DEFAULTS}
    reason = (
        F.when(body.isNull(), "malformed_body")
        .when(F.coalesce("event_id", F.lit("")) == "", "missing_event_id")
        .when(
            F.col("verdict").isNull() | ~F.col("verdict").isin(*VERDICTS),
            "unknown_verdict",
        )
    )
    # The explode blocks predicate pushdown; otherwise each pushed filter would decode the body again.
    decoded = requests.withColumn("fields", F.explode(F.array(fields)))
    return decoded.withColumns(values).withColumn("reason", reason).drop("fields")


def filter_valid_submissions(submissions: DataFrame) -> DataFrame:
    """Return the valid rows from the output of :func:`validate_submissions`."""
    valid = submissions.filter(F.col("reason").isNull())
    return valid.select(
        "request_id", "event_id", "verdict", *FEEDBACK_DEFAULTS, "received_at"
    )


def rejected(submissions: DataFrame) -> DataFrame:
    """Return the submissions that failed validation, with their raw body and rejection reason."""
    return submissions.filter(F.col("reason").isNotNull()).select(
        "request_id", "received_at", "body", "reason"
    )


def history(feedback: DataFrame) -> DataFrame:
    """Return every verdict with its ``recency`` rank within its event and that event's verdict count."""
    timestamped = feedback.withColumn("_created_us", to_micros("created_at"))
    slices = Slices.of(timestamped, ["event_id"], ["_created_us", "feedback_id"])
    counts = feedback.groupBy("event_id").agg(F.count("*").alias("n_verdicts"))
    ranked = slices.join(
        slices.number(slices.tag(timestamped), "recency", descending=True), counts
    )
    return ranked.select(
        "feedback_id",
        "event_id",
        "recency",
        "n_verdicts",
        "verdict",
        *FEEDBACK_DEFAULTS,
        "created_at",
    )


def with_latest_verdict(alerts: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return flagged alerts with their latest verdict and a ``disputed`` flag for conflicting verdicts."""
    verdict = F.col("verdict")
    latest = newest(
        feedback.drop("note"),
        ["event_id"],
        ["created_at", "feedback_id"],
        n_verdicts=F.count("*"),
        disputed=F.bool_or(verdict == "true_positive")
        & F.bool_or(verdict == "false_positive"),
    )
    return (
        alerts.filter(is_flagged())
        .join(latest, "event_id", "left")
        .fillna({"n_verdicts": 0, "disputed": False})
    )


def compute_precision_by_type(alerts: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute precision per predicted attack type and risk level, over alerts marked true or false positive."""
    true_positives, false_positives = (
        F.count_if(F.col("verdict") == name)
        for name in ("true_positive", "false_positive")
    )
    return (
        with_latest_verdict(alerts, feedback)
        .groupBy("predicted_attack_type", "risk_level")
        .agg(
            F.count("*").alias("n_alerts"),
            F.count("verdict").alias("reviewed"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
        )
    )
