"""Detailed case views for a small set of alert or entity ids. The id filters are pushed down to the scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.alerts.attribution import with_decoded_factors
from gatelens.alerts.explanations import (
    EXPLANATION_DEFAULTS,
    with_explanation,
    with_playbook,
)
from gatelens.desk.entities import (
    HISTORY_COLUMNS,
    MAX_RECENT_EVENTS,
    get_entity_devices,
    build_entity_summaries,
)
from gatelens.desk.queue import ADVICE_COLUMNS, DETAIL_COLUMNS, get_advice_columns
from gatelens.features.log import with_event_micros, plan_time_slices
from gatelens.operators.lookups import broadcast_if_small


def build_alert_cases(
    alerts: DataFrame,
    event_ids: Sequence[str],
    feedback: DataFrame,
    playbook: DataFrame,
    phrases: DataFrame,
) -> DataFrame:
    """Return one row per matching alert with its details, factors, explanation, advice and verdicts (newest first).

    Stored explanations are used if the alert table has them. Otherwise they are generated from the factors.
    """
    id_filter = F.col("event_id").isin(list(event_ids))
    cases = with_decoded_factors(alerts.filter(id_filter))
    if not get_advice_columns(alerts):
        is_explained = F.size("top_features") > 0
        advice = {
            name: F.when(is_explained, F.col(name)).otherwise(
                EXPLANATION_DEFAULTS[name]
            )
            for name in ADVICE_COLUMNS
        }
        cases = with_playbook(with_explanation(cases, phrases), playbook).withColumns(
            advice
        )

    verdict = F.struct("feedback_id", "verdict", "analyst", "note", "created_at").alias(
        "entry"
    )
    sorted_verdicts = F.sort_array(
        F.collect_list(F.struct("created_at", verdict)), asc=False
    )["entry"]
    verdict_history = (
        feedback.filter(id_filter)
        .groupBy("event_id")
        .agg(sorted_verdicts.alias("verdicts"))
    )
    verdicts = F.coalesce("verdicts", F.array()).alias("verdicts")
    joined = cases.join(verdict_history, "event_id", "left")
    return joined.select(
        "event_id", *DETAIL_COLUMNS, "top_features", *ADVICE_COLUMNS, verdicts
    )


def build_entity_cases(
    alerts: DataFrame, entity_ids: Sequence[str], profiles: DataFrame
) -> DataFrame:
    """Return all scored events for the given entities, with the entity summary and each event's list positions.

    ``position`` is the event's row number in the risk series, and ``recency`` is its row number in the recent
    history. ``device_position`` is the device's rank by first use, set only on the event that first used it.
    """
    id_filter = F.col("entity_id").isin(list(entity_ids))
    events = alerts.filter(id_filter)
    slices = plan_time_slices(events)
    summaries = build_entity_summaries(events, profiles.filter(id_filter))
    devices = get_entity_devices(events, slices).selectExpr(
        "first_event_id AS event_id", "position AS device_position"
    )
    series = slices.number(
        with_event_micros(
            events.select("event_id", "entity_id", *HISTORY_COLUMNS, "anomaly_score")
        ),
        "position",
    )
    recency = F.col("total_events") - F.col("position") + 1
    return (
        series.join(broadcast_if_small(summaries), "entity_id")
        .join(devices, "event_id", "left")
        .select(
            "event_id",
            "entity_id",
            "position",
            F.when(recency <= MAX_RECENT_EVENTS, recency).cast("int").alias("recency"),
            "device_position",
            *HISTORY_COLUMNS,
            "anomaly_score",
            *summaries.columns[1:],
        )
    )
