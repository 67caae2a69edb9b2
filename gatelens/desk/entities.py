"""Entity list and detail views. Each view covers all entities; filter the input to get a single entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.features.log import with_event_micros, plan_time_slices
from gatelens.functions.labels import is_flagged, score_to_level
from gatelens.functions.numbers import mean_of_tenths
from gatelens.operators.slices import Slices
from gatelens.operators.top import top_n
from gatelens.sources.profiles import fill_null_lists

MAX_RECENT_EVENTS = 200

HISTORY_COLUMNS = (
    "event_ts",
    "source_ip",
    "country",
    "city",
    "latitude",
    "longitude",
    "resource_accessed",
    "device_id",
    "operating_system",
    "risk_score",
    "risk_level",
    "predicted_attack_type",
    "login_status",
)


def _totals(alerts: DataFrame, typed_rows_only: bool) -> DataFrame:
    """Aggregate counts and risk scores per entity.

    ``entity_type`` comes from the earliest event, skipping null types if ``typed_rows_only`` is set.
    """
    type_by_time = F.struct("event_ts", "event_id", "entity_type")
    if typed_rows_only:
        type_by_time = F.when(F.col("entity_type").isNotNull(), type_by_time)
    return alerts.groupBy("entity_id").agg(
        F.min(type_by_time)["entity_type"].alias("entity_type"),
        F.count("*").alias("n_events"),
        F.count_if(is_flagged()).alias("n_alerts"),
        F.max("risk_score").alias("max_risk"),
        mean_of_tenths("risk_score").alias("avg_risk"),
    )


def get_top_risk_entities(
    alerts: DataFrame, search: str = "", limit: int = 200, literal: bool = False
) -> DataFrame:
    """Return the top entities by maximum risk score.

    ``search`` is a regular expression, or plain text if ``literal`` is set. It is lowercased and
    can match anywhere in the lowercased entity id.
    """
    if search:
        lowercase_id = F.lower("entity_id")
        alerts = alerts.filter(
            lowercase_id.contains(search.lower())
            if literal
            else lowercase_id.rlike(search.lower())
        )
    totals = _totals(alerts, typed_rows_only=True)
    ranked = top_n(totals, [F.desc("max_risk"), "entity_id"], limit)
    return ranked.select(
        "entity_id",
        "position",
        *totals.columns[1:],
        score_to_level(F.col("max_risk")).alias("peak_level"),
    )


def build_entity_summaries(alerts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return risk aggregates and the registered profile, if any, for each entity with scored events."""
    registered = profiles.withColumnRenamed(
        "entity_type", "registered_type"
    ).withColumn("registered", F.lit(True))
    summaries = _totals(alerts, typed_rows_only=False).join(
        registered, "entity_id", "left"
    )
    return fill_null_lists(summaries).select(
        "entity_id",
        F.col("registered").isNotNull().alias("has_profile"),
        F.coalesce("registered_type", "entity_type").alias("entity_type"),
        "home_cities",
        "typical_resources",
        "known_device_ids",
        F.col("n_events").alias("total_events"),
        F.col("n_alerts").alias("total_alerts"),
        F.col("max_risk").alias("max_risk_score"),
        F.col("avg_risk").alias("avg_risk_score"),
    )


def get_recent_history(alerts: DataFrame, limit: int = MAX_RECENT_EVENTS) -> DataFrame:
    """Return the latest events for each entity; ``recency`` is 1 for the newest."""
    latest = plan_time_slices(alerts).head(
        with_event_micros(alerts), limit, "recency", descending=True
    )
    return latest.select("event_id", "entity_id", "recency", *HISTORY_COLUMNS)


def get_entity_devices(alerts: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Return each entity's distinct (device, operating system) pairs, numbered in order of first use."""
    grouped = alerts.groupBy("entity_id", "device_id", "operating_system")
    first_events = (
        grouped.agg(F.min(F.struct("event_ts", "event_id")).alias("first"))
        .select("*", "first.*")
        .drop("first")
    )
    return (
        (slices or plan_time_slices(alerts))
        .number(with_event_micros(first_events), "position")
        .select(
            "entity_id",
            "position",
            "device_id",
            "operating_system",
            F.col("event_ts").alias("first_seen"),
            F.col("event_id").alias("first_event_id"),
        )
    )


def build_risk_series(alerts: DataFrame) -> DataFrame:
    """Return each entity's full risk time series, with events numbered chronologically and no length limit."""
    numbered = plan_time_slices(alerts).number(with_event_micros(alerts), "position")
    return numbered.select(
        "entity_id", "position", "event_id", "event_ts", "risk_score", "anomaly_score"
    )
