"""KPIs and charts for the dashboard overview page. Each requires a single scan of the alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.domain import LEVELS, NORMAL
from gatelens.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    floor_to,
    from_micros,
    to_micros,
)
from gatelens.functions.labels import is_flagged, is_serious
from gatelens.functions.numbers import mean_of_tenths
from gatelens.operators.top import top_n

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Supported timeline granularities and their period lengths.
GRANULARITIES = {
    "D": DAY,
    "6H": 6 * HOUR,
    "H": HOUR,
    "15min": 15 * MINUTE,
    "min": MINUTE,
}


def compute_kpis(
    alerts: DataFrame, detection_metrics: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return a single row of KPIs. "Today" is the date of the latest event, not the wall-clock date.

    ``detection_metrics`` is a single row with the classifier's ``recall`` and ``false_positive_rate``.
    """
    daily_threats = alerts.groupBy(day_of("event_ts").alias("day")).agg(
        F.count_if(is_serious()).alias("threats")
    )
    today_threats = daily_threats.agg(F.coalesce(F.max_by("threats", "day"), F.lit(0)))
    verdict_counts = feedback.groupBy("verdict").agg(F.count("*").alias("n"))
    rates = detection_metrics.select(
        F.struct(F.col("recall").alias("detection_rate"), "false_positive_rate")
    )
    totals = alerts.agg(
        F.count("*").alias("total_events"),
        F.count_distinct("entity_id").alias("total_entities"),
        F.count_if(is_serious()).alias("live_threat_count"),
        mean_of_tenths("risk_score").alias("avg_risk_score"),
    )
    return totals.withColumn("rates", rates.scalar()).select(
        "total_events",
        "total_entities",
        "live_threat_count",
        today_threats.scalar().alias("today_alert_count"),
        "avg_risk_score",
        "rates.*",
        verdict_counts.agg(F.sort_array(F.collect_list(F.struct("verdict", "n"))))
        .scalar()
        .alias("feedback_counts"),
    )


def compute_level_distribution(alerts: DataFrame) -> DataFrame:
    """Return the event count and percentage (rounded half up) per stored risk level, including empty levels."""
    level_counts = [
        F.struct(
            F.lit(level).alias("risk_level"),
            F.count_if(F.col("risk_level") == level).alias("n_events"),
        )
        for level in LEVELS
    ]
    totals = alerts.agg(
        F.array(*level_counts).alias("levels"), F.count("*").alias("total")
    )
    levels = totals.select(F.inline("levels"), "total")
    per_mille = F.expr("(2000 * n_events + total) div greatest(2 * total, 1)")
    return levels.select("risk_level", "n_events", (per_mille / 10).alias("share_pct"))


def get_top_attack_types(alerts: DataFrame, limit: int = 7) -> DataFrame:
    """Return the most frequently predicted attack types across all risk levels."""
    attacks = alerts.filter(F.col("predicted_attack_type") != NORMAL)
    counts = attacks.groupBy("predicted_attack_type").agg(
        F.count("*").alias("n_events")
    )
    ranked = top_n(counts, [F.desc("n_events"), "predicted_attack_type"], limit)
    return ranked.select("predicted_attack_type", "position", "n_events")


def build_heatmap(alerts: DataFrame) -> DataFrame:
    """Return the event count, alert count, mean risk and colour intensity for all 168 hours of the week."""
    metrics = F.struct(
        F.count("*").alias("n_events"),
        F.count_if(is_flagged()).alias("alert_count"),
        mean_of_tenths("risk_score").alias("avg_risk"),
    )
    per_slot = alerts.groupBy(
        (F.weekday("event_ts") * 24 + F.hour("event_ts")).alias("slot")
    ).agg(metrics.alias("cell"))
    week = per_slot.agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "cell"))).alias("cells"),
        F.greatest(F.max("cell.avg_risk"), F.lit(0.0001)).alias("hottest"),
    )
    slot = F.col("slot")

    def get_metric(name: str) -> Column:
        return F.coalesce(F.col("cells")[slot][name], F.lit(0))

    return week.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1)))
    ).select(
        F.get(F.lit(list(WEEKDAYS)), (slot / 24).cast("int")).alias("weekday"),
        (slot % 24).alias("hour"),
        *[
            get_metric(name).alias(name)
            for name in ("n_events", "alert_count", "avg_risk")
        ],
        (get_metric("avg_risk") / F.col("hottest")).alias("intensity"),
    )


def period_aggregates() -> list[Column]:
    """Return the aggregate expressions computed for each timeline period."""
    return [
        F.count("*").alias("total_events"),
        F.count_if(is_flagged()).alias("alerts"),
        F.count_if(is_serious()).alias("live_threats"),
        mean_of_tenths("risk_score").alias("avg_risk"),
    ]


def timeline(alerts: DataFrame, granularities: Sequence[str] = ("D", "H")) -> DataFrame:
    """Return the event count, alert count and mean risk per period, gap-filled from the first event to the last."""
    granularity_structs = [
        F.struct(
            F.lit(name).alias("granularity"), F.lit(GRANULARITIES[name]).alias("step")
        )
        for name in granularities
    ]
    start, step = F.col("start"), F.col("step")
    per_period = (
        alerts.select(to_micros("event_ts").alias("at"), "risk_level", "risk_score")
        .select("*", F.inline(F.array(*granularity_structs)))
        .groupBy("granularity", "step", floor_to(F.col("at"), step).alias("start"))
        .agg(*period_aggregates())
    )
    # Fill gaps: each non-empty period also emits the empty periods up to the next non-empty one.
    # Window partition size is bounded by the number of periods, not the number of events.
    gap_end = (
        F.lead(start).over(Window.partitionBy("granularity").orderBy(start)) - step
    )
    periods = per_period.withColumn("until", F.coalesce(gap_end, start))
    periods = periods.withColumn("period", F.explode(F.sequence(start, "until", step)))
    has_events = F.col("period") == start
    return periods.select(
        "granularity",
        from_micros(F.col("period")).alias("period_start"),
        *[
            F.when(has_events, F.col(name)).otherwise(0).alias(name)
            for name in ("total_events", "alerts")
        ],
        F.when(has_events, F.col("avg_risk")).alias("avg_risk"),
    )
