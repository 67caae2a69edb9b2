"""Post-detection analysis: activity of breached accounts and correlation of alerts into campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.detectors.rules import RuleSet
from gatelens.features.log import (
    EVENT_TIME_US,
    with_event_micros,
    plan_time_slices,
    with_sensitivity,
)
from gatelens.functions.clock import HOUR, floor_to
from gatelens.functions.labels import has_succeeded, is_serious
from gatelens.operators.components import connected_components
from gatelens.operators.history import Lookback, drop_lookback_rows, with_history
from gatelens.operators.slices import Slices
from gatelens.sources.scratch import materialize

_POST_LOGIN_COLUMNS = ("later_events", "later_resources", "later_sensitive")


def detect_breaches(events: DataFrame, rules: RuleSet = RuleSet()) -> DataFrame:
    """Return successful logins within a guessing attack. ``via`` is the attack type; brute force takes precedence."""
    columns = ["event_id", "entity_id", "source_ip", "event_ts"]
    brute_force = (
        rules.brute_force.matches(events)
        .filter(has_succeeded())
        .select(*columns, F.lit(True).alias("forced"))
    )
    credential_stuffing = (
        rules.credential_stuffing.matches(events)
        .filter(has_succeeded())
        .select(*columns, F.lit(False))
    )
    attack_type = F.when(F.bool_or("forced"), "brute_force").otherwise(
        "credential_stuffing"
    )
    return (
        brute_force.union(credential_stuffing)
        .groupBy(*columns)
        .agg(attack_type.alias("via"))
    )


def with_post_login_activity(
    logins: DataFrame, events: DataFrame, catalog: DataFrame, hours: int = 24
) -> DataFrame:
    """Count the entity's events, distinct resources and sensitive accesses in the ``hours`` after each login.

    Uses a sweep line instead of a range join between logins and events. Each event counts towards the
    logins in an interval that ends just before it, so it emits +1 at the interval's start and -1 at its
    end; the running sum at a login is that login's count. For distinct resources, the interval starts no
    earlier than the entity's previous event on the same resource.
    """
    span = hours * HOUR
    logins = materialize(logins)
    nearby_events = materialize(
        with_sensitivity(_filter_events_near_logins(logins, events, span), catalog)
    )
    resource_slices = plan_time_slices(
        nearby_events, ["entity_id", "resource_accessed"]
    )
    accesses = with_history(
        with_event_micros(nearby_events), resource_slices, [Lookback(1)]
    )
    accesses = drop_lookback_rows(
        accesses.withColumn(
            "previous", F.lag(EVENT_TIME_US).over(resource_slices.window())
        )
    )

    def build_delta(time_us: Column, *increments: Column | int) -> Column:
        return F.struct(
            time_us.alias(EVENT_TIME_US),
            *[
                F.lit(value).alias(f"_{name}")
                for name, value in zip(_POST_LOGIN_COLUMNS, increments)
            ],
        )

    event_time = F.col(EVENT_TIME_US)
    sensitive = F.col("sensitive_resource_flag")
    deltas = F.array(
        build_delta(event_time - span, 1, 0, sensitive),
        build_delta(F.greatest(event_time - span, "previous"), 0, 1, 0),
        build_delta(event_time, -1, -1, -sensitive),
    )
    login_rows = with_event_micros(logins).withColumns(
        {
            "_is_login": F.lit(1),
            **{f"_{name}": F.lit(0) for name in _POST_LOGIN_COLUMNS},
        }
    )
    delta_rows = accesses.select(
        "entity_id", "event_id", F.inline(deltas), F.lit(0).alias("_is_login")
    )
    sweep_rows = materialize(
        login_rows.unionByName(delta_rows, allowMissingColumns=True)
    )
    slices = Slices.of(
        sweep_rows, ["entity_id"], [EVENT_TIME_US, "_is_login", "event_id"]
    )
    running_totals = slices.running(
        sweep_rows, sums={name: F.col(f"_{name}") for name in _POST_LOGIN_COLUMNS}
    )
    return running_totals.filter(F.col("_is_login") == 1).select(
        *logins.columns, *_POST_LOGIN_COLUMNS
    )


def _filter_events_near_logins(
    logins: DataFrame, events: DataFrame, span: int
) -> DataFrame:
    """Keep events in the same ``span``-length time bucket as one of their entity's logins, or in the next bucket."""
    period = floor_to(F.col(EVENT_TIME_US), span)
    periods = (
        with_event_micros(logins)
        .select("entity_id", F.explode(F.array(period, period + span)).alias("period"))
        .distinct()
    )
    columns = ["event_id", "entity_id", "event_ts", "resource_accessed"]
    candidates = with_event_micros(events.select(*columns)).withColumn("period", period)
    slices = plan_time_slices(events)
    return slices.join(
        slices.thin_heavy_copies(candidates), periods, "left_semi", also_on=["period"]
    ).select(*columns)


def detect_campaigns(alerts: DataFrame) -> DataFrame:
    """Group entities whose serious alerts share source IPs, directly or transitively.

    A campaign's id is its smallest entity id. Each entity is linked only to the smallest entity (the anchor)
    of each of its IPs, which yields the same connected components as linking all pairs.
    """
    serious_alerts = alerts.filter(is_serious() & F.col("source_ip").isNotNull())
    pairs = materialize(
        serious_alerts.groupBy("source_ip", "entity_id").agg(
            F.count("*").alias("alerts")
        )
    )
    anchors = pairs.groupBy("source_ip").agg(F.min("entity_id").alias("anchor"))
    edges = Slices.of(pairs, ["source_ip"], ["entity_id"]).join(pairs, anchors)
    components = connected_components(edges.select("entity_id", "anchor")).toDF(
        "entity_id", "campaign_id"
    )

    # Count each IP only at its anchor, so a campaign's distinct IP count is a simple sum.
    entities = edges.groupBy("entity_id").agg(
        F.count_if(F.col("entity_id") == F.col("anchor")).alias("addresses"),
        F.sum("alerts").alias("alerts"),
    )
    members = entities.join(components, "entity_id", "left")
    members = materialize(
        members.withColumn("campaign_id", F.coalesce("campaign_id", "entity_id"))
    )
    totals = members.groupBy("campaign_id").agg(
        F.count("*").alias("campaign_entities"),
        F.sum("addresses").alias("campaign_ips"),
        F.sum("alerts").alias("campaign_alerts"),
    )
    joined = Slices.of(members, ["campaign_id"], ["entity_id"]).join(members, totals)
    return joined.select("entity_id", *totals.columns)
