"""Baseline behaviour profiles for each entity, and detection of events that deviate from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.domain import NORMAL
from gatelens.features.log import with_event_micros, plan_time_slices
from gatelens.functions.clock import day_of
from gatelens.functions.labels import has_failed
from gatelens.operators.lookups import broadcast_if_small

# List-valued profile attributes, mapped to their source event column and maximum length.
PROFILE_LIST_ATTRIBUTES = {
    "home_cities": ("city", 2),
    "ip_pool": ("source_ip", 2),
    "usual_devices": ("device_id", 3),
    "typical_resources": ("resource_accessed", 5),
}

# Single-valued profile attributes, mapped to their source event column.
PREFERENCE_ATTRIBUTES = {
    "preferred_auth": "authentication_method",
    "preferred_browser": "browser",
    "preferred_protocol": "protocol",
}


def build_entity_profiles(events: DataFrame) -> DataFrame:
    """Build a behaviour profile for each entity from its deduplicated events labelled normal."""
    attributes = [column for column, _ in PROFILE_LIST_ATTRIBUTES.values()] + list(
        PREFERENCE_ATTRIBUTES.values()
    )
    normal_events = events.filter(F.col("label") == NORMAL)
    normal_events = normal_events.select(
        "event_id", "entity_id", "event_ts", "session_duration", *attributes
    )
    # With rows partitioned by entity, partial aggregation leaves a few counts per task before any further shuffle.
    deduplicated = plan_time_slices(normal_events).distinct(
        with_event_micros(normal_events)
    )
    profiles = _compute_activity_stats(deduplicated).join(
        _get_most_frequent_values(deduplicated, attributes), "entity_id"
    )
    return profiles.select(
        "entity_id",
        "n_events",
        *PROFILE_LIST_ATTRIBUTES,
        *PREFERENCE_ATTRIBUTES,
        "active_from",
        "active_to",
        "logins_per_day",
        "session_mean",
        "session_sd",
    )


def _get_most_frequent_values(events: DataFrame, attributes: list[str]) -> DataFrame:
    """Return the most frequent values of each attribute per entity, breaking ties by ascending value."""
    values = events.unpivot("entity_id", attributes, "attribute", "value").filter(
        F.col("value").isNotNull()
    )
    frequency_window = Window.partitionBy("entity_id", "attribute").orderBy(
        F.desc("count"), "value"
    )
    top_values = (
        values.groupBy("entity_id", "attribute", "value")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(
            F.col("place")
            <= max(length for _, length in PROFILE_LIST_ATTRIBUTES.values())
        )
    )

    def collect_top_values(attribute: str, length: int) -> Column:
        is_top_value = (F.col("attribute") == attribute) & (F.col("place") <= length)
        return F.sort_array(
            F.collect_list(F.when(is_top_value, F.struct("place", "value")))
        )["value"]

    return top_values.groupBy("entity_id").agg(
        *[
            collect_top_values(attribute, length).alias(name)
            for name, (attribute, length) in PROFILE_LIST_ATTRIBUTES.items()
        ],
        *[
            F.get(collect_top_values(attribute, 1), 0).alias(name)
            for name, attribute in PREFERENCE_ATTRIBUTES.items()
        ],
    )


def _compute_activity_stats(events: DataFrame) -> DataFrame:
    """Compute each entity's active hours (5th to 95th percentile), daily login rate and session duration stats."""
    days = F.datediff(F.max(day_of("event_ts")), F.min(day_of("event_ts"))) + 1
    cumulative_counts = F.expr(
        "array(" + ", ".join(f"count_if(hour <= {hour})" for hour in range(24)) + ")"
    )
    summary = (
        events.withColumn("hour", F.hour("event_ts"))
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("n_events"),
            cumulative_counts.alias("up_to_hour"),
            (F.count("*") / days).alias("logins_per_day"),
            F.avg("session_duration").alias("session_mean"),
            F.stddev_pop("session_duration").alias("session_sd"),
        )
    )

    def get_quantile_hour(twentieths: int) -> Column:
        return F.size(
            F.filter(
                "up_to_hour",
                lambda running_count: 20 * running_count
                < twentieths * F.col("n_events"),
            )
        )

    return summary.withColumns(
        {"active_from": get_quantile_hour(1), "active_to": get_quantile_hour(19)}
    )


def detect_profile_deviations(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the distinct events outside their entity's registered cities, devices, resources or hours.

    A missing value, list or profile does not count as a deviation.
    """

    def is_unlisted(column: str, allowlist_column: str) -> Column:
        return F.coalesce(
            ~F.array_contains(F.array_compact(allowlist_column), F.col(column)),
            F.lit(False),
        )

    hour = F.hour("event_ts")
    start = F.get("active_hours", 0)
    end = F.get("active_hours", 1)
    has_hours = (
        (F.array_size("active_hours") == 2) & start.isNotNull() & end.isNotNull()
    )
    in_active_hours = F.when(start < end, (hour >= start) & (hour < end)).otherwise(
        (hour >= start) | (hour < end)
    )
    flags = {
        "foreign_city": is_unlisted("city", "home_cities"),
        "unknown_device": is_unlisted("device_id", "known_device_ids"),
        "unusual_resource": is_unlisted("resource_accessed", "typical_resources"),
        "outside_hours": F.when(has_hours, ~in_active_hours).otherwise(False),
    }
    output_columns = ["event_id", "entity_id", "event_ts"]
    slices = plan_time_slices(events)
    logins = slices.distinct(
        with_event_micros(
            events.select(*output_columns, "city", "device_id", "resource_accessed")
        )
    )
    logins_with_flags = (
        slices.join(logins, profiles).withColumns(flags).select(*output_columns, *flags)
    )
    return logins_with_flags.filter(F.greatest(*flags))


def summarize_watchlist_access(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count distinct events per entity and watchlisted country, with their share of the entity's total events."""
    logins = events.select(
        "event_id", "entity_id", "country", "event_ts", has_failed().alias("failed")
    )
    deduplicated = plan_time_slices(events).distinct(with_event_micros(logins))
    watched_countries = broadcast_if_small(watchlist).select(
        F.col("country").alias("watched")
    )
    # Unlisted countries share one null group, so each entity has at most one more row than the watchlist.
    per_country = (
        deduplicated.join(
            watched_countries, F.col("country") == F.col("watched"), "left"
        )
        .groupBy("entity_id", F.col("watched").alias("country"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if("failed").alias("failures"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    share = F.col("n_events") / F.sum("n_events").over(Window.partitionBy("entity_id"))
    return per_country.withColumn("share_of_entity", share).filter(
        F.col("country").isNotNull()
    )


def estimate_distinct_counts(events: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct entity, source IP and device counts per date and overall (period ``all``).

    A single scan builds a HyperLogLog sketch per date, with a standard error below 1% at the default
    precision. The daily sketches are merged to cover the whole log.
    """
    source_columns = {
        "entities": "entity_id",
        "source_ips": "source_ip",
        "devices": "device_id",
    }

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision_bits
        )

    daily = events.groupBy(day_of("event_ts").alias("day")).agg(
        *[build_sketch(c).alias(name) for name, c in source_columns.items()]
    )
    overall = daily.agg(
        F.lit("all").alias("period"),
        *[F.hll_union_agg(name).alias(name) for name in source_columns],
    )
    periods = overall.union(daily.withColumn("day", F.col("day").cast("string")))
    return periods.select(
        "period", *[F.hll_sketch_estimate(name).alias(name) for name in source_columns]
    )
