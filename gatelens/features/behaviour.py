"""The 21 behavioural features.

An event's history is the earlier events of its entity, ordered by ``(event_ts, event_id)``, so later events
never change a value. Feature groups can be computed separately or together; computing them together
still shuffles the log only once. Rows are deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatelens.domain import FEATURES
from gatelens.features.log import (
    EVENT_TIME_US,
    with_event_micros,
    plan_time_slices,
    with_sensitivity,
)
from gatelens.functions.clock import DAY, HOUR, SECOND, WEEK, is_off_hours
from gatelens.functions.geo import great_circle_km
from gatelens.functions.labels import has_failed
from gatelens.functions.numbers import as_indicator, fast_bround
from gatelens.functions.text import command_tokens, entropy_bits
from gatelens.operators.history import (
    Lookback,
    distinct_before,
    precomputed_first_seen_columns,
    is_first,
    drop_lookback_rows,
    with_history,
)
from gatelens.operators.payload import pack, unpack
from gatelens.operators.slices import Slices

# Maximum number of prior events that each feature considers.
SESSION_BASELINE_EVENTS = 50
FAILURE_LOOKBACK_EVENTS = 200
LOGIN_COUNT_LIMIT = 500
SENSITIVE_COUNT_LIMIT = 200

MIN_BASELINE_EVENTS = 3

# Faster than any airliner, in km/h.
IMPLAUSIBLE_SPEED_KMH = 900

COORDINATE_COLUMNS = ("latitude", "longitude")

# Columns whose first-seen values are tracked per entity.
NOVELTY_COLUMNS = ("device_id", "resource_accessed", "authentication_method")

# Log columns that the features depend on.
SOURCE_COLUMNS = (
    "event_id",
    "entity_id",
    "event_ts",
    *COORDINATE_COLUMNS,
    *NOVELTY_COLUMNS,
    "session_duration",
    "login_status",
    "command_sequence",
    "ip_reputation_sim",
)

# Signals of the behaviour deviation score, mapped to (weight, saturation value).
DEVIATION_SIGNALS = {
    "session_duration_deviation": (0.25, 5),
    "device_novelty": (0.20, 1),
    "resource_novelty": (0.15, 1),
    "geo_velocity_kmh": (0.15, IMPLAUSIBLE_SPEED_KMH),
    "authentication_change": (0.10, 1),
    "failed_login_count_1h": (0.15, 5),
}

# Decimal places stored per feature. Values are rounded half to even as the last step.
DECIMALS = {
    "geo_distance_from_prev_km": 2,
    "geo_velocity_kmh": 2,
    "time_since_last_login_s": 1,
    "session_duration_deviation": 3,
    "behavior_deviation_score": 4,
}

_EPSILON = 1e-6


class FeatureGroup(NamedTuple):
    """A group of related features.

    ``windowed`` holds plain window functions over the inputs in ``reads``, and ``columns`` holds expressions
    derived from them. They are separate because Spark would re-evaluate a window function for each reference.
    """

    reads: Sequence[str]
    windowed: dict[str, Column]
    columns: dict[str, Column]
    lookbacks: Sequence[Lookback] = ()
    first_seen: Sequence[str] = ()


def previous_event_columns(
    timeline: WindowSpec, *extra_columns: str
) -> dict[str, Column]:
    """Return ``previous_<name>`` lag expressions for the event id, time, coordinates and ``extra_columns``."""
    return {
        f"previous_{name}": F.lag(name).over(timeline)
        for name in ("event_id", EVENT_TIME_US, *COORDINATE_COLUMNS, *extra_columns)
    }


def distance_from_previous_km() -> Column:
    """Return the distance from the previous event, or null if there is none or a coordinate is missing.

    Requires :func:`previous_event_columns`.
    """
    return great_circle_km(
        *[
            F.col(prefix + name)
            for prefix in ("previous_", "")
            for name in COORDINATE_COLUMNS
        ]
    )


def seconds_since_previous() -> Column:
    """Return seconds since the previous event, or null if there is none. Requires :func:`previous_event_columns`."""
    return (F.col(EVENT_TIME_US) - F.col(f"previous_{EVENT_TIME_US}")) / SECOND


def travel(timeline: WindowSpec) -> FeatureGroup:
    """Build features for the time, distance and implied speed since the previous event."""
    seconds = seconds_since_previous()
    distance = F.coalesce(distance_from_previous_km(), F.lit(0.0))
    columns = {
        "previous_event_id": F.col("previous_event_id"),
        "time_since_last_login_s": F.coalesce(seconds, F.lit(-1.0)),
        "geo_distance_from_prev_km": distance,
        "geo_velocity_kmh": distance / F.greatest(seconds / 3600, F.lit(_EPSILON)),
    }
    return FeatureGroup(
        COORDINATE_COLUMNS, previous_event_columns(timeline), columns, [Lookback(1)]
    )


def novelty(timeline: WindowSpec) -> FeatureGroup:
    """Build features based on first-seen devices, resources and authentication methods."""
    windowed = {
        "_devices": distinct_before("device_id", timeline),
        "_resources": distinct_before("resource_accessed", timeline),
    }
    has_history = F.col("_resources") > 0
    trust_score = F.least(F.col("_devices") + 5, F.lit(10)) / 10
    columns = {
        "cold_start": as_indicator(~has_history),
        "device_novelty": as_indicator(is_first("device_id")),
        "resource_novelty": as_indicator(is_first("resource_accessed")),
        "authentication_change": as_indicator(
            has_history & is_first("authentication_method")
        ),
        "unique_resource_count": F.col("_resources"),
        "device_trust_score": F.when(is_first("device_id"), 0.0).otherwise(trust_score),
    }
    return FeatureGroup(NOVELTY_COLUMNS, windowed, columns, first_seen=NOVELTY_COLUMNS)


def precomputed_novelty(timeline: WindowSpec) -> FeatureGroup:
    """Like :func:`novelty`, for events already annotated by ``with_precomputed_first_seen``."""
    return novelty(timeline)._replace(
        reads=precomputed_first_seen_columns(NOVELTY_COLUMNS), first_seen=()
    )


def sessions(timeline: WindowSpec) -> FeatureGroup:
    """Build the absolute z-score of the session duration against the entity's recent sessions."""
    baseline_window = timeline.rowsBetween(-SESSION_BASELINE_EVENTS, -1)
    duration = F.col("session_duration")
    windowed = {
        "_place": F.row_number().over(timeline),
        "_spread": F.stddev_pop(duration).over(baseline_window),
        "_durations": F.sum(duration).over(baseline_window),
        "_last_duration": F.lag(duration).over(timeline),
    }
    baseline_size = F.least(F.col("_place") - 1, F.lit(SESSION_BASELINE_EVENTS)).cast(
        "long"
    )
    stddev = F.col("_spread")
    # Use the exact value as the mean of a constant baseline, since dividing by epsilon would amplify rounding error.
    mean = F.when(stddev == 0, F.col("_last_duration")).otherwise(
        F.col("_durations") / baseline_size
    )
    deviation = F.when(
        baseline_size >= MIN_BASELINE_EVENTS,
        F.abs(duration - mean) / (stddev + _EPSILON),
    ).otherwise(0.0)
    columns = {"baseline_size": baseline_size, "session_duration_deviation": deviation}
    return FeatureGroup(
        ["session_duration"], windowed, columns, [Lookback(SESSION_BASELINE_EVENTS)]
    )


def activity(timeline: WindowSpec) -> FeatureGroup:
    """Build rolling counts of failures, logins and sensitive accesses. Requires ``sensitive_resource_flag``.

    Each count is the difference of two running counts. A sliding range frame would be re-aggregated
    for every row, which takes quadratic time during a login spike.
    """

    def preceding_rows(min_offset: int) -> WindowSpec:
        return timeline.rowsBetween(Window.unboundedPreceding, -min_offset)

    def older_than(interval_us: int) -> WindowSpec:
        return timeline.orderBy(EVENT_TIME_US).rangeBetween(
            Window.unboundedPreceding, -interval_us - 1
        )

    sensitive_flag = F.col("sensitive_resource_flag")
    failure_count = F.count_if(has_failed())
    sensitive_count = F.count_if(sensitive_flag == 1)
    windowed = {
        "_place": F.row_number().over(timeline),
        "_failures": failure_count.over(preceding_rows(1)),
        "_far_failures": failure_count.over(
            preceding_rows(FAILURE_LOOKBACK_EVENTS + 1)
        ),
        "_hits": sensitive_count.over(preceding_rows(1)),
        "_old_failures": failure_count.over(older_than(HOUR)),
        "_old_logins": F.count("*").over(older_than(DAY)),
        "_old_hits": sensitive_count.over(older_than(WEEK)),
    }
    columns = {
        "failed_login_count_1h": F.col("_failures")
        - F.greatest("_old_failures", "_far_failures"),
        "login_freq_24h": F.least(
            F.col("_place") - 1 - F.col("_old_logins"), F.lit(LOGIN_COUNT_LIMIT)
        ),
        "sensitive_hits_7d": F.least(
            F.col("_hits") - F.col("_old_hits"), F.lit(SENSITIVE_COUNT_LIMIT)
        )
        + sensitive_flag,
    }
    lookbacks = [
        Lookback(LOGIN_COUNT_LIMIT),
        Lookback(SENSITIVE_COUNT_LIMIT, among=sensitive_flag == 1),
    ]
    return FeatureGroup(
        ["login_status", "sensitive_resource_flag"], windowed, columns, lookbacks
    )


def measure(
    events: DataFrame,
    group_builder: Callable[[WindowSpec], FeatureGroup],
    passthrough_columns: Sequence[str] = (),
    slices: Slices | None = None,
) -> DataFrame:
    """Compute one feature group per distinct event, keeping the event id, entity id and ``passthrough_columns``."""
    features = _round_features(_apply_feature_groups(events, [group_builder], slices))
    return features.select(
        "event_id",
        "entity_id",
        *passthrough_columns,
        *features.columns[len(events.columns) :],
    )


def with_command_entropy(events: DataFrame) -> DataFrame:
    """Add ``command_entropy``, the only feature that reads ``command_sequence``. It needs no history."""
    tokenized = events.withColumn("_tokens", command_tokens(F.col("command_sequence")))
    return tokenized.withColumn("command_entropy", entropy_bits(F.col("_tokens"))).drop(
        "_tokens"
    )


def with_features(
    events: DataFrame, catalog: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Deduplicate events and append the 21 features to their columns.

    To reduce shuffle size, callers can apply :func:`with_command_entropy` first and drop ``command_sequence``.
    """
    return compute_features_from_enriched(
        with_sensitivity(events, catalog), slices or plan_time_slices(events)
    )


def compute_features_from_enriched(
    events: DataFrame,
    slices: Slices | None = None,
    novelty_builder: Callable[[WindowSpec], FeatureGroup] = novelty,
) -> DataFrame:
    """Like :func:`with_features`, for events that already have ``sensitive_resource_flag``."""
    features = _apply_feature_groups(
        events, [travel, novelty_builder, sessions, activity], slices
    )
    weighted_signals = [
        weight * F.least(F.col(name) / saturation, F.lit(1))
        for name, (weight, saturation) in DEVIATION_SIGNALS.items()
    ]
    if "command_sequence" in events.columns:
        features = with_command_entropy(features)
    all_features = features.withColumns(
        {
            "hour_of_login": F.hour("event_ts"),
            "is_weekend": as_indicator(F.weekday("event_ts") >= 5),
            "off_hours": as_indicator(is_off_hours("event_ts")),
            "ip_reputation_score": F.coalesce("ip_reputation_sim", F.lit(0.0)),
            "login_failed": as_indicator(has_failed()),
            "behavior_deviation_score": sum(weighted_signals[1:], weighted_signals[0]),
        }
    )
    return _round_features(all_features).select(
        *[name for name in events.columns if name not in FEATURES], *FEATURES
    )


def _apply_feature_groups(
    events: DataFrame,
    group_builders: Sequence[Callable[[WindowSpec], FeatureGroup]],
    slices: Slices | None,
) -> DataFrame:
    slices = slices or plan_time_slices(events)
    groups = [build(slices.window()) for build in group_builders]
    lookbacks = [lookback for group in groups for lookback in group.lookbacks]
    first_seen = [column for group in groups for column in group.first_seen]
    windowed = {
        name: column for group in groups for name, column in group.windowed.items()
    }
    columns = {
        name: column for group in groups for name, column in group.columns.items()
    }
    required_columns = [
        *slices.keys,
        *slices.order,
        *[name for group in groups for name in group.reads],
    ]
    history = with_history(
        pack(with_event_micros(events), required_columns), slices, lookbacks, first_seen
    )
    return (
        unpack(drop_lookback_rows(history.withColumns(windowed)))
        .withColumns(columns)
        .select(*events.columns, *columns)
    )


def _round_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: fast_bround(name, decimals)
            for name, decimals in DECIMALS.items()
            if name in df.columns
        }
    )
