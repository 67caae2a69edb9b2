"""Tests for behavioural features against hand-computed values and a brute-force reference implementation."""

import datetime as dt
import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatelens.domain import FEATURES
from gatelens.features.behaviour import DECIMALS, with_features
from gatelens.features.log import plan_time_slices
from gatelens.features.scaling import Scaler, describe_features
from gatelens.features.sequences import with_zscore_error
from gatelens.sources.schemas import ACCESS_EVENTS
from gatelens.sources.tables import Table
from tests.support import (
    SENSITIVE,
    assert_same_rows,
    at,
    generate_edge_case_log,
    make_event,
    make_df,
    collect_by_key,
)


def place_of(row):
    return row["event_ts"], row["event_id"]


def great_circle_km(origin, destination):
    """Return the great-circle distance in km, computed from the chord length on the unit sphere."""
    if None in (
        origin["latitude"],
        origin["longitude"],
        destination["latitude"],
        destination["longitude"],
    ):
        return 0.0

    def to_unit_vector(row):
        lat = math.radians(row["latitude"])
        lon = math.radians(row["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1.0, math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2)
        )
    )


def reference_event_features(event, history):
    """Compute an event's unrounded features from all earlier events of the same entity."""

    def is_new_value(column):
        return int(all(prior[column] != event[column] for prior in history))

    def filter_recent(events, **lookback):
        return [
            prior
            for prior in events
            if event["event_ts"] - prior["event_ts"] <= dt.timedelta(**lookback)
        ]

    gap_seconds = (
        (event["event_ts"] - history[-1]["event_ts"]).total_seconds()
        if history
        else -1.0
    )
    distance_km = great_circle_km(history[-1], event) if history else 0.0
    speed_kmh = distance_km / max(gap_seconds / 3600, 1e-6)
    durations = [prior["session_duration"] for prior in history[-50:]]
    deviation = 0.0
    if len(durations) > 2:
        deviation = abs(event["session_duration"] - statistics.mean(durations)) / (
            statistics.pstdev(durations) + 1e-6
        )
    failed_logins = sum(
        prior["login_status"] == "failed"
        for prior in filter_recent(history[-200:], hours=1)
    )
    command_counts = Counter(
        event["command_sequence"].split("|") if event["command_sequence"] else []
    )
    is_sensitive = int(event["resource_accessed"] in SENSITIVE)
    prior_sensitive_hits = sum(
        prior["resource_accessed"] in SENSITIVE
        for prior in filter_recent(history, days=7)
    )
    auth_changed = is_new_value("authentication_method") if history else 0
    partial_score = (
        0.05 * min(deviation, 5)
        + 0.2 * is_new_value("device_id")
        + 0.15 * is_new_value("resource_accessed")
    )
    values = [
        event["event_ts"].hour,
        int(event["event_ts"].strftime("%a") in ("Sat", "Sun")),
        int(event["event_ts"].hour not in range(6, 22)),
        distance_km,
        speed_kmh,
        gap_seconds,
        deviation,
        failed_logins,
        is_new_value("device_id"),
        is_new_value("resource_accessed"),
        auth_changed,
        len({prior["resource_accessed"] for prior in history}),
        min(500, len(filter_recent(history, hours=24))),
        is_sensitive,
        min(200, prior_sensitive_hits) + is_sensitive,
        sum(
            n / command_counts.total() * math.log2(command_counts.total() / n)
            for n in command_counts.values()
        ),
        (
            0
            if is_new_value("device_id")
            else min(1, 0.5 + len({prior["device_id"] for prior in history}) / 10)
        ),
        event["ip_reputation_sim"] or 0,
        partial_score
        + 0.15 * min(speed_kmh / 900, 1)
        + 0.1 * auth_changed
        + 0.03 * min(failed_logins, 5),
        int(not history),
        int(event["login_status"] == "failed"),
    ]
    return dict(zip(FEATURES, values))


def expected_features(log):
    events = sorted({row["event_id"]: row for row in log}.values(), key=place_of)
    return {
        event["event_id"]: reference_event_features(
            event,
            [prior for prior in events[:i] if prior["entity_id"] == event["entity_id"]],
        )
        for i, event in enumerate(events)
    }


def assert_features(result_df, expected):
    actual = collect_by_key(result_df)
    assert actual.keys() == expected.keys()
    for event_id, values in expected.items():
        for name, value in values.items():
            actual_value = actual[event_id][name]
            decimals = DECIMALS.get(name, 9)
            assert abs(
                actual_value - value
            ) <= 0.5 * 10**-decimals + 1e-9 + 1e-12 * abs(value), (
                event_id,
                name,
                actual_value,
                value,
            )
            assert name not in DECIMALS or actual_value == round(actual_value, decimals)


@pytest.fixture(scope="module")
def log():
    return generate_edge_case_log(seed=1)


@pytest.fixture(scope="module")
def expected(log):
    return expected_features(log)


def test_features_match_hand_computed_values(spark, catalog):
    new_york = {"latitude": 40.7128, "longitude": -74.0060}
    london = {"latitude": 51.5074, "longitude": -0.1278}
    intruder = {
        "device_id": "phone",
        "authentication_method": "token",
        "command_sequence": "read|read|list|write",
    }
    failed = {"login_status": "failed"}
    payroll = {"resource_accessed": "payroll"}
    rows = [
        make_event(1, at(minutes=0), session_duration=100.0, **new_york),
        make_event(2, at(minutes=30), session_duration=110.0, **failed, **new_york),
        make_event(
            3,
            at(minutes=45),
            session_duration=90.0,
            **failed,
            **payroll,
            **intruder,
            **new_york
        ),
        make_event(
            4,
            at(minutes=75),
            session_duration=400.0,
            command_sequence="read",
            **payroll,
            **london
        ),
    ]
    first, _, third, last = (
        with_features(make_df(spark, rows, ACCESS_EVENTS), catalog)
        .orderBy("event_id")
        .collect()
    )

    assert [first[name] for name in FEATURES] == [
        0,
        0,
        1,
        0,
        0,
        -1,
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0.35,
        1,
        0,
    ]
    assert (
        third.command_entropy,
        third.authentication_change,
        third.device_novelty,
    ) == (1.5, 1, 1)
    continuous_values = [5570.22, 11140.44, 1800, 36.742]
    counts = [2, 0, 0, 0, 2, 3, 1, 2]
    assert [last[name] for name in FEATURES] == [
        1,
        0,
        1,
        *continuous_values,
        *counts,
        0,
        0.7,
        0,
        0.46,
        0,
        0,
    ]


def test_edge_case_log_exercises_feature_limits(expected):
    def get_max(feature):
        return max(values[feature] for values in expected.values())

    assert (get_max("login_freq_24h"), get_max("sensitive_hits_7d")) == (500, 201)
    assert 100 < get_max("failed_login_count_1h") <= 200
    assert (
        get_max("geo_velocity_kmh") > 1e9
        and get_max("session_duration_deviation") > 1e6
    )


def test_features_match_reference_implementation(
    spark, catalog, log, expected, any_slicing
):
    assert_features(
        with_features(make_df(spark, log, ACCESS_EVENTS), catalog), expected
    )


def test_heavily_duplicated_event_is_deduplicated(
    spark, catalog, log, expected, cut_keys
):
    events_df = make_df(spark, log + log[:1] * 600, ACCESS_EVENTS)
    assert plan_time_slices(events_df).has_heavy_ties
    assert_features(with_features(events_df, catalog), expected)


def test_scaler_handles_constant_columns_and_save_load_round_trip(spark, folder):
    df = spark.range(0, 1001, numPartitions=7).select(
        F.lit(0.1).alias("flat"), (F.col("id") % 7).alias("step")
    )
    scaler = Scaler.fit(df, ["flat", "step"])
    scaler.save(folder)

    assert (scaler.means[0], scaler.scales[0]) == (0.1, 1.0)
    assert (scaler.means[1], scaler.scales[1]) == pytest.approx((3, 2))
    assert Scaler.load(folder) == scaler
    assert Scaler.from_statistics(
        describe_features(df, ["flat", "step"])
    ).scales == pytest.approx(scaler.scales)


def test_zscore_error_is_null_without_normal_events(spark, catalog):
    events_df = make_df(
        spark,
        [
            make_event(1, at(hours=1), label=None),
            make_event(2, at(hours=2), label="anomaly"),
        ],
        ACCESS_EVENTS,
    )
    errors_df = with_zscore_error(with_features(events_df, catalog).cache()).select(
        "baseline_error"
    )
    assert_same_rows(errors_df, [{"baseline_error": None}] * 2)
