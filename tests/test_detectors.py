"""Detector tests with inputs just inside and just outside each threshold."""

import datetime as dt

import pytest

from gatelens.detectors.aftermath import (
    detect_breaches,
    detect_campaigns,
    with_post_login_activity,
)
from gatelens.detectors.guessing import (
    BruteForce,
    CredentialStuffing,
    SlowCredentialStuffing,
)
from gatelens.detectors.profiles import (
    estimate_distinct_counts,
    detect_profile_deviations,
)
from gatelens.detectors.reach import InsiderDrift, LateralMovement, LowAndSlow
from gatelens.detectors.takeover import DeviceSpoofing, ImpossibleTravel
from gatelens.sources import schemas
from gatelens.sources.inputs import read_input
from tests.support import make_alert, at, make_event, make_df, collect_by_key, run_sql


def make_duplicated_log_df(spark, *groups):
    """Build an access log DataFrame from groups of ``(timestamp, fields)``, with every row duplicated."""
    entries = [entry for group in groups for entry in group]
    rows = [
        make_event(i, event_ts, **fields)
        for i, (event_ts, fields) in enumerate(entries)
    ]
    return make_df(spark, rows * 2, schemas.ACCESS_EVENTS)


def make_login_attempts(entity, gap_seconds, outcomes, **fields):
    statuses = {"f": "failed", "s": "success", "?": None}
    return [
        (
            at(seconds=gap_seconds * i),
            {"entity_id": entity, "login_status": statuses[outcome], **fields},
        )
        for i, outcome in enumerate(outcomes)
    ]


def test_brute_force_thresholds(spark):
    log_df = make_duplicated_log_df(
        spark,
        make_login_attempts("caught", 20, "fffff??s"),
        make_login_attempts("too slow", 20.000001, "ffffffff"),
        make_login_attempts("too short", 1, "fffffff"),
        make_login_attempts("only half", 1, "ffff???s"),
        make_login_attempts("no address", 1, "ffffffff", source_ip=None),
    )
    (finding,) = BruteForce().findings(log_df).collect()

    assert tuple(finding) == ("caught", "192.0.2.1", at(), at(seconds=140), 8, 5, True)
    assert set(
        collect_by_key(BruteForce(min_attempts=7).findings(log_df), "entity_id")
    ) == {"caught", "too short"}


def test_credential_stuffing_thresholds(spark, any_slicing):
    def make_stuffing_attempts(ip, num_targets, gap_seconds):
        return [
            (
                at(seconds=gap_seconds * i),
                {
                    "source_ip": ip,
                    "entity_id": f"user-{i % num_targets}",
                    "login_status": status,
                },
            )
            for i, status in enumerate(["success", "failed", "failed"] * 10)
        ]

    log_df = make_duplicated_log_df(
        spark,
        make_stuffing_attempts("192.0.2.1", 15, 8),
        make_stuffing_attempts("192.0.2.2", 14, 1),
        make_stuffing_attempts("192.0.2.3", 30, 8.5),
    )
    assert [tuple(row) for row in CredentialStuffing().findings(log_df).collect()] == [
        ("192.0.2.1", at(), at(seconds=232), 30, 20, 15, 5)
    ]


def test_impossible_travel_requires_coordinates_on_consecutive_events(spark):
    def make_travel_events(entity, *waypoints):
        return [
            (at(minutes=m), {"entity_id": entity, "latitude": 0.0, "longitude": lon})
            for m, lon in waypoints
        ]

    log_df = make_duplicated_log_df(
        spark,
        make_travel_events("in time", (0, 0.0), (90, 36.0)),
        make_travel_events("at once", (0, 0.0), (0, 170.0)),
        make_travel_events("too late", (0, 0.0), (90.001, 170.0)),
        make_travel_events("too near", (0, 0.0), (1, 35.9)),
        make_travel_events("unknown stop", (0, 0.0), (1, None), (2, 170.0)),
    )
    assert set(collect_by_key(ImpossibleTravel().findings(log_df), "entity_id")) == {
        "in time",
        "at once",
    }


def test_device_spoofing_requires_new_device_and_new_os(spark):
    device_os_pairs = [
        ("a", "x"),
        (None, None),
        ("b", "x"),
        ("a", "y"),
        ("c", None),
        ("c", "z"),
        ("d", "w"),
        ("d", "w"),
    ]
    log_df = make_duplicated_log_df(
        spark,
        [
            (at(hours=i), {"device_id": device, "operating_system": os_name})
            for i, (device, os_name) in enumerate(device_os_pairs)
        ],
    )
    (finding,) = DeviceSpoofing().findings(log_df).collect()
    assert (finding.event_id, finding.known_devices, finding.known_systems) == (
        "e00006",
        3,
        3,
    )


def test_lateral_movement_is_not_extended_by_known_resources(spark):
    accesses = [
        (0, "e"),
        (15, "d"),
        (20, "e"),
        (30, "c"),
        (45, "b"),
        (60, "a"),
        (70, "a"),
        (80, "f"),
    ]
    log_df = make_duplicated_log_df(
        spark,
        [
            (at(minutes=minutes), {"resource_accessed": resource})
            for minutes, resource in accesses
        ],
    )
    (finding,) = LateralMovement().findings(log_df).collect()
    assert (finding.end_ts, finding.resources) == (
        at(minutes=60),
        ["e", "d", "c", "b", "a"],
    )


def test_low_and_slow_requires_non_decreasing_counts(spark, catalog):
    def make_nightly_events(entity, counts_by_day, hour=23):
        fields = {"entity_id": entity, "resource_accessed": "vault"}
        return [
            (at(days=day, hours=hour, minutes=i), fields)
            for day, count in counts_by_day.items()
            for i in range(count)
        ]

    log_df = make_duplicated_log_df(
        spark,
        make_nightly_events("steady", {0: 1, 2: 1, 5: 2, 9: 2}),
        make_nightly_events("falling", {0: 1, 2: 2, 5: 1, 9: 2}),
        make_nightly_events("too sparse", {0: 1, 2: 1, 5: 1, 10: 1}),
        make_nightly_events("early riser", {0: 1, 1: 1, 2: 1, 3: 1}, hour=5),
    )
    (finding,) = LowAndSlow().findings(log_df, catalog).collect()
    assert tuple(finding) == ("steady", dt.date(2025, 3, 12), 4, [1, 1, 2, 2], 6)


def test_insider_drift_ignores_first_week(spark):
    def make_new_resource_events(entity, days):
        return [
            (at(days=day), {"entity_id": entity, "resource_accessed": f"r{i}"})
            for i, day in enumerate(days)
        ]

    log_df = make_duplicated_log_df(
        spark,
        make_new_resource_events("drifting", [0, 1, 6, 7, 21, 42, 48]),
        make_new_resource_events("newcomer", [0, 7, 14]),
        make_new_resource_events("too sparse", [0, 7, 21, 49]),
    )
    (finding,) = InsiderDrift().findings(log_df).collect()
    assert tuple(finding) == ("drifting", dt.date(2025, 4, 14), 3, [1, 1, 2], 4)


def test_post_login_activity_is_strictly_after_login_and_within_one_day(spark, catalog):
    accesses = [
        (7, "vault"),
        (3600, "mail"),
        (7200, "vault"),
        (86407, "mail"),
        (86407.000001, "payroll"),
    ]
    post_login_events = [
        (at(seconds=seconds), {"resource_accessed": resource, "source_ip": None})
        for seconds, resource in accesses
    ]
    log_df = make_duplicated_log_df(
        spark,
        make_login_attempts("ann", 1, "fffffffs"),
        post_login_events,
        make_login_attempts("bo", 1, "fffffffs"),
    )

    breaches = collect_by_key(
        with_post_login_activity(detect_breaches(log_df), log_df, catalog), "entity_id"
    )
    assert list(breaches["ann"].values())[4:] == ["brute_force", 3, 2, 1]
    assert list(breaches["bo"].values())[4:] == ["brute_force", 0, 0, 0]


def test_campaigns_link_only_high_and_critical_alerts(spark):
    edges = [
        ("d", "1", "High"),
        ("c", "1", "High"),
        ("c", "2", "Critical"),
        ("b", "2", "High"),
        ("b", "2", "High"),
    ]
    edges += [("a", "2", "Medium"), ("a", "3", "High"), ("e", None, "High")]
    rows = [
        make_alert(i, at(), 70.0, level, entity_id=entity, source_ip=ip)
        for i, (entity, ip, level) in enumerate(edges)
    ]
    campaigns = {
        row[0]: row[1:]
        for row in detect_campaigns(
            make_df(spark, rows, schemas.ALERT_ARCHIVE)
        ).collect()
    }
    assert campaigns == {"a": ("a", 1, 1, 1)} | dict.fromkeys("bcd", ("b", 3, 2, 5))


def test_profile_deviations_treat_null_as_unknown_and_empty_as_no_match(spark):
    profiles = {
        "unknown": {"active_hours": [9, None]},
        "nothing": {"home_cities": [None], "known_device_ids": []},
        "night shift": {"active_hours": [22, 6], "home_cities": ["Ayr"]},
        "day shift": {"active_hours": [9, 23]},
        "always": {"active_hours": [4, 4]},
    }
    log_df = make_duplicated_log_df(
        spark,
        [
            (at(hours=23), {"entity_id": entity, "city": "Ayr"})
            for entity in [*profiles, "no profile"]
        ],
    )
    profiles_df = make_df(
        spark,
        [{"entity_id": entity, **fields} for entity, fields in profiles.items()],
        schemas.ENTITY_PROFILES,
    )
    deviations = {
        row.entity_id: row[3:]
        for row in detect_profile_deviations(log_df, profiles_df).collect()
    }
    assert deviations == {
        "nothing": (True, True, False, False),
        "day shift": (False, False, False, True),
    }


def test_approx_distinct_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_rows = run_sql(
        """SELECT coalesce(day, 'all') AS period, count(DISTINCT entity_id) AS entities,
            count(DISTINCT source_ip) AS source_ips, count(DISTINCT device_id) AS devices
        FROM (SELECT *, event_ts::DATE::VARCHAR AS day FROM access_events) GROUP BY ROLLUP (day)""",
        data_dir,
    )
    estimates = collect_by_key(
        estimate_distinct_counts(read_input(spark, data_dir, "access_events")), "period"
    )

    assert len(estimates) == len(exact_rows)
    for period, *counts in map(dict.values, exact_rows):
        assert list(estimates[period].values())[1:] == pytest.approx(counts, rel=0.03)


def test_slow_credential_stuffing_is_detected_within_its_window(spark):
    # The first 15 attempts span exactly one day. The second attempt falls 1 microsecond outside the 16th's window.
    timestamps = [
        *[at(minutes=100 * i) for i in range(14)],
        at(days=1),
        at(days=1, minutes=100, microseconds=1),
    ]
    attempts = [
        (event_ts, {"entity_id": f"user-{i}", "login_status": "failed"})
        for i, event_ts in enumerate(timestamps)
    ]
    log_df = make_duplicated_log_df(spark, attempts, [(at(), {"source_ip": None})])
    measurements = (
        SlowCredentialStuffing().measure(log_df).orderBy("event_id").collect()
    )

    assert [row.targeted_entities for row in measurements] == [*range(1, 16), 14]
    assert [row.event_id for row in measurements if row.suspected] == ["e00014"]
    assert CredentialStuffing().findings(log_df).isEmpty()
