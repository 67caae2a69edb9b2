"""Query tests on small synthetic tables with hand-computed results, covering ties, nulls and boundary values."""

import json

import pytest

from gatelens.cli import discover_queries
from gatelens.sources import schemas
from tests.support import make_alert, at, write_data_folder, make_event, rows_of

QUERIES = discover_queries()
UP, DOWN = "increases risk", "decreases risk"


def make_factors_json(*entries):
    return json.dumps(
        [
            dict(zip(("feature", "contribution_pct", "direction"), entry))
            for entry in entries
        ]
    )


def output(event_id, raw_score, label, attack_type, **fields):
    row = dict.fromkeys(schemas.SCHEMAS_BY_TABLE["model_outputs"].names, 0)
    row |= {
        "event_id": event_id,
        "entity_id": "ann",
        "event_ts": at(),
        "label": label,
        "attack_type": attack_type,
    }
    return (
        row
        | {
            "reconstruction_error": raw_score,
            "isolation_score": raw_score,
            "device_trust_score": 1,
        }
        | fields
    )


BRUTE_FORCE_FIELDS = {"predicted_attack_type": "brute_force"}
ALERTS = [
    make_alert(
        1,
        at(hours=1),
        40.0,
        "Low",
        device_id="a",
        top_features_json=make_factors_json(("off_hours", 10.1, DOWN)),
    ),
    make_alert(
        2,
        at(hours=1),
        40.1,
        "Medium",
        entity_type="user",
        top_features_json='[{"feature": "cut',
        **BRUTE_FORCE_FIELDS,
    ),
    make_alert(
        3,
        at(hours=23.99),
        70.0,
        "High",
        device_id="a",
        predicted_attack_type="zero_day",
    ),
    make_alert(
        4,
        at(days=1),
        70.0,
        "High",
        entity_id="Ann",
        entity_type="user",
        city="Oslo",
        **BRUTE_FORCE_FIELDS,
    )
    | {
        "top_features_json": make_factors_json(
            ("off_hours", 20.0, UP), ("embed_1", 30.1, UP)
        )
    },
    make_alert(
        5,
        at(days=1),
        70.0,
        "High",
        device_id="a",
        operating_system="os",
        predicted_attack_type="insider_drift",
    ),
]
FEEDBACK = [
    dict(zip(("feedback_id", "event_id", "verdict", "analyst", "created_at"), row))
    for row in [
        (1, "e00004", "false_positive", "kim", at(days=3)),
        (2, "e00004", "true_positive", None, at(days=3)),
        (3, "e00004", "ignore", "lee", at(days=2)),
        (4, "e00002", "ignore", "kim", at(days=2)),
        (5, "E00003", "true_positive", "kim", at(days=2)),
    ]
]
ALL_SIGNALS = dict.fromkeys(
    ["authentication_change", "device_novelty", "cold_start", "resource_novelty"], 1
)
ALL_SIGNALS |= {
    "sensitive_resource_flag": 1,
    "geo_velocity_kmh": 900,
    "failed_login_count_1h": 5,
}
OUTPUTS = [
    output(
        "a",
        4,
        "anomaly",
        "brute_force",
        p_brute_force=1,
        device_trust_score=0,
        **ALL_SIGNALS,
    ),
    output("b", 2, "anomaly", "insider_drift", p_normal=0.5, p_insider_drift=0.5),
    output("c", 2, "normal", "none", p_normal=0.5, p_insider_drift=0.5),
    output("d", 1, None, None, p_normal=1),
]
DEVICE_SPOOFING_FIELDS = {
    "device_id": "Phone",
    "operating_system": "os-2",
    "label": "anomaly",
    "attack_type": "device_spoofing",
}
EVENTS = [
    make_event(1, at(), city="Oslo", latitude=1.0),
    make_event(
        2,
        at(seconds=10),
        label=None,
        attack_type=None,
        country="XA",
        session_duration=5.0,
    ),
    *[
        make_event(
            3,
            at(seconds=20),
            country="XA",
            login_status="failed",
            **DEVICE_SPOOFING_FIELDS,
        )
    ]
    * 2,
    make_event(4, at(), entity_id="bo", device_id=None, source_ip=None, country="xa"),
]
TABLES = {
    "alert_archive": ALERTS,
    "analyst_feedback": FEEDBACK,
    "model_outputs": OUTPUTS,
    "access_events": EVENTS,
    "entity_profiles": [
        {"entity_id": "ann", "home_cities": ["Oslo", "Bern"]},
        {"entity_id": "idle"},
    ],
    "country_watchlist": [{"country": "XA"}],
    "feature_phrases": [{"feature": "off_hours", "phrase": "a login at night"}],
    "attack_playbook": [
        {
            "attack_type": "brute_force",
            "mitre_tactic": "t",
            "mitre_technique": "q",
            "recommended_response": "Lock.",
        }
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture
def result(spark, data_dir):
    """Provide a query runner that returns the selected columns (default: all) as tuples, sorted by the first two."""

    def run_query(name, *columns, folder=data_dir, **options):
        df = QUERIES[name](spark, folder, **options).selectExpr(*columns or "*")
        return sorted(
            (tuple(row.values()) for row in rows_of(df)), key=lambda row: row[:2]
        )

    return run_query


def test_dashboard_summary(result):
    verdicts = [
        {"verdict": name, "n": n}
        for name, n in (("false_positive", 1), ("ignore", 2), ("true_positive", 2))
    ]
    assert result("dashboard_summary") == [(5, 2, 3, 2, 58.0, 0.5, 0.0, verdicts)]


def test_attack_types_and_levels(result):
    assert result("top_attack_types") == [
        ("brute_force", 1, 2),
        ("insider_drift", 2, 1),
        ("zero_day", 3, 1),
    ]
    assert result("risk_distribution") == [
        ("Critical", 0, 0),
        ("High", 3, 60),
        ("Low", 1, 20),
        ("Medium", 1, 20),
    ]


def test_heatmap_rounds_half_to_even(result):
    cells = result("risk_heatmap")
    assert len(cells) == 168 and ("Sunday", 0, 0, 0, 0, 0) in cells
    non_empty_cells = [
        ("Monday", 1, 2, 1, 40.0, 40 / 70),
        ("Monday", 23, 1, 1, 70.0, 1.0),
        ("Tuesday", 0, 2, 2, 70.0, 1.0),
    ]
    assert [cell for cell in cells if cell[2]] == non_empty_cells


def test_queue_and_map_break_ties_differently(result):
    assert result("alert_queue_pages", page_size=2) == [
        ("e00002", "Medium", 40.1, 4, 2, 1, 1),
        ("e00003", "High", 70.0, 3, 2, 3, 2),
        ("e00004", "High", 70.0, 1, 1, 1, 1),
        ("e00005", "High", 70.0, 2, 1, 2, 1),
    ]
    assert result(
        "threat_map_points", "map_filter", "position", "event_id", "city", limit=2
    ) == [
        ("All", 1, "e00003", None),
        ("All", 2, "e00004", "Oslo"),
        ("High", 1, "e00003", None),
        ("High", 2, "e00004", "Oslo"),
        ("Medium", 1, "e00002", None),
    ]


def test_alert_detail(result):
    columns = "event_id", "found", "risk_score", "top_features.feature"
    not_found_row = ("E00003", False, None, None)
    truncated_json_row = ("e00002", True, 40.1, [])
    assert result("alert_detail", *columns) == [
        not_found_row,
        truncated_json_row,
        ("e00004", True, 70.0, ["off_hours", "embed_1"]),
    ]
    assert result("alert_detail", *columns, event_id="e00001") == [
        ("e00001", True, 40.0, ["off_hours"])
    ]


def test_feature_importance_ties_on_exact_product(result):
    assert result("global_feature_importance") == [
        ("embed_1", 1, 30.1, 1),
        ("off_hours", 2, 15.05, 2),
    ]


def test_entity_overview_and_devices(result):
    profiled_entity_row = (
        "ann",
        True,
        None,
        ["Oslo", "Bern"],
        [],
        [],
        4,
        3,
        70.0,
        55.0,
    )
    assert result("entity_overview") == [
        ("Ann", False, "user", [], [], [], 1, 1, 70.0, 70.0),
        profiled_entity_row,
    ]
    assert result("entity_devices", entity_id="ann") == [
        ("ann", 1, "a", None, at(hours=1), "e00001"),
        ("ann", 2, None, None, at(hours=1), "e00002"),
        ("ann", 3, "a", "os", at(days=1), "e00005"),
    ]


def test_verdicts(result):
    history = result("feedback_history", "feedback_id", "recency", "n_verdicts")
    assert history == [(1, 2, 3), (2, 1, 3), (3, 3, 3), (4, 1, 1), (5, 1, 1)]
    assert result(
        "alerts_with_latest_verdict",
        "event_id",
        "n_verdicts",
        "verdict",
        "analyst",
        "disputed",
    ) == [
        ("e00002", 1, "ignore", "kim", False),
        ("e00003", 0, None, None, False),
        ("e00004", 3, "true_positive", None, True),
        ("e00005", 0, None, None, False),
    ]
    assert result("verdict_precision") == [
        ("brute_force", "High", 1, 1, 1, 0, 1.0),
        ("brute_force", "Medium", 1, 1, 0, 0, None),
        ("insider_drift", "High", 1, 0, 0, 0, None),
        ("zero_day", "High", 1, 0, 0, 0, None),
    ]


def test_alert_case_file(result):
    columns = (
        "event_id",
        "explanation",
        "mitre_tactic",
        "recommended_response",
        "verdicts.feedback_id",
    )
    high_risk_prefix = "This login is considered high risk, resembling brute force activity, because of: "
    baseline_explanation = (
        "This event is consistent with the entity's established behavioral baseline."
    )
    assert result(
        "alert_case_file",
        *columns,
        event_ids=["e00001", "e00002", "e00004", "e00004", "E00003"],
    ) == [
        ("e00001", baseline_explanation, "-", "Review manually.", []),
        ("e00002", "", "-", "", [4]),
        (
            "e00004",
            high_risk_prefix + "a login at night; embed_1.",
            "t",
            "Lock.",
            [2, 1, 3],
        ),
    ]
    assert result("alert_case_file", "event_id") == [
        ("e00002",),
        ("e00003",),
        ("e00004",),
        ("e00005",),
    ]


def test_entity_case_file(result, tmp_path):
    columns = (
        "event_id",
        "position",
        "recency",
        "device_position",
        "has_profile",
        "total_alerts",
    )
    assert result("entity_case_file", *columns, entity_ids=["ann", "ann", "idle"]) == [
        ("e00001", 1, 4, 1, True, 3),
        ("e00002", 2, 3, 2, True, 3),
        ("e00003", 3, 2, None, True, 3),
        ("e00005", 4, 1, 3, True, 3),
    ]
    assert result("entity_case_file", *columns) == [("e00004", 1, 1, 1, False, 1)]
    high_volume_dir = write_data_folder(
        tmp_path,
        alert_archive=[make_alert(n, at(), 50.0, "Medium") for n in range(201)],
    )
    assert result("entity_case_file", "position", "recency", folder=high_volume_dir)[
        :2
    ] == [(1, None), (2, 200)]


def test_risk_bands_and_playbook(result):
    assert result("risk_band_precision") == [
        ("Critical", 1, 1, 0, 1.0, 1.0, 0.5),
        ("High", 0, 0, 0, 0.0, 1.0, 0.5),
        ("Low", 1, 0, 0, 0.0, 2 / 3, 1.0),
        ("Medium", 2, 1, 1, 0.5, 2 / 3, 1.0),
    ]
    assert result("top_risk_playbook") == [
        ("a", "brute_force", 100.0, 1, "t", "q", "Lock."),
        ("b", "normal", 47.6, 2, "-", "-", "Review manually."),
        ("c", "normal", 47.6, 3, "-", "-", "Review manually."),
        ("d", "normal", 20.5, 4, "-", "-", "Review manually."),
    ]


def test_risk_factors(result):
    rows = [row[2:] for row in result("risk_factor_attribution")]
    top_factors = [
        "geo_velocity_kmh",
        "anomaly_score",
        "attack_probability",
        "device_novelty",
    ]
    zero_contributions = [
        ("geo_velocity_kmh", 0.0, DOWN),
        ("authentication_change", 0.0, DOWN),
    ]
    assert [(name, direction) for name, _, direction in rows[:4]] == [
        (name, UP) for name in top_factors
    ]
    assert rows[4:8] == [
        ("anomaly_score", 0.0, DOWN),
        ("attack_probability", 0.0, DOWN),
        *zero_contributions,
    ]
    assert rows[12:] == [
        ("anomaly_score", 55.9, DOWN),
        ("attack_probability", 44.1, DOWN),
        *zero_contributions,
    ]


def test_roc_curve(result):
    assert result("roc_curve_points") == [
        (1, 1.0, 1, 0, 0.5, 0.0),
        (2, 0.5, 2, 1, 1.0, 1.0),
    ]


def test_class_distribution_and_country_watchlist(result):
    classes = [("device_spoofing", 4, 1, 1, 0.25, 1.5), ("normal", 0, 2, 0, 0.5, 0.75)]
    assert result("class_distribution") == [
        *classes,
        ("unlabelled", None, 1, 0, 0.25, None),
    ]
    assert result("watchlist_country_access") == [
        ("ann", "XA", 2, 1, at(seconds=10), at(seconds=20), 2 / 3)
    ]


def test_mined_profile(result, tmp_path):
    sessions = [
        (9, "Rome", 10.0),
        (10, "Oslo", 10.0),
        (31, "Bern", 30.0),
        (71, None, 30.0),
    ]
    events = [
        make_event(n, at(hours=h), city=city, session_duration=duration)
        for n, (h, city, duration) in enumerate(sessions)
    ]
    folder = write_data_folder(
        tmp_path,
        access_events=[
            *events,
            events[0],
            make_event(9, at(days=9), label="anomaly", city="Rome"),
        ],
    )
    profile_values = (
        ["Bern", "Oslo"],
        ["192.0.2.1"],
        ["laptop"],
        ["wiki"],
        "password",
        None,
        None,
    )
    assert result("mine_entity_profiles", folder=folder) == [
        ("ann", 4, *profile_values, 7, 23, 4 / 3, 20, pytest.approx(10))
    ]


def test_rule_alerts(result):
    assert [row[3:] for row in result("rule_based_alerts")] == [
        ("normal", 0.0, 0.875, 61.7, "Medium"),
        ("normal", 0.0, 0.25, 22.3, "Low"),
        ("device_spoofing", 1.0, 0.5, 61.6, "Medium"),
        ("normal", 0.0, 0.875, 61.7, "Medium"),
    ]


def test_rule_classes_and_classification_report(result, tmp_path):
    failed_login = {"login_status": "failed", "attack_type": "brute_force"}
    events = [make_event(n, at(seconds=20 * n), **failed_login) for n in range(7)] + [
        make_event(7, at(seconds=140), **DEVICE_SPOOFING_FIELDS)
    ]
    events += [
        make_event(10 + n, at(seconds=20 * n + n // 7), entity_id="bo", **failed_login)
        for n in range(8)
    ]
    events += [
        make_event(
            20 + n, at(minutes=15 * n), entity_id="cy", resource_accessed=f"r{n}"
        )
        for n in range(5)
    ]
    folder = write_data_folder(tmp_path, access_events=events + events[:2])

    expected = [("brute_force", ["brute_force"])] * 7 + [
        ("brute_force", ["brute_force", "device_spoofing"])
    ]
    expected += [("normal", [])] * 8 + [("lateral_movement", ["lateral_movement"])] * 5
    assert [row[2:] for row in result("rule_classes", folder=folder)] == expected
    assert result("rule_class_report", folder=folder)[:3] == [
        ("brute_force", 7 / 8, 7 / 15, 14 / 23, 15),
        ("device_spoofing", 0, 0, 0, 1),
        ("lateral_movement", 0, 0, 0, 0),
    ]
