"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from gatelens.cli import discover_queries
from gatelens.queries import (
    desk_sql,
    detection_sql,
    features_sql,
    ingest_sql,
    scoring_sql,
    streams_sql,
    training_sql,
)
from tests.support import (
    KEY_SPLITTING_CONF,
    assert_same_rows,
    generate_edge_case_log,
    write_data_folder,
    run_sql,
    settings,
    run_queries_concurrently,
)

QUERIES = discover_queries()
SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (
        ingest_sql,
        features_sql,
        training_sql,
        scoring_sql,
        desk_sql,
        detection_sql,
        streams_sql,
    )
    if hasattr(module, name.upper())
}

# Together, these queries cover every key-splitting strategy.
ORDERED_QUERIES = [
    "number_events_by_time",
    "anomaly_rank_ensemble",
    "frozen_anomaly_rank",
    "roc_auc_by_class",
    "roc_curve_points",
    "alert_queue_pages",
    "entity_recent_history",
    "entity_devices",
    "entity_risk_timeline",
    "record_feedback",
    "feedback_history",
    "rule_classes",
    "linked_alert_campaigns",
    "profile_departures",
    "watchlist_country_access",
]

LOG_QUERIES = [
    "detect_brute_force",
    "detect_slow_credential_stuffing",
    "detect_impossible_travel",
    "detect_device_spoofing",
    "detect_lateral_movement",
    "rule_classes",
    "breached_account_activity",
    "mine_entity_profiles",
]


def assert_matches_sql(rows, name, data_dir):
    expected = run_sql(SQL[name], str(data_dir))
    assert expected, "the data gives this query nothing to find"
    assert_same_rows(rows, expected)
    assert list(rows[0]) == list(expected[0])


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), access_events=generate_edge_case_log(seed=7)
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, data_root):
    return run_queries_concurrently(
        request, lambda name: QUERIES[name](spark, str(data_root / "sf0.001"))
    )


@pytest.fixture(scope="module")
def cut_results(request, spark, data_root):
    with settings(spark, KEY_SPLITTING_CONF):
        return run_queries_concurrently(
            request, lambda name: QUERIES[name](spark, str(data_root / "sf0.01"))
        )


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_data):
    with settings(spark, KEY_SPLITTING_CONF):
        return run_queries_concurrently(
            request, lambda name: QUERIES[name](spark, awkward_data)
        )


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_data(sample_results, data_root, name):
    assert_matches_sql(sample_results[name].result(), name, data_root / "sf0.001")


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_on_sample_data_with_split_keys(cut_results, data_root, name):
    assert_matches_sql(cut_results[name].result(), name, data_root / "sf0.01")


@pytest.mark.parametrize("name", LOG_QUERIES)
def test_matches_sql_on_edge_case_log_with_split_keys(
    awkward_results, awkward_data, name
):
    assert_matches_sql(awkward_results[name].result(), name, awkward_data)
