"""Check physical plan properties that affect performance at scale."""

import re

import pytest

from gatelens.cli import discover_queries
from gatelens.detectors.reach import LateralMovement
from gatelens.features.behaviour import with_features
from gatelens.operators import history
from gatelens.queries.shared import read_log_and_catalog
from gatelens.sources.scratch import materialize

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_all_features_use_a_single_shuffle(spark, data_dir, plan_of):
    assert (
        plan_of(with_features(*read_log_and_catalog(spark, data_dir))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_features_with_split_keys_use_one_filtered_and_one_full_scan(
    spark, data_dir, plan_of, cut_keys, monkeypatch
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(plan_of(df, "formatted"))
        return materialize(df)

    monkeypatch.setattr(history, "materialize", record_plan_and_materialize)
    plans.append(
        plan_of(with_features(*read_log_and_catalog(spark, data_dir)), "formatted")
    )

    assert [plan.count("access_events.parquet") for plan in plans] == [1, 1]
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(entity_id,", plans[0])


def test_lateral_movement_matching_avoids_collect_list(spark, data_dir, plan_of):
    assert "collect_list" not in plan_of(
        LateralMovement().matches(read_log_and_catalog(spark, data_dir)[0])
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("alert_detail", {"event_id": "x"}),
        ("feedback_history", {"event_id": "x"}),
        ("alert_case_file", {"event_ids": ["x"]}),
        ("entity_overview", {"entity_id": "x"}),
        ("entity_recent_history", {"entity_id": "x"}),
        ("entity_risk_timeline", {"entity_id": "x"}),
        ("entity_case_file", {"entity_ids": ["x"]}),
    ],
)
def test_id_filter_is_pushed_down_to_every_large_table_scan(
    spark, data_dir, plan_of, name, ids
):
    plan = plan_of(QUERIES[name](spark, data_dir, **ids), "formatted")
    pushed_filters = re.findall(
        r"Location: .*(?:archive|feedback|profiles)\.parquet.*\n(.*)", plan
    )
    assert pushed_filters and all("_id,x)" in filters for filters in pushed_filters)


def test_slice_boundaries_are_constant_folded(spark, data_dir, plan_of, cut_keys):
    plan = plan_of(QUERIES["entity_risk_timeline"](spark, data_dir))
    assert "_slice" in plan and "from_json" not in plan


@pytest.mark.parametrize(
    "name, columns",
    [
        (
            "anomaly_rank_ensemble",
            {"event_id", "reconstruction_error", "isolation_score"},
        ),
        ("detect_insider_drift", {"entity_id", "event_ts", "resource_accessed"}),
        ("risk_heatmap", {"event_ts", "risk_score", "risk_level"}),
    ],
)
def test_scans_prune_unused_columns(
    spark, data_dir, plan_of, any_slicing, name, columns
):
    schemas = re.findall(
        r"ReadSchema: (\S+)", plan_of(QUERIES[name](spark, data_dir), "formatted")
    )
    assert set(re.findall(r"(\w+):", "".join(schemas))) == columns


def test_alert_queue_pushes_down_filters_and_avoids_global_sort(
    spark, data_dir, plan_of
):
    plan = plan_of(QUERIES["alert_queue_filtered"](spark, data_dir), "formatted")

    assert (
        "EqualTo(predicted_attack_type,brute_force)" in plan
        and "GreaterThanOrEqual(risk_score,67.0)" in plan
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "number_events_by_time",
        "risk_scores",
        "alert_queue_pages",
        "roc_curve_points",
        "dashboard_summary",
    ],
)
def test_full_table_queries_avoid_cross_joins_and_global_windows(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    global_window_keys = re.findall(
        r"windowspecdefinition\((\w+)#\w+ (?:ASC|DESC)", plan
    )

    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert set(global_window_keys) <= {
        "_slice"
    }, "only the table with one row per slice may be ordered in one task"
