"""Tests for model training queries, using a small log with injected attacks and edge-case rows."""

import random
from collections import Counter
from inspect import signature

import numpy as np
import pandas as pd
import pytest

from gatelens.cli import discover_queries
from gatelens.domain import CLASSES
from gatelens.queries import features_sql, scoring, scoring_sql
from tests.support import (
    at,
    write_data_folder,
    make_event,
    collect_by_key,
    roc_auc,
    run_sql,
    compute_anomaly_auc,
    run_queries_concurrently,
)

TREES = 12
PLAYBOOK = [
    {
        "attack_type": "brute_force",
        "mitre_tactic": "t",
        "mitre_technique": "q",
        "recommended_response": "Act.",
    }
]


@pytest.fixture(scope="module")
def events():
    """Generate three weeks of office-hours activity, with brute force and device spoofing every other night."""
    rng, entries = random.Random(8), []
    for day in range(21):
        for user in range(10):
            for _ in range(4):
                normal_fields = {
                    "resource_accessed": rng.choice(["wiki", "mail"]),
                    "session_duration": rng.gauss(600, 60),
                }
                entries.append(
                    (
                        at(days=day, hours=rng.uniform(8, 17)),
                        {"entity_id": f"user-{user}", **normal_fields},
                    )
                )
        attack_fields = {
            "entity_id": f"user-{day % 10}",
            "label": "anomaly",
            "ip_reputation_sim": rng.uniform(0.5, 1),
        }
        if day % 2:
            brute_force_fields = attack_fields | {
                "attack_type": "brute_force",
                "login_status": "failed",
                "session_duration": 3.0,
            }
            entries += [
                (at(days=day, hours=2, seconds=5 * i), brute_force_fields)
                for i in range(9)
            ]
            spoofing_fields = attack_fields | {
                "attack_type": "device_spoofing",
                "resource_accessed": "vault",
            }
            entries += [
                (
                    at(days=day, hours=22 + i),
                    spoofing_fields | {"device_id": f"d{day}-{i}"},
                )
                for i in range(2)
            ]
    edge_cases = [
        {"label": None, "attack_type": None},
        {"attack_type": "unheard of"},
        {"entity_id": "", "device_id": None},
    ]
    entries += [(at(days=20, hours=12), fields) for fields in edge_cases]
    return {
        row["event_id"]: row
        for row in (
            make_event(i, ts, **fields) for i, (ts, fields) in enumerate(entries)
        )
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, events):
    rows = list(events.values())
    return write_data_folder(
        tmp_path_factory.mktemp("planted"),
        access_events=rows + rows[::20],
        attack_playbook=PLAYBOOK,
    )


@pytest.fixture(scope="module")
def features(data_dir):
    return {
        row["event_id"]: row
        for row in run_sql(features_sql.BUILD_FEATURE_TABLE, data_dir)
    }


@pytest.fixture(scope="module")
def model_results(request, spark, data_dir):
    def run_query(name):
        query = discover_queries()[name]
        return query(
            spark,
            data_dir,
            **({"trees": TREES} if "trees" in signature(query).parameters else {}),
        )

    return run_queries_concurrently(request, run_query)


@pytest.fixture
def rows(model_results, name):
    return model_results[name].result()


def parametrize_queries(*names):
    return pytest.mark.parametrize("name", names)


def percentile_ranks(rows, column):
    return pd.Series([row[column] for row in rows]).rank(pct=True).to_numpy()


def assert_risk_matches_formula(alerts, features):
    for event_id, row in alerts.items():
        feature_row = features[event_id]
        auth_risk = 60 * feature_row["authentication_change"] + 8 * min(
            feature_row["failed_login_count_1h"], 5
        )
        device_risk = 70 * feature_row["device_novelty"] + 30 * (
            1 - feature_row["device_trust_score"]
        )
        history_risk = 40 * feature_row["cold_start"] + 30 * (
            feature_row["resource_novelty"] + feature_row["sensitive_resource_flag"]
        )
        signal_score = (
            min(15, feature_row["geo_velocity_kmh"] / 60)
            + (auth_risk + device_risk + history_risk) / 10
        )
        expected_risk = (
            100
            * (
                0.35 * row["anomaly_score"]
                + 0.2 * row["attack_probability"]
                + signal_score / 100
            )
            ** 0.65
        )
        assert row["risk_score"] == pytest.approx(expected_risk, abs=0.06)


@parametrize_queries(
    "train_baseline_and_score",
    "dense_autoencoder_scores",
    "recurrent_autoencoder_scores",
)
def test_anomaly_score_is_mean_percentile_rank_of_raw_scores(rows, events):
    raw_score_cols = {"reconstruction_error", "isolation_score"} & set(rows[0])
    expected = np.mean(
        [percentile_ranks(rows, column) for column in raw_score_cols], axis=0
    )

    assert sorted(row["event_id"] for row in rows) == sorted(events)
    assert [row["anomaly_score"] for row in rows] == pytest.approx(expected)
    assert np.isfinite([row["embedding"] for row in rows]).sum() == 16 * len(rows)
    assert compute_anomaly_auc(rows, "anomaly_score") > 0.9


@parametrize_queries("isolation_forest_scores")
def test_isolation_scores(rows, events):
    assert len(rows) == len(events) and all(
        0 < row["isolation_score"] <= 1 for row in rows
    )
    assert compute_anomaly_auc(rows, "isolation_score") > 0.9


@parametrize_queries("linear_autoencoder_scores")
def test_linear_autoencoder_errors_match_svd_reference(rows, data_dir):
    windows = run_sql(features_sql.SEQUENCE_WINDOWS, data_dir)
    matrix, is_normal = (
        np.array([row[name] for row in windows])
        for name in ("window_values", "for_training")
    )
    centred = matrix - matrix[is_normal].mean(axis=0)
    residuals = centred @ np.linalg.svd(centred[is_normal])[2][16:].T

    scores_by_event = collect_by_key(rows)
    errors = [
        scores_by_event[row["event_id"]]["reconstruction_error"] for row in windows
    ]
    assert errors == pytest.approx((residuals**2).sum(axis=1) / 105)


@parametrize_queries("stratified_split")
def test_stratified_split_holds_out_a_quarter_of_each_labelled_class(rows, events):
    class_counts = Counter(row["true_class"] for row in rows)

    assert len(rows) == len(events) - 1 and class_counts["unheard of"] == 1
    test_counts = Counter(row["true_class"] for row in rows if row["split"] == "test")
    assert all(test_counts[name] == count // 4 for name, count in class_counts.items())


@parametrize_queries("train_attack_classifier", "boosted_attack_classifier")
def test_classifiers_recognise_held_out_attacks(rows, events):
    predictions = collect_by_key(rows).values()
    test_rows = [row for row in predictions if row["split"] == "test"]
    attack_rows = [row for row in test_rows if row["true_class"] != "normal"]
    normal_rows = [row for row in test_rows if row["true_class"] == "normal"]

    assert len(predictions) == len(events) - 2
    assert all(
        row["predicted_attack_type"] == CLASSES[np.argmax(row["probabilities"])]
        for row in predictions
    )
    assert (
        np.mean(
            [row["predicted_attack_type"] == row["true_class"] for row in attack_rows]
        )
        > 0.85
    )
    assert (
        roc_auc(
            *[
                [-row["probabilities"][0] for row in group]
                for group in (attack_rows, normal_rows)
            ]
        )
        > 0.95
    )


@parametrize_queries("shapley_attributions")
def test_shapley_attributions_list_four_factors_per_alert_by_descending_magnitude(rows):
    factors = pd.DataFrame(rows).sort_values(["event_id", "position"])
    values = factors["shapley_value"].to_numpy().reshape(600, 4)

    assert (
        factors["event_id"].nunique() == 600
        and list(factors["position"]) == [1, 2, 3, 4] * 600
    )
    assert (np.diff(np.abs(values)) <= 0).all() and (values[:, 0] != 0).all()
    assert (
        (factors["shapley_value"] > 0) == (factors["direction"] == "increases risk")
    ).all()


@parametrize_queries("score_and_explain_alerts")
def test_alerts_are_scored_and_explained(rows, events, features):
    alerts = collect_by_key(rows)
    responses = {
        (row["predicted_attack_type"], row["recommended_response"])
        for row in alerts.values()
    }

    assert alerts.keys() == events.keys() and all(
        None not in row.values() for row in alerts.values()
    )
    assert Counter(len(row["top_features"]) for row in alerts.values()) == {
        4: 600,
        0: len(events) - 600,
    }
    assert {
        ("brute_force", "Act."),
        ("device_spoofing", "Review manually."),
        ("normal", ""),
    } <= responses
    assert_risk_matches_formula(alerts, features)


@parametrize_queries("retrain_and_publish")
def test_published_alerts_include_model_metadata(rows, events):
    assert len(rows) == len(events) and compute_anomaly_auc(rows, "risk_score") > 0.9
    release_metadata = {
        (row["release_name"], row["baseline_kind"], row["classifier_kind"])
        for row in rows
    }
    assert release_metadata == {("000001-full", "ensemble", "forest")}
    assert rows[0]["overall_accuracy"] > 0.9


@parametrize_queries("release_analytics_report")
def test_analytics_report_is_consistent_with_confusion_matrix(rows, events):
    (report,) = rows
    matrix = np.array(report["confusion_matrix"])
    f1 = 2 * matrix.diagonal() / (matrix.sum(axis=0) + matrix.sum(axis=1))

    assert report["classes"] == ["normal", "brute_force", "device_spoofing"]
    assert list(matrix.sum(axis=1)) == [210, 22, 5]
    assert (report["n_train"], report["n_test"]) == (len(events) - 2 - 237, 237)
    class_names = [entry["class_name"] for entry in report["class_report"]]
    assert class_names == [*report["classes"], "macro avg", "weighted avg"]
    assert [entry["f1"] for entry in report["class_report"]] == pytest.approx(
        [*f1, f1.mean(), f1 @ [210, 22, 5] / 237]
    )
    assert (report["macro_f1"], report["attack_recall"]) == pytest.approx(
        (f1.mean(), matrix[1:, 1:].sum() / 27)
    )


@parametrize_queries("backtest_model_choices")
def test_backtest_ranks_candidates_on_most_recent_days(rows):
    preferred, fallback = sorted(rows, key=lambda row: row["classifier_kind"])

    assert (preferred["baseline_kind"], fallback["baseline_kind"]) == (
        "recurrent",
        "ensemble",
    )
    assert [
        row["position"]
        for row in sorted([preferred, fallback], key=lambda row: -row["macro_f1"])
    ] == [1, 2]
    for row in rows:
        matrix = np.array(row["confusion_matrix"])
        assert matrix.shape == (8, 8) and list(matrix.sum(axis=1)) == [
            601,
            63,
            0,
            0,
            14,
            0,
            0,
            0,
        ]
        assert row["n_test"] == 678 and row["attack_auc"] > 0.9
        assert row["false_positive_rate"] == pytest.approx(matrix[0, 1:].sum() / 601)


@pytest.fixture(scope="module")
def default_results(request, spark, data_root):
    return run_queries_concurrently(
        request, lambda name: discover_queries()[name](spark, str(data_root / "sf0.01"))
    )


@parametrize_queries("recurrent_autoencoder_scores")
def test_default_recurrent_autoencoder_fits_sample_data(default_results, name):
    scored_rows = default_results[name].result()
    assert compute_anomaly_auc(scored_rows, "anomaly_score") >= 0.65
    assert (
        np.mean(
            [
                row["reconstruction_error"]
                for row in scored_rows
                if row["label"] == "normal"
            ]
        )
        < 0.32
    )


@parametrize_queries("score_with_saved_models")
def test_default_saved_models_meet_auc_threshold_on_sample_data(default_results, name):
    assert (
        compute_anomaly_auc(default_results[name].result(), "attack_probability") >= 0.7
    )


@parametrize_queries("boosted_attack_classifier")
def test_default_boosted_trees_meet_auc_threshold_on_sample_data(default_results, name):
    test_rows = [
        row for row in default_results[name].result() if row["split"] == "test"
    ]
    attack_scores = [
        -row["probabilities"][0] for row in test_rows if row["true_class"] != "normal"
    ]
    normal_scores = [
        -row["probabilities"][0] for row in test_rows if row["true_class"] == "normal"
    ]
    assert roc_auc(attack_scores, normal_scores) >= 0.9


def test_approx_anomaly_scores_are_within_tolerance(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    estimates = collect_by_key(scoring.approx_anomaly_rank(spark, sample_dir))
    for exact_row in run_sql(scoring_sql.ANOMALY_RANK_ENSEMBLE, sample_dir):
        assert list(estimates.pop(exact_row["event_id"]).values())[1:] == pytest.approx(
            list(exact_row.values())[1:], abs=0.003
        )
    assert not estimates
