"""End-to-end tests for the detection pipeline: model quality, alert explanations, restarts and releases."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatelens.alerts.attribution import LOWERS, RAISES
from gatelens.alerts.explanations import EXPLANATION_DEFAULTS
from gatelens.domain import CLASSES, FEATURES
from gatelens.models.baseline import BaselineSpec
from gatelens.models.classifier import BOOSTED_TREES, Classifier, ClassifierSpec
from gatelens.models.training_data import INPUTS
from gatelens.plans import stages
from gatelens.plans.detection import DetectionRun, Lookups, Releases
from gatelens.queries import desk, ingest_sql, training
from gatelens.sources.files import Folder
from gatelens.sources.inputs import read_input
from tests.support import collect_by_key, rows_of, run_sql, compute_anomaly_auc

SMALL_CLASSIFIER_SPEC = ClassifierSpec(trees=4, depth=4)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    return DetectionRun(Folder(spark, str(tmp_path_factory.mktemp("run"))))


@pytest.fixture(scope="module")
def queue(spark, data_dir, run):
    return collect_by_key(
        training.detect_threats_end_to_end(spark, data_dir, run.location.path)
    )


@pytest.fixture(scope="module")
def alerts(run, queue):
    return rows_of(run.alerts.read())


def test_all_merged_events_are_scored(data_dir, queue):
    merged = run_sql(ingest_sql.MERGE_EVENT_LINES, data_dir)
    assert {event_id: row["label"] for event_id, row in queue.items()} == {
        row["event_id"]: row["label"] for row in merged
    }


def test_scores_separate_attacks_from_normal_traffic(alerts):
    assert compute_anomaly_auc(alerts, "isolation_score") > 0.65
    assert compute_anomaly_auc(alerts, "anomaly_score") > 0.7
    assert compute_anomaly_auc(alerts, "risk_score") > 0.85


def test_metrics_are_computed_on_holdout_set(run, queue):
    (metrics,) = rows_of(run.metrics.read())
    holdout_rows = rows_of(run.predictions.read().filter("split = 'test'"))
    labelled_scores = [
        {
            "label": "normal" if row["true_class"] == "normal" else "anomaly",
            "attack": 1 - row["probabilities"][0],
        }
        for row in holdout_rows
    ]

    assert compute_anomaly_auc(labelled_scores, "attack") > 0.9
    assert (
        metrics["n_test"]
        == len(holdout_rows)
        == pytest.approx(metrics["n_train"] / 3, abs=len(CLASSES))
    )
    is_correct = [
        row["true_class"] == row["predicted_attack_type"] for row in holdout_rows
    ]
    assert metrics["overall_accuracy"] == pytest.approx(np.mean(is_correct))


def test_models_are_saved_with_metadata(run, alerts):
    baseline, classifier = (
        commit_log.latest().read_json("metadata.json")
        for commit_log in (run.baseline, run.classifier)
    )
    forest = Classifier.load(run.classifier.latest()).ensemble.model

    assert (
        baseline["window_size"],
        baseline["embedding_width"],
        baseline["feature_order"],
    ) == (5, 16, list(FEATURES))
    assert baseline["normal_training_events"] == sum(
        row["label"] == "normal" for row in alerts
    )
    assert (classifier["class_order"], classifier["input_order"]) == (
        list(CLASSES),
        list(INPUTS),
    )
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.numFeatures) == (
        140,
        11,
        39,
    )


def test_queue_ranks_only_flagged_events(queue):
    flagged = sorted(
        (row for row in queue.values() if row["risk_level"] != "Low"),
        key=lambda row: row["event_id"],
    )
    flagged.sort(key=lambda row: (row["risk_score"], row["event_ts"]), reverse=True)

    assert [row["queue_position"] for row in flagged] == list(
        range(1, len(flagged) + 1)
    )
    assert sum(row["queue_position"] is not None for row in queue.values()) == len(
        flagged
    )


def test_only_top_risk_events_are_explained(alerts):
    explained = [row for row in alerts if row["explanation"]]
    unexplained = [row for row in alerts if not row["explanation"]]

    assert len(explained) == 600
    assert min(row["risk_score"] for row in explained) >= max(
        row["risk_score"] for row in unexplained
    )
    assert all(
        len(json.loads(row["top_features_json"])) == 4 and row["recommended_response"]
        for row in explained
    )
    assert all(row.items() >= EXPLANATION_DEFAULTS.items() for row in unexplained)


def test_top_features_have_largest_probability_change_under_median_ablation(
    spark, run, alerts
):
    medians = np.median([[row[name] for name in INPUTS] for row in alerts], axis=0)
    sampled_alerts = [row for row in alerts if row["explanation"]][::150]
    ablations = [
        [
            float(medians[index] if index == ablated_index else row[name])
            for index, name in enumerate(INPUTS)
        ]
        for row in sampled_alerts
        for ablated_index in range(-1, len(INPUTS))
    ]
    scored = Classifier.load(run.classifier.latest()).with_probabilities(
        spark.createDataFrame(ablations, list(INPUTS))
    )
    probabilities = np.array([row.probabilities for row in scored.collect()]).reshape(
        len(sampled_alerts), 40, 8
    )

    for row, alert_probabilities in zip(sampled_alerts, probabilities):
        predicted = alert_probabilities[0].argmax()
        deltas = alert_probabilities[0, predicted] - alert_probabilities[1:, predicted]
        assert row["predicted_attack_type"] == CLASSES[predicted]
        assert json.loads(row["top_features_json"]) == [
            {
                "feature": INPUTS[index],
                "contribution_pct": round(
                    100 * abs(deltas[index]) / (np.abs(deltas).sum() + 1e-9), 1
                ),
                "direction": RAISES if deltas[index] > 0 else LOWERS,
            }
            for index in np.argsort(-np.abs(deltas), kind="stable")[:4]
        ]


def fail(*_, **__):
    raise RuntimeError("stage failed")


@pytest.fixture(scope="module")
def small_inputs(spark, data_root):
    small_data_dir = str(data_root / "sf0.001")
    return read_input(spark, small_data_dir, "access_events"), Lookups.read(
        spark, small_data_dir
    )


def test_resumed_run_reuses_stages_with_unchanged_inputs(
    small_inputs, folder, monkeypatch
):
    interrupted_run = DetectionRun(folder)
    spec = ClassifierSpec(BOOSTED_TREES, trees=4, depth=3)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stage failed"
    ):
        patch.setattr(stages, "train_classifier", fail)
        interrupted_run.execute(*small_inputs, classifier=spec)
    assert interrupted_run.scored.exists() and not interrupted_run.alerts.exists()

    # Simulate the partial output left by a crash during a write.
    with pytest.raises(
        RuntimeError
    ), interrupted_run.alerts.commit() as uncommitted_dir:
        fail(uncommitted_dir.write_bytes("part-0.parquet", b"half a file"))
    for completed_stage in ("build_features", "train_baseline"):
        monkeypatch.setattr(stages, completed_stage, fail)
    resumed_df = DetectionRun(folder).execute(*small_inputs, classifier=spec)

    assert resumed_df.count() == small_inputs[0].distinct().count()
    assert resumed_df.filter("explanation <> ''").count() == 600
    assert interrupted_run.scored.latest().has(f"_{stages.SEPARATION_REPORT}")

    DetectionRun(folder).execute(*small_inputs, classifier=SMALL_CLASSIFIER_SPEC)
    assert (
        interrupted_run.model_kinds()["classifier_kind"] == "forest"
    ), "a new setting recomputes its own stage and later ones"

    events, lookups = small_inputs
    relabelled = events.withColumn("label", F.lit("normal"))
    with pytest.raises(RuntimeError, match="stage failed"):
        DetectionRun(folder).execute(
            relabelled, lookups, classifier=SMALL_CLASSIFIER_SPEC
        )
    monkeypatch.undo()
    assert (
        DetectionRun(folder)
        .execute(relabelled, lookups, classifier=spec)
        .filter("label <> 'normal'")
        .isEmpty()
    )


def test_desk_queries_switch_only_to_complete_releases(
    spark, data_dir, small_inputs, folder, monkeypatch
):
    releases = Releases(folder)
    published = releases.retrain(*small_inputs, classifier=SMALL_CLASSIFIER_SPEC)
    monkeypatch.setattr(stages, "train_baseline", fail)
    with pytest.raises(RuntimeError, match="stage failed"):
        releases.retrain(*small_inputs, classifier=SMALL_CLASSIFIER_SPEC)

    current = releases.current()
    assert (
        len(list(Path(folder.path).glob("*-full"))) == 2
        and current.location.path == published.location.path
    )
    assert (
        current.model_kinds()["classifier_kind"]
        == current.metrics.read().first().model_kind
        == "forest"
    )
    assert current.alerts.read().count() == current.features.read().count()

    monkeypatch.undo()
    events, lookups = small_inputs
    rekeyed_df = events.withColumn("event_id", F.concat(F.lit("new-"), "event_id"))
    releases.retrain(
        rekeyed_df,
        lookups,
        BaselineSpec.of_kind("linear"),
        ClassifierSpec(BOOSTED_TREES, trees=4, depth=3),
    )

    def get_first_row(query, **options):
        return query(spark, data_dir, releases=folder.path, **options).first()

    top_alert, summary, report = map(
        get_first_row,
        (desk.alert_queue, desk.dashboard_summary, training.release_analytics_report),
    )
    detail = get_first_row(desk.alert_detail, event_id=top_alert.event_id)
    case_file = get_first_row(desk.alert_case_file, event_ids=[top_alert.event_id])
    assert (
        top_alert.event_id.startswith("new-")
        and top_alert.explanation == detail.explanation == case_file.explanation != ""
    )
    assert get_first_row(
        desk.entity_case_file, entity_ids=[top_alert.entity_id]
    ).event_id.startswith("new-")
    assert summary[-3:] == report[:3] == ("000003-full", "linear", "boosted")
    assert summary.detection_rate == report.attack_recall
