"""Tests for classifier metrics, using inputs small enough to verify by hand."""

import pytest

from gatelens.domain import CLASSES
from gatelens.models import ensemble, evaluation
from gatelens.queries import scoring
from gatelens.sources.inputs import read_input
from tests.support import collect_by_key, roc_auc, rows_of

NORMAL, FORCE, STUFFING = CLASSES[:3]

# Each case is (true class, predicted probabilities of the first three classes).
CASES = [
    (NORMAL, [0.8, 0.1, 0.1]),
    (NORMAL, [0.4, 0.4, 0.2]),
    (NORMAL, [0.2, 0.7, 0.1]),
    (FORCE, [0.2, 0.7, 0.1]),
    (FORCE, [0.1, 0.2, 0.7]),
    (None, [0.0, 1.0, 0.0]),
    ("unheard of", [0.0, 1.0, 0.0]),
]


def predictions(spark, cases):
    rows = [
        (true_class, probabilities + [0.0] * 5) for true_class, probabilities in cases
    ]
    return spark.createDataFrame(rows, "true_class string, probabilities array<double>")


def test_metrics_document(spark):
    (metrics,) = rows_of(
        evaluation.metrics_document(predictions(spark, CASES), "by hand", 15)
    )

    assert metrics["confusion_matrix_labels"] == [NORMAL, FORCE, STUFFING]
    assert metrics["confusion_matrix"] == [[2, 1, 0], [0, 1, 1], [0, 0, 0]]
    assert (metrics["n_train"], metrics["n_test"], metrics["overall_accuracy"]) == (
        15,
        5,
        0.6,
    )
    assert metrics["macro_f1"] == pytest.approx((0.8 + 0.5 + 0) / 3)
    assert list(metrics["binary_attack_detection"].values()) == pytest.approx(
        [2 / 3, 1, 0.8, 1 / 3]
    )
    assert (
        metrics["roc_auc_macro_ovr"] is None
    ), "a class that is only predicted has no curve"


def test_auc_counts_ties_as_half_and_includes_every_class(spark):
    class_aucs = collect_by_key(
        evaluation.auc_by_class(predictions(spark, CASES)), "class_name"
    )

    assert set(class_aucs) == set(CLASSES)
    assert (
        class_aucs[NORMAL]["roc_auc"]
        == pytest.approx(roc_auc([0.8, 0.4, 0.2], [0.2, 0.1]))
        == 5.5 / 6
    )
    assert list(class_aucs[STUFFING].values())[1:] == [0, 5, None]


def test_metrics_with_no_labelled_rows(spark):
    unlabelled_df = predictions(spark, CASES[-2:])
    (metrics,) = rows_of(evaluation.metrics_document(unlabelled_df))

    assert (metrics["n_test"], metrics["macro_f1"], metrics["roc_auc_macro_ovr"]) == (
        0,
        0,
        None,
    )
    assert evaluation.auc_by_class(unlabelled_df).count() == len(CLASSES)
    assert (
        evaluation.confusion_cells(unlabelled_df).isEmpty()
        and evaluation.roc_curve(unlabelled_df).isEmpty()
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    outputs = read_input(spark, data_dir, "model_outputs").toArrow()
    estimates = collect_by_key(
        scoring.approx_input_quantiles(spark, data_dir), "feature"
    )

    assert len(estimates) == 10
    for feature, row in estimates.items():
        values = outputs[feature].to_numpy()
        assert row["n_events"] == len(values)
        for column, quantile in (("median", 0.5), ("p98", 0.98)):
            assert row[column] in values
            assert (
                (values < row[column]).mean() - 0.001
                <= quantile
                <= (values <= row[column]).mean() + 0.001
            )


def test_fixed_size_score_scale_approximates_exact_ranks(spark, data_root):
    outputs_df = read_input(spark, str(data_root / "sf0.01"), "model_outputs")
    approx_scale_df = ensemble.fit_score_scale(outputs_df, points=200)
    exact_scores = collect_by_key(
        ensemble.frozen_anomaly_scores(outputs_df, ensemble.fit_score_scale(outputs_df))
    )

    assert approx_scale_df.count() == 2 and all(
        len(row["values"]) <= 200 for row in approx_scale_df.collect()
    )
    assert collect_by_key(
        ensemble.frozen_anomaly_scores(outputs_df, approx_scale_df)
    ) == {
        event_id: pytest.approx(row, abs=1 / 200)
        for event_id, row in exact_scores.items()
    }
