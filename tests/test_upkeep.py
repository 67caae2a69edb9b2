"""Tests for model maintenance between retraining runs: alarm threshold tuning, drift monitoring, and extending a release."""

import math

import pytest
from pyspark.sql import functions as F

from gatelens.domain import CLASSES
from gatelens.features.behaviour import with_features
from gatelens.features.drift import build_drift_report
from gatelens.models.alarms import AlarmRule
from gatelens.sources.schemas import ACCESS_EVENTS, EVENT
from tests.support import at, make_df, collect_by_key, rows_of


def test_alarm_threshold_maximizes_recall_at_required_precision(spark, folder):
    # From the strictest threshold to the loosest, precision is 1, 1/3, 3/5, 3/6 and 4/10.
    codes_by_p_normal = {0.125: "A", 0.25: "nn", 0.375: "AA?", 0.5: "n", 0.75: "Annn"}
    class_by_code = {"A": "insider_drift", "n": "normal", "?": None}
    rows = [
        {
            "true_class": class_by_code[code],
            "probabilities": [p_normal, 0, *[(1 - p_normal) / 6] * 6],
        }
        for p_normal, codes in codes_by_p_normal.items()
        for code in codes
    ]
    predictions_df = make_df(
        spark, rows, "true_class string, probabilities array<double>"
    )
    thresholds = {
        min_precision: AlarmRule.tune(predictions_df, min_precision).cut
        for min_precision in (0.4, 0.5, 0.61, 1.1)
    }
    assert thresholds == {0.4: 0.75, 0.5: 0.375, 0.61: 0.125, 1.1: None}

    AlarmRule(0.375, 0.5).save(folder)
    rule = AlarmRule.load(folder)
    assert rule.quality(predictions_df) == {
        "n_events": 10,
        "precision": 0.6,
        "recall": 0.75,
        "false_positive_rate": 1 / 3,
    }
    assert [row["alarm_class"] for row in rows_of(rule.apply(predictions_df))] == [
        CLASSES[2]
    ] * 6 + ["normal"] * 5
    no_threshold_rows = rows_of(AlarmRule(None, 1.1).apply(predictions_df))
    assert {(row["threshold"], row["alarm"]) for row in no_threshold_rows} == {
        (None, False)
    }


def test_drift_report_bins_by_baseline_deciles(spark, cut_keys):
    rows = [
        {"new": False, "rank": rank, "flag": 1.0000001 * (rank > 20)}
        for rank in range(1, 26)
    ]
    rows += [{"new": True, "rank": rank, "flag": 1} for rank in (-5, 3, 4, 99)]
    features_df = make_df(spark, rows, "new boolean, rank int, flag double")
    report = collect_by_key(
        build_drift_report(
            features_df, F.col("new"), min_index=1, columns=["rank", "flag"]
        ),
        "feature",
    )

    assert (
        report["rank"]["edges"] == [3, 5, 8, 10, 13, 15, 18, 20, 23]
        and not report["rank"]["drifted"]
    )
    assert (report["rank"]["earlier_counts"], report["rank"]["new_counts"]) == (
        [3, 2] * 5,
        [2, 1, *[0] * 7, 1],
    )
    proportions = [
        ((baseline + 0.5) / 26.5, (new + 0.5) / 5.5)
        for baseline, new in ((20, 0), (5, 4), (0, 0))
    ]
    expected_psi = sum(
        (new - baseline) * math.log(new / baseline) for baseline, new in proportions
    )
    assert list(report["flag"].values()) == [
        "flag",
        [0, 1],
        [20, 5, 0],
        [0, 4, 0],
        pytest.approx(expected_psi),
        True,
    ]
    assert build_drift_report(features_df, F.lit(True), columns=["rank"]).isEmpty()
