"""Tests that candidate pruning finds the highest-risk events without classifying every event."""

import random

import pytest
from pyspark.sql import functions as F

from gatelens.alerts.attribution import get_top_risk_candidates, get_top_risk_events
from gatelens.alerts.risk import RISK_INPUTS, RiskWeights, with_risk
from gatelens.models.classifier import Classifier
from gatelens.models.training_data import INPUTS
from gatelens.queries import training
from gatelens.sources.scratch import materialize
from tests.support import make_df, rows_of


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(4)
    rows = [
        {name: float(rng.random() < 0.15) for name in RISK_INPUTS}
        | {
            "event_id": f"e{n:04d}",
            "anomaly_score": rng.randrange(5) / 4,
            "attack_probability": rng.randrange(3) / 2,
        }
        for n in range(1500)
    ]
    rows += [rows[0] | {"event_id": "unknown", "anomaly_score": None}, *rows[:50]]
    return make_df(
        spark,
        rows,
        ", ".join(["event_id string", *[f"{name} double" for name in RISK_INPUTS]]),
    )


@pytest.mark.parametrize(
    "weights", [RiskWeights(), RiskWeights(attack=0.0), RiskWeights(attack=-0.2)]
)
def test_pruning_drops_most_events_and_keeps_top_risk_events(events, weights):
    candidates = get_top_risk_candidates(events, 10, weights)
    assert candidates.count() < events.count() / 2
    assert rows_of(get_top_risk_events(with_risk(candidates, weights), 10)) == rows_of(
        get_top_risk_events(with_risk(events, weights), 10)
    )


def test_all_events_are_candidates_when_limit_exceeds_row_count(events):
    assert get_top_risk_candidates(events, 2000).count() == events.count()
    assert get_top_risk_candidates(events.limit(0)).isEmpty()


def test_shapley_attributions_classify_only_candidates(spark, folder, monkeypatch):
    is_anomaly = F.col("id") < 700
    classified_counts = []
    original_with_probabilities = Classifier.with_probabilities
    scored = spark.range(2000).select(
        F.format_string("e%04d", "id").alias("event_id"),
        F.lit("user").alias("entity_id"),
        F.when(is_anomaly, "anomaly").otherwise("normal").alias("label"),
        F.when(is_anomaly, "brute_force").otherwise("none").alias("attack_type"),
        *[is_anomaly.cast("double").alias(name) for name in INPUTS],
    )

    def spy_with_probabilities(self, df):
        classified_counts.append(df.count())
        return original_with_probabilities(self, df)

    monkeypatch.setattr(training, "_baseline_scores", lambda *_: materialize(scored))
    monkeypatch.setattr(Classifier, "with_probabilities", spy_with_probabilities)
    attributions = training.shapley_attributions(spark, "", folder.path, trees=2)
    assert classified_counts == [700]
    assert sorted(row["event_id"] for row in rows_of(attributions)) == [
        f"e{n // 4:04d}" for n in range(2400)
    ]
