"""Check random forest attributions against ablating one feature at a time."""

import numpy as np

from gatelens.alerts.attribution import compute_classifier_factors
from gatelens.domain import CLASSES
from gatelens.models.classifier import RANDOM_FOREST, Classifier
from gatelens.models.forest import RandomForest, _Nodes


def test_feature_ablations_are_scored_without_exploding_rows(spark, capsys):
    # x0 > 0.5 raises the second class's probability from 0 to 0.25; if x2 > 0.5 as well, it rises to 1.
    children = np.array([[1, 2], [1, 1], [3, 4], [3, 3], [4, 4]])
    probabilities = np.zeros((5, 8))
    probabilities[[1, 3, 4], :2] = [1, 0], [0.75, 0.25], [0, 1]
    nodes = _Nodes(
        np.array([0]),
        np.array([0, 0, 2, 0, 0]),
        np.full(5, 0.5),
        children,
        probabilities,
        2,
    )
    classifier = Classifier(
        RANDOM_FOREST, RandomForest(nodes, None), inputs=["x0", "x1", "x2"]
    )
    rows = [
        ("a", CLASSES[1], 1.0, 1.0, 1.0),
        ("b", CLASSES[0], 1.0, 0.0, 0.0),
        ("c", CLASSES[0], 0.0, 0.0, 0.0),
    ]
    alerts_df = spark.createDataFrame(
        rows, ["event_id", "predicted_attack_type", *classifier.inputs]
    )
    factors_df = compute_classifier_factors(
        alerts_df, dict.fromkeys(classifier.inputs, 0.0), classifier
    )
    actual = {row.event_id: row.contributions for row in factors_df.collect()}
    assert actual == {"a": [1, 0, 0.75], "b": [-0.25, 0, 0], "c": [0, 0, 0]}
    factors_df.explain()
    assert "Generate" not in capsys.readouterr().out
