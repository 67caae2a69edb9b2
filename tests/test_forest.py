"""Tests comparing the array-based random forest with its source MLlib model."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from gatelens.models.forest import RandomForest, _Nodes


@pytest.mark.parametrize("depth", [0, 7])
def test_batch_probabilities_match_mllib_exactly(spark, folder, depth):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1500, 4)).round(1)
    labels = np.where(vectors[:, 0] > 0.5, 2, rng.integers(0, 2, 1500))
    rows = zip(vectors.tolist(), labels.tolist(), rng.uniform(0.5, 2, 1500).tolist())
    train_df = spark.createDataFrame(
        list(rows), "vector array<double>, label long, weight double"
    ).coalesce(1)
    train_df = train_df.withColumn(
        "features", array_to_vector("vector")
    ).localCheckpoint()
    model = RandomForestClassifier(
        numTrees=13, maxDepth=depth, weightCol="weight", seed=1
    ).fit(train_df)
    model.save((folder / "forest").path)

    forest = RandomForest.load(folder)
    scored_rows = forest.with_probabilities(
        model.transform(train_df), F.col("vector")
    ).collect()
    assert [row.probabilities for row in scored_rows] == [
        row.probability.tolist() for row in scored_rows
    ]
    assert len(scored_rows) == 1500 and forest.nodes.depth == depth


def test_traversal_reaches_leaves_beyond_routed_levels():
    # Node 2n routes values <= n to leaf 2n + 1 and all other values to node 2n + 2.
    node_ids = np.arange(41)[:, None]
    children = np.where(
        (node_ids % 2 == 0) & (node_ids < 40), node_ids + [1, 2], node_ids
    )
    skewed_tree = _Nodes(
        np.array([0]),
        np.zeros(41, np.intp),
        node_ids.ravel() / 2,
        children,
        np.eye(41),
        20,
    )
    votes = skewed_tree.voter()(np.array([*range(21), np.nan])[:, None])
    assert votes.argmax(axis=1).tolist() == [*range(1, 40, 2), 40, 40]
