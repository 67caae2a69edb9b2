"""Tests that boosted tree margins equal the sum of the leaf values."""

import tracemalloc

import numpy as np

from gatelens.models.boosting import BoostedTrees
from gatelens.models.trees import traverse_trees


def test_margins_accumulate_without_materializing_all_leaf_values():
    rng = np.random.default_rng(10)
    split_features = rng.integers(0, 5, (300, 8))
    thresholds = rng.normal(size=(300, 8))
    rows = rng.normal(size=(2000, 5))
    leaf_values = rng.normal(size=(300, 8, 8)).astype(np.float32)
    model = BoostedTrees(
        split_features, thresholds, leaf_values, np.ones((300, 8)), np.zeros(8)
    )
    tree_outputs = leaf_values[
        np.arange(300)[:, None], traverse_trees(split_features, thresholds, rows, 3)
    ]
    tracemalloc.start()
    try:
        margins = model.margins(rows)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        np.array_equal(margins, tree_outputs.sum(axis=0, dtype=float))
        and peak_bytes < tree_outputs.nbytes / 2
    )
