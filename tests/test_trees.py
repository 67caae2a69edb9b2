"""Tests comparing bitmask routing with row-by-row tree traversal."""

import numpy as np
import pytest

from gatelens.models.trees import BitmaskRouter, traverse_trees


@pytest.mark.parametrize("n_rows, unsplit", [(1, 0.0), (333, 0.4), (64, 1.0)])
def test_bitmask_router_matches_traversal_and_deduplicates_split_conditions(
    n_rows, unsplit
):
    rng = np.random.default_rng(9)
    split_features = rng.integers(0, 6, (45, 256))
    thresholds = rng.integers(0, 4, (45, 256)).astype(float)
    thresholds[rng.random(thresholds.shape) < unsplit] = np.inf
    rows = rng.choice([0, 1, 2, 3.5, np.nan, np.inf], (n_rows, 6))
    router = BitmaskRouter.of_complete(split_features, thresholds)
    assert np.array_equal(
        router.paths(rows), traverse_trees(split_features, thresholds, rows, 8)
    )
    assert sum(len(edges) for _, edges in router.tests) <= len(
        set(zip(split_features.flat, thresholds.flat))
    )
