"""Tests for the histograms used to train boosted trees."""

import pickle

import numpy as np

from gatelens.models import boosting


def test_partial_histograms_serialize_sparsely_and_sum_exactly():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 2, (200, 6)).astype(np.uint8)
    target = rng.integers(0, 2, 200)
    bins[150:, 4] = 9
    tree = {"inputs": np.zeros(4, np.intp), "last_left_bins": np.zeros(4, np.intp)}
    block = {
        "bins": bins,
        "margins": np.zeros((200, 2)),
        "target": target,
        "weight": np.ones(200),
    }

    def serialize_histograms(rows: slice) -> bytes:
        block_slice = {name: values[rows] for name, values in block.items()}
        return pickle.dumps(
            boosting._histograms(tree, [2, 3], 2.0**-40, block_slice)["sums"]
        )

    expected = np.zeros((5, 6, 2, 32))
    for row_bins, label in zip(bins, target):
        expected[:, np.arange(6), row_bins[0], row_bins] += np.array(
            [label - 0.5, 0.5 - label, 0.25, 0.25, 1]
        )[:, None]
    payloads = [
        serialize_histograms(rows) for rows in (slice(0), slice(150), slice(150, None))
    ]
    assert np.array_equal(
        np.add(np.add(*map(pickle.loads, payloads[:2])), pickle.loads(payloads[2])),
        expected,
    )
    assert max(map(len, payloads)) < expected.nbytes / 4
