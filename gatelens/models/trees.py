"""Array-backed complete binary trees: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Row and tree batch sizes, chosen so that the bitmasks fit in the CPU cache.
ROUTED_ROWS, _TREES_AT_A_TIME = 2560, 20


def traverse_trees(
    features: np.ndarray, thresholds: np.ndarray, rows: np.ndarray, depth: int
) -> np.ndarray:
    """Return the node each row reaches in each tree after ``depth`` splits, as an offset within that level.

    ``features`` and ``thresholds`` have shape ``(n_trees, n_nodes)``. A row goes right if its value
    for the node's feature exceeds the threshold.
    """
    n_trees, n_nodes = features.shape
    tree_offsets = (np.arange(n_trees) * n_nodes)[:, None]
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    node = np.ones((n_trees, len(rows)), dtype=np.intp)
    for _ in range(depth):
        flat_idx = node + tree_offsets
        goes_right = rows.take(features.take(flat_idx) + row_offsets) > thresholds.take(
            flat_idx
        )
        node += node
        node += goes_right
    return node - (1 << depth)


@dataclass(frozen=True)
class BitmaskRouter:
    """Routes batches of thousands of rows through many trees of arbitrary shape.

    The rows at a node are a bitmask with one bit per row, so one operation splits 64 rows. ``tests`` pairs each
    feature with its distinct thresholds, and each test is evaluated once for all nodes that share it. ``groups``
    holds the split nodes of each level for each batch of trees.
    """

    tests: Sequence[tuple[int, np.ndarray]]
    groups: Sequence[Sequence[tuple[np.ndarray, ...]]]
    n_trees: int
    depth: int

    @classmethod
    def of(
        cls,
        roots: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        children: np.ndarray,
        depth: int,
    ) -> BitmaskRouter:
        """Build a router for the first ``depth`` levels from concatenated node arrays. A leaf is its own child."""
        is_split = children[:, 0] != np.arange(len(children))
        tests = []
        test_ids = np.zeros(len(features), np.int32)
        n_tests = 0
        for feature in np.unique(features[is_split]):
            nodes = np.flatnonzero(is_split & (features == feature))
            cutoffs, inverse = np.unique(thresholds[nodes], return_inverse=True)
            tests.append((int(feature), cutoffs))
            test_ids[nodes], n_tests = n_tests + inverse, n_tests + len(cutoffs)
        groups = []
        for start in range(0, len(roots), _TREES_AT_A_TIME):
            nodes, levels = roots[start : start + _TREES_AT_A_TIME], []
            tree_ids = mask_ids = np.arange(len(nodes))
            while len(levels) < depth and is_split[nodes].any():
                nodes, tree_ids, mask_ids = (
                    values[is_split[nodes]] for values in (nodes, tree_ids, mask_ids)
                )
                levels.append(
                    (
                        mask_ids.astype(np.int32),
                        test_ids[nodes],
                        *np.unique(tree_ids, return_index=True),
                    )
                )
                # All left-child masks are stored before the right-child masks.
                mask_ids = np.arange(2 * len(nodes)).reshape(2, -1).T.ravel()
                nodes, tree_ids = children[nodes].ravel(), tree_ids.repeat(2)
            groups.append(levels)
        return cls(tests, groups, len(roots), depth)

    @classmethod
    def of_complete(cls, features: np.ndarray, thresholds: np.ndarray) -> BitmaskRouter:
        """Build a router from trees in the :func:`traverse_trees` format, where each path is a leaf index."""
        n_trees, width = features.shape
        is_split = thresholds < np.inf
        for node in range(width - 1, 1, -1):
            is_split[:, node // 2] |= is_split[:, node]
        nodes = np.arange(features.size).reshape(n_trees, width, 1)
        children = np.where(
            is_split[:, :, None], nodes + np.arange(width)[:, None] + [0, 1], nodes
        ).reshape(-1, 2)
        return cls.of(
            nodes[:, 1, 0],
            features.ravel(),
            thresholds.ravel(),
            children,
            width.bit_length() - 1,
        )

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Return the decision path per tree and row as ``depth`` bits, with 1 where the value exceeds the threshold."""
        n_rows = len(rows)
        columns = np.zeros((rows.shape[1], n_rows + -n_rows % 64))
        columns[:, :n_rows] = rows.T
        paths = np.zeros(
            (self.n_trees, columns.shape[1]), np.min_scalar_type((1 << self.depth) - 1)
        )
        if not self.tests:
            return paths[:, :n_rows]
        with np.errstate():
            # With the default buffer size, NumPy would copy both operands before comparing them.
            np.setbufsize(64)
            exceeds = [
                np.packbits(columns[feature] > cutoffs[:, None], axis=1)
                for feature, cutoffs in self.tests
            ]
        exceeds = np.concatenate(exceeds).view(np.uint64)
        for group_idx, levels in enumerate(self.groups):
            group_paths = paths[group_idx * _TREES_AT_A_TIME :][:_TREES_AT_A_TIME]
            masks = np.full((len(group_paths), exceeds.shape[1]), ~np.uint64(0))
            for mask_ids, test_ids, tree_ids, tree_offsets in levels:
                parent_masks = masks
                masks = np.empty((2 * len(mask_ids), exceeds.shape[1]), np.uint64)
                left = parent_masks.take(
                    mask_ids, axis=0, out=masks[: len(mask_ids)], mode="clip"
                )
                right = exceeds.take(
                    test_ids, axis=0, out=masks[len(mask_ids) :], mode="clip"
                )
                right &= left
                left ^= right
                goes_right = np.zeros((len(group_paths), exceeds.shape[1]), np.uint64)
                goes_right[tree_ids] = np.bitwise_or.reduceat(right, tree_offsets)
                group_paths += group_paths
                group_paths += np.unpackbits(goes_right.view(np.uint8), axis=1)
            group_paths <<= self.depth - len(levels)
        return paths[:, :n_rows]


def sum_leaf_values(values: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values in tree order. ``values`` and ``leaves`` both have one entry per tree."""
    total = np.zeros((leaves.shape[1], *values.shape[2:]))
    for tree_values, tree_leaves in zip(values, leaves):
        total += tree_values.take(tree_leaves, axis=0)
    return total
