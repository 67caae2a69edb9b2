"""Exact Shapley values (TreeSHAP) for boosted trees, as defined by Lundberg, Erion and Lee (2018).

A feature absent from the coalition follows both branches, weighted by their training row counts. A leaf's
contribution to the output is then a product with one factor per feature on its path. The Shapley weights of
such a product are integrals of a polynomial over [0, 1], which Gauss-Legendre quadrature evaluates exactly.
"""

from __future__ import annotations

import numpy as np

from gatelens.models.boosting import BoostedTrees


def shapley_values(
    model: BoostedTrees, vectors: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return per-row feature contributions to the margin of the class in ``targets``, relative to its training mean."""
    depth = model.depth
    points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    leaves = np.arange(1 << depth) + (1 << depth)
    path_nodes = leaves[:, None] >> np.arange(depth - 1, -1, -1)
    parents = path_nodes >> 1
    is_right_child = (path_nodes & 1) == 1

    shap_values = np.zeros(vectors.shape)
    for features, thresholds, leaf_values, cover in zip(
        model.inputs, model.thresholds, model.steps, model.leaf_rows
    ):
        cover_by_level = [
            cover.reshape(1 << level, -1).sum(axis=1) for level in range(depth + 1)
        ]
        node_cover = np.concatenate([[0], *cover_by_level])
        has_rows = cover > 0
        path_features = features[parents[has_rows]]
        zero_fractions = (
            node_cover[path_nodes[has_rows]] / node_cover[parents[has_rows]]
        )
        one_fractions = (
            vectors[:, path_features] > thresholds[parents[has_rows]]
        ) == is_right_child[has_rows]
        _merge_repeated_features(path_features, one_fractions, zero_fractions)

        contributions = np.zeros(one_fractions.shape)
        for inclusion_prob, weight in zip((points + 1) / 2, weights / 2):
            factors = one_fractions * inclusion_prob + zero_fractions * (
                1 - inclusion_prob
            )
            contributions += weight * factors.prod(axis=2, keepdims=True) / factors
        contributions *= (one_fractions - zero_fractions) * leaf_values[has_rows][
            :, targets
        ].T[:, :, None]
        shap_values += (
            contributions.reshape(len(vectors), -1)
            @ np.eye(vectors.shape[1])[path_features.ravel()]
        )
    return shap_values


def _merge_repeated_features(
    path_features: np.ndarray, one_fractions: np.ndarray, zero_fractions: np.ndarray
) -> None:
    """Merge each path's splits on the same feature into the first one, in place, setting the later factors to 1."""
    for level in range(path_features.shape[1]):
        first_level = (path_features == path_features[:, level, None]).argmax(axis=1)
        paths = np.flatnonzero(first_level < level)
        one_fractions[:, paths, first_level[paths]] &= one_fractions[:, paths, level]
        zero_fractions[paths, first_level[paths]] *= zero_fractions[paths, level]
        one_fractions[:, paths, level], zero_fractions[paths, level] = True, 1.0
