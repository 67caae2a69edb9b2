"""Jaccard similarity join of two bounded collections of sets, using a compressed prefix tree.

Each indexed set is a path from the root with its elements in ascending order, and non-branching
chains are compressed into single edges. All probe sets traverse the tree together. The overlap with
an edge is computed once for all sets below it, and a subtree is pruned for a probe as soon as the
remaining elements on both sides cannot reach the required overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from gatelens.llm.kernels.arrays import lengths_to_offsets, split


@dataclass
class _Node:
    edge: np.ndarray
    # Pruning bounds for this subtree: maximum suffix length from the start of the edge, and minimum set size.
    longest_rest: int
    least_size: int
    ending: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


class PrefixTree:
    """An index of sets stored as ``paths`` of sorted integers. A path may omit elements that no probe can contain."""

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        order = sorted(
            range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )
        paths, sizes = [paths[set_id] for set_id in order], sizes[order].tolist()
        lengths = [len(path) for path in paths]
        prefix_lengths = [
            _common_prefix_length(left, right) for left, right in pairwise(paths)
        ]
        self.roots: list[_Node] = []
        stack = [(0, len(paths), 0, self.roots)] if paths else []
        while stack:
            low, high, start, siblings = stack.pop()
            end = min(prefix_lengths[low : high - 1], default=lengths[low])
            node = _Node(
                paths[low][start:end],
                max(lengths[low:high]) - start,
                min(sizes[low:high]),
            )
            siblings.append(node)
            split_points = [
                i + 1 for i in range(low, high - 1) if prefix_lengths[i] == end
            ]
            for child_low, child_high in pairwise([low, *split_points, high]):
                if lengths[child_low] == end:
                    node.ending.append(order[child_low])
                else:
                    stack.append((child_low, child_high, end, node.children))

    def matches(
        self,
        paths: Sequence[np.ndarray],
        sizes: np.ndarray,
        universe: int,
        threshold: Fraction,
    ) -> np.ndarray:
        """Return ``(set id, probe id, overlap)`` rows for pairs with Jaccard similarity of at least ``threshold``."""
        lengths = [len(path) for path in paths]
        probe_ids = np.repeat(np.arange(len(paths)), lengths)
        elements = np.concatenate(paths)
        membership = np.zeros((universe, len(paths)), np.uint8)
        membership[elements, probe_ids] = 1
        sorted_keys = probe_ids * universe + elements
        ends = lengths_to_offsets(lengths)[1:]

        def meets_threshold(
            overlaps: np.ndarray, probes: np.ndarray, size: int
        ) -> np.ndarray:
            return (
                overlaps * threshold.denominator
                >= (sizes[probes] + size - overlaps) * threshold.numerator
            )

        results = [np.zeros((0, 3), np.int64)]
        stack = [
            (root, np.arange(len(paths)), np.zeros(len(paths), np.int64))
            for root in self.roots
        ]
        while stack:
            node, probes, overlaps = stack.pop()
            if len(node.edge):
                remaining = ends[probes] - sorted_keys.searchsorted(
                    probes * universe + node.edge[0]
                )
                viable = meets_threshold(
                    overlaps + np.minimum(remaining, node.longest_rest),
                    probes,
                    node.least_size,
                )
                probes = probes[viable]
                if not len(probes):
                    continue
                overlaps = (
                    overlaps[viable]
                    + membership.take(node.edge, axis=0).sum(axis=0, dtype=np.int32)[
                        probes
                    ]
                )
            for set_id in node.ending:
                matched = np.flatnonzero(
                    meets_threshold(overlaps, probes, self.sizes[set_id])
                )
                results.append(
                    np.column_stack(
                        [
                            np.full(len(matched), set_id),
                            probes[matched],
                            overlaps[matched],
                        ]
                    )
                )
            stack += [(child, probes, overlaps) for child in node.children]
        return np.concatenate(results)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return ``(build id, probe id, overlap)`` rows for similar pairs, where the ids are indices into ``sets``.

    Sets must be sorted and non-empty. An element unique to one set cannot contribute to any overlap, so it
    counts towards the set's size but is omitted from its path. Near-duplicates then share most of their paths.
    """
    if not len(build_ids) or not len(probe_ids):
        return np.zeros((0, 3), np.int64)
    sizes = np.array([len(elements) for elements in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    dense_ids = np.cumsum(counts > 1) - 1
    is_shared = (counts > 1)[codes]
    paths = split(
        dense_ids[codes[is_shared]],
        lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)],
    )
    tree = PrefixTree([paths[set_id] for set_id in build_ids], sizes[build_ids])
    matches = tree.matches(
        [paths[set_id] for set_id in probe_ids],
        sizes[probe_ids],
        dense_ids[-1] + 1,
        threshold,
    )
    matches[:, 0], matches[:, 1] = build_ids[matches[:, 0]], probe_ids[matches[:, 1]]
    return matches[matches[:, 0] != matches[:, 1]]


def spanning_forest_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, codes = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = codes.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]
