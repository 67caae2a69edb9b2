"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) stored in flat arrays.

Nodes are numbered so that each layer contains a prefix of the node ids. A layer is an adjacency-list
matrix with one row of neighbours per node, padded with -1, and node 0 is the entry point. Queries run
in lockstep batches so that graph traversal is vectorized; nodes are also inserted in batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gatelens.llm.kernels.arrays import (
    lengths_to_offsets,
    is_run_start,
    ragged_indices,
    split,
)

NO_NODE = -1
_BATCH_SIZE = 192


def _layer_shapes(n_nodes: int, links: int) -> list[tuple[int, int]]:
    """Return the layer shapes, shrinking by a factor of ``links`` per level. The base layer has twice the degree."""
    shapes = [(n_nodes, 2 * links)]
    while shapes[-1][0] >= 2 * links:
        shapes.append((shapes[-1][0] // links, links))
    return shapes


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


@dataclass
class HNSWGraph:
    """An HNSW index of unit vectors, with adjacency lists ordered from the base layer up."""

    units: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HNSWGraph:
        """Build an index from unit vectors, which must be in random order."""
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in _layer_shapes(len(vectors), links)
            ],
        )
        n_inserted = 1
        for top_level in reversed(range(len(graph.layers))):
            while n_inserted < len(graph.layers[top_level]):
                end = min(
                    2 * n_inserted,
                    n_inserted + _BATCH_SIZE,
                    len(graph.layers[top_level]),
                )
                graph._insert(
                    np.arange(n_inserted, end, dtype=np.int32), top_level, links, beam
                )
                n_inserted = end
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, links: int
    ) -> HNSWGraph:
        """Restore a graph from its unit vectors and the output of :meth:`flat`."""
        shapes = _layer_shapes(len(vectors), links)
        flat_layers = split(
            neighbours, lengths_to_offsets([rows * width for rows, width in shapes])
        )
        return cls(
            vectors, [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]
        )

    def flat(self) -> np.ndarray:
        """Flatten all layers into a single array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each unit query vector, nearest first."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            results.append(self._explore(batch, self._descend(batch, 0), 0, beam)[0])
        return np.concatenate(results)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.units.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, dot_products)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point into ``level`` by greedy search through the layers above it."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points, _ = self._explore(queries, entry_points, upper_level, 1)
        return entry_points

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, ...]:
        """Run a best-first search in one layer until each query's top ``beam`` nodes have all been expanded."""
        layer = self.layers[level]
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        scores = self._scores(queries, nodes)
        unexpanded = nodes != NO_NODE
        # The extra last column is indexed by NO_NODE, so padding always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[
            np.arange(len(queries))[:, None], entry_points
        ] = True
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            positions = unexpanded[active].argmax(axis=1)
            unexpanded[active, positions] = False
            neighbours = layer[nodes[active, positions]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], neighbours)]
            )
            top_idx = np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam]
            top_idx += np.arange(len(active))[:, None] * merged_scores.shape[1]
            scores[active] = merged_scores.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            unexpanded[active] = np.hstack(
                [unexpanded[active], neighbours != NO_NODE]
            ).take(top_idx)
        return nodes, scores

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours from candidates sorted nearest first, using the HNSW diversity heuristic.

        A candidate closer to a selected neighbour than to the node itself is only used to fill spare slots.
        This preserves the edges that lead out of a dense cluster.
        """
        vectors = self.units.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :]
        is_selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                dominates[:, i, i + 1 :] & is_selected[:, i, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(~is_selected, axis=1, kind="stable")[:, :k], 1
        )

    def _insert(self, batch: np.ndarray, top_level: int, links: int, beam: int) -> None:
        queries = self.units[batch]
        # Nodes in this batch are not reachable through the graph yet, so add the earlier ones directly as candidates.
        earlier = np.tri(len(batch), k=-1, dtype=bool)
        peers = np.where(earlier, batch, NO_NODE)
        peer_scores = np.where(earlier, queries @ queries.T, -np.inf)
        nodes = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            nodes, scores = self._explore(queries, nodes, level, beam)
            selected = self._diverse(
                *_top_k(
                    np.hstack([nodes, peers]), np.hstack([scores, peer_scores]), beam
                ),
                links,
            )
            self.layers[level][batch, : selected.shape[1]] = selected
            self._link_back(self.layers[level], batch, selected)

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, and prune adjacency lists that exceed the maximum degree."""
        rows, columns = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[rows, columns], kind="stable")
        sources = batch[rows[order]]
        targets = neighbours[rows, columns][order]
        group_starts = np.flatnonzero(is_run_start(targets))
        targets = targets[group_starts]
        n_new_edges = np.diff(group_starts, append=len(sources))
        max_degree = layer.shape[1]
        degrees = (layer[targets] != NO_NODE).sum(axis=1)
        adjacency = np.pad(
            layer[targets], ((0, 0), (0, n_new_edges.max())), constant_values=NO_NODE
        )
        target_idx, offsets = ragged_indices(n_new_edges)
        adjacency[target_idx, degrees[target_idx] + offsets] = sources

        new_degrees = degrees + n_new_edges
        overflow_rows = np.argsort(new_degrees, kind="stable")[
            np.count_nonzero(new_degrees <= max_degree) :
        ]
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            chunk = overflow_rows[start : start + _BATCH_SIZE]
            candidates = adjacency[chunk, : new_degrees[chunk[-1]]]
            scores = self._scores(self.units[targets[chunk]], candidates)
            adjacency[chunk, :max_degree] = self._diverse(
                *_top_k(candidates, scores, candidates.shape[1]), max_degree
            )
        layer[targets] = adjacency[:, :max_degree]
