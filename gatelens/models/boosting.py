"""Gradient-boosted trees for several classes. MLlib's own boosting handles two classes only.

Each iteration adds one tree whose leaves hold a Newton step of the softmax loss for every class. The
training rows stay on the executors, binned and with their margins. A tree is grown level by level: tasks
add up histograms of the current gradients over all inputs, and the driver sees only these sums and
chooses the splits. Gradients are rounded so that their sums are exact, whatever the order of adding.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame

from gatelens.models.arrays import (
    Arrays,
    add_up,
    to_array_blocks,
    evaluate,
    load_arrays,
    save_arrays,
    repartition_for_training,
)
from gatelens.models.trees import (
    ROUTED_ROWS,
    BitmaskRouter,
    sum_leaf_values,
    traverse_trees,
)
from gatelens.sources.files import Folder

log = logging.getLogger(__name__)

ITERATIONS = 300
LEARNING_RATE = 0.05
DEPTH = 6

_BINS = 32
_L2_PENALTY = 1.0
_LEAST_ROWS_PER_LEAF = 20
_LEAST_ROWS_PER_TASK = 4096
_MOST_ROWS_PER_TASK = 250_000

# Bin edges are taken from this many weighted values of each input.
_SUMMARY_POINTS = 1024

# After this many trees the margins are derived afresh from the binned rows, which keeps their lineage short.
_TREES_PER_LINEAGE = 20

_FILE = "boosted_trees.npz"


def softmax(margins: np.ndarray) -> np.ndarray:
    """Probabilities from margins, per row."""
    raised = np.exp(margins - margins.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class BoostedTrees:
    """Trees in the layout of :mod:`gatelens.models.trees`.

    Per leaf, ``steps`` holds what it adds to each class's margin and ``leaf_rows`` how many training
    rows reached it. ``start`` is 0, or minus infinity for a class that was absent from training.
    """

    inputs: np.ndarray
    thresholds: np.ndarray
    steps: np.ndarray
    leaf_rows: np.ndarray
    start: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        class_sizes: Sequence[int],
        trees: int = ITERATIONS,
        depth: int = DEPTH,
        learning_rate: float = LEARNING_RATE,
    ) -> BoostedTrees:
        """Train on rows of ``(event_id, vector, target, weight)`` whose weights average one.

        This takes a job for each level of each tree. What a lost executor held is derived again from
        a stored copy of the binned rows and the trees so far.
        """
        # This class travels to tasks with all that its methods name, which the state of scratch folders cannot.
        from gatelens.sources.scratch import create_scratch_folder, scratch_scope

        n_rows = sum(class_sizes)
        columns = ("vector", "target", "weight")
        start = np.where(np.array(class_sizes) > 0, 0, -np.inf).astype(np.float32)
        dealt = repartition_for_training(
            examples,
            n_rows,
            _LEAST_ROWS_PER_TASK,
            *columns,
            most_per_task=_MOST_ROWS_PER_TASK,
        )
        # No sum of gradients exceeds the number of rows, so multiples of this add up without rounding.
        unit = 2.0 ** (n_rows.bit_length() - 52)
        with scratch_scope(), ExitStack() as held:

            def hold(blocks: RDD[Arrays]) -> RDD[Arrays]:
                held.callback(lambda: blocks.is_cached and blocks.unpersist())
                return blocks.persist(StorageLevel.MEMORY_AND_DISK)

            shares = hold(to_array_blocks(dealt, dict).mapPartitions(_concat_blocks))
            summaries = add_up(
                shares.map(_sketch_features),
                lambda *both: _quantile_sketch(*np.hstack(both)),
            )
            edges = np.array([_bin_edges(*summary) for summary in summaries.values()])
            # Every task carries its lineage. That of a copy spares thousands of them the query plan of ``examples``.
            copy = (create_scratch_folder(examples.sparkSession) / "binned").path
            shares.map(partial(_bin_block, edges, start)).saveAsPickleFile(copy, 1)
            shares.unpersist()
            current = binned = hold(shares.context.pickleFile(copy, 1))
            grown = [_grow_tree(current, depth, learning_rate, unit)]
            while len(grown) < trees:
                earlier = current
                if len(grown) % _TREES_PER_LINEAGE:
                    current = hold(current.map(partial(_update_margins, grown[-1:])))
                else:
                    so_far = binned.context.broadcast(list(grown))
                    held.callback(so_far.destroy)
                    current = hold(
                        binned.map(partial(_update_margins_from_broadcast, so_far))
                    )
                    log.info("boosting: %d trees finished", len(grown))
                grown.append(_grow_tree(current, depth, learning_rate, unit))
                if earlier is not binned:
                    earlier.unpersist()
        stacked = {name: np.array([tree[name] for tree in grown]) for name in grown[0]}
        thresholds = edges[stacked["inputs"], stacked.pop("last_left_bins")]
        return cls(thresholds=thresholds, start=start, **stacked)

    @property
    def depth(self) -> int:
        """The number of splits from a root to a leaf."""
        return self.inputs.shape[1].bit_length() - 1

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """The summed steps of all trees, per row and class."""
        return self._margin_finder()(vectors)

    def _margin_finder(self) -> Callable[[np.ndarray], np.ndarray]:
        router = BitmaskRouter.of_complete(self.inputs, self.thresholds)
        start = self.start
        steps = self.steps.astype(float)
        return lambda vectors: start + sum_leaf_values(steps, router.paths(vectors))

    def with_probabilities(self, rows: DataFrame, vectors: Column) -> DataFrame:
        """Add ``probabilities``, one per class, for the input ``vectors``."""
        margins = self._margin_finder()
        fields = "probabilities array<double>"
        scores = evaluate(
            lambda values: [softmax(margins(values))], vectors, fields, ROUTED_ROWS
        )
        return rows.withColumn("probabilities", scores["probabilities"])

    def save(self, folder: Folder) -> None:
        """Store the trees."""
        save_arrays(folder, _FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> BoostedTrees:
        """Read what :meth:`save` stored."""
        return cls(**load_arrays(folder, _FILE))


def _concat_blocks(blocks: Iterable[Arrays]) -> Iterator[Arrays]:
    if blocks := list(blocks):
        yield {
            name: np.concatenate([block[name] for block in blocks])
            for name in blocks[0]
        }


def _quantile_sketch(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distinct values and their weights. Where there are too many, a value stands in for some below it."""
    values, codes = np.unique(values, return_inverse=True)
    up_to = np.bincount(codes, weights).cumsum()
    if len(values) > _SUMMARY_POINTS:
        chosen = np.unique(
            up_to.searchsorted(np.linspace(0, up_to[-1], _SUMMARY_POINTS))
        )
        values, up_to = values[chosen], up_to[chosen]
    return np.stack([values, np.diff(up_to, prepend=0)])


def _sketch_features(block: Arrays) -> Arrays:
    return {
        str(place): _quantile_sketch(values, block["weight"])
        for place, values in enumerate(block["vector"].T)
    }


def _bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Upper bin edges from an input's summary, padded with infinity. By their weights, classes have an equal say."""
    if len(values) >= _BINS:
        values = np.unique(
            np.quantile(
                values,
                np.arange(1, _BINS) / _BINS,
                weights=weights,
                method="inverted_cdf",
            )
        )
    return np.pad(values, (0, _BINS - len(values)), constant_values=np.inf)


def _bin_block(edges: np.ndarray, start: np.ndarray, block: Arrays) -> Arrays:
    bins = np.column_stack(
        [own[:-1].searchsorted(values) for own, values in zip(edges, block["vector"].T)]
    )
    margins = np.tile(start.astype(float), (len(bins), 1))
    return {
        "bins": bins.astype(np.uint8),
        "margins": margins,
        "target": block["target"],
        "weight": block["weight"],
    }


def _node_indices(tree: Arrays, block: Arrays, level: int) -> np.ndarray:
    return traverse_trees(
        tree["inputs"][None], tree["last_left_bins"][None], block["bins"], level
    )[0]


def _update_margins(trees: Sequence[Arrays], block: Arrays) -> Arrays:
    margins = block["margins"].copy()
    for tree in trees:
        margins += tree["steps"][
            _node_indices(tree, block, len(tree["inputs"]).bit_length() - 1)
        ]
    return block | {"margins": margins}


def _update_margins_from_broadcast(trees: Broadcast, block: Arrays) -> Arrays:
    return _update_margins(trees.value, block)


@dataclass(frozen=True)
class _SparseHistogram:
    """Histograms on their way from a task, without the cells that no row fell into. NumPy sees them whole."""

    shape: tuple[int, ...]
    cells: np.ndarray
    sums: np.ndarray

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        whole = np.zeros(self.shape, dtype)
        for own, values in zip(whole.reshape(len(whole), -1), self.sums):
            own[self.cells] = values
        return whole


def _histograms(
    tree: Arrays, nodes: Sequence[int], unit: float, block: Arrays
) -> dict[str, _SparseHistogram]:
    """Sums per measure, input, node and bin, for some ``nodes`` of one level.

    The measures are each class's gradient, each class's curvature, and the number of rows.
    """
    level = nodes[0].bit_length() - 1
    slots = np.full(1 << level, -1)
    slots[np.array(nodes) - (1 << level)] = np.arange(len(nodes))
    slots = slots[_node_indices(tree, block, level)]
    rows = np.flatnonzero(slots >= 0)
    shares = np.ascontiguousarray(softmax(block["margins"].take(rows, axis=0)).T)
    is_target = block["target"][rows] == np.arange(len(shares))[:, None]
    scale = block["weight"][rows] / unit
    # As the parts of a complex number, a class's gradient and curvature are added in one step.
    measures = np.empty(shares.shape, complex)
    measures.real, measures.imag = np.rint((shares - is_target) * scale), np.rint(
        shares * (1 - shares) * scale
    )
    n_inputs = block["bins"].shape[1]
    n_cells = len(nodes) * _BINS
    sums, counts = np.zeros((len(measures), n_inputs, n_cells), complex), np.empty(
        (1, n_inputs, n_cells)
    )
    first_cells = slots[rows] * _BINS
    for place, bins in enumerate(block["bins"].take(rows, axis=0).T):
        cells = first_cells + bins
        counts[0, place] = np.bincount(cells, minlength=n_cells)
        for own, values in zip(sums[:, place], measures):
            np.add.at(own, cells, values)
    filled = np.flatnonzero(counts)
    sums, counts = (
        values.reshape(len(values), -1).take(filled, axis=1)
        for values in (sums, counts)
    )
    sums = np.concatenate([sums.real * unit, sums.imag * unit, counts])
    return {
        "sums": _SparseHistogram((len(sums), n_inputs, len(nodes), _BINS), filled, sums)
    }


def _newton_steps(sums: np.ndarray) -> np.ndarray:
    n_classes = len(sums) // 2
    return -sums[:n_classes] / (sums[n_classes:-1] + _L2_PENALTY)


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return -(sums[: len(sums) // 2] * _newton_steps(sums)).sum(axis=0)


def _best_split(left: np.ndarray) -> tuple[int, int] | None:
    """The input and last left bin that gain most, if any gains, from a node's sums up to each bin."""
    whole = left[:, 0, -1:]
    # An empty bin splits the rows as the one before it does.
    is_filled = np.diff(left[-1], prepend=0) > 0
    allowed = np.flatnonzero(
        is_filled & (np.minimum(left[-1], whole[-1] - left[-1]) >= _LEAST_ROWS_PER_LEAF)
    )
    options = left.reshape(len(left), -1).take(allowed, axis=1)
    gains = (
        _structure_score(options)
        + _structure_score(whole - options)
        - _structure_score(whole)
    )
    return divmod(allowed[gains.argmax()], _BINS) if gains.max(initial=0) > 0 else None


def _grow_tree(
    blocks: RDD[Arrays], depth: int, learning_rate: float, unit: float
) -> Arrays:
    """The next tree. A node without a useful split sends all its rows left."""
    tree = {
        "inputs": np.zeros(1 << depth, np.intp),
        "last_left_bins": np.full(1 << depth, _BINS - 1),
    }

    def sums_up_to_bin(nodes: list[int]) -> dict[int, np.ndarray]:
        sums = np.asarray(
            add_up(blocks.map(partial(_histograms, tree, nodes, unit)))["sums"]
        )
        return {
            node: sums[:, :, slot].cumsum(axis=2) for slot, node in enumerate(nodes)
        }

    open_nodes = sums_up_to_bin([1])
    leaves = {1: open_nodes[1][:, 0, -1]}
    for level in range(1, depth + 1):
        smaller = []
        for node, left in open_nodes.items():
            if split := _best_split(left):
                tree["inputs"][node], tree["last_left_bins"][node] = split
                leaves[2 * node] = left[:, split[0], split[1]]
                leaves[2 * node + 1] = leaves.pop(node) - leaves[2 * node]
                smaller.append(
                    min(2 * node, 2 * node + 1, key=lambda child: leaves[child][-1])
                )
        if level == depth or not smaller:
            break
        # Only the smaller child is added up. The other has the rest.
        counted = sums_up_to_bin(smaller)
        open_nodes = counted | {
            node ^ 1: open_nodes[node // 2] - own for node, own in counted.items()
        }
    sums = np.zeros((len(next(iter(leaves.values()))), 1 << depth))
    for node, own in leaves.items():
        sums[:, (node << (depth + 1 - node.bit_length())) - (1 << depth)] = own
    return tree | {
        "steps": (learning_rate * _newton_steps(sums).T).astype(np.float32),
        "leaf_rows": sums[-1],
    }
