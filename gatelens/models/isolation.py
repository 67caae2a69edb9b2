"""Isolation forest, after Liu, Ting and Zhou (2008): odd rows are set apart by few random splits."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.domain import SEED
from gatelens.functions.numbers import seeded_uniform
from gatelens.models.arrays import to_numpy
from gatelens.models.trees import BitmaskRouter, sum_leaf_values

TREES = 200
SAMPLE_SIZE = 256


def expected_path_length(n_rows: int) -> float:
    """Mean number of random splits that set one of ``n_rows`` rows apart."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def grow_tree(
    sample: np.ndarray, depth: int, random: np.random.Generator
) -> dict[str, np.ndarray]:
    """One tree. A branch that ends early leads left from there on, to the leaf with its path length."""
    width = 1 << depth
    inputs = np.zeros(width, np.int64)
    thresholds = np.full(width, np.inf)
    path_lengths = np.zeros(width)
    pending = [(1, 0, sample)]
    while pending:
        node, level, rows = pending.pop()
        varying = (
            np.flatnonzero(np.ptp(rows, axis=0))
            if level < depth and len(rows) > 1
            else ()
        )
        if len(varying) == 0:
            path_lengths[(node << (depth - level)) - width] = (
                level + expected_path_length(len(rows))
            )
            continue
        inputs[node] = varying[random.integers(len(varying))]
        values = rows[:, inputs[node]]
        thresholds[node] = random.uniform(values.min(), values.max())
        right = values > thresholds[node]
        pending += [
            (2 * node, level + 1, rows[~right]),
            (2 * node + 1, level + 1, rows[right]),
        ]
    return {"inputs": inputs, "thresholds": thresholds, "path_lengths": path_lengths}


def _candidate_sampling_params(
    n_rows: int, sample_size: int, seed: int
) -> tuple[float, Column]:
    """The chance that a tree is offered a row, and the first tree that is."""
    chance = min((sample_size + 8 * math.sqrt(sample_size) + 64) / n_rows, 1.0)
    return chance, (
        F.floor(F.log1p(-seeded_uniform(seed)) / math.log1p(-chance))
        if chance < 1
        else F.lit(0)
    )


def is_candidate(
    n_rows: int, trees: int = TREES, sample_size: int = SAMPLE_SIZE, seed: int = SEED
) -> Column:
    """Whether :func:`draw_candidates` offers a row to any tree. The vectors of the others are not needed for a fit."""
    return _candidate_sampling_params(n_rows, sample_size, seed)[1] < trees


def draw_candidates(
    rows: DataFrame, n_rows: int, trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Rows paired with trees. Per ``tree``, the ``sample_size`` with the least ``draw`` are a uniform sample.

    Every row is offered to every tree independently, by hashes of its event id. In a large log hardly
    any row is offered at all, so one geometric draw finds a row's first tree, and only the rows that
    have one draw for the later trees. Each tree is offered eight standard deviations more than it needs.
    """
    chance, first = _candidate_sampling_params(n_rows, sample_size, seed)
    offered = rows.withColumn("_first", first).filter(F.col("_first") < trees)
    paired = offered.withColumn(
        "tree", F.explode(F.sequence(F.col("_first").cast("int"), F.lit(trees - 1)))
    )
    draw = seeded_uniform(seed, "tree") * F.when(
        F.col("tree") == F.col("_first"), chance
    ).otherwise(1.0)
    return paired.withColumn("draw", draw).filter(F.col("draw") < chance).drop("_first")


@dataclass(frozen=True)
class IsolationForest:
    """Trees in the layout of :mod:`gatelens.models.trees`, with a path length for each leaf."""

    inputs: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    sample_size: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        column: str,
        n_rows: int,
        trees: int = TREES,
        sample_size: int = SAMPLE_SIZE,
        seed: int = SEED,
    ) -> IsolationForest:
        """Grow each tree in a task, on its own sample from all ``n_rows`` vectors in ``column``."""
        sample_size = min(sample_size, n_rows)
        depth = max(1, math.ceil(math.log2(sample_size)))

        def grow(candidates: pa.Table) -> pa.Table:
            number = candidates["tree"][0].as_py()
            sample = to_numpy(candidates[column])[
                np.argsort(to_numpy(candidates["draw"]))[:sample_size]
            ]
            tree = grow_tree(sample, depth, np.random.default_rng([seed, number]))
            return pa.table(
                {"tree": [number], **{name: [values] for name, values in tree.items()}}
            )

        candidates = draw_candidates(
            rows.select("event_id", column), n_rows, trees, sample_size, seed
        )
        schema = "tree long, inputs array<long>, thresholds array<double>, path_lengths array<double>"
        grown = sorted(
            candidates.drop("event_id")
            .groupBy("tree")
            .applyInArrow(grow, schema)
            .collect()
        )
        _, *parameters = map(np.array, zip(*grown))
        return cls(*parameters, sample_size)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """A score in (0, 1] per row; higher is odder."""
        return self.scorer()(rows)

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """:meth:`score` with the trees prepared once, for many batches."""
        router = BitmaskRouter.of_complete(self.inputs, self.thresholds)
        lengths = self.path_lengths
        expected = max(expected_path_length(int(self.sample_size)), 1.0)
        return lambda rows: 2.0 ** (
            -(sum_leaf_values(lengths, router.paths(rows)) / len(lengths)) / expected
        )
