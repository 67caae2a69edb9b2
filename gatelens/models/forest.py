"""Random forest attack classifier, trained with MLlib and scored in vectorised batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.domain import SEED
from gatelens.models.arrays import evaluate, repartition_for_training, to_numpy
from gatelens.models.trees import ROUTED_ROWS, BitmaskRouter
from gatelens.sources.files import Folder
from gatelens.sources.scratch import create_scratch_folder, scratch_scope

TREES = 140
DEPTH = 11

_MIN_ROWS_PER_TASK = 2048
_FOLDER = "forest"

# Tree levels resolved through a path-to-node lookup table. Deeper levels are traversed one at a time.
_ROUTED_LEVELS = 12

# Per-task memory limit for split statistics. A quarter of MLlib's default is just as fast and uses less heap.
_TASK_MB = 64


@dataclass(frozen=True)
class _Nodes:
    """The nodes of all trees, concatenated into flat arrays.

    Traversal starts at the tree's entry in ``roots`` and takes the second of a node's ``children`` unless the split
    feature is at most the threshold. A leaf is its own child, and ``shares`` holds its class probabilities.
    """

    roots: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    depth: int

    @classmethod
    def from_mllib(cls, model_folder: Folder) -> _Nodes:
        """Load the nodes of a saved MLlib forest trained on continuous features."""
        nodes_df = model_folder.spark.read.parquet((model_folder / "data").path).select(
            "treeID", "nodeData.*"
        )
        split_exprs = (
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
        )
        nodes = nodes_df.selectExpr(
            "treeID", "id", "leftChild", "rightChild", *split_exprs, "impurityStats"
        ).toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_ids, node_ids, left, right, features, thresholds, weighted_counts = map(
            to_numpy, nodes.columns
        )
        roots = np.flatnonzero(node_ids == 0)
        children = np.column_stack(
            [
                roots[tree_ids] + np.where(child < 0, node_ids, child)
                for child in (left, right)
            ]
        )
        level_nodes, depth = roots, 0
        while len(level_nodes := children[level_nodes[left[level_nodes] >= 0]].ravel()):
            depth += 1
        return cls(
            roots,
            features.astype(np.intp),
            thresholds,
            children,
            _normalise(weighted_counts),
            depth,
        )

    def voter(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that averages the trees' probabilities, summing in MLlib's order to match its rounding."""
        router = BitmaskRouter.of(
            self.roots,
            self.inputs,
            self.thresholds,
            self.children,
            min(self.depth, _ROUTED_LEVELS),
        )
        node_lookup = self.roots[:, None]
        for _ in range(router.depth):
            node_lookup = self.children[node_lookup].reshape(len(node_lookup), -1)

        def predict_proba(vectors: np.ndarray) -> np.ndarray:
            vectors = np.where(np.isnan(vectors), np.inf, vectors)
            votes = np.zeros((len(vectors), self.shares.shape[1]))
            row_offsets = np.arange(len(vectors)) * vectors.shape[1]
            for tree_lookup, paths in zip(node_lookup, router.paths(vectors)):
                nodes = tree_lookup.take(paths)
                for _ in range(router.depth, self.depth):
                    goes_right = vectors.take(
                        self.inputs.take(nodes) + row_offsets
                    ) > self.thresholds.take(nodes)
                    nodes = self.children.take(nodes + nodes + goes_right)
                votes += self.shares.take(nodes, axis=0)
            return _normalise(votes)

        return predict_proba


@dataclass(frozen=True)
class RandomForest:
    """A trained random forest. Scoring needs only its ``nodes``."""

    nodes: _Nodes
    get_model: Callable[[], RandomForestClassificationModel]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        class_sizes: Sequence[int],
        trees: int = TREES,
        depth: int = DEPTH,
    ) -> RandomForest:
        """Train on rows of ``(event_id, vector, target, weight)``."""
        # Declare the number of classes so that absent classes still get an entry in the probability vector.
        target = F.col("target").alias(
            "label",
            metadata={"ml_attr": {"type": "nominal", "num_vals": len(class_sizes)}},
        )
        train_df = repartition_for_training(
            examples, sum(class_sizes), _MIN_ROWS_PER_TASK, "vector", "target", "weight"
        )
        estimator = RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            impurity="entropy",
            weightCol="weight",
            seed=SEED,
            maxMemoryInMB=_TASK_MB,
        )
        model = estimator.fit(
            train_df.select(
                array_to_vector("vector").alias("features"), target, "weight"
            )
        )
        with scratch_scope():
            model_folder = create_scratch_folder(examples.sparkSession) / _FOLDER
            model.save(model_folder.path)
            return cls(_Nodes.from_mllib(model_folder), lambda: model)

    @cached_property
    def model(self) -> RandomForestClassificationModel:
        """The underlying MLlib model."""
        return self.get_model()

    def with_probabilities(self, df: DataFrame, vectors: Column) -> DataFrame:
        """Add ``probabilities``, one per class, for the input ``vectors``."""
        predict_proba = self.nodes.voter()
        schema = "probabilities array<double>"
        scores = evaluate(
            lambda batch: [predict_proba(batch)], vectors, schema, ROUTED_ROWS
        )
        return df.withColumn("probabilities", scores["probabilities"])

    def save(self, folder: Folder) -> None:
        """Save the forest in MLlib's native format."""
        self.model.save((folder / _FOLDER).path)

    @classmethod
    def load(cls, folder: Folder) -> RandomForest:
        """Load a forest written by :meth:`save`."""
        model_folder = folder / _FOLDER
        return cls(
            _Nodes.from_mllib(model_folder),
            partial(RandomForestClassificationModel.load, model_folder.path),
        )


def _normalise(weights: np.ndarray) -> np.ndarray:
    totals = weights.cumsum(axis=1)[:, -1:]
    return weights / np.where(totals == 0, 1, totals)
