"""Attack classifier: a tree ensemble bundled with its class order and input feature order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.domain import CLASSES, SEED
from gatelens.functions.labels import class_index
from gatelens.functions.numbers import as_double_array, seeded_uniform
from gatelens.functions.search import array_literal
from gatelens.models.baseline import METADATA
from gatelens.models.boosting import BoostedTrees
from gatelens.models.forest import RandomForest
from gatelens.models.training_data import INPUTS, balancing_weights
from gatelens.operators.lookups import join_side
from gatelens.operators.payload import pack, unpack
from gatelens.sources.files import Folder
from gatelens.sources.scratch import materialize

RANDOM_FOREST, BOOSTED_TREES = "forest", "boosted"
ClassifierKind = Literal["forest", "boosted"]
ENSEMBLES = {RANDOM_FOREST: RandomForest, BOOSTED_TREES: BoostedTrees}

ROWS_PER_CLASS = 50_000


@dataclass(frozen=True)
class ClassifierSpec:
    """Training configuration for one of the ``ENSEMBLES``. Unset ``trees`` and ``depth`` use its defaults.

    Classes with more than ``rows_per_class`` training rows are downsampled to about that size by hashing
    event ids. This is the only limit on training set size for either ensemble; all rows are still scored.
    """

    kind: str = RANDOM_FOREST
    trees: int | None = None
    depth: int | None = None
    rows_per_class: int = ROWS_PER_CLASS


@dataclass(frozen=True)
class Classifier:
    """A trained ensemble with its class names and input feature names."""

    kind: str
    ensemble: RandomForest | BoostedTrees
    classes: Sequence[str] = CLASSES
    inputs: Sequence[str] = INPUTS

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: ClassifierSpec,
        inputs: Sequence[str] = INPUTS,
        source: DataFrame | None = None,
    ) -> Classifier:
        """Train with balanced class weights. Every row's ``true_class`` must be one of ``CLASSES``.

        If ``source`` is given, the input features are joined from it on event id, for the sampled rows only.
        """
        class_sizes = _class_sizes(train_df)
        if not any(class_sizes):
            raise ValueError(
                "no event is labelled with a known class, so there is nothing to learn"
            )
        target = class_index(F.col("true_class"))
        if max(class_sizes) > spec.rows_per_class:
            class_size = F.get(array_literal(class_sizes, "bigint"), target)
            train_df = train_df.filter(
                seeded_uniform(SEED + 1) * class_size < spec.rows_per_class
            )
            class_sizes = _class_sizes(train_df)
        if source is not None:
            labels_df = materialize(train_df.select("event_id", "true_class"))
            train_df = join_side(
                source.select("event_id", *inputs), labels_df, ["event_id"], "inner"
            )
            train_df = unpack(pack(train_df, ["event_id"]).dropDuplicates(["event_id"]))
        examples = train_df.select(
            "event_id",
            as_double_array(inputs).alias("vector"),
            target.alias("target"),
            F.get(F.lit(balancing_weights(class_sizes)), target).alias("weight"),
        )
        hyperparams = {
            name: value
            for name, value in (("trees", spec.trees), ("depth", spec.depth))
            if value
        }
        return cls(
            spec.kind,
            ENSEMBLES[spec.kind].fit(examples, class_sizes, **hyperparams),
            CLASSES,
            inputs,
        )

    def with_probabilities(
        self, df: DataFrame, vectors: Column | None = None
    ) -> DataFrame:
        """Add ``probabilities`` in class order, computed from ``vectors`` if given, else from the input columns."""
        return self.ensemble.with_probabilities(
            df, as_double_array(self.inputs) if vectors is None else vectors
        )

    def save(self, folder: Folder) -> None:
        """Save the ensemble and its metadata."""
        self.ensemble.save(folder)
        metadata = {
            "model_kind": self.kind,
            "class_order": list(self.classes),
            "input_order": list(self.inputs),
        }
        folder.write_json(METADATA, metadata)

    @classmethod
    def load(cls, folder: Folder) -> Classifier:
        """Load a classifier written by :meth:`save`."""
        metadata = folder.read_json(METADATA)
        kind = metadata["model_kind"]
        return cls(
            kind,
            ENSEMBLES[kind].load(folder),
            metadata["class_order"],
            metadata["input_order"],
        )


def _class_sizes(df: DataFrame) -> list[int]:
    counts = dict(df.groupBy("true_class").count().collect())
    return [counts.get(name, 0) for name in CLASSES]
