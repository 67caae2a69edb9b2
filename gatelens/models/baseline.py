"""Baseline model of normal behaviour: a scaler and up to two anomaly detectors over five-event windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.features.bundles import ROW, SequenceBatches, BatchWindows
from gatelens.features.scaling import Scaler
from gatelens.features.sequences import WINDOW, WINDOW_EVENTS, is_normal
from gatelens.models.arrays import (
    WINDOW_BLOCK_ROWS,
    evaluate,
    apply_in_fixed_chunks,
    load_arrays,
    save_arrays,
    to_arrow,
    window_table,
)
from gatelens.models.autoencoders import (
    EMBEDDING_COLUMNS,
    EMBEDDING_WIDTH,
    LINEAR,
    PASSES,
    REPLICA_ROWS,
    Autoencoder,
)
from gatelens.models.isolation import IsolationForest, is_candidate
from gatelens.sources.files import Folder

ENSEMBLE = "ensemble"
BaselineKind = Literal["ensemble", "linear", "dense", "recurrent"]

METADATA = "metadata.json"
_AUTOENCODER_FILE = "autoencoder.npz"
_FOREST_FILE = "isolation_forest.npz"


@dataclass(frozen=True)
class BaselineSpec:
    """The detectors to train: a ``linear``, ``dense`` or ``recurrent`` autoencoder, an isolation forest, or both.

    Networks train one replica per ``replica_rows`` rows in each quarter epoch. Larger shards take more
    sequential optimiser steps and so learn more, but reduce parallelism.
    """

    autoencoder: str | None = LINEAR
    isolation_forest: bool = True
    passes: int = PASSES
    replica_rows: int = REPLICA_ROWS

    def __post_init__(self):
        if not (self.autoencoder or self.isolation_forest):
            raise ValueError("a baseline needs at least one detector")

    @classmethod
    def of_kind(cls, kind: str) -> BaselineSpec:
        """Build a spec: the linear autoencoder plus the forest for ``ensemble``, else only the named autoencoder."""
        return cls() if kind == ENSEMBLE else cls(kind, isolation_forest=False)


@dataclass(frozen=True)
class Baseline:
    """Trained detectors and the scaler for their input windows."""

    scaler: Scaler
    autoencoder: Autoencoder | None
    forest: IsolationForest | None
    normal_events: int

    @classmethod
    def fit(
        cls,
        windows: DataFrame | SequenceBatches,
        scaler: Scaler,
        normal_events: int,
        spec: BaselineSpec,
    ) -> Baseline:
        """Train on the ``windows`` whose last event is labelled normal; ``normal_events`` is their count."""
        if normal_events == 0:
            raise ValueError(
                "no event is labelled 'normal', so there is no behaviour to learn"
            )
        normal = windows.filter(is_normal())
        kind = spec.autoencoder
        autoencoder = (
            Autoencoder.fit(normal, normal_events, kind, spec.passes, spec.replica_rows)
            if kind
            else None
        )
        forest = None
        if spec.isolation_forest:
            candidates_df = window_table(normal.filter(is_candidate(normal_events)))
            forest = IsolationForest.fit(candidates_df, WINDOW, normal_events)
        return cls(scaler, autoencoder, forest, normal_events)

    def score(self, windows: DataFrame | SequenceBatches) -> DataFrame:
        """Replace each window with its ``reconstruction_error``, embedding columns and ``isolation_score``."""
        output_cols, scorer = self._detectors()
        if isinstance(windows, SequenceBatches):
            return _apply_model(windows, scorer, output_cols, windows.columns)
        passthrough_cols = [
            name for name in windows.columns if name not in (WINDOW, "member_ids")
        ]
        scores = evaluate(
            scorer,
            F.col(WINDOW),
            ", ".join(f"{name} double" for name in output_cols),
            WINDOW_BLOCK_ROWS,
        )
        return windows.select(*passthrough_cols, scores.alias("_scores")).select(
            *passthrough_cols, "_scores.*"
        )

    def raw_scores(self, windows: SequenceBatches) -> DataFrame:
        """Return only the ``reconstruction_error`` and ``isolation_score``, keyed by ``ROW``."""
        output_cols, scorer = self._detectors(embedded=())
        return _apply_model(windows, scorer, output_cols, [ROW])

    def with_embedding(
        self, windows: SequenceBatches, scores_df: DataFrame
    ) -> DataFrame:
        """Build the output of :meth:`score` from the :meth:`raw_scores` in ``scores_df``. Extra columns come last."""
        autoencoder = self.autoencoder

        def embed(values: np.ndarray) -> Sequence[np.ndarray]:
            return (
                apply_in_fixed_chunks(lambda chunk: [autoencoder.embed(chunk)], values)[
                    0
                ].T
                if autoencoder
                else []
            )

        embedded_df = _apply_model(
            windows,
            embed,
            EMBEDDING_COLUMNS if autoencoder else (),
            windows.columns,
            scores_df,
        )
        return embedded_df.select(
            *dict.fromkeys(
                [*windows.columns, *self._detectors()[0], *embedded_df.columns]
            )
        )

    def _detectors(
        self, embedded: Sequence[str] = EMBEDDING_COLUMNS
    ) -> tuple[list[str], Callable]:
        """Return the output column names and a function that maps a matrix of windows to one vector per column."""
        autoencoder = self.autoencoder
        forest_scorer = self.forest.scorer() if self.forest else None
        score_cols = (["reconstruction_error"] if autoencoder else []) + (
            ["isolation_score"] if forest_scorer else []
        )

        def score_windows(values: np.ndarray) -> list[np.ndarray]:
            isolation_scores = [forest_scorer(values)] if forest_scorer else []
            if not autoencoder:
                return isolation_scores
            errors, embedding = apply_in_fixed_chunks(autoencoder.score, values)
            return [errors, *isolation_scores, *embedding.T[: len(embedded)]]

        return [*score_cols, *embedded] if autoencoder else score_cols, score_windows

    def save(self, folder: Folder) -> None:
        """Save the scaler, the detectors and their metadata."""
        self.scaler.save(folder)
        detectors = []
        if self.autoencoder:
            save_arrays(folder, _AUTOENCODER_FILE, self.autoencoder.weights)
            detectors.append(self.autoencoder.kind)
        if self.forest:
            save_arrays(folder, _FOREST_FILE, asdict(self.forest))
            detectors.append("isolation_forest")
        metadata = {
            "model_kind": ENSEMBLE if len(detectors) > 1 else detectors[0],
            "autoencoder": self.autoencoder.kind if self.autoencoder else None,
            "window_size": WINDOW_EVENTS,
            "feature_order": list(self.scaler.columns),
            "embedding_width": EMBEDDING_WIDTH if self.autoencoder else 0,
            "normal_training_events": self.normal_events,
            "training_errors": (
                list(self.autoencoder.training_errors) if self.autoencoder else []
            ),
        }
        folder.write_json(METADATA, metadata)

    @classmethod
    def load(cls, folder: Folder) -> Baseline:
        """Load a baseline written by :meth:`save`."""
        metadata = folder.read_json(METADATA)
        autoencoder = forest = None
        if metadata["autoencoder"]:
            weights = load_arrays(folder, _AUTOENCODER_FILE)
            autoencoder = Autoencoder(
                metadata["autoencoder"], weights, metadata["training_errors"]
            )
        if folder.has(_FOREST_FILE):
            forest = IsolationForest(**load_arrays(folder, _FOREST_FILE))
        return cls(
            Scaler.load(folder), autoencoder, forest, metadata["normal_training_events"]
        )


def _apply_model(
    windows: SequenceBatches,
    model: Callable,
    output_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    extra_df: DataFrame | None = None,
) -> DataFrame:
    def score_batch(batch: BatchWindows) -> dict[str, pa.Array]:
        block_results = map(model, batch.in_blocks(WINDOW_BLOCK_ROWS))
        return {
            name: to_arrow(np.concatenate(parts))
            for name, parts in zip(output_cols, zip(*block_results))
        }

    return windows.apply(
        score_batch,
        [f"{name} double" for name in output_cols],
        passthrough_cols,
        extra_df,
    )
