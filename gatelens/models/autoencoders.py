"""Autoencoders of event windows, trained where the rows are. Only parameters leave the tasks."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.domain import FEATURES, SEED
from gatelens.features.bundles import SequenceBatches
from gatelens.features.sequences import WINDOW, WINDOW_EVENTS
from gatelens.models.arrays import (
    Arrays,
    add_up,
    to_array_blocks,
    sum_over_windows,
    window_table,
)
from gatelens.models.networks import DenseNetwork, RecurrentNetwork

log = logging.getLogger(__name__)

EMBEDDING_WIDTH = 16
EMBEDDING_COLUMNS = tuple(f"embed_{place}" for place in range(EMBEDDING_WIDTH))
PASSES = 15

LINEAR = "linear"
NETWORKS = {"dense": DenseNetwork, "recurrent": RecurrentNetwork}
KINDS = (LINEAR, *NETWORKS)

_BATCH_ROWS = 256
_STEP_SIZE = 0.01
_MAX_GRADIENT_NORM = 1.0

# About how many rows a copy of the network trains on by itself, and how often per pass the copies are averaged.
REPLICA_ROWS = 6144
AVERAGES_PER_PASS = 4

# Starting a task costs more than training a replica, so tasks come in few sets of this many.
_TRAINING_TASKS, _MAX_ROWS_PER_TASK = 24, 500_000


@dataclass(frozen=True)
class Autoencoder:
    """Compresses a window to an embedding and expands it again; what is lost measures its oddness.

    ``training_errors`` holds the mean squared error of each pass over the training windows.
    """

    kind: str
    weights: Arrays
    training_errors: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        windows: DataFrame | SequenceBatches,
        n_rows: int,
        kind: str = LINEAR,
        passes: int = PASSES,
        replica_rows: int = REPLICA_ROWS,
    ) -> Autoencoder:
        """Train one of the ``KINDS`` on all ``n_rows`` of ``windows``. The linear one needs a single pass."""
        if kind not in KINDS:
            raise ValueError(f"unknown autoencoder {kind!r}; choose from {KINDS}")
        return (
            _fit_linear(windows)
            if kind == LINEAR
            else _fit_network(windows, n_rows, kind, passes, replica_rows)
        )

    def score(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mean squared reconstruction error and the embedding of each window."""
        if self.kind == LINEAR:
            centred = windows - self.weights["mean"]
            embedding = centred @ self.weights["directions"]
            lost = centred - embedding @ self.weights["directions"].T
            return np.mean(lost * lost, axis=1), embedding
        # Matrix products round by a row's place in the batch. Surplus digits, dropped at the end, hide that.
        embedding, reconstruction, _ = NETWORKS[self.kind].run(
            self.weights, windows.astype(np.float64)
        )
        return np.mean((windows - reconstruction) ** 2, axis=1).astype(
            np.float32
        ), embedding.astype(np.float32)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """The embeddings of :meth:`score`, without expanding them again."""
        if self.kind == LINEAR:
            return (windows - self.weights["mean"]) @ self.weights["directions"]
        return (
            NETWORKS[self.kind]
            .encode(self.weights, windows.astype(np.float64), [])
            .astype(np.float32)
        )


def _fit_linear(windows: DataFrame | SequenceBatches) -> Autoencoder:
    """The best linear autoencoder projects on the principal directions, which follow from second moments."""

    def moments(values: np.ndarray) -> Arrays:
        return {
            "rows": len(values),
            "sums": values.sum(axis=0),
            "products": values.T @ values,
        }

    total = sum_over_windows(windows, moments)
    mean = total["sums"] / total["rows"]
    variances, directions = np.linalg.eigh(
        total["products"] / total["rows"] - np.outer(mean, mean)
    )
    leading = directions[:, ::-1][:, :EMBEDDING_WIDTH]
    # Fixing each direction's sign keeps embeddings comparable from one training to the next.
    leading = leading * np.sign(
        leading[np.abs(leading).argmax(axis=0), np.arange(leading.shape[1])]
    )
    error = max(float(variances[:-EMBEDDING_WIDTH].sum()), 0.0) / len(mean)
    return Autoencoder(
        LINEAR, {"mean": mean, "directions": np.ascontiguousarray(leading)}, [error]
    )


def _fit_network(
    windows: DataFrame | SequenceBatches,
    n_rows: int,
    kind: str,
    passes: int,
    replica_rows: int,
) -> Autoencoder:
    """Data-parallel training whose result does not depend on the cluster.

    Rows are dealt to shares by the hash of their event id. A pass takes the shares in a few waves. In a
    wave, each share trains a replica, and the replicas' weights and optimiser states are then averaged.
    """
    windows = window_table(windows)
    n_shares = math.ceil(n_rows / replica_rows)
    n_waves = min(n_shares, AVERAGES_PER_PASS)
    n_replicas = math.ceil(n_shares / n_waves)
    n_tasks = min(
        n_replicas,
        _TRAINING_TASKS * math.ceil(n_rows / _MAX_ROWS_PER_TASK / _TRAINING_TASKS),
    )
    share = F.pmod(F.xxhash64("event_id"), F.lit(n_shares)).alias("share")
    dealt = windows.select(
        share,
        F.xxhash64("event_id").alias("draw"),
        windows[WINDOW].cast("array<float>"),
    )
    dealt = dealt.repartitionById(
        n_tasks, F.floor(F.col("share") / n_waves).cast("int")
    )
    shares = to_array_blocks(
        dealt.sortWithinPartitions("share", "draw").drop("draw"), dict
    ).mapPartitions(_assemble_shards)

    weights = NETWORKS[kind].initial(
        WINDOW_EVENTS, len(FEATURES), EMBEDDING_WIDTH, np.random.default_rng(SEED)
    )
    optimiser, errors = _Adam.start(weights), []
    # Each wave keeps its own shares, and so does not have to read the others'.
    shares.persist(StorageLevel.DISK_ONLY)
    waves = [
        _select_round_shards(shares, wave, n_waves).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        for wave in range(n_waves)
    ]
    try:
        for number in range(passes):
            errors.append(0.0)
            for wave in waves:
                train = partial(
                    _train_replica,
                    kind,
                    optimiser,
                    _STEP_SIZE * (1 - number / passes),
                    number,
                )
                total = add_up(
                    wave.mapPartitions(partial(_train_round, train, optimiser))
                )
                errors[-1] += float(total["error"]) / n_rows
                if total["rows"]:
                    state = {
                        name: (total[name] / total["rows"]).astype(np.float32)
                        for name in weights
                    }
                    optimiser = _Adam(state, total["steps"] / total["rows"])
            log.info(
                "%s autoencoder, pass %d of %d: training error %.5f",
                kind,
                number + 1,
                passes,
                errors[-1],
            )
            shares.unpersist()
    finally:
        for held in (shares, *waves):
            held.unpersist()
    return Autoencoder(kind, optimiser.weights, errors)


def _assemble_shards(blocks: Iterable[Arrays]) -> Iterator[tuple[int, np.ndarray]]:
    pieces = (
        (int(share), block[WINDOW][block["share"] == share])
        for block in blocks
        for share in np.unique(block["share"])
    )
    for share, own in groupby(pieces, itemgetter(0)):
        yield share, np.concatenate([rows for _, rows in own])


def _select_round_shards(shares: RDD, number: int, n_waves: int) -> RDD:
    return shares.filter(lambda share: share[0] % n_waves == number)


def _train_round(
    train: Callable[..., Arrays], start: _Adam, shares: Iterable[tuple[int, np.ndarray]]
) -> Iterator[Arrays]:
    """The replicas of one wave, after a term of zeros that makes a sum even of none."""
    yield start.weighted(0) | {"error": 0.0}
    yield from (train(share, rows) for share, rows in shares)


def _train_replica(
    kind: str,
    start: _Adam,
    step_size: float,
    pass_number: int,
    share: int,
    rows: np.ndarray,
) -> Arrays:
    rows = np.random.default_rng([SEED, pass_number, share]).permutation(rows)
    optimiser, error = deepcopy(start), 0.0
    for batch in np.array_split(rows, -(-len(rows) // _BATCH_ROWS)):
        run = NETWORKS[kind].run(optimiser.weights, batch)
        miss = run.reconstruction - batch
        error += float(np.mean(miss * miss)) * len(batch)
        optimiser.step(run.gradients(miss * (2 / miss.size)), step_size)
    return optimiser.weighted(len(rows)) | {"error": error}


@dataclass
class _Adam:
    """Kingma and Ba's optimiser. Gradients are clipped, since some features have extreme outliers.

    ``state`` stacks each weight with the running mean and mean square of its gradient.
    """

    state: Arrays
    steps: float = 0

    @classmethod
    def start(cls, weights: Arrays) -> _Adam:
        return cls(
            {
                name: np.stack([values, 0 * values, 0 * values])
                for name, values in weights.items()
            }
        )

    @property
    def weights(self) -> Arrays:
        return {name: stacked[0] for name, stacked in self.state.items()}

    def weighted(self, rows: int) -> Arrays:
        """A term of the sum from which replicas are averaged."""
        terms = {
            name: stacked.astype(np.float64) * rows
            for name, stacked in self.state.items()
        }
        return terms | {"rows": rows, "steps": self.steps * rows}

    def step(self, gradients: Arrays, step_size: float) -> None:
        self.steps += 1
        norm = (
            sum(float(np.vdot(gradient, gradient)) for gradient in gradients.values())
            ** 0.5
        )
        shrink = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
        rate = step_size * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            (weight, mean, square), gradient = self.state[name], gradient * shrink
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            weight -= rate * mean / (np.sqrt(square) + 1e-8)
