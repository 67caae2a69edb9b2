"""Utilities for processing Spark partitions as NumPy arrays."""

from __future__ import annotations

import io
import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.features.bundles import SequenceBatches, BatchWindows
from gatelens.features.sequences import WINDOW
from gatelens.sources.files import Folder

Arrays = dict[str, np.ndarray]

# Models are evaluated on chunks of this many rows, padded if necessary. This keeps the data in the CPU
# cache and gives identical rows bit-identical results regardless of their batch.
_EVALUATION_ROWS = 192

# Number of windows materialised at a time.
WINDOW_BLOCK_ROWS = 20 * _EVALUATION_ROWS

# Maximum number of partial results merged at one node of a tree reduction.
_FAN_IN = 32

# Random sampling in training depends on partitioning, so the partition count must not depend on cluster size.
_TRAINING_TASKS = 8


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a scalar Arrow column to a vector, or a column of equal-length lists to a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy()


def to_arrow(values: np.ndarray) -> pa.Array:
    """Inverse of :func:`to_numpy`, in double precision."""
    flat = pa.array(values.astype(np.float64, copy=False).ravel())
    if values.ndim == 1:
        return flat
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat
    )


def apply_in_fixed_chunks(
    model: Callable[[np.ndarray], Sequence[np.ndarray]],
    matrix: np.ndarray,
    chunk_size: int = _EVALUATION_ROWS,
) -> list[np.ndarray]:
    """Apply ``model`` to ``matrix`` in chunks of exactly ``chunk_size`` rows, padding the last one if necessary."""
    padded = (
        np.pad(matrix, ((0, -len(matrix) % chunk_size), (0, 0)))
        if len(matrix) % chunk_size
        else matrix
    )
    chunk_results = [
        model(chunk) for chunk in np.split(padded, len(padded) // chunk_size)
    ]
    return [np.concatenate(parts)[: len(matrix)] for parts in zip(*chunk_results)]


def evaluate(
    model: Callable[[np.ndarray], Sequence[np.ndarray]],
    vectors: Column,
    schema: str,
    chunk_size: int = _EVALUATION_ROWS,
) -> Column:
    """Apply ``model`` to a column of vectors. The model maps a matrix to one result per field of ``schema``."""

    def evaluate_batch(batch: pa.Array) -> pa.Array:
        results = list(
            map(to_arrow, apply_in_fixed_chunks(model, to_numpy(batch), chunk_size))
        )
        return pa.StructArray.from_arrays(
            results, [field.split()[0] for field in schema.split(",")]
        )

    return F.arrow_udf(evaluate_batch, schema)(vectors)


def to_array_blocks(
    df: DataFrame, transform: Callable[[Arrays], Arrays]
) -> RDD[Arrays]:
    """Convert each Arrow batch to a block of NumPy arrays and apply ``transform`` to it.

    Training makes many passes over the same rows. Persisting the blocks avoids repeating the conversion.
    """

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = transform(
                {name: to_numpy(batch[name]) for name in batch.schema.names}
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return df.mapInArrow(serialise_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def window_table(windows: DataFrame | SequenceBatches) -> DataFrame:
    """Return a DataFrame of event ids and their windows."""
    if not isinstance(windows, SequenceBatches):
        return windows.select("event_id", WINDOW)

    def build_window_column(batch: BatchWindows) -> dict[str, pa.ChunkedArray]:
        return {
            WINDOW: pa.chunked_array(map(to_arrow, batch.in_blocks(WINDOW_BLOCK_ROWS)))
        }

    return windows.apply(build_window_column, [f"{WINDOW} array<double>"], ["event_id"])


def sum_over_windows(
    windows: DataFrame | SequenceBatches, aggregate: Callable[[np.ndarray], Arrays]
) -> Arrays:
    """Apply ``aggregate`` to each block of windows, given as a matrix, and sum the partial results."""
    if not isinstance(windows, SequenceBatches):
        return add_up(
            to_array_blocks(
                windows.select(WINDOW), lambda block: aggregate(block[WINDOW])
            )
        )

    def sum_batch(batch: BatchWindows) -> dict[str, pa.Array]:
        parts = list(map(aggregate, batch.in_blocks(WINDOW_BLOCK_ROWS)))
        return {
            "block": pa.array(
                [
                    pickle.dumps(
                        {name: sum(part[name] for part in parts) for name in parts[0]}
                    )
                ]
            )
        }

    return add_up(
        windows.apply(sum_batch, ["block binary"]).rdd.map(
            lambda row: pickle.loads(row[0])
        )
    )


def add_up(
    partials: RDD[Arrays],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> Arrays:
    """Sum partial results by key, using a multi-level tree reduction when there are many partitions."""
    depth = max(1, math.ceil(math.log(max(partials.getNumPartitions(), 1), _FAN_IN)))
    return partials.treeReduce(
        lambda left, right: {name: combine(left[name], right[name]) for name in left},
        depth,
    )


def repartition_for_training(
    df: DataFrame,
    n_rows: int,
    min_per_task: int,
    *columns: Column | str,
    most_per_task: int = 2_000_000,
) -> DataFrame:
    """Select ``columns`` and repartition the rows in a pseudo-random order determined only by event id."""
    n_partitions = max(
        min(_TRAINING_TASKS, n_rows // min_per_task),
        math.ceil(n_rows / most_per_task),
        1,
    )
    hashed_df = df.select(F.xxhash64("event_id").alias("_draw"), *columns)
    return (
        hashed_df.repartition(n_partitions, "_draw")
        .sortWithinPartitions("_draw")
        .drop("_draw")
    )


def save_arrays(folder: Folder, name: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Save model parameters as a single ``.npz`` file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    folder.write_bytes(name, buffer.getvalue())


def load_arrays(folder: Folder, name: str) -> Arrays:
    """Load arrays written by :func:`save_arrays`, with unpickling disabled."""
    return dict(np.load(io.BytesIO(folder.read_bytes(name)), allow_pickle=False))
