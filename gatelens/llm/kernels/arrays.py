"""Utilities for ragged arrays, hashing, and chunking Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment ID and the index within that segment for each element of a ragged array."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def split(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into the segments between consecutive offsets."""
    return [values[start:end] for start, end in pairwise(offsets)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binaries(
    column: pa.LargeBinaryArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a binary column. Inverse of :func:`binary_array`."""
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = 1 << 20,
    row_cost: int = 1024,
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batch slices of about ``size`` bytes, each with its texts as bytes. Nulls become empty bytes.

    Intermediate arrays are many times larger than the input text, so chunking bounds memory usage per task.
    """
    for batch in batches:
        costs = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + row_cost
        )
        starts = np.flatnonzero(is_run_start(lengths_to_offsets(costs)[:-1] // size))
        for start, end in pairwise([*starts, len(batch)]):
            chunk = batch.slice(start, end - start)
            yield chunk, [
                text or b""
                for text in chunk[column].cast(pa.large_binary()).to_pylist()
            ]


def iter_key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with the same numeric ``key``. Groups may span batches."""
    group, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise([*np.flatnonzero(is_run_start(keys)), len(keys)]):
            if group and keys[start] != current_key:
                yield pa.Table.from_batches(group)
                group = []
            group.append(batch.slice(start, end - start))
            current_key = keys[start]
    if group:
        yield pa.Table.from_batches(group)
