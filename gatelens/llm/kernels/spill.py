"""Arrays and a priority queue that spill to disk when a task exceeds its memory budget.

Spill files are anonymous temporary files in Spark's local directory. They are private to the task
and deleted when it ends, so a task retry recreates anything lost with an executor.
"""

from __future__ import annotations

import math
import os
import tempfile
import weakref

import numpy as np
from numpy.typing import DTypeLike

_FAN_IN = 8


class Workspace:
    """Allocates arrays in memory while live allocations fit in ``memory_bytes``, otherwise as memory-mapped files."""

    def __init__(self, memory_bytes: int):
        self.allowance = self.free = memory_bytes
        self.spilled_bytes = 0
        # Number of elements to process at a time, which also keeps temporary arrays small.
        self.block = min(max(memory_bytes // 1024, 4), 1 << 15)

    def zeros(self, *shape: int, dtype: DTypeLike = np.int32) -> np.ndarray:
        """Allocate a zero-filled array, spilling to disk if it exceeds the remaining budget."""
        n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
        if n_bytes <= self.free:
            array = np.zeros(shape, dtype)
            self.free -= n_bytes
            weakref.finalize(array, self._give_back, n_bytes)
            return array
        self.spilled_bytes += n_bytes
        with tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        ) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def _give_back(self, n_bytes: int) -> None:
        self.free += n_bytes

    def blocks(self, length: int) -> list[tuple[int, int]]:
        """Split ``length`` elements into consecutive ``(start, end)`` ranges of at most one block."""
        return [
            (start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class GrowableArray:
    """An append-only dynamic array allocated from a :class:`Workspace`."""

    def __init__(self, workspace: Workspace, dtype: DTypeLike):
        self._space = workspace
        self._room = workspace.zeros(0, dtype=dtype)
        self.values = self._room

    def extend(self, values: np.ndarray) -> None:
        """Append values."""
        start = len(self.values)
        end = len(self.values) + len(values)
        if end > len(self._room):
            self._room = self._space.zeros(end + end // 2, dtype=self._room.dtype)
            self._room[:start] = self.values
        self._room[start:end] = values
        self.values = self._room[:end]


class SpillQueue:
    """A priority queue with bulk operations, stored as sorted runs that are read sequentially.

    Records are the columns of an integer matrix whose first row holds their unique keys. Every eight
    runs at one level are merged into a single run at the next, which keeps the number of runs small.
    """

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._runs: list[tuple[int, np.ndarray]] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, sorted_records: np.ndarray) -> None:
        """Add records that are already sorted by key."""
        if sorted_records.size:
            self._runs.append((0, sorted_records))
        while (
            len(self._runs) >= _FAN_IN and self._runs[-_FAN_IN][0] == self._runs[-1][0]
        ):
            self._merge_youngest()

    def _merge_youngest(self) -> None:
        merge_queue = SpillQueue(self._space)
        self._runs, merge_queue._runs = self._runs[:-_FAN_IN], self._runs[-_FAN_IN:]
        level, first_run = merge_queue._runs[0]
        merged = self._space.zeros(
            len(first_run),
            sum(run.shape[1] for _, run in merge_queue._runs),
            dtype=np.int64,
        )
        offset = 0
        while merge_queue:
            records = merge_queue.peek(self._space.block // 2)
            merge_queue.drop_through(records[0, -1])
            merged[:, offset : offset + records.shape[1]] = records
            offset += records.shape[1]
        self._runs.append((level + 1, merged))

    def peek(self, lookahead: int) -> np.ndarray:
        """Return a sorted copy of the smallest records, as far as ``lookahead`` records per run can determine them."""
        limits = [
            run[0, lookahead - 1] for _, run in self._runs if run.shape[1] > lookahead
        ]
        limit = min(limits, default=np.iinfo(np.int64).max)
        prefixes = [
            run[:, : run[0].searchsorted(limit, "right")]
            for _, run in self._runs
            if run[0, 0] <= limit
        ]
        records = np.concatenate(prefixes, axis=1)
        return (
            records
            if len(prefixes) == 1
            else records.take(records[0].argsort(kind="stable"), axis=1)
        )

    def drop_through(self, key: int) -> None:
        """Remove all records with keys up to and including ``key``."""
        self._runs = [
            (
                level,
                run if run[0, 0] > key else run[:, run[0].searchsorted(key, "right") :],
            )
            for level, run in self._runs
            if run[0, -1] > key
        ]
