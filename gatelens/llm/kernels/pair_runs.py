"""Sorted, zstd-compressed runs of pair-document records, with the merge and scoring passes over them.

A record key packs, from the most significant bits down, the A id (rotated so its low bits come first),
the B id, and the document's slot in its block. A single sort thus orders a block by radix, A and B.
Each run is stored as two Arrow IPC streams: ``pairs`` holds the distinct pairs and their record counts,
and ``postings`` holds the slot and link count of each record.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from gatelens.llm.kernels.arrays import is_run_start

ID_BITS, SLOT_BITS = 23, 16
_RECORDS_PER_BATCH = 4096
_PAIR_COUNT_DTYPE = np.dtype(
    [("pair", np.int64), ("count", np.int64), ("is_best", bool)]
)


def encode_a_keys(ids: np.ndarray, slots: np.ndarray, radix_bits: int) -> np.ndarray:
    """Encode side A token ids and document slots into their bit fields of the record key."""
    rotated = (ids & ((1 << radix_bits) - 1)) << (
        ID_BITS - radix_bits
    ) | ids >> radix_bits
    return rotated.astype(np.int64) << (ID_BITS + SLOT_BITS) | slots


def encode_b_keys(ids: np.ndarray) -> np.ndarray:
    """Encode side B token ids into their bit field of the record key."""
    return ids.astype(np.int64) << SLOT_BITS


def _write(batch_size: int | None = None, **columns: np.ndarray) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table, batch_size)
    return sink.getvalue().to_pybytes()


def _open_run_reader(run: bytes) -> pa.RecordBatchStreamReader:
    return pa.ipc.open_stream(run, options=pa.ipc.IpcReadOptions(use_threads=False))


def read(run: bytes) -> list[np.ndarray]:
    """Deserialize an Arrow IPC stream into one NumPy array per column."""
    return [column.to_numpy() for column in _open_run_reader(run).read_all().columns]


def serialize_runs(
    keys: np.ndarray, links: np.ndarray, radix_bits: int
) -> Iterator[tuple[int, bytes, bytes]]:
    """Partition a block's sorted, distinct keys by radix and yield ``(radix, pairs, postings)`` for each run."""
    radixes = keys >> (2 * ID_BITS + SLOT_BITS - radix_bits)
    for start, end in pairwise([*np.flatnonzero(is_run_start(radixes)), len(keys)]):
        pairs = keys[start:end] >> SLOT_BITS
        run_links = links[start:end]
        pair_starts = np.flatnonzero(is_run_start(pairs))
        # Delta-encode the slots. They ascend within a pair, so deltas are small; deltas wrap around between pairs.
        slot_deltas = np.diff(keys[start:end].astype(np.uint16), prepend=np.uint16(0))
        yield (
            int(radixes[start]),
            _write(
                _RECORDS_PER_BATCH,
                pair=pairs[pair_starts],
                count=np.diff(pair_starts, append=len(pairs)),
            ),
            _write(
                step=slot_deltas,
                links=run_links.astype(np.min_scalar_type(run_links.max())),
            ),
        )


def merge_runs(runs: Iterable[bytes]) -> bytes:
    """Merge sorted ``pairs`` streams, summing counts and flagging the pairs with the highest count per A id.

    Only one record batch per run is decompressed at a time.
    """

    def iter_records(run: bytes) -> Iterator[tuple[int, int]]:
        for batch in _open_run_reader(run):
            yield from zip(
                batch["pair"].to_numpy().tolist(), batch["count"].to_numpy().tolist()
            )

    def aggregate_counts() -> Iterator[tuple[int, int, bool]]:
        pair_groups = groupby(heapq.merge(*map(iter_records, runs)), itemgetter(0))
        counts = ((pair, sum(map(itemgetter(1), group))) for pair, group in pair_groups)
        for _, a_id_group in groupby(counts, lambda record: record[0] >> ID_BITS):
            pair_counts = list(a_id_group)
            max_count = max(map(itemgetter(1), pair_counts))
            yield from (
                (pair, count, count == max_count) for pair, count in pair_counts
            )

    merged = np.fromiter(aggregate_counts(), _PAIR_COUNT_DTYPE)
    return _write(
        _RECORDS_PER_BATCH,
        **{name: merged[name].copy() for name in _PAIR_COUNT_DTYPE.names},
    )


def contributions(
    totals: Sequence[np.ndarray], pairs: bytes, postings: bytes
) -> dict[str, np.ndarray]:
    """Compute one run's partial ``n_best`` and ``count_sum`` per ``slot``, given its radix's merged columns."""
    all_pairs, counts, is_best = totals
    run_pairs, n_records = read(pairs)
    slot_deltas, links = read(postings)
    pair_idx = np.repeat(all_pairs.searchsorted(run_pairs), n_records)
    slots = np.cumsum(slot_deltas, dtype=np.uint16)
    n_best, count_sum = np.zeros((2, int(slots.max()) + 1), np.int64)
    links = links.astype(np.int64)
    np.add.at(n_best, slots, links * is_best[pair_idx])
    np.add.at(count_sum, slots, links * counts[pair_idx])
    used_slots = np.flatnonzero(count_sum)
    return {
        "slot": used_slots.astype(np.int32),
        "n_best": n_best[used_slots],
        "count_sum": count_sum[used_slots],
    }
