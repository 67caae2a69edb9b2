"""Suffix array and longest common prefix (LCP) array construction by external-memory induced sorting.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is L-type if it is larger than the next one and S-type otherwise. An S-type suffix that
follows an L-type suffix is *leftmost S-type* (LMS, also called S* or "star"). Once the LMS suffixes
are sorted, an ascending pass through a priority queue sorts all L-type suffixes, and a descending
pass sorts the rest. The LMS suffixes are sorted recursively, using a reduced text with one symbol
per LMS substring. Every queued tuple carries its LCP with its predecessor.

Two optimisations allow tuples to be processed in blocks. First, a run of equal symbols is enqueued
at once, with one bucket per symbol, type and remaining run length. Second, each step dequeues all
tuples that are guaranteed to sort before anything they induce.

All text-sized arrays are allocated from a :class:`Workspace`, so memory usage does not grow with
the text. Queues are read and written sequentially; the text and its per-position tables use random
access through the page cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from gatelens.llm.kernels.arrays import is_run_start, ragged_indices
from gatelens.llm.kernels.spill import SpillQueue, GrowableArray, Workspace

# A queue key packs the bucket ID into the high bits and the rank of the inducing suffix into the low bits.
_RANK_BITS = 31
_ASCENDING, _DESCENDING = 1, -1
_UNLIMITED = np.iinfo(np.int32).max
_SORTING_BYTES_PER_LMS_SUFFIX = 48

# Suffix positions, and the LCP of each suffix with its predecessor.
Suffixes = tuple[np.ndarray, np.ndarray]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, workspace: Workspace
) -> Suffixes:
    """Build the suffix and LCP arrays. Symbols must be below ``alphabet_size`` and end with a unique zero sentinel."""
    if len(text) >= 1 << _RANK_BITS:
        raise ValueError("a text must have fewer than 2**31 symbols")
    if len(text) == 1:
        return workspace.zeros(1), workspace.zeros(1)
    return _RecursionLevel(text, alphabet_size, workspace).sort()


def _sort_distinct_symbols(text: np.ndarray, workspace: Workspace) -> Suffixes:
    suffixes = workspace.zeros(len(text))
    for start, end in workspace.blocks(len(text)):
        suffixes[text[start:end]] = np.arange(start, end)
    return suffixes, workspace.zeros(len(text))


class _RangeMinima:
    """Range minimum queries over an append-only sequence. Ranges must end in the latest block.

    For earlier blocks, only values that are smaller than all later ones are retained.
    """

    def __init__(self):
        self._ranks = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.int32)
        self._first_rank = 0

    def extend(self, first_rank: int, values: np.ndarray) -> None:
        self._first_rank = first_rank
        suffix_minima = np.minimum.accumulate(self._values[::-1])
        keep_mask = is_run_start(suffix_minima)[::-1]
        self._ranks = np.concatenate(
            [self._ranks[keep_mask], np.arange(first_rank, first_rank + len(values))]
        )
        self._values = np.concatenate([self._values[keep_mask], values], dtype=np.int32)

    def between(self, first_ranks: np.ndarray, last_ranks: np.ndarray) -> np.ndarray:
        size = len(self._values)
        shift = size - 1 - self._ranks[-1]
        starts = first_ranks + shift
        ends = last_ranks + (shift + 1)
        cross_block = np.flatnonzero(first_ranks < self._first_rank)
        starts[cross_block] = self._ranks.searchsorted(first_ranks[cross_block])
        levels = np.frexp(ends - starts)[1] - 1
        sparse_table = np.empty((levels.max() + 1, size), np.int32)
        sparse_table[0] = self._values
        for level in range(1, len(sparse_table)):
            half = 1 << level - 1
            np.minimum(
                sparse_table[level - 1, :-half],
                sparse_table[level - 1, half:],
                out=sparse_table[level, :-half],
            )
        row_offsets = levels * size
        return np.minimum(
            sparse_table.take(row_offsets + starts),
            sparse_table.take(row_offsets + ends - (1 << levels)),
        )


class _RecursionLevel:
    """One recursion level of the induced sort.

    ``ahead`` holds the remaining run length at each position, positive for L-type and negative for
    S-type. ``behind`` holds the signed length of the previous run at each run start, and 0 elsewhere.
    ``stars`` holds the LMS positions.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, workspace: Workspace):
        self.text = text
        self.space = workspace
        self.size = len(text)
        self.ahead = self._measure_runs()
        self.behind = workspace.zeros(self.size + 1)
        bucket_counts = workspace.zeros(alphabet_size + 1, dtype=np.int64)
        lms_positions = GrowableArray(workspace, np.int32)
        for start, end in workspace.blocks(self.size):
            positions = np.arange(start, end)
            run_starts = positions[text[start:end] != text[positions - 1]]
            run_lengths = self.ahead[run_starts]
            self.behind[run_starts + abs(run_lengths)] = run_lengths
            np.maximum.at(
                bucket_counts[1:],
                text[run_starts],
                2 * abs(run_lengths).astype(np.int64),
            )
            lms_positions.extend(run_starts[self._is_star(run_starts)])
        self.stars = lms_positions.values

        offsets = np.cumsum(
            bucket_counts, out=workspace.zeros(alphabet_size + 1, dtype=np.int64)
        )
        self.n_buckets = int(offsets[-1])
        self.bucket = workspace.zeros(self.size, dtype=np.uint32)
        for start, end in workspace.blocks(self.size):
            symbols = text[start:end]
            run_lengths = self.ahead[start:end]
            self.bucket[start:end] = (
                np.where(run_lengths > 0, offsets[symbols] - 1, offsets[1:][symbols])
                + run_lengths
            )

    def _measure_runs(self) -> np.ndarray:
        run_lengths = self.space.zeros(self.size)
        run_lengths[-1] = -1
        for start, end in reversed(self.space.blocks(self.size - 1)):
            known = np.append(
                -np.sign(np.diff(self.text[start : end + 1].astype(np.int64))),
                run_lengths[end],
            )
            run_ends = np.flatnonzero(known)
            next_end = np.repeat(run_ends, np.diff(run_ends, prepend=-1))
            run_lengths[start : end + 1] = known[next_end] + np.sign(
                known[next_end]
            ) * (next_end - np.arange(len(known)))
        return run_lengths

    def _is_star(self, positions: np.ndarray) -> np.ndarray:
        return (self.ahead.take(positions) < 0) & (self.behind.take(positions) > 0)

    def _buckets(self, positions: np.ndarray, direction: int) -> np.ndarray:
        buckets = self.bucket.take(positions).astype(np.int64)
        return buckets if direction == _ASCENDING else self.n_buckets - 1 - buckets

    def _common_across_buckets(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_run_length = np.minimum(abs(self.ahead[left]), abs(self.ahead[right]))
        return min_run_length * (self.text[left] == self.text[right])

    def sort(self) -> Suffixes:
        fits_in_memory = (
            len(self.stars) * _SORTING_BYTES_PER_LMS_SUFFIX <= self.space.allowance
        )
        names, n_names = (
            self._name_stretches_in_memory()
            if fits_in_memory
            else self._name_stretches()
        )
        if n_names == len(names):
            reduced = _sort_distinct_symbols(names, self.space)
        else:
            reduced = sort_suffixes(names, n_names, self.space)
        # Leave the generator with the only reference to the reduced text's arrays, so they are freed once enqueued.
        sorted_lms = self._stars_in_order(*reduced)
        del names, reduced
        return self._induce_both_ways(sorted_lms)

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Build the reduced text by ranking each LMS substring, including the run at the next LMS position."""
        workspace, lms_positions = self.space, self.stars
        unsorted_blocks = (
            lms_positions[start:end]
            for start, end in workspace.blocks(len(lms_positions))
        )
        suffixes, lcp = self._induce_both_ways(
            (block, -self.ahead[block]) for block in unsorted_blocks
        )

        # LMS positions are at least two apart, so position // 2 is a unique slot. It holds a length, then a name.
        slots = workspace.zeros(self.size // 2 + 1)
        for start, end in workspace.blocks(len(lms_positions) - 1):
            current_lms = lms_positions[start:end]
            next_lms = lms_positions[start + 1 : end + 1]
            slots[current_lms // 2] = next_lms - self.ahead[next_lms] - current_lms
        n_names, last_length, carry_lcp = 0, -1, 0
        for start, end in workspace.blocks(self.size):
            lms_indices = np.flatnonzero(self._is_star(suffixes[start:end]))
            lms_lcp = np.minimum.reduceat(
                np.append(lcp[start:end], _UNLIMITED), np.append(0, lms_indices + 1)
            )
            lms_lcp[0] = min(lms_lcp[0], carry_lcp)
            slot_indices = suffixes[start:end][lms_indices] // 2
            lengths = np.append(last_length, slots[slot_indices])
            is_new = (lms_lcp[:-1] != lengths[1:]) | (lms_lcp[:-1] != lengths[:-1])
            slots[slot_indices] = n_names - 1 + np.cumsum(is_new)
            n_names = n_names + int(is_new.sum())
            last_length = lengths[-1]
            carry_lcp = lms_lcp[-1]

        names = workspace.zeros(len(lms_positions))
        for start, end in workspace.blocks(len(lms_positions)):
            names[start:end] = slots[lms_positions[start:end] // 2]
        return names, n_names

    def _name_stretches_in_memory(self) -> tuple[np.ndarray, int]:
        """Build the reduced text in memory, which is much faster, by sorting tied LMS substrings one run at a time."""
        ranks = np.zeros(len(self.stars), np.int32)
        ties = [(np.arange(len(self.stars), dtype=np.int32), self.stars.copy())]
        while ties:
            ties += self._break_ties(ranks, *ties.pop())
        is_used = np.zeros(len(ranks), bool)
        names = self.space.zeros(len(ranks))
        is_used[ranks] = True
        names[:] = np.cumsum(is_used, dtype=np.int32)[ranks] - 1
        return names, int(is_used.sum())

    def _break_ties(
        self, ranks: np.ndarray, pending: np.ndarray, positions: np.ndarray
    ) -> list[Suffixes]:
        """Re-rank whole groups of tied LMS substrings by their runs at ``positions`` and return the remaining ties.

        These arrays are allocated outside the workspace. To limit memory usage, each is updated in place
        or freed early, and the remaining ties are split into chunks of about one block.
        """
        keys = ranks[pending].astype(np.int64)
        keys <<= 32
        keys |= self.bucket[positions]
        order = keys.argsort()
        keys.sort()
        is_group_start = is_run_start(keys)
        del keys
        for values in (pending, positions):
            values[:] = values[order]
        del order
        for sign, start_mask in (
            (-1, is_run_start(ranks[pending])),
            (1, is_group_start),
        ):
            ranks[pending] += sign * np.maximum.accumulate(
                np.arange(len(start_mask), dtype=np.int32) * start_mask
            )
        is_unique = is_group_start & np.append(is_group_start[1:], True)
        is_unresolved = ~is_unique & ~(
            self._is_star(positions) & (positions != self.stars[pending])
        )
        pending = pending[is_unresolved]
        positions = positions[is_unresolved]
        positions += abs(self.ahead[positions])
        group_starts = np.flatnonzero(is_run_start(ranks[pending]))
        split_points = group_starts[is_run_start(group_starts // self.space.block)]
        return list(
            zip(np.split(pending, split_points), np.split(positions, split_points))
        )[1:]

    def _stars_in_order(
        self, suffixes: np.ndarray, common: np.ndarray
    ) -> Iterator[Suffixes]:
        """Map the reduced text's suffix and LCP arrays back to sorted LMS suffixes.

        Equal names imply equal LMS substrings, so only the first mismatching pair needs to be compared.
        """
        for start, end in self.space.blocks(len(suffixes)):
            ranks = np.arange(start, end)
            positions = self.stars[suffixes[ranks]]
            current, previous = (
                self.stars[suffixes[idx] + common[ranks]].astype(np.int64)
                for idx in (ranks, ranks - 1)
            )
            pending = np.flatnonzero(ranks)
            while len(
                pending := pending[
                    self.bucket[current[pending]] == self.bucket[previous[pending]]
                ]
            ):
                run_lengths = abs(self.ahead[current[pending]])
                current[pending] += run_lengths
                previous[pending] += run_lengths
            yield positions, current - positions + self._common_across_buckets(
                current, previous
            )

    def _induce_both_ways(self, lms_suffixes: Iterable[Suffixes]) -> Suffixes:
        return self._induce(
            self._larger_suffixes_backwards(*self._induce(lms_suffixes, _ASCENDING)),
            _DESCENDING,
        )

    def _larger_suffixes_backwards(
        self, suffixes: np.ndarray, common: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield the L-type suffixes and the sentinel, which is never induced, in descending order."""
        for start, end in reversed(self.space.blocks(len(suffixes))):
            positions = suffixes[start:end]
            ranks = (
                start
                + np.flatnonzero(
                    (self.ahead.take(positions) > 0) | (positions == self.size - 1)
                )[::-1]
            )
            yield suffixes[ranks], common.take(ranks + 1, mode="clip")

    def _induce(self, seeds: Iterable[Suffixes], direction: int) -> Suffixes:
        """Sort the seeds and the suffixes they induce in one direction. The result is always in ascending order."""
        queue, n_seeds = SpillQueue(self.space), 0
        for positions, block_lcp in seeds:
            keys = self._buckets(positions, direction) << _RANK_BITS | np.arange(
                n_seeds, n_seeds + len(positions)
            )
            queue.push(
                np.stack([keys, positions, block_lcp]).take(
                    keys.argsort(kind="stable"), axis=1
                )
            )
            n_seeds += len(positions)

        suffixes = self.space.zeros(self.size)
        lcp = self.space.zeros(self.size + 1)
        last_source = self.space.zeros(self.n_buckets)
        minima = _RangeMinima()
        n_sorted, last_bucket, peek_depth = 0, -1, 4
        while queue:
            head = queue.peek(peek_depth)
            count, sources, run_lengths = self._settled(head, direction)
            keys, positions, block_lcp = head[:, :count]
            queue.drop_through(keys[-1])
            peek_depth = min(
                3 * peek_depth * count // (2 * head.shape[1]) + 16, self.space.block
            )

            buckets = keys >> _RANK_BITS
            starts = np.flatnonzero(is_run_start(buckets))[
                int(buckets[0] == last_bucket) :
            ]
            suffixes[n_sorted : n_sorted + count] = positions
            block_lcp[starts] = self._common_across_buckets(
                positions[starts], suffixes[starts + (n_sorted - 1)]
            )
            lcp[n_sorted : n_sorted + count] = block_lcp
            minima.extend(n_sorted, block_lcp)
            if len(sources):
                queue.push(
                    self._preceding(
                        positions[sources],
                        n_sorted + sources,
                        run_lengths,
                        direction,
                        last_source,
                        minima,
                    )
                )
            n_sorted = n_sorted + count
            last_bucket = buckets[-1]
        lcp[0] = 0
        return (
            (suffixes[:n_sorted], lcp[:n_sorted])
            if direction == _ASCENDING
            else (suffixes[::-1], lcp[:0:-1])
        )

    def _settled(
        self, head: np.ndarray, direction: int
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return how many tuples are safe to dequeue, the indices of those that induce others, and their run lengths."""
        keys, positions, _ = head[:, : self.space.block]
        run_lengths = self.behind.take(positions) * direction
        sources = np.flatnonzero(run_lengths > 0)
        count = len(keys)
        run_lengths = run_lengths[sources]
        if len(sources):
            min_bucket = self._buckets(positions[sources] - 1, direction).min()
            count = keys.searchsorted(min_bucket + 1 << _RANK_BITS)
            n_within_block = run_lengths.cumsum().searchsorted(self.space.block)
            if n_within_block < len(sources):
                count = min(count, sources[n_within_block] + 1)
        n_sources = sources.searchsorted(count)
        return int(count), sources[:n_sources], run_lengths[:n_sources]

    def _preceding(
        self,
        positions: np.ndarray,
        ranks: np.ndarray,
        run_lengths: np.ndarray,
        direction: int,
        last_source: np.ndarray,
        minima: _RangeMinima,
    ) -> np.ndarray:
        """Build sorted queue tuples for the runs preceding ``positions``.

        The LCP of adjacent suffixes in a bucket is their run length plus the LCP of the suffixes that induced them.
        """
        run_ids, offsets = ragged_indices(run_lengths)
        induced = positions[run_ids] - offsets - 1
        buckets = self._buckets(induced, direction)
        keys = buckets << _RANK_BITS | ranks[run_ids]
        # Ranks are already sorted, so a stable radix sort by bucket is enough when bucket IDs fit in 16 bits.
        order = (
            buckets.astype(np.uint16).argsort(kind="stable")
            if self.n_buckets <= 1 << 16
            else keys.argsort()
        )
        tuples = np.stack([keys, induced, offsets + 1]).take(order, axis=1)
        buckets = tuples[0] >> _RANK_BITS
        sources = tuples[0] & (1 << _RANK_BITS) - 1
        starts = np.flatnonzero(is_run_start(buckets))
        prev_sources = np.empty_like(sources)
        prev_sources[1:] = sources[:-1]
        prev_sources[starts] = last_source[buckets[starts]]
        last_source[buckets] = sources
        tuples[2] += minima.between(np.minimum(prev_sources + 1, sources), sources)
        return tuples
