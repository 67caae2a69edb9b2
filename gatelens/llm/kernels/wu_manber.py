"""Multi-pattern byte search, based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).

A cursor reads the last few bytes, the *block*, of a window as long as the shortest pattern. A shift
table gives the distance it can advance without skipping a match. When the shift is zero, the block's
hash selects the candidate patterns, which are verified against the text. Thousands of cursors
advance in lockstep, each in its own section of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gatelens.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    is_run_start,
    ragged_indices,
    split,
)
from gatelens.llm.kernels.words import LOW_BYTE_MASKS, sliding_uint64_view

# Length boundaries that group patterns into tiers, each with its own tables. Otherwise a single
# short pattern would limit the shift distance for all patterns.
_TIER_LENGTHS = (8, 16, 32)
_MAX_SUBSTRING_BYTES = 48
_SECTION_BYTES = 512
_MAX_TABLE_BITS = 22
_COMPARISONS_PER_BATCH = 1 << 20


class _Tier:
    """The shift table and hash buckets for patterns of similar length."""

    def __init__(
        self,
        source: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        min_length: int,
    ):
        self.stretch = min(min_length, _MAX_SUBSTRING_BYTES)
        self.block = min(8, (self.stretch + 1) // 2)
        max_shift = self.stretch - self.block + 1
        self.bits = min(
            (16 * len(pattern_ids) * max_shift).bit_length(), _MAX_TABLE_BITS
        )
        self.shifts = np.full(1 << self.bits, max_shift, np.uint8)
        for offset in range(max_shift):
            slots = self.slots(source, starts + offset)
            self.shifts[slots] = max_shift - 1 - offset
        order = np.argsort(slots, kind="stable")
        self.bucket_slots = slots[order]
        self.bucket_patterns = pattern_ids[order]

    def slots(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            (text[starts] & LOW_BYTE_MASKS[self.block]) * GOLDEN_RATIO_64
            >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match positions according to the shift table."""
        n_windows = len(text) - self.stretch + 1
        cursors = np.arange(0, n_windows, _SECTION_BYTES)
        limits = np.minimum(cursors + _SECTION_BYTES, n_windows)
        positions = [np.zeros(0, np.int64)]
        while len(cursors):
            shifts = self.shifts.take(
                self.slots(text, cursors + (self.stretch - self.block))
            )
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(positions)

    def candidates(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate positions paired with the pattern ids in their hash buckets."""
        positions = self.stops(text)
        slots = self.slots(text, positions + (self.stretch - self.block))
        bucket_starts = self.bucket_slots.searchsorted(slots)
        bucket_sizes = self.bucket_slots.searchsorted(slots, "right") - bucket_starts
        batch_starts = np.flatnonzero(
            is_run_start(
                lengths_to_offsets(bucket_sizes)[:-1] // _COMPARISONS_PER_BATCH
            )
        )
        for batch in split(
            np.arange(len(positions)), np.append(batch_starts, len(positions))
        ):
            position_idx, offsets = ragged_indices(bucket_sizes[batch])
            yield positions[batch][position_idx], self.bucket_patterns[
                bucket_starts[batch][position_idx] + offsets
            ]


class PatternSet:
    """Search patterns defined as substrings of ``source`` by their ``starts`` and positive ``lengths``."""

    def __init__(self, source: bytes, starts: np.ndarray, lengths: np.ndarray):
        self._source = sliding_uint64_view(source + bytes(7))
        self._starts = starts
        self._lengths = lengths
        tiers = np.searchsorted(_TIER_LENGTHS, lengths, "right")
        groups = [np.flatnonzero(tiers == tier) for tier in np.unique(tiers)]
        self._tiers = [
            _Tier(self._source, group, starts[group], int(lengths[group].min()))
            for group in groups
        ]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of every match, in no particular order."""
        text_view = sliding_uint64_view(text + bytes(7))
        matches = [np.zeros((2, 0), np.int64)]
        for tier in self._tiers:
            for positions, pattern_ids in tier.candidates(text_view):
                matches += self._confirmed(text_view, positions, pattern_ids)
        return tuple(np.concatenate(matches, axis=1))

    def _confirmed(
        self, text: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidates eight bytes at a time, dropping mismatches and yielding complete matches."""
        pairs = np.stack([positions, pattern_ids])[
            :, positions + self._lengths[pattern_ids] <= len(text)
        ]
        offset = 0
        while pairs.size:
            remaining = self._lengths[pairs[1]] - offset
            diff_bits = (
                text[pairs[0] + offset] ^ self._source[self._starts[pairs[1]] + offset]
            )
            is_match = diff_bits & LOW_BYTE_MASKS[np.minimum(remaining, 8)] == 0
            yield pairs[:, is_match & (remaining <= 8)]
            pairs = pairs[:, is_match & (remaining > 8)]
            offset = offset + 8
