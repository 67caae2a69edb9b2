"""Content-defined anchors, used as keys to group identical windows across texts.

The anchor of a window is its substring with the smallest hash, as in Schleimer, Wilkerson and Aiken,
"Winnowing" (2003). Identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gatelens.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    is_run_start,
)
from gatelens.llm.kernels.words import LOW_BYTE_MASKS, sliding_uint64_view

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.int64((1 << 24) - 1)
MAX_WINDOW = 1 << 23


class AnchorRanges(NamedTuple):
    """Ranges of consecutive windows, ``first`` to ``last`` inclusive, in which one anchor occurs ``times`` times."""

    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    times: np.ndarray


def _substring_hashes(uint64_view: np.ndarray, length: int) -> np.ndarray:
    hashes = uint64_view & LOW_BYTE_MASKS[min(length, 8)]
    span = 8
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes, span = combined, span + step
    hashes ^= hashes >> 29
    hashes *= GOLDEN_RATIO_64
    return hashes[: len(uint64_view) - length + 1].view(np.int64)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the upper bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes))
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & _POSITION_MASK


def find_self_repeats(text: bytes, window: int) -> list[tuple[int, int, int]]:
    """Return sorted ``(first, last, distance)`` ranges of windows that duplicate those ``distance`` bytes earlier."""
    hashes = _substring_hashes(
        sliding_uint64_view(text + bytes(8))[: len(text)], window
    )
    order = hashes.argsort(kind="stable")
    distances = np.zeros(len(hashes), np.int64)
    distances[order[1:]] = np.diff(order) * ~is_run_start(hashes[order])[1:]
    starts = np.flatnonzero(is_run_start(distances))
    return [
        (start, end - 1, distance)
        for start, end, distance in zip(
            starts.tolist(),
            [*starts[1:].tolist(), len(order)],
            distances[starts].tolist(),
        )
        if distance
        and text.startswith(text[start : end - 1 + window], start - distance)
    ]


def anchor_windows(
    texts: Sequence[bytes], window: int, length: int, section_size: int
) -> AnchorRanges:
    """Group all windows of ``window`` bytes into ranges by their anchor of ``length`` bytes.

    Consecutive ranges with the same anchor, as in periodic text, are merged within each ``section_size``-byte section.
    """
    offsets = lengths_to_offsets([len(text) for text in texts])
    uint64_view = sliding_uint64_view(b"".join([*texts, bytes(window + 7)]))
    batches = []
    for start in range(0, offsets[-1] + 1, _WINDOWS_PER_BATCH):
        hashes = _substring_hashes(
            uint64_view[start : start + _WINDOWS_PER_BATCH + window - 1], length
        )
        argmins = _leftmost_minima(hashes, window - length + 1)
        firsts = np.flatnonzero(is_run_start(argmins))
        batches.append(
            np.stack([start + firsts, start + argmins[firsts], hashes[argmins[firsts]]])
        )
    ranges = np.concatenate(batches, axis=1)
    firsts, positions, anchors = ranges[:, is_run_start(ranges[1])]

    text_ids = np.minimum(offsets.searchsorted(positions, "right"), len(texts)) - 1
    lasts = (
        np.minimum(
            np.append(firsts[1:] - 1, offsets[-1]), offsets[text_ids + 1] - window
        )
        - offsets[text_ids]
    )
    firsts = np.maximum(firsts - offsets[text_ids], 0)
    text_ids, anchors, firsts, lasts = np.stack([text_ids, anchors, firsts, lasts])[
        :, firsts <= lasts
    ]

    run_starts = np.flatnonzero(
        is_run_start(text_ids)
        | is_run_start(anchors)
        | is_run_start(firsts // section_size)
    )
    counts = np.diff(run_starts, append=len(text_ids))
    return AnchorRanges(
        text_ids[run_starts],
        anchors[run_starts],
        firsts[run_starts],
        lasts[run_starts + counts - 1],
        counts,
    )
