"""Vectorized word tokenization for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from gatelens.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    distinct,
    mix64,
    ragged_indices,
)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps separator bytes to spaces."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Non-ASCII bytes are always treated as word characters.
WHITESPACE_DELIMITED = make_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
ALPHABETIC = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


def sliding_uint64_view(padded: bytes | np.ndarray) -> np.ndarray:
    """Return a view with one uint64 per byte offset. The last seven input bytes must be padding."""
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


class Words:
    """A batch of tokenized texts. The words of text ``i`` have indices in ``range(bounds[i], bounds[i + 1])``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.buffer, np.uint8) != SPACE
        self.starts, self.ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def _read(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64_view(self.buffer)[starts]
            & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._read(self.starts, self.ends))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        chunk_idx = chunk_idx + 1
        chunk_hashes = mix64(
            self._read(self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx])
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(chunk_hashes + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(hashes)

    def stem_hashes(
        self, prefix_lengths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length (at most 8 bytes), yield the indices and 64-bit prefix hashes of longer words."""
        prefixes = sliding_uint64_view(self.buffer)[self.starts]
        lengths = self.ends - self.starts
        for prefix_length in prefix_lengths:
            word_idx = np.flatnonzero(lengths > prefix_length)
            yield word_idx, mix64(prefixes[word_idx] & LOW_BYTE_MASKS[prefix_length])

    def ending_hashes(self, suffix_length: int) -> np.ndarray:
        """Return a 64-bit hash of the last ``suffix_length`` bytes (at most 8) of each word."""
        return mix64(
            self._read(np.maximum(self.starts, self.ends - suffix_length), self.ends)
        )

    def shingle_sets(self, shingle_size: int) -> list[np.ndarray]:
        """Return the sorted, distinct 62-bit hashes of each text's word shingles.

        A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
        """
        word_counts = np.diff(self.bounds)
        positions = np.arange(len(self.starts)) + self.owners() * shingle_size
        padded = np.zeros(
            len(self.starts) + (len(word_counts) + 1) * shingle_size, np.uint64
        )
        padded[positions] = self.hashes()
        shingles = np.zeros(len(padded) - shingle_size, np.uint64)
        for offset in range(shingle_size):
            shingles *= GOLDEN_RATIO_64
            shingles += padded[offset : offset + len(shingles)]
        shingles = (mix64(shingles) >> 2).view(np.int64)
        text_starts = self.bounds[:-1] + np.arange(len(word_counts)) * shingle_size
        n_shingles = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(text_starts, n_shingles)
        ]
