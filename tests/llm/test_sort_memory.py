"""Test that the suffix sort stays within its memory budget."""

import random
import tracemalloc

import numpy as np

from gatelens.llm.kernels.induced_sort import (
    _SORTING_BYTES_PER_LMS_SUFFIX,
    _RecursionLevel,
)
from gatelens.llm.kernels.spill import Workspace
from tests.llm.support import generate_text


def test_in_memory_lms_substring_naming_stays_within_memory_estimate():
    half = generate_text(random.Random(8), 40_000).encode()
    level = _RecursionLevel(
        np.frombuffer(half + half + bytes(1), np.uint8), 256, Workspace(16 << 20)
    )
    tracemalloc.start()
    try:
        names, n_names = level._name_stretches_in_memory()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes <= _SORTING_BYTES_PER_LMS_SUFFIX * len(level.stars)
    expected, n_expected = level._name_stretches()
    assert np.array_equal(names, expected) and n_names == n_expected
