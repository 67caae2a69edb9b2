"""Column expressions for membership tests and binary search over literal values."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parquet pushdown checks pages against each value of an IN list up to this size, but only the range of a longer one.
_VALUES_PER_LIST = 10
_MAX_LISTS = 32


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length, serialised as a single JSON string that the optimiser parses once."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_one_of(column: str, values: Sequence) -> Column:
    """Build an IN predicate, split into short lists where that improves data skipping."""
    values = list(values)
    if not 0 < len(values) <= _VALUES_PER_LIST * _MAX_LISTS:
        return F.col(column).isin(values)
    starts = range(0, len(values), _VALUES_PER_LIST)
    return reduce(
        or_,
        [
            F.col(column).isin(values[start : start + _VALUES_PER_LIST])
            for start in starts
        ],
    )


def count_below(
    sorted_array: Column, length: int, value: Column, *, or_equal: bool = False
) -> Column:
    """Count the elements below ``value`` by binary search over an ascending array of size ``length``."""
    strides = array_literal(
        [1 << bit for bit in reversed(range(max(length, 1).bit_length()))], "int"
    )

    def binary_search(target: Column) -> Column:
        def advance(offset: Column, stride: Column) -> Column:
            probe = F.get(sorted_array, offset + stride - 1)
            return F.when(
                probe <= target if or_equal else probe < target, offset + stride
            ).otherwise(offset)

        return F.aggregate(strides, F.lit(0), advance)

    # Bind ``value`` to a lambda variable so it is evaluated once instead of at every step.
    return F.transform(F.array(value), binary_search)[0]
