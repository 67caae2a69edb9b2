"""Content hashes of tables, used by jobs to detect work they have already completed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(*inputs: object) -> str:
    """Hash the inputs, using an order-independent checksum for DataFrames and ``repr`` for settings."""
    parts = [
        _checksum(value) if isinstance(value, DataFrame) else value for value in inputs
    ]
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _checksum(df: DataFrame) -> tuple:
    # xxhash64 skips nulls, so the null flags are needed to detect a value shifting to an adjacent column.
    row_hash = F.expr(
        "xxhash64("
        + ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
        + ")"
    )
    return (
        *df.columns,
        *df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first(),
    )
