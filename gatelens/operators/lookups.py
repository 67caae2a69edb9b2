"""Joins against lookup tables that are expected to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gatelens.operators.slices import Slices

MAX_LOOKUP_ROWS = 20_000
MAX_LOOKUP_BYTES = 32 << 20
MAX_PUSHDOWN_VALUES = 2_000

# Session config key for the maximum table size, in bytes, that :func:`join_side` broadcasts.
MAX_BROADCAST_SETTING = "spark.gatelens.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST = 32 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row and byte limits; otherwise let Spark pick the join strategy."""
    sizes = df.select(
        _estimate_size_bytes(F.struct("*"), df.schema).alias("size")
    ).limit(MAX_LOOKUP_ROWS + 1)
    n_rows, n_bytes = sizes.agg(F.count("*"), F.sum("size")).first()
    return (
        F.broadcast(df)
        if n_rows <= MAX_LOOKUP_ROWS and (n_bytes or 0) <= MAX_LOOKUP_BYTES
        else df
    )


def collect_pushdown_values(keys: DataFrame) -> list | None:
    """Collect the first column of ``keys`` for predicate pushdown, or return None if there are too many values."""
    values = [
        row[0] for row in keys.select(keys.columns[0]).take(MAX_PUSHDOWN_VALUES + 1)
    ]
    return sorted(values) if len(values) <= MAX_PUSHDOWN_VALUES else None


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        n_bytes = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0),
        )
    elif isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_size_bytes(element, data_type.elementType)
        )
        n_bytes = F.aggregate(
            sizes, F.lit(0).cast("long"), lambda total, size: total + size
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return F.coalesce(n_bytes, F.lit(0)).cast("long") + 16


def join_side(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a materialized table with few rows per key, broadcasting it if it is small and shuffling otherwise.

    In a shuffle join, the rows of a hot key are distributed across tasks by the ``spread_by`` column, if given.
    """
    max_bytes = int(
        rows.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST))
    )
    if (
        side.agg(F.sum(_estimate_size_bytes(F.struct("*"), side.schema))).first()[0]
        or 0
    ) <= max_bytes:
        return rows.join(F.broadcast(side), list(on), how)
    if spread_by is None:
        return rows.join(side, list(on), how)
    return Slices.of(rows, on, [spread_by]).join(rows, side, how)
