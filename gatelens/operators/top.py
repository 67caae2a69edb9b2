"""Top-N selection and deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, order: Sequence[Column | str], limit: int, name: str = "position"
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task keeps only ``limit`` rows, avoiding a full sort."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(
        name, F.row_number().over(Window.orderBy(*order)).cast("long")
    )


def newest(
    rows: DataFrame, key: Sequence[str], version: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Nulls sort lowest.

    Each entry in ``totals`` is an aggregate over all rows of the key, and adds or replaces a column.
    """
    value_cols = [
        name for name in rows.columns if name not in key and name not in totals
    ]
    latest_df = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version)).alias("_newest"),
        *[expr.alias(name) for name, expr in totals.items()],
    )
    new_cols = [name for name in totals if name not in rows.columns]
    return latest_df.select(*key, "_newest.*", *totals).select(*rows.columns, *new_cols)
