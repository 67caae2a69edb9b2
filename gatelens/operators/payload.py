"""Pack pass-through columns into a single struct column.

Sorts and windows repeatedly copy each row field by field. A struct is copied as one block,
so a packed wide row costs little more than a narrow one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD = "_payload"


def pack(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Move all columns except ``required_cols`` into the ``PAYLOAD`` struct."""
    required_cols = set(required_cols)
    payload_cols = [name for name in df.columns if name not in required_cols]
    if not payload_cols:
        return df
    payload = F.expr("struct(" + ", ".join(f"`{name}`" for name in payload_cols) + ")")
    return df.withColumn(PAYLOAD, payload).drop(*payload_cols)


def unpack(df: DataFrame) -> DataFrame:
    """Flatten the struct created by :func:`pack`. The original column order is not restored."""
    return df.select("*", f"{PAYLOAD}.*").drop(PAYLOAD) if PAYLOAD in df.columns else df
