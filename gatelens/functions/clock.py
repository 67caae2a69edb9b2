"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

The logs use a single clock without daylight saving. Several built-ins (``date_trunc``, ``date_format``,
``timestamp_diff``) convert these values through the session time zone and shift any that fall in a
daylight-saving gap. Nothing here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(column: str) -> Column:
    """Convert the timestamp in ``column`` to microseconds since 1970-01-01."""
    return F.expr(
        f"CAST(CAST(`{column}` - {_EPOCH} AS DECIMAL(18, 6)) * {SECOND} AS BIGINT)"
    )


def from_micros(value: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * value


def floor_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``step``, towards negative infinity."""
    return value - F.pmod(value, F.lit(step))


def day_of(column: str) -> Column:
    """Return the calendar date of the timestamp in ``column``."""
    return F.col(column).cast("date")


def start_of_day(day: dt.date) -> Column:
    """Return midnight at the start of ``day`` as a literal, allowing predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def is_off_hours(column: str) -> Column:
    """Return whether the timestamp is between 22:00 and 06:00."""
    return ~F.hour(column).between(6, 21)


def iso_millis(column: str) -> Column:
    """Format the timestamp as ``yyyy-MM-ddTHH:mm:ss.SSS``, truncated to milliseconds."""
    millis = F.floor(F.pmod(to_micros(column), F.lit(SECOND)) / 1000)
    return F.format_string(
        "%sT%02d:%02d:%02d.%03d",
        day_of(column).cast("string"),
        F.hour(column),
        F.minute(column),
        F.second(column),
        millis,
    )
