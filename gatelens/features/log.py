"""Access log helpers for features and detectors: per-entity ordering, filtering and sensitivity flags."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.functions.clock import to_micros, start_of_day
from gatelens.functions.numbers import as_indicator
from gatelens.operators.lookups import broadcast_if_small
from gatelens.operators.slices import Slices

# Event time in epoch microseconds. Events are ordered by time, then by id.
EVENT_TIME_US = "_event_us"
EVENT_ORDER = (EVENT_TIME_US, "event_id")


def with_event_micros(events: DataFrame) -> DataFrame:
    """Add the ``EVENT_TIME_US`` column."""
    return events.withColumn(EVENT_TIME_US, to_micros("event_ts"))


def plan_time_slices(events: DataFrame, keys: Sequence[str] = ("entity_id",)) -> Slices:
    """Plan how to partition events across tasks by ``keys`` (the entity by default) and time."""
    return Slices.of(with_event_micros(events), keys, EVENT_ORDER)


def filter_to_event_entities(state: DataFrame, events: DataFrame) -> DataFrame:
    """Filter ``state`` to the entities present in ``events``. Assumes ``state`` has few rows per entity."""
    return state.join(events.select("entity_id").distinct(), "entity_id", "left_semi")


def with_sensitivity(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``sensitive_resource_flag``: 1 if the catalog marks the row's resource as sensitive, else 0."""
    sensitive_resources = broadcast_if_small(
        catalog.filter("is_sensitive").select(
            F.col("resource_name").alias("_sensitive")
        )
    )
    joined = df.join(
        sensitive_resources, F.col("resource_accessed") == F.col("_sensitive"), "left"
    )
    return joined.withColumn(
        "sensitive_resource_flag", as_indicator(F.col("_sensitive").isNotNull())
    ).drop("_sensitive")


def in_last_days(df: DataFrame, days: int) -> Column:
    """Return whether ``event_ts`` is within the ``days`` calendar days ending on the latest date in ``df``.

    The latest date is computed eagerly, so the predicate compares against a literal and can be pushed down.
    """
    latest_date = df.agg(F.max("event_ts").cast("date")).first()[0]
    if latest_date is None:
        return F.lit(False)
    return F.col("event_ts") >= start_of_day(latest_date - dt.timedelta(days=days - 1))
