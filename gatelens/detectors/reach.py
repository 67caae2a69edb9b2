"""Detectors for entities that expand their resource access over minutes, nights or weeks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.features.log import (
    EVENT_ORDER,
    with_event_micros,
    plan_time_slices,
    with_sensitivity,
)
from gatelens.functions.clock import MINUTE, day_of
from gatelens.operators.bursts import BURST, Bursts
from gatelens.operators.slices import Slices


def get_first_accesses(events: DataFrame) -> DataFrame:
    """Return each entity's first access to each resource, using partial aggregation before the shuffle."""
    earliest = F.min(F.struct("event_ts", "event_id"))
    first_accesses = events.groupBy("entity_id", "resource_accessed").agg(
        earliest.alias("first")
    )
    return first_accesses.select("entity_id", "resource_accessed", "first.*")


def _week_start(column: str) -> Column:
    return F.date_sub(day_of(column), F.weekday(day_of(column)))


def _find_non_decreasing_periods(
    counts: DataFrame,
    date_column: str,
    span_days: int,
    min_periods: int,
    output_names: list[str],
) -> DataFrame:
    """Return periods whose trailing window has at least ``min_periods`` counts ``n``, in non-decreasing order.

    ``output_names`` names the columns for the number of periods, their counts in date order, and their sum.
    The input has one row per entity and period, so ``span_days`` bounds the window size.
    """
    window = (
        Window.partitionBy("entity_id")
        .orderBy(F.unix_date(date_column))
        .rangeBetween(1 - span_days, 0)
    )
    series = F.col("_series")
    trailing = counts.withColumns(
        {"_series": F.collect_list("n").over(window), "_sum": F.sum("n").over(window)}
    )
    non_decreasing = trailing.filter(
        (F.size(series) >= min_periods) & (series == F.sort_array(series))
    )
    return non_decreasing.select(
        "entity_id", date_column, F.size(series), series, "_sum"
    ).toDF("entity_id", date_column, *output_names)


@dataclass(frozen=True)
class LateralMovement:
    """Detects bursts of accesses to resources that the entity has never used before."""

    max_gap_minutes: float = 15
    min_resources: int = 5

    def findings(self, events: DataFrame, slices: Slices | None = None) -> DataFrame:
        """Return one row per burst of first accesses, with its resources in access order."""
        sorted_accesses = F.sort_array(
            F.collect_list(F.struct(*EVENT_ORDER, "resource_accessed"))
        )
        burst_summaries = (
            self._bursts(events, slices)
            .members.groupBy("entity_id", BURST)
            .agg(
                F.min("event_ts").alias("start_ts"),
                F.max("event_ts").alias("end_ts"),
                F.count("*").alias("n_resources"),
                sorted_accesses["resource_accessed"].alias("resources"),
            )
        )
        return burst_summaries.filter(F.col("n_resources") >= self.min_resources).drop(
            BURST
        )

    def matches(self, events: DataFrame, slices: Slices | None = None) -> DataFrame:
        """Return the event ids in flagged bursts. Bursts of any size are counted without collecting their rows."""
        bursts = self._bursts(events, slices).stored()
        flagged_bursts = (
            bursts.members.groupBy("entity_id", BURST)
            .count()
            .filter(F.col("count") >= self.min_resources)
        )
        return bursts.members_of(flagged_bursts).select("event_id")

    def _bursts(self, events: DataFrame, slices: Slices | None) -> Bursts:
        max_gap_us = int(self.max_gap_minutes * MINUTE)
        return Bursts.find(
            with_event_micros(get_first_accesses(events)),
            slices or plan_time_slices(events),
            max_gap_us,
            self.min_resources,
        )


@dataclass(frozen=True)
class LowAndSlow:
    """Detects repeated night-time access to sensitive resources with non-decreasing daily counts."""

    night_hours: tuple[int, ...] = (0, 1, 2, 3, 4, 23)
    span_days: int = 10
    min_days: int = 4

    def is_hit(self) -> Column:
        """Return whether an event is a sensitive access at night. Requires ``sensitive_resource_flag``."""
        return F.hour("event_ts").isin(*self.night_hours) & (
            F.col("sensitive_resource_flag") == 1
        )

    def findings(self, events: DataFrame, catalog: DataFrame) -> DataFrame:
        """Return one row per entity and date that ends a qualifying window, with the daily hit counts."""
        daily_counts = (
            self._hits(events, catalog)
            .groupBy("entity_id", "hit_date")
            .agg(F.count("*").alias("n"))
        )
        output_names = ["hit_days", "daily_hits", "total_hits"]
        return _find_non_decreasing_periods(
            daily_counts, "hit_date", self.span_days, self.min_days, output_names
        )

    def matches(
        self, events: DataFrame, catalog: DataFrame, slices: Slices | None = None
    ) -> DataFrame:
        """Return the sensitive night-time accesses on each entity's flagged dates."""
        flagged_dates = self.findings(events, catalog).select("entity_id", "hit_date")
        hits = with_event_micros(self._hits(events, catalog))
        return (slices or plan_time_slices(events)).join(
            hits, flagged_dates, "left_semi", also_on=["hit_date"]
        )

    def _hits(self, events: DataFrame, catalog: DataFrame) -> DataFrame:
        hits = with_sensitivity(events, catalog).filter(self.is_hit())
        return (
            hits.select("event_id", "entity_id", "event_ts")
            .distinct()
            .withColumn("hit_date", day_of("event_ts"))
        )


@dataclass(frozen=True)
class InsiderDrift:
    """Detects entities whose weekly counts of newly accessed resources are non-decreasing."""

    span_weeks: int = 6
    min_weeks: int = 3

    def findings(self, events: DataFrame) -> DataFrame:
        """Return one row per entity and week that ends a qualifying window.

        An entity's first week is excluded because every resource is new in that week.
        """
        first_accesses = events.groupBy("entity_id", "resource_accessed").agg(
            F.min("event_ts").alias("event_ts")
        )
        weekly_counts = first_accesses.groupBy(
            "entity_id", _week_start("event_ts").alias("week_start")
        ).agg(F.count("*").alias("n"))
        week_rank = F.row_number().over(
            Window.partitionBy("entity_id").orderBy("week_start")
        )
        growth = weekly_counts.withColumn("_place", week_rank).filter(
            F.col("_place") > 1
        )
        output_names = ["growth_weeks", "weekly_new", "new_resources"]
        return _find_non_decreasing_periods(
            growth, "week_start", 7 * self.span_weeks, self.min_weeks, output_names
        )

    def matches(self, events: DataFrame, slices: Slices | None = None) -> DataFrame:
        """Return the first accesses in each entity's flagged weeks."""
        flagged_weeks = self.findings(events).select("entity_id", "week_start")
        first_accesses = with_event_micros(get_first_accesses(events)).withColumn(
            "week_start", _week_start("event_ts")
        )
        return (slices or plan_time_slices(events)).join(
            first_accesses, flagged_weeks, "left_semi", also_on=["week_start"]
        )
