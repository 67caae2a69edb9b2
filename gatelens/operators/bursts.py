"""Sessionize rows into bursts: maximal runs per key in which consecutive rows are within a given time gap."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatelens.functions.clock import floor_to
from gatelens.operators.slices import SLICE, Slices
from gatelens.sources.scratch import materialize

BURST = "burst_start_us"


@dataclass(frozen=True)
class Bursts:
    """Deduplicated rows, each with its burst's start time in the ``BURST`` column."""

    members: DataFrame
    slices: Slices

    @classmethod
    def find(
        cls, df: DataFrame, slices: Slices, max_gap: int, min_rows: int = 1
    ) -> Bursts:
        """Find all bursts that may have at least ``min_rows`` rows. A burst can be any length and span many slices.

        The first order column of ``slices`` is the timestamp, in the same unit as ``max_gap``. Short bursts are
        dropped only when a single slice determines their size, so callers must still apply their own threshold.
        """
        time = F.col(slices.order[0])
        members = _with_burst_start(
            slices.distinct(df), time, time, slices.window(), max_gap
        )
        has_min_rows = (
            F.count("*").over(Window.partitionBy(*slices.group, BURST)) >= min_rows
        )
        members = (
            members.withColumn("_keep", has_min_rows | slices.is_split())
            .filter("_keep")
            .drop("_keep")
        )
        if slices.cuts:
            burst_start = F.when(
                F.col(BURST) == F.col("_opens_at"), F.col("_true_start")
            ).otherwise(F.col(BURST))
            joined = slices.attach(members, _first_burst_per_slice(df, slices, max_gap))
            members = joined.withColumn(BURST, burst_start).select(*members.columns)
        return cls(members, slices)

    def stored(self) -> Bursts:
        """Return a materialized copy, so that reading the members twice does not recompute them."""
        return Bursts(materialize(self.members), self.slices)

    def members_of(self, selected: DataFrame) -> DataFrame:
        """Return the rows of the ``selected`` bursts, using a per-slice semi join on the keys and ``BURST``."""
        return self.slices.join(
            self.members,
            selected.select(*self.slices.keys, BURST),
            "left_semi",
            also_on=[BURST],
        )


def _with_burst_start(
    df: DataFrame, start: Column, end: Column, window: WindowSpec, max_gap: int
) -> DataFrame:
    within_gap = start - F.lag(end).over(window) <= max_gap
    marked = df.withColumn(BURST, F.when(within_gap, None).otherwise(start))
    return marked.withColumn(
        BURST, F.max(BURST).over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def _first_burst_per_slice(df: DataFrame, slices: Slices, max_gap: int) -> DataFrame:
    """For each slice of a split key, return its first timestamp and the start of the burst containing it.

    Rows in the same time bucket of width ``max_gap`` belong to one burst, so only each bucket's first and last
    timestamps matter. The number of buckets per key is bounded by the time range, regardless of row count.
    """
    time = F.col(slices.order[0])
    buckets = (
        slices.of_cut_keys(df)
        .groupBy(*slices.group, floor_to(time, max(max_gap, 1)))
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    )
    window = Window.partitionBy(*slices.keys).orderBy(SLICE, "_first")
    buckets = _with_burst_start(
        buckets, F.col("_first"), F.col("_last"), window, max_gap
    )
    return buckets.groupBy(*slices.group).agg(
        F.min("_first").alias("_opens_at"), F.min(BURST).alias("_true_start")
    )
