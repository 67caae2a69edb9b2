"""Distributions of multiple numeric columns: exact value counts, approximate quantiles and exact medians."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.domain import SEED
from gatelens.functions.search import array_literal, count_below
from gatelens.operators.slices import Slices
from gatelens.sources.scratch import cached

_MEDIAN_SKETCH_ACCURACY = 500
_MEDIAN_SAMPLE_ROWS = 250_000
_SKETCH_GROUPS = 64


def _unpivot_measures(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    doubles = rows.selectExpr(
        *[f"CAST(`{name}` AS DOUBLE) AS `{name}`" for name in columns]
    )
    return doubles.unpivot([], None, "measure", "value")


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distribution of each column as ``(measure, value, n)`` rows."""
    return (
        _unpivot_measures(rows, columns)
        .groupBy("measure", "value")
        .agg(F.count("*").alias("n"))
    )


def sketch_quantiles(
    rows: DataFrame, columns: Sequence[str], shares: Sequence[float], accuracy: int
) -> DataFrame:
    """Return ``(measure, n, quantiles)`` rows. Each quantile is an observed value with rank error ``1 / accuracy``.

    The scan is not repartitioned. Per-partition sketches are merged into a fixed number of groups, each group
    is summarized by evenly spaced quantiles of equal weight, and those points are ranked by cumulative weight.
    """
    grid = array_literal([(i + 0.5) / accuracy for i in range(accuracy)], "double")
    grouped = _unpivot_measures(rows, columns).withColumn(
        "group", F.spark_partition_id() % _SKETCH_GROUPS
    )
    sketches = grouped.groupBy("measure", "group").agg(
        F.count("*").alias("weight"),
        F.percentile_approx("value", grid, 2 * accuracy).alias("points"),
    )
    points = sketches.select("measure", "weight", F.explode("points").alias("value"))
    window = (
        Window.partitionBy("measure")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = points.select(
        "measure",
        F.struct(F.sum("weight").over(window).alias("reached"), "value").alias("point"),
    )
    cdfs = ranked.groupBy("measure").agg(
        F.sort_array(F.collect_list("point")).alias("points")
    )
    cdfs = cdfs.select(
        "measure", F.element_at("points", -1)["reached"].alias("total"), "points"
    )

    def find_quantiles(cum_weights: Column) -> Column:
        def get_quantile(q: Column) -> Column:
            return F.get(
                "points",
                count_below(cum_weights, _SKETCH_GROUPS * accuracy, q * F.col("total")),
            )["value"]

        return F.transform(array_literal(shares, "double"), get_quantile)

    quantiles = F.transform(F.array("points.reached"), find_quantiles)[0]
    return cdfs.select(
        "measure", F.expr(f"total DIV {accuracy} AS n"), quantiles.alias("quantiles")
    )


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each non-null column's median, averaging the middle two values for even counts; None for empty input.

    Spark's built-in ``median`` holds all distinct values of a column in one task. Here a sketch first bounds each
    median. Values outside the bounds are clamped to just beyond them, which preserves the median and leaves few
    distinct values to count and sort. Large tables are sketched from a sample. The counts cover all rows, so
    they reveal when the sampled bounds miss the median, in which case the full column is sketched.
    """
    total = rows.count()
    if total == 0:
        return dict.fromkeys(columns)
    medians = {}
    if total > _MEDIAN_SAMPLE_ROWS:
        medians = _bracketed_medians(
            rows, rows.sample(_MEDIAN_SAMPLE_ROWS / total, SEED), columns, total
        )
    if remaining_cols := [name for name in columns if name not in medians]:
        medians |= _bracketed_medians(rows, rows, remaining_cols, total)
    return {name: medians[name] for name in columns}


def _bracketed_medians(
    rows: DataFrame, sample: DataFrame, columns: Sequence[str], total: int
) -> dict[str, float]:
    """Return medians for the columns whose middle values lie within the bounds estimated from ``sample``."""
    margin = min(0.5, 2 / _MEDIAN_SKETCH_ACCURACY + 2 / total)
    sketches = sketch_quantiles(
        sample, columns, [0.5 - margin, 0.5 + margin], _MEDIAN_SKETCH_ACCURACY
    ).collect()
    bounds = {
        name: (math.nextafter(low, -math.inf), math.nextafter(high, math.inf))
        for name, _, (low, high) in sketches
    }
    if not bounds:
        return {}
    clamped = rows.select(
        *[
            F.least(F.greatest(f"`{name}`", F.lit(low)), F.lit(high)).alias(name)
            for name, (low, high) in bounds.items()
        ]
    )

    def get_value_at_rank(rank: int) -> Column:
        return F.min(F.when(F.col("reached") >= rank, F.col("value")))

    with cached(value_counts(clamped, list(bounds))) as counts:
        cum_counts = Slices.of(counts, ["measure"], ["value"]).running(
            counts, sums={"reached": F.col("n")}
        )
        middle_values = (
            cum_counts.groupBy("measure")
            .agg(get_value_at_rank((total + 1) // 2), get_value_at_rank(total // 2 + 1))
            .collect()
        )
    return {
        name: (lower + upper) / 2
        for name, lower, upper in middle_values
        if sample is rows or bounds[name][0] < lower <= upper < bounds[name][1]
    }
