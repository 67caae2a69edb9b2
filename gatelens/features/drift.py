"""Feature drift between new events and the models' training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.domain import FEATURES
from gatelens.operators.slices import Slices
from gatelens.sources.scratch import materialize

_QUANTILES = 10
_DECIMALS = 6
# Additive smoothing, so that empty bins have a non-zero proportion.
_SMOOTHING = 0.5
_PERIODS = ("earlier", "new")


def build_drift_report(
    features: DataFrame,
    is_new: Column,
    min_index: float = 0.1,
    columns: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for new rows against earlier rows.

    The bin ``edges`` are the distinct exact deciles of the earlier values, and a value on an edge falls in the
    lower bin. A single scan produces value counts, whose running sums give both the edges and the bin counts.
    The result is empty if there are no earlier rows.
    """
    values = features.select(
        is_new.alias("_is_new"), *[F.col(name).cast("double") for name in columns]
    )
    values = values.unpivot(["_is_new"], list(columns), "feature", "value")
    count_exprs = F.count_if(~F.col("_is_new")).alias("earlier"), F.count_if(
        "_is_new"
    ).alias("new")
    # Rounding is slow, so aggregate equal values first.
    rounded = (
        values.groupBy("feature", "value")
        .agg(*count_exprs)
        .withColumn("value", F.bround("value", _DECIMALS))
    )
    counts = materialize(
        rounded.groupBy("feature", "value").agg(
            *[F.sum(name).alias(name) for name in _PERIODS]
        )
    )

    totals = counts.groupBy("feature").agg(
        *[F.sum(name).alias(f"{name}_total") for name in _PERIODS]
    )
    cumulative_columns = {f"{name}_so_far": F.col(name) for name in _PERIODS}
    cumulative_counts = Slices.of(counts, ["feature"], ["value"]).running(
        counts, sums=cumulative_columns
    )
    cumulative_counts = cumulative_counts.join(F.broadcast(totals), "feature")

    def contains_decile(decile: Column) -> Column:
        rank = F.call_function(
            "div", decile * F.col("earlier_total") + _QUANTILES - 1, F.lit(_QUANTILES)
        )
        return rank.between(
            F.col("earlier_so_far") - F.col("earlier") + 1, F.col("earlier_so_far")
        )

    edges = cumulative_counts.filter(
        F.exists(F.lit(list(range(1, _QUANTILES))), contains_decile)
    ).groupBy(*totals.columns)
    edges = edges.agg(
        F.sort_array(F.collect_list(F.struct("value", *cumulative_columns))).alias(
            "edges"
        )
    )
    binned = edges.select(
        "feature", F.col("edges.value").alias("edges"), *map(_bin_counts, _PERIODS)
    )

    psi_terms = F.zip_with(
        *map(_bin_proportions, _PERIODS),
        lambda earlier, new: (new - earlier) * F.log(new / earlier),
    )
    report = binned.withColumn("stability_index", _array_sum(psi_terms))
    return report.withColumn("drifted", F.col("stability_index") >= min_index)


def _bin_counts(period: str) -> Column:
    cumulative_counts = F.col("edges")[f"{period}_so_far"]
    bounds = F.array_prepend(cumulative_counts, F.lit(0).cast("long")), F.array_append(
        cumulative_counts, F.col(f"{period}_total")
    )
    return F.zip_with(*bounds, lambda lower, upper: upper - lower).alias(
        f"{period}_counts"
    )


def _bin_proportions(period: str) -> Column:
    smoothed = F.transform(f"{period}_counts", lambda count: count + _SMOOTHING)
    return F.transform(smoothed, lambda count: count / _array_sum(smoothed))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
