"""Global percentile ranks: exact, approximate, or against a frozen reference distribution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.functions.search import array_literal, count_below, is_one_of
from gatelens.operators.payload import pack, unpack
from gatelens.operators.quantiles import sketch_quantiles
from gatelens.operators.slices import SLICE, Slices
from gatelens.sources.layouts import Layout

_RANGE_VALUES = 1024
_MAX_BROADCAST_ROWS = 200_000
_RANK_LOOKUP_COLUMNS = ["measure", "value", "share"]

# Storage layout for the output of :func:`freeze_distribution`, which lets scans skip to individual ranges.
FROZEN_LAYOUT = Layout(
    order=("measure", "least"), in_ranges=True, page_rows=4, bloom=("least",)
)


def with_percentile_ranks(
    df: DataFrame,
    ranks: Mapping[str, str],
    row_id: str = "event_id",
    few_values: bool = False,
) -> DataFrame:
    """Add exact percentile ranks: the 1-based ascending rank, with ties averaged, divided by the row count.

    ``ranks`` maps each output column to the non-null column to rank. Each costs one shuffle and two scans
    of that column, so ``df`` should be cheap to read. Set ``few_values`` for low-cardinality columns, such
    as rounded scores, to rank from value counts without shuffling the rows.
    """
    total = df.count()
    ranked = pack(df, [row_id, *ranks.values()])
    for name, column in ranks.items():
        if few_values:
            ranked = ranked.join(
                F.broadcast(_average_ranks_of_values(df, column, name)), column
            )
        else:
            ranked = _with_average_rank(
                ranked, df, Slices.of(df, [], [column], total), name, row_id
            )
    return unpack(ranked).select(
        *df.columns, *[(F.col(name) / total).alias(name) for name in ranks]
    )


def _average_ranks_of_values(df: DataFrame, column: str, rank_col: str) -> DataFrame:
    ties = df.groupBy(column).agg(F.count("*").alias("_ties"))
    return ties.select(
        column,
        (F.sum("_ties").over(Window.orderBy(column)) - (F.col("_ties") - 1) / 2).alias(
            rank_col
        ),
    )


def _with_average_rank(
    df: DataFrame, source: DataFrame, slices: Slices, rank_col: str, row_id: str
) -> DataFrame:
    def average_rank(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*slices.order)
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    if not slices.cuts:
        return df.withColumn(rank_col, average_rank())

    # Any heavily tied value is a slice boundary. Rows on a boundary are ranked from counts alone, so they
    # can be salted freely, and only the rows between two boundaries need to be sorted together.
    def tag_slices(input_df: DataFrame) -> DataFrame:
        return slices.tag(input_df).withColumn("_on_cut", slices.is_on_cut())

    sizes = (
        tag_slices(source)
        .groupBy(SLICE)
        .agg(F.count("*").alias("_size"), F.count_if("_on_cut").alias("_ties"))
    )
    lower_slices = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        SLICE,
        "_ties",
        F.coalesce(F.sum("_size").over(lower_slices), F.lit(0)).alias("_below"),
    )

    salt = F.when(
        F.col("_on_cut"), F.pmod(F.xxhash64(row_id), F.lit(len(slices.cuts)))
    ).otherwise(-1)
    ranked = (
        tag_slices(df)
        .withColumn("_salt", salt)
        .withColumn("_within", average_rank(SLICE, "_salt"))
    )
    rank_in_slice = F.when(F.col("_on_cut"), (F.col("_ties") + 1) / 2).otherwise(
        F.col("_ties") + F.col("_within")
    )
    return slices.attach(ranked, offsets).select(
        *df.columns, (F.col("_below") + rank_in_slice).alias(rank_col)
    )


def with_approximate_ranks(
    df: DataFrame, ranks: Mapping[str, str], steps: int = 500
) -> DataFrame:
    """Add approximate percentile ranks with a maximum error of about ``1 / steps``, without shuffling the rows.

    A single pass sketches ``steps`` evenly spaced quantiles per column, and each value is ranked against
    them. Equal values get equal ranks, and ranks are monotonically non-decreasing in the value.
    """
    probabilities = [(step + 0.5) / steps for step in range(steps)]
    grids = dict(
        sketch_quantiles(df, list(ranks.values()), probabilities, 4 * steps)
        .drop("n")
        .collect()
    )

    def estimate_rank(column: str) -> Column:
        grid = array_literal(grids.get(column, []), "double")
        value = F.col(column)
        return (
            count_below(grid, steps, value)
            + count_below(grid, steps, value, or_equal=True)
        ) / (2 * steps)

    return df.withColumns(
        {name: estimate_rank(column) for name, column in ranks.items()}
    )


def freeze_distribution(counts: DataFrame) -> DataFrame:
    """Sort the output of ``value_counts`` once into ranges that later batches can be ranked against.

    Each row holds up to 1,024 ascending ``values`` of one ``measure``, the fraction of the batch at or below
    each value (``shares``), the range's minimum (``least``), and the start of the next range (``limit``).
    """
    totals = counts.groupBy("measure").agg(F.sum("n").alias("total"))
    running_sums = {"reached": F.col("n"), "place": F.lit(1)}
    cum_counts = Slices.of(counts, ["measure"], ["value"]).running(
        counts, sums=running_sums
    )
    cum_counts = cum_counts.join(F.broadcast(totals), "measure")
    # Copy the first value of each range to the previous range as its exclusive upper bound.
    range_id, prev_range_id = (
        F.floor((F.col("place") - offset) / _RANGE_VALUES) for offset in (1, 2)
    )
    exploded = cum_counts.withColumn(
        "range", F.explode(F.sequence(prev_range_id, range_id))
    ).filter("range >= 0")
    entry = F.struct("value", (F.col("reached") / F.col("total")).alias("share"))
    ranges = exploded.groupBy("measure", "range").agg(
        F.sort_array(F.collect_list(F.when(F.col("range") == range_id, entry))).alias(
            "entries"
        ),
        F.min(
            F.when(F.col("range") == range_id, float("inf")).otherwise(F.col("value"))
        ).alias("limit"),
    )
    array_exprs = "entries.value AS values", "entries.share AS shares"
    return ranges.selectExpr(
        "measure", *array_exprs, "entries[0].value AS least", "limit"
    )


def frozen_ranks(
    df: DataFrame,
    frozen: DataFrame,
    ranks: Mapping[str, str],
    row_id: str = "event_id",
    max_sent_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return, per ``row_id``, the exact fraction of a reference batch at or below each value; null if it is empty.

    ``frozen`` comes from :func:`freeze_distribution` and grows with the batch, so it is not broadcast. For up to
    ``max_sent_rows`` rows, the values are sent to the tasks scanning its ranges, and if there are fewer rows than
    ranges, only the matching ranges are read. Larger inputs are sorted together with the reference values.
    """
    measures = list(ranks.values())
    n_ranges = frozen.count()
    probes = df.unpivot([row_id], measures, "measure", "value")
    collected = df.select(*measures).limit(max_sent_rows + 1).toArrow()
    if len(collected) <= max_sent_rows:
        probe_values = {
            measure: np.unique(collected[measure].to_numpy().astype(float))
            for measure in measures
        }
        if len(collected) < n_ranges:
            frozen = _find_matching_ranges(frozen, probe_values)
        rank_lookup = frozen.mapInArrow(
            _make_rank_lookup(probe_values),
            "measure string, value double, share double",
        )
        ranked = probes.join(F.broadcast(rank_lookup), ["measure", "value"], "left")
    else:
        cdf = frozen.select("measure", F.inline(F.arrays_zip("values", "shares"))).toDF(
            "measure", "value", "share"
        )
        # Reference values have a null row ID, so they sort before equal probe values.
        merged = probes.unionByName(cdf, allowMissingColumns=True).withColumnRenamed(
            "share", "own_share"
        )
        slices = Slices.of(merged, ["measure"], ["value", row_id])
        ranked = slices.running(merged, maxima={"share": F.col("own_share")})
    default_rank = F.lit(0.0 if n_ranges else None)
    rank_exprs = [
        F.coalesce(
            F.max(F.when(F.col("measure") == column, F.col("share"))), default_rank
        ).alias(name)
        for name, column in ranks.items()
    ]
    return ranked.filter(F.col(row_id).isNotNull()).groupBy(row_id).agg(*rank_exprs)


def _find_matching_ranges(
    frozen: DataFrame, probe_values: Mapping[str, np.ndarray]
) -> DataFrame:
    """Prune ``frozen`` to the ranges covering any of the sorted ``probe_values``, using only the range bounds."""

    def filter_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for measure, values in probe_values.items():
                ranges = batch.filter(pc.equal(batch["measure"], measure))
                yield ranges.filter(
                    values.searchsorted(ranges["least"])
                    < values.searchsorted(ranges["limit"])
                )

    bounds = frozen.select("measure", "least", "limit")
    return frozen.filter(
        is_one_of(
            "least",
            bounds.mapInArrow(filter_ranges, bounds.schema)
            .toArrow()["least"]
            .to_pylist(),
        )
    )


def _make_rank_lookup(probe_values: Mapping[str, np.ndarray]) -> Callable:
    """Build a ``mapInArrow`` function that looks up the ranks of the sorted ``probe_values`` within each range."""

    def lookup_ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for measure, values, shares, limit in zip(
                *batch.select(["measure", "values", "shares", "limit"]).columns
            ):
                probes = probe_values.get(measure.as_py(), np.zeros(0))
                values = values.values.to_numpy()
                in_range = probes[
                    slice(*probes.searchsorted([values[0], limit.as_py()]))
                ]
                if len(in_range):
                    ranks = shares.values.take(
                        values.searchsorted(in_range, "right") - 1
                    )
                    results.append(
                        pa.record_batch(
                            [pa.repeat(measure, len(in_range)), in_range, ranks],
                            _RANK_LOOKUP_COLUMNS,
                        )
                    )
            if results:
                yield from pa.Table.from_batches(results).combine_chunks().to_batches()

    return lookup_ranks
