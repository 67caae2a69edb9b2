"""Exact sums and distinct counts over a sliding time window per key.

A range-frame window re-aggregates the whole frame for every row and needs a set per row to count distinct values.
Here each row emits a positive delta when it enters the frame and a negative delta when it expires, so every
aggregate is a running sum. This costs one sort regardless of frame size and allows hot keys to be split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.functions.clock import floor_to
from gatelens.operators.slices import Slices

_IS_ROW = "_is_row"


def with_frame_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    span: int,
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Add aggregates over each row's frame: the row and the preceding rows of its key at most ``span`` older.

    ``order`` names an integer time column and a unique tiebreaker ID. ``sums`` maps output columns to integer
    expressions to sum, and ``distinct`` maps them to columns whose distinct non-null values are counted.
    ``df`` is read several times, so it should be materialized.
    """
    time, row_id = order
    entries = df.withColumns(
        {**sums, **dict.fromkeys(distinct, F.lit(0)), _IS_ROW: F.lit(True)}
    )
    # A delta with a null ID sorts before all rows with the same timestamp. With an ID, it sorts just before that row.
    negated_values = [(-value).alias(name) for name, value in sums.items()]
    exits = df.select(*keys, (F.col(time) + span + 1).alias(time), *negated_values)
    deltas = entries.unionByName(exits, allowMissingColumns=True)
    slices = Slices.of(deltas, keys, [time, row_id, _IS_ROW])
    if slices.has_heavy_ties:
        exits = exits.groupBy(*keys, time).agg(
            F.lit(False).alias(_IS_ROW), *[F.sum(n).alias(n) for n in sums]
        )
        deltas = entries.unionByName(exits, allowMissingColumns=True)
    for name, column in distinct.items():
        deltas = deltas.unionByName(
            _distinct_count_deltas(df, keys, order, span, column, name),
            allowMissingColumns=True,
        )

    totals = {f"_total_{name}": name for name in (*sums, *distinct)}
    summed = slices.running(
        deltas, sums={total: F.col(name) for total, name in totals.items()}
    )
    return summed.filter(_IS_ROW).select(
        *df.columns, *[F.col(total).alias(name) for total, name in totals.items()]
    )


def _distinct_count_deltas(
    df: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    span: int,
    column: str,
    output_col: str,
) -> DataFrame:
    """Emit +1 when a value enters a frame that does not contain it, and -1 when its last occurrence expires.

    A value cannot expire within a time bucket one span wide, so only each bucket's first and last occurrences
    matter. The number of buckets per key and value is bounded by the time range, regardless of row count.
    """
    time, row_id = order
    buckets = df.filter(F.col(column).isNotNull()).groupBy(
        *keys, column, floor_to(F.col(time), span + 1)
    )
    buckets = buckets.agg(
        F.min(F.struct(*order)).alias("_first"), F.max(time).alias("_last")
    )
    window = Window.partitionBy(*keys, column).orderBy("_last")
    first_time = F.col("_first")[time]
    last_time = F.col("_last")
    gaps = {
        "_before": first_time - F.lag(last_time).over(window),
        "_after": F.lead(first_time).over(window) - last_time,
    }

    def build_delta(gap_col: str, *fields: Column) -> Column:
        aliased = [
            field.alias(alias) for field, alias in zip(fields, (*order, output_col))
        ]
        return F.when(
            F.col(gap_col).isNull() | (F.col(gap_col) > span), F.struct(*aliased)
        )

    entry_delta = build_delta("_before", first_time, F.col("_first")[row_id], F.lit(1))
    exit_delta = build_delta("_after", last_time + span + 1, F.lit(None), F.lit(-1))
    return buckets.withColumns(gaps).select(
        *keys, F.inline(F.array_compact(F.array(entry_delta, exit_delta)))
    )
