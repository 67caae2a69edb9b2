"""Make each key's history available to window functions in a single shuffle, even when the key is split.

Two kinds of history cross slice boundaries. Bounded lookbacks replicate the last rows of a slice to
the following slices. First-seen checks are unbounded and use one placeholder row for each value that
a slice shares with an earlier slice. Both are computed from a single read of the split keys' rows,
and neither can grow a slice by more than a small factor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatelens.operators.payload import PAYLOAD
from gatelens.operators.slices import SLICE, Slices, is_first_occurrence
from gatelens.sources.scratch import materialize

_BORROWED = "_borrowed"
_STUB_OF = "_stub_of"


@dataclass(frozen=True)
class Lookback:
    """The number of preceding ``rows`` of its key that each row needs, counting only those matching ``among``."""

    rows: int
    among: Column | None = None


def is_first(column: str) -> Column:
    """Return whether this is the key's first row with this value of ``column``. Requires :func:`with_history`."""
    return F.col(f"_first_{column}")


def distinct_before(column: str, window: WindowSpec) -> Column:
    """Count the distinct values of ``column`` in the key's preceding rows. Requires :func:`with_history`."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.col(f"_earlier_{column}") + F.count_if(
        is_first(column) & ~F.col(_BORROWED)
    ).over(preceding)


def precomputed_first_seen_columns(columns: Sequence[str]) -> list[str]:
    """Return the names of the columns added by :func:`with_precomputed_first_seen`."""
    return [
        f"_{prefix}_{column}" for column in columns for prefix in ("first", "earlier")
    ]


def with_precomputed_first_seen(
    rows: DataFrame,
    slices: Slices,
    first_seen_flags: Mapping[str, Column],
    prior_counts: Mapping[str, Column],
) -> DataFrame:
    """Set up :func:`is_first` and :func:`distinct_before` for callers that track seen values themselves.

    For each column, ``first_seen_flags`` marks the rows with a new value, and ``prior_counts`` gives the key's
    distinct count before any of ``rows``. A null flag is treated as false, and a null or missing count as zero.
    """
    tagged = slices.tag(rows)
    count_cols = {column: f"_earlier_{column}" for column in first_seen_flags}
    for column, name in count_cols.items():
        prior_count = F.coalesce(prior_counts.get(column, F.lit(0)), F.lit(0))
        tagged = tagged.withColumns(
            {
                f"_first_{column}": first_seen_flags[column].eqNullSafe(True),
                name: prior_count,
            }
        )
    if slices.cuts:
        flags = list(map(is_first, first_seen_flags))
        # First occurrences keep their sort key so duplicates count once. All other rows collapse to one per slice.
        sort_key = F.when(
            F.array_contains(F.array(*flags), True), F.struct(*slices.order)
        )
        per_slice = (
            slices.of_cut_keys(tagged)
            .select(*slices.group, *flags, sort_key)
            .distinct()
            .groupBy(*slices.group)
        )
        per_slice = per_slice.agg(
            *[
                F.count_if(is_first(column)).alias(name)
                for column, name in count_cols.items()
            ]
        )
        tagged = slices.carry_over(tagged, per_slice, list(count_cols.values()))
    return tagged.drop(SLICE)


def is_slice_row() -> Column:
    """Return whether a row belongs to its slice rather than being replicated from another."""
    return ~F.col(_BORROWED)


def with_lookback_rows(
    rows: DataFrame, slices: Slices, lookback: Lookback, columns: Sequence[str]
) -> DataFrame:
    """Tag ``rows`` by slice and append ``columns`` of each slice's lookback rows. The caller groups them by slice."""
    tagged = slices.tag(slices.thin_heavy_copies(rows))
    history = tagged.withColumn(_BORROWED, F.lit(False))
    if not slices.cuts:
        return history
    tails = _tails(
        slices.of_cut_keys(tagged).select(*slices.group, *slices.order, *columns),
        slices,
        lookback,
    )
    return history.unionByName(
        tails.withColumn(_BORROWED, F.lit(True)), allowMissingColumns=True
    )


def drop_lookback_rows(history: DataFrame) -> DataFrame:
    """Drop the rows replicated from other slices. Call this after all window functions have been applied."""
    return history.filter(~F.col(_BORROWED)).drop(_BORROWED)


def with_history(
    rows: DataFrame,
    slices: Slices,
    lookbacks: Sequence[Lookback] = (),
    first_seen: Sequence[str] = (),
    null_is_value: bool = True,
) -> DataFrame:
    """Prepare ``rows`` so that ``slices.window()`` behaves like a window over the whole key.

    Rows are deduplicated on the key and order columns. :func:`is_first` and :func:`distinct_before`
    become available for each string column in ``first_seen``. Null is treated as a regular value
    unless ``null_is_value`` is false, in which case it is never flagged as new or counted. Replicated
    rows omit the ``PAYLOAD`` of packed rows.
    """
    tagged = slices.tag(slices.thin_heavy_copies(rows))
    history = tagged.withColumns(
        {_BORROWED: F.lit(False), _STUB_OF: F.lit(None).cast("string")}
    )
    slice_values = None
    if slices.cuts:
        split_key_rows, lookbacks = slices.of_cut_keys(tagged).drop(
            PAYLOAD
        ), _drop_redundant_lookbacks(lookbacks)
        if len(lookbacks) + bool(first_seen) > 1:
            split_key_rows = materialize(split_key_rows)
        replicated_dfs = [
            _tails(split_key_rows, slices, lookback) for lookback in lookbacks
        ]
        if first_seen:
            slice_values = _distinct_values_per_slice(
                split_key_rows, slices, first_seen, null_is_value
            )
            replicated_dfs.append(_placeholder_rows(slice_values, slices, first_seen))
        for df in replicated_dfs:
            history = history.unionByName(
                df.withColumn(_BORROWED, F.lit(True)), allowMissingColumns=True
            )
    history = slices.gather(history)
    if not first_seen:
        return slices.drop_copies(history.drop(_STUB_OF))
    history = _with_first_seen_flags(history, slices, first_seen, null_is_value)
    return _with_prior_distinct_counts(history, slices, first_seen, slice_values)


def _drop_redundant_lookbacks(lookbacks: Sequence[Lookback]) -> list[Lookback]:
    """Keep all filtered lookbacks and the longest unfiltered one, which covers the shorter ones."""
    unfiltered = sorted(
        (lookback for lookback in lookbacks if lookback.among is None),
        key=lambda lookback: lookback.rows,
    )
    return unfiltered[-1:] + [
        lookback for lookback in lookbacks if lookback.among is not None
    ]


def _tails(tagged: DataFrame, slices: Slices, lookback: Lookback) -> DataFrame:
    """Replicate the last rows of each slice to every later slice whose lookback includes them."""
    eligible = tagged if lookback.among is None else tagged.filter(lookback.among)
    tails = (
        eligible.withColumn(
            "_from_end", F.dense_rank().over(slices.window(descending=True))
        )
        .filter(F.col("_from_end") <= lookback.rows)
        .dropDuplicates([*slices.group, "_from_end"])
    )
    tail_arrays = tails.groupBy(*slices.group).agg(
        F.collect_list(
            F.struct(*[name for name in tagged.columns if name != SLICE])
        ).alias("_rows")
    )
    # Replicate a tail up to the slice where enough newer rows have accumulated, or else up to the last slice.
    later_slices = (
        Window.partitionBy(*slices.keys)
        .orderBy(F.desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = tail_arrays.select(*slices.group, F.size("_rows").alias("_size"))
    sizes = sizes.withColumn(
        "_newer", F.coalesce(F.sum("_size").over(later_slices), F.lit(0))
    )
    window = (
        Window.partitionBy(*slices.keys)
        .orderBy("_newer")
        .rangeBetween(Window.unboundedPreceding, -lookback.rows)
    )
    last_target_slice = F.coalesce(
        F.min(SLICE).over(window), slices.last_slice()
    ).alias("_reach")
    return (
        slices.attach(tail_arrays, sizes.select(*slices.group, last_target_slice))
        .filter(F.col("_reach") > F.col(SLICE))
        .select("_rows", F.explode(F.sequence(F.col(SLICE) + 1, "_reach")).alias(SLICE))
        .select(SLICE, F.inline("_rows"))
    )


def _distinct_values_per_slice(
    tagged: DataFrame, slices: Slices, columns: Sequence[str], null_is_value: bool
) -> DataFrame:
    """Return one row per slice and distinct value, with the key's first slice containing that value."""
    entries = [
        F.struct(F.lit(column).alias(_STUB_OF), F.col(column).alias("_value"))
        for column in columns
    ]
    values = tagged.select(*slices.group, F.inline(F.array(*entries)))
    if not null_is_value:
        values = values.filter(F.col("_value").isNotNull())
    value_window = Window.partitionBy(*slices.keys, _STUB_OF, "_value")
    return values.distinct().withColumn("_first_slice", F.min(SLICE).over(value_window))


def _placeholder_rows(
    slice_values: DataFrame, slices: Slices, columns: Sequence[str]
) -> DataFrame:
    """Build placeholders for values seen in earlier slices. They have no sort key, so they sort first."""
    return slice_values.filter(F.col(SLICE) > F.col("_first_slice")).select(
        *slices.group,
        _STUB_OF,
        *[F.when(F.col(_STUB_OF) == c, F.col("_value")).alias(c) for c in columns],
    )


def _with_first_seen_flags(
    df: DataFrame, slices: Slices, columns: Sequence[str], null_is_value: bool
) -> DataFrame:
    """Flag each value's first row unless a placeholder precedes it, then drop placeholders and duplicates."""
    for column in columns:
        is_other_placeholder = (
            [F.coalesce(F.col(_STUB_OF) != column, F.lit(False))] if slices.cuts else []
        )
        value_window = Window.partitionBy(
            *slices.group, column, *is_other_placeholder
        ).orderBy(*slices.order)
        is_first_seen = F.rank().over(value_window) == 1
        if not null_is_value:
            is_first_seen &= F.col(column).isNotNull()
        # Duplicates are adjacent in each of these sorts, so the last sort is reused for deduplication.
        df = df.withColumns(
            {
                f"_first_{column}": is_first_seen,
                "_original": is_first_occurrence(value_window),
            }
        )
    return df.filter(F.col("_original") & F.col(_STUB_OF).isNull()).drop(
        "_original", _STUB_OF
    )


def _with_prior_distinct_counts(
    history: DataFrame,
    slices: Slices,
    columns: Sequence[str],
    slice_values: DataFrame | None,
) -> DataFrame:
    """Add each column's distinct count over the key's earlier slices."""
    count_cols = {column: f"_earlier_{column}" for column in columns}
    history = history.withColumns(dict.fromkeys(count_cols.values(), F.lit(0)))
    if slice_values is None:
        return history
    is_new = F.col(SLICE) == F.col("_first_slice")
    new_counts = [
        F.count_if(is_new & (F.col(_STUB_OF) == column)).alias(name)
        for column, name in count_cols.items()
    ]
    return slices.carry_over(
        history,
        slice_values.groupBy(*slices.group).agg(*new_counts),
        list(count_cols.values()),
    )
