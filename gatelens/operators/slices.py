"""Skew-aware ordered computations that split hot keys across tasks.

A window over ``partitionBy(key)`` sorts all rows of a key in one task, and a single service account
or gateway address can account for a third of a log. :class:`Slices` samples the data once and
range-partitions each hot key into slices by its order columns. Windows then run per key and slice,
and cross-slice state (a running total, a count) is joined in from a table with one row per slice.
With no key columns, the same approach gives a global ordering.

The slice boundaries (``cuts``) are literals in the query plan. They affect only the distribution of
work, never the result, and a retried task receives the same rows. Other keys are not split, and
without hot keys the plan is a plain window.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gatelens.domain import SEED
from gatelens.functions.search import array_literal, count_below

SLICE = "_slice"

# Session config: approximate minimum row count for a key to be worth splitting.
MIN_ROWS_SETTING = "spark.gatelens.minHotKeyRows"
DEFAULT_MIN_ROWS = 40_000
_MIN_ROWS_WITHOUT_KEY = 500
_MIN_SLICES_PER_KEY = 5

# Session config: target number of rows to sort per task. Spark sizes tasks by compressed bytes, a poor estimate of
# the memory used by consecutive sorts, and never creates more tasks than there are shuffle partitions.
TASK_ROWS_SETTING = "spark.gatelens.rowsPerTask"
DEFAULT_TASK_ROWS = 200_000

# Caps the size of the sample, the boundary list and every per-slice table, regardless of input size.
MAX_SLICES = 32_768
_SLICES_PER_PARTITION, _SLICES_PER_TASK = 8, 4
_SAMPLES_PER_SLICE = 24


def _tasks_needed(spark: SparkSession, total_rows: int) -> int:
    """Return the task count that meets the rows-per-task target, or 0 if it is low enough to leave to Spark."""
    num_tasks = math.ceil(
        total_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    default_tasks = min(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return num_tasks if num_tasks > default_tasks else 0


def _size_limits(
    spark: SparkSession, total_rows: int, has_keys: bool
) -> tuple[int, int]:
    """Return the hot-key row threshold and the target number of rows per slice."""
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    if not has_keys:
        min_rows = min(min_rows, _MIN_ROWS_WITHOUT_KEY)
    target_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    target_slices = max(
        target_slices, _SLICES_PER_TASK * _tasks_needed(spark, total_rows)
    )
    rows_per_slice = math.ceil(total_rows / min(target_slices, MAX_SLICES))
    return max(rows_per_slice, min_rows), max(
        rows_per_slice, math.ceil(min_rows / _MIN_SLICES_PER_KEY)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(_key_hash(keys).alias("_key"), *order)


def is_first_occurrence(window_spec: WindowSpec) -> Column:
    """Return whether a row is the first among rows that tie in the window's ordering."""
    return F.rank().over(window_spec) == F.row_number().over(window_spec)


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split each hot key in ascending ``order``. Key columns must not be null.

    Boundaries computed on one DataFrame can be reused on any other with the same key and order columns,
    such as a subset or an aggregate of it. Order columns must be numeric or string.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[dict, ...] = ()
    cut_type: str = ""
    cut_keys: tuple[dict, ...] = ()
    tasks: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total_rows: int | None = None,
    ) -> Slices:
        """Compute boundaries from a row count and a bounded sample. Both scan only the key and order columns."""
        return cls.of_each(df, [keys], order, total_rows)[0]

    @classmethod
    def of_each(
        cls,
        df: DataFrame,
        key_sets: Sequence[Sequence[str]],
        order: Sequence[str],
        total_rows: int | None = None,
    ) -> list[Slices]:
        """Like :meth:`of` for several sets of key columns, sharing one count and one sample."""
        total_rows = df.count() if total_rows is None else total_rows
        hot_threshold, slice_rows = _size_limits(
            df.sparkSession, total_rows, all(key_sets)
        )
        num_tasks = _tasks_needed(df.sparkSession, total_rows)
        if total_rows <= hot_threshold:
            return [
                cls(tuple(keys), tuple(order), tasks=num_tasks) for keys in key_sets
            ]
        step = min(_SAMPLES_PER_SLICE, slice_rows)
        entries = {
            f"keying_{index}": F.struct(
                _sort_key(keys, order).alias("position"), F.struct(*keys).alias("key")
            )
            for index, keys in enumerate(key_sets)
        }
        sample_df = df.sample(step / slice_rows, SEED).select(
            *[entry.alias(name) for name, entry in entries.items()]
        )
        sorted_df = sample_df.agg(
            *[F.sort_array(F.collect_list(name)).alias(name) for name in entries]
        )

        def extract_boundaries(name: str) -> Column:
            def is_boundary(entry: Column, index: Column) -> Column:
                start = F.get(name, index - step)
                return (index % step == 0) & (
                    start["position"]["_key"] == entry["position"]["_key"]
                )

            return F.to_json(F.filter(name, is_boundary))

        results = []
        candidates = sorted_df.select(*map(extract_boundaries, entries)).first()
        for keys, field, bounds in zip(key_sets, sample_df.schema, candidates):
            bounds = json.loads(bounds)
            bounds_per_key = Counter(b["position"]["_key"] for b in bounds)
            bounds = [
                b
                for b in bounds
                if (bounds_per_key[b["position"]["_key"]] + 1) * slice_rows
                >= hot_threshold
            ]
            cuts, cut_keys = (
                tuple(b[part] for b in bounds) for part in ("position", "key")
            )
            cut_type = field.dataType["position"].dataType.simpleString()
            results.append(
                cls(tuple(keys), tuple(order), cuts, cut_type, cut_keys, num_tasks)
            )
        return results

    @property
    def group(self) -> list[str]:
        """The columns that identify one slice."""
        return [*self.keys, SLICE] if self.cuts else list(self.keys)

    @property
    def has_heavy_ties(self) -> bool:
        """Whether rows with identical key and order values fill an entire slice."""
        return any(cut == next_cut for cut, next_cut in zip(self.cuts, self.cuts[1:]))

    def window(self, descending: bool = False) -> WindowSpec:
        """Return a window partitioned by slice and sorted by the order columns."""
        sort_cols = [F.desc(name) if descending else F.asc(name) for name in self.order]
        return Window.partitionBy(*self.group).orderBy(*sort_cols)

    def is_split(self) -> Column:
        """Return whether a row's key is split into slices."""
        return _key_hash(self.keys).isin(sorted({cut["_key"] for cut in self.cuts}))

    def of_cut_keys(self, df: DataFrame) -> DataFrame:
        """Return the rows of split keys with slice ids. Filters on literal key values to allow predicate pushdown."""
        for name in self.keys:
            df = df.filter(
                F.col(name).isin(
                    sorted({key[name] for key in self.cut_keys if name in key})
                )
            )
        return self.tag(df.filter(self.is_split()))

    def last_slice(self) -> Column:
        """Return the last slice id of a row's key. Only meaningful for split keys."""
        return self._cuts_of_smaller_keys(or_equal=True)

    def is_on_cut(self) -> Column:
        """Return whether a tagged row's key and order values equal the lower boundary of its slice."""
        return F.get(
            array_literal(self.cuts, self.cut_type), F.col(SLICE) - 1
        ).eqNullSafe(_sort_key(self.keys, self.order))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the slice id column unless it exists or is not needed. Ids increase in sort order within a key."""
        if not self.cuts or SLICE in df.columns:
            return df
        boundaries = array_literal(self.cuts, self.cut_type)
        slice_id = count_below(
            boundaries, len(self.cuts), _sort_key(self.keys, self.order), or_equal=True
        )
        return df.withColumn(
            SLICE, F.coalesce(F.when(self.is_split(), slice_id), F.lit(0))
        )

    def gather(self, tagged_df: DataFrame) -> DataFrame:
        """Repartition by slice so that per-slice windows and aggregates need no further shuffle."""
        if not self.group:
            return tagged_df
        return (
            tagged_df.repartition(self.tasks, *self.group)
            if self.tasks
            else tagged_df.repartition(*self.group)
        )

    def thin_heavy_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate before the shuffle, but only if a row has enough duplicates to overload a task."""
        return (
            df.dropDuplicates([*self.keys, *self.order]) if self.has_heavy_ties else df
        )

    def drop_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate the output of :meth:`gather` on the key and order columns, reusing the window sort."""
        return (
            df.withColumn("_original", is_first_occurrence(self.window()))
            .filter("_original")
            .drop("_original")
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Add slice ids, repartition by slice, and deduplicate on the key and order columns."""
        return self.drop_copies(self.gather(self.tag(self.thin_heavy_copies(df))))

    def running(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        descending: bool = False,
    ) -> DataFrame:
        """Add running sums and maxima per key, up to and including the current row."""
        sums, maxima = sums or {}, maxima or {}
        agg_exprs = {name: F.sum(value) for name, value in sums.items()}
        agg_exprs |= {name: F.max(value) for name, value in maxima.items()}
        tagged_df = self.tag(df)
        running_window = self.window(descending).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result_df = tagged_df.withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        if self.cuts:
            per_slice = self.of_cut_keys(tagged_df).groupBy(*self.group)
            per_slice = per_slice.agg(
                *[expr.alias(name) for name, expr in agg_exprs.items()]
            )
            result_df = self.carry_over(
                result_df, per_slice, list(sums), list(maxima), descending
            )
        return result_df.select(*df.columns, *agg_exprs)

    def number(self, df: DataFrame, name: str, descending: bool = False) -> DataFrame:
        """Add consecutive row numbers per key, starting at 1."""
        return self.running(df, sums={name: F.lit(1)}, descending=descending)

    def head(
        self, df: DataFrame, limit: int, name: str, descending: bool = False
    ) -> DataFrame:
        """Return the first ``limit`` rows per key with row numbers. Each task applies the limit before the shuffle."""
        tagged_df = self.tag(df)
        numbered_df = tagged_df.withColumn(
            name, F.row_number().over(self.window(descending))
        )
        top_df = numbered_df.filter(F.col(name) <= limit)
        if self.cuts:
            counts_df = (
                self.of_cut_keys(tagged_df)
                .groupBy(*self.group)
                .agg(F.count("*").alias(name))
            )
            top_df = self.carry_over(
                top_df, counts_df, [name], descending=descending
            ).filter(F.col(name) <= limit)
        return top_df.select(*df.columns, F.col(name).cast("int").alias(name))

    def carry_over(
        self,
        tagged_df: DataFrame,
        per_slice_df: DataFrame,
        sums: Sequence[str] = (),
        maxima: Sequence[str] = (),
        descending: bool = False,
    ) -> DataFrame:
        """Merge the aggregates of a key's preceding slices into the matching columns of ``tagged_df``."""
        preceding_window = Window.partitionBy(*self.keys).orderBy(
            F.desc(SLICE) if descending else F.asc(SLICE)
        )
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_df = per_slice_df.select(
            *self.group,
            *[
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in sums
            ],
            *[
                F.max(name).over(preceding_window).alias(f"_carried_{name}")
                for name in maxima
            ],
        )
        merged_cols = {
            name: F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))
            for name in sums
        }
        merged_cols |= {name: F.greatest(name, f"_carried_{name}") for name in maxima}
        return (
            self.attach(tagged_df, preceding_df)
            .withColumns(merged_cols)
            .select(*tagged_df.columns)
        )

    def attach(self, tagged_df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left-join a table with one row per slice of a split key. ``MAX_SLICES`` caps the broadcast size."""
        aliases = {name: f"_of_{name}" for name in self.group}
        # Plain equality would add a null filter to ``per_slice_df`` and prevent Spark from reusing its shuffles.
        join_condition = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
        ]
        joined_df = tagged_df.join(
            F.broadcast(per_slice_df.withColumnsRenamed(aliases)),
            join_condition,
            "left",
        )
        return joined_df.drop(*aliases.values())

    def join(
        self,
        df: DataFrame,
        right_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Skew-join a table of any size with few rows per key, replicating its rows to each slice of a split key."""
        if not self.cuts:
            return df.join(right_df, [*self.keys, *also_on], how)
        slice_ids = F.sequence(self._cuts_of_smaller_keys(), self.last_slice())
        salted = right_df.withColumn(
            SLICE,
            F.explode(F.when(self.is_split(), slice_ids).otherwise(F.array(F.lit(0)))),
        )
        joined_df = self.tag(df).join(salted, [*self.group, *also_on], how)
        return joined_df if SLICE in df.columns else joined_df.drop(SLICE)

    def _cuts_of_smaller_keys(self, or_equal: bool = False) -> Column:
        hashes = array_literal([cut["_key"] for cut in self.cuts], "bigint")
        return count_below(
            hashes, len(self.cuts), _key_hash(self.keys), or_equal=or_equal
        )
