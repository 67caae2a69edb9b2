"""Model input windows, built inside the tasks that consume them.

A window is five times the size of its feature row, so rows are shuffled once into batches of whole
entities or slices of a skewed entity. Each task then builds a batch's windows a few thousand at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelens.features.log import with_event_micros, plan_time_slices
from gatelens.features.scaling import Scaler
from gatelens.features.sequences import WINDOW_EVENTS
from gatelens.operators.history import Lookback, is_slice_row, with_lookback_rows
from gatelens.operators.slices import Slices

# Row id that encodes an event's batch id and its index among the batch's selected events.
ROW = "_row"

_BUNDLE, _WANTED = "_bundle", "_wanted"
_BUNDLE_ROWS, _PLACE_BITS = 25_000, 32
_SMALL_LOG_TASKS, _LEAST_ROWS_PER_TASK = 16, 4000


@dataclass(frozen=True)
class BatchWindows:
    """The windows of one batch. Each row of ``members`` holds row indices into ``vectors``, oldest first."""

    vectors: np.ndarray
    members: np.ndarray

    def in_blocks(self, n_rows: int) -> Iterator[np.ndarray]:
        """Yield the flattened windows as matrices of up to ``n_rows`` rows."""
        for start in range(0, len(self.members), n_rows):
            member_indices = self.members[start : start + n_rows]
            yield self.vectors.take(member_indices, axis=0).reshape(
                len(member_indices), -1
            )


@dataclass(frozen=True)
class SequenceBatches:
    """Batched equivalent of ``EventSequences.with_windows``. Cache ``rows`` when making multiple passes."""

    rows: DataFrame
    slices: Slices
    scaler: Scaler
    columns: Sequence[str]
    tasks: int

    @classmethod
    def of(cls, features: DataFrame, scaler: Scaler) -> SequenceBatches:
        """Partition a feature table into batches. Duplicates by entity, time and id are counted once."""
        slices = plan_time_slices(features)
        n_rows = max(features.count(), 1)
        n_tasks = slices.tasks or min(
            _SMALL_LOG_TASKS, math.ceil(n_rows / _LEAST_ROWS_PER_TASK)
        )
        batch_id = F.pmod(
            F.xxhash64(*slices.group),
            F.lit(n_tasks * math.ceil(n_rows / n_tasks / _BUNDLE_ROWS)),
        )
        df = with_lookback_rows(
            with_event_micros(features),
            slices,
            Lookback(WINDOW_EVENTS - 1),
            scaler.columns,
        )
        df = df.withColumns({_BUNDLE: batch_id.cast("int"), _WANTED: is_slice_row()})
        df = df.repartitionById(n_tasks, _BUNDLE).sortWithinPartitions(_BUNDLE)
        return cls(df, slices, scaler, features.columns, n_tasks)

    def filter(self, condition: Column) -> SequenceBatches:
        """Select windows only for events matching ``condition``. Other events still serve as window history."""
        return replace(
            self,
            rows=self.rows.withColumn(
                _WANTED, F.col(_WANTED) & condition.eqNullSafe(True)
            ),
        )

    def apply(
        self,
        compute: Callable[[BatchWindows], Mapping[str, pa.Array]],
        fields: Sequence[str],
        passthrough_columns: Sequence[str] = (),
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``compute`` to each batch's windows and return ``passthrough_columns`` and the computed ``fields``.

        ``passthrough_columns`` may include ``ROW``. ``side_input`` must have one row per ``ROW``; its other
        columns are joined on without reshuffling the batches.
        """
        scaler = self.scaler
        group_columns = self.slices.group
        order_columns = self.slices.order
        source_columns = [name for name in passthrough_columns if name != ROW]
        df = self.rows.select(
            *dict.fromkeys(
                [
                    _BUNDLE,
                    _WANTED,
                    *group_columns,
                    *order_columns,
                    *scaler.columns,
                    *source_columns,
                ]
            )
        )
        schema = (
            df.withColumn(ROW, F.lit(0).cast("long"))
            .select(*passthrough_columns)
            .schema.fields
        )
        schema = schema + (
            StructType.fromDDL(", ".join(fields)).fields if fields else []
        )
        schema = StructType(
            schema + ([] if side_input is None else side_input.drop(ROW).schema.fields)
        ).toNullable()
        output_names = schema.names

        def process_batch(batch: pa.Table, side_batch: pa.Table | None) -> pa.Table:
            selected_indices, windows = _build_batch_windows(
                batch, group_columns, order_columns, scaler
            )
            if not len(selected_indices):
                return pa.table({})
            columns = {
                name: batch[name].take(selected_indices) for name in source_columns
            } | dict(compute(windows))
            columns[ROW] = (batch[_BUNDLE][0].as_py() << _PLACE_BITS) + np.arange(
                len(selected_indices)
            )
            if side_batch is not None:
                columns |= dict(
                    zip(side_batch.column_names, side_batch.sort_by(ROW).columns)
                )
            return pa.table({name: columns[name] for name in output_names})

        if side_input is None:
            return df.groupBy(_BUNDLE).applyInArrow(
                lambda batch: process_batch(batch, None), schema
            )
        side_input = side_input.withColumn(
            _BUNDLE, F.shiftright(ROW, _PLACE_BITS).cast("int")
        )
        side_input = side_input.repartitionById(self.tasks, _BUNDLE)
        return (
            df.groupBy(_BUNDLE)
            .cogroup(side_input.groupBy(_BUNDLE))
            .applyInArrow(process_batch, schema)
        )


def _build_batch_windows(
    batch: pa.Table,
    group_columns: Sequence[str],
    order_columns: Sequence[str],
    scaler: Scaler,
) -> tuple[np.ndarray, BatchWindows]:
    """Return the row indices and windows of a batch's distinct selected events, in deterministic order."""

    def differs_from_previous(names: Sequence[str]) -> np.ndarray:
        encoded_columns = (
            batch[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            for name in names
        )
        return np.any(
            [
                np.diff(codes[sorted_indices], prepend=-1) != 0
                for codes in encoded_columns
            ],
            axis=0,
        )

    sort_keys = [(name, "ascending") for name in (*group_columns, *order_columns)]
    sorted_indices = (
        pc.sort_indices(batch, sort_keys, null_placement="at_start")
        .to_numpy()
        .astype(np.intp)
    )
    is_group_start = differs_from_previous(group_columns)
    is_first_occurrence = is_group_start | differs_from_previous(order_columns)
    sorted_indices, is_group_start = (
        sorted_indices[is_first_occurrence],
        is_group_start[is_first_occurrence],
    )

    # The last vector stays zero and pads incomplete windows at the start of a history.
    vectors = np.zeros((len(scaler.columns), len(batch) + 1))
    for values, name, mean, scale in zip(
        vectors, scaler.columns, scaler.means, scaler.scales
    ):
        values[:-1] = (batch[name].to_numpy().astype(float) - mean) / scale
    window_ends = np.flatnonzero(batch[_WANTED].to_numpy()[sorted_indices])
    group_starts = np.maximum.accumulate(
        np.arange(len(sorted_indices)) * is_group_start
    )[window_ends, None]
    member_indices = window_ends[:, None] + np.arange(1 - WINDOW_EVENTS, 1)
    member_indices = np.where(
        member_indices >= group_starts,
        sorted_indices.take(member_indices, mode="clip"),
        len(batch),
    )
    return sorted_indices[window_ends], BatchWindows(
        np.ascontiguousarray(vectors.T), member_indices
    )
