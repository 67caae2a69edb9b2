"""Event sequences: sliding windows over each event and the preceding events of its entity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gatelens.domain import NORMAL
from gatelens.features.log import (
    EVENT_ORDER,
    EVENT_TIME_US,
    with_event_micros,
    plan_time_slices,
)
from gatelens.features.scaling import Scaler
from gatelens.operators.history import Lookback, drop_lookback_rows, with_history
from gatelens.operators.payload import pack, unpack

WINDOW_EVENTS = 5
WINDOW = "window_values"


def is_normal() -> Column:
    """Return whether an event is labelled normal, making it and the window it ends eligible for training."""
    return F.col("label").eqNullSafe(NORMAL)


@dataclass(frozen=True)
class EventSequences:
    """Feature rows partitioned and sorted so that each row can access the four preceding rows.

    Windows are five times the size of the rows. Cache ``history`` when making multiple passes.
    """

    history: DataFrame
    timeline: WindowSpec
    columns: Sequence[str]

    @classmethod
    def of(
        cls,
        features: DataFrame,
        scaler: Scaler,
        passthrough_columns: Sequence[str] | None = None,
    ) -> EventSequences:
        """Standardise and partition a feature table, keeping ``passthrough_columns`` (all columns by default)."""
        slices = plan_time_slices(features)
        passthrough_columns = passthrough_columns or features.columns
        required_columns = ["entity_id", *EVENT_ORDER, "_z"]
        scaled = (
            with_event_micros(features)
            .withColumn("_z", scaler.z_scores())
            .select(*dict.fromkeys([*passthrough_columns, *required_columns]))
        )
        history = with_history(
            pack(scaled, required_columns), slices, [Lookback(WINDOW_EVENTS - 1)]
        )
        return cls(history, slices.window(), passthrough_columns)

    def with_windows(self) -> DataFrame:
        """Add ``member_ids`` and ``window_values`` for the five events ending at each row, oldest first.

        The values are the events' standardised features, concatenated. Incomplete windows at the start
        of a history are left-padded with zeros.
        """
        lag_offsets = range(WINDOW_EVENTS - 1, 0, -1)
        ids, vectors = (
            [F.lag(name, n).over(self.timeline) for n in lag_offsets]
            for name in ("event_id", "_z")
        )
        zeros = F.array_repeat(F.lit(0.0), F.size("_z"))
        member_ids = F.array_compact(F.array(*ids, "event_id"))
        return self._with(
            {
                "member_ids": member_ids,
                WINDOW: F.concat(*[F.coalesce(z, zeros) for z in vectors], "_z"),
            }
        )

    def with_mean_square(self, output_column: str) -> DataFrame:
        """Add the mean square of each row's window values as ``output_column``."""
        sum_of_squares = F.aggregate("_z", F.lit(0.0), lambda acc, z: acc + z * z)
        window_sum = F.sum(sum_of_squares).over(
            self.timeline.rowsBetween(1 - WINDOW_EVENTS, 0)
        )
        return self._with({output_column: window_sum / (WINDOW_EVENTS * F.size("_z"))})

    def _with(self, columns: dict[str, Column]) -> DataFrame:
        return unpack(drop_lookback_rows(self.history.withColumns(columns))).select(
            *self.columns, *columns
        )


def get_lookback_events(features: DataFrame) -> DataFrame:
    """Return the latest events of each entity that are needed to build windows for its future events."""
    latest = plan_time_slices(features).head(
        with_event_micros(features), WINDOW_EVENTS - 1, "_recency", descending=True
    )
    return latest.drop(EVENT_TIME_US, "_recency")


def with_zscore_error(features: DataFrame) -> DataFrame:
    """Add ``baseline_error``: the mean square of the window's z-scores against normal events.

    This is the error of a baseline model that always predicts the mean of the normal events, so it
    needs no training. It is null if there are no normal events.
    """
    return EventSequences.of(
        features, Scaler.fit(features.filter(is_normal()))
    ).with_mean_square("baseline_error")
