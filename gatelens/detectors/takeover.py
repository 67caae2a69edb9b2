"""Account takeover detectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.features.behaviour import (
    previous_event_columns,
    distance_from_previous_km,
    seconds_since_previous,
)
from gatelens.features.log import with_event_micros, plan_time_slices
from gatelens.operators.history import (
    Lookback,
    distinct_before,
    is_first,
    drop_lookback_rows,
    with_history,
)


@dataclass(frozen=True)
class ImpossibleTravel:
    """Detects consecutive logins by one entity that are too far apart to travel in the elapsed time."""

    min_km: float = 4000
    max_minutes: float = 90

    def applies(self) -> Column:
        """Return whether travel from the previous event is impossible. Requires ``previous_event_columns``."""
        return (distance_from_previous_km() > self.min_km) & (
            seconds_since_previous() <= 60 * self.max_minutes
        )

    def findings(self, events: DataFrame) -> DataFrame:
        """Return one row per flagged login pair, keyed by the id of the later event."""
        slices = plan_time_slices(events)
        locations = events.select(
            "event_id", "entity_id", "event_ts", "city", "latitude", "longitude"
        )
        columns = {
            "from_city": F.col("previous_city"),
            "to_city": F.col("city"),
            "distance_km": distance_from_previous_km(),
            "gap_minutes": seconds_since_previous() / 60,
        }
        history = with_history(with_event_micros(locations), slices, [Lookback(1)])
        login_pairs = drop_lookback_rows(
            history.withColumns(previous_event_columns(slices.window(), "city"))
        ).withColumns(columns)
        return login_pairs.filter(self.applies()).select(
            "event_id", "entity_id", "event_ts", "previous_event_id", *columns
        )


@dataclass(frozen=True)
class DeviceSpoofing:
    """Detects logins by a known entity from both a new device and a new operating system."""

    HARDWARE = ("device_id", "operating_system")

    def applies(self) -> Column:
        """Return whether an event matches. Requires ``previous_event_id`` and first-seen columns for ``HARDWARE``."""
        return (
            F.col("previous_event_id").isNotNull()
            & is_first("device_id")
            & is_first("operating_system")
        )

    def findings(self, events: DataFrame) -> DataFrame:
        """Return one row per flagged login, with counts of the entity's prior devices and operating systems."""
        slices = plan_time_slices(events)
        timeline = slices.window()
        logins = events.select(
            "event_id", "entity_id", "event_ts", *self.HARDWARE, "source_ip"
        )
        history = with_history(
            with_event_micros(logins),
            slices,
            [Lookback(1)],
            self.HARDWARE,
            null_is_value=False,
        )
        prior_counts = {
            "known_devices": distinct_before("device_id", timeline),
            "known_systems": distinct_before("operating_system", timeline),
        }
        enriched = drop_lookback_rows(
            history.withColumns(
                {"previous_event_id": F.lag("event_id").over(timeline), **prior_counts}
            )
        )
        return enriched.filter(self.applies()).select(*logins.columns, *prior_counts)
