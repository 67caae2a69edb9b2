"""Storage for scored events, optimized for alert lookups, entity lookups and queue pagination.

Alert tables are laid out by day, which suits charts. Each of the desk's other access patterns gets its
own clustered copy and relies on Parquet statistics and Bloom filters for data skipping.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.desk.queue import (
    PAGE_SIZE,
    QUEUE_COLUMNS,
    AlertFilter,
    get_advice_columns,
)
from gatelens.domain import SEED
from gatelens.functions.clock import to_micros
from gatelens.functions.labels import is_flagged
from gatelens.functions.numbers import seeded_uniform
from gatelens.functions.search import is_one_of
from gatelens.operators.top import top_n
from gatelens.sources.files import Folder
from gatelens.sources.layouts import Layout
from gatelens.sources.schemas import ALERT_ARCHIVE
from gatelens.sources.tables import Table

# Sample about one in _FENCE_SPACING alerts as a fence key, up to about _MAX_FENCES per append.
_FENCE_SPACING, _MAX_FENCES = 256, 1 << 20
_SCAN_GROWTH_FACTOR = 8


class Cursor(NamedTuple):
    """A keyset pagination cursor holding an alert's sort key in the queue.

    The time is an integer because Parquet data skipping does not work on timestamps without a time zone.
    """

    risk_score: float
    event_us: int
    event_id: str

    @classmethod
    def parse(cls, text: str) -> Cursor:
        """Parse a value from the ``cursor`` column of a page."""
        risk_score, event_us, event_id = text.split("/", 2)
        return cls(float(risk_score), int(event_us), event_id)

    def precedes(self) -> Column:
        """Return a predicate matching the rows that come after this cursor in queue order."""
        risk_score, event_us, event_id = map(F.col, self._fields)
        tiebreaker = (event_us < self.event_us) | (
            (event_us == self.event_us) & (event_id > self.event_id)
        )
        return (risk_score < self.risk_score) | (
            (risk_score == self.risk_score) & tiebreaker
        )


def _queue_order() -> list[Column]:
    return [F.desc("risk_score"), F.desc("event_us"), F.asc("event_id")]


class DeskStore:
    """Four serving tables stored under one location.

    ``events`` holds the desk's columns clustered by entity and time, and ``ids`` maps each event id to
    its entity and time. ``queue`` holds the flagged events in queue order, and ``fences`` holds a sample
    of their sort keys, used to bound range scans.
    """

    def __init__(self, location: Folder):
        sort_columns = ["entity_id", "event_us", "event_id"]
        bloom_columns = ["entity_id", "event_id"]
        by_entity = Layout(
            bucket_of="entity_id",
            order=sort_columns,
            in_ranges=True,
            bloom=bloom_columns,
        )
        by_id = Layout(
            bucket_of="event_id", order=["event_id"], in_ranges=True, bloom=["event_id"]
        )
        self._events = Table(location / "events", layout=by_entity)
        self._ids = Table(location / "ids", layout=by_id)
        self._queue = Table(
            location / "queue", layout=Layout(order=_queue_order(), in_ranges=True)
        )
        self._fences = Table(location / "fences")

    def exists(self) -> bool:
        """Return whether any events have been added."""
        return self._queue.exists()

    def add(self, alerts: DataFrame, tag: str) -> None:
        """Append persisted events, which must not be in the store yet. The append is atomic per access pattern."""
        alerts, advice_columns = alerts.withColumn(
            "event_us", to_micros("event_ts")
        ), get_advice_columns(alerts)
        self._events.append(
            alerts.select(*ALERT_ARCHIVE.names, *advice_columns, "event_us"), tag
        )
        self._ids.append(alerts.select("event_id", "entity_id", "event_us"), tag)
        queue = alerts.filter(is_flagged())
        spacing = max(_FENCE_SPACING, queue.count() / _MAX_FENCES)
        self._fences.append(
            queue.filter(seeded_uniform(SEED) * spacing < 1)
            .select(*Cursor._fields)
            .repartition(1),
            tag,
        )
        self._queue.append(
            queue.select("event_id", "event_us", *QUEUE_COLUMNS, *advice_columns), tag
        )

    def of_entities(self, entity_ids: Sequence[str]) -> DataFrame:
        """Return all events for a small set of entities."""
        return self._events.read_keys(entity_ids).drop("event_us")

    def owners(self, event_ids: Sequence[str]) -> list[str]:
        """Return the distinct entity ids for a small set of ``event_ids``, ignoring unknown ids."""
        return sorted(
            {row.entity_id for row in self._ids.read_keys(event_ids).collect()}
        )

    def with_ids(self, event_ids: Sequence[str]) -> DataFrame:
        """Look up a small set of events by id. The time filter skips Parquet pages even for high-volume entities."""
        index_entries = self._ids.read_keys(event_ids).toArrow().to_pydict()
        events = self._events.read_keys(sorted(set(index_entries["entity_id"])))
        is_requested = is_one_of("event_us", index_entries["event_us"]) & is_one_of(
            "event_id", index_entries["event_id"]
        )
        return events.filter(is_requested).drop("event_us")

    def page(
        self,
        cursor: str | None = None,
        alert_filter: AlertFilter = AlertFilter(),
        size: int = PAGE_SIZE,
    ) -> DataFrame:
        """Return the next ``size`` matching alerts after ``cursor``, or the first page if there is no cursor.

        Each row has its ``position`` in the page and a ``cursor``; pass the last row's cursor to get the next page.
        Rows before the cursor are not read or counted, so deep pages cost the same as the first, and alerts
        added between requests do not shift pages.
        """
        if not alert_filter.only_flagged:
            raise ValueError("the stored queue has flagged events only")
        is_after_cursor = Cursor.parse(cursor).precedes() if cursor else F.lit(True)
        matching = alert_filter.apply(self._queue.read()).filter(is_after_cursor)
        fences = self._fences.read().filter(is_after_cursor).orderBy(*_queue_order())
        fence_offset = 1 + size // _FENCE_SPACING
        # Bound the scan at a fence key, widening the range until it holds enough matching alerts.
        while fence := fences.offset(fence_offset).first():
            bounded = matching.filter(~Cursor(*fence).precedes())
            if bounded.count() >= size:
                matching = bounded
                break
            fence_offset *= _SCAN_GROWTH_FACTOR
        row_cursor = F.concat_ws(
            "/", *[F.col(name).cast("string") for name in Cursor._fields]
        ).alias("cursor")
        output_columns = [
            "event_id",
            "position",
            *QUEUE_COLUMNS,
            *get_advice_columns(matching),
            row_cursor,
        ]
        return top_n(matching, _queue_order(), size).select(*output_columns)
