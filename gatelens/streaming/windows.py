"""Event-time window aggregations whose state is evicted once the watermark passes the window.

Spark silently drops rows for closed windows, so the input rows are also passed through unaggregated.
Every window that accepted a row appears in the batch's updates, and all closed windows are older than those.
Rows in older windows are therefore written to a side table and merged into the stored result from there.

A collector whose clock runs ahead closes windows prematurely. This slows batches down but loses no data.

Per-entity sliding windows are too numerous for the state store and are computed from a stored log instead.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.functions.clock import DAY, HOUR, MINUTE, floor_to, from_micros, to_micros
from gatelens.functions.labels import has_failed, is_flagged, is_serious
from gatelens.functions.numbers import mean_from_tenths, sum_of_tenths
from gatelens.operators.lookups import join_side
from gatelens.operators.top import newest
from gatelens.sources.files import Folder
from gatelens.sources.layouts import Layout
from gatelens.sources.scratch import materialize, scratch_scope
from gatelens.sources.tables import MergeOnReadTable, Table, CommitLog
from gatelens.streaming.runner import BatchwiseJob, bundle, unbundle, with_watermark

_WATERMARK_FILE = "watermark.json"


def _sum_by_key(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in key]
    )


class WatermarkedWindows(BatchwiseJob):
    """Aggregates windows of ``length`` that start every ``slide`` and close ``watermark_delay`` after they end.

    The ``late`` table holds rows that arrived after one of their windows had closed.
    """

    COLUMNS: tuple[str, ...]
    output_mode = "update"

    def __init__(
        self,
        location: Folder,
        result_table: MergeOnReadTable,
        length: int,
        slide: int,
        watermark_delay: str,
    ):
        if length % slide:
            raise ValueError("the window must be a whole number of slides")
        super().__init__(location)
        self._result = result_table
        self._length = length
        self._slide = slide
        self._delay = watermark_delay
        self.late = Table(location / "late")

    @abstractmethod
    def aggregate(self, windowed: DataFrame) -> DataFrame:
        """Aggregate a stream with one row per event and ``window``."""

    @abstractmethod
    def store(
        self,
        totals: DataFrame,
        events: DataFrame,
        late_events: DataFrame | None,
        tag: str,
    ) -> None:
        """Upsert the result from the open windows' ``totals``, keyed by ``start``, and any ``late_events``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.select(*self.COLUMNS)
        window = F.window(
            "_instant", f"{self._length} microseconds", f"{self._slide} microseconds"
        )
        windowed = with_watermark(
            events, "_instant", to_micros("event_ts"), self._delay
        ).select(*self.COLUMNS, window)
        totals = (
            self.aggregate(windowed)
            .withColumn("start", F.unix_micros("window.start"))
            .drop("window")
        )
        return bundle(totals, events)

    def process(self, batch: DataFrame, tag: str) -> None:
        with scratch_scope():
            totals, events = unbundle(batch, self.location.spark)
            if self._result.has(tag):
                return
            first_window_start = self._slot() - self._length + self._slide
            min_start = events.agg(F.min(first_window_start)).first()[0]
            if min_start is None and self._result.exists():
                return
            min_open_start = totals.agg(F.min("start")).first()[0]
            late_events = (
                events
                if min_open_start is None
                else events.filter(first_window_start < min_open_start)
            )
            self.store(
                totals,
                events,
                None if min_start == min_open_start else late_events,
                tag,
            )

    def _slot(self) -> Column:
        """Return the start of the last window that contains the event."""
        return floor_to(to_micros("event_ts"), self._slide)


class HourlyTimeline(WatermarkedWindows):
    """Maintains counts and mean risk per clock hour. Late rows are added to the stored totals for their hour."""

    COLUMNS = ("event_id", "event_ts", "risk_score", "risk_level")

    def __init__(self, location: Folder, watermark_delay: str = "1 hour"):
        merge_fn = partial(newest, key=["start"], version=["total_events"])
        self._hours = MergeOnReadTable(location / "hours", ["start"], merge_fn)
        super().__init__(location, self._hours, HOUR, HOUR, watermark_delay)

    @staticmethod
    def _sums() -> list[Column]:
        return [
            F.count("*").alias("total_events"),
            F.count_if(is_flagged()).alias("alerts"),
            F.count_if(is_serious()).alias("live_threats"),
            sum_of_tenths("risk_score").alias("risk_tenths"),
        ]

    def aggregate(self, windowed: DataFrame) -> DataFrame:
        return windowed.groupBy("window").agg(*self._sums())

    def store(
        self,
        totals: DataFrame,
        events: DataFrame,
        late_events: DataFrame | None,
        tag: str,
    ) -> None:
        if late_events is not None:
            self.late.append(late_events, tag)
            sums = (
                self.late.read_commit(tag)
                .groupBy(self._slot().alias("start"))
                .agg(*self._sums())
            )
            if self._hours.exists():
                sums = _sum_by_key(
                    sums.unionByName(
                        self._hours.read().join(sums, "start", "left_semi")
                    ),
                    "start",
                )
            totals = totals.unionByName(sums)
        self._hours.upsert(totals, tag)

    def read(self) -> DataFrame:
        """Return the current hourly timeline."""
        avg_risk = mean_from_tenths(F.col("risk_tenths"), F.col("total_events")).alias(
            "avg_risk"
        )
        hour_start = from_micros(F.col("start")).alias("hour_start")
        return self._hours.read().select(
            hour_start, "total_events", "alerts", "live_threats", avg_risk
        )


class FailedLoginWindows(BatchwiseJob):
    """Maintains the sliding ``windows`` in which an entity has at least ``min_failures`` deduplicated failed logins.

    Each event falls in many windows and very few are ever reported, so no windows are kept in the state store.
    Attempts are logged to a table partitioned by day. Each batch uses only the failures to find windows that meet
    the threshold, then counts all attempts for just those. Late events take the same path, and are also recorded in
    ``late`` if one of their windows ended at least ``watermark_delay`` before the latest event of previous batches.
    """

    COLUMNS = ("event_id", "entity_id", "event_ts", "login_status")

    def __init__(
        self,
        location: Folder,
        min_failures: int = 5,
        window_minutes: int = 60,
        slide_minutes: int = 5,
        watermark_delay: str = "1 hour",
    ):
        if window_minutes % slide_minutes:
            raise ValueError("the window must be a whole number of slides")
        super().__init__(location)
        self._length = window_minutes * MINUTE
        self._slide = slide_minutes * MINUTE
        self._min_failures = min_failures
        self._delay = watermark_delay
        key = ["entity_id", "window_start"]
        self.windows = MergeOnReadTable(
            location / "windows", key, partial(newest, key=key, version=["attempts"])
        )
        self.late = Table(location / "late")
        self._log = Table(location / "attempts", layout=Layout(day_of="event_ts"))
        self._watermark = CommitLog(location / "watermark")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.COLUMNS)

    def process(self, batch: DataFrame, tag: str) -> None:
        if self._watermark.has(tag):
            return
        watermark = (
            self._watermark.latest().read_json(_WATERMARK_FILE)
            if self._watermark.exists()
            else None
        )
        delayed = batch.withColumn(
            "delayed", F.col("event_ts") - F.lit(self._delay).cast("interval")
        )
        min_slot, batch_watermark = delayed.agg(
            F.min(self._slot()), F.max(to_micros("delayed"))
        ).first()
        if None not in (watermark, min_slot) and min_slot + self._slide <= watermark:
            late_events = batch.filter(self._slot() + self._slide <= watermark)
            self.late.append(
                late_events.distinct().join(
                    self._log.read(near=late_events), "event_id", "left_anti"
                ),
                tag,
            )
        self._log.append(batch, tag)
        with scratch_scope():
            self.windows.upsert(self._reported(self._log.read_commit(tag)), tag)
        with self._watermark.commit(tag=tag) as commit_dir:
            commit_dir.write_json(
                _WATERMARK_FILE,
                max({watermark, batch_watermark} - {None}, default=None),
            )

    def _slot(self) -> Column:
        """Return the start of the last window that contains the event."""
        return floor_to(to_micros("event_ts"), self._slide)

    def _reported(self, events: DataFrame) -> DataFrame:
        """Return the windows of ``events`` that meet the failure threshold, using the log's nearby day partitions."""
        overlap = self._length - self._slide
        slot = F.col("slot")
        start = F.col("start")
        step = F.lit(self._slide)
        events = events.withColumn("slot", self._slot())
        slot_key = ["entity_id", "slot"]
        probe_ts = F.explode(
            F.array_append(
                F.sequence(slot - overlap, slot + overlap, F.lit(DAY)),
                slot + self._length - 1,
            )
        )
        probes = (
            events.select("slot")
            .distinct()
            .select(probe_ts)
            .select(from_micros(F.col("col")).alias("event_ts"))
        )
        history = self._log.read(near=materialize(probes)).withColumn(
            "slot", self._slot()
        )

        candidates = history.filter(has_failed()) if self._min_failures > 0 else history
        failures = (
            candidates.distinct()
            .groupBy(*slot_key)
            .agg(F.count_if(has_failed()).alias("failures"))
        )
        failures = failures.withColumn(
            "start", F.explode(F.sequence(slot - overlap, slot, step))
        ).drop("slot")
        qualifying = _sum_by_key(failures, "entity_id", "start").filter(
            F.col("failures") >= self._min_failures
        )
        window_slots = materialize(
            qualifying.withColumn(
                "slot", F.explode(F.sequence(start, start + overlap, step))
            )
        )

        combined = history.withColumn("is_new", F.lit(False)).unionByName(
            events.withColumn("is_new", F.lit(True))
        )
        matched = join_side(
            combined,
            materialize(window_slots.select(*slot_key).distinct()),
            slot_key,
            "left_semi",
            "event_id",
        )
        attempts = matched.groupBy(*slot_key).agg(
            F.count_distinct("event_id").alias("attempts"),
            F.count_if("is_new").alias("arrivals"),
        )
        totals = _sum_by_key(
            window_slots.join(attempts, slot_key).drop("slot"),
            "entity_id",
            "start",
            "failures",
        )
        updated_windows = totals.filter("arrivals > 0")
        return updated_windows.select(
            "entity_id",
            from_micros(start).alias("window_start"),
            "failures",
            "attempts",
        )
