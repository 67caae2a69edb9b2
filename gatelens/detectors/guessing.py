"""Detectors for credential-guessing attacks: many login attempts from one source IP, most of which fail."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.features.log import (
    EVENT_ORDER,
    EVENT_TIME_US,
    with_event_micros,
    plan_time_slices,
)
from gatelens.functions.clock import HOUR, SECOND
from gatelens.functions.labels import has_failed, has_succeeded
from gatelens.operators.bursts import BURST, Bursts
from gatelens.operators.frames import with_frame_totals
from gatelens.operators.slices import Slices
from gatelens.sources.scratch import materialize


def _select_logins(events: DataFrame) -> DataFrame:
    events_with_ip = events.filter(F.col("source_ip").isNotNull())
    return events_with_ip.select(
        "event_id", "entity_id", "source_ip", "event_ts", "login_status"
    )


def _find_login_bursts(
    events: DataFrame,
    keys: Sequence[str],
    slices: Slices | None,
    max_gap_seconds: float,
    min_rows: int,
) -> Bursts:
    logins = _select_logins(events)
    return Bursts.find(
        with_event_micros(logins),
        slices or plan_time_slices(logins, keys),
        int(max_gap_seconds * SECOND),
        min_rows,
    )


def _login_aggregates() -> list[Column]:
    return [
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count("*").alias("attempts"),
        F.count_if(has_failed()).alias("failures"),
    ]


def _is_majority_failed() -> Column:
    return 2 * F.col("failures") > F.col("attempts")


@dataclass(frozen=True)
class BruteForce:
    """Detects repeated login attempts from one source IP against a single entity."""

    KEYS = ("entity_id", "source_ip")

    max_gap_seconds: float = 20
    min_attempts: int = 8

    def findings(self, events: DataFrame) -> DataFrame:
        """Return one row per qualifying burst, with its attempt count and whether the last attempt succeeded."""
        return self._reported(self._bursts(events)).drop(BURST)

    def matches(self, events: DataFrame, slices: Slices | None = None) -> DataFrame:
        """Return the logins that belong to qualifying bursts."""
        bursts = self._bursts(events, slices).stored()
        return bursts.members_of(self._reported(bursts))

    def _bursts(self, events: DataFrame, slices: Slices | None = None) -> Bursts:
        return _find_login_bursts(
            events, self.KEYS, slices, self.max_gap_seconds, self.min_attempts
        )

    def _reported(self, bursts: Bursts) -> DataFrame:
        last_attempt = F.max(F.struct(*EVENT_ORDER, has_succeeded().alias("succeeded")))
        per_burst = bursts.members.groupBy("entity_id", "source_ip", BURST)
        summaries = per_burst.agg(
            *_login_aggregates(), last_attempt["succeeded"].alias("ended_in_success")
        )
        return summaries.filter(self.qualifies())

    def qualifies(self) -> Column:
        """Return a predicate for bursts whose aggregates meet the detection thresholds."""
        return (F.col("attempts") >= self.min_attempts) & _is_majority_failed()


@dataclass(frozen=True)
class CredentialStuffing:
    """Detects one source IP targeting many entities in quick succession."""

    KEYS = ("source_ip",)

    max_gap_seconds: float = 8
    min_entities: int = 15

    def findings(self, events: DataFrame) -> DataFrame:
        """Return one row per qualifying burst, with its counts of targeted and breached entities."""
        return self._reported(self._bursts(events)).drop(BURST)

    def matches(self, events: DataFrame, slices: Slices | None = None) -> DataFrame:
        """Return the logins that belong to qualifying bursts."""
        bursts = self._bursts(events, slices).stored()
        return bursts.members_of(self._reported(bursts))

    def _bursts(self, events: DataFrame, slices: Slices | None = None) -> Bursts:
        return _find_login_bursts(
            events, self.KEYS, slices, self.max_gap_seconds, self.min_entities
        )

    def _reported(self, bursts: Bursts) -> DataFrame:
        per_target = bursts.members.groupBy("source_ip", BURST, "entity_id")
        targets = per_target.agg(
            *_login_aggregates(), F.bool_or(has_succeeded()).alias("breached")
        )
        summaries = targets.groupBy("source_ip", BURST).agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            F.count("*").alias("targeted_entities"),
            F.count_if("breached").alias("breached_entities"),
        )
        return summaries.filter(self.qualifies())

    def qualifies(self) -> Column:
        """Return a predicate for bursts whose aggregates meet the detection thresholds."""
        return (F.col("targeted_entities") >= self.min_entities) & _is_majority_failed()


@dataclass(frozen=True)
class SlowCredentialStuffing:
    """Detects one source IP targeting many entities within ``span_hours``, regardless of gaps between attempts."""

    span_hours: float = 24
    min_entities: int = 15

    def measure(self, events: DataFrame) -> DataFrame:
        """Return each distinct login that has a source IP, with that IP's totals over the trailing window."""
        logins = materialize(with_event_micros(_select_logins(events).distinct()))
        sums = {"attempts": F.lit(1), "failures": has_failed().cast("int")}
        span = round(self.span_hours * HOUR)
        distinct_counts = {"targeted_entities": "entity_id"}
        totals = with_frame_totals(
            logins, ["source_ip"], EVENT_ORDER, span, sums, distinct_counts
        )
        is_suspected = (
            F.col("targeted_entities") >= self.min_entities
        ) & _is_majority_failed()
        return totals.drop("login_status", EVENT_TIME_US).withColumn(
            "suspected", is_suspected
        )
