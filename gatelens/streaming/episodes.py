"""Incremental detection of ongoing password-guessing attacks.

Login bursts are stored as mergeable summaries, one per burst and entity. Each micro-batch converts its
events to the same form, and session windows merge them with overlapping or adjacent stored bursts.
An arbitrarily late event can therefore extend a burst or merge two, without reprocessing earlier events.

Sessions are merged against a table in each micro-batch rather than in the state store, where Spark would
emit a session only after it closes and would drop late rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.detectors.guessing import BruteForce, CredentialStuffing
from gatelens.features.log import EVENT_ORDER, EVENT_TIME_US, with_event_micros
from gatelens.functions.clock import SECOND, floor_to, from_micros
from gatelens.functions.labels import has_failed, has_succeeded
from gatelens.operators.lookups import join_side
from gatelens.operators.top import newest
from gatelens.sources.files import Folder
from gatelens.sources.layouts import Layout
from gatelens.sources.scratch import materialize
from gatelens.sources.tables import REVISION, MergeOnReadTable, Table
from gatelens.streaming.monitors import ArrivalMonitor

BRUTE_FORCE = "brute_force"
CREDENTIAL_STUFFING = "credential_stuffing"

# Grouping key for sessionizing logins. The target is the entity for brute force and empty for credential stuffing.
_SERIES_KEY = ["rule_class", "source_ip", "target"]
# Identifies the version of a burst written by one batch. Summaries from the current batch have revision 0.
_BURST_KEY = [*_SERIES_KEY, "burst", REVISION]
_EPISODE_KEY = ["rule_class", "first_event_id"]


def _get_latest_episodes(episodes: DataFrame) -> DataFrame:
    return newest(episodes, _EPISODE_KEY, [REVISION, "stands"])


def _aggregate_summaries(
    summaries: DataFrame, *key: str | Column, **extra_aggs: Column
) -> DataFrame:
    agg_fns = {"first": F.min, "last": F.max, "attempts": F.sum, "failures": F.sum}
    return summaries.groupBy(*key).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()],
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
    )


def _aggregate_by_burst(summaries: DataFrame) -> DataFrame:
    return _aggregate_summaries(
        summaries,
        *_BURST_KEY,
        targeted_entities=F.count("*"),
        breached_entities=F.count_if("breached"),
    )


class GuessingEpisodes(ArrivalMonitor):
    """Maintains the bursts the brute-force and credential-stuffing detectors would report over all events so far."""

    COLUMNS = (
        "event_id",
        "entity_id",
        "event_ts",
        "received_at",
        "source_ip",
        "login_status",
    )

    def __init__(
        self,
        location: Folder,
        brute_force: BruteForce = BruteForce(),
        credential_stuffing: CredentialStuffing = CredentialStuffing(),
    ):
        super().__init__(location)
        self._rules = {
            BRUTE_FORCE: brute_force,
            CREDENTIAL_STUFFING: credential_stuffing,
        }
        self._gaps = {
            name: int(rule.max_gap_seconds * SECOND)
            for name, rule in self._rules.items()
        }
        # A row with a null entity is a tombstone for a burst that was merged into another.
        self._bursts = Table(location / "bursts", layout=Layout(day_of="end_ts"))
        self._episodes = MergeOnReadTable(
            location / "episodes", _EPISODE_KEY, _get_latest_episodes
        )

    def read(self) -> DataFrame:
        """Return one row per episode, including ongoing episodes."""
        return self._episodes.read().filter("stands").drop(REVISION, "stands")

    def observe(self, events: DataFrame, tag: str) -> None:
        if self._bursts.has(tag):
            return
        summaries = materialize(
            self._summaries(
                with_event_micros(events.filter(F.col("source_ip").isNotNull()))
            )
        )
        merge_map = materialize(self._merges(summaries))
        salted = summaries.withColumn("draw", F.xxhash64("first"))
        is_stored = F.col(REVISION) > 0
        assigned = join_side(
            salted, merge_map, _BURST_KEY, "left", spread_by="draw"
        ).drop("draw")
        assigned = materialize(assigned.filter(F.col("start").isNotNull() | ~is_stored))
        to_merge = assigned.filter("start IS NOT NULL")

        merged_key = [
            *_SERIES_KEY,
            F.col("start").alias("burst"),
            from_micros(F.col("end")).alias("end_ts"),
        ]
        merged = _aggregate_summaries(
            to_merge, *merged_key, "entity_id", breached=F.bool_or("breached")
        )
        # Most logins form single-event bursts and need no aggregation.
        singleton_bounds = {
            "burst": F.col("first")[EVENT_TIME_US],
            "end_ts": from_micros(F.col("last")),
        }
        singletons = (
            assigned.filter("start IS NULL")
            .withColumns(singleton_bounds)
            .select(*merged.columns)
        )
        merged, singletons = (
            df.withColumn(REVISION, F.lit(self._bursts.next_number()))
            for df in (merged, singletons)
        )
        entity_counts = {
            "targeted_entities": F.lit(1),
            "breached_entities": F.col("breached").cast("int"),
        }
        active = _aggregate_by_burst(merged).unionByName(
            singletons.withColumns(entity_counts), allowMissingColumns=True
        )
        superseded = _aggregate_by_burst(to_merge.filter(is_stored))
        changes = self._reported(active, stands=True).union(
            self._reported(superseded, stands=False)
        )
        self._episodes.upsert(
            changes.withColumn(REVISION, F.lit(self._episodes.next_number())), tag
        )

        tombstones = merge_map.filter(is_stored).select(
            *_BURST_KEY, from_micros(F.col("until")).alias("end_ts")
        )
        self._bursts.append(
            merged.union(singletons).unionByName(tombstones, allowMissingColumns=True),
            tag,
        )

    def _gap(self) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("rule_class") == name, gap)
                for name, gap in self._gaps.items()
            ]
        )

    def _summaries(self, logins: DataFrame) -> DataFrame:
        """Return login summaries, in time buckets too short to contain a session gap, plus nearby stored summaries."""
        incoming = logins.withColumn(
            "rule_class", F.explode(F.lit(list(self._rules)))
        ).select(
            "rule_class",
            "source_ip",
            F.when(F.col("rule_class") == BRUTE_FORCE, F.col("entity_id"))
            .otherwise("")
            .alias("target"),
            floor_to(F.col(EVENT_TIME_US), self._gap() + 1).alias("burst"),
            F.lit(0).alias(REVISION),
            "entity_id",
            F.struct(*EVENT_ORDER).alias("first"),
            F.col(EVENT_TIME_US).alias("last"),
            F.lit(1).alias("attempts"),
            has_failed().cast("int").alias("failures"),
            has_succeeded().alias("breached"),
        )
        earliest, latest = logins.agg(
            F.min(EVENT_TIME_US), F.max(EVENT_TIME_US)
        ).first()
        if earliest is None or not self._bursts.exists():
            return incoming
        max_gap = max(self._gaps.values())
        stored = self._bursts.read_since(from_micros(F.lit(earliest - max_gap))).filter(
            F.col("burst") <= latest + max_gap
        )
        stored = stored.join(
            incoming.select(*_SERIES_KEY).distinct(), _SERIES_KEY, "left_semi"
        )
        return incoming.unionByName(stored.drop("end_ts"))

    def _merges(self, summaries: DataFrame) -> DataFrame:
        """Map each new burst, and each stored burst it merges with, to the merged session's ``start`` and ``end``.

        New logins that form a single-event session are excluded.
        """
        spans = summaries.groupBy(*_BURST_KEY).agg(
            F.min(F.col("first")[EVENT_TIME_US]).alias("since"),
            F.max("last").alias("until"),
            F.bool_and(F.col("entity_id").isNotNull()).alias("stands"),
            F.count("*").alias("n_summaries"),
        )
        # Double the timestamps so a session can end half a microsecond after the maximum gap, making it inclusive.
        gap_duration = 2 * (F.col("until") - F.col("since") + self._gap()) + 1
        gap_duration = F.make_interval(
            secs=gap_duration.cast("decimal(18, 0)") / SECOND
        )
        spans = spans.filter("stands").withColumn(
            "opens", F.timestamp_micros(2 * F.col("since"))
        )
        sessions = spans.groupBy(
            *_SERIES_KEY, F.session_window("opens", gap_duration)
        ).agg(
            F.min("since").alias("start"),
            F.max("until").alias("end"),
            F.min(REVISION).alias("least_revision"),
            F.sum("n_summaries").alias("n_summaries"),
            F.collect_list(F.struct("burst", REVISION, "until")).alias("members"),
        )
        changed_sessions = sessions.filter("least_revision = 0 AND n_summaries > 1")
        return changed_sessions.select(
            *_SERIES_KEY, "start", "end", F.inline("members")
        )

    def _reported(self, bursts: DataFrame, stands: bool) -> DataFrame:
        rule_conditions = [
            F.when(F.col("rule_class") == name, rule.qualifies())
            for name, rule in self._rules.items()
        ]
        return bursts.filter(F.coalesce(*rule_conditions)).select(
            "rule_class",
            F.col("first.event_id").alias("first_event_id"),
            "source_ip",
            F.when(F.col("rule_class") == BRUTE_FORCE, F.col("target")).alias(
                "entity_id"
            ),
            from_micros(F.col("first")[EVENT_TIME_US]).alias("start_ts"),
            from_micros(F.col("last")).alias("end_ts"),
            "attempts",
            "failures",
            "targeted_entities",
            "breached_entities",
            F.lit(stands).alias("stands"),
        )
