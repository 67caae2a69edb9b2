"""Stream-stream join of alerts and verdicts, with a deadline for the first verdict.

A left outer join buffers each alert until its deadline. It matches the alert to verdicts created in that
interval, regardless of arrival order, or reports it as overdue if there are none. Join state is therefore
bounded by the deadline and the lag between the streams. Verdicts without an immediate match are also written
to a side table, so they are still applied to their alert no matter how late either side arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.clock import HOUR, SECOND, from_micros, to_micros
from gatelens.functions.labels import is_flagged
from gatelens.sources.files import Folder
from gatelens.sources.layouts import Layout
from gatelens.sources.scratch import scratch_scope
from gatelens.sources.tables import MergeOnReadTable, Table, CommitLog
from gatelens.streaming.runner import BatchwiseJob, bundle, unbundle, with_watermark

ALERT_COLUMNS = ("event_id", "entity_id", "event_ts", "risk_level")
VERDICT_COLUMNS = ("event_id", "created_at", "feedback_id", "verdict")

_CLOCK_FILE = "clock.json"


def _aggregate_by_alert(rows: DataFrame) -> DataFrame:
    agg_fns = {"n_verdicts": F.sum, "first": F.min, "latest": F.max}
    return rows.groupBy(*ALERT_COLUMNS).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    )


def _join_alerts_to_verdicts(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    return (
        alerts.select(*ALERT_COLUMNS)
        .join(verdicts, "event_id")
        .filter("created_at >= event_ts")
    )


class TriageDeadlines(BatchwiseJob):
    """Joins streams of scored events and verdicts, each out of event-time order by at most ``watermark_delay``.

    An alert is appended to ``escalations`` once, when the verdict stream passes its deadline without a match.
    Verdicts created before their alert's event time are ignored.
    """

    def __init__(
        self,
        location: Folder,
        deadline_hours: float = 24,
        watermark_delay: str = "10 minutes",
    ):
        super().__init__(location)
        self._deadline = round(deadline_hours * HOUR)
        self._delay = watermark_delay
        self.escalations = Table(location / "escalations")
        self._triage = MergeOnReadTable(
            location / "triage",
            ["event_id"],
            _aggregate_by_alert,
            Layout(bucket_of="event_id"),
        )
        self._loose = Table(
            location / "loose_verdicts", layout=Layout(day_of="created_at")
        )
        self._clock = CommitLog(location / "clock")

    def transform(self, scored: DataFrame, verdicts: DataFrame) -> DataFrame:
        scored = scored.select(*ALERT_COLUMNS)
        verdicts = verdicts.select(*VERDICT_COLUMNS)
        alerts = with_watermark(
            scored, "_due", to_micros("event_ts") + self._deadline, self._delay
        ).filter(is_flagged())
        watermarked_verdicts = with_watermark(
            verdicts, "_made", to_micros("created_at"), self._delay
        )
        # Spark evaluates interval days in the session time zone, so the padded interval only bounds verdict state
        # retention. The exact lower bound uses greatest() so that Spark derives no state watermark from it.
        time_range = f"_made >= _due - INTERVAL {self._deadline + 2 * HOUR} MICROSECONDS AND _made <= _due"
        join_condition = F.expr(
            f"event_id = _about AND {time_range} AND greatest(created_at, event_ts) = created_at"
        )
        joined = alerts.join(
            watermarked_verdicts.withColumnRenamed("event_id", "_about"),
            join_condition,
            "left_outer",
        )
        return bundle(joined.drop("_about", "_due", "_made"), scored, verdicts)

    def process(self, batch: DataFrame, tag: str) -> None:
        with scratch_scope():
            joined, scored, verdicts = unbundle(batch, self.location.spark)
            if self._clock.has(tag):
                return
            self.escalations.append(
                joined.filter("feedback_id IS NULL").select(*ALERT_COLUMNS), tag
            )
            earliest, latest = scored.agg(
                F.min(to_micros("event_ts")), F.max(to_micros("event_ts"))
            ).first()
            if earliest is None and self._triage.exists() and verdicts.isEmpty():
                return
            alerts, matches = scored.filter(is_flagged()), joined.filter(
                "feedback_id IS NOT NULL"
            )
            self._loose.append(verdicts.join(matches, "feedback_id", "left_anti"), tag)

            # Both the streaming join and the side table produce a match in the batch where its second row arrives.
            if earliest is not None:
                matches = matches.unionByName(
                    _join_alerts_to_verdicts(
                        alerts, self._loose.read_since(from_micros(F.lit(earliest)))
                    )
                )
            if self._triage.exists():
                unmatched = self._loose.read_commit(tag)
                matches = matches.unionByName(
                    _join_alerts_to_verdicts(
                        self._triage.read_unfolded(near=unmatched), unmatched
                    )
                )
            verdict = F.struct(*VERDICT_COLUMNS[1:])
            reviewed = matches.distinct().withColumns(
                {"n_verdicts": F.lit(1), "first": verdict, "latest": verdict}
            )
            changes = reviewed.unionByName(
                alerts.withColumn("n_verdicts", F.lit(0)), allowMissingColumns=True
            )
            self._triage.upsert(_aggregate_by_alert(changes), tag)
        max_event_time = max(
            (ts for ts in (self._now(), latest) if ts is not None), default=None
        )
        with self._clock.commit(tag=tag) as commit_dir:
            commit_dir.write_json(_CLOCK_FILE, max_event_time)

    def _now(self) -> int | None:
        """Return the event time of the latest scored event at any risk level, in microseconds."""
        return (
            self._clock.latest().read_json(_CLOCK_FILE)
            if self._clock.exists()
            else None
        )

    def read(self) -> DataFrame:
        """Return every alert so far with its verdict summary and ``status``: in_time, late, overdue or open."""
        triage = self._triage.read().withColumn("first_at", F.col("first.created_at"))
        time_to_verdict = to_micros("first_at") - to_micros("event_ts")
        status = (
            F.when(time_to_verdict <= self._deadline, "in_time")
            .when(time_to_verdict > self._deadline, "late")
            .when(
                F.lit(self._now()) > to_micros("event_ts") + self._deadline, "overdue"
            )
            .otherwise("open")
        )
        return triage.select(
            *ALERT_COLUMNS,
            "n_verdicts",
            F.col("first.verdict").alias("first_verdict"),
            F.col("latest.verdict").alias("latest_verdict"),
            (time_to_verdict / SECOND).alias("seconds_to_verdict"),
            status.alias("status"),
        )
