"""Streaming jobs that validate and ingest log lines, verdicts and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.alerts.cold_start import score_cold_start_requests
from gatelens.desk.verdicts import (
    filter_valid_submissions,
    validate_submissions,
    rejected,
)
from gatelens.operators.top import newest
from gatelens.plans.event_store import EventStore
from gatelens.sources.files import Folder
from gatelens.sources.scratch import cached
from gatelens.sources.tables import MergeOnReadTable, Table
from gatelens.streaming.runner import BatchwiseJob


class EventIngest(BatchwiseJob):
    """Ingests a stream of log lines into an :class:`EventStore`, accepting out-of-order and arbitrarily late data."""

    def __init__(self, location: Folder):
        super().__init__(location)
        self.store = EventStore(location)

    def process(self, batch: DataFrame, tag: str) -> None:
        self.store.ingest(batch, tag)


def _get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    return newest(
        verdicts,
        ["event_id"],
        ["received_at", "request_id"],
        n_verdicts=F.sum("n_verdicts"),
    )


class FeedbackIntake(BatchwiseJob):
    """Logs valid verdicts, quarantines invalid ones and upserts each event's latest verdict into ``current``."""

    def __init__(self, location: Folder):
        super().__init__(location)
        self.log = Table(location / "log")
        self.rejected = Table(location / "rejected")
        self.current = MergeOnReadTable(
            location / "current", ["event_id"], _get_latest_verdicts
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_submissions(stream)

    def process(self, batch: DataFrame, tag: str) -> None:
        with cached(batch):
            self.log.append(filter_valid_submissions(batch), tag)
            self.rejected.append(rejected(batch), tag)
            self.current.upsert(
                filter_valid_submissions(batch).withColumn(
                    "n_verdicts", F.lit(1).cast("long")
                ),
                tag,
            )


class AdhocScoring(BatchwiseJob):
    """Scores requests with the cold-start rule and records rejected requests with their missing fields."""

    def __init__(self, location: Folder, catalog: DataFrame):
        super().__init__(location)
        self._catalog = catalog
        self.answers = Table(location / "answers")
        self.refused = Table(location / "refused")

    def transform(self, stream: DataFrame) -> DataFrame:
        return score_cold_start_requests(stream, self._catalog)

    def process(self, batch: DataFrame, tag: str) -> None:
        is_complete = F.size("missing_fields") == 0
        with cached(batch):
            self.answers.append(batch.filter(is_complete).drop("missing_fields"), tag)
            self.refused.append(
                batch.filter(~is_complete).select(
                    "request_id", "received_at", "missing_fields"
                ),
                tag,
            )
