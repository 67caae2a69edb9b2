"""The feedback table: validated verdicts with sequential ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.desk.verdicts import (
    filter_valid_submissions,
    validate_submissions,
    rejected,
)
from gatelens.functions.clock import to_micros
from gatelens.operators.slices import Slices
from gatelens.sources.files import Folder
from gatelens.sources.scratch import materialize, scratch_scope
from gatelens.sources.tables import Table

_COLUMNS = (
    "feedback_id",
    "request_id",
    "event_id",
    "verdict",
    "analyst",
    "note",
    "created_at",
)


class FeedbackStore:
    """Stores verdicts in ``<location>/feedback`` and rejected submissions in ``<location>/rejected``."""

    def __init__(self, location: Folder):
        self.feedback = Table(location / "feedback")
        self.rejected = Table(location / "rejected")

    def seed(self, initial_df: DataFrame) -> None:
        """Initialise the table from historical verdicts if it does not already exist."""
        if not self.feedback.exists():
            self.feedback.replace(
                initial_df.withColumn("request_id", F.lit(None).cast("long")).select(
                    *_COLUMNS
                )
            )

    def record(self, requests: DataFrame) -> None:
        """Append each request to the feedback or rejected table, skipping any ``request_id`` already stored.

        New verdicts get consecutive ids after the current maximum, in the order they were received.
        """
        for table in (self.feedback, self.rejected):
            if table.exists():
                requests = requests.join(
                    table.read().select("request_id"), "request_id", "left_anti"
                )
        with scratch_scope():
            validated_df = materialize(validate_submissions(requests))
            if validated_df.isEmpty():
                return
            self.rejected.append(rejected(validated_df))
            self.feedback.append(self._numbered(filter_valid_submissions(validated_df)))

    def _numbered(self, verdicts: DataFrame) -> DataFrame:
        last_id = (
            self.feedback.read().agg(F.max("feedback_id")).first()[0]
            if self.feedback.exists()
            else None
        )
        timestamped_df = verdicts.withColumn("_received_us", to_micros("received_at"))
        numbered_df = Slices.of(
            timestamped_df, [], ["_received_us", "request_id"]
        ).number(timestamped_df, "_number")
        new_cols = {
            "feedback_id": F.col("_number") + (last_id or 0),
            "created_at": F.col("received_at"),
        }
        return numbered_df.withColumns(new_cols).select(*_COLUMNS)
