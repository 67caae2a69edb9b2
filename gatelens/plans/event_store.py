"""The validated event table and the quarantine table for rejected log lines."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.fingerprints import fingerprint
from gatelens.operators.top import newest
from gatelens.sources.event_lines import (
    select_rejected_lines,
    parse_and_validate_lines,
    select_valid_events,
    list_log_files,
    read_log_files,
)
from gatelens.sources.files import Folder
from gatelens.sources.layouts import Layout
from gatelens.sources.schemas import EVENT
from gatelens.sources.scratch import materialize, scratch_scope
from gatelens.sources.tables import MergeOnReadTable, Table

_FILES_PER_BATCH = 10_000
_EVENT_ID_LAYOUT = Layout(bucket_of="event_id")
_deduplicate_events = partial(newest, key=["event_id"], version=["line_id"])


class EventStore:
    """Stores one row per event in ``<location>/events`` and invalid lines in ``<location>/quarantine``.

    Each event keeps its source ``line_id``, and the highest one takes precedence, so corrections can
    arrive out of order and ingestion is idempotent. ``merge_action`` records the origin of the row:
    ``kept`` from the initial log, ``inserted``, or ``replaced`` by a later line.
    """

    def __init__(self, location: Folder):
        self.events = MergeOnReadTable(
            location / "events", ["event_id"], _deduplicate_events, _EVENT_ID_LAYOUT
        )
        self.quarantine = MergeOnReadTable(
            location / "quarantine", ["line_id"], lambda lines: lines.distinct()
        )
        self._files = Table(location / "ingested_files")

    def seed(self, initial_df: DataFrame) -> None:
        """Initialise the table from a stored log if it does not already exist."""
        if not self.events.exists():
            lineage_cols = {
                "line_id": F.lit(None).cast("long"),
                "merge_action": F.lit("kept"),
            }
            dedup_table = Table(
                self.events.location,
                layout=replace(_EVENT_ID_LAYOUT, distinct_by=["event_id"]),
            )
            dedup_table.replace(
                initial_df.select(*EVENT.names).withColumns(lineage_cols)
            )

    def ingest(self, lines: DataFrame, tag: str | None = None) -> None:
        """Upsert valid lines and quarantine invalid ones. Stored events are not rewritten."""
        with scratch_scope():
            validated_df = materialize(parse_and_validate_lines(lines))
            self.quarantine.upsert(select_rejected_lines(validated_df), tag)
            incoming_df = _deduplicate_events(select_valid_events(validated_df))
            if self.events.exists():
                self.events.upsert(self._changes(incoming_df), tag)
            else:
                self.events.replace(
                    incoming_df.withColumn("merge_action", F.lit("inserted")), tag
                )

    def ingest_files(self, landing_dir: Folder) -> None:
        """Ingest the CSV files in ``landing_dir`` that were added or modified since the last call."""
        while True:
            files = list_log_files(landing_dir)
            if self._files.exists():
                files = files.subtract(self._files.read())
            file_batch = (
                files.orderBy("modificationTime", "path")
                .limit(_FILES_PER_BATCH)
                .toArrow()
            )
            if paths := file_batch["path"].to_pylist():
                tag = f"files-{fingerprint(file_batch.to_pylist())}"
                self.ingest(
                    read_log_files(landing_dir, self.last_line_id() + 1, only=paths),
                    tag,
                )
                self._files.append(landing_dir.spark.createDataFrame(file_batch))
            if len(paths) < _FILES_PER_BATCH:
                return

    def last_line_id(self) -> int:
        """Return the highest line id seen so far, or 0 if there is none."""
        dfs = [
            table.read_unfolded()
            for table in (self.events, self.quarantine)
            if table.exists()
        ]
        return max((df.agg(F.max("line_id")).first()[0] or 0 for df in dfs), default=0)

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Return incoming events that are new or supersede a stored version. Reads only two stored columns."""
        existing_df = (
            self.events.read_unfolded(near=incoming_df)
            .join(incoming_df.select("event_id"), "event_id", "left_semi")
            .groupBy("event_id")
            .agg(
                F.max("line_id").alias("stored_line"), F.lit("replaced").alias("action")
            )
        )
        is_newer = F.col("stored_line").isNull() | (
            F.col("line_id") > F.col("stored_line")
        )
        changes_df = incoming_df.join(existing_df, "event_id", "left").filter(is_newer)
        return changes_df.select(
            *incoming_df.columns,
            F.coalesce("action", F.lit("inserted")).alias("merge_action"),
        )
