"""Ingestion and export of events, alerts and entity profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.alerts.attribution import with_decoded_factors
from gatelens.features.log import (
    EVENT_ORDER,
    EVENT_TIME_US,
    with_event_micros,
    plan_time_slices,
)
from gatelens.functions.clock import from_micros
from gatelens.functions.labels import is_flagged
from gatelens.plans.event_store import EventStore
from gatelens.sources.alert_files import (
    to_json_records,
    read_alert_csv,
    write_alert_csv,
)
from gatelens.sources.event_lines import select_rejected_lines, parse_and_validate_lines
from gatelens.sources.inputs import read_input
from gatelens.sources.profiles import read_profiles, write_profiles
from gatelens.sources.schemas import EVENT
from gatelens.sources.scratch import resolve_output_folder
from gatelens.sources.tables import Table, CommitLog


def ingest_event_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw log lines into a validated event table and quarantine invalid lines."""
    store = EventStore(resolve_output_folder(spark, output))
    store.ingest(read_input(spark, data_dir, "event_lines"))
    return store.events.read().select(*EVENT.names)


def rejected_event_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each rejected log line with its rejection reason, so producers can fix their files."""
    quarantine = Table(resolve_output_folder(spark, output) / "quarantine")
    return quarantine.replace(
        select_rejected_lines(
            parse_and_validate_lines(read_input(spark, data_dir, "event_lines"))
        )
    )


def merge_event_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming log lines, including corrections, into the stored access log."""
    store = EventStore(resolve_output_folder(spark, output))
    store.seed(read_input(spark, data_dir, "access_events"))
    store.ingest(read_input(spark, data_dir, "event_lines"))
    return store.events.read().select(*EVENT.names, "merge_action")


def number_events_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and assign consecutive IDs in event-time order."""
    events = read_input(spark, data_dir, "access_events")
    slices = plan_time_slices(events, keys=[])
    event_no = F.col("place") - 1
    return slices.number(
        slices.distinct(with_event_micros(events).select(*EVENT_ORDER)), "place"
    ).select(
        "event_id",
        from_micros(F.col(EVENT_TIME_US)).alias("event_ts"),
        event_no.alias("event_no"),
        F.format_string("evt_%07d", event_no).alias("new_event_id"),
    )


def load_alert_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export flagged alerts as plain CSV and unflagged rows as gzipped CSV, then load both into a typed table."""
    output_dir = resolve_output_folder(spark, output)
    archive = read_input(spark, data_dir, "alert_archive")
    with CommitLog(output_dir / "files").commit() as csv_dir:
        write_alert_csv(archive.filter(is_flagged()), csv_dir / "flagged")
        write_alert_csv(
            archive.filter(~is_flagged()), csv_dir / "quiet", compression="gzip"
        )
    return Table(output_dir / "alerts").replace(
        with_decoded_factors(read_alert_csv(csv_dir))
    )


def export_alert_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export flagged alerts as JSON Lines with ISO timestamps for downstream tools."""
    records = to_json_records(
        read_input(spark, data_dir, "alert_archive").filter(is_flagged())
    )
    with CommitLog(resolve_output_folder(spark, output)).commit() as commit_dir:
        records.select("record").write.text(commit_dir.path)
    return records


def entity_profile_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the registered profiles as JSON and read them back, replacing null arrays with empty arrays."""
    output_dir = resolve_output_folder(spark, output)
    write_profiles(read_input(spark, data_dir, "entity_profiles"), output_dir)
    return read_profiles(output_dir)
