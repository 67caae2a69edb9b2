"""Ingestion of CSV log files: one event per line, validated against the declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.operators.slices import Slices
from gatelens.sources.files import Folder
from gatelens.sources.schemas import DOUBLE, EVENT, TEXT, TIME

REQUIRED_COLUMNS = (
    "event_id",
    "entity_id",
    "event_ts",
    "resource_accessed",
    "authentication_method",
    "session_duration",
)

# Accepted formats. Spark's casts alone would also accept time zones, date-only values, 'NaN' and '1d'.
_TYPE_PATTERNS = {
    TIME: r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z",
    DOUBLE: r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z",
}

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_miscounted"}


def list_log_files(location: Folder) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of each file in a folder without opening it."""
    return (
        location.spark.read.format("binaryFile")
        .load(location.path)
        .select("path", "length", "modificationTime")
    )


def read_log_files(
    location: Folder, first_line_id: int = 1, only: Sequence[str] | None = None
) -> DataFrame:
    """Read a folder's plain or compressed files, or just those in ``only``, as ``(line_id, file_name, line)``.

    Line IDs are assigned in arrival order: by file modification time, file name, then position in the file.
    """
    lines_df = location.spark.read.text(list(only) if only else location.path).select(
        F.unix_micros("_metadata.file_modification_time").alias("dropped"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    numbered_df = Slices.of(
        lines_df, [], ["dropped", "file_name", "block", "place"]
    ).number(lines_df, "number")
    return numbered_df.select(
        (F.col("number") + (first_line_id - 1)).alias("line_id"), "file_name", "line"
    )


def parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate a batch or streaming DataFrame of lines, skipping blank lines and headers.

    The result has the typed event columns, plus the raw text and rejection ``reason`` for invalid lines.
    """
    raw_schema = ", ".join(f"{name} string" for name in [*EVENT.names, "_miscounted"])
    # The explode blocks predicate pushdown, which would otherwise re-parse the line for each filter.
    parsed_df = lines_df.filter(F.col("line") != "").withColumn(
        "raw", F.explode(F.array(F.from_csv("line", raw_schema, _CSV_OPTIONS)))
    )
    records_df = parsed_df.filter(~F.col("raw.event_id").eqNullSafe("event_id"))
    typed_df = records_df.select(
        "*",
        *[
            _parse_column(field.name, field.dataType).alias(field.name)
            for field in EVENT
        ],
    )

    def has_parse_error(data_type) -> Column:
        column_names = [field.name for field in EVENT if field.dataType == data_type]
        return F.expr(
            " OR ".join(
                f"(raw.{name} IS NOT NULL AND {name} IS NULL)" for name in column_names
            )
        )

    reason = (
        F.when(F.col("raw._miscounted").isNotNull(), "field_count")
        .when(
            F.expr(" OR ".join(f"raw.{name} IS NULL" for name in REQUIRED_COLUMNS)),
            "missing_field",
        )
        .when(has_parse_error(TIME), "bad_timestamp")
        .when(has_parse_error(DOUBLE), "bad_number")
    )
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return typed_df.withColumn("reason", reason).select(
        "line_id", "file_name", rejected_line, "reason", *EVENT.names
    )


def _parse_column(name: str, data_type) -> Column:
    raw_value = F.col(f"raw.{name}")
    if data_type == TEXT:
        return raw_value
    value = raw_value.try_cast(data_type)
    matches_format = raw_value.rlike(_TYPE_PATTERNS[data_type])
    return F.when(
        (
            matches_format & (F.abs(value) < float("inf"))
            if data_type == DOUBLE
            else matches_format
        ),
        value,
    )


def select_valid_events(validated_df: DataFrame) -> DataFrame:
    """Return the event columns and ``line_id`` of every valid line, without deduplicating."""
    return validated_df.filter(F.col("reason").isNull()).select(*EVENT.names, "line_id")


def select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw text of every rejected line with its first matching rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line", "reason"
    )
