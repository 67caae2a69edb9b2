"""CSV and JSON serialization of alerts for exchange with other tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelens.functions.clock import iso_millis
from gatelens.sources.files import Folder
from gatelens.sources.schemas import ALERT_ARCHIVE

# RFC 4180 with microsecond timestamps. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Keys of an exported JSON record.
RECORD_KEYS = (
    "event_id",
    "entity_id",
    "entity_type",
    "timestamp",
    "source_ip",
    "country",
    "city",
    "resource_accessed",
    "risk_score",
    "risk_level",
    "predicted_attack_type",
    "prediction_confidence",
    "attack_probability",
    "login_status",
)


def write_alert_csv(
    alerts_df: DataFrame, location: Folder, compression: str = "none"
) -> None:
    """Write alerts to a new folder as CSV files with headers, optionally compressed (e.g. ``gzip``)."""
    alerts_df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=_CSV_TIMESTAMP_FORMAT,
        compression=compression,
    ).csv(location.path)


def read_alert_csv(location: Folder, schema: StructType = ALERT_ARCHIVE) -> DataFrame:
    """Recursively read plain and compressed CSV files. Fail if a header or row does not match the schema."""
    # Spark replaces unquoted empty fields with ``nullValue``, then reads every matching string as null.
    # A sentinel that appears in no file preserves quoted empty strings.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    reader = location.spark.read.schema(schema).options(
        **_CSV_OPTIONS, **strict_options, multiLine="true", recursiveFileLookup="true"
    )
    return reader.csv(location.path)


def to_json_records(alerts_df: DataFrame) -> DataFrame:
    """Serialize each alert as one line of JSON with an ISO 8601 timestamp. Null fields are always included."""
    timestamped_df = alerts_df.withColumn("timestamp", iso_millis("event_ts"))
    record = F.to_json(F.struct(*RECORD_KEYS), {"ignoreNullFields": "false"})
    return timestamped_df.select(
        "event_id", F.col("timestamp").alias("iso_timestamp"), record.alias("record")
    )
