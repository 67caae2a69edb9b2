"""Declared schemas of the input tables. No job infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gatelens.domain import CLASSES

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a schema from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Raw event schema, as emitted by the producer.
EVENT = record(
    event_id=TEXT,
    entity_id=TEXT,
    entity_type=TEXT,
    event_ts=TIME,
    source_ip=TEXT,
    country=TEXT,
    city=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    resource_accessed=TEXT,
    authentication_method=TEXT,
    device_id=TEXT,
    device_fingerprint=TEXT,
    operating_system=TEXT,
    browser=TEXT,
    session_duration=DOUBLE,
    command_sequence=TEXT,
    protocol=TEXT,
    login_status=TEXT,
    ip_reputation_sim=DOUBLE,
    label=TEXT,
    attack_type=TEXT,
)

ACCESS_EVENTS = StructType([*EVENT, StructField("received_at", TIME)])

EVENT_LINES = record(line_id=LONG, file_name=TEXT, line=TEXT)

ENTITY_PROFILES = record(
    entity_id=TEXT,
    entity_type=TEXT,
    home_cities=ArrayType(TEXT),
    known_device_ids=ArrayType(TEXT),
    typical_resources=ArrayType(TEXT),
    active_hours=ArrayType(INT),
    login_freq_per_day=DOUBLE,
)

MODEL_OUTPUTS = record(
    event_id=TEXT,
    entity_id=TEXT,
    event_ts=TIME,
    geo_velocity_kmh=DOUBLE,
    device_trust_score=DOUBLE,
    authentication_change=INT,
    failed_login_count_1h=INT,
    device_novelty=INT,
    resource_novelty=INT,
    sensitive_resource_flag=INT,
    cold_start=INT,
    reconstruction_error=DOUBLE,
    isolation_score=DOUBLE,
    **{f"p_{name}": DOUBLE for name in CLASSES},
    label=TEXT,
    attack_type=TEXT,
)

ALERT_ARCHIVE = record(
    event_id=TEXT,
    entity_id=TEXT,
    entity_type=TEXT,
    event_ts=TIME,
    source_ip=TEXT,
    country=TEXT,
    city=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    resource_accessed=TEXT,
    authentication_method=TEXT,
    device_id=TEXT,
    operating_system=TEXT,
    session_duration=DOUBLE,
    login_status=TEXT,
    anomaly_score=DOUBLE,
    reconstruction_error=DOUBLE,
    predicted_attack_type=TEXT,
    prediction_confidence=DOUBLE,
    attack_probability=DOUBLE,
    risk_score=DOUBLE,
    risk_level=TEXT,
    top_features_json=TEXT,
)

ANALYST_FEEDBACK = record(
    feedback_id=LONG,
    event_id=TEXT,
    verdict=TEXT,
    analyst=TEXT,
    note=TEXT,
    created_at=TIME,
)

REQUESTS = record(request_id=LONG, received_at=TIME, body=TEXT)

SCHEMAS_BY_TABLE = {
    "access_events": ACCESS_EVENTS,
    "event_lines": EVENT_LINES,
    "entity_profiles": ENTITY_PROFILES,
    "model_outputs": MODEL_OUTPUTS,
    "alert_archive": ALERT_ARCHIVE,
    "analyst_feedback": ANALYST_FEEDBACK,
    "feedback_requests": REQUESTS,
    "score_requests": REQUESTS,
    "resource_catalog": record(resource_name=TEXT, is_sensitive=BooleanType()),
    "attack_playbook": record(
        attack_type=TEXT,
        mitre_tactic=TEXT,
        mitre_technique=TEXT,
        recommended_response=TEXT,
    ),
    "feature_phrases": record(feature=TEXT, phrase=TEXT),
    "country_watchlist": record(country=TEXT, reason=TEXT),
}
