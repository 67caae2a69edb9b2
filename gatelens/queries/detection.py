"""Rule-based detection, profiling and investigation queries over the raw log. Detectors do not use labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelens.detectors import aftermath, profiles
from gatelens.detectors.guessing import (
    BruteForce,
    CredentialStuffing,
    SlowCredentialStuffing,
)
from gatelens.detectors.reach import InsiderDrift, LateralMovement, LowAndSlow
from gatelens.detectors.rules import RuleSet, with_rule_class
from gatelens.detectors.takeover import DeviceSpoofing, ImpossibleTravel
from gatelens.functions.labels import true_class
from gatelens.models.evaluation import class_report, from_decisions
from gatelens.plans.detection import generate_rule_alerts
from gatelens.queries.shared import read_log_and_catalog
from gatelens.sources.inputs import read_input
from gatelens.sources.profiles import write_profiles
from gatelens.sources.scratch import resolve_output_folder


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "access_events")


def detect_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rapid bursts of mostly failed logins from one IP address against one entity."""
    return BruteForce().findings(_log(spark, data_dir))


def detect_credential_stuffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of mostly failed logins from one IP address against many entities."""
    return CredentialStuffing().findings(_log(spark, data_dir))


def detect_slow_credential_stuffing(
    spark: SparkSession, data_dir: str, span_hours: float = 24, min_entities: int = 15
) -> DataFrame:
    """Count the entities each login's IP address targeted in the past ``span_hours``, and flag suspected attacks."""
    return SlowCredentialStuffing(span_hours, min_entities).measure(
        _log(spark, data_dir)
    )


def detect_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive logins by one entity more than 4,000 km apart within 90 minutes."""
    return ImpossibleTravel().findings(_log(spark, data_dir))


def detect_device_spoofing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect logins where a known entity uses both a new device and a new operating system."""
    return DeviceSpoofing().findings(_log(spark, data_dir))


def detect_lateral_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect entities that access five or more resources for the first time in quick succession."""
    return LateralMovement().findings(_log(spark, data_dir))


def detect_low_and_slow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect steady or increasing night-time access to sensitive resources over several days."""
    return LowAndSlow().findings(*read_log_and_catalog(spark, data_dir))


def detect_insider_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect entities whose set of accessed resources keeps growing over several weeks."""
    return InsiderDrift().findings(_log(spark, data_dir))


def rule_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every event using the seven rule detectors, without a trained model."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    return with_rule_class(
        events.select("event_id", "entity_id").distinct(),
        RuleSet().matched_rules(events, catalog),
    )


def rule_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the rule classes against the labels, as a baseline for models."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    labelled = events.select("event_id", true_class().alias("true_class")).distinct()
    classified = with_rule_class(labelled, RuleSet().matched_rules(events, catalog))
    return class_report(from_decisions(classified, "rule_class"))


def rule_based_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate and store risk-scored alerts without labels or training, for sites that have no model yet."""
    alerts = generate_rule_alerts(
        *read_log_and_catalog(spark, data_dir), resolve_output_folder(spark, output)
    )
    score_columns = [
        "predicted_attack_type",
        "attack_probability",
        "anomaly_score",
        "risk_score",
        "risk_level",
    ]
    return alerts.select("event_id", "entity_id", "event_ts", *score_columns)


def breached_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful brute-force or credential-stuffing logins, with the account's next 24 hours of activity."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    return aftermath.with_post_login_activity(
        aftermath.detect_breaches(events), events, catalog
    )


def linked_alert_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities whose High or Critical alerts share source IPs, directly or transitively."""
    return aftermath.detect_campaigns(read_input(spark, data_dir, "alert_archive"))


def mine_entity_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each entity's behavioural profile from its normal events, and write the profiles as JSON."""
    return write_profiles(
        profiles.build_entity_profiles(_log(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


def profile_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that deviate from their entity's registered cities, devices, resources or working hours."""
    return profiles.detect_profile_deviations(
        _log(spark, data_dir), read_input(spark, data_dir, "entity_profiles")
    )


def watchlist_country_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each entity's access from high-risk countries."""
    return profiles.summarize_watchlist_access(
        _log(spark, data_dir), read_input(spark, data_dir, "country_watchlist")
    )


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active entities, IP addresses and devices, per day and overall."""
    return profiles.estimate_distinct_counts(_log(spark, data_dir))
