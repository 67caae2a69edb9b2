"""Input helpers and column lists shared by the query modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.domain import FEATURES
from gatelens.features.behaviour import (
    SOURCE_COLUMNS,
    with_command_entropy,
    with_features,
)
from gatelens.features.log import in_last_days
from gatelens.operators.lookups import join_side
from gatelens.sources.inputs import read_input
from gatelens.sources.layouts import COMPACT_CODEC
from gatelens.sources.scratch import materialize
from gatelens.streaming.monitors import LateEvents, late_arrivals

LABELS = ("label", "attack_type")
FEATURE_ROW = ("event_id", "entity_id", "event_ts", *FEATURES)
SCORE_COLUMNS = (
    "anomaly_score",
    "predicted_attack_type",
    "attack_probability",
    "risk_score",
    "risk_level",
)


def read_log_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the access log and the resource catalog from ``data_dir``."""
    return read_input(spark, data_dir, "access_events"), read_input(
        spark, data_dir, "resource_catalog"
    )


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize features and labels for the full log so downstream steps don't recompute them."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    events = with_command_entropy(events.select(*SOURCE_COLUMNS, *LABELS)).drop(
        "command_sequence"
    )
    return materialize(
        with_features(events, catalog).select(*FEATURE_ROW, *LABELS),
        codec=COMPACT_CODEC,
    )


def split_late_events(events: DataFrame, access_log: DataFrame) -> list[DataFrame]:
    """Materialize and split ``events`` into in-order and late (arrived after a newer event in ``access_log``)."""
    late = late_arrivals(materialize(access_log.select(*LateEvents.COLUMNS).distinct()))
    late = materialize(late.select("event_id", F.lit(True).alias("_late")).distinct())
    with_late_flag = materialize(join_side(events, late, ["event_id"]))
    return [
        with_late_flag.filter(condition).drop("_late")
        for condition in ("_late IS NULL", "_late")
    ]


def in_last_week(df: DataFrame) -> Column:
    """Return a predicate for the last seven days; saved models and score scales are fitted on earlier rows."""
    return in_last_days(df, 7)
