"""The analyst alert queue and the views derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.alerts.attribution import decode_factors
from gatelens.alerts.explanations import PLAYBOOK_COLUMNS
from gatelens.domain import LEVELS, LOW
from gatelens.functions.clock import to_micros
from gatelens.functions.labels import is_flagged
from gatelens.functions.text import bearing_degrees
from gatelens.operators.slices import Slices
from gatelens.operators.top import top_n

PAGE_SIZE = 50

QUEUE_COLUMNS = (
    "entity_id",
    "entity_type",
    "event_ts",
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

DETAIL_COLUMNS = (
    "entity_id",
    "entity_type",
    "event_ts",
    "source_ip",
    "country",
    "city",
    "latitude",
    "longitude",
    "resource_accessed",
    "authentication_method",
    "device_id",
    "operating_system",
    "session_duration",
    "login_status",
    "risk_score",
    "risk_level",
    "predicted_attack_type",
    "prediction_confidence",
    "anomaly_score",
    "reconstruction_error",
)

MAP_COLUMNS = (
    "entity_id",
    "city",
    "country",
    "latitude",
    "longitude",
    "risk_score",
    "risk_level",
    "predicted_attack_type",
    "event_ts",
)

ADVICE_COLUMNS = ("explanation", *PLAYBOOK_COLUMNS)

# Radar geometry: the radius, the inner offset where risk 100 is plotted and the span of the risk
# scale (both as fractions of the radius), and the blip sizes.
RADAR_RADIUS = 148
RADAR_CORE = 0.14
RADAR_SPAN = 0.8
BLIP_SIZES = {"Critical": 5.5, "High": 4.5}
SMALLEST_BLIP = 3.5


def get_advice_columns(alerts: DataFrame) -> list[str]:
    """Return the explanation and playbook columns present in ``alerts``, which views pass through."""
    return [name for name in ADVICE_COLUMNS if name in alerts.columns]


@dataclass(frozen=True)
class AlertFilter:
    """Filter conditions combined with AND. Empty or unset conditions are ignored."""

    only_flagged: bool = True
    risk_level: str | None = None
    attack_type: str | None = None
    entity_id: str | None = None
    min_risk: float | None = None

    def apply(self, alerts: DataFrame) -> DataFrame:
        """Return the matching rows. All predicates are pushed down to the scan."""
        criteria = {
            "risk_level": self.risk_level,
            "predicted_attack_type": self.attack_type,
            "entity_id": self.entity_id,
        }
        conditions = [
            F.col(column) == value for column, value in criteria.items() if value
        ]
        if self.only_flagged:
            conditions.append(is_flagged())
        if self.min_risk is not None:
            conditions.append(F.col("risk_score") >= self.min_risk)
        return reduce(lambda df, condition: df.filter(condition), conditions, alerts)


def _priority_order() -> list[Column]:
    return [F.desc("risk_score"), F.desc("event_ts"), F.asc("event_id")]


def get_queue_page(
    alerts: DataFrame,
    alert_filter: AlertFilter = AlertFilter(),
    offset: int = 0,
    limit: int = 100,
) -> DataFrame:
    """Return up to ``limit`` matching alerts after ``offset``, each with its position and the total match count.

    This is a top-k query intended for small offsets. Use :func:`with_pagination` for deep pagination.
    """
    matching = alert_filter.apply(alerts)
    total = matching.agg(F.count("*")).scalar().alias("total")
    page = top_n(matching, _priority_order(), offset + limit).filter(
        F.col("position") > offset
    )
    return page.select(
        "event_id", "position", total, *QUEUE_COLUMNS, *get_advice_columns(alerts)
    )


def with_queue_positions(
    queue: DataFrame, **position_specs: Sequence[str]
) -> DataFrame:
    """Add row numbers in queue order. Each keyword argument maps an output column to its partition keys."""
    keyed = queue.withColumns(
        {"_calm": -F.col("risk_score"), "_age": -to_micros("event_ts")}
    )
    row_count = keyed.count()
    numbered = keyed
    for name, partition_keys in position_specs.items():
        numbered = Slices.of(
            keyed, partition_keys, ["_calm", "_age", "event_id"], row_count
        ).number(numbered, name)
    return numbered.drop("_calm", "_age")


def with_pagination(alerts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return flagged alerts with their position and page number, both overall and within their risk level."""
    numbered = with_queue_positions(
        alerts.filter(is_flagged()), position=[], level_position=["risk_level"]
    )
    page_columns = {"page": "position", "level_page": "level_position"}
    return numbered.withColumns(
        {
            page: F.ceil(F.col(position) / page_size)
            for page, position in page_columns.items()
        }
    )


def get_alert_details(alerts: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return details for each distinct ``event_id`` in ``requested_ids``; ``found`` is false for unknown ids."""
    output_columns = [*DETAIL_COLUMNS, *get_advice_columns(alerts)]
    details = alerts.select(
        "event_id", F.lit(True).alias("found"), *output_columns, "top_features_json"
    )
    return (
        requested_ids.select("event_id")
        .distinct()
        .join(details, "event_id", "left")
        .select(
            "event_id",
            F.col("found").isNotNull().alias("found"),
            *output_columns,
            F.when(F.col("found"), decode_factors(F.col("top_features_json"))).alias(
                "top_features"
            ),
        )
    )


def get_map_points(alerts: DataFrame, limit: int = 500) -> DataFrame:
    """Return the highest-risk alerts for each option of the map's risk level filter, including ``All``."""
    order = [F.desc("risk_score"), F.asc("event_id")]
    points = alerts.select("event_id", *MAP_COLUMNS)
    filter_options = {"All": None} | {level: level for level in LEVELS if level != LOW}
    top_per_option = [
        top_n(AlertFilter(risk_level=level).apply(points), order, limit).withColumn(
            "map_filter", F.lit(option)
        )
        for option, level in filter_options.items()
    ]
    return reduce(DataFrame.union, top_per_option).select(
        "map_filter", "event_id", "position", *MAP_COLUMNS
    )


def get_radar_points(alerts: DataFrame, limit: int = 26) -> DataFrame:
    """Return the top-priority alerts in polar coordinates. Bearing is fixed per entity; radius decreases with risk."""
    bearing_key = F.coalesce(
        *[F.nullif(F.col(column), F.lit("")) for column in ("entity_id", "event_id")],
        F.lit("x"),
    )
    sizes = [
        F.when(F.col("risk_level") == level, size) for level, size in BLIP_SIZES.items()
    ]
    return top_n(alerts.filter(is_flagged()), _priority_order(), limit).select(
        "event_id",
        "position",
        "entity_id",
        "risk_score",
        "risk_level",
        bearing_degrees(bearing_key).alias("bearing_deg"),
        (
            RADAR_RADIUS * (RADAR_CORE + RADAR_SPAN * (1 - F.col("risk_score") / 100))
        ).alias("radius"),
        F.coalesce(*sizes, F.lit(SMALLEST_BLIP)).alias("blip_size"),
    )
