"""Queries over stored alerts and analyst feedback for the security desk.

By default, queries read the alert archive in the data directory. If ``releases`` is set, they read the
current release instead, including its explanations, so they all switch over when a new one is published.
Lookups by id then use the release's clustered store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.alerts.attribution import compute_feature_importance, with_decoded_factors
from gatelens.alerts.cold_start import score_cold_start_requests
from gatelens.alerts.explanations import (
    PLAYBOOK_COLUMNS,
    with_explanation,
    with_playbook,
)
from gatelens.desk import cases, entities, overview, queue, verdicts
from gatelens.desk.search import SearchIndex
from gatelens.desk.store import DeskStore
from gatelens.models.evaluation import attack_detection, from_model_outputs
from gatelens.plans.detection import Lookups, Releases
from gatelens.plans.feedback_store import FeedbackStore
from gatelens.sources.files import Folder
from gatelens.sources.inputs import read_input
from gatelens.sources.scratch import materialize, resolve_output_folder

# Default ids for the case file queries, in addition to those at the top of the queue.
PINNED_EVENTS = ("evt_1000000000", "EVT_1000000100")
PINNED_ENTITIES = ("svc-token-broker-0000000", "SVC-TOKEN-BROKER-0000000")
# Default patterns for global search.
SAVED_SEARCHES = ("Ledger", "^198[.]51[.]", "DB8:", "ÉLMUX|root_", "q3", "[^ -~]")


def _filter_by_ids(rows: DataFrame, **ids: str | None) -> DataFrame:
    for column, value in ids.items():
        rows = rows if value is None else rows.filter(F.col(column) == value)
    return rows


def _read_alerts(
    spark: SparkSession,
    data_dir: str,
    releases: str | None,
    event_ids: list[str] | None = None,
    entity_ids: list[str] | None = None,
) -> DataFrame:
    """Read scored events, optionally filtered by a short list of event or entity ids."""
    if releases is None:
        archive = read_input(spark, data_dir, "alert_archive")
        column, ids = (
            ("entity_id", entity_ids) if event_ids is None else ("event_id", event_ids)
        )
        return archive if ids is None else archive.filter(F.col(column).isin(ids))
    release = Releases(Folder(spark, releases)).current()
    if event_ids is not None:
        return release.desk.with_ids(event_ids)
    return (
        release.alerts.read()
        if entity_ids is None
        else release.desk.of_entities(entity_ids)
    )


def _as_id_list(id_value: str | None) -> list[str] | None:
    return None if id_value is None else [id_value]


def _open_desk_store(
    spark: SparkSession, data_dir: str, releases: str | None, output: str | None
) -> DeskStore:
    """Open the current release's store, or else one at ``output`` that is seeded from the archive on first use."""
    if releases is not None:
        return Releases(Folder(spark, releases)).current().desk
    store = DeskStore(resolve_output_folder(spark, output))
    if not store.exists():
        store.add(read_input(spark, data_dir, "alert_archive"), "archive")
    return store


def _read_feedback(spark: SparkSession, data_dir: str, **ids: str | None) -> DataFrame:
    return _filter_by_ids(read_input(spark, data_dir, "analyst_feedback"), **ids)


def dashboard_summary(
    spark: SparkSession, data_dir: str, releases: str | None = None
) -> DataFrame:
    """Compute dashboard KPIs from alerts, model metrics and analyst feedback.

    For a release, use its stored metrics and append its name and model types.
    """
    if releases is None:
        detection = attack_detection(
            from_model_outputs(read_input(spark, data_dir, "model_outputs"))
        )
        return overview.compute_kpis(
            _read_alerts(spark, data_dir, None),
            detection,
            _read_feedback(spark, data_dir),
        )
    release = Releases(Folder(spark, releases)).current()
    detection = release.metrics.read().select("binary_attack_detection.*")
    return overview.compute_kpis(
        release.alerts.read(), detection, _read_feedback(spark, data_dir)
    ).select("*", *release.facts())


def risk_distribution(
    spark: SparkSession, data_dir: str, releases: str | None = None
) -> DataFrame:
    """Return the count and percentage of scored events per risk level."""
    return overview.compute_level_distribution(_read_alerts(spark, data_dir, releases))


def top_attack_types(
    spark: SparkSession, data_dir: str, limit: int = 7, releases: str | None = None
) -> DataFrame:
    """Return the most frequently predicted attack types."""
    return overview.get_top_attack_types(_read_alerts(spark, data_dir, releases), limit)


def risk_heatmap(
    spark: SparkSession, data_dir: str, releases: str | None = None
) -> DataFrame:
    """Compute mean risk, alert counts and colour intensity by weekday and hour."""
    return overview.build_heatmap(_read_alerts(spark, data_dir, releases))


def alert_timeline(
    spark: SparkSession,
    data_dir: str,
    granularities: str = "D,H",
    releases: str | None = None,
) -> DataFrame:
    """Compute event counts, alert counts and mean risk per day and per hour, including empty periods."""
    return overview.timeline(
        _read_alerts(spark, data_dir, releases), granularities.split(",")
    )


def alert_queue(
    spark: SparkSession, data_dir: str, limit: int = 100, releases: str | None = None
) -> DataFrame:
    """Return the top alerts in the analyst queue, with the total queue size."""
    return queue.get_queue_page(_read_alerts(spark, data_dir, releases), limit=limit)


def alert_queue_filtered(
    spark: SparkSession,
    data_dir: str,
    only_flagged: bool = True,
    risk_level: str | None = "High",
    attack_type: str | None = "brute_force",
    entity_id: str | None = "",
    min_risk: float | None = 67.0,
    offset: int = 5,
    limit: int = 50,
    releases: str | None = None,
) -> DataFrame:
    """Return one page of the filtered queue, by default the high-risk brute-force alerts."""
    alert_filter = queue.AlertFilter(
        only_flagged, risk_level, attack_type, entity_id, min_risk
    )
    return queue.get_queue_page(
        _read_alerts(spark, data_dir, releases), alert_filter, offset, limit
    )


def alert_queue_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = queue.PAGE_SIZE,
    releases: str | None = None,
) -> DataFrame:
    """Assign page numbers to the entire queue, so that any page can be served directly."""
    paginated = queue.with_pagination(
        _read_alerts(spark, data_dir, releases), page_size
    )
    return paginated.select(
        "event_id",
        "risk_level",
        "risk_score",
        "position",
        "page",
        "level_position",
        "level_page",
    )


def browse_alert_queue(
    spark: SparkSession,
    data_dir: str,
    cursor: str | None = None,
    pages: int = 3,
    page_size: int = queue.PAGE_SIZE,
    risk_level: str | None = None,
    attack_type: str | None = None,
    releases: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store the sorted queue if needed, and fetch up to ``pages`` pages after ``cursor`` using keyset pagination."""
    store = _open_desk_store(spark, data_dir, releases, output)
    page_dfs = []
    alert_filter = queue.AlertFilter(risk_level=risk_level, attack_type=attack_type)
    for page_number in range(1, pages + 1):
        page = materialize(store.page(cursor, alert_filter, page_size))
        page_dfs.append(page.select(F.lit(page_number).alias("page"), "*"))
        last_row = page.filter(F.col("position") == page_size).first()
        if last_row is None:
            break
        cursor = last_row.cursor
    return reduce(DataFrame.union, page_dfs)


def alert_detail(
    spark: SparkSession,
    data_dir: str,
    event_id: str | None = None,
    releases: str | None = None,
) -> DataFrame:
    """Return full details for one alert, or for all alerts referenced in feedback, flagging unknown ids."""
    event_id_df = spark.range(1).select(F.lit(event_id).alias("event_id"))
    requested_df = _read_feedback(spark, data_dir) if event_id is None else event_id_df
    return queue.get_alert_details(
        _read_alerts(spark, data_dir, releases, _as_id_list(event_id)), requested_df
    )


def alert_case_file(
    spark: SparkSession,
    data_dir: str,
    event_ids: list[str] | None = None,
    releases: str | None = None,
) -> DataFrame:
    """Build triage case files by alert id, with details, factors, explanation, playbook and verdicts."""
    if event_ids is None:
        top_alerts = alert_queue(spark, data_dir, releases=releases).select("event_id")
        event_ids = [*PINNED_EVENTS, *[row[0] for row in top_alerts.collect()]]
    alerts = _read_alerts(spark, data_dir, releases, event_ids)
    lookups = Lookups.read(spark, data_dir)
    return cases.build_alert_cases(
        alerts,
        event_ids,
        _read_feedback(spark, data_dir),
        lookups.playbook,
        lookups.phrases,
    )


def entity_case_file(
    spark: SparkSession,
    data_dir: str,
    entity_ids: list[str] | None = None,
    releases: str | None = None,
) -> DataFrame:
    """Build case files by entity id, with profile, risk totals, devices, recent history and risk time series."""
    if entity_ids is None:
        top_alert = alert_queue(spark, data_dir, 1, releases).select("entity_id")
        entity_ids = [*PINNED_ENTITIES, *[row[0] for row in top_alert.collect()]]
    alerts = _read_alerts(spark, data_dir, releases, entity_ids=entity_ids)
    return cases.build_entity_cases(
        alerts, entity_ids, read_input(spark, data_dir, "entity_profiles")
    )


def alert_entity_events(
    spark: SparkSession,
    data_dir: str,
    event_ids: list[str] | None = None,
    releases: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return all scored events for the given alerts' entities, building the clustered store if needed.

    ``event_ids`` defaults to the first page of the queue. The ``requested`` column flags the given alerts.
    """
    store = _open_desk_store(spark, data_dir, releases, output)
    if event_ids is None:
        event_ids = [row[0] for row in store.page().select("event_id").collect()]
    events = store.of_entities(store.owners(event_ids))
    return events.select(
        "event_id",
        F.col("event_id").isin(event_ids).alias("requested"),
        *queue.QUEUE_COLUMNS,
    )


def global_search(
    spark: SparkSession,
    data_dir: str,
    search_texts: list[str] | None = None,
    releases: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Index all entities, IP addresses and resources at ``output``, and return matches ranked by descending risk."""
    index = SearchIndex.build(
        _read_alerts(spark, data_dir, releases), resolve_output_folder(spark, output)
    )
    return index.search(SAVED_SEARCHES if search_texts is None else search_texts)


def threat_map_points(
    spark: SparkSession, data_dir: str, limit: int = 500, releases: str | None = None
) -> DataFrame:
    """Return the highest-risk alerts for the threat map, overall and per risk level."""
    return queue.get_map_points(_read_alerts(spark, data_dir, releases), limit)


def radar_contacts(
    spark: SparkSession, data_dir: str, limit: int = 26, releases: str | None = None
) -> DataFrame:
    """Return the top alerts for the threat radar, with a deterministic bearing per entity."""
    return queue.get_radar_points(_read_alerts(spark, data_dir, releases), limit)


def explanation_texts(
    spark: SparkSession, data_dir: str, releases: str | None = None
) -> DataFrame:
    """Return the explanation text and playbook entry for every alert with stored attributions."""
    alerts = (
        _read_alerts(spark, data_dir, releases)
        .filter(F.col("top_features_json") != "[]")
        .drop(*queue.ADVICE_COLUMNS)
    )
    decoded = with_decoded_factors(alerts).filter(F.size("top_features") > 0)
    explained = with_explanation(
        decoded, read_input(spark, data_dir, "feature_phrases")
    )
    enriched = with_playbook(explained, read_input(spark, data_dir, "attack_playbook"))
    return enriched.select("event_id", "explanation", *PLAYBOOK_COLUMNS)


def global_feature_importance(
    spark: SparkSession, data_dir: str, limit: int = 15, releases: str | None = None
) -> DataFrame:
    """Rank features by their total contribution to alerts, using the stored attributions."""
    return compute_feature_importance(_read_alerts(spark, data_dir, releases), limit)


def entity_risk_ranking(
    spark: SparkSession, data_dir: str, limit: int = 200, releases: str | None = None
) -> DataFrame:
    """Return the top entities by maximum risk score."""
    return entities.get_top_risk_entities(
        _read_alerts(spark, data_dir, releases), limit=limit
    )


def entity_search(
    spark: SparkSession,
    data_dir: str,
    search: str = "Relay|^SVC-.*broker",
    limit: int = 200,
    releases: str | None = None,
) -> DataFrame:
    """Return the highest-risk entities whose id matches a case-insensitive regular expression."""
    return entities.get_top_risk_entities(
        _read_alerts(spark, data_dir, releases), search, limit
    ).drop("peak_level")


def entity_overview(
    spark: SparkSession,
    data_dir: str,
    entity_id: str | None = None,
    releases: str | None = None,
) -> DataFrame:
    """Summarize the registered profile and risk totals of one or all entities."""
    profiles = _filter_by_ids(
        read_input(spark, data_dir, "entity_profiles"), entity_id=entity_id
    )
    return entities.build_entity_summaries(
        _read_alerts(spark, data_dir, releases, entity_ids=_as_id_list(entity_id)),
        profiles,
    )


def entity_recent_history(
    spark: SparkSession,
    data_dir: str,
    limit: int = 200,
    entity_id: str | None = None,
    releases: str | None = None,
) -> DataFrame:
    """Return the latest scored events for one or all entities."""
    return entities.get_recent_history(
        _read_alerts(spark, data_dir, releases, entity_ids=_as_id_list(entity_id)),
        limit,
    )


def entity_devices(
    spark: SparkSession,
    data_dir: str,
    entity_id: str | None = None,
    releases: str | None = None,
) -> DataFrame:
    """Return the distinct (device, operating system) pairs for one or all entities, in order of first use."""
    return entities.get_entity_devices(
        _read_alerts(spark, data_dir, releases, entity_ids=_as_id_list(entity_id))
    )


def entity_risk_timeline(
    spark: SparkSession,
    data_dir: str,
    entity_id: str | None = None,
    releases: str | None = None,
) -> DataFrame:
    """Return the full time series of risk and anomaly scores for one or all entities."""
    return entities.build_risk_series(
        _read_alerts(spark, data_dir, releases, entity_ids=_as_id_list(entity_id))
    )


def record_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate verdict submissions, and append the valid ones to the feedback table with sequential ids."""
    store = FeedbackStore(resolve_output_folder(spark, output))
    store.seed(_read_feedback(spark, data_dir))
    store.record(read_input(spark, data_dir, "feedback_requests"))
    return store.feedback.read()


def feedback_history(
    spark: SparkSession, data_dir: str, event_id: str | None = None
) -> DataFrame:
    """Return the verdict history for one or all alerts, newest first."""
    return verdicts.history(_read_feedback(spark, data_dir, event_id=event_id))


def alerts_with_latest_verdict(
    spark: SparkSession, data_dir: str, releases: str | None = None
) -> DataFrame:
    """Return every flagged alert with its latest verdict, which is null for unreviewed alerts."""
    enriched = verdicts.with_latest_verdict(
        _read_alerts(spark, data_dir, releases), _read_feedback(spark, data_dir)
    )
    alert_columns = [
        "event_id",
        "entity_id",
        "risk_score",
        "risk_level",
        "predicted_attack_type",
    ]
    return enriched.select(
        *alert_columns, "n_verdicts", "verdict", "analyst", "created_at", "disputed"
    )


def verdict_precision(
    spark: SparkSession, data_dir: str, releases: str | None = None
) -> DataFrame:
    """Compute precision per attack type and risk level from analyst verdicts."""
    return verdicts.compute_precision_by_type(
        _read_alerts(spark, data_dir, releases), _read_feedback(spark, data_dir)
    )


def score_adhoc_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ad-hoc events, and score them with the cold-start rule for entities without history."""
    requests = read_input(spark, data_dir, "score_requests")
    catalog = read_input(spark, data_dir, "resource_catalog")
    return score_cold_start_requests(requests, catalog).drop("received_at")
