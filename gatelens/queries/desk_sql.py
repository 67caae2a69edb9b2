"""DuckDB SQL equivalents of the queries in :mod:`gatelens.queries.desk`."""

from gatelens.queries.scoring_sql import PREDICTIONS
from gatelens.queries.shared_sql import (
    BY_TIME,
    IS_SENSITIVE,
    TOP_FEATURES,
    body_text,
    entropy,
    exact_mean,
    round_half_even,
    has_key,
    risk_level_sql,
    tokens,
)

_QUEUE_ORDER = "ORDER BY risk_score DESC, event_ts DESC, event_id"
_MEAN_RISK = exact_mean("risk_score")

DASHBOARD_SUMMARY = f"""
WITH {PREDICTIONS},
dated AS (SELECT *, event_ts::DATE = max(event_ts::DATE) OVER () AS today FROM alert_archive)
SELECT count(*) AS total_events, count(DISTINCT entity_id) AS total_entities,
    count(*) FILTER (risk_level IN ('High', 'Critical')) AS live_threat_count,
    count(*) FILTER (risk_level IN ('High', 'Critical') AND today) AS today_alert_count,
    {_MEAN_RISK} AS avg_risk_score,
    (SELECT coalesce(avg((list_max(p) > p_normal)::INT), 0) FROM judged WHERE true_class <> 'normal') AS detection_rate,
    (SELECT coalesce(avg((list_max(p) > p_normal)::INT), 0) FROM judged WHERE true_class = 'normal')
        AS false_positive_rate,
    (SELECT coalesce(list({{'verdict': verdict, 'n': n}} ORDER BY verdict), [])
        FROM (SELECT verdict, count(*) AS n FROM analyst_feedback GROUP BY verdict)) AS feedback_counts
FROM dated
"""

RISK_DISTRIBUTION = """
SELECT risk_level, count(event_id) AS n_events,
    floor(1000 * n_events / greatest((SELECT count(*) FROM alert_archive), 1) + 0.5) / 10 AS share_pct
FROM (VALUES ('Critical'), ('High'), ('Medium'), ('Low')) AS levels(risk_level)
LEFT JOIN alert_archive USING (risk_level) GROUP BY risk_level
"""

TOP_ATTACK_TYPES = """
SELECT predicted_attack_type, row_number() OVER (ORDER BY count(*) DESC, predicted_attack_type) AS position,
    count(*) AS n_events
FROM alert_archive WHERE predicted_attack_type <> 'normal' GROUP BY predicted_attack_type QUALIFY position <= 7
"""

RISK_HEATMAP = f"""
WITH week AS (
    SELECT dayname(t) AS weekday, hour(t)::INT AS hour
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS hours(t)),
cells AS (
    SELECT weekday, hour, count(event_id) AS n_events, count(*) FILTER (risk_level <> 'Low') AS alert_count,
        coalesce({_MEAN_RISK}, 0) AS avg_risk
    FROM week LEFT JOIN alert_archive ON weekday = dayname(event_ts) AND hour = hour(event_ts) GROUP BY weekday, hour)
SELECT *, avg_risk / greatest(0.0001, max(avg_risk) OVER ()) AS intensity FROM cells
"""

ALERT_TIMELINE = " UNION ALL ".join(
    f"""SELECT '{granularity}' AS granularity, period_start, count(event_id) AS total_events,
        count(*) FILTER (risk_level <> 'Low') AS alerts, {_MEAN_RISK} AS avg_risk
    FROM (SELECT unnest(generate_series(date_trunc('{unit}', min(event_ts)), max(event_ts), INTERVAL 1 {unit}))
        AS period_start FROM alert_archive)
    LEFT JOIN alert_archive ON period_start = date_trunc('{unit}', event_ts) GROUP BY period_start"""
    for granularity, unit in (("D", "day"), ("H", "hour"))
)


def _queue(condition: str, first: int, last: int) -> str:
    return f"""
SELECT event_id, row_number() OVER ({_QUEUE_ORDER}) AS position, count(*) OVER () AS total, entity_id, entity_type,
    event_ts, source_ip, country, city, resource_accessed, risk_score, risk_level, predicted_attack_type,
    prediction_confidence, attack_probability, login_status
FROM alert_archive WHERE {condition} QUALIFY position BETWEEN {first} AND {last}
"""


ALERT_QUEUE = _queue("risk_level <> 'Low'", 1, 100)

ALERT_QUEUE_FILTERED = _queue(
    "risk_level = 'High' AND predicted_attack_type = 'brute_force' AND risk_score >= 67",
    first=6,
    last=55,
)

ALERT_QUEUE_PAGES = f"""
SELECT event_id, risk_level, risk_score, row_number() OVER ({_QUEUE_ORDER}) AS position, (position + 49) // 50 AS page,
    row_number() OVER (PARTITION BY risk_level {_QUEUE_ORDER}) AS level_position,
    (level_position + 49) // 50 AS level_page
FROM alert_archive WHERE risk_level <> 'Low'
"""

BROWSE_ALERT_QUEUE = f"""
SELECT (position + 49) // 50 AS page, * EXCLUDE (total) REPLACE ((position - 1) % 50 + 1 AS position),
    concat_ws('/', risk_score, epoch_us(event_ts), event_id) AS cursor
FROM ({_queue("risk_level <> 'Low'", 1, 150)})
"""

ALERT_ENTITY_EVENTS = f"""
WITH page AS ({_queue("risk_level <> 'Low'", 1, 50)})
SELECT event_id, event_id IN (SELECT event_id FROM page) AS requested, entity_id, entity_type, event_ts, source_ip,
    country, city, resource_accessed, risk_score, risk_level, predicted_attack_type, prediction_confidence,
    attack_probability, login_status
FROM alert_archive SEMI JOIN page USING (entity_id)
"""

GLOBAL_SEARCH = """
WITH texts AS (SELECT unnest(['Ledger', '^198[.]51[.]', 'DB8:', 'ÉLMUX|root_', 'q3', '[^ -~]']) AS search_text),
uses AS (
    SELECT *, unnest(['entity_id', 'source_ip', 'resource_accessed']) AS field,
        unnest([entity_id, source_ip, resource_accessed]) AS value
    FROM alert_archive)
SELECT search_text, field, value,
    row_number() OVER (PARTITION BY search_text ORDER BY max(risk_score) DESC, field, value) AS position,
    count(*) AS n_events, count(*) FILTER (risk_level <> 'Low') AS n_alerts, count(DISTINCT entity_id) AS n_entities,
    max(risk_score) AS max_risk, max(event_ts) AS last_seen
FROM texts JOIN uses ON regexp_matches(lower(value), lower(search_text)) GROUP BY search_text, field, value
"""

ALERT_DETAIL = f"""
SELECT event_id, entity_id IS NOT NULL AS found, entity_id, entity_type, event_ts, source_ip, country, city, latitude,
    longitude, resource_accessed, authentication_method, device_id, operating_system, session_duration, login_status,
    risk_score, risk_level, predicted_attack_type, prediction_confidence, anomaly_score, reconstruction_error,
    CASE WHEN found THEN {TOP_FEATURES} END AS top_features
FROM (SELECT DISTINCT event_id FROM analyst_feedback) LEFT JOIN alert_archive USING (event_id)
"""

THREAT_MAP_POINTS = """
SELECT map_filter, event_id, row_number() OVER (PARTITION BY map_filter ORDER BY risk_score DESC, event_id) AS position,
    entity_id, city, country, latitude, longitude, risk_score, risk_level, predicted_attack_type, event_ts
FROM (SELECT *, unnest(['All', risk_level]) AS map_filter FROM alert_archive WHERE risk_level <> 'Low')
QUALIFY position <= 500
"""

RADAR_CONTACTS = f"""
WITH spelled AS (
    SELECT *, list_transform(string_split(coalesce(nullif(entity_id, ''), nullif(event_id, ''), 'x'), ''),
        lambda letter: unicode(letter)::BIGINT) AS points
    FROM alert_archive WHERE risk_level <> 'Low'),
coded AS (
    SELECT *, flatten(list_transform(points, lambda c: CASE WHEN c < 65536 THEN [c]
        ELSE [55296 + (c - 65536) // 1024, 56320 + c % 1024] END)) AS units
    FROM spelled)
SELECT event_id, row_number() OVER ({_QUEUE_ORDER}) AS position, entity_id, risk_score, risk_level,
    (list_reduce(units, lambda h, c: (31 * h + c) % 4294967296) % 360)::INT AS bearing_deg,
    148 * (0.14 + 0.8 * (1 - risk_score / 100)) AS radius,
    (CASE risk_level WHEN 'Critical' THEN 5.5 WHEN 'High' THEN 4.5 ELSE 3.5 END)::DOUBLE AS blip_size
FROM coded QUALIFY position <= 26
"""

_ENTRIES = f"""
decoded AS (SELECT *, {TOP_FEATURES} AS factors FROM alert_archive),
entries AS (SELECT event_id, generate_subscripts(factors, 1) AS place, unnest(factors, recursive := true) FROM decoded)
"""

EXPLANATION_TEXTS = f"""
WITH {_ENTRIES},
worded AS (
    SELECT event_id, array_to_string(list(coalesce(phrase, feature) ORDER BY place)[:4], '; ') AS reasons
    FROM entries LEFT JOIN feature_phrases USING (feature) WHERE direction = 'increases risk' GROUP BY event_id),
described AS (
    SELECT *,
        lower(risk_level) || ' risk, resembling ' || replace(predicted_attack_type, '_', ' ') || ' activity' AS what
    FROM decoded LEFT JOIN worded USING (event_id) WHERE len(factors) > 0)
SELECT event_id,
    CASE WHEN predicted_attack_type = 'normal' AND risk_level = 'Low'
            THEN 'This event is consistent with the entity''s established behavioral baseline.'
        WHEN reasons IS NULL THEN 'This event is flagged as ' || what || ' based on overall behavioral deviation.'
        ELSE 'This login is considered ' || what || ', because of: ' || reasons || '.' END AS explanation,
    coalesce(mitre_tactic, '-') AS mitre_tactic, coalesce(mitre_technique, '-') AS mitre_technique,
    coalesce(recommended_response, 'Review manually.') AS recommended_response
FROM described LEFT JOIN attack_playbook ON attack_type = predicted_attack_type
"""

GLOBAL_FEATURE_IMPORTANCE = f"""
WITH {_ENTRIES},
means AS (
    SELECT feature, {exact_mean("contribution_pct", 2)} AS avg_contribution_pct, count(*) AS n_alerts
    FROM entries GROUP BY feature)
SELECT feature, row_number() OVER (ORDER BY avg_contribution_pct::DECIMAL(9, 2) * n_alerts DESC, feature) AS position,
    avg_contribution_pct, n_alerts
FROM means QUALIFY position <= 15
"""

_ENTITY_TOTALS = f"""
totals AS (
    SELECT entity_id, first(entity_type ORDER BY event_ts, event_id) FILTER (entity_type IS NOT NULL) AS known_type,
        first(entity_type ORDER BY event_ts, event_id) AS first_type, count(*) AS n_events,
        count(*) FILTER (risk_level <> 'Low') AS n_alerts, max(risk_score) AS max_risk, {_MEAN_RISK} AS avg_risk
    FROM alert_archive GROUP BY entity_id)
"""

_RANKED_ENTITY = """entity_id, row_number() OVER (ORDER BY max_risk DESC, entity_id) AS position,
    known_type AS entity_type, n_events, n_alerts, max_risk, avg_risk"""

ENTITY_RISK_RANKING = f"""
WITH {_ENTITY_TOTALS} SELECT {_RANKED_ENTITY}, {risk_level_sql("max_risk")} AS peak_level FROM totals QUALIFY position <= 200
"""

ENTITY_SEARCH = f"""
WITH {_ENTITY_TOTALS} SELECT {_RANKED_ENTITY} FROM totals
WHERE regexp_matches(lower(entity_id), 'relay|^svc-.*broker') QUALIFY position <= 200
"""

ENTITY_OVERVIEW = f"""
WITH {_ENTITY_TOTALS}
SELECT totals.entity_id, profile.entity_id IS NOT NULL AS has_profile, coalesce(entity_type, first_type) AS entity_type,
    coalesce(home_cities, []) AS home_cities, coalesce(typical_resources, []) AS typical_resources,
    coalesce(known_device_ids, []) AS known_device_ids, n_events AS total_events, n_alerts AS total_alerts,
    max_risk AS max_risk_score, avg_risk AS avg_risk_score
FROM totals LEFT JOIN entity_profiles AS profile ON profile.entity_id = totals.entity_id
"""

ENTITY_RECENT_HISTORY = """
SELECT event_id, entity_id,
    (row_number() OVER (PARTITION BY entity_id ORDER BY event_ts DESC, event_id DESC))::INT AS recency,
    event_ts, source_ip, country, city, latitude, longitude, resource_accessed, device_id, operating_system,
    risk_score, risk_level, predicted_attack_type, login_status
FROM alert_archive QUALIFY recency <= 200
"""

ENTITY_DEVICES = f"""
WITH firsts AS (
    SELECT * FROM alert_archive
    QUALIFY row_number() OVER (PARTITION BY entity_id, device_id, operating_system ORDER BY event_ts, event_id) = 1)
SELECT entity_id, row_number() OVER ({BY_TIME}) AS position, device_id, operating_system, event_ts AS first_seen,
    event_id AS first_event_id
FROM firsts
"""

ENTITY_RISK_TIMELINE = f"""
SELECT entity_id, row_number() OVER ({BY_TIME}) AS position, event_id, event_ts, risk_score, anomaly_score
FROM alert_archive
"""

VALID_SUBMISSIONS = f"""
submitted AS (
    SELECT request_id, {body_text("event_id")} AS event_id, {body_text("verdict")} AS verdict,
        CASE WHEN {has_key("analyst")} THEN {body_text("analyst")} ELSE 'anonymous' END AS analyst,
        CASE WHEN {has_key("note")} THEN {body_text("note")} ELSE '' END AS note, received_at
    FROM feedback_requests),
valid AS (
    SELECT * FROM submitted
    WHERE event_id <> '' AND verdict IN ('true_positive', 'false_positive', 'ignore', 'needs_investigation'))
"""

RECORD_FEEDBACK = f"""
WITH {VALID_SUBMISSIONS}
SELECT feedback_id, NULL::BIGINT AS request_id, event_id, verdict, analyst, note, created_at FROM analyst_feedback
UNION ALL
SELECT (SELECT coalesce(max(feedback_id), 0) FROM analyst_feedback)
    + row_number() OVER (ORDER BY received_at, request_id), * FROM valid
"""

FEEDBACK_HISTORY = """
SELECT feedback_id, event_id,
    row_number() OVER (PARTITION BY event_id ORDER BY created_at DESC, feedback_id DESC) AS recency,
    count(*) OVER (PARTITION BY event_id) AS n_verdicts, verdict, analyst, note, created_at
FROM analyst_feedback
"""

ALERTS_WITH_LATEST_VERDICT = f"""
SELECT event_id, entity_id, risk_score, risk_level, predicted_attack_type, coalesce(n_verdicts, 0) AS n_verdicts,
    verdict, analyst, created_at,
    event_id IN (SELECT event_id FROM analyst_feedback WHERE verdict = 'true_positive')
        AND event_id IN (SELECT event_id FROM analyst_feedback WHERE verdict = 'false_positive') AS disputed
FROM alert_archive LEFT JOIN ({FEEDBACK_HISTORY} QUALIFY recency = 1) USING (event_id) WHERE risk_level <> 'Low'
"""

VERDICT_PRECISION = f"""
SELECT predicted_attack_type, risk_level, count(*) AS n_alerts, count(*) FILTER (n_verdicts > 0) AS reviewed,
    count(*) FILTER (verdict = 'true_positive') AS true_positives,
    count(*) FILTER (verdict = 'false_positive') AS false_positives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision
FROM ({ALERTS_WITH_LATEST_VERDICT}) GROUP BY predicted_attack_type, risk_level
"""

_REQUIRED_KEYS = (
    "entity_id",
    "resource_accessed",
    "authentication_method",
    "session_duration",
)
_MISSING = " || ".join(
    f"(CASE WHEN {has_key(key)} THEN [] ELSE ['{key}'] END)" for key in _REQUIRED_KEYS
)

ANSWERS = f"""
asked AS (
    SELECT request_id, received_at, {_MISSING} AS missing_fields, {body_text("entity_id")} AS entity_id,
        {body_text("resource_accessed")} AS resource_accessed, {tokens(body_text("command_sequence"))} AS commands
    FROM score_requests),
signals AS (
    SELECT *, coalesce({IS_SENSITIVE}, false)::DOUBLE AS s, (hour(received_at) NOT BETWEEN 6 AND 21)::DOUBLE AS o,
        {entropy("commands")} AS h
    FROM asked WHERE len(missing_fields) = 0),
unrounded AS (
    SELECT *, least(1, 0.3 + 0.3 * s + 0.2 * o + 0.1 * h / 3) AS anomaly,
        least(100, 130 * pow(0.5 * anomaly + 0.3 * s + 0.2 * o, 0.65)) AS risk
    FROM signals),
answers AS (
    SELECT request_id, received_at, entity_id, {round_half_even("anomaly", 3)} AS anomaly_score,
        {round_half_even("risk", 1)} AS risk_score, {risk_level_sql("risk")} AS risk_level
    FROM unrounded)
"""

SCORE_ADHOC_REQUESTS = f"""
WITH {ANSWERS}
SELECT request_id, missing_fields, answers.entity_id, anomaly_score, risk_score, risk_level
FROM asked LEFT JOIN answers USING (request_id)
"""
