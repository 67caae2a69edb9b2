"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`gatelens.queries.detection`."""

from gatelens.queries.features_sql import FEATURE_TABLE, STEPS
from gatelens.queries.scoring_sql import CLASS_TALLIES, REPORT_ROWS
from gatelens.queries.shared_sql import (
    BY_TIME,
    CLASS_LIST,
    IS_SENSITIVE,
    LOG,
    round_half_even,
    risk_level_sql,
    percentile_rank,
    risk_score_sql,
)


def _runs(source: str, keys: str, seconds: int) -> str:
    """Build SQL that sessionizes ``source`` by ``keys``, starting a new ``run`` after a gap longer than ``seconds``."""
    window_spec = f"PARTITION BY {keys} ORDER BY event_ts, event_id"
    return f"""
    SELECT *, count(*) FILTER (opens) OVER ({window_spec}) AS run
    FROM (SELECT *, event_ts > lag(event_ts) OVER ({window_spec}) + INTERVAL {seconds} SECOND AS opens FROM {source})"""


def _non_decreasing_spans_sql(
    source: str, date_col: str, days: int, min_periods: int
) -> str:
    """Build SQL selecting dates whose trailing window has a non-decreasing series of ``min_periods`` or more counts."""
    return f"""
    SELECT * FROM (
        SELECT now.entity_id, now.{date_col}, list(past.n ORDER BY past.{date_col}) AS series
        FROM {source} AS now JOIN {source} AS past
            ON past.entity_id = now.entity_id AND past.{date_col} > now.{date_col} - {days} AND past.{date_col} <= now.{date_col}
        GROUP BY ALL)
    WHERE len(series) >= {min_periods} AND len(list_filter(series, lambda n, i: n > series[i + 1])) = 0"""


_TALLIES = """min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS attempts,
    count(*) FILTER (login_status = 'failed') AS failures"""

_FINDINGS = f"""
pair_runs AS ({_runs("log WHERE source_ip IS NOT NULL", "entity_id, source_ip", 20)}),
brute_force AS (
    SELECT entity_id, source_ip, {_TALLIES},
        last(login_status ORDER BY event_ts, event_id) IS NOT DISTINCT FROM 'success' AS ended_in_success,
        list(event_id) AS ids
    FROM pair_runs GROUP BY entity_id, source_ip, run HAVING attempts >= 8 AND failures > attempts / 2),
address_runs AS ({_runs("log WHERE source_ip IS NOT NULL", "source_ip", 8)}),
stuffing AS (
    SELECT source_ip, {_TALLIES}, count(DISTINCT entity_id) AS targeted_entities,
        count(DISTINCT entity_id) FILTER (login_status = 'success') AS breached_entities, list(event_id) AS ids
    FROM address_runs GROUP BY source_ip, run HAVING targeted_entities >= 15 AND failures > attempts / 2),
travel AS (
    SELECT event_id, entity_id, event_ts, previous_event_id, from_city, city AS to_city, km AS distance_km,
        seconds / 60 AS gap_minutes
    FROM steps WHERE km > 4000 AND seconds <= 5400),
hardware AS (
    SELECT *, row_number() OVER ({BY_TIME}) AS place,
        count(DISTINCT device_id) OVER history AS known_devices, count(DISTINCT device_id) OVER ({BY_TIME}) AS devices,
        count(DISTINCT operating_system) OVER history AS known_systems,
        count(DISTINCT operating_system) OVER ({BY_TIME}) AS systems
    FROM log WINDOW history AS ({BY_TIME} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
spoofing AS (
    SELECT event_id, entity_id, event_ts, device_id, operating_system, source_ip, known_devices, known_systems
    FROM hardware WHERE place > 1 AND devices > known_devices AND systems > known_systems),
touches AS (
    SELECT *, date_trunc('week', event_ts)::DATE AS week_start FROM log
    QUALIFY row_number() OVER (PARTITION BY entity_id, resource_accessed ORDER BY event_ts, event_id) = 1),
touch_runs AS ({_runs("touches", "entity_id", 900)}),
movement AS (
    SELECT entity_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_resources,
        list(resource_accessed ORDER BY event_ts, event_id) AS resources, list(event_id) AS ids
    FROM touch_runs GROUP BY entity_id, run HAVING n_resources >= 5),
hits AS (SELECT *, event_ts::DATE AS hit_date FROM log WHERE hour(event_ts) NOT BETWEEN 5 AND 22 AND {IS_SENSITIVE}),
nights AS (SELECT entity_id, hit_date, count(*) AS n FROM hits GROUP BY ALL),
trickle AS ({_non_decreasing_spans_sql("nights", "hit_date", 10, 4)}),
growth AS (
    SELECT entity_id, week_start, count(*) AS n FROM touches GROUP BY entity_id, week_start
    QUALIFY week_start > min(week_start) OVER (PARTITION BY entity_id)),
drift AS ({_non_decreasing_spans_sql("growth", "week_start", 42, 3)}),
matched AS (
    SELECT event_id, entity_id, list_filter([
        CASE WHEN event_id IN (SELECT unnest(ids) FROM brute_force) THEN 'brute_force' END,
        CASE WHEN event_id IN (SELECT unnest(ids) FROM stuffing) THEN 'credential_stuffing' END,
        CASE WHEN event_id IN (SELECT event_id FROM travel) THEN 'impossible_travel' END,
        CASE WHEN event_id IN (SELECT event_id FROM spoofing) THEN 'device_spoofing' END,
        CASE WHEN event_id IN (SELECT unnest(ids) FROM movement) THEN 'lateral_movement' END,
        CASE WHEN event_id IN (SELECT event_id FROM hits JOIN trickle USING (entity_id, hit_date))
            THEN 'low_and_slow_exfiltration' END,
        CASE WHEN event_id IN (SELECT event_id FROM touches JOIN drift USING (entity_id, week_start))
            THEN 'insider_drift' END], lambda name: name IS NOT NULL) AS matched_rules
    FROM log),
classes AS (SELECT event_id, entity_id, coalesce(matched_rules[1], 'normal') AS rule_class, matched_rules FROM matched)
"""

_WITH_FINDINGS = f"WITH {LOG}, {STEPS}, {_FINDINGS}"

DETECT_BRUTE_FORCE = f"{_WITH_FINDINGS} SELECT * EXCLUDE (ids) FROM brute_force"

DETECT_CREDENTIAL_STUFFING = f"{_WITH_FINDINGS} SELECT * EXCLUDE (ids) FROM stuffing"

DETECT_SLOW_CREDENTIAL_STUFFING = f"""
WITH {LOG}
SELECT now.event_id, now.entity_id, now.source_ip, now.event_ts, count(*) AS attempts,
    count(*) FILTER (past.login_status = 'failed') AS failures, count(DISTINCT past.entity_id) AS targeted_entities,
    targeted_entities >= 15 AND failures > attempts / 2 AS suspected
FROM log AS now JOIN log AS past ON past.source_ip = now.source_ip
    AND past.event_ts >= now.event_ts - INTERVAL 24 HOUR
    AND (past.event_ts, past.event_id) <= (now.event_ts, now.event_id)
GROUP BY now.event_id, now.entity_id, now.source_ip, now.event_ts
"""

GUESSING_EPISODES = f"""{_WITH_FINDINGS},
members AS (
    SELECT 'brute_force' AS rule_class, entity_id AS target, start_ts AS run, unnest(ids) AS event_id FROM brute_force
    UNION ALL SELECT 'credential_stuffing', NULL, start_ts, unnest(ids) FROM stuffing)
SELECT rule_class, first(event_id ORDER BY event_ts, event_id) AS first_event_id, source_ip, target AS entity_id,
    {_TALLIES}, count(DISTINCT log.entity_id) AS targeted_entities,
    count(DISTINCT log.entity_id) FILTER (login_status = 'success') AS breached_entities
FROM members JOIN log USING (event_id) GROUP BY rule_class, source_ip, target, run
"""

DETECT_IMPOSSIBLE_TRAVEL = f"{_WITH_FINDINGS} SELECT * FROM travel"

DETECT_DEVICE_SPOOFING = f"{_WITH_FINDINGS} SELECT * FROM spoofing"

DETECT_LATERAL_MOVEMENT = f"{_WITH_FINDINGS} SELECT * EXCLUDE (ids) FROM movement"

DETECT_LOW_AND_SLOW = f"""{_WITH_FINDINGS}
SELECT entity_id, hit_date, len(series)::INT AS hit_days, series AS daily_hits, list_sum(series)::BIGINT AS total_hits
FROM trickle
"""

DETECT_INSIDER_DRIFT = f"""{_WITH_FINDINGS}
SELECT entity_id, week_start, len(series)::INT AS growth_weeks, series AS weekly_new,
    list_sum(series)::BIGINT AS new_resources
FROM drift
"""

RULE_CLASSES = f"{_WITH_FINDINGS} SELECT * FROM classes"

RULE_CLASS_REPORT = f"""{_WITH_FINDINGS},
judged AS (
    SELECT CASE WHEN attack_type = 'none' THEN 'normal' ELSE attack_type END AS true_class,
        rule_class AS predicted_class
    FROM log JOIN classes USING (event_id) WHERE list_contains({CLASS_LIST}, true_class)),
{CLASS_TALLIES} {REPORT_ROWS}
"""

RULE_BASED_ALERTS = f"""
WITH {FEATURE_TABLE}, {_FINDINGS},
inputs AS (
    SELECT *, (rule_class <> 'normal')::DOUBLE AS attack_probability,
        {percentile_rank("behavior_deviation_score")} AS anomaly_score
    FROM features JOIN classes USING (event_id, entity_id)),
risks AS (SELECT *, {risk_score_sql()} AS risk FROM inputs)
SELECT event_id, entity_id, event_ts, rule_class AS predicted_attack_type, attack_probability, anomaly_score,
    {round_half_even("risk", 1)} AS risk_score, {risk_level_sql("risk")} AS risk_level
FROM risks
"""

BREACHED_ACCOUNT_ACTIVITY = f"""{_WITH_FINDINGS},
breaches AS (
    SELECT event_id, entity_id, source_ip, event_ts, rule_class AS via FROM log JOIN classes USING (event_id, entity_id)
    WHERE login_status = 'success' AND rule_class IN ('brute_force', 'credential_stuffing'))
SELECT breach.*, count(later.event_id) AS later_events, count(DISTINCT resource_accessed) AS later_resources,
    count(*) FILTER (sensitive) AS later_sensitive
FROM breaches AS breach LEFT JOIN (SELECT *, {IS_SENSITIVE} AS sensitive FROM log) AS later
    ON later.entity_id = breach.entity_id AND later.event_ts > breach.event_ts
        AND later.event_ts <= breach.event_ts + INTERVAL 24 HOUR
GROUP BY ALL
"""

LINKED_ALERT_CAMPAIGNS = """
WITH RECURSIVE serious AS (
    SELECT entity_id, source_ip FROM alert_archive WHERE risk_level IN ('High', 'Critical') AND source_ip IS NOT NULL),
used AS (SELECT DISTINCT * FROM serious),
reach AS (
    SELECT entity_id, entity_id AS other FROM used
    UNION
    SELECT reach.entity_id, far.entity_id
    FROM reach JOIN used AS near ON near.entity_id = other JOIN used AS far ON far.source_ip = near.source_ip),
members AS (SELECT entity_id, min(other) AS campaign_id FROM reach GROUP BY entity_id),
totals AS (
    SELECT campaign_id, count(DISTINCT entity_id) AS campaign_entities, count(DISTINCT source_ip) AS campaign_ips,
        count(*) AS campaign_alerts
    FROM members JOIN serious USING (entity_id) GROUP BY campaign_id)
SELECT * FROM members JOIN totals USING (campaign_id)
"""


def _most_frequent_values_sql(column: str) -> str:
    return f"""coalesce((SELECT list({column} ORDER BY n DESC, {column})
        FROM (SELECT {column}, count(*) AS n FROM normal AS own
            WHERE own.entity_id = normal.entity_id AND {column} IS NOT NULL GROUP BY {column})), [])"""


MINE_ENTITY_PROFILES = f"""
WITH {LOG}, normal AS (SELECT * FROM log WHERE label = 'normal')
SELECT entity_id, count(*) AS n_events,
    {_most_frequent_values_sql("city")}[:2] AS home_cities, {_most_frequent_values_sql("source_ip")}[:2] AS ip_pool,
    {_most_frequent_values_sql("device_id")}[:3] AS usual_devices, {_most_frequent_values_sql("resource_accessed")}[:5] AS typical_resources,
    {_most_frequent_values_sql("authentication_method")}[1] AS preferred_auth, {_most_frequent_values_sql("browser")}[1] AS preferred_browser,
    {_most_frequent_values_sql("protocol")}[1] AS preferred_protocol,
    list_sort(list(hour(event_ts)))[ceil(n_events / 20)::BIGINT]::INT AS active_from,
    list_sort(list(hour(event_ts)))[ceil(19 * n_events / 20)::BIGINT]::INT AS active_to,
    n_events / (max(event_ts)::DATE - min(event_ts)::DATE + 1) AS logins_per_day,
    avg(session_duration) AS session_mean, stddev_pop(session_duration) AS session_sd
FROM normal GROUP BY entity_id
"""

PROFILE_DEPARTURES = f"""
WITH {LOG},
judged AS (
    SELECT event_id, entity_id, event_ts,
        coalesce(NOT list_contains(home_cities, city), false) AS foreign_city,
        coalesce(NOT list_contains(known_device_ids, device_id), false) AS unknown_device,
        coalesce(NOT list_contains(typical_resources, resource_accessed), false) AS unusual_resource,
        CASE WHEN len(active_hours) IS DISTINCT FROM 2 OR list_count(active_hours) <> 2 THEN false
            WHEN active_hours[1] < active_hours[2]
                THEN hour(event_ts) < active_hours[1] OR hour(event_ts) >= active_hours[2]
            ELSE hour(event_ts) < active_hours[1] AND hour(event_ts) >= active_hours[2] END AS outside_hours
    FROM log JOIN entity_profiles USING (entity_id))
SELECT * FROM judged WHERE foreign_city OR unknown_device OR unusual_resource OR outside_hours
"""

WATCHLIST_COUNTRY_ACCESS = f"""
WITH {LOG}, sized AS (SELECT *, count(*) OVER (PARTITION BY entity_id) AS of_entity FROM log)
SELECT entity_id, country, count(*) AS n_events, count(*) FILTER (login_status = 'failed') AS failures,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts, n_events / max(of_entity) AS share_of_entity
FROM sized JOIN country_watchlist USING (country) GROUP BY entity_id, country
"""
