"""DuckDB reference SQL for the queries in :mod:`gatelens.queries.ingest`."""

from gatelens.queries.shared_sql import LOG, TOP_FEATURES

CHECKED_LINES = r"""
split AS (
    SELECT line_id, file_name, line,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%'
                THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END, '')) AS f
    FROM event_lines WHERE line <> ''),
checked AS (
    SELECT *, CASE
        WHEN len(f) <> 22 THEN 'field_count'
        WHEN list_count([f[1], f[2], f[4], f[10], f[11], f[16]]) < 6 THEN 'missing_field'
        WHEN NOT regexp_full_match(f[4], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            OR TRY_CAST(f[4] AS TIMESTAMP) IS NULL THEN 'bad_timestamp'
        WHEN len(list_filter([f[8], f[9], f[16], f[20]],
            lambda n: n IS NOT NULL AND NOT coalesce(isfinite(TRY_CAST(n AS DOUBLE)), false))) > 0 THEN 'bad_number'
        END AS reason
    FROM split WHERE f[1] IS DISTINCT FROM 'event_id'),
incoming AS (
    SELECT f[1] AS event_id, f[2] AS entity_id, f[3] AS entity_type, TRY_CAST(f[4] AS TIMESTAMP) AS event_ts,
        f[5] AS source_ip, f[6] AS country, f[7] AS city, TRY_CAST(f[8] AS DOUBLE) AS latitude,
        TRY_CAST(f[9] AS DOUBLE) AS longitude, f[10] AS resource_accessed, f[11] AS authentication_method,
        f[12] AS device_id, f[13] AS device_fingerprint, f[14] AS operating_system, f[15] AS browser,
        TRY_CAST(f[16] AS DOUBLE) AS session_duration, f[17] AS command_sequence, f[18] AS protocol,
        f[19] AS login_status, TRY_CAST(f[20] AS DOUBLE) AS ip_reputation_sim, f[21] AS label,
        f[22] AS attack_type, line_id
    FROM checked WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY f[1]))
"""

INGEST_EVENT_FILES = f"WITH {CHECKED_LINES} SELECT * EXCLUDE (line_id) FROM incoming"

REJECTED_EVENT_LINES = f"""
WITH {CHECKED_LINES} SELECT line_id, file_name, line, reason FROM checked WHERE reason IS NOT NULL
"""

MERGE_EVENT_LINES = f"""
WITH {LOG}, {CHECKED_LINES}
SELECT * EXCLUDE (line_id),
    CASE WHEN event_id IN (SELECT event_id FROM log) THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM incoming
UNION ALL
SELECT * EXCLUDE (received_at), 'kept' FROM log WHERE event_id NOT IN (SELECT event_id FROM incoming)
"""

NUMBER_EVENTS_BY_TIME = f"""
WITH {LOG},
numbered AS (SELECT event_id, event_ts, row_number() OVER (ORDER BY event_ts, event_id) - 1 AS event_no FROM log)
SELECT *, printf('evt_%07d', event_no) AS new_event_id FROM numbered
"""

LOAD_ALERT_STORE = f"SELECT * EXCLUDE (top_features_json), {TOP_FEATURES} AS top_features FROM alert_archive"

ENTITY_PROFILE_STORE = """
SELECT * REPLACE (coalesce(home_cities, []) AS home_cities, coalesce(known_device_ids, []) AS known_device_ids,
    coalesce(typical_resources, []) AS typical_resources)
FROM entity_profiles
"""
