"""DuckDB reference SQL for the queries in :mod:`gatelens.queries.features`."""

from gatelens.domain import FEATURES
from gatelens.queries.shared_sql import (
    BY_TIME,
    IS_SENSITIVE,
    LOG,
    entropy,
    round_half_even,
    tokens,
)

STEPS = f"""
previous AS (
    SELECT *, lag(event_id) OVER w AS previous_event_id, lag(city) OVER w AS from_city,
        lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon,
        (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w)) / 1e6 AS seconds
    FROM log WINDOW w AS ({BY_TIME})),
steps AS (
    SELECT *, 2 * 6371 * asin(sqrt(pow(sin(radians(latitude - from_lat) / 2), 2)
        + cos(radians(from_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - from_lon) / 2), 2))) AS km
    FROM previous)
"""

FEATURE_TABLE = f"""
{LOG}, {STEPS},
marked AS (
    SELECT *, ({IS_SENSITIVE})::INT AS sensitive, {tokens("command_sequence")} AS commands,
        row_number() OVER ({BY_TIME}) AS place,
        (row_number() OVER (PARTITION BY entity_id, device_id ORDER BY event_ts, event_id) = 1)::INT AS new_device,
        (row_number() OVER (PARTITION BY entity_id, resource_accessed ORDER BY event_ts, event_id) = 1)::INT
            AS new_resource,
        row_number() OVER (PARTITION BY entity_id, authentication_method ORDER BY event_ts, event_id) = 1
            AS new_method
    FROM steps),
pasts AS (
    SELECT *,
        coalesce(sum(new_device) OVER history, 0)::BIGINT AS devices,
        coalesce(sum(new_resource) OVER history, 0)::BIGINT AS resources,
        coalesce(list(session_duration) OVER ({BY_TIME} ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), []) AS durations,
        coalesce(list(event_ts) FILTER (login_status = 'failed')
            OVER ({BY_TIME} ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING), []) AS failure_times,
        coalesce(list(event_ts) OVER ({BY_TIME} ROWS BETWEEN 500 PRECEDING AND 1 PRECEDING), []) AS login_times,
        (SELECT count(*) FROM marked AS h WHERE h.entity_id = e.entity_id AND h.place < e.place
            AND h.sensitive = 1 AND h.event_ts >= e.event_ts - INTERVAL 7 DAY) AS sensitive_before
    FROM marked AS e WINDOW history AS ({BY_TIME} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
unrounded AS (
    SELECT * EXCLUDE (durations, failure_times, login_times), len(durations) AS baseline_size,
        coalesce(km / greatest(seconds / 3600, 1e-6), 0) AS speed,
        CASE WHEN len(durations) < 3 THEN 0
            WHEN list_min(durations) = list_max(durations) THEN abs(session_duration - durations[1]) / 1e-6
            ELSE abs(session_duration - list_avg(durations)) / (list_stddev_pop(durations) + 1e-6) END AS deviation,
        len(list_filter(failure_times, lambda t: t >= event_ts - INTERVAL 1 HOUR)) AS failures,
        len(list_filter(login_times, lambda t: t >= event_ts - INTERVAL 24 HOUR)) AS logins,
        (new_method AND place > 1)::INT AS changed,
        0.05 * least(deviation, 5) + 0.2 * new_device + 0.15 * new_resource + 0.15 * least(speed / 900, 1)
            + 0.1 * changed + 0.03 * least(failures, 5) AS blend
    FROM pasts),
features AS MATERIALIZED (
    SELECT event_id, entity_id, event_ts, label, previous_event_id, session_duration, baseline_size,
        hour(event_ts)::INT AS hour_of_login,
        (isodow(event_ts) >= 6)::INT AS is_weekend,
        (hour(event_ts) < 6 OR hour(event_ts) >= 22)::INT AS off_hours,
        {round_half_even("coalesce(km, 0)", 2)} AS geo_distance_from_prev_km,
        {round_half_even("speed", 2)} AS geo_velocity_kmh,
        {round_half_even("coalesce(seconds, -1)", 1)} AS time_since_last_login_s,
        {round_half_even("deviation", 3)} AS session_duration_deviation,
        failures AS failed_login_count_1h,
        new_device AS device_novelty,
        new_resource AS resource_novelty,
        changed AS authentication_change,
        resources AS unique_resource_count,
        logins AS login_freq_24h,
        sensitive AS sensitive_resource_flag,
        least(sensitive_before, 200) + sensitive AS sensitive_hits_7d,
        {entropy("commands")} AS command_entropy,
        (CASE WHEN new_device = 1 THEN 0 ELSE least(1, 0.5 + 0.1 * devices) END)::DOUBLE AS device_trust_score,
        coalesce(ip_reputation_sim, 0) AS ip_reputation_score,
        {round_half_even("blend", 4)} AS behavior_deviation_score,
        (place = 1)::INT AS cold_start,
        (login_status IS NOT DISTINCT FROM 'failed')::INT AS login_failed
    FROM unrounded)
"""


def _select_from_features(columns: str) -> str:
    return f"WITH {FEATURE_TABLE} SELECT event_id, entity_id, {columns} FROM features"


def _z_scores(among: str) -> str:
    window = f"FILTER ({among}) OVER ()"
    scale = "CASE WHEN stddev_pop({0}) {1} = 0 THEN 1 ELSE stddev_pop({0}) {1} END"
    return (
        "["
        + ", ".join(
            f"({name} - avg({name}) {window}) / {scale.format(name, window)}"
            for name in FEATURES
        )
        + "]"
    )


BUILD_FEATURE_TABLE = _select_from_features("event_ts, " + ", ".join(FEATURES))

TRAVEL_SPEED = _select_from_features(
    "previous_event_id, time_since_last_login_s, geo_distance_from_prev_km, geo_velocity_kmh"
)

FIRST_SEEN_FLAGS = _select_from_features(
    "cold_start, device_novelty, resource_novelty, authentication_change, unique_resource_count, device_trust_score"
)

SESSION_DEVIATION = _select_from_features(
    "session_duration, baseline_size, session_duration_deviation"
)

ROLLING_ACTIVITY_COUNTS = _select_from_features(
    "failed_login_count_1h, login_freq_24h, sensitive_resource_flag, sensitive_hits_7d"
)

INCREMENTAL_FEATURE_UPDATE = f"{BUILD_FEATURE_TABLE} WHERE event_ts::DATE = (SELECT max(event_ts)::DATE FROM log)"

REPAIR_FEATURE_STORE = f"""
WITH arrivals AS (
    SELECT *, coalesce(event_ts < max(event_ts) OVER (PARTITION BY entity_id ORDER BY received_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
    FROM (SELECT DISTINCT * FROM access_events)),
actions AS (
    SELECT event_id, CASE WHEN is_late THEN 'inserted' WHEN bool_or(is_late) OVER ({BY_TIME}) THEN 'restated'
        ELSE 'kept' END AS repair_action
    FROM arrivals),
first_stored AS (
    WITH {FEATURE_TABLE.replace(LOG, "log AS (SELECT * FROM arrivals WHERE NOT is_late)")}
    SELECT event_id, behavior_deviation_score AS previous_deviation_score FROM features)
SELECT * FROM ({BUILD_FEATURE_TABLE}) JOIN actions USING (event_id) LEFT JOIN first_stored USING (event_id)
"""

_FEATURE_VALUES = ", ".join(f"{name}::DOUBLE" for name in FEATURES)

FEATURE_DRIFT_REPORT = f"""
WITH {FEATURE_TABLE},
measured AS (
    SELECT event_ts::DATE > (SELECT max(event_ts)::DATE - 7 FROM log) AS is_new,
        unnest({list(FEATURES)}) AS feature, round(unnest([{_FEATURE_VALUES}]), 6) AS value
    FROM features),
earlier AS (SELECT feature, list(value ORDER BY value) AS ascending FROM measured WHERE NOT is_new GROUP BY feature),
deciles AS (
    SELECT feature, list_sort(list_distinct([ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)])) AS edges
    FROM earlier),
binned AS (SELECT *, len(list_filter(edges, lambda e: e < value)) AS bin FROM measured JOIN deciles USING (feature)),
counts AS (
    SELECT feature, bins.edges, bin, count(*) FILTER (NOT is_new) AS n_earlier, count(*) FILTER (is_new) AS n_new
    FROM (SELECT *, unnest(range(len(edges) + 1)) AS bin FROM deciles) AS bins LEFT JOIN binned USING (feature, bin)
    GROUP BY ALL),
shares AS (
    SELECT *, (n_earlier + 0.5) / sum(n_earlier + 0.5) OVER w AS was, (n_new + 0.5) / sum(n_new + 0.5) OVER w AS now
    FROM counts WINDOW w AS (PARTITION BY feature))
SELECT feature, edges, list(n_earlier ORDER BY bin) AS earlier_counts, list(n_new ORDER BY bin) AS new_counts,
    sum((now - was) * ln(now / was)) AS stability_index, stability_index >= 0.1 AS drifted
FROM shares GROUP BY feature, edges
"""

COMMAND_ENTROPY = f"""
WITH {LOG}, split AS (SELECT event_id, {tokens("command_sequence")} AS commands FROM log)
SELECT event_id, len(commands)::INT AS n_commands, list_unique(commands)::INT AS n_distinct,
    {entropy("commands")} AS command_entropy
FROM split
"""

ENTITY_STATE_SNAPSHOT = f"""
WITH {LOG},
aged AS (
    SELECT *, {IS_SENSITIVE} AS sensitive, max(event_ts) OVER (PARTITION BY entity_id) AS clock,
        row_number() OVER (PARTITION BY entity_id ORDER BY event_ts DESC, event_id DESC) AS back
    FROM log)
SELECT entity_id, min(event_ts) AS first_seen, max(event_ts) AS last_ts,
    max(latitude) FILTER (back = 1) AS last_latitude, max(longitude) FILTER (back = 1) AS last_longitude,
    list_sort(list_distinct(list(device_id))) AS known_devices, count(device_id) < count(*) AS saw_null_device,
    list_sort(list_distinct(list(resource_accessed))) AS known_resources,
    list_sort(list_distinct(list(authentication_method))) AS known_methods,
    list(session_duration ORDER BY back DESC) FILTER (back <= 50) AS recent_durations,
    count(*) FILTER (login_status = 'failed' AND back <= 200 AND event_ts >= clock - INTERVAL 1 HOUR)
        AS failed_last_hour,
    least(500, count(*) FILTER (event_ts >= clock - INTERVAL 24 HOUR)) AS logins_last_day,
    least(200, count(*) FILTER (sensitive AND event_ts >= clock - INTERVAL 7 DAY)) AS sensitive_last_week
FROM aged GROUP BY entity_id
"""

FEATURE_STATISTICS = f"WITH {FEATURE_TABLE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {position}::BIGINT AS position, count(*) AS n_events, avg({name}) AS mean,
        CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END AS scale,
        median({name}::DOUBLE) AS median FROM features"""
    for position, name in enumerate(FEATURES, start=1)
)

SEQUENCE_WINDOWS = f"""
WITH {FEATURE_TABLE}, scaled AS (SELECT *, {_z_scores("true")} AS z FROM features)
SELECT event_id, entity_id, list(event_id) OVER w AS member_ids,
    repeat([0::DOUBLE], 21 * (5 - count(*) OVER w)) || flatten(list(z) OVER w) AS window_values,
    label IS NOT DISTINCT FROM 'normal' AS for_training
FROM scaled WINDOW w AS ({BY_TIME} ROWS 4 PRECEDING)
"""

ZSCORE_BASELINE_ERROR = f"""
WITH {FEATURE_TABLE}, scaled AS (SELECT *, {_z_scores("label = 'normal'")} AS z FROM features)
SELECT event_id, entity_id, label,
    sum(list_sum(list_transform(z, lambda v: v * v))) OVER ({BY_TIME} ROWS 4 PRECEDING) / 105 AS baseline_error
FROM scaled
"""
