"""DuckDB reference SQL for the final output of the streaming jobs in :mod:`gatelens.queries.streams`."""

from gatelens.queries.desk_sql import ANSWERS, VALID_SUBMISSIONS
from gatelens.queries.detection_sql import GUESSING_EPISODES
from gatelens.queries.features_sql import BUILD_FEATURE_TABLE
from gatelens.queries.ingest_sql import CHECKED_LINES
from gatelens.queries.shared_sql import LOG, exact_mean

STREAM_EVENT_INGEST = f"WITH {CHECKED_LINES} SELECT * FROM incoming"

STREAM_CAUSAL_FEATURES = BUILD_FEATURE_TABLE

STREAM_ALERT_FEED = """
SELECT event_id, event_ts, entity_id, risk_score, risk_level, predicted_attack_type, city, country
FROM alert_archive WHERE risk_level <> 'Low'
"""

STREAM_HOURLY_TIMELINE = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS total_events,
    count(*) FILTER (risk_level <> 'Low') AS alerts,
    count(*) FILTER (risk_level IN ('High', 'Critical')) AS live_threats,
    {exact_mean("risk_score")} AS avg_risk
FROM alert_archive GROUP BY hour_start
"""

STREAM_FAILED_LOGIN_WINDOWS = f"""
WITH {LOG},
spread AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest(range(0, 60, 5))) AS window_start FROM log)
SELECT entity_id, window_start, count(*) FILTER (login_status = 'failed') AS failures, count(*) AS attempts
FROM spread GROUP BY entity_id, window_start HAVING failures >= 5
"""

STREAM_GUESSING_EPISODES = GUESSING_EPISODES

STREAM_TRIAGE_DEADLINES = """
SELECT a.event_id, entity_id, event_ts, risk_level, count(feedback_id) AS n_verdicts,
    first(verdict ORDER BY created_at, feedback_id) AS first_verdict,
    last(verdict ORDER BY created_at, feedback_id) AS latest_verdict,
    (epoch_us(min(created_at)) - epoch_us(event_ts)) / 1e6 AS seconds_to_verdict,
    CASE WHEN min(created_at) <= event_ts + INTERVAL 24 HOUR THEN 'in_time' WHEN count(feedback_id) > 0 THEN 'late'
        WHEN (SELECT max(event_ts) FROM alert_archive) > event_ts + INTERVAL 24 HOUR THEN 'overdue'
        ELSE 'open' END AS status
FROM alert_archive AS a LEFT JOIN analyst_feedback AS f ON f.event_id = a.event_id AND created_at >= event_ts
WHERE risk_level <> 'Low' GROUP BY a.event_id, entity_id, event_ts, risk_level
"""

STREAM_LATE_EVENTS = f"""
WITH {LOG}
SELECT event_id, entity_id, event_ts, received_at,
    max(event_ts) OVER (PARTITION BY entity_id ORDER BY received_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entity_clock,
    (epoch_us(entity_clock) - epoch_us(event_ts)) / 1e6 AS behind_s
FROM log QUALIFY event_ts < entity_clock
"""

STREAM_FEEDBACK_INTAKE = f"""
WITH {VALID_SUBMISSIONS}
SELECT event_id, count(*) OVER (PARTITION BY event_id) AS n_verdicts, request_id, verdict, analyst, note, received_at
FROM valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, request_id DESC) = 1
"""

STREAM_ADHOC_SCORING = f"WITH {ANSWERS} SELECT * FROM answers"
