"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`gatelens.queries.scoring`."""

from gatelens.alerts.risk import RISK_INPUTS
from gatelens.queries.shared_sql import (
    CLASS_LIST,
    round_half_even,
    risk_level_sql,
    percentile_rank,
    risk_score_sql,
)

PREDICTIONS = f"""
listed AS (
    SELECT *, CASE WHEN attack_type = 'none' THEN 'normal' ELSE attack_type END AS true_class,
        [p_normal, p_brute_force, p_credential_stuffing, p_impossible_travel, p_device_spoofing,
            p_lateral_movement, p_low_and_slow_exfiltration, p_insider_drift] AS p
    FROM model_outputs),
predicted AS (SELECT *, {CLASS_LIST}[list_position(p, list_max(p))] AS predicted_class FROM listed),
judged AS (SELECT * FROM predicted WHERE list_contains({CLASS_LIST}, true_class))
"""

_SCORED = f"""
{PREDICTIONS},
ranks AS (
    SELECT *, {percentile_rank("reconstruction_error")} AS reconstruction_rank,
        {percentile_rank("isolation_score")} AS isolation_rank
    FROM predicted),
inputs AS (
    SELECT *, (reconstruction_rank + isolation_rank) / 2 AS anomaly_score, 1 - p_normal AS attack_probability
    FROM ranks),
risks AS (SELECT *, {risk_score_sql()} AS risk FROM inputs),
scored AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY round(risk, 9) DESC, event_id) AS place FROM risks)
"""

CLASS_TALLIES = """
present AS (SELECT true_class AS class_name FROM judged UNION SELECT predicted_class FROM judged),
tallies AS (
    SELECT class_name, count(*) FILTER (true_class = class_name) AS support,
        count(*) FILTER (predicted_class = class_name) AS claimed,
        count(*) FILTER (true_class = class_name AND predicted_class = class_name) AS hits
    FROM present JOIN judged ON class_name IN (true_class, predicted_class) GROUP BY class_name),
report AS (
    SELECT class_name, coalesce(hits / nullif(claimed, 0), 0) AS precision,
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
    FROM tallies)
"""

REPORT_ROWS = """
SELECT * FROM report
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM report
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT FROM report
"""

_QUALITY = f"""
{PREDICTIONS},
{CLASS_TALLIES},
by_class AS (SELECT true_class, unnest({CLASS_LIST}) AS class_name, unnest(p) AS score FROM judged),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY class_name ORDER BY score)
        + (count(*) OVER (PARTITION BY class_name, score) - 1) / 2 AS mid_rank
    FROM by_class),
areas AS (
    SELECT class_name, count(*) FILTER (true_class = class_name) AS positives, count(*) - positives AS negatives,
        (sum(mid_rank) FILTER (true_class = class_name) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM ranked GROUP BY class_name)
"""

ANOMALY_RANK_ENSEMBLE = f"""
WITH {_SCORED} SELECT event_id, reconstruction_rank, isolation_rank, anomaly_score FROM scored
"""

FROZEN_ANOMALY_RANK = """
WITH marked AS (SELECT *, event_ts::DATE <= max(event_ts::DATE) OVER () - 7 AS frozen FROM model_outputs),
shares AS (
    SELECT event_id, frozen,
        count(*) FILTER (frozen) OVER (ORDER BY reconstruction_error) / nullif(count(*) FILTER (frozen) OVER (), 0)
            AS reconstruction_rank,
        count(*) FILTER (frozen) OVER (ORDER BY isolation_score) / nullif(count(*) FILTER (frozen) OVER (), 0)
            AS isolation_rank
    FROM marked)
SELECT * EXCLUDE (frozen), (reconstruction_rank + isolation_rank) / 2 AS anomaly_score FROM shares WHERE NOT frozen
"""

ANOMALY_BY_LABEL = f"""
WITH {_SCORED}
SELECT coalesce(label, 'unlabelled') AS label, count(*) AS n_events, avg(anomaly_score) AS mean_anomaly_score,
    avg(reconstruction_error) AS mean_reconstruction_error
FROM scored GROUP BY 1
"""

RISK_SCORES = f"""
WITH {_SCORED}
SELECT event_id, anomaly_score, predicted_class AS predicted_attack_type,
    {round_half_even("list_max(p)", 4)} AS prediction_confidence, {round_half_even("attack_probability", 4)} AS attack_probability,
    {round_half_even("risk", 1)} AS risk_score, {risk_level_sql("risk")} AS risk_level
FROM scored
"""

TOP_RISK_PLAYBOOK = f"""
WITH {_SCORED}
SELECT event_id, predicted_class AS predicted_attack_type, {round_half_even("risk", 1)} AS risk_score,
    CASE WHEN place <= 600 THEN place END AS triage_rank,
    coalesce(mitre_tactic, '-') AS mitre_tactic, coalesce(mitre_technique, '-') AS mitre_technique,
    CASE WHEN place <= 600 THEN coalesce(recommended_response, 'Review manually.') ELSE '' END AS recommended_response
FROM scored LEFT JOIN attack_playbook AS book ON book.attack_type = predicted_class AND place <= 600
"""

_RESETS = " UNION ALL ".join(
    f"""SELECT event_id, {position} AS input_place, '{name}' AS feature,
        risk - {risk_score_sql(**{name: f"(SELECT median({name}::DOUBLE) FROM scored)"})} AS fall
    FROM scored WHERE place <= 600""" for position, name in enumerate(RISK_INPUTS)
)

RISK_FACTOR_ATTRIBUTION = f"""
WITH {_SCORED}, resets AS ({_RESETS})
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY round(abs(fall), 8) DESC, input_place) AS position,
    feature, round(100 * abs(fall) / (sum(abs(fall)) OVER (PARTITION BY event_id) + 1e-9), 1) AS contribution_pct,
    CASE WHEN fall > 1e-9 THEN 'increases risk' ELSE 'decreases risk' END AS direction
FROM resets QUALIFY position <= 4
"""

RISK_BAND_PRECISION = f"""
WITH {_SCORED},
bands AS (
    SELECT height, risk_level, count(event_id) AS n_events, count(*) FILTER (label = 'anomaly') AS attacks,
        count(*) FILTER (label = 'normal') AS normals
    FROM (VALUES (4, 'Critical'), (3, 'High'), (2, 'Medium'), (1, 'Low')) AS levels(height, risk_level)
    LEFT JOIN scored ON risk_level = {risk_level_sql("risk")} GROUP BY ALL)
SELECT risk_level, n_events, attacks, normals, coalesce(attacks / nullif(attacks + normals, 0), 0) AS precision,
    coalesce(sum(attacks) OVER w / nullif(sum(attacks + normals) OVER w, 0), 0) AS cumulative_precision,
    coalesce(sum(attacks) OVER w / nullif(sum(attacks) OVER (), 0), 0) AS cumulative_recall
FROM bands WINDOW w AS (ORDER BY height DESC)
"""

CONFUSION_MATRIX = f"""
WITH {_QUALITY},
pairs AS (
    SELECT class_name AS true_class, unnest((SELECT list(class_name) FROM present)) AS predicted_class FROM present),
cells AS (
    SELECT true_class, predicted_class, count(event_id) AS n_events
    FROM pairs LEFT JOIN judged USING (true_class, predicted_class) GROUP BY ALL)
SELECT *, n_events / max(n_events) OVER () AS intensity FROM cells
"""

PER_CLASS_REPORT = f"WITH {_QUALITY} {REPORT_ROWS}"

ROC_AUC_BY_CLASS = f"WITH {_QUALITY} SELECT * FROM areas"

ROC_CURVE_POINTS = f"""
WITH {PREDICTIONS},
points AS (
    SELECT DISTINCT dense_rank() OVER w AS position, 1 - p_normal AS threshold,
        count(*) FILTER (true_class <> 'normal') OVER w AS true_positives,
        count(*) FILTER (true_class = 'normal') OVER w AS false_positives
    FROM judged WINDOW w AS (ORDER BY p_normal))
SELECT *, coalesce(true_positives / nullif(max(true_positives) OVER (), 0), 0) AS true_positive_rate,
    coalesce(false_positives / nullif(max(false_positives) OVER (), 0), 0) AS false_positive_rate
FROM points
"""

TUNE_ALARM_THRESHOLD = f"""
WITH {PREDICTIONS},
new AS (SELECT * FROM listed WHERE event_ts::DATE > (SELECT max(event_ts)::DATE - 7 FROM listed)),
cuts AS (
    SELECT p_normal, count(*) FILTER (true_class <> 'normal') OVER w AS caught, count(*) OVER w AS alarmed
    FROM judged ANTI JOIN new USING (event_id) WINDOW w AS (ORDER BY p_normal)),
chosen AS (SELECT first(p_normal ORDER BY caught DESC, p_normal) AS cut FROM cuts WHERE 1000 * caught >= 747 * alarmed)
SELECT event_id, entity_id, 1 - p_normal AS attack_probability, 1 - cut AS threshold,
    coalesce(p_normal <= cut, false) AS alarm,
    CASE WHEN alarm THEN {CLASS_LIST}[1 + list_position(p[2:], list_max(p[2:]))] ELSE 'normal' END AS alarm_class
FROM new, chosen
"""

CLASSIFIER_METRICS = f"""
WITH {_QUALITY}
SELECT count(*) AS n_test, avg((true_class = predicted_class)::INT) AS overall_accuracy,
    (SELECT avg(f1) FROM report) AS macro_f1,
    (SELECT CASE WHEN count(roc_auc) = count(*) THEN avg(roc_auc) END FROM areas JOIN present USING (class_name))
        AS roc_auc_macro_ovr,
    coalesce(avg((true_class <> 'normal')::INT) FILTER (predicted_class <> 'normal'), 0) AS attack_precision,
    coalesce(avg((predicted_class <> 'normal')::INT) FILTER (true_class <> 'normal'), 0) AS attack_recall,
    coalesce(2 * attack_precision * attack_recall / nullif(attack_precision + attack_recall, 0), 0) AS attack_f1,
    coalesce(avg((predicted_class <> 'normal')::INT) FILTER (true_class = 'normal'), 0) AS false_positive_rate
FROM judged
"""
