"""DuckDB SQL equivalents of the :mod:`gatelens.queries.training` queries that do not require a model."""

from gatelens.queries.shared_sql import CLASS_LIST, LOG

CLASS_DISTRIBUTION = f"""
WITH {LOG},
counts AS (
    SELECT CASE WHEN attack_type = 'none' THEN 'normal' ELSE coalesce(attack_type, 'unlabelled') END AS true_class,
        count(*) AS n_events, count(*) FILTER (label = 'anomaly') AS n_anomalies
    FROM log GROUP BY 1),
indexed AS (SELECT *, (list_position({CLASS_LIST}, true_class) - 1)::INT AS class_index FROM counts)
SELECT true_class, class_index, n_events, n_anomalies, n_events / sum(n_events) OVER () AS share,
    CASE WHEN class_index IS NOT NULL THEN sum(n_events) FILTER (class_index IS NOT NULL) OVER ()
        / (count(class_index) OVER () * n_events) END AS class_weight
FROM indexed
"""
