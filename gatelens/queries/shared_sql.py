"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL is meant for validating results on small datasets. It follows each definition as directly as
possible, using self-joins for pairwise definitions, and shares no code with the Spark implementation.
"""

LOG = "log AS (SELECT DISTINCT * FROM access_events)"

BY_TIME = "PARTITION BY entity_id ORDER BY event_ts, event_id"

IS_SENSITIVE = "resource_accessed IN (SELECT resource_name FROM resource_catalog WHERE is_sensitive)"

CLASS_LIST = """['normal', 'brute_force', 'credential_stuffing', 'impossible_travel', 'device_spoofing',
    'lateral_movement', 'low_and_slow_exfiltration', 'insider_drift']"""

TOP_FEATURES = """from_json(
    CASE WHEN try(json_type(top_features_json)) = 'ARRAY' THEN top_features_json ELSE '[]' END,
    '[{"feature": "VARCHAR", "contribution_pct": "DOUBLE", "direction": "VARCHAR"}]')"""


def round_half_even(value: str, decimals: int) -> str:
    """Return SQL that rounds a double half to even, using its shortest decimal representation."""
    scaled = f"(CAST(CAST({value} AS VARCHAR) AS DECIMAL(33, 20)) * {10**decimals})"
    return f"(CAST(round({scaled}) - CASE WHEN {scaled} % 2 = 0.5 THEN 1 ELSE 0 END AS DOUBLE) / {10**decimals})"


def exact_mean(column: str, decimals: int = 1) -> str:
    """Return a SQL aggregate for the mean of values with one decimal place, rounded half to even."""
    total = f"sum(CAST(round({column} * 10) AS BIGINT)) * {10 ** (decimals - 1)}"
    return f"(round_even({total} / count({column}), 0) / {10**decimals})"


def risk_level_sql(score: str) -> str:
    """Return SQL that maps a score to its risk level."""
    return f"""CASE WHEN {score} >= 85 THEN 'Critical' WHEN {score} >= 65 THEN 'High'
        WHEN {score} >= 40 THEN 'Medium' ELSE 'Low' END"""


def percentile_rank(column: str) -> str:
    """Return SQL for the ascending rank, with ties averaged, divided by the row count."""
    return f"((rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2) / count(*) OVER ())"


def tokens(commands: str) -> str:
    """Return SQL that splits a ``|``-delimited string into a list of commands."""
    return (
        f"(CASE WHEN {commands} <> '' THEN string_split({commands}, '|') ELSE [] END)"
    )


def entropy(column: str) -> str:
    """Return SQL for the Shannon entropy, in bits, of the list in ``column``."""
    counts = f"list_transform(list_distinct({column}), lambda t: len(list_filter({column}, lambda u: u = t)))"
    return f"coalesce(list_sum(list_transform({counts}, lambda n: n / len({column}) * log2(len({column}) / n))), 0)"


def risk_score_sql(**overrides: str) -> str:
    """Return SQL for the unrounded risk score; ``overrides`` can replace any of its ten input columns."""

    def col(name: str) -> str:
        return f"CAST({overrides.get(name, name)} AS DOUBLE)"

    return f"""(100 * pow(greatest(0, least(100,
        35 * {col("anomaly_score")} + 20 * {col("attack_probability")}
        + 0.15 * least(100, {col("geo_velocity_kmh")} / 9)
        + 0.1 * (least(100, 60 * {col("authentication_change")} + 8 * least({col("failed_login_count_1h")}, 5))
            + least(100, 70 * {col("device_novelty")} + 30 * (1 - {col("device_trust_score")}))
            + least(100, 40 * {col("cold_start")} + 30 * {col("resource_novelty")}
                + 30 * {col("sensitive_resource_flag")})))) / 100, 0.65))"""


def has_key(key: str) -> str:
    """Return SQL that checks whether ``body`` is a JSON object with the given top-level key."""
    return f"coalesce(list_contains(try(json_keys(body)), '{key}'), false)"


def body_text(key: str) -> str:
    """Return SQL that extracts a top-level string field from ``body``, or null if missing or not a string."""
    return f"(CASE WHEN try(json_type(body, '$.{key}')) = 'VARCHAR' THEN try(json_extract_string(body, '$.{key}')) END)"
