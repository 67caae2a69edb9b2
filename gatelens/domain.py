"""Constants shared by all jobs: attack classes, risk levels, verdicts and feature names."""

SEED = 42

NORMAL = "normal"

# Class labels, in the order of the classifier's output probabilities.
CLASSES = (
    NORMAL,
    "brute_force",
    "credential_stuffing",
    "impossible_travel",
    "device_spoofing",
    "lateral_movement",
    "low_and_slow_exfiltration",
    "insider_drift",
)

# Minimum score for each risk level, from highest to lowest.
LEVEL_THRESHOLDS = {"Critical": 85, "High": 65, "Medium": 40, "Low": 0}
LEVELS = tuple(LEVEL_THRESHOLDS)
LOW = "Low"
SERIOUS_LEVELS = ("Critical", "High")

# Verdicts an analyst can assign to an alert.
VERDICTS = ("true_positive", "false_positive", "ignore", "needs_investigation")

# Behavioural features, in model input order.
FEATURES = (
    "hour_of_login",
    "is_weekend",
    "off_hours",
    "geo_distance_from_prev_km",
    "geo_velocity_kmh",
    "time_since_last_login_s",
    "session_duration_deviation",
    "failed_login_count_1h",
    "device_novelty",
    "resource_novelty",
    "authentication_change",
    "unique_resource_count",
    "login_freq_24h",
    "sensitive_resource_flag",
    "sensitive_hits_7d",
    "command_entropy",
    "device_trust_score",
    "ip_reputation_score",
    "behavior_deviation_score",
    "cold_start",
    "login_failed",
)
