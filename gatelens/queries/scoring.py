"""Anomaly ranks, risk scores and evaluation metrics computed from stored model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelens.alerts.attribution import explode_factors, compute_risk_factors
from gatelens.alerts.explanations import PLAYBOOK_COLUMNS, with_triage_advice
from gatelens.alerts.risk import (
    EXACT_RISK,
    RISK_INPUTS,
    compute_precision_by_level,
    with_prediction,
    with_risk,
)
from gatelens.features.log import in_last_days
from gatelens.models import ensemble, evaluation
from gatelens.models.alarms import AlarmRule
from gatelens.operators.quantiles import sketch_quantiles
from gatelens.operators.ranks import FROZEN_LAYOUT
from gatelens.queries.shared import in_last_week
from gatelens.sources.inputs import read_input
from gatelens.sources.scratch import materialize, resolve_output_folder, scratch_scope
from gatelens.sources.tables import Table, CommitLog

_RANK_ROW = ("event_id", *ensemble.RANKS, "anomaly_score")


def _read_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.from_model_outputs(read_input(spark, data_dir, "model_outputs"))


def _risk_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.with_anomaly_score(
        with_prediction(_read_model_outputs(spark, data_dir))
    )


def anomaly_rank_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both detectors' exact percentile ranks over the full batch, and their mean."""
    return ensemble.with_anomaly_score(
        read_input(spark, data_dir, "model_outputs")
    ).select(*_RANK_ROW)


def approx_anomaly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble anomaly score from approximate ranks, for batches too large to sort."""
    return ensemble.with_approximate_anomaly_score(
        read_input(spark, data_dir, "model_outputs")
    ).select(*_RANK_ROW)


def frozen_anomaly_rank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the last seven days' scores against a reference distribution fitted and saved from earlier scores."""
    outputs = read_input(spark, data_dir, "model_outputs")
    is_recent = in_last_week(outputs)
    table = Table(resolve_output_folder(spark, output), layout=FROZEN_LAYOUT)
    with scratch_scope():
        score_scale = table.replace(
            ensemble.fit_score_scale(outputs.filter(~is_recent))
        )
    return ensemble.frozen_anomaly_scores(outputs.filter(is_recent), score_scale)


def anomaly_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean anomaly score per label to check separation between attacks and normal traffic."""
    return ensemble.separation_by_label(
        ensemble.with_anomaly_score(read_input(spark, data_dir, "model_outputs"))
    )


def approx_input_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 98th percentile of each stored risk input and raw score."""
    outputs = read_input(spark, data_dir, "model_outputs")
    input_cols = [
        name
        for name in (*RISK_INPUTS, *ensemble.RANKS.values())
        if name in outputs.columns
    ]
    sketches = sketch_quantiles(outputs, input_cols, [0.5, 0.98], accuracy=4000)
    return sketches.selectExpr(
        "measure AS feature",
        "n AS n_events",
        "quantiles[0] AS median",
        "quantiles[1] AS p98",
    )


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's predicted class, risk score (0 to 100) and risk level."""
    return with_risk(_risk_inputs(spark, data_dir)).select(
        "event_id",
        "anomaly_score",
        "predicted_attack_type",
        "prediction_confidence",
        "attack_probability",
        "risk_score",
        "risk_level",
    )


def top_risk_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the MITRE tactic, technique and recommended response to the 600 riskiest events; others get defaults."""
    output_cols = ["event_id", "predicted_attack_type", "risk_score"]
    scored = materialize(
        with_risk(_risk_inputs(spark, data_dir)).select(*output_cols, EXACT_RISK)
    )
    enriched = with_triage_advice(
        scored, read_input(spark, data_dir, "attack_playbook")
    )
    return enriched.select(*output_cols, "triage_rank", *PLAYBOOK_COLUMNS)


def risk_factor_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four inputs that most change each of the top 600 risk scores when replaced by their median."""
    return explode_factors(
        compute_risk_factors(
            materialize(_risk_inputs(spark, data_dir).select("event_id", *RISK_INPUTS))
        )
    )


def risk_band_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attack counts and precision per risk level, plus precision and recall at or above that level."""
    return compute_precision_by_level(with_risk(_risk_inputs(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out events by true and predicted attack class."""
    return evaluation.confusion_cells(_read_model_outputs(spark, data_dir))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, with their macro and weighted averages."""
    return evaluation.class_report(_read_model_outputs(spark, data_dir))


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each class."""
    return evaluation.auc_by_class(_read_model_outputs(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the attack-vs-normal ROC curve, for choosing an alarm threshold."""
    return evaluation.roc_curve(_read_model_outputs(spark, data_dir))


def tune_alarm_threshold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_precision: float = 0.747,
    days: int = 7,
) -> DataFrame:
    """Tune the alarm threshold on earlier events for maximum recall at ``min_precision``; apply it to recent days.

    The rule is saved to ``output``, alongside a ``quality.json`` with metrics for the tuning and recent events.
    """
    outputs = _read_model_outputs(spark, data_dir)
    commit_log = CommitLog(resolve_output_folder(spark, output))
    is_recent = in_last_days(outputs, days)
    tuning_df = outputs.filter(~is_recent)
    recent_df = outputs.filter(is_recent)
    with commit_log.commit() as commit_dir:
        rule = AlarmRule.tune(tuning_df, min_precision)
        rule.save(commit_dir)
        commit_dir.write_json(
            "quality.json",
            {"tuning": rule.quality(tuning_df), "new": rule.quality(recent_df)},
        )
    alarms = AlarmRule.load(commit_log.latest()).apply(recent_df)
    return alarms.select(
        "event_id",
        "entity_id",
        "attack_probability",
        "threshold",
        "alarm",
        "alarm_class",
    )


def classifier_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the classifier's full report as a single JSON document and return its summary metrics."""
    report = Table(resolve_output_folder(spark, output), "json").replace(
        evaluation.metrics_document(_read_model_outputs(spark, data_dir))
    )
    return report.select(*evaluation.summary_metrics())
