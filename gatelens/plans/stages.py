"""The four pipeline stages that turn an access log into explained alerts.

Each stage saves its models first, writes its table last, and returns a scan of that table. A stage
is therefore complete if and only if its table exists.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.alerts.attribution import (
    MAX_EXPLAINED_EVENTS,
    compute_classifier_factors,
    get_top_risk_candidates,
    compute_input_medians,
    get_top_risk_events,
)
from gatelens.alerts.explanations import (
    EXPLANATION_DEFAULTS,
    join_explanations,
    with_explanation,
    with_playbook,
)
from gatelens.alerts.risk import (
    DEFAULT_WEIGHTS,
    EXACT_RISK,
    RiskWeights,
    with_prediction,
    with_risk,
)
from gatelens.domain import CLASSES
from gatelens.features.behaviour import with_features
from gatelens.features.bundles import ROW, SequenceBatches
from gatelens.features.scaling import Scaler
from gatelens.features.sequences import is_normal
from gatelens.functions.labels import argmax_class, true_class
from gatelens.models.baseline import Baseline, BaselineSpec
from gatelens.models.classifier import Classifier, ClassifierSpec
from gatelens.models.ensemble import RANKS, separation_by_label, with_anomaly_score
from gatelens.models.evaluation import metrics_document
from gatelens.models.training_data import INPUTS, TEST, TRAIN, with_split
from gatelens.operators.slices import Slices
from gatelens.sources.files import Folder
from gatelens.sources.layouts import COMPACT_CODEC, Layout
from gatelens.sources.scratch import cached, materialize, scratch_scope
from gatelens.sources.tables import Table, CommitLog

log = logging.getLogger(__name__)

SEPARATION_REPORT = "anomaly_by_label.json"

SCORED_LAYOUT = Layout(codec=COMPACT_CODEC)
ALERT_LAYOUT = Layout(day_of="event_ts")


def build_features(
    events: DataFrame, catalog: DataFrame, output: Folder, slices: Slices | None = None
) -> DataFrame:
    """Write each distinct event with its raw columns and its 21 features."""
    with scratch_scope():
        return Table(output).replace(with_features(events, catalog, slices))


def train_baseline(
    features: DataFrame,
    output: Folder,
    model: Folder,
    spec: BaselineSpec = BaselineSpec(),
) -> DataFrame:
    """Fit a baseline of normal behaviour, save it to ``model``, and write every event with its scores and embedding.

    Events are shuffled once. Only the raw scores are ranked and joined back, and the embedding is computed
    during the write. The mean anomaly score per label is logged and saved with the table.
    """
    scaler = Scaler.fit(features)
    batches = SequenceBatches.of(features, scaler)
    with scratch_scope(), cached(batches.rows):
        baseline = Baseline.fit(
            batches, scaler, features.filter(is_normal()).count(), spec
        )
        with CommitLog(model).commit() as folder:
            baseline.save(folder)
        ranked = with_anomaly_score(
            materialize(baseline.raw_scores(batches), codec=COMPACT_CODEC), ROW
        ).drop(*RANKS)
        scored = baseline.with_embedding(batches, ranked)
        return Table(output, layout=SCORED_LAYOUT).replace(
            scored, annotate=_report_separation
        )


def _report_separation(scored: DataFrame, folder: Folder) -> None:
    report = [row.asDict() for row in sorted(separation_by_label(scored).collect())]
    folder.write_json(f"_{SEPARATION_REPORT}", report)
    for row in report:
        log.info(
            "label %(label)s: %(n_events)d events, mean anomaly score %(mean_anomaly_score).4f",
            row,
        )


def _select_labelled(scored: DataFrame, *columns: str) -> DataFrame:
    labelled = scored.select("event_id", true_class().alias("true_class"), *columns)
    return labelled.filter(F.col("true_class").isin(*CLASSES))


def training_events(scored: DataFrame) -> DataFrame:
    """Return ``event_id`` and ``true_class`` for the training split. The split depends only on these columns."""
    return materialize(
        with_split(_select_labelled(scored))
        .filter(F.col("split") == TRAIN)
        .drop("split")
    )


@scratch_scope()
def fit_classifier(
    scored: DataFrame,
    training: DataFrame,
    model: Folder,
    spec: ClassifierSpec = ClassifierSpec(),
) -> Classifier:
    """Fit a classifier on the :func:`training_events` of ``scored`` and save it to ``model``."""
    classifier = Classifier.fit(training, spec, source=scored)
    with CommitLog(model).commit() as folder:
        classifier.save(folder)
    return classifier


def train_classifier(
    scored: DataFrame,
    output: Folder,
    model: Folder,
    metrics: Folder,
    spec: ClassifierSpec = ClassifierSpec(),
    sides: Sequence[str] = (TEST,),
) -> DataFrame:
    """Train and save a classifier, then write its held-out metrics and its predictions for the splits in ``sides``."""
    with scratch_scope():
        train_df = training_events(scored)
        split_col = F.col("split")
        classifier = fit_classifier(scored, train_df, model, spec)
        predicted = argmax_class(F.col("probabilities"), classifier.classes).alias(
            "predicted_attack_type"
        )
        # Score before splitting so that the input columns are not shuffled.
        predictions = classifier.with_probabilities(
            _select_labelled(scored, *INPUTS)
        ).drop(*INPUTS)
        predictions = with_split(predictions).filter(split_col.isin(*sides))
        predictions = materialize(
            predictions.select(
                "event_id", "true_class", "split", predicted, "probabilities"
            )
        )
        metrics_df = metrics_document(
            predictions.filter(split_col == TEST), spec.kind, train_df.count()
        )
        Table(metrics, "json").replace(metrics_df)
        return Table(output).replace(predictions)


def classify_and_score(
    scored: DataFrame, classifier: Classifier, weights: RiskWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add the predicted class, its probabilities, and the risk score and level."""
    predictions = with_prediction(
        classifier.with_probabilities(scored), classifier.classes
    )
    return with_risk(predictions, weights).drop("probabilities")


def explain(
    alerts: DataFrame,
    classifier: Classifier,
    medians: Mapping[str, float],
    playbook: DataFrame,
    phrases: DataFrame,
) -> DataFrame:
    """Add ``top_features``, explanation text and playbook advice to stored rows that have the classifier's inputs."""
    factors = compute_classifier_factors(alerts, medians, classifier).select(
        "event_id", "top_features"
    )
    return with_playbook(
        with_explanation(alerts.join(factors, "event_id"), phrases), playbook
    )


def with_explanations(
    risk_df: DataFrame,
    classifier: Classifier,
    medians: Mapping[str, float],
    playbook: DataFrame,
    phrases: DataFrame,
    explained: int = MAX_EXPLAINED_EVENTS,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add explanations to the highest-risk rows from :func:`classify_and_score`, and defaults to the rest.

    ``risk_df`` is scanned twice unless ``among`` provides a subset known to contain the highest-risk rows.
    """
    top_risk_df = materialize(
        get_top_risk_events(risk_df if among is None else among, explained)
    )
    expl = explain(top_risk_df, classifier, medians, playbook, phrases)
    expl = expl.withColumn("top_features_json", F.to_json("top_features")).select(
        "event_id", *EXPLANATION_DEFAULTS
    )
    return join_explanations(risk_df, materialize(expl)).drop(EXACT_RISK)


def raise_alerts(
    scored: DataFrame,
    model: Folder,
    playbook: DataFrame,
    phrases: DataFrame,
    output: Folder,
    explained: int = MAX_EXPLAINED_EVENTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score every event with the classifier saved at ``model``, explain the highest-risk ones, and write the result."""
    classifier = Classifier.load(CommitLog(model).latest())
    with scratch_scope():
        risk_df = classify_and_score(scored, classifier, weights)
        medians = compute_input_medians(scored, classifier)
        candidates = classify_and_score(
            get_top_risk_candidates(scored, explained, weights), classifier, weights
        )
        alerts = with_explanations(
            risk_df, classifier, medians, playbook, phrases, explained, candidates
        )
        return Table(output, layout=ALERT_LAYOUT).replace(alerts)
