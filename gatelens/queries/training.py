"""Queries that train anomaly detectors and classifiers on the access log and score events with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.alerts.attribution import (
    compute_classifier_factors,
    get_top_risk_candidates,
    explode_factors,
    get_top_risk_events,
    with_decoded_factors,
)
from gatelens.alerts.explanations import PLAYBOOK_COLUMNS
from gatelens.functions.labels import true_class
from gatelens.models.autoencoders import EMBEDDING_COLUMNS
from gatelens.models.baseline import ENSEMBLE, BaselineKind, BaselineSpec
from gatelens.models.boosting import ITERATIONS
from gatelens.models.classifier import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    ClassifierKind,
    ClassifierSpec,
)
from gatelens.models.forest import TREES
from gatelens.models.training_data import TEST, TRAIN, class_balance, with_split
from gatelens.plans import stages
from gatelens.plans.detection import DetectionRun, Lookups, Releases
from gatelens.plans.serving import SavedModels, backtest
from gatelens.plans.updates import ReleaseUpdates
from gatelens.queries.shared import SCORE_COLUMNS, in_last_week, labelled_features
from gatelens.sources.files import Folder
from gatelens.sources.inputs import read_input
from gatelens.sources.scratch import materialize, resolve_output_folder, scratch_scope
from gatelens.sources.tables import Table


def _embedding() -> Column:
    return F.array(*EMBEDDING_COLUMNS).alias("embedding")


def _baseline_scores(
    spark: SparkSession,
    data_dir: str,
    folder: Folder,
    spec: BaselineSpec = BaselineSpec(),
) -> DataFrame:
    with scratch_scope():
        return stages.train_baseline(
            labelled_features(spark, data_dir),
            folder / "scored",
            folder / "baseline",
            spec,
        )


def _autoencoder_scores(
    spark: SparkSession, data_dir: str, output: str | None, kind: str
) -> DataFrame:
    scored_df = _baseline_scores(
        spark,
        data_dir,
        resolve_output_folder(spark, output),
        BaselineSpec(kind, isolation_forest=False),
    )
    return scored_df.select(
        "event_id", "label", "reconstruction_error", "anomaly_score", _embedding()
    )


def _predictions(
    spark: SparkSession, data_dir: str, output: str | None, spec: ClassifierSpec
) -> DataFrame:
    folder = resolve_output_folder(spark, output)
    scored_df = _baseline_scores(spark, data_dir, folder)
    locations = [folder / name for name in ("predictions", "classifier", "metrics")]
    return stages.train_classifier(scored_df, *locations, spec, sides=(TRAIN, TEST))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the labelled log and the balanced class weights."""
    return class_balance(read_input(spark, data_dir, "access_events"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled events 75/25 into training and test sets, stratified by class."""
    labelled_df = read_input(spark, data_dir, "access_events").filter(
        F.col("attack_type").isNotNull()
    )
    return with_split(labelled_df.select("event_id", true_class().alias("true_class")))


def train_baseline_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an autoencoder and an isolation forest on normal behaviour, and score every event."""
    return _baseline_scores(
        spark, data_dir, resolve_output_folder(spark, output)
    ).select(
        "event_id",
        "entity_id",
        "label",
        "reconstruction_error",
        "isolation_score",
        "anomaly_score",
        _embedding(),
    )


def linear_autoencoder_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every event by its sequence's reconstruction error under a 16-component PCA of normal sequences."""
    return _autoencoder_scores(spark, data_dir, output, "linear")


def dense_autoencoder_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every event with a multi-layer autoencoder trained on all normal sequences."""
    return _autoencoder_scores(spark, data_dir, output, "dense")


def recurrent_autoencoder_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every event with an LSTM autoencoder trained on all normal sequences."""
    return _autoencoder_scores(spark, data_dir, output, "recurrent")


def isolation_forest_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every event's sequence with an isolation forest trained on normal traffic."""
    scored_df = _baseline_scores(
        spark,
        data_dir,
        resolve_output_folder(spark, output),
        BaselineSpec(autoencoder=None),
    )
    return scored_df.select("event_id", "label", "isolation_score")


def train_attack_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None, trees: int = TREES
) -> DataFrame:
    """Train the eight-class random forest and evaluate it on a 25% holdout set."""
    return _predictions(spark, data_dir, output, ClassifierSpec(trees=trees))


def boosted_attack_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: int = ITERATIONS,
) -> DataFrame:
    """Train the eight-class boosted tree classifier and evaluate it on a 25% holdout set."""
    return _predictions(spark, data_dir, output, ClassifierSpec(BOOSTED_TREES, trees))


@scratch_scope()
def shapley_attributions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: int = ITERATIONS,
) -> DataFrame:
    """Return the top four features by Shapley value for each of the boosted classifier's 600 highest-risk alerts."""
    folder = resolve_output_folder(spark, output)
    scored_df = _baseline_scores(spark, data_dir, folder)
    training_df = stages.training_events(scored_df)
    classifier = stages.fit_classifier(
        scored_df,
        training_df,
        folder / "classifier",
        ClassifierSpec(BOOSTED_TREES, trees),
    )
    top_risk_df = materialize(
        get_top_risk_events(
            stages.classify_and_score(get_top_risk_candidates(scored_df), classifier)
        )
    )
    alert_columns = ["entity_id", "predicted_attack_type", "risk_score", "risk_level"]
    factors_df = compute_classifier_factors(top_risk_df, {}, classifier).join(
        top_risk_df, "event_id"
    )
    shapley_value = F.map_from_arrays(F.lit(list(classifier.inputs)), "contributions")[
        F.col("feature")
    ]
    return Table(folder / "attributions").replace(
        explode_factors(factors_df, "contributions", *alert_columns).select(
            "event_id",
            *alert_columns,
            "position",
            "feature",
            shapley_value.alias("shapley_value"),
            "contribution_pct",
            "direction",
        )
    )


@scratch_scope()
def score_and_explain_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, trees: int = TREES
) -> DataFrame:
    """Compute a risk score for every event with a saved classifier, and explain the 600 highest-risk events."""
    folder = resolve_output_folder(spark, output)
    lookups = Lookups.read(spark, data_dir)
    scored_df = _baseline_scores(spark, data_dir, folder)
    stages.fit_classifier(
        scored_df,
        stages.training_events(scored_df),
        folder / "classifier",
        ClassifierSpec(trees=trees),
    )
    alerts_df = stages.raise_alerts(
        scored_df,
        folder / "classifier",
        lookups.playbook,
        lookups.phrases,
        folder / "alerts",
    )
    return with_decoded_factors(alerts_df).select(
        "event_id",
        "entity_id",
        "event_ts",
        "anomaly_score",
        "predicted_attack_type",
        "prediction_confidence",
        "attack_probability",
        "risk_score",
        "risk_level",
        "top_features",
        "explanation",
        *PLAYBOOK_COLUMNS,
    )


def detect_threats_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_kind: BaselineKind = ENSEMBLE,
    classifier_kind: ClassifierKind = RANDOM_FOREST,
) -> DataFrame:
    """Build the ranked alert queue from the raw log and incoming lines. A rerun with the same ``output`` resumes."""
    run = DetectionRun(resolve_output_folder(spark, output))
    events_df = read_input(spark, data_dir, "access_events")
    lines_df = read_input(spark, data_dir, "event_lines")
    model_specs = BaselineSpec.of_kind(baseline_kind), ClassifierSpec(classifier_kind)
    run.execute(events_df, Lookups.read(spark, data_dir), lines_df, *model_specs)
    return run.queue().select(
        "event_id",
        "entity_id",
        "event_ts",
        "label",
        "predicted_attack_type",
        "risk_score",
        "risk_level",
        "queue_position",
        "explanation",
    )


def retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_kind: BaselineKind = ENSEMBLE,
    classifier_kind: ClassifierKind = RANDOM_FOREST,
    trees: int | None = None,
) -> DataFrame:
    """Retrain both models, rescore the log and publish them as one release. Return its dashboard data."""
    events_df = read_input(spark, data_dir, "access_events")
    lookups = Lookups.read(spark, data_dir)
    model_specs = BaselineSpec.of_kind(baseline_kind), ClassifierSpec(
        classifier_kind, trees
    )
    release = Releases(resolve_output_folder(spark, output)).retrain(
        events_df, lookups, *model_specs
    )
    metrics = (
        release.metrics.read().select("overall_accuracy", "macro_f1").first().asDict()
    )
    output_columns = [
        "event_id",
        "entity_id",
        "event_ts",
        "label",
        *SCORE_COLUMNS,
        "explanation",
        "recommended_response",
    ]
    metric_columns = [F.lit(value).alias(name) for name, value in metrics.items()]
    return release.alerts.read().select(
        *output_columns, *release.facts(), *metric_columns
    )


def update_release_from_files(
    spark: SparkSession,
    data_dir: str,
    releases: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Score and explain new events from incoming lines with the published models, and add them to the alert queue.

    If a ``releases`` path is given, no model is trained. Otherwise, an initial release is built from the log.
    """
    location = resolve_output_folder(spark, releases)
    if releases is None:
        retrain_and_publish(spark, data_dir, location.path, trees=trees)
    updates = ReleaseUpdates(
        Releases(location).current(), Lookups.read(spark, data_dir)
    )
    updates.add_lines(read_input(spark, data_dir, "event_lines"))
    output_columns = [
        "is_new",
        "behavior_deviation_score",
        *SCORE_COLUMNS,
        "explanation",
        "queue_position",
    ]
    queue_df = updates.with_is_new(Releases(location).current().queue())
    return queue_df.select(
        "event_id", "entity_id", "event_ts", "label", *output_columns
    )


def release_analytics_report(
    spark: SparkSession,
    data_dir: str,
    releases: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Return the current release's analytics: split sizes, summary metrics, class report and confusion matrix.

    If a ``releases`` path is given, this is read-only. Otherwise, an initial release is built from the log.
    """
    location = resolve_output_folder(spark, releases)
    if releases is None:
        retrain_and_publish(spark, data_dir, location.path, trees=trees)
    return Releases(location).current().report()


@scratch_scope()
def backtest_model_choices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candidates: str = "recurrent+boosted,ensemble+forest",
    days: int = 15,
    trees: int | None = None,
) -> DataFrame:
    """Backtest baseline/classifier pairs on a holdout of the last ``days`` days to choose which to publish."""
    model_pairs = [candidate.split("+") for candidate in candidates.split(",")]
    model_specs = [
        (baseline, ClassifierSpec(classifier, trees))
        for baseline, classifier in model_pairs
    ]
    return backtest(
        labelled_features(spark, data_dir),
        model_specs,
        days,
        resolve_output_folder(spark, output),
    )


@scratch_scope()
def score_with_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None, trees: int = TREES
) -> DataFrame:
    """Train and save models on all but the last seven days, then reload them and score those days."""
    folder = resolve_output_folder(spark, output)
    features_df = labelled_features(spark, data_dir)
    is_new = in_last_week(features_df)
    SavedModels.train(
        features_df.filter(~is_new),
        folder / "models",
        classifier=ClassifierSpec(trees=trees),
    )
    scored_df = SavedModels.load(folder / "models").score(features_df, is_new)
    output_df = scored_df.select(
        "event_id", "entity_id", "event_ts", "label", *SCORE_COLUMNS
    )
    return Table(folder / "new_events").replace(output_df)
