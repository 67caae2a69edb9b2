"""Behavioural analytics for login and access logs, on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from gatelens.alerts.attribution import MAX_EXPLAINED_EVENTS
from gatelens.desk.entities import get_top_risk_entities
from gatelens.desk.queue import AlertFilter, get_queue_page
from gatelens.desk.search import SearchIndex
from gatelens.models.autoencoders import PASSES
from gatelens.models.baseline import ENSEMBLE, BaselineKind, BaselineSpec
from gatelens.models.classifier import (
    RANDOM_FOREST,
    ROWS_PER_CLASS,
    ClassifierKind,
    ClassifierSpec,
)
from gatelens.plans import stages
from gatelens.plans.detection import DetectionRun, Lookups, Releases
from gatelens.plans.event_store import EventStore
from gatelens.plans.feature_store import FeatureStore
from gatelens.plans.serving import SavedModels
from gatelens.plans.updates import ReleaseUpdates
from gatelens.queries import (
    desk,
    detection,
    features,
    ingest,
    scoring,
    streams,
    training,
)
from gatelens.session import local_settings, open_session
from gatelens.sources import schemas
from gatelens.sources.event_lines import read_log_files
from gatelens.sources.files import Folder
from gatelens.sources.inputs import read_input
from gatelens.sources.tables import Table, read_rows
from gatelens.streaming import intake, monitors, windows
from gatelens.streaming.episodes import GuessingEpisodes
from gatelens.streaming.features import OnlineFeatures
from gatelens.streaming.runner import StreamJob, watch
from gatelens.streaming.scoring import LiveScoring
from gatelens.streaming.triage import TriageDeadlines


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read events from an event store written by ``ingest``, or from plain Parquet files."""
    store = EventStore(Folder(spark, path))
    if store.events.exists():
        return store.events.read().select(*schemas.EVENT.names)
    return read_rows(Folder(spark, path), schemas.EVENT)


def _catalog(spark: SparkSession, lookups: str) -> DataFrame:
    return read_input(spark, lookups, "resource_catalog")


def _ingest(spark: SparkSession, files: str, store: str) -> None:
    """Upsert new CSV log files from a folder into an event store and quarantine invalid lines."""
    EventStore(Folder(spark, store)).ingest_files(Folder(spark, files))


def _features(spark: SparkSession, events: str, lookups: str, output: str) -> None:
    """Build the feature table from an event log."""
    stages.build_features(
        _read_log(spark, events), _catalog(spark, lookups), Folder(spark, output)
    )


def _load(spark: SparkSession, events: str, lookups: str, store: str) -> None:
    """Incrementally load features for new events into a feature store, using its saved entity state."""
    FeatureStore(Folder(spark, store), _catalog(spark, lookups)).load(
        _read_log(spark, events)
    )


def _repair_features(
    spark: SparkSession, store: str, lookups: str, past: str | None = None
) -> None:
    """Backfill late events into a feature store. For a seeded store, pass the seed log as --past."""
    FeatureStore(Folder(spark, store), _catalog(spark, lookups)).repair(
        _read_log(spark, past) if past else None
    )


def _baseline(
    spark: SparkSession,
    feature_table: str,
    output: str,
    model: str,
    autoencoder: Literal["linear", "dense", "recurrent"] = "linear",
    isolation_forest: bool = True,
    passes: int = PASSES,
) -> None:
    """Train a baseline model of normal behaviour on a feature table and score every event."""
    spec = BaselineSpec(autoencoder, isolation_forest, passes)
    stages.train_baseline(
        read_rows(Folder(spark, feature_table)),
        Folder(spark, output),
        Folder(spark, model),
        spec,
    )


def _classifier(
    spark: SparkSession,
    scored: str,
    output: str,
    model: str,
    metrics: str,
    kind: ClassifierKind = RANDOM_FOREST,
    trees: int | None = None,
    depth: int | None = None,
    rows_per_class: int = ROWS_PER_CLASS,
) -> DataFrame:
    """Train the attack classifier on a scored table and show its holdout metrics."""
    locations = [Folder(spark, path) for path in (output, model, metrics)]
    spec = ClassifierSpec(kind, trees, depth, rows_per_class)
    stages.train_classifier(read_rows(Folder(spark, scored)), *locations, spec)
    return Table(Folder(spark, metrics), "json").read()


def _alerts(
    spark: SparkSession,
    scored: str,
    classifier: str,
    lookups: str,
    output: str,
    explained: int = MAX_EXPLAINED_EVENTS,
) -> None:
    """Compute risk for every event in a scored table and explain the highest-risk events."""
    _, playbook, phrases = Lookups.read(spark, lookups)
    scored_df = read_rows(Folder(spark, scored))
    stages.raise_alerts(
        scored_df,
        Folder(spark, classifier),
        playbook,
        phrases,
        Folder(spark, output),
        explained,
    )


def _build_model_specs(
    baseline_kind: str, classifier_kind: str
) -> tuple[BaselineSpec, ClassifierSpec]:
    return BaselineSpec.of_kind(baseline_kind), ClassifierSpec(classifier_kind)


def _run(
    spark: SparkSession,
    events: str,
    lookups: str,
    output: str,
    files: str | None = None,
    baseline_kind: BaselineKind = ENSEMBLE,
    classifier_kind: ClassifierKind = RANDOM_FOREST,
) -> None:
    """Run all stages, first merging CSV log files if given. Resumes when rerun with the same inputs and output."""
    lines = read_log_files(Folder(spark, files)) if files else None
    inputs = _read_log(spark, events), Lookups.read(spark, lookups), lines
    DetectionRun(Folder(spark, output)).execute(
        *inputs, *_build_model_specs(baseline_kind, classifier_kind)
    )


def _publish(
    spark: SparkSession,
    events: str,
    lookups: str,
    releases: str,
    baseline_kind: BaselineKind = ENSEMBLE,
    classifier_kind: ClassifierKind = RANDOM_FOREST,
) -> DataFrame:
    """Retrain, rescore, and publish the new models, metrics and alerts as a single release."""
    inputs = _read_log(spark, events), Lookups.read(spark, lookups)
    return (
        Releases(Folder(spark, releases))
        .retrain(*inputs, *_build_model_specs(baseline_kind, classifier_kind))
        .report()
    )


def _update(spark: SparkSession, files: str, lookups: str, releases: str) -> None:
    """Score and explain new events from a folder of CSV logs using the current release, and add them to it."""
    release = Releases(Folder(spark, releases)).current()
    ReleaseUpdates(release, Lookups.read(spark, lookups)).add_files(
        Folder(spark, files)
    )


def _report(spark: SparkSession, releases: str) -> DataFrame:
    """Show the saved evaluation report for the current release."""
    return Releases(Folder(spark, releases)).current().report()


def _freeze(
    spark: SparkSession,
    feature_table: str,
    models: str,
    scale_points: int | None = None,
    baseline_kind: BaselineKind = ENSEMBLE,
    classifier_kind: ClassifierKind = RANDOM_FOREST,
) -> None:
    """Train and save a baseline, its score scale and a classifier for live scoring."""
    features_df = read_rows(Folder(spark, feature_table))
    SavedModels.train(
        features_df,
        Folder(spark, models),
        *_build_model_specs(baseline_kind, classifier_kind),
        scale_points,
    )


def _queue(
    spark: SparkSession,
    alerts: str,
    only_flagged: bool = True,
    risk_level: str | None = None,
    attack_type: str | None = None,
    entity_id: str | None = None,
    min_risk: float | None = None,
    offset: int = 0,
    limit: int = 100,
) -> DataFrame:
    """Show a filtered page of the alert queue."""
    alert_filter = AlertFilter(
        only_flagged, risk_level, attack_type, entity_id, min_risk
    )
    return get_queue_page(read_rows(Folder(spark, alerts)), alert_filter, offset, limit)


def _entities(
    spark: SparkSession,
    alerts: str,
    search: str = "",
    literal: bool = False,
    limit: int = 200,
) -> DataFrame:
    """Show the highest-risk entities in an alert table whose ids match a search pattern."""
    return get_top_risk_entities(
        read_rows(Folder(spark, alerts)), search, limit, literal
    )


def _index(spark: SparkSession, alerts: str, index: str) -> None:
    """Build the search index for an alert table."""
    SearchIndex.build(read_rows(Folder(spark, alerts)), Folder(spark, index))


def _search(spark: SparkSession, index: str, texts: list[str]) -> DataFrame:
    """Search an index for entities, addresses and resources using regular expressions."""
    return (
        SearchIndex.open(Folder(spark, index))
        .search(texts)
        .orderBy("search_text", "position")
    )


def _run_streaming_job(job: StreamJob, every: str | None, *streams: DataFrame) -> None:
    job.start(
        *streams, **({"processingTime": every} if every else {})
    ).awaitTermination()


# Maps each streaming job name to its class and the table whose schema its input files use.
_STREAMING_JOBS = {
    "ingest": (intake.EventIngest, "event_lines"),
    "feedback": (intake.FeedbackIntake, "feedback_requests"),
    "adhoc": (intake.AdhocScoring, "score_requests"),
    "features": (OnlineFeatures, "access_events"),
    "feed": (monitors.AlertFeed, "alert_archive"),
    "timeline": (windows.HourlyTimeline, "alert_archive"),
    "failed-logins": (windows.FailedLoginWindows, "access_events"),
    "episodes": (GuessingEpisodes, "access_events"),
    "late-events": (monitors.LateEvents, "access_events"),
}
_StreamName = Literal[tuple(_STREAMING_JOBS)]


def _stream(
    spark: SparkSession,
    job: _StreamName,
    inbox: str,
    output: str,
    lookups: str = ".",
    every: str | None = None,
) -> None:
    """Run a streaming job on incoming Parquet files, until caught up or at a trigger interval such as '1 minute'."""
    job_class, table = _STREAMING_JOBS[job]
    extra_args = (
        [_catalog(spark, lookups)]
        if job_class in (intake.AdhocScoring, OnlineFeatures)
        else []
    )
    _run_streaming_job(
        job_class(Folder(spark, output), *extra_args),
        every,
        watch(Folder(spark, inbox), schemas.SCHEMAS_BY_TABLE[table]),
    )


def _triage(
    spark: SparkSession,
    alerts: str,
    verdicts: str,
    output: str,
    deadline_hours: float = 24,
    every: str | None = None,
) -> DataFrame:
    """Match a file stream of verdicts to a file stream of scored events and show overdue alerts."""
    job = TriageDeadlines(Folder(spark, output), deadline_hours)
    input_paths = {"alert_archive": alerts, "analyst_feedback": verdicts}
    _run_streaming_job(
        job,
        every,
        *[
            watch(Folder(spark, path), schemas.SCHEMAS_BY_TABLE[table])
            for table, path in input_paths.items()
        ],
    )
    return job.read().filter("status = 'overdue'")


def _live(
    spark: SparkSession,
    inbox: str,
    output: str,
    lookups: str,
    models: str,
    feature_table: str | None = None,
    every: str | None = None,
) -> None:
    """Score and explain incoming events with saved models, optionally seeding entity history from a feature table."""
    job = _build_live_job(spark, output, lookups, models)
    if feature_table:
        job.seed(read_rows(Folder(spark, feature_table)))
    _run_streaming_job(job, every, watch(Folder(spark, inbox), schemas.ACCESS_EVENTS))


def _build_live_job(
    spark: SparkSession, output: str, lookups: str, models: str
) -> LiveScoring:
    catalog, playbook, phrases = Lookups.read(spark, lookups)
    return LiveScoring(
        Folder(spark, output),
        catalog,
        SavedModels.load(Folder(spark, models)),
        playbook,
        phrases,
    )


def _repair(
    spark: SparkSession,
    output: str,
    lookups: str,
    models: str,
    feature_table: str | None = None,
) -> None:
    """Backfill late events into a stopped live job's output. Takes the same options and does not retrain."""
    _build_live_job(spark, output, lookups, models).repair(
        read_rows(Folder(spark, feature_table)) if feature_table else None
    )


_COMMANDS = (
    _ingest,
    _features,
    _load,
    _repair_features,
    _baseline,
    _classifier,
    _alerts,
    _run,
    _publish,
    _update,
    _report,
    _freeze,
    _queue,
    _entities,
    _index,
    _search,
    _stream,
    _triage,
    _live,
    _repair,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`gatelens.queries`, keyed by name."""
    return {
        name: function
        for module in (ingest, features, training, scoring, desk, detection, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_command(subparsers, name: str, function: Callable) -> None:
    """Add a subcommand with an option per ``function`` parameter after ``spark``, required if it has no default."""
    summary = inspect.getdoc(function).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(function=function)
    hints = typing.get_type_hints(function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        arg_type = hints[parameter.name]
        if isinstance(arg_type, types.UnionType):
            arg_type = typing.get_args(arg_type)[0]
        if arg_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(arg_type) is list:
            kwargs = {"nargs": "+"}
        else:
            kwargs = (
                {"choices": typing.get_args(arg_type)}
                if typing.get_origin(arg_type) is Literal
                else {"type": arg_type}
            )
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs |= {"default": parameter.default, "help": "default: %(default)r"}
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--save",
            help="store the whole result as a table here, instead of printing rows",
        )
        parser.add_argument(
            "--print",
            type=int,
            default=200,
            metavar="ROWS",
            help="rows to print as JSON lines",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="gatelens", description=__doc__)
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings that suit it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        _add_command(
            subparsers, function.__name__.lstrip("_").replace("_", "-"), function
        )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in discover_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gatelens").setLevel(logging.INFO)
    spark = open_session(settings=local_settings() if options.pop("local") else None)
    save_path = options.pop("save", None)
    max_rows = options.pop("print", 0)
    result = options.pop("function")(spark, **options)
    if save_path:
        Table(Folder(spark, save_path)).replace(result)
    elif result is not None:
        for (line,) in result.selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        ).take(max_rows):
            print(line)
