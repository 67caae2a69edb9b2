"""End-to-end detection runs from an access log to the analyst queue, and release publishing."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.alerts.risk import EXACT_RISK, with_risk
from gatelens.desk.queue import with_queue_positions
from gatelens.desk.store import DeskStore
from gatelens.detectors.rules import RuleSet, with_rule_class
from gatelens.domain import NORMAL
from gatelens.features.behaviour import with_features
from gatelens.features.log import plan_time_slices
from gatelens.functions.labels import is_flagged
from gatelens.models.baseline import METADATA, BaselineSpec
from gatelens.models.classifier import ClassifierSpec
from gatelens.models.evaluation import analytics_page
from gatelens.operators.fingerprints import fingerprint
from gatelens.operators.ranks import with_percentile_ranks
from gatelens.plans import stages
from gatelens.plans.event_store import EventStore
from gatelens.sources.files import Folder
from gatelens.sources.inputs import read_input
from gatelens.sources.schemas import EVENT
from gatelens.sources.scratch import materialize, scratch_scope
from gatelens.sources.tables import Table, CommitLog

log = logging.getLogger(__name__)

_START_FILE = "start.json"


class Lookups(NamedTuple):
    """Small lookup tables that each site maintains manually."""

    catalog: DataFrame
    playbook: DataFrame
    phrases: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Lookups:
        """Read the lookup tables from ``data_dir``."""
        tables = ("resource_catalog", "attack_playbook", "feature_phrases")
        return cls(*[read_input(spark, data_dir, table) for table in tables])


class DetectionRun:
    """The tables, models and metrics of one run, under one folder. Only releases populate the ``desk`` store."""

    def __init__(self, location: Folder):
        self.location = location
        self.features = Table(location / "features")
        self.scored = Table(location / "scored")
        self.predictions = Table(location / "predictions")
        self.alerts = Table(location / "alerts", layout=stages.ALERT_LAYOUT)
        self.metrics = Table(location / "metrics", "json")
        self.baseline = CommitLog(location / "baseline")
        self.classifier = CommitLog(location / "classifier")
        self.desk = DeskStore(location / "desk")

    def execute(
        self,
        events: DataFrame,
        lookups: Lookups,
        lines: DataFrame | None = None,
        baseline: BaselineSpec = BaselineSpec(),
        classifier: ClassifierSpec = ClassifierSpec(),
    ) -> DataFrame:
        """Merge ``lines`` into the log, if given, run the four stages, and return the alert table.

        The run stops at the first failure. A rerun reuses every stage that completed with the same
        input rows and settings, and recomputes the rest.
        """
        catalog, playbook, phrases = lookups
        model_dir = self.classifier.location
        metrics_dir = self.metrics.location

        digest = fingerprint(events, lines, catalog)
        features = self._stage(
            self.features,
            digest,
            partial(self._build_features, events, lines, catalog, digest),
        )
        digest = fingerprint(digest, baseline)
        baseline_fn = partial(
            stages.train_baseline, features, model=self.baseline.location, spec=baseline
        )
        scored = self._stage(self.scored, digest, baseline_fn)
        digest = fingerprint(digest, classifier)
        classifier_fn = partial(
            stages.train_classifier,
            scored,
            model=model_dir,
            metrics=metrics_dir,
            spec=classifier,
        )
        self._stage(self.predictions, digest, classifier_fn)
        digest = fingerprint(digest, playbook, phrases)
        return self._stage(
            self.alerts,
            digest,
            partial(stages.raise_alerts, scored, model_dir, playbook, phrases),
        )

    def _stage(
        self, table: Table, digest: str, compute: Callable[[Folder], DataFrame]
    ) -> DataFrame:
        """Run a stage, or reuse its table if it was committed after the last recorded start with the same inputs."""
        start_log = CommitLog(self.location / f"starts/{table.location.name}")
        last_start = (
            start_log.latest().read_json(_START_FILE) if start_log.exists() else {}
        )
        current_version = table.latest().name if table.exists() else None
        is_complete = (
            last_start.get("inputs") == digest
            and current_version != last_start["replaces"]
        )
        log.info(
            "%s %s", "reusing" if is_complete else "computing", table.location.path
        )
        if is_complete:
            return table.read()
        with start_log.commit() as folder:
            folder.write_json(
                _START_FILE, {"inputs": digest, "replaces": current_version}
            )
        return compute(table.location)

    def _build_features(
        self,
        events: DataFrame,
        lines: DataFrame | None,
        catalog: DataFrame,
        digest: str,
        output: Folder,
    ) -> DataFrame:
        if lines is None:
            return stages.build_features(events, catalog, output)
        store = EventStore(self.location / f"log/{digest}")
        tag = "dropped-lines"
        store.seed(events)
        if not store.events.has(tag):
            store.ingest(lines, tag)
        merged_df = store.events.read().select(*EVENT.names)
        return stages.build_features(
            merged_df, catalog, output, plan_time_slices(store.events.read_unfolded())
        )

    def queue(self) -> DataFrame:
        """Return the alert table with ``queue_position``, which is null for unflagged events."""
        alerts = self.alerts.read()
        flagged_df = with_queue_positions(
            alerts.filter(is_flagged()), queue_position=[]
        )
        return flagged_df.unionByName(
            alerts.filter(~is_flagged()), allowMissingColumns=True
        )

    def model_kinds(self) -> dict[str, str]:
        """Return the kinds of baseline and classifier model that produced the alerts."""
        models = {"baseline_kind": self.baseline, "classifier_kind": self.classifier}
        return {
            name: commit_log.latest().read_json(METADATA)["model_kind"]
            for name, commit_log in models.items()
        }

    def facts(self) -> list[Column]:
        """Return the run name and :meth:`model_kinds` as literal columns."""
        run_metadata = {"release_name": self.location.name, **self.model_kinds()}
        return [F.lit(value).alias(name) for name, value in run_metadata.items()]

    def report(self) -> DataFrame:
        """Return the stored evaluation metrics as a single row, without training or scoring."""
        return analytics_page(self.metrics.read()).select(*self.facts(), "*")


class Releases:
    """Published detection runs. The dashboard shows the latest one.

    Each release is a single commit, so its models, metrics and alerts become visible atomically.
    Earlier releases are retained for readers that still use them.
    """

    def __init__(self, location: Folder):
        self._versions = CommitLog(location)

    def retrain(
        self,
        events: DataFrame,
        lookups: Lookups,
        baseline: BaselineSpec = BaselineSpec(),
        classifier: ClassifierSpec = ClassifierSpec(),
    ) -> DetectionRun:
        """Retrain both models, score the log with them, and publish the result."""
        with self._versions.commit() as folder:
            release = DetectionRun(folder)
            release.desk.add(
                release.execute(
                    events, lookups, baseline=baseline, classifier=classifier
                ),
                "log",
            )
        return self.current()

    def current(self) -> DetectionRun:
        """Return the latest published release."""
        return DetectionRun(self._versions.latest())


def generate_rule_alerts(
    events: DataFrame, catalog: DataFrame, output: Folder, rules: RuleSet = RuleSet()
) -> DataFrame:
    """Write rule-based, risk-scored alerts without labels or training.

    The rule class is used as the predicted class, and the percentile rank of the behaviour deviation
    score as the anomaly score.
    """
    with scratch_scope():
        features = materialize(with_features(events, catalog))
        rule_matches = rules.matched_rules(features, catalog)
        # The score has low cardinality: it lies between 0 and 1 with four decimal places.
        ranked = with_percentile_ranks(
            features, {"anomaly_score": "behavior_deviation_score"}, few_values=True
        )
        classified = with_rule_class(ranked, rule_matches).withColumnRenamed(
            "rule_class", "predicted_attack_type"
        )
        is_attack = (F.col("predicted_attack_type") != NORMAL).cast("double")
        return Table(output).replace(
            with_risk(classified.withColumn("attack_probability", is_attack)).drop(
                EXACT_RISK
            )
        )
