"""Tests that jobs avoid unnecessary shuffles and writes of wide rows, and that partition sizes stay bounded."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gatelens.domain import FEATURES
from gatelens.features import behaviour
from gatelens.models.autoencoders import Autoencoder
from gatelens.models.classifier import BOOSTED_TREES, Classifier, ClassifierSpec
from gatelens.models.training_data import INPUTS, with_split
from gatelens.operators import quantiles
from gatelens.operators.ranks import with_percentile_ranks
from gatelens.operators.slices import TASK_ROWS_SETTING
from gatelens.plans import stages
from gatelens.plans.detection import Lookups
from gatelens.plans.event_store import EventStore
from gatelens.queries.shared import labelled_features, read_log_and_catalog
from gatelens.sources.schemas import ACCESS_EVENTS
from gatelens.sources.tables import RevisedTable, CommitLog
from gatelens.streaming.episodes import GuessingEpisodes
from tests.support import (
    assert_same_rows,
    at,
    write_data_folder,
    make_event,
    make_df,
    rows_of,
    settings,
)


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return written_dfs


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the input columns of each shuffle in the given DataFrames' plans."""

    def get_shuffle_columns(*dfs) -> list[str]:
        for df in dfs:
            df.explain("formatted")
        return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)

    return get_shuffle_columns


def make_random_events_df(spark, columns):
    return spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS event_id",
        "string(id % 7) AS entity_id",
        "make_timestamp_ntz(2025, 3, 3, 0, 0, id % 60) AS event_ts",
        "'normal' AS label",
        "IF(id % 3 = 0, 'brute_force', 'none') AS attack_type",
        *[f"hash(id, {index}) / 1e9 AS {name}" for index, name in enumerate(columns)],
    )


def test_train_test_split_does_not_shuffle_or_write_classifier_inputs(
    spark, folder, written, shuffles
):
    scored = make_random_events_df(spark, INPUTS)
    spec = ClassifierSpec(BOOSTED_TREES, trees=1, depth=2)
    holdout_df = stages.train_classifier(
        scored.union(scored), folder / "out", folder / "model", folder / "metrics", spec
    )
    assert not any(
        "embed_0" in columns
        for columns in [*shuffles(*written), *(df.columns for df in written)]
    )

    split_df = with_split(
        scored.select(
            "event_id", F.expr("replace(attack_type, 'none', 'normal') AS true_class")
        )
    )
    assert_same_rows(
        holdout_df.select(*split_df.columns), rows_of(split_df.filter("split = 'test'"))
    )
    assert (
        Classifier.load(CommitLog(folder / "model").latest()).ensemble.leaf_rows.sum()
        == 200 - holdout_df.count()
    )


@pytest.mark.parametrize("sample_rows", [12, 3000])
def test_medians_are_exact_regardless_of_sample_bounds(spark, monkeypatch, sample_rows):
    original_sketch = quantiles.sketch_quantiles
    sketch_calls = []

    def spy_sketch_quantiles(df, columns, *args):
        sketch_calls.append((df.count(), list(columns)))
        return original_sketch(df, columns, *args)

    monkeypatch.setattr(quantiles, "sketch_quantiles", spy_sketch_quantiles)
    monkeypatch.setattr(quantiles, "_MEDIAN_SAMPLE_ROWS", sample_rows)
    df = spark.range(4000, numPartitions=2).selectExpr(
        "id * id AS square", "int(id % 50 = 0) AS flag"
    )
    assert quantiles.exact_medians(df, df.columns) == {
        "square": (1999**2 + 2000**2) / 2,
        "flag": 0.0,
    }
    assert sketch_calls[0][0] < 4000 and sketch_calls[1:] in ([], [(4000, ["square"])])


def test_embeddings_are_shuffled_at_most_once(spark, folder, written, shuffles):
    assert (
        stages.train_baseline(
            make_random_events_df(spark, FEATURES), folder / "scored", folder / "model"
        ).count()
        == 200
    )
    shuffle_columns = shuffles(written[-1])
    assert sum("embed_0" in columns for columns in shuffle_columns) <= 1
    assert shuffle_columns and not any(
        "_payload" in columns for columns in shuffle_columns
    )


def test_embeddings_are_written_once_and_never_shuffled(
    spark, folder, written, shuffles
):
    stages.train_baseline(
        make_random_events_df(spark, FEATURES), folder / "scored", folder / "model"
    )
    assert sum("embed_0" in df.columns for df in written) == 1
    assert not any("embed_0" in columns for columns in shuffles(*written))


def test_feature_table_shuffle_excludes_command_sequence(
    spark, tmp_path, written, any_slicing
):
    commands = [None, "", "open", "open|open|store", "browse|open|store"]
    log = [
        make_event(n, at(seconds=n), command_sequence=commands[n % 5])
        for n in range(60)
    ]
    data_dir = write_data_folder(tmp_path, access_events=log + log[:9])
    features = labelled_features(spark, data_dir)
    plan = written[-1]._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "RepartitionByExpression" in plan
        and "command_sequence" not in plan.partition("RepartitionByExpression")[0]
    )
    expected_df = behaviour.with_features(*read_log_and_catalog(spark, data_dir))
    assert sorted(features.collect()) == sorted(
        expected_df.select(*features.columns).collect()
    )


def test_scored_events_are_stored_with_zstd_compression(spark, folder, tmp_path):
    stages.train_baseline(
        make_random_events_df(spark, FEATURES), folder / "scored", folder / "model"
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert sum(footer.num_rows for footer in footers) == 200
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_partition_size_stays_bounded_for_large_logs(spark):
    log = [
        make_event(
            n, at(seconds=n), entity_id=f"user-{n % 1000}", device_id=f"d{n % 3}"
        )
        for n in range(4000)
    ]
    events = make_df(spark, log, ACCESS_EVENTS)
    with settings(spark, {TASK_ROWS_SETTING: "200"}):
        flags = behaviour.measure(events, behaviour.novelty)
        assert (
            max(
                size
                for _, size in flags.groupBy(F.spark_partition_id()).count().collect()
            )
            < 400
        )
    assert_same_rows(flags, rows_of(behaviour.measure(events, behaviour.novelty)))


def test_low_cardinality_scores_are_ranked_without_shuffling_rows(spark, shuffles):
    df = spark.range(900).selectExpr(
        "string(id) AS event_id", "id * id % 37 / 100 AS score"
    )
    ranked = with_percentile_ranks(df, {"rank": "score"}, few_values=True)
    assert not any("event_id" in columns for columns in shuffles(ranked))
    assert sorted(ranked.collect()) == sorted(
        with_percentile_ranks(df, {"rank": "score"}).collect()
    )


def test_alerts_are_written_without_an_intermediate_copy_of_all_events(
    spark, folder, data_root, written
):
    scored = make_random_events_df(spark, INPUTS)
    lookups = Lookups.read(spark, f"{data_root}/sf0.001")
    spec = ClassifierSpec(BOOSTED_TREES, trees=1, depth=2)
    stages.fit_classifier(
        scored, stages.training_events(scored), folder / "model", spec
    )
    written.clear()
    alerts = stages.raise_alerts(
        scored,
        folder / "model",
        lookups.playbook,
        lookups.phrases,
        folder / "alerts",
        5,
    )
    assert (
        sum("embed_0" in df.columns for df in written) == 2
    ), "the five riskiest, and the alert table"
    assert (alerts.count(), alerts.filter("explanation != ''").count()) == (200, 5)


def test_log_is_deduplicated_and_stored_in_one_shuffle(
    spark, folder, written, shuffles
):
    log = [make_event(n, at(seconds=n)) for n in range(100)]
    store = EventStore(folder)
    store.seed(make_df(spark, log + log[:40], ACCESS_EVENTS))
    assert len(shuffles(*written)) == 1
    assert sorted(row.event_id for row in store.events.read().collect()) == [
        row["event_id"] for row in log
    ]
    assert store.events.read_keys(["e00007"]).count() == 1


def test_change_report_shuffles_only_selected_columns(spark, folder, shuffles):
    table = RevisedTable(folder, "id")
    schema = "id string, score int, bulk string"
    table.append(
        spark.createDataFrame([("a", 1, "x"), ("b", 2, "x"), (None, 3, "x")], schema)
    )
    table.revise(
        spark.createDataFrame([("b", 4, "y"), ("c", 5, "y"), ("c", 5, "y")], schema)
    )
    table.revise(spark.createDataFrame([("b", None, "z")], schema))
    report = table.read_with_changes("action", first="score").drop("bulk")
    expected = [
        ("a", 1, "kept", 1),
        ("b", None, "restated", 2),
        ("c", 5, "inserted", None),
        (None, 3, "kept", 3),
    ]
    assert sorted(map(tuple, report.collect()), key=str) == expected
    assert not any(
        "bulk" in columns or "valueWith" in columns for columns in shuffles(report)
    )


def test_isolated_logins_are_not_merged(spark, folder, written):
    isolated_logins = [make_event(n, at(hours=n + 1)) for n in range(50)]
    GuessingEpisodes(folder).observe(
        make_df(
            spark,
            [*isolated_logins, make_event(50, at()), make_event(51, at())],
            ACCESS_EVENTS,
        ),
        "first",
    )
    merges = next(df for df in written if "until" in df.columns)
    assert sorted(row.rule_class for row in merges.collect()) == [
        "brute_force",
        "credential_stuffing",
    ]
