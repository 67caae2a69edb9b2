"""Tests for the CLI, from CSV ingestion to the analyst's alert queue."""

import json

import pytest

from gatelens.cli import build_parser, main
from gatelens.sources.files import Folder
from gatelens.sources.inputs import read_input
from gatelens.sources.schemas import EVENT
from gatelens.sources.tables import Table
from gatelens.streaming.windows import HourlyTimeline


@pytest.fixture
def run(spark, capsys):
    def run_command(name, **options):
        main(
            [
                *name.split(),
                *[
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ],
            ]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_pipeline_runs_stage_by_stage(spark, run, data_dir, tmp_path):
    events = read_input(spark, data_dir, "access_events").select(*EVENT.names)
    events.write.csv(str(tmp_path / "drop"), header=True, escape='"')
    store, features, scored, model, alerts = (
        tmp_path / f"stage-{index}" for index in range(5)
    )

    run("ingest", files=tmp_path / "drop", store=store)
    run("features", events=store, lookups=data_dir, output=features)
    run(
        "baseline",
        feature_table=features,
        output=scored,
        model=tmp_path / "baseline",
        autoencoder="dense",
        passes=2,
    )
    (metrics,) = run(
        "classifier",
        scored=scored,
        output=tmp_path / "p",
        model=model,
        metrics=tmp_path / "m",
        trees=3,
    )
    run(
        "alerts",
        scored=scored,
        classifier=model,
        lookups=data_dir,
        output=alerts,
        explained=20,
    )
    queue = run("queue", alerts=alerts, offset=2, limit=3)

    assert metrics["overall_accuracy"] > 0.8
    assert Table(Folder(spark, alerts)).read().count() == events.distinct().count()
    assert [row["position"] for row in queue] == [3, 4, 5] and all(
        row["explanation"] for row in queue
    )
    assert all(
        "broker" in row["entity_id"]
        for row in run("entities", alerts=alerts, search="BROKER")
    )


def test_queries_accept_parameters_as_cli_options(spark, run, data_dir, tmp_path):
    options = {
        "risk_level": "Low",
        "attack_type": "",
        "min_risk": 0,
        "offset": 0,
        "limit": 4,
    }
    rows = run(
        "query alert_queue_filtered --no-only-flagged", data_dir=data_dir, **options
    )
    run("query risk_heatmap", data_dir=data_dir, save=tmp_path)

    assert [row["risk_level"] for row in rows] == ["Low"] * 4
    assert Table(Folder(spark, tmp_path)).read().count() == 168


def test_stream_processes_available_data_and_stops(
    spark, run, data_dir, tmp_path, folder
):
    archive = read_input(spark, data_dir, "alert_archive")
    archive.write.parquet(str(tmp_path / "inbox"))
    run("stream", job="timeline", inbox=tmp_path / "inbox", output=folder.path)
    assert (
        sum(row.total_events for row in HourlyTimeline(folder).read().collect())
        == archive.count()
    )


def test_missing_path_option_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["features", "--events", "somewhere"])
    assert "--lookups, --output" in capsys.readouterr().err
