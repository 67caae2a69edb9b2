"""Tests for streaming jobs interrupted mid-batch, with duplicates and ties across batch boundaries."""

import json

import pytest

from gatelens.features.behaviour import with_features
from gatelens.queries import streams_sql
from gatelens.sources import schemas
from gatelens.streaming.intake import AdhocScoring, EventIngest, FeedbackIntake
from gatelens.streaming.windows import FailedLoginWindows, HourlyTimeline
from tests.support import (
    assert_same_rows,
    at,
    generate_edge_case_log,
    write_data_folder,
    make_df,
    make_overlapping_batches,
    replay_with_failure,
    run_sql,
)


@pytest.fixture(scope="module")
def log():
    return generate_edge_case_log(seed=11)


@pytest.fixture(scope="module")
def log_data(tmp_path_factory, log):
    return write_data_folder(tmp_path_factory.mktemp("log"), access_events=log)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.001")


def test_failed_login_windows(spark, folder, log, log_data):
    job = FailedLoginWindows(folder)
    replay_with_failure(
        job, make_overlapping_batches(spark, log, "received_at"), after_table="attempts"
    )
    assert_same_rows(
        job.windows.read(), run_sql(streams_sql.STREAM_FAILED_LOGIN_WINDOWS, log_data)
    )


def test_failed_login_windows_with_out_of_order_batches(spark, folder, log, log_data):
    job = FailedLoginWindows(folder)
    job.replay(
        [
            make_df(spark, batch, schemas.ACCESS_EVENTS)
            for batch in (log[2::2], log[1::2], log[:2])
        ]
    )
    assert_same_rows(
        job.windows.read(), run_sql(streams_sql.STREAM_FAILED_LOGIN_WINDOWS, log_data)
    )
