"""Tests for streaming jobs whose state merges or expires: results across restarts and state size."""

from collections import Counter

import pandas as pd
import pytest

from gatelens.detectors.guessing import BruteForce, CredentialStuffing
from gatelens.queries import streams_sql
from gatelens.sources import schemas
from gatelens.streaming.episodes import GuessingEpisodes
from gatelens.streaming.triage import TriageDeadlines
from gatelens.streaming.windows import FailedLoginWindows, HourlyTimeline
from tests.support import (
    make_alert,
    assert_same_rows,
    at,
    write_data_folder,
    make_event,
    make_df,
    collect_by_key,
    replay_with_failure,
    rows_of,
    run_sql,
)


def make_event_batches(spark, *batches):
    return [make_df(spark, rows, schemas.ACCESS_EVENTS) for rows in batches]


def test_hourly_windows_include_on_time_and_late_rows(spark, folder):
    batch_specs = [
        [(0, 10.0), (9, 50.0)],
        [(0.5, 20.1), (9.5, 70.0), (3, 5.0)],
        [(0.75, 90.0), (-600_000, 1.0)],
    ]
    alert_batches = [
        [make_alert(int(risk), at(hours=hour), risk, "High") for hour, risk in spec]
        for spec in batch_specs
    ]
    job = HourlyTimeline(folder)
    job.replay([make_df(spark, rows, schemas.ALERT_ARCHIVE) for rows in alert_batches])

    hourly_stats = {
        start: (row["total_events"], row["avg_risk"])
        for start, row in collect_by_key(job.read(), "hour_start").items()
    }
    assert hourly_stats == {
        at(): (3, 40.0),
        at(hours=3): (1, 5.0),
        at(hours=9): (2, 60.0),
        at(hours=-600_000): (1, 1.0),
    }
    assert sorted(row["risk_score"] for row in rows_of(job.late.read())) == [
        1.0,
        5.0,
        20.1,
        90.0,
    ]


def test_late_logins_extend_merge_and_retract_episodes(spark, folder):
    def make_login(
        number, seconds, status="failed", entity_id="ann", source_ip="192.0.2.1"
    ):
        event_ts = at(days=1, seconds=seconds)
        return make_event(
            number,
            event_ts,
            login_status=status,
            entity_id=entity_id,
            source_ip=source_ip,
            received_at=at(),
        )

    split_episode = [
        make_login(n, seconds)
        for n, seconds in enumerate([-60, -40, -20, 20, 40, 60, 80.000001])
    ]
    retracted_episode = [
        make_login(10 + n, 500 + n, source_ip="192.0.2.2") for n in range(3)
    ]
    stuffing_logins = [
        make_login(20 + n, 900 + 8 * n, entity_id=name, source_ip="192.0.2.3")
        for n, name in enumerate(["bo", "cy", "bo"])
    ]
    late_logins = [
        make_login(30, 0, None),
        *[make_login(31 + n, 501, "success", source_ip="192.0.2.2") for n in range(3)],
    ]
    final_logins = [
        make_login(40, 892, "success", "di", "192.0.2.3"),
        make_login(41, 892, source_ip=None),
        split_episode[0],
    ]
    batches = make_event_batches(
        spark,
        split_episode + retracted_episode + stuffing_logins,
        late_logins,
        final_logins,
    )
    job = GuessingEpisodes(
        folder, BruteForce(min_attempts=3), CredentialStuffing(min_entities=3)
    )

    def collect_episodes():
        columns = [
            "entity_id",
            "attempts",
            "failures",
            "targeted_entities",
            "breached_entities",
        ]
        return {
            id_: [row[name] for name in columns]
            for id_, row in collect_by_key(job.read(), "first_event_id").items()
        }

    job.replay(batches[:1])
    assert collect_episodes() == dict.fromkeys(
        ["e00000", "e00003", "e00010"], ["ann", 3, 3, 1, 0]
    )
    replay_with_failure(job, batches, after_table="episodes")
    assert collect_episodes() == {
        "e00000": ["ann", 7, 6, 1, 0],
        "e00040": [None, 4, 3, 3, 1],
    }


def test_verdicts_join_alerts_regardless_of_arrival_order(spark, folder, tmp_path):
    # The deadlines span the start of daylight saving time in the session time zone.
    def make_triage_alert(number, hours, level="High"):
        return make_alert(number, at(days=6, hours=hours), 70.0, level)

    def make_verdict(feedback_id, number, hours, verdict="ignore"):
        fields = {"event_id": f"e{number:05d}", "created_at": at(days=6, hours=hours)}
        return {"feedback_id": feedback_id, "verdict": verdict} | fields

    alerts = [
        [make_triage_alert(n, 0) for n in range(1, 5)],
        [make_triage_alert(5, 2), make_triage_alert(6, 76)],
        [make_triage_alert(7, 100, "Low")],
    ]
    verdicts = [
        [
            make_verdict(1, 3, -1),
            make_verdict(2, 5, 3),
            make_verdict(3, 1, 24),
            make_verdict(4, 5, 27, "true_positive"),
        ],
        [make_verdict(6, 2, 27, "false_positive"), make_verdict(5, 2, 27)],
        [
            make_verdict(7, 1, 5000, "true_positive"),
            make_verdict(8, 7, 5000),
            make_verdict(9, 99, 5000),
        ],
    ]
    job = TriageDeadlines(folder)
    tables = {"alert_archive": alerts, "analyst_feedback": verdicts}
    streams = [
        [make_df(spark, rows, schemas.SCHEMAS_BY_TABLE[name]) for rows in batches]
        for name, batches in tables.items()
    ]
    replay_with_failure(job, *streams, after_table="triage")

    input_dir = write_data_folder(
        tmp_path / "data",
        **{name: sum(batches, []) for name, batches in tables.items()},
    )
    triage = rows_of(job.read().orderBy("event_id"))
    assert [row["status"] for row in triage] == [
        "in_time",
        "late",
        "overdue",
        "overdue",
        "in_time",
        "open",
    ]
    assert_same_rows(triage, run_sql(streams_sql.STREAM_TRIAGE_DEADLINES, input_dir))
    assert sorted(collect_by_key(job.escalations.read())) == [
        "e00002",
        "e00003",
        "e00004",
    ]


def files_per_partition(df) -> set[int]:
    return set(Counter(path.rpartition("/")[0] for path in df.inputFiles()).values())


def test_small_alert_batch_writes_one_file_per_bucket(spark, folder):
    alerts_df = make_df(
        spark,
        [make_alert(n, at(seconds=n), 70.0, "High") for n in range(300)],
        schemas.ALERT_ARCHIVE,
    )
    job = TriageDeadlines(folder)
    job.replay(
        [alerts_df], [make_df(spark, [], schemas.SCHEMAS_BY_TABLE["analyst_feedback"])]
    )
    assert job.read().count() == 300 and files_per_partition(job.read()) == {1}
