"""Tests for parsing, file round trips, and table storage guarantees."""

import datetime as dt
import gzip
import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatelens.functions.clock import start_of_day
from gatelens.plans.event_store import EventStore
from gatelens.queries import ingest
from gatelens.sources import schemas
from gatelens.sources.alert_files import RECORD_KEYS, read_alert_csv, write_alert_csv
from gatelens.sources.event_lines import (
    select_rejected_lines,
    parse_and_validate_lines,
    select_valid_events,
    read_log_files,
)
from gatelens.sources.files import Folder, ManagedFolder
from gatelens.sources.layouts import BUCKETS_SETTING, Layout
from gatelens.sources.profiles import read_profiles, write_profiles
from gatelens.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_root,
)
from gatelens.sources.tables import MergeOnReadTable, RevisedTable, Table
from tests.support import (
    make_alert,
    assert_same_rows,
    at,
    write_data_folder,
    make_event,
    make_df,
    collect_by_key,
    make_log_line,
    collect_with_scan_count,
    settings,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    'say "hi"',
    "a\nb",
    "a\r\nb",
    "\\",
    "\\N",
    "null",
    "#x",
    "é😀",
    "\t",
]


def make_lines_df(spark, lines, first_id=0):
    rows = [
        {"line_id": line_id, "file_name": "drop.csv", "line": line}
        for line_id, line in enumerate(lines, first_id)
    ]
    return make_df(spark, rows, schemas.EVENT_LINES)


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_invalid_lines_are_rejected_with_first_matching_reason(spark):
    # Synthetic, deliberately malformed lines.
    bad_timestamps = [
        "2025-02-29 10:00:00",
        "2025-03-03",
        "2025-03-03 24:00:00",
        "2025-03-03 10:00:00Z",
        "2025-3-3 10:00:00",
    ]
    bad_timestamps += [
        "2025-03-03 10:00:60",
        "2025-03-03 10:00:00.1234567",
        " 2025-03-03 10:00:00",
        "0000-01-01 00:00:00",
    ]
    bad_numbers = ["NaN", "Infinity", "1e999", '"12,5"', "1d", "0x10", "1.2.3", "-"]
    expected_reasons = {
        make_log_line() + ",": "field_count",
        make_log_line().rpartition(",")[0]: "field_count",
        make_log_line(city='"unclosed', event_ts="never"): "field_count",
        " ": "field_count",
        make_log_line(entity_id='""', event_ts="never"): "missing_field",
        make_log_line(session_duration=""): "missing_field",
        **{
            make_log_line(event_ts=timestamp, latitude="north"): "bad_timestamp"
            for timestamp in bad_timestamps
        },
        **{
            make_log_line(ip_reputation_sim=number): "bad_number"
            for number in bad_numbers
        },
    }
    skipped_lines = [None, "", ",".join(schemas.EVENT.names), '"event_id",short']
    parsed_df = parse_and_validate_lines(
        make_lines_df(spark, [*expected_reasons, *skipped_lines])
    )

    assert {
        row.line: row.reason for row in select_rejected_lines(parsed_df).collect()
    } == expected_reasons
    assert select_valid_events(parsed_df).isEmpty()


def test_valid_lines_preserve_field_values(spark):
    fields = {
        "city": '"Port ""A"", East"',
        "browser": " a\\b ",
        "country": '""',
        "latitude": "-.5e1",
    }
    line = make_log_line(
        event_ts="2025-03-09T02:30:00.25", attack_type='"cut, short', **fields
    )
    row = select_valid_events(
        parse_and_validate_lines(make_lines_df(spark, [line]))
    ).first()

    assert (row.city, row.browser, row.country, row.latitude) == (
        'Port "A", East',
        " a\\b ",
        None,
        -5.0,
    )
    assert (row.event_ts, row.attack_type) == (
        dt.datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "cut, short",
    )


def test_ingest_keeps_latest_valid_line_regardless_of_arrival_order(spark, folder):
    store = EventStore(folder)
    store.seed(
        make_df(
            spark,
            [make_event(1, at(hours=1), city="Old"), make_event(2, at(hours=2))] * 2,
            schemas.ACCESS_EVENTS,
        )
    )
    newer_lines = [
        make_log_line(event_id="e00001", label="anomaly"),
        make_log_line(event_id="e00001", latitude="x"),
        make_log_line(),
    ]
    for lines, first_id in (
        (newer_lines, 10),
        ([make_log_line(event_id="e00001", label="stale")], 5),
        (newer_lines, 10),
    ):
        store.ingest(make_lines_df(spark, lines, first_id))

    events = {
        id_: (row["merge_action"], row["label"], row["city"])
        for id_, row in collect_by_key(store.events.read()).items()
    }
    assert events == {
        "e00001": ("replaced", "anomaly", None),
        "e00002": ("kept", "normal", None),
        "e00099": ("inserted", "normal", None),
    }
    assert (
        list(collect_by_key(store.quarantine.read(), "line_id")),
        store.last_line_id(),
    ) == ([11], 12)


def test_line_ids_follow_file_arrival_order(spark, tmp_path, cut_keys):
    lines = [f"line {i}" for i in range(60)]
    (tmp_path / "z-first.csv").write_text("\n".join(lines[:40]))
    (tmp_path / "a-second.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines[40:]).encode())
    )
    os.utime(tmp_path / "z-first.csv", (1, 1))

    lines_df = read_log_files(Folder(spark, str(tmp_path)), first_line_id=7)
    assert {row.line_id: row.line for row in lines_df.collect()} == dict(
        enumerate(lines, start=7)
    )


def test_landing_files_are_ingested_incrementally_and_exactly_once(
    spark, tmp_path, folder
):
    landing_dir = tmp_path / "drop, new"
    store = EventStore(folder)
    landing_dir.mkdir()
    for name, lines in (
        ("monday.csv", [make_log_line(), "broken"]),
        ("day two.csv", [make_log_line(label="anomaly")]),
    ):
        (landing_dir / name).write_text("\n".join(lines))
        store.ingest_files(Folder(spark, str(landing_dir)))
    store.ingest_files(Folder(spark, str(landing_dir)))

    assert [(row.label, row.line_id) for row in store.events.read().collect()] == [
        ("anomaly", 3)
    ]
    assert [(row.file_name, row.line) for row in store.quarantine.read().collect()] == [
        ("monday.csv", "broken")
    ]
    assert Folder(spark, str(landing_dir)).names() == ["day two.csv", "monday.csv"]


def test_alert_csv_round_trip_preserves_all_values(spark, folder):
    event_ts = dt.datetime(2025, 3, 9, 2, 30, 0, 123_456)
    rows = [
        make_alert(
            i,
            event_ts,
            0.1,
            "Low",
            city=text,
            top_features_json=text,
            latitude=1e-7 / 3,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_alert_csv(make_df(spark, rows[:8], schemas.ALERT_ARCHIVE), folder / "plain")
    write_alert_csv(
        make_df(spark, rows[8:], schemas.ALERT_ARCHIVE), folder / "packed", "gzip"
    )

    assert list(Path(folder.path).glob("packed/*.csv.gz"))
    assert_same_rows(read_alert_csv(folder), rows)


def test_exported_json_records_match_alerts(spark, tmp_path, folder):
    event_ts = dt.datetime(2025, 3, 9, 2, 30, 0, 999_999)
    flagged = [
        make_alert(i, event_ts, 70.5, "High", city=text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_dir = write_data_folder(
        tmp_path / "data",
        alert_archive=[*flagged, make_alert(99, event_ts, 3.0, "Low")],
    )
    records = collect_by_key(ingest.export_alert_records(spark, input_dir, folder.path))

    assert len(records) == len(flagged)
    for row in flagged:
        expected = {key: row.get(key, "2025-03-09T02:30:00.999") for key in RECORD_KEYS}
        assert json.loads(records[row["event_id"]]["record"]) == expected
    written_lines = [
        line
        for file in Path(folder.path).glob("*/part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(written_lines) == sorted(row["record"] for row in records.values())


def test_profile_round_trip_defaults_missing_lists_to_empty(spark, folder):
    null_profile = dict.fromkeys(schemas.ENTITY_PROFILES.names)
    edge_case = null_profile | {
        "entity_id": "Zoë ",
        "entity_type": "",
        "home_cities": EDGE_CASE_TEXTS,
        "active_hours": [22, None],
    }
    write_profiles(
        make_df(
            spark,
            [null_profile | {"entity_id": "zoë "}, edge_case],
            schemas.ENTITY_PROFILES,
        ),
        folder,
    )

    defaults = {"known_device_ids": [], "typical_resources": []}
    assert_same_rows(
        read_profiles(folder),
        [
            null_profile | defaults | {"entity_id": "zoë ", "home_cities": []},
            edge_case | defaults,
        ],
    )


def test_failed_write_is_not_visible_and_deletes_nothing(spark, folder):
    folder.write_bytes("notes.txt", b"somebody else's file")
    table = Table(folder)
    table.replace(spark.range(2))
    with pytest.raises(RuntimeError), table.commit() as pending_commit:
        spark.range(50).write.parquet(pending_commit.path)
        raise RuntimeError("stopped before the commit")
    assert ids(table) == [0, 1]

    table.replace(spark.range(7, 8))
    assert ids(table) == [7]
    assert folder.names() == ["000001-full", "000002-full", "000003-full", "notes.txt"]


def test_equivalent_paths_resolve_to_same_table(spark, tmp_path):
    table_dir = tmp_path / "march, week 1"
    paths = [
        os.path.relpath(table_dir),
        f"file://{table_dir}",
        f"file:{table_dir}/",
        f"{tmp_path}/./{table_dir.name}",
    ]
    for i, path in enumerate(paths):
        table = Table(Folder(spark, path))
        table.append(spark.range(i, i + 1))
        assert ids(table) == list(range(i + 1))


def test_tagged_appends_are_idempotent(spark, folder):
    table = Table(folder)
    for tag, start in (("a", 0), ("b", 10), ("a", 20)):
        table.append(spark.range(start, start + 1), tag)

    assert ids(table) == [0, 10]
    assert table.read_commit("b").first().id == 10
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")
    with pytest.raises(FileNotFoundError):
        Table(folder / "nothing").read()


def test_compaction_preserves_rows_and_tags_and_supersedes_old_files(spark, folder):
    table = MergeOnReadTable(
        folder,
        ["id"],
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        rewrite_after=2,
    )
    for size in (1, 2, 3, 4, 2):
        table.upsert(
            spark.range(size // 3, size).withColumn("n", F.lit(1).cast("long")),
            f"size-{size}",
        )

    assert [commit.name for commit in table.live()] == [
        "000004-full",
        "000005-part-size-4",
    ]
    superseded = [
        file
        for commit in table.superseded()
        for file in Path(commit.path).glob("part-*")
    ]
    for file in superseded:
        file.unlink()
    assert superseded and table.has("size-1")
    assert dict(table.read().collect()) == {0: 2, 1: 3, 2: 2, 3: 1}


def test_small_upsert_does_not_compact_large_table(spark, folder):
    table = MergeOnReadTable(folder, ["id"], lambda df: df.distinct(), rewrite_after=1)
    table.replace(spark.range(100_000))
    table.upsert(spark.range(99_999, 100_001))

    assert [commit.name for commit in table.live()] == ["000001-full", "000002-part"]
    assert table.read().count() == 100_001


def test_reads_prune_day_and_bucket_partitions(spark, folder):
    rows = [make_event(i, at(hours=i), entity_id=f"user-{i % 40}") for i in range(120)]
    events_df = make_df(spark, rows, schemas.ACCESS_EVENTS)
    by_day = Table(folder / "days", layout=Layout(day_of="event_ts"))
    by_entity = Table(folder / "entities", layout=Layout(bucket_of="entity_id"))
    lookup_df = events_df.filter("event_id = 'e00047'")
    for n_buckets, predicate in (
        ("8", "event_id < 'e00060'"),
        ("3", "event_id >= 'e00060'"),
    ):
        with settings(spark, {BUCKETS_SETTING: n_buckets}):
            by_day.append(events_df.filter(predicate))
            by_entity.append(events_df.filter(predicate))

    for scan_df, column in (
        (by_day.read(near=lookup_df), "part_day"),
        (by_entity.read_keys(["user-7"]), "part_bucket"),
    ):
        leaf = scan_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        assert (
            column in leaf.metadata().apply("PartitionFilters")
            and scan_df.columns == events_df.columns
        )
    assert collect_with_scan_count(lambda: by_day.read(near=lookup_df), spark)[1] == 24
    assert (
        collect_with_scan_count(
            lambda: by_day.read_since(start_of_day(at(days=3).date())), spark
        )[1]
        == 48
    )
    matched_rows, n_scanned = collect_with_scan_count(
        lambda: by_entity.read_keys(["user-7"]), spark
    )
    assert (
        sorted(row.event_id for row in matched_rows) == ["e00007", "e00047", "e00087"]
        and n_scanned < 30
    )
    assert (
        by_entity.read(near=lookup_df).count() == n_scanned
        and by_entity.read_keys([]).isEmpty()
    )


def test_revised_table_applies_revisions_to_pruned_reads(spark, folder):
    events_df = make_df(
        spark, [make_event(i, at(hours=i)) for i in range(120)], schemas.ACCESS_EVENTS
    )
    table = RevisedTable(folder, "event_id", Layout(day_of="event_ts"))
    table.append(events_df)
    for city in ("Oslo", "Bern"):
        table.revise(
            events_df.filter("event_id = 'e00030'").withColumn("city", F.lit(city))
        )
    second_day = collect_by_key(
        table.read(near=events_df.filter("event_id = 'e00047'"))
    )

    assert (
        len(table.latest().names("part_day=*")) == 5
        and table.read().columns == events_df.columns
    )
    assert sorted(second_day) == [f"e{i:05d}" for i in range(24, 48)]
    assert second_day["e00030"]["city"] == "Bern" and table.read().count() == 120
    assert table.read(near=events_df.limit(0)).isEmpty()


def test_scratch_files_use_shared_storage_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    with scratch_scope():
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            get_shared_root(spark).removeprefix("file:")
        )
    assert not scratch_file.exists()
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_retained_scratch_files_outlive_scope_until_released(spark):
    with scratch_scope() as retain:
        retained_df = retain(materialize(spark.range(3)))
    scratch_file = Path(retained_df.inputFiles()[0].removeprefix("file://"))
    assert retained_df.count() == 3
    release(retained_df)
    assert not scratch_file.exists()
