"""Tests that lookups, pagination and search match a full scan while reading only a fraction of the rows."""

import re
from pathlib import Path

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatelens.desk.queue import AlertFilter, with_pagination
from gatelens.desk.search import SEARCH_FIELDS, SearchIndex, extract_required_trigrams
from gatelens.desk.store import DeskStore
from gatelens.sources.files import Folder
from gatelens.sources.schemas import ALERT_ARCHIVE
from gatelens.sources.scratch import materialize
from tests.support import make_alert, at, make_df, rows_of, collect_with_scan_count

N_EVENTS = 60_000


@pytest.fixture(scope="module")
def archive(spark):
    """Build a skewed archive: one entity has a third of the events, and many alerts tie on risk and timestamp."""
    column_sql = {
        "event_id": "concat('e/', pmod(id * 7919, 60013))",
        "entity_id": "IF(id % 3 = 0, 'Gateway', concat('user-', id % 1000))",
        "event_ts": "TIMESTAMP_NTZ '2025-03-09 02:00:00' + make_dt_interval(0, 0, int(id % 11))",
        "source_ip": "nullif(concat('192.0.', id % 7, '.', id % 250), '192.0.0.0')",
        "resource_accessed": "array('wiki', 'Wiki', 'Grand-Livre-É', 'a.b', '', '😀😀😀')[int(id % 6)]",
        "risk_score": "35 + id % 47 / 10",
        "risk_level": "IF(id % 47 < 5, 'Low', 'Medium')",
        "predicted_attack_type": "IF(id % 997 = 0, 'brute_force', 'normal')",
    }
    columns = [
        F.expr(column_sql.get(field.name, "NULL"))
        .cast(field.dataType)
        .alias(field.name)
        for field in ALERT_ARCHIVE
    ]
    return materialize(spark.range(N_EVENTS).select(*columns))


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    return Folder(spark, tmp_path_factory.mktemp("desk"))


@pytest.fixture(scope="module")
def store(archive, location):
    store = DeskStore(location)
    store.add(archive, "all")
    return store


@pytest.fixture(scope="module")
def queue(archive):
    return rows_of(
        with_pagination(archive)
        .orderBy("position")
        .select("event_id", "predicted_attack_type")
    )


def test_alert_and_entity_lookups_scan_few_rows(spark, archive, store):
    hot_key_row = archive.filter("entity_id = 'Gateway'").first()
    rows, n_scanned = collect_with_scan_count(
        lambda: store.with_ids([hot_key_row.event_id, "unknown"]), spark
    )
    assert (
        rows == [hot_key_row] and n_scanned <= 3000
    ), "the 1,818 events of that entity and time lie on three pages"

    rows, n_scanned = collect_with_scan_count(
        lambda: store.of_entities(["user-7", "USER-8"]), spark
    )
    assert (
        sorted(rows) == sorted(archive.filter("entity_id = 'user-7'").collect())
        and n_scanned < N_EVENTS / 20
    )
    assert store.with_ids(["unknown"]).isEmpty()


@pytest.mark.parametrize("table", ["events", "ids"])
def test_parquet_bloom_filters_exclude_missing_id(store, location, table):
    files = [str(file) for file in Path(location.path, table).rglob("*.parquet")]
    probe_sql = "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'event_id', 'e/30000x')"
    assert {
        excludes for (excludes,) in duckdb.execute(probe_sql, [files]).fetchall()
    } == {True}


@pytest.mark.parametrize("attack_type, size", [(None, 15_000), ("brute_force", 20)])
def test_cursor_pagination_matches_queue_order(store, queue, attack_type, size):
    cursor, seen_ids = None, []
    while (
        page := store.page(cursor, AlertFilter(attack_type=attack_type), size)
        .select("event_id", "cursor")
        .collect()
    ):
        cursor = page[-1].cursor
        seen_ids = seen_ids + [row.event_id for row in page]
    assert seen_ids == [
        row["event_id"]
        for row in queue
        if attack_type in (None, row["predicted_attack_type"])
    ]


def test_deep_page_scan_skips_preceding_and_following_rows(spark, store, queue):
    cursor = store.page(size=30_000).filter("position = 30000").first().cursor
    page, n_scanned = collect_with_scan_count(lambda: store.page(cursor), spark)
    assert [row.event_id for row in page] == [
        row["event_id"] for row in queue[30_000:30_050]
    ]
    assert n_scanned < len(queue) / 10


def test_cursor_is_stable_when_alerts_are_added(spark, folder):
    store = DeskStore(folder)
    store.add(
        make_df(
            spark,
            [make_alert(n, at(), 90.0 - n, "High") for n in range(4)],
            ALERT_ARCHIVE,
        ),
        "first",
    )
    cursor = store.page(size=2).collect()[-1].cursor
    store.add(
        make_df(
            spark,
            [make_alert(8, at(), 99.0, "High"), make_alert(9, at(), 87.5, "High")],
            ALERT_ARCHIVE,
        ),
        "second",
    )
    assert [row.event_id for row in store.page(cursor).collect()] == [
        "e00002",
        "e00009",
        "e00003",
    ]


@pytest.mark.parametrize(
    "pattern, trigrams",
    [
        ("^198[.]5", [{"198", "98.", "8.5"}]),
        (r"abcd?e|x\.y\d+", [{"abc"}, {"x.y"}]),
        ("abc(d|e)*[fg]hij", [{"abc", "hij"}]),
        *[
            (pattern, None)
            for pattern in (
                "",
                "q3",
                "abc|",
                "[^ -~]",
                "(?x)a b c d",
                r"\x61bcd",
                "[^]abc]",
                "(abc",
            )
        ],
    ],
)
def test_extracts_trigrams_only_from_required_literals(pattern, trigrams):
    assert extract_required_trigrams(pattern) == trigrams


REGEX_FRAGMENTS = st.sampled_from(
    [
        *"aab.|",
        "ab",
        "ba",
        r"\.",
        "[a]",
        "[^a]",
        "[ab]",
        "(a|bb)",
        "b?",
        "a*",
        "b+",
        "a{2}",
    ]
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(REGEX_FRAGMENTS, max_size=7).map("".join), st.data())
def test_every_match_contains_required_trigrams(pattern, data):
    value = data.draw(st.from_regex(pattern, fullmatch=True))
    assert any(
        all(trigram in value for trigram in branch)
        for branch in extract_required_trigrams(pattern) or [[]]
    )


def test_indexed_search_matches_full_scan_and_prunes_candidates(archive, folder):
    SearchIndex.build(archive, folder)
    index, max_risks = SearchIndex.open(folder), {}
    for row in rows_of(archive.select("risk_score", *SEARCH_FIELDS)):
        for field in SEARCH_FIELDS:
            max_risks[field, row[field]] = max(
                max_risks.get((field, row[field]), 0), row["risk_score"]
            )

    selective_patterns = [
        "USER-77",
        "livre-É|^wiki$",
        "😀😀😀",
        r"a\.b",
        "USER-77",
        "nowhere",
    ]
    broad_patterns = ["", "a.b", "[^ -~]"]
    for patterns in (selective_patterns, broad_patterns):
        hits = rows_of(index.search(patterns).orderBy("position"))
        for pattern in patterns:
            matches = [
                item
                for item in max_risks
                if item[1] is not None and re.search(pattern.lower(), item[1].lower())
            ]
            expected = list(
                enumerate(
                    sorted(matches, key=lambda item: (-max_risks[item], item)), start=1
                )
            )
            actual = [
                (row["position"], (row["field"], row["value"]))
                for row in hits
                if row["search_text"] == pattern
            ]
            assert actual == expected
    assert (
        index.candidates(selective_patterns).count() < 20
        and index.candidates(broad_patterns).count() == len(max_risks) - 1
    )
