"""Test suffix sorting and repeated substring removal against brute-force references."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatelens.llm.corpus import read_table
from gatelens.llm.kernels.anchors import anchor_windows
from gatelens.llm.kernels.induced_sort import sort_suffixes
from gatelens.llm.kernels.spill import SpillQueue, Workspace
from gatelens.llm.queries import PASSAGE_BYTES, repeated_passages
from gatelens.llm.repeats import RepeatRemover
from tests.llm.support import (
    LARGE_SCALE_CONF,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_by_key, rows_of, settings


def brute_force(
    texts: list[str | None], window: int
) -> dict[str | None, tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in encoded
        for start in range(len(text) - window + 1)
    )
    results = {}
    for original, text in zip(texts, encoded):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[original] = [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], kept_bytes
    return results


@examples(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(1, 4), max_size=30),
    st.integers(1, 4),
    st.sampled_from([600, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, n_repeats, memory_bytes):
    text = [*pattern * n_repeats, 0]
    suffix_array, lcp = sort_suffixes(np.array(text), 5, Workspace(memory_bytes))
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in zip(expected, expected[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


def test_suffix_sort_spills_to_disk_when_over_memory_budget():
    half = np.random.default_rng(1).integers(1, 4, 100_000, np.uint16)
    text = np.concatenate([half, half, [0]])
    expected = sort_suffixes(text, 4, Workspace(1 << 30))
    workspace = Workspace(1 << 19)
    tracemalloc.start()
    try:
        actual = sort_suffixes(text, 4, workspace)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert all(map(np.array_equal, actual, expected)) and actual[1].max() >= len(half)
    assert peak_bytes < 1.5 * 2**20 and workspace.spilled_bytes > 20 * peak_bytes


def test_spill_queue_merges_interleaved_runs_in_order():
    keys = np.random.default_rng(2).permutation(2000)
    queue = SpillQueue(Workspace(0))
    popped = []
    for run in np.split(keys, 100):
        queue.push(np.stack([np.sort(run), -np.sort(run)]))
    while queue:
        popped.append(queue.peek(7)[:, :5])
        queue.drop_through(popped[-1][0, -1])
    assert np.array_equal(np.hstack(popped), [np.arange(2000), -np.arange(2000)])


@pytest.mark.parametrize("length", [1, 13, 40])
def test_each_window_has_one_anchor_shared_by_identical_windows(length):
    passage = generate_text(random.Random(3), 3000).encode()
    texts = [b"", passage, b"short", b"ab" * 300, passage[777:] + b"x" * 90, b""]
    anchors, coverage = {}, Counter()
    for text_index, anchor, first, last, _ in zip(
        *anchor_windows(texts, 40, length, 1000)
    ):
        for start in range(first, last + 1):
            assert (
                anchors.setdefault(texts[text_index][start : start + 40], anchor)
                == anchor
            )
            coverage[text_index, start] += 1
    assert coverage == Counter(
        (i, start) for i, text in enumerate(texts) for start in range(len(text) - 39)
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(4)
    base_text = generate_text(rng, 60)
    passage = generate_text(rng, 8)
    phrase = generate_text(rng, 12)
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        base_text,
        base_text,
        "z" * 24,
        "y" * 25,
        "ab" * 40,
        f"{phrase} | {phrase}",
    ]
    texts += [
        "é" + "0123456789" * 2 + "abcdé",
        "©" + "0123456789" * 2 + "abcdè",
        f"{generate_text(rng, 9000)} {passage}",
    ]
    texts += [replace_random_words(rng, base_text, 2) for _ in range(40)]
    texts += [
        f"{generate_text(rng, 3)} {passage} {generate_text(rng, 3)}" for _ in range(40)
    ]
    null_or_duplicate_id_rows = [
        (None, passage),
        (None, "no id"),
        (9, "the id of another text"),
        (500, "q" * 24),
        (500, "q" * 24),
    ]
    return [*enumerate(texts), *null_or_duplicate_id_rows]


@pytest.mark.parametrize(
    "at_scale, report_bytes", [(False, None), (True, None), (True, 18)]
)
def test_removal_matches_brute_force(spark, at_scale, report_bytes):
    rows = make_edge_case_rows()
    size_kwargs = {"shard_bytes": 2000, "memory_bytes": 200_000} if at_scale else {}
    remover = RepeatRemover(24, report_bytes=report_bytes, **size_kwargs)
    with settings(spark, LARGE_SCALE_CONF if at_scale else {}):
        actual = rows_of(remover.remove(documents(spark, rows)))
    expected = brute_force([text for _, text in rows], 24)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        assert (row["removed_spans"], row["kept_bytes"]) == expected[row["text"]]
        assert row["spans"] == "extra"
    if report_bytes:
        expected_reported = brute_force([text for _, text in rows], report_bytes)
        assert [row["repeated_spans"] for row in actual] == [
            expected_reported[row["text"]][0] for row in actual
        ]
    kept_text_by_id = {row["doc_id"]: row["kept_text"] for row in actual}
    assert [kept_text_by_id[doc_id] for doc_id in (0, 1, 2, 4, 6, 7, 10)] == [
        None,
        "",
        "tiny",
        "",
        "z" * 24,
        "",
        "",
    ]


@pytest.mark.parametrize("at_scale", [False, True])
def test_keep_first_matches_sequential_scan(spark, at_scale):
    docs_df = documents(spark, reversed(make_edge_case_rows())).withColumn(
        "content", F.xxhash64("text")
    )
    size_kwargs = {"shard_bytes": 2000, "memory_bytes": 30_000} if at_scale else {}
    with settings(spark, LARGE_SCALE_CONF if at_scale else {}):
        deduplicated_df = RepeatRemover(24, keep_first=True, **size_kwargs).remove(
            docs_df
        )
        actual = rows_of(deduplicated_df.orderBy(F.asc_nulls_last("doc_id"), "content"))
    assert len(actual) == len(make_edge_case_rows())
    seen = set()
    for (_, text), rows in groupby(
        actual, lambda row: (row["doc_id"], (row["text"] or "").encode())
    ):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - 23):
            if text[start : start + 24] in seen:
                removal_mask[start : start + 24] = b"\1" * 24
            seen.add(text[start : start + 24])
        assert {row["kept_bytes"] for row in rows} == {
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            )
        }
    kept_text_by_id = {row["doc_id"]: row["kept_text"] for row in actual}
    assert [kept_text_by_id[doc_id] for doc_id in (0, 4, 5, 500)] == [
        None,
        dict(make_edge_case_rows())[4],
        "",
        "q" * 24,
    ]


def test_shared_prefix_with_distinct_suffixes_does_not_cause_anchor_skew(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_sort_shards = RepeatRemover._sort_shards
    hot_anchor_bytes = []
    prefix = generate_text(rng, 30)
    texts = [f"{prefix} {i} {generate_text(rng, 30)}" for i in range(40)]

    def sort_shards_spy(remover, pieces_df):
        hot_groups = pieces_df.filter("popular").groupBy("home")
        hot_anchor_bytes.extend(
            size for _, size in hot_groups.agg(F.sum(F.length("text"))).collect()
        )
        return original_sort_shards(remover, pieces_df)

    monkeypatch.setattr(RepeatRemover, "_sort_shards", sort_shards_spy)
    actual = rows_of(
        RepeatRemover(100, shard_bytes=2000, report_bytes=11).remove(
            documents(spark, enumerate(texts))
        )
    )
    expected = brute_force(texts, 100)
    expected_reported = brute_force(texts, 11)
    assert [(row["removed_spans"], row["kept_bytes"]) for row in actual] == [
        expected[row["text"]] for row in actual
    ]
    assert [row["repeated_spans"] for row in actual] == [
        expected_reported[row["text"]][0] for row in actual
    ]
    assert max(hot_anchor_bytes) <= 2000


@pytest.mark.parametrize("keep_first", [False, True])
def test_variable_length_periodic_runs_do_not_produce_one_piece_per_byte(
    spark, monkeypatch, keep_first
):
    # The periodic texts are synthetic test data.
    texts = [f"{i}<{'on and ' * (60 + i)}>{i % 30} and so on" for i in range(40)]
    original_pieces = RepeatRemover._pieces
    piece_counts = []

    def pieces_spy(remover, *args):
        pieces_df = original_pieces(remover, *args)
        piece_counts.append(pieces_df.count())
        return pieces_df

    monkeypatch.setattr(RepeatRemover, "_pieces", pieces_spy)
    deduplicated_df = RepeatRemover(
        48, shard_bytes=16_000, keep_first=keep_first
    ).remove(documents(spark, enumerate(texts)))
    corpus, expected = "\n".join(texts), []
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - 47):
            first = corpus.find(text[start : start + 48])
            last = corpus.rfind(text[start : start + 48])
            if first < (corpus.find(text) + start if keep_first else last):
                removal_mask[start : start + 48] = b"\1" * 48
        expected.append(
            bytes(
                byte
                for byte, is_removed in zip(text.encode(), removal_mask)
                if not is_removed
            )
        )
    assert [
        row["kept_bytes"] for row in rows_of(deduplicated_df.orderBy("doc_id"))
    ] == expected
    assert len(piece_counts) > 1 and sum(piece_counts) < 20 * len(texts)


@pytest.mark.parametrize("keep_first", [False, True])
def test_empty_input_returns_no_rows(spark, keep_first):
    assert (
        rows_of(RepeatRemover(keep_first=keep_first).remove(documents(spark, []))) == []
    )


def test_query_matches_brute_force(spark, data_root):
    docs = rows_of(read_table(spark, data_root / "sf0.001", "documents"))
    expected = brute_force([doc["text"] for doc in docs], 400)
    actual = repeated_passages(spark, data_root / "sf0.001")
    actual = collect_by_key(actual, "doc_id")
    expected_reported = brute_force([doc["text"] for doc in docs], PASSAGE_BYTES)
    for doc in docs:
        (spans, kept_bytes), size = expected[doc["text"]], len(doc["text"].encode())
        n_repeated = sum(
            span["end"] - span["start"] for span in expected_reported[doc["text"]][0]
        )
        assert actual[doc["doc_id"]].pop("n_repeated") == n_repeated
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert list(actual[doc["doc_id"]].values()) == [
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        ]
