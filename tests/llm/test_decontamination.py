"""Tests for multi-pattern search and benchmark contamination marking against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from gatelens.llm.decontamination import Decontaminator
from gatelens.llm.kernels.wu_manber import PatternSet
from tests.llm.support import LARGE_SCALE_CONF, documents, lower_ascii, generate_text
from tests.support import make_df, rows_of, settings


def make_benchmark_df(spark, rows):
    return make_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in rows],
        "item_id long, text string",
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, list[int], list[str]]:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@examples(deadline=None, database=None)
@given(
    st.text("ab", max_size=70),
    st.lists(st.text("ab", min_size=1, max_size=12), max_size=4),
    st.integers(1, 70),
)
def test_finds_all_pattern_occurrences(fragment, patterns, length):
    text = fragment * 20
    patterns = [
        pattern
        for pattern in [*patterns, text[3 : 3 + length], text[-length:]]
        if pattern
    ]
    lengths = np.array([len(pattern) for pattern in patterns], np.int64)
    matches = PatternSet(
        "".join(patterns).encode(), np.cumsum(lengths) - lengths, lengths
    ).find(text.encode())
    assert sorted(zip(*matches)) == [
        (start, pattern_id)
        for start in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


@pytest.mark.parametrize(
    "at_scale, parts_per_scan", [(False, 1), (True, 1), (True, 2), (True, 9)]
)
def test_mark_matches_brute_force(spark, at_scale, parts_per_scan):
    rng = random.Random(15)
    long_item = generate_text(rng, 25)
    short_item = generate_text(rng, 12)
    items = [
        (9, long_item),
        (10, long_item[:90]),
        (10, short_item),
        (10, short_item),
        (2, "Q"),
        (3, "x y"),
        (None, "no id here"),
    ]
    items += [(4, None), (5, ""), (6, "?!"), (7, "la la la la la la")]
    texts = [
        None,
        "",
        "...",
        "ends in x",
        "y starts",
        "q",
        "qq xy",
        "X,\n\0 Y_q",
        "No id here.",
        "la " * 30,
    ]
    texts += [f"{generate_text(rng, 9000)} {short_item.replace(' ', ' - ')}"]
    texts += [
        long_item.upper(),
        f"pre{long_item[30:150]}post",
        f"{long_item} {short_item} {long_item}",
    ]
    rows = [*enumerate(texts), (5, "q"), (5, "another text"), (None, short_item)]
    marker = (
        Decontaminator(5, part_bytes=200, parts_per_scan=parts_per_scan)
        if at_scale
        else Decontaminator(window=5)
    )
    with settings(spark, LARGE_SCALE_CONF if at_scale else {}):
        actual = rows_of(
            marker.mark(
                documents(spark, rows).coalesce(1), make_benchmark_df(spark, items)
            )
        )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == brute_force(
            row["text"], items, 5
        )


def test_clean_preserves_uncontaminated_rows_and_empty_inputs_are_handled(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None), (3, "c")])
    benchmark_df = make_benchmark_df(spark, [(1, "B")])
    assert rows_of(
        Decontaminator().clean(docs_df, benchmark_df).orderBy("doc_id")
    ) == rows_of(docs_df.filter("doc_id > 1"))
    assert Decontaminator().clean(docs_df, make_benchmark_df(spark, [])).count() == 3
    assert rows_of(Decontaminator().mark(documents(spark, []), benchmark_df)) == []


@pytest.mark.parametrize(
    "marker",
    [Decontaminator(), Decontaminator(part_bytes=2)],
    ids=["one part", "three parts"],
)
def test_small_benchmark_uses_one_udf_pass_without_join_or_shuffle(
    spark, capsys, marker
):
    docs_df = documents(spark, [(1, "a b"), (2, "c")])
    benchmark_df = make_benchmark_df(spark, [(1, "b"), (2, "d"), (3, "e")])
    for result_df in (
        marker.mark(docs_df, benchmark_df),
        marker.clean(docs_df, benchmark_df),
    ):
        result_df.explain()
        plan = capsys.readouterr().out
        assert (
            plan.count("ArrowEvalPython") == 1
            and "Join" not in plan
            and "Exchange" not in plan
        )
