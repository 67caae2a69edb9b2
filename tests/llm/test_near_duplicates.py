"""Tests for the prefix-tree similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from gatelens.llm.kernels.prefix_tree import find_similar_sets, spanning_forest_edges
from gatelens.llm.near_duplicates import JaccardJoin
from tests.llm.support import (
    LARGE_SCALE_CONF,
    documents,
    replace_random_words,
    plain_words,
    generate_text,
)
from tests.support import collect_by_key, rows_of, settings


def shingles(text: str | None, size: int = 3) -> frozenset:
    words = plain_words(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def find_similar_pairs(sets: dict[int, frozenset]) -> dict[tuple[int, int], float]:
    pairs = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b]]
    similarity = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(value)
        for pair, value in similarity.items()
        if value >= Fraction(4, 5)
    }


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base_text = generate_text(rng, 70)
    boilerplate = generate_text(rng, 30)
    long_text = generate_text(rng, 8000)
    edit_chain = [generate_text(rng, 50)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    corpus = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "one two",
        "É",
        "é",
        long_text,
        replace_random_words(rng, long_text, 40),
        *edit_chain,
        *[base_text] * 9,
    ]
    corpus += [" ".join(map(str, range(count))) for count in (12, 10, 8)]
    corpus += [
        replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(45)
    ]
    corpus += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 9))}" for _ in range(25)
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(corpus)), corpus))


@examples(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=12),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_prefix_tree_pairs_match_brute_force(sets, threshold):
    indices = np.arange(len(sets))
    actual = find_similar_sets(
        [np.array(sorted(elements)) for elements in sets], indices, indices, threshold
    )
    assert sorted(map(tuple, actual.tolist())) == [
        (i, j, len(sets[i] & sets[j]))
        for i, j in permutations(range(len(sets)), 2)
        if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])
    ]


def test_spanning_forest_edges_point_to_smallest_node_in_component():
    nodes, roots = spanning_forest_edges(
        np.array([9, 7, 5, 20, 4]), np.array([7, 5, 8, 30, 4])
    )
    assert dict(zip(nodes, roots)) == {7: 5, 8: 5, 9: 5, 30: 20}


@pytest.mark.parametrize("at_scale", [False, True])
def test_connected_components_match_brute_force(spark, texts, at_scale):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b in find_similar_pairs(sets):
        min_root, max_root = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in component_ids.items()
        }
    join = JaccardJoin(words=3, tile_sets=6) if at_scale else JaccardJoin(words=3)
    with settings(spark, LARGE_SCALE_CONF if at_scale else {}):
        actual = collect_by_key(
            join.components(documents(spark, texts.items())), "doc_id"
        )
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == component_ids
    assert {doc_id: row["n_shingles"] for doc_id, row in actual.items()} == {
        doc_id: len(shingle_set) for doc_id, shingle_set in sets.items()
    }


def test_links_include_all_similar_pairs_of_distinct_sets(spark, texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items() if shingles(text)}
    representatives = {
        shingle_set: min(doc_id for doc_id in sets if sets[doc_id] == shingle_set)
        for shingle_set in sets.values()
    }
    links, members = map(
        rows_of,
        JaccardJoin(words=3, tile_sets=16).links(documents(spark, texts.items())),
    )
    expected = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in representatives.items()}
    )
    assert sorted(tuple(row.values()) for row in links) == [
        (*pair, value) for pair, value in expected.items()
    ]
    duplicates = {
        doc_id: representatives[shingle_set]
        for doc_id, shingle_set in sets.items()
        if representatives[shingle_set] != doc_id
    }
    assert {row["doc_id"]: row["representative"] for row in members} == duplicates


@pytest.mark.parametrize("at_scale", [False, True])
def test_deduplication_handles_duplicate_and_null_ids(spark, at_scale):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "c"),
        (5, "d"),
        (5, "e"),
        (6, "e"),
    ]
    docs_df = documents(spark, rows)
    with settings(spark, LARGE_SCALE_CONF if at_scale else {}):
        deduplicated_df = JaccardJoin().keep_one_of_each(docs_df)
        actual = rows_of(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row["doc_id"], row["text"]) for row in actual) == [
        (1, "a b"),
        (3, None),
        (4, None),
        (5, "d"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(JaccardJoin().components(documents(spark, []))) == []
