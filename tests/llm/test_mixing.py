"""Tests for data mixing: hierarchical token budgets against hand-computed values, and seeded sampling to fill them."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from gatelens.llm.mixing import MixtureLevel, Mixture
from tests.llm.support import LARGE_SCALE_CONF, documents, plain_words
from tests.support import rows_of, settings


def make_corpus_df(spark, rows):
    return documents(spark, rows, "lang string, source string")


def make_mixture(**options) -> Mixture:
    domain = MixtureLevel("domain", F.substring("source", 1, 1), {"w": 3, "x": 0})
    return Mixture(
        [
            domain,
            MixtureLevel("lang", F.col("lang")),
            MixtureLevel("source", F.col("source")),
        ],
        **options,
    )


@pytest.mark.parametrize(
    "total, expected",
    [
        # w1 can supply only 20 of its 75 tokens. Its sibling covers the shortfall; the other language is unaffected.
        (400, {"w1": 20, "w2": 130, "w3": 150, "b1": 100}),
        # English can supply only 220 of its 300 tokens. German covers the shortfall; the other domain is unaffected.
        (800, {"w1": 20, "w2": 200, "w3": 380, "b1": 200}),
        (1001, {"w1": 20, "w2": 200, "w3": 400, "b1": 381}),
        (10**15, {"w1": 20, "w2": 200, "w3": 400, "b1": 2000}),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, total, expected
):
    leaves = [
        ("en", "w1", 10),
        ("en", "w2", 100),
        ("de", "w3", 200),
        ("en", "b1", 1000),
        ("en", "x1", 50),
    ]
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, "a " * size, lang, source)
            for doc_id, (lang, source, size) in enumerate(leaves)
        ],
    )
    plan = rows_of(make_mixture(total_tokens=total, max_epochs=2).plan(docs_df))
    assert {leaf["path"][-1]: leaf["budget"] for leaf in plan} == expected


@pytest.mark.parametrize("at_scale", [False, True])
def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark, at_scale):
    rng = random.Random(16)
    sources = ["w1"] * 6 + ["w2", "b1", None]
    rows = [
        (
            doc_id,
            "a " * rng.randint(1, 9),
            rng.choice(["en", None]),
            rng.choice(sources),
        )
        for doc_id in range(200)
    ]
    rows += [
        (None, "no id", "en", "w1"),
        (300, None, "en", "w1"),
        (301, " ", "fr", "w9"),
    ]
    rows += [(302, "a " * 500, "en", "w1")]
    docs_df = make_corpus_df(spark, rows + rows[:3])
    mixture = make_mixture(seed=7)
    with settings(spark, LARGE_SCALE_CONF if at_scale else {}):
        plan = rows_of(mixture.plan(docs_df))
        sampled_df = mixture.draw(docs_df)
        actual = Counter(
            (row["doc_id"], row["epoch"], row["tokens_taken"])
            for row in rows_of(sampled_df)
        )
    assert "Python" not in sampled_df._jdf.queryExecution().executedPlan().toString()

    row_counts = Counter(row[0] for row in rows + rows[:3])
    token_counts = {
        doc_id: row_counts[doc_id] * len(plain_words(text)) for doc_id, text, *_ in rows
    }
    assert sum(leaf["budget"] for leaf in plan) == sum(token_counts.values())
    sort_keys = F.expr(
        "transform(array(0L, 1L, 2L), epoch -> xxhash64(7, epoch, doc_id))"
    )
    sort_keys, expected = dict(docs_df.select("doc_id", sort_keys).collect()), Counter()
    for leaf in plan:
        doc_ids = [
            doc_id
            for doc_id, _, *path in rows
            if path == leaf["path"][1:] and token_counts[doc_id]
        ]
        stream = [
            (doc_id, epoch)
            for epoch in range(3)
            for doc_id in sorted(doc_ids, key=lambda id_: sort_keys[id_][epoch])
        ]
        end_offsets = accumulate(token_counts[doc_id] for doc_id, _ in stream)
        for (doc_id, epoch), end in zip(stream, end_offsets):
            tokens_taken = (
                token_counts[doc_id] - max(end - leaf["budget"], 0)
            ) // row_counts[doc_id]
            if tokens_taken > 0:
                expected[doc_id, epoch, tokens_taken] = row_counts[doc_id]
    assert actual == expected and {epoch for _, epoch, _ in actual} == {0, 1, 2}


def test_leaf_meets_budget_exactly_when_documents_exceed_it(spark):
    rows = [(doc_id, "a " * 50, "en", "web") for doc_id in range(200)]
    rows += [(300, "a " * 3000, "en", "books"), (301, "a " * 400_000, "en", "books")]
    docs_df = make_corpus_df(spark, rows)
    mixture = Mixture([MixtureLevel("source", F.col("source"))], total_tokens=5000)
    plan_df = mixture.plan(docs_df)
    report = rows_of(
        mixture.report(plan_df, mixture.draw(docs_df, plan_df)).orderBy("path")
    )
    expected = [(["books"], 403_000, 2500, 2500, 1), (["web"], 10_000, 2500, 2500, 50)]
    assert [tuple(leaf.values()) for leaf in report] == expected


def test_budgets_match_iterative_redistribution_reference(spark):
    rng = random.Random(18)
    token_counts = {
        (domain, lang, f"{domain}{i}"): rng.choice([3, 20, 150, 900])
        for domain in "wbc"
        for lang in ("en", "de", "fr")
        for i in range(rng.randint(1, 4))
    }

    def allocate_budget(path: tuple, budget: Fraction) -> dict[tuple, Fraction]:
        if len(path) == 3:
            return {path: budget}
        capacity = Counter()
        for leaf, size in token_counts.items():
            capacity[leaf[: len(path) + 1]] += 2 * size * (leaf[: len(path)] == path)
        allocated = dict.fromkeys(+capacity, Fraction(0))
        while remaining := budget - sum(allocated.values()):
            weights = {
                node: 3 if node == ("w",) else 1
                for node in allocated
                if allocated[node] < capacity[node]
            }
            for node, weight in weights.items():
                allocated[node] = min(
                    allocated[node] + remaining * weight / sum(weights.values()),
                    Fraction(capacity[node]),
                )
        return {
            leaf: share
            for node in allocated
            for leaf, share in allocate_budget(node, allocated[node]).items()
        }

    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, "a " * token_counts[path], *path[1:])
            for doc_id, path in enumerate(token_counts)
        ],
    )
    actual = {
        tuple(leaf["path"]): leaf["budget"]
        for leaf in rows_of(make_mixture(max_epochs=2).plan(docs_df))
    }
    expected = allocate_budget((), Fraction(sum(token_counts.values())))
    # Each of the three levels adds less than one token of rounding error.
    assert actual.keys() == expected.keys() and all(
        abs(actual[leaf] - expected[leaf]) < 3 for leaf in actual
    )
    assert sum(actual.values()) == sum(token_counts.values())


def test_empty_input_returns_no_rows(spark):
    assert rows_of(make_mixture().draw(make_corpus_df(spark, []))) == []
