"""Tests for the GRU language model: gradients, normalisation, exact counts and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatelens.llm.kernels import gru
from gatelens.llm.language_model import LanguageModel
from gatelens.llm.queries import language_model_scores
from tests.llm.support import documents, plain_words, generate_text
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def weights() -> gru.Weights:
    rng = np.random.default_rng(6)
    initial_weights = gru.init_weights(
        np.arange(1.0, 13), class_size=4, embedding=3, hidden=5, seed=1
    )
    return {
        name: value + rng.normal(0, 0.4, value.shape)
        for name, value in initial_weights.items()
    }


def prefix_log_likelihood(
    weights: gru.Weights, *symbols: int, steps: int = 32
) -> float:
    """Return the log-probability that a document starts with the given symbols."""
    return gru.log_likelihoods(
        weights,
        np.array([*symbols, gru.EOS_SYMBOL]),
        np.array([0, len(symbols)]),
        steps,
    )[0]


def test_gradients_match_finite_differences(weights):
    stream = np.array([3, 7, 0, 11, 0, 5, 5, 2, 9, 0])
    offsets = np.array([0, 3, 5, 10])
    inputs = np.roll(stream, 1).reshape(2, 5).T
    targets = stream.reshape(2, 5).T
    gradients, _ = gru.window_gradients(weights, inputs, targets, np.zeros((2, 5)))
    for name, value in weights.items():
        delta = np.random.default_rng(7).normal(0, 1e-6, value.shape)
        ll_plus, ll_minus = (
            gru.log_likelihoods(
                weights | {name: value + sign * delta}, stream, offsets
            ).sum()
            for sign in (1, -1)
        )
        assert (ll_minus - ll_plus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-5
        ), name


def test_likelihood_matches_reference_forward_pass(weights):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    symbols = np.random.default_rng(3).integers(1, 12, 2000)
    state = np.zeros(5)
    prev_symbol = gru.EOS_SYMBOL
    total = 0.0
    for symbol in symbols:
        input_proj = (
            weights["embedding"][prev_symbol] @ weights["from_input"]
            + weights["gate_bias"][:, 0]
        )
        state_proj = state @ weights["from_state"]
        reset_gate, update_gate = 1 / (1 + np.exp(input_proj[:2] + state_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * state_proj[2]
        )
        (class_id, member_id), prev_symbol = divmod(symbol, 4), symbol
        total += log_softmax(weights["to_class"] @ state + weights["class_bias"][:, 0])[
            class_id
        ]
        total += log_softmax(
            weights["to_member"][class_id] @ state
            + weights["member_bias"][class_id, :, 0]
        )[member_id]
    assert prefix_log_likelihood(weights, *symbols) == pytest.approx(total)


def test_next_symbol_probabilities_sum_to_one(weights):
    log_probs = [
        prefix_log_likelihood(weights, 4, 9, symbol)
        - prefix_log_likelihood(weights, 4, 9)
        for symbol in range(12)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_state_is_carried_across_windows_but_not_across_documents(weights):
    rng = np.random.default_rng(8)
    docs = [
        [*rng.integers(1, 12, length), gru.EOS_SYMBOL] for length in (0, 300, 7, 70)
    ]
    batch_scores = gru.log_likelihoods(
        weights, np.concatenate(docs), np.cumsum([0, *map(len, docs)]), steps=1
    )
    assert batch_scores == pytest.approx(
        [prefix_log_likelihood(weights, *doc, steps=1000) for doc in docs]
    )


def test_counts_are_exact_whether_words_are_broadcast_or_joined(spark):
    rng = random.Random(9)
    rows = list(
        enumerate(
            [
                None,
                "",
                "Ka KA\tka",
                "É é",
                generate_text(rng, 3000),
                *[generate_text(rng, 40) for _ in range(40)],
            ]
        )
    )
    rows += [rows[2], (None, "no id")]
    is_held_out = {doc_id: doc_id is not None and doc_id % 5 == 3 for doc_id, _ in rows}
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out[doc_id]
        for token in [*plain_words(text), None]
    )
    total = counts.total()

    def score_documents(broadcast_words: int, partitions: int) -> list[dict]:
        model = LanguageModel(
            classes=3,
            class_size=4,
            endings=6,
            shard_tokens=1500,
            broadcast_words=broadcast_words,
        )
        return rows_of(
            model.score(
                documents(spark, rows).repartition(partitions), F.col("doc_id") % 5 == 3
            )
        )

    actual = score_documents(broadcast_words=30, partitions=1)
    assert len(actual) == len(rows)
    for row in actual:
        tokens = [*plain_words(dict(rows)[row["doc_id"]]), None]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            is_held_out[row["doc_id"]],
            len(tokens),
            total,
        )
        assert row["n_known"] == sum(token in counts for token in tokens)
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert (
            row["base_score"] == pytest.approx(unigram_score, rel=1e-12)
            and row["score"] < 0
        )
    scores_by_id = {
        row["doc_id"]: row["score"]
        for row in score_documents(broadcast_words=10_000, partitions=9)
    }
    assert scores_by_id == pytest.approx(
        {row["doc_id"]: row["score"] for row in actual}, rel=1e-5
    )


def test_all_tokens_are_unknown_without_training_documents(spark):
    assert rows_of(LanguageModel().score(documents(spark, []), F.lit(False))) == []
    scores_df = LanguageModel().score(documents(spark, [(1, "a b")]), F.lit(True))
    expected = {
        "n_tokens": 3,
        "n_known": 0,
        "train_tokens": 0,
        "base_score": 0.0,
        "plausible": True,
    }
    assert_same_rows(
        scores_df.withColumn("plausible", F.col("score").between(-10, -9)).select(
            *expected
        ),
        [expected],
    )


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    rows = rows_of(language_model_scores(spark, data_root / "sf0.01"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.2 * sum(
        row["n_tokens"] for row in held_out
    )
