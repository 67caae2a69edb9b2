"""Check that the rounding and entropy fast paths match their reference implementations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatelens.functions.numbers import fast_bround
from gatelens.functions.text import entropy_bits


def test_fast_bround_matches_bround_exactly(spark):
    rng = random.Random(5)
    ties = [
        (n + 0.5) / 10**scale
        for scale in range(1, 5)
        for n in (*range(-60, 60), 10**9, 10**11 - 1, 10**13)
    ]
    values = [
        value
        for tie in ties
        for value in (tie, math.nextafter(tie, 0), math.nextafter(tie, 2 * tie))
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-7, 18) for _ in range(3000)]
    values += [0.0, -0.0, -1e-9, 1.7e308, math.inf, -math.inf, math.nan, None]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    pairs = [
        F.array(fast_bround("x", scale), F.bround("x", scale)) for scale in range(1, 5)
    ]
    assert all(
        repr(actual) == repr(expected)
        for row in df.select(*pairs).collect()
        for actual, expected in row
    )


def test_entropy_matches_reference_with_and_without_repeated_tokens(spark):
    token_lists = [
        list(text) for text in ("", "a", "aaa", "ab", "abc", "aba", "abab", "cabbage")
    ] + [["", "a"], ["", ""]]
    df = spark.createDataFrame(
        [(tokens,) for tokens in token_lists], "tokens array<string>"
    )
    for tokens, entropy in df.select("tokens", entropy_bits(F.col("tokens"))).collect():
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        assert entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities), rel=1e-12, abs=0
        )
