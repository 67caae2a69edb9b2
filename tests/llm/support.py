"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators.lookups import MAX_BROADCAST_SETTING
from tests.support import KEY_SPLITTING_CONF, make_df

# Force the query plans used for large corpora: broadcasts disabled and hot keys split.
LARGE_SCALE_CONF = KEY_SPLITTING_CONF | {
    MAX_BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size count key draw home node words items spans score keep held_out n_words text_id prefix leaf last place"
).split()

# Fragments for which word-by-word tokenization could differ from tokenizing the full text.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x00\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000\ufeff",
    *[
        "  ",
        "   ",
        " a",
        "a ",
        "the",
        " the",
        "'s",
        "'",
        "ll",
        "12",
        ".",
        "é",
        "”",
        "語",
        "😀",
        "<|endoftext|>",
        "<s>",
    ],
]

_SYLLABLES = "ka lo mi ne su ta ré vo 語 ü bra stin".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_edge_case_texts(rng: random.Random, n_texts: int) -> list[str]:
    """Generate short texts with frequent unusual whitespace, contractions and special-token strings."""
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS + [" "] * 8, k=rng.randint(0, 14)))
        for _ in range(n_texts)
    ]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones. Operators must neither read them nor fail on them."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame from tuples of ID, text and any ``extra_schema`` fields, with conflicting columns added."""
    schema = "doc_id long, text string" + (f", {extra_schema}" if extra_schema else "")
    column_names = [field.split()[0] for field in schema.split(",")]
    return add_conflicting_columns(
        make_df(spark, [dict(zip(column_names, row)) for row in rows], schema)
    )
