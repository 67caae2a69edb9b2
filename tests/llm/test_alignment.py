"""Tests for token alignment against a reference implementation that enumerates every link."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gatelens.llm import queries
from gatelens.llm.alignment import TokenAligner
from gatelens.llm.tokenization import TokenizerFile
from tests.llm.support import (
    generate_edge_case_texts,
    documents,
    generate_text,
    tokenizer_path,
)
from tests.support import assert_same_rows, rows_of


def paths():
    return [
        tokenizer_path(name)
        for name in (queries.BYTE_LEVEL_FILE, queries.SENTENCE_PIECE_FILE)
    ]


def reference_alignment(rows):
    tokenizer_a = Tokenizer.from_file(paths()[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths()[1])
    tokenizer_a.encode_special_tokens = True

    def token_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(token_to_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ends = {
            end: n
            for n, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
        }
        b_ends = {
            end: n
            for n, end in enumerate(
                accumulate(
                    (len(token_to_bytes(token_id)) for token_id in b_ids), initial=0
                )
            )
        }
        a_ids = encoded.ids
        spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
        return [
            {"a": a_ids[a_ends[i] : a_ends[j]], "b": b_ids[b_ends[i] : b_ends[j]]}
            for i, j in spans
        ]

    all_groups = [align_text(text) for _, text in rows]
    all_links = [Counter() for _ in rows]
    for groups, links in zip(all_groups, all_links):
        for group in groups:
            for a_id, occurrences in Counter(group["a"]).items():
                for b_id in group["b"]:
                    links[a_id, b_id] += occurrences
    doc_counts = Counter(pair for links in all_links for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        {
            "doc_id": doc_id,
            "n_a": sum(len(group["a"]) for group in groups),
            "n_b": sum(len(group["b"]) for group in groups),
            "n_groups": len(groups),
            "n_links": links.total(),
            "n_best": sum(
                occurrences
                for pair, occurrences in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            "count_sum": sum(
                occurrences * doc_counts[pair] for pair, occurrences in links.items()
            ),
            "groups": groups,
        }
        for (doc_id, _), groups, links in zip(rows, all_groups, all_links)
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 6000, "radix_bits": 2, "fan_in": 3}],
    ids=["one merge", "many rounds of merges"],
)
def test_edge_case_texts_match_reference(spark, sizes):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " ",
        "a▁b",
        generate_text(rng, 20_000),
        *generate_edge_case_texts(rng, 80),
        *["the same text"] * 40,
    ]
    rows = [
        *enumerate(texts),
        (7, "a repeated id"),
        (7, "a repeated id"),
        (None, "no id"),
    ]
    expected = reference_alignment(rows)

    assert [row["n_a"] for row in expected[:4]] == [0, 0, 2, 0]
    assert_same_rows(
        TokenAligner(*map(TokenizerFile, paths()), **sizes).align(
            documents(spark, rows)
        ),
        expected,
    )


def test_counts_billions_of_links_without_materializing_them(spark):
    rows = [
        (1, f"before {'sk' * 80_000} after"),
        (2, "sk" * 40),
        (3, "sk" * 3),
        (4, "vs" * 40),
    ]
    expected = reference_alignment(rows)

    assert max(row["n_links"] for row in expected) > 2**32
    assert_same_rows(
        TokenAligner(*map(TokenizerFile, paths())).align(documents(spark, rows)),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no tokens"])
def test_handles_corpus_without_links(spark, rows):
    aligned_df = TokenAligner(*map(TokenizerFile, paths())).align(
        documents(spark, rows)
    )
    assert rows_of(aligned_df) == reference_alignment(rows)


def test_aligned_tokens_query_hashes_groups(spark, data_root, tmp_path):
    texts = pq.read_table(data_root / "sf0.001/documents.parquet")["text"].to_pylist()
    rows = list(enumerate([None, *texts, "▁"]))
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    expected = reference_alignment(rows)
    for row in expected:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group.values())
            for group in row.pop("groups")
        )
        row["groups_sha256"] = (
            serialized and hashlib.sha256(serialized.encode()).hexdigest()
        )
    assert_same_rows(queries.aligned_tokens(spark, tmp_path), expected)
