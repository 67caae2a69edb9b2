"""Test that word-by-word encoding yields the same token IDs as the tokenizer libraries do for full texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gatelens.llm import tokenization
from gatelens.llm.kernels.arrays import split
from gatelens.llm.queries import BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE
from tests.llm.support import generate_edge_case_texts, generate_text, tokenizer_path


@pytest.mark.parametrize(
    "name, special_strings",
    [
        (BYTE_LEVEL_FILE, False),
        (BYTE_LEVEL_FILE, True),
        (SENTENCE_PIECE_FILE, False),
        ("word_bpe_49k.json", False),
    ],
)
def test_token_ids_match_library_across_word_cache_evictions(
    spark, monkeypatch, name, special_strings
):
    rng, path = random.Random(2), tokenizer_path(name)
    texts = [
        *generate_edge_case_texts(rng, 6000),
        "a ▁ b▁ c",
        generate_text(rng, 3000),
        "=" * 5000,
    ]
    if name == SENTENCE_PIECE_FILE:
        expected = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = not special_strings
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 2000)
    encoder = tokenization.TokenizerFile(path, special_strings).send(spark)()
    for start in range(0, len(texts), 700):
        actual = split(
            *encoder.encode([text.encode() for text in texts[start : start + 1000]])
        )
        assert [ids.tolist() for ids in actual] == expected[start : start + 1000]
    for empty_texts in ([], [b"", b""]):
        ids, offsets = encoder.encode(empty_texts)
        assert not len(ids) and offsets.tolist() == [0] * (len(empty_texts) + 1)
