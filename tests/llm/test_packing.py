"""Test sequence packing against a heap-free reference and by round-tripping each document's token IDs."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatelens.llm import queries
from gatelens.llm.packing import Packer, SequenceShape, pack_balanced_sequences
from gatelens.llm.tokenization import TokenizerFile
from tests.llm.support import (
    LARGE_SCALE_CONF,
    generate_edge_case_texts,
    documents,
    generate_text,
    tokenizer_path,
)
from tests.support import collect_by_key, rows_of, settings


def cost(length):
    return length + length * length / 8


def reference_balanced_packing(lengths, capacity, min_gap):
    pending = [
        (i, start, min(capacity, size - start))
        for i, size in enumerate(lengths)
        for start in range(0, size, capacity)
    ]
    sequences = [[] for _ in range(math.ceil(sum(lengths) / capacity))]

    def free_space(pieces):
        return capacity - sum(length for _, _, length in pieces)

    while pending:
        pending.sort(key=lambda piece: (-piece[2], piece))
        doc_index, start, length = pending.pop(0)
        sorted_by_cost = sorted(
            sequences, key=lambda pieces: sum(cost(piece[2]) for piece in pieces)
        )
        candidates = [seq for seq in sorted_by_cost if free_space(seq) >= length]
        emptiest = max(sorted_by_cost, key=free_space)
        if candidates:
            candidates[0].append((doc_index, start, length))
        elif free_space(emptiest) >= min_gap:
            pending.append(
                (doc_index, start + free_space(emptiest), length - free_space(emptiest))
            )
            emptiest.append((doc_index, start, free_space(emptiest)))
        else:
            sequences.append([(doc_index, start, length)])
    return sequences


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_LEVEL_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def make_packer(pool_bytes=100_000, **shape_kwargs):
    tokenizer = TokenizerFile(
        tokenizer_path(queries.BYTE_LEVEL_FILE), special_strings=True
    )
    return Packer(
        tokenizer, SequenceShape(end_id=1, pad_id=9, **shape_kwargs), pool_bytes
    )


@given(st.lists(st.integers(1, 40), max_size=30), st.integers(1, 24), st.integers(1, 8))
def test_heap_packing_matches_linear_search_reference(lengths, capacity, min_gap):
    assert pack_balanced_sequences(
        lengths, capacity, cost, min_gap
    ) == reference_balanced_packing(lengths, capacity, min_gap)


def test_prefers_lower_cost_sequence_even_if_fuller():
    sequences = pack_balanced_sequences(
        [10, 6, 5, 3], capacity=16, cost=cost, min_gap=1
    )
    assert [[piece.length for piece in pieces] for pieces in sequences] == [
        [10],
        [6, 5, 3],
    ]


def test_packs_each_token_once_regardless_of_partitioning(spark, encode):
    rng = random.Random(6)
    texts = [None, "", generate_text(rng, 40_000), *generate_edge_case_texts(rng, 50)]
    texts += [generate_text(rng, rng.randint(1, 90)) for _ in range(200)]
    rows = [*enumerate(texts), (60, texts[60]), (None, "no id")]
    docs_df = documents(spark, rows)
    packer = make_packer(capacity=100, min_gap=4)
    sequences = collect_by_key(packer.pack(docs_df), "sequence_id")

    tokens_by_doc = {doc_id: encode(text) for doc_id, text in rows}
    seen = Counter()
    for sequence in sequences.values():
        ids = []
        for piece in sequence["pieces"]:
            doc_tokens, positions = tokens_by_doc[piece["doc_id"]], range(
                piece["start"], piece["start"] + piece["length"]
            )
            assert (piece["offset"], piece["doc_tokens"]) == (len(ids), len(doc_tokens))
            ids += [doc_tokens[pos] for pos in positions]
            seen.update((piece["doc_id"], pos) for pos in positions)
        padding = [] if len(ids).bit_count() == 1 else [9] * (100 - len(ids))
        assert sequence["n_tokens"] == len(ids) <= 100
        assert np.frombuffer(sequence["ids"], "<u4").tolist() == ids + padding
        assert sequence["cost"] == pytest.approx(
            sum(packer.shape.cost(piece["length"]) for piece in sequence["pieces"])
        )
    assert seen == Counter(
        (doc_id, pos) for doc_id, _ in rows for pos in range(len(tokens_by_doc[doc_id]))
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            collect_by_key(packer.pack(docs_df.repartition(5)), "sequence_id")
            == sequences
        )


def test_duplicate_rows_are_distributed_across_pools(spark, encode):
    docs_df = spark.range(3000, numPartitions=6).selectExpr(
        "5 AS doc_id", "'the same row' AS text"
    )
    sequences = rows_of(make_packer(capacity=64, pool_bytes=10_000).pack(docs_df))

    assert sum(row["n_tokens"] for row in sequences) == 3000 * len(
        encode("the same row")
    )
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    assert len({row["sequence_id"] >> 32 for row in sequences}) > 3


@pytest.mark.parametrize(
    "texts, lengths", [([], []), (["a b c"], [4]), (["a b"], [2048])]
)
def test_pads_unless_length_is_power_of_two(spark, texts, lengths):
    assert [
        len(row["ids"]) // 4
        for row in rows_of(make_packer().pack(documents(spark, enumerate(texts))))
    ] == lengths


def test_query_covers_all_documents_with_little_padding(spark, data_root, encode):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    pieces = rows_of(queries.packed_pieces(spark, data_root / "sf0.01"))
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        pieces_by_doc[piece["doc_id"]].append(piece)

    for doc in docs:
        ids = np.array(encode(doc["text"]), "<u4")
        offset = 0
        for piece in pieces_by_doc[doc["doc_id"]]:
            assert (piece["start"], piece["ids_crc32"]) == (
                offset,
                zlib.crc32(ids[offset:][: piece["length"]]),
            )
            offset += piece["length"]
        assert offset == len(ids)
    assert sum(piece["length"] for piece in pieces) > 0.99 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )
