"""Test word splitting and hashing against plain string operations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelens.llm.kernels.arrays import iter_text_chunks, iter_key_groups
from gatelens.llm.kernels.words import WHITESPACE_DELIMITED, Words
from tests.llm.support import plain_words

TEXTS = st.lists(
    st.text("aAb \n\0é\xa0", max_size=60) | st.text("ab", max_size=40),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = (
        Words([text.encode() for text in texts], WHITESPACE_DELIMITED).hashes().tolist()
    )
    words = [word for text in texts for word in plain_words(text)]
    assert len(hashes) == len(words)
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_size_and_overlap(texts, size):
    hashed = [
        set(shingles)
        for shingles in Words(
            [text.encode() for text in texts], WHITESPACE_DELIMITED
        ).shingle_sets(size)
    ]
    unhashed = [
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }
        for words in map(plain_words, texts)
    ]
    assert [len(shingles) for shingles in hashed] == [
        len(shingles) for shingles in unhashed
    ]
    assert [len(shingles & hashed[0]) for shingles in hashed] == [
        len(shingles & unhashed[0]) for shingles in unhashed
    ]


def test_chunks_keep_rows_intact_and_key_groups_span_batches():
    batch = pa.record_batch({"key": [1, 1, 2, 2], "text": ["a" * 30, None, "b", "c"]})
    assert [texts for _, texts in iter_text_chunks([batch], size=10, row_cost=1)] == [
        [b"a" * 30],
        [b"", b"b", b"c"],
    ]
    groups = iter_key_groups(
        [batch.slice(0, 1), batch.slice(1, 0), batch.slice(1, 2), batch.slice(3)], "key"
    )
    assert [group["key"].to_pylist() for group in groups] == [[1, 1], [2, 2]]
