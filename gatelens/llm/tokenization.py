"""Encode texts as token IDs using a public tokenizer's vocabulary file.

Tokenizer libraries take about a microsecond per byte, which dominates a job's per-text cost. In common
vocabularies, however, no token spans a word and the space that follows it. Texts are therefore split
at those boundaries, and each worker calls the library only for words that are not in its cache.

Each library is imported lazily when its encoder is built, so other operators do not depend on it.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from gatelens.llm.kernels.arrays import (
    binary_array,
    lengths_to_offsets,
    unpack_binaries,
)

ID = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 256
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class TokenizerFile:
    """A ``.json`` file for the tokenizers library, or a SentencePiece model. Only the Spark driver reads ``path``.

    Special token strings in a text are encoded as plain text unless ``special_strings`` is set.
    """

    path: str
    special_strings: bool = False

    def send(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the file and return a function that tasks call to get its encoder."""
        broadcast = spark.sparkContext.broadcast({"file": Path(self.path).read_bytes()})

        def get_encoder() -> Encoder:
            # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
            cache = broadcast.value
            if "encoder" not in cache:
                is_json = Path(self.path).suffix == ".json"
                cache["encoder"] = (
                    _ByteLevelEncoder(cache["file"], self.special_strings)
                    if is_json
                    else _SentencePieceEncoder(cache["file"])
                )
            return cache["encoder"]

        return get_encoder


class Encoder(ABC):
    """Produces the same token IDs as the library does for whole texts, without adding special tokens.

    ``spellings`` maps each token ID to its bytes. ``adds_space`` indicates whether a space is prepended to each text.
    """

    adds_space = False

    def __init__(self, token_bytes: Sequence[bytes], can_split_words: bool):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._keeps_words_apart = can_split_words
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token IDs with each text's offsets into them."""
        if self.adds_space:
            texts = [text and b" " + text for text in texts]
        buffer = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        if not self._keeps_words_apart:
            return self._encode_each(binary_array(buffer, text_offsets))
        is_boundary = _word_end_mask(buffer)
        # Keep a text's trailing space with its word, since on its own it would be treated as an added prefix space.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = unpack_binaries(
            self._ids_of(binary_array(buffer, boundaries)), ID
        )
        return ids, word_offsets[boundaries.searchsorted(text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                binary_array(*self._encode_words(dict_array.dictionary[n_cached:])),
            ]
        )
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        n_retained = (
            len(word_ids)
            if len(word_ids) <= _REMEMBERED_WORDS
            else _REMEMBERED_WORDS // 2
        )
        self._words, self._word_ids = (
            dict_array.dictionary[:n_retained],
            word_ids[:n_retained],
        )
        return word_ids.take(dict_array.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_each(words)

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, lengths = [np.zeros(0, ID)], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            encoded = self._call(
                strings[start : start + _STRINGS_PER_CALL]
                .view(pa.large_string())
                .to_pylist()
            )
            parts.append(np.fromiter(chain.from_iterable(encoded), ID))
            lengths += map(len, encoded)
        return np.concatenate(parts), lengths_to_offsets(lengths)

    @abstractmethod
    def _call(self, strings: list[str]) -> list[list[int]]:
        """Encode each string with the tokenizer library. The strings already include any prefix space."""


def _word_end_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space follows a character that is definitely not whitespace."""
    padded = np.pad(text, (3, 0))
    space_offsets = np.flatnonzero(text == ord(" "))
    # Non-ASCII whitespace and the SentencePiece space marker start with one of these lead bytes.
    may_be_space = (padded[1:][space_offsets] == 0xC2) | (
        padded[space_offsets] - np.uint8(0xE1) <= 2
    )
    is_word_end = np.zeros(len(text) + 1, bool)
    is_word_end[space_offsets] = (padded[2:][space_offsets] > ord(" ")) & ~may_be_space
    return is_word_end


class _ByteLevelEncoder(Encoder):
    def __init__(self, file: bytes, special_strings: bool):
        from tokenizers import Tokenizer

        # Disable parallelism by default because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.encode_special_tokens = not special_strings
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        # In the vocabulary, printable bytes map to themselves and the rest map to characters starting at U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(remapped_bytes, start=256))
        tokens = (
            self._tokenizer.id_to_token(id_) or ""
            for id_ in range(self._tokenizer.get_vocab_size())
        )
        token_bytes = [
            token.translate(unicode_to_byte).encode("latin-1", "ignore")
            for token in tokens
        ]
        config = json.loads(file)
        for token in config["added_tokens"]:
            token_bytes[token["id"]] = token["content"].encode()
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex")
            and not config["normalizer"]
        )
        affects_spaces = pre_tokenizer.get("add_prefix_space") or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
        super().__init__(token_bytes, bool(is_standard and not affects_spaces))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words to reduce the high per-string overhead, then split the IDs by byte length."""
        buffer, offsets = unpack_binaries(words)
        is_boundary = ~_word_end_mask(buffer)[offsets]
        is_boundary[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_each(binary_array(buffer, offsets[is_boundary]))
        return ids, lengths_to_offsets(
            pc.binary_length(self.spellings).to_numpy()[ids]
        ).searchsorted(offsets)

    def _call(self, strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]


class _SentencePieceEncoder(Encoder):
    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=file)
        self.adds_space = self._model.encode("a", out_type=str)[0].startswith(
            _SPACE_MARK
        )
        pieces = [self._model.id_to_piece(id_) for id_ in range(len(self._model))]
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(id_)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for id_, piece in enumerate(pieces)
        ]
        super().__init__(
            token_bytes,
            self.adds_space
            and not any(b" " in token.lstrip(b" ") for token in token_bytes),
        )

    def _call(self, strings: list[str]) -> list[list[int]]:
        return self._model.encode(
            [string[self.adds_space :] for string in strings], num_threads=1
        )
