"""Document scoring with a recurrent language model trained on the corpus itself.

A token is either a word delimited by ASCII whitespace, with A-Z lowercased, or an end-of-document
marker. The network reads and predicts *symbols*: the most frequent tokens get a dedicated symbol,
and all other words are hashed into buckets by suffix. A word's probability within its bucket comes
from exact counts over the training set, so the model covers the full vocabulary at any size.

Training uses every training token. Documents are hash-partitioned into shards by id, each shard
trains a replica of the network, and the weights are averaged after each round. The first round has
one shard, and the number of shards grows 4x per round. The result is independent of cluster size.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.llm.corpus import (
    collect_most_frequent,
    make_arrow_udf,
    ensure_min_partitions,
)
from gatelens.llm.kernels import gru
from gatelens.llm.kernels.arrays import (
    lengths_to_offsets,
    iter_text_chunks,
    list_array,
    split,
)
from gatelens.llm.kernels.words import WHITESPACE_DELIMITED, Words
from gatelens.models.arrays import add_up
from gatelens.sources.scratch import materialize, scratch_scope

_END_TOKEN = 0
_SUFFIX_BYTES = 3
_TOKENS_PER_FLUSH = 3_000_000
_SYMBOL_BYTES_PER_CHUNK = 16 << 20
_ROUND_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class LanguageModel:
    """Model architecture and training hyperparameters.

    There are ``classes * class_size`` symbols, of which ``endings`` are suffix buckets for rarer words.
    ``window`` is the truncated backpropagation length. Each shard holds about ``shard_tokens`` tokens
    and is trained for ``passes`` epochs, regardless of corpus size. Counts for at most
    ``broadcast_words`` words are broadcast; the rest are looked up with a join.
    """

    classes: int = 32
    class_size: int = 32
    endings: int = 640
    embedding: int = 12
    hidden: int = 16
    window: int = 16
    rate: float = 0.03
    passes: int = 1
    shard_tokens: int = 1_000_000
    broadcast_words: int = 500_000
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.endings < self.classes * self.class_size <= 1 << 15:
            raise ValueError(
                "there must be more symbols than endings, and at most 32,768"
            )

    @property
    def _groups(self) -> range:
        """The symbol ids reserved for suffix buckets."""
        return range(self.classes * self.class_size)[-self.endings :]

    def score(self, docs: DataFrame, held_out: Column) -> DataFrame:
        """Train on the documents that are not ``held_out`` and return one scored row per input row.

        ``score`` is the model's log10 probability of the full text, and ``base_score`` is the same under
        a unigram model with add-one smoothing. Both give unseen words a pseudocount of one. ``n_tokens``
        is the text's token count, ``n_known`` is how many of those were seen in training, and
        ``train_tokens`` is the total number of training tokens.

        A null text is treated as empty and so has one token. A null ``held_out`` is treated as false.
        Duplicate rows are counted each time they occur. With no training documents, the network keeps
        its initial weights. Words are identified by 64-bit hashes.
        """
        texts = ensure_min_partitions(
            docs.select(
                "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
            )
        )
        with scratch_scope() as persist_result:
            train_texts = texts.filter("NOT held_out").select("text")
            counts = train_texts.mapInArrow(
                partial(_count_tokens, groups=self._groups),
                "token long, ending int, n long",
            )
            counts = counts.groupBy("token").agg(
                F.min("ending").alias("ending"), F.sum("n").alias("count")
            )
            counts = materialize(counts)
            vocabulary, symbol_counts, n_distinct = self._vocabulary(counts)
            n_tokens = int(symbol_counts.sum())

            encoded = texts.mapInArrow(
                partial(
                    _encode,
                    groups=self._groups,
                    vocabulary=docs.sparkSession.sparkContext.broadcast(vocabulary),
                ),
                f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, symbols binary, n_tokens long, n_known long, "
                "log_counts double, log_shares double, unlisted array<long>",
            )
            encoded = materialize(
                encoded.withColumn("row", F.monotonically_increasing_id())
            )
            weights = self._train(encoded.filter("NOT held_out"), symbol_counts)

            # Skew is limited: no word in this join is more frequent than any of the broadcast words.
            rare_counts = (
                encoded.select("row", F.explode("unlisted").alias("token"))
                .join(counts, "token")
                .groupBy("row")
            )
            rare_counts = rare_counts.agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
            )
            log_likelihood_udf = make_arrow_udf(
                partial(_log10_likelihoods, weights=weights), "double"
            )
            scored = encoded.withColumn(
                "log_symbols", log_likelihood_udf("symbols")
            ).drop("symbols", "unlisted")
            scored = scored.join(rare_counts, "row", "left").fillna(
                0, ["n_rare", "log_rare"]
            )
            log_total = math.log10(n_tokens + n_distinct + 1)
            return persist_result(
                scored.select(
                    "doc_id",
                    "held_out",
                    "n_tokens",
                    (F.col("n_known") + F.col("n_rare")).alias("n_known"),
                    F.lit(n_tokens).cast("long").alias("train_tokens"),
                    (
                        F.col("log_counts")
                        + F.col("log_rare")
                        - F.col("n_tokens") * log_total
                    ).alias("base_score"),
                    (
                        F.col("log_symbols") + F.col("log_shares") + F.col("log_rare")
                    ).alias("score"),
                ).withColumn(
                    "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
                )
            )

    def _vocabulary(
        self, counts: DataFrame
    ) -> tuple[dict[str, np.ndarray], np.ndarray, int]:
        """Return the encoding lookup tables, the count of each symbol, and the number of distinct tokens."""
        symbol_counts, bucket_sizes = np.zeros(
            (2, self.classes * self.class_size), np.int64
        )
        for symbol, total, n_words in (
            counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
        ):
            symbol_counts[symbol], bucket_sizes[symbol] = total, n_words
        n_distinct = int(bucket_sizes.sum())

        top_words = collect_most_frequent(
            counts.filter(F.col("token") != _END_TOKEN), self.broadcast_words
        )
        tokens = np.append(_END_TOKEN, top_words["token"].to_numpy())
        symbols = np.append(gru.EOS_SYMBOL, top_words["ending"].to_numpy())
        token_counts = np.append(
            symbol_counts[gru.EOS_SYMBOL], top_words["count"].to_numpy()
        )
        dedicated_ids = np.arange(min(self._groups.start, len(tokens)))
        np.subtract.at(
            symbol_counts, symbols[dedicated_ids], token_counts[dedicated_ids]
        )
        np.subtract.at(
            bucket_sizes, symbols[dedicated_ids], token_counts[dedicated_ids] > 0
        )
        symbols[dedicated_ids], symbol_counts[dedicated_ids] = (
            dedicated_ids,
            token_counts[dedicated_ids],
        )
        # P(token | symbol) is 1 for a dedicated symbol. Buckets use add-one smoothing, including one unseen word.
        log_totals = np.log10(symbol_counts + bucket_sizes + 1)
        lookup_tables = {
            "tokens": tokens,
            "symbols": symbols.astype(np.int16),
            "log_counts": np.log10(token_counts + 1),
        }
        return lookup_tables | {"log_totals": log_totals}, symbol_counts, n_distinct

    def _train(self, encoded: DataFrame, symbol_counts: np.ndarray) -> gru.Weights:
        weights = gru.init_weights(
            symbol_counts + 0.5, self.class_size, self.embedding, self.hidden, self.seed
        )
        n_tokens = int(symbol_counts.sum())
        n_shards = math.ceil(n_tokens / self.shard_tokens)
        doc_hash = F.xxhash64("doc_id", F.lit(self.seed))
        shard_id = F.pmod(doc_hash, F.lit(max(n_shards, 1))).cast("int")
        start_shard = 0
        round_size = 1
        learning_rate = self.rate
        while start_shard < n_shards:
            round_size = min(round_size, n_shards - start_shard)
            round_docs = encoded.filter(
                shard_id.between(start_shard, start_shard + round_size - 1)
            ).select("doc_id", "symbols")
            round_docs = (
                round_docs.repartitionById(round_size, shard_id - start_shard)
                .sortWithinPartitions(doc_hash, "symbols")
                .select("symbols")
            )
            train_fn = partial(
                _train_shard,
                weights=weights,
                window=self.window,
                rate=learning_rate,
                passes=self.passes,
            )
            weighted_sums = add_up(
                round_docs.mapInArrow(train_fn, "totals binary").rdd.map(
                    lambda row: pickle.loads(row[0])
                )
            )
            if tokens_seen := weighted_sums.pop("tokens"):
                weights = {
                    name: (total / tokens_seen).astype(np.float32)
                    for name, total in weighted_sums.items()
                }
            start_shard = start_shard + round_size
            round_size = round_size * _ROUND_GROWTH_FACTOR
            learning_rate = max(0.6 * learning_rate, self.rate / 8)
        return weights


def _log10_likelihoods(symbols: pa.Array, weights: gru.Weights) -> pa.Array:
    documents = symbols.to_pylist()
    stream = np.frombuffer(b"".join(documents), "<i2")
    offsets = lengths_to_offsets([len(doc) // 2 for doc in documents])
    return pa.array(gru.log_likelihoods(weights, stream, offsets) / math.log(10))


def _tokenize(
    texts: list[bytes], groups: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, their suffix bucket symbols, and the token offsets of each text."""
    words = Words(texts, WHITESPACE_DELIMITED)
    bucket_ids = (words.ending_hashes(_SUFFIX_BYTES) >> 32) * np.uint64(
        len(groups)
    ) >> 32
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    suffix_symbols = np.insert(
        bucket_ids.astype(np.int32) + groups.start, words.bounds[1:], gru.EOS_SYMBOL
    )
    return tokens, suffix_symbols, words.bounds + np.arange(len(texts) + 1)


def _count_tokens(
    batches: Iterable[pa.RecordBatch], groups: range
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_token = pa.Table.from_batches(partial_counts).group_by(
            "token", use_threads=False
        )
        totals = by_token.aggregate([("ending", "min"), ("n", "sum")])
        return (
            totals.select(["token", "ending_min", "n_sum"])
            .rename_columns(partial_counts[0].schema.names)
            .to_batches()
        )

    partial_counts = []
    for _, texts in iter_text_chunks(batches):
        tokens, suffix_symbols, _ = _tokenize(texts, groups)
        codes, unique_tokens = pd.factorize(tokens)
        suffix_by_code = np.empty(len(unique_tokens), np.int32)
        suffix_by_code[codes] = suffix_symbols
        partial_counts.append(
            pa.record_batch(
                {
                    "token": unique_tokens,
                    "ending": suffix_by_code,
                    "n": np.bincount(codes),
                }
            )
        )
        if sum(map(len, partial_counts)) > _TOKENS_PER_FLUSH:
            yield from merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from merge_counts(partial_counts)


def _encode(
    batches: Iterable[pa.RecordBatch], groups: range, vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    lookup_tables = vocabulary.value
    token_index = pd.Index(lookup_tables["tokens"])
    for chunk, texts in iter_text_chunks(batches):
        tokens, suffix_symbols, offsets = _tokenize(texts, groups)
        positions = token_index.get_indexer(tokens)
        token_log_counts = lookup_tables["log_counts"][positions] * (positions >= 0)
        is_known = token_log_counts > 0
        symbols = np.where(
            is_known, lookup_tables["symbols"][positions], suffix_symbols
        ).astype("<i2")
        log_counts = np.add.reduceat(token_log_counts, offsets[:-1])
        n_known = np.add.reduceat(is_known, offsets[:-1], dtype=np.int64)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "symbols": [
                    doc_symbols.tobytes() for doc_symbols in split(symbols, offsets)
                ],
                "n_tokens": np.diff(offsets),
                "n_known": n_known,
                "log_counts": log_counts,
                "log_shares": log_counts
                - np.add.reduceat(lookup_tables["log_totals"][symbols], offsets[:-1]),
                "unlisted": list_array(
                    tokens[~is_known], offsets - lengths_to_offsets(n_known)
                ),
            }
        )


def _train_shard(
    batches: Iterable[pa.RecordBatch],
    weights: gru.Weights,
    window: int,
    rate: float,
    passes: int,
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the weights scaled by its token count, for weighted averaging."""
    tokens_seen = 0
    for _, documents in iter_text_chunks(
        batches, "symbols", _SYMBOL_BYTES_PER_CHUNK, row_cost=0
    ):
        stream = np.frombuffer(b"".join(documents), "<i2")
        weights, tokens_seen = gru.train(
            weights, stream, window, rate, passes
        ), tokens_seen + len(stream)
    scaled_weights = {
        name: value.astype(np.float64) * tokens_seen for name, value in weights.items()
    }
    yield pa.record_batch(
        {"totals": [pickle.dumps(scaled_weights | {"tokens": tokens_seen})]}
    )
