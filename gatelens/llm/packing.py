"""Pack documents into nearly full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence with one long text costs more than one with
many short texts, and in a training step all devices wait for the most expensive sequence. Documents are
therefore assigned longest first, each to the lowest-cost sequence with enough free space.

A single shuffle partitions the texts into pools by a seeded hash, which also mixes the sources. Each task
tokenizes and packs one pool at a time, so the output is independent of the input file layout and the cluster.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.llm.kernels.arrays import (
    binary_array,
    lengths_to_offsets,
    iter_text_chunks,
    list_array,
)
from gatelens.llm.tokenization import ID, Encoder, TokenizerFile
from gatelens.operators.lookups import join_side
from gatelens.sources.scratch import materialize, scratch_scope

SCHEMA = (
    "sequence_id long, n_tokens long, cost double, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_POOLS_PER_TASK = 32
# Per-row overhead counted towards the pool size, in addition to the text.
_ROW_BYTES = 64


class Piece(NamedTuple):
    """A contiguous token span of the document at index ``document`` in its pool."""

    document: int
    start: int
    length: int


def pack_balanced_sequences(
    lengths: Sequence[int], capacity: int, cost: Callable[[int], float], min_gap: int
) -> list[list[Piece]]:
    """Bin-pack documents of the given ``lengths`` and return the pieces of each sequence.

    Starts with the minimum number of sequences that can hold all tokens. A piece that fits in none is split to fill
    the largest gap, and its remainder is requeued. If that gap is below ``min_gap``, a new sequence is added instead.
    """
    pending = [
        (-min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pending)
    sequences = [[] for _ in range(math.ceil(sum(lengths) / capacity))]
    # Pieces are processed longest first, so a sequence with room for one has room for any later one.
    cost_heap = [(0.0, seq_idx, capacity) for seq_idx in range(len(sequences))]
    gap_heap = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        while gap_heap and -gap_heap[0][0] >= length:
            heapq.heappush(cost_heap, heapq.heappop(gap_heap)[1])
        if cost_heap:
            seq_cost, seq_idx, free_space = heapq.heappop(cost_heap)
        elif gap_heap and -gap_heap[0][0] >= min_gap:
            seq_cost, seq_idx, free_space = heapq.heappop(gap_heap)[1]
            heapq.heappush(pending, (free_space - length, doc_idx, start + free_space))
            length = free_space
        else:
            seq_cost, seq_idx, free_space = 0.0, len(sequences), capacity
            sequences.append([])
        sequences[seq_idx].append(Piece(doc_idx, start, length))
        if free_space > length:
            heapq.heappush(
                gap_heap,
                (
                    length - free_space,
                    (seq_cost + cost(length), seq_idx, free_space - length),
                ),
            )
    return sequences


@dataclass(frozen=True)
class SequenceShape:
    """Sequence layout: at most ``capacity`` tokens, with ``end_id`` after each document and ``pad_id`` as padding.

    A piece of ``n`` tokens costs ``n + attention_cost * n ** 2``. For a transformer, ``attention_cost`` is about
    ``1 / (6 * hidden_size)``. A document is split at multiples of the capacity, and elsewhere only if no sequence
    has room for it and a gap of at least ``min_gap`` tokens can be filled.
    """

    end_id: int
    pad_id: int = 0
    capacity: int = 2048
    attention_cost: float = 1 / (6 * 1024)
    min_gap: int = 32

    def __post_init__(self):
        if self.capacity < 1 or self.attention_cost < 0:
            raise ValueError(
                "the capacity must be positive, and the cost of attention must not be negative"
            )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return the training cost of a piece, in units of one token without attention."""
        return length + self.attention_cost * length * length

    def fill(
        self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, first_id: int
    ) -> pa.RecordBatch:
        """Pack token ``ids``, split into documents at ``bounds``, into ``SCHEMA`` rows numbered from ``first_id``."""
        ids = np.insert(ids, bounds[1:], self.end_id)
        bounds = bounds + np.arange(len(bounds))
        doc_tokens = np.diff(bounds)
        sequences = pack_balanced_sequences(
            doc_tokens.tolist(), self.capacity, self.cost, self.min_gap
        )

        doc_idx, starts, lengths = np.array(list(chain.from_iterable(sequences))).T
        piece_bounds = lengths_to_offsets([len(pieces) for pieces in sequences])
        cum_lengths = lengths_to_offsets(lengths)
        seq_idx = np.repeat(np.arange(len(sequences)), np.diff(piece_bounds))
        offsets = cum_lengths[:-1] - cum_lengths[piece_bounds[seq_idx]]
        n_tokens = np.diff(cum_lengths[piece_bounds])

        seq_bounds = lengths_to_offsets(
            np.where(np.bitwise_count(n_tokens) == 1, n_tokens, self.capacity)
        )
        packed = np.full(seq_bounds[-1], self.pad_id, ID)
        for source, target, length in zip(
            bounds[doc_idx] + starts, seq_bounds[seq_idx] + offsets, lengths
        ):
            packed[target : target + length] = ids[source : source + length]

        fields = [doc_ids.take(doc_idx), starts, lengths, doc_tokens[doc_idx], offsets]
        pieces = pa.StructArray.from_arrays(
            fields, ["doc_id", "start", "length", "doc_tokens", "offset"]
        )
        return pa.record_batch(
            {
                "sequence_id": first_id + np.arange(len(sequences)),
                "n_tokens": n_tokens,
                "cost": np.bincount(seq_idx, self.cost(lengths)),
                "ids": binary_array(packed, seq_bounds).cast(pa.binary()),
                "pieces": list_array(pieces, piece_bounds),
            }
        )


@dataclass(frozen=True)
class Packer:
    """Tokenizes documents and packs them into sequences of one ``shape``, in pools of about ``pool_bytes`` of text."""

    tokenizer: TokenizerFile
    shape: SequenceShape
    pool_bytes: int = 8 << 20
    seed: int = 42

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one ``SCHEMA`` row per sequence. Every token of every row in ``docs`` appears in exactly one piece.

        ``ids`` holds little-endian uint32 token ids, padded to the capacity unless ``n_tokens`` is a power of two.
        A piece's ``start`` is its token position in the document, and ``offset`` is its token position in ``ids``.

        A null or empty text yields only the end id, and texts are never truncated. Duplicate rows are each packed,
        and document ids may be duplicated or null. Equal-length pieces are assigned in seeded hash order, and cost
        ties go to the first sequence. Other columns are ignored, and empty input returns no rows.
        """
        text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
        texts_df = docs.select(F.col("doc_id").cast("long"), text)
        pooled_df, n_pools = self._pooled(
            texts_df.withColumn("draw", F.xxhash64(F.lit(self.seed), "doc_id", "text"))
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            min(n_pools, 4 * parallelism), math.ceil(n_pools / _POOLS_PER_TASK)
        )
        sorted_df = pooled_df.repartitionById(
            n_tasks, F.col("pool")
        ).sortWithinPartitions("pool", "draw", "doc_id")
        encoder = self.tokenizer.send(docs.sparkSession)
        return sorted_df.mapInArrow(
            partial(_pack_pools, encoder, self.shape, 2 * self.pool_bytes), SCHEMA
        )

    def _pooled(self, hashed_df: DataFrame) -> tuple[DataFrame, int]:
        """Assign each row a ``pool``. Only rows whose duplicates would overflow a pool are salted, by partition id."""
        with scratch_scope() as keep:
            size = F.sum(F.octet_length("text") + _ROW_BYTES).alias("size")
            sizes_df = materialize(
                hashed_df.groupBy("draw").agg(size, F.count("*").alias("repeats"))
            )
            n_pools = math.ceil(
                (sizes_df.agg(F.sum("size")).first()[0] or 1) / self.pool_bytes
            )
            hot_keys_df = keep(
                sizes_df.filter(
                    (F.col("repeats") > 1) & (F.col("size") > self.pool_bytes)
                ).drop("size")
            )
        salt = F.when(F.col("repeats").isNotNull(), F.spark_partition_id())
        pool = F.pmod(F.xxhash64("draw", salt), F.lit(n_pools)).cast("int")
        return (
            join_side(hashed_df, hot_keys_df, ["draw"])
            .withColumn("pool", pool)
            .drop("repeats"),
            n_pools,
        )


def _pack_pools(
    encoder: Callable[[], Encoder],
    shape: SequenceShape,
    max_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(chunk["pool"].to_pylist(), chunk["doc_id"].to_pylist(), texts)
        for chunk, texts in iter_text_chunks(batches)
    )
    for pool, pool_rows in groupby(rows, itemgetter(0)):
        next_id = pool << 32
        while batch := _take_batch(pool_rows, max_bytes):
            _, doc_ids, texts = zip(*batch)
            sequences = shape.fill(
                pa.array(doc_ids, pa.int64()), *encoder().encode(texts), next_id
            )
            next_id += len(sequences)
            yield sequences


def _take_batch(rows: Iterator[tuple], max_bytes: int) -> list[tuple]:
    """Consume rows up to and including the one that pushes the total size over ``max_bytes``."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row[-1]) + _ROW_BYTES
        if n_bytes > max_bytes:
            break
    return batch
