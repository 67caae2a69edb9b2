"""Token alignment between two tokenizers, with corpus-wide co-occurrence counts of token ids.

Both are needed to distil a model into one with a different vocabulary. A text is split into *groups* wherever
tokens of A and B end at the same byte offset, and each A token is *linked* to every B token in its group.

A corpus has more (pair, document) records than words, so they are never materialised as Spark rows:

1. Each task encodes a block of texts, sorts its records, and spills one compressed run per radix.
2. The runs of each radix are merged with a heap, in multiple rounds if needed. Records sort by
   side A first, so the final round also sees the maximum count for each A id.
3. Each run is streamed against the totals of its radix to compute partial sums for each document.

A task receives at most about ``fan_in`` runs, regardless of token or text skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatelens.llm.corpus import ensure_min_partitions
from gatelens.llm.kernels import pair_runs
from gatelens.llm.kernels.arrays import (
    binary_array,
    lengths_to_offsets,
    iter_text_chunks,
    list_array,
    is_run_start,
    unpack_binaries,
)
from gatelens.llm.tokenization import Encoder, TokenizerFile
from gatelens.sources.scratch import materialize, scratch_scope

_SIZES = ("n_a", "n_b", "n_groups", "n_links")
# Links grow quadratically with group length, so larger groups are counted from their distinct ids instead.
_MAX_ENUMERATED_LINKS = 64


class GroupSummarySpec(NamedTuple):
    """Output column summarising each text's groups: its name, type, and a function deriving it from an Arrow array."""

    name: str
    type: str
    derive: Callable[[pa.Array], pa.Array]


GROUPS = GroupSummarySpec(
    "groups", "array<struct<a: array<int>, b: array<int>>>", lambda groups: groups
)


class _EncodedBlock(NamedTuple):
    """One tokenizer's token ids for a block, with the offsets of each text and group into those ids."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray


@dataclass(frozen=True)
class TokenAligner:
    """Aligns the tokens of tokenizers ``a`` and ``b`` for each text, after prepending a space.

    ``block_bytes`` is the approximate text size of a block, ``radix_bits`` the number of A id bits used to
    partition its runs, and ``fan_in`` the number of runs per merge. None of these affects the result.
    """

    a: TokenizerFile
    b: TokenizerFile
    block_bytes: int = 4 << 20
    radix_bits: int = 5
    fan_in: int = 128

    def __post_init__(self):
        if not (
            0 < self.block_bytes <= 32 << 20
            and 0 <= self.radix_bits <= 16
            and self.fan_in > 1
        ):
            raise ValueError(
                "a block has up to 32 MB, a radix up to 16 bits, and a merge at least two runs"
            )

    def align(self, docs: DataFrame, summary: GroupSummarySpec = GROUPS) -> DataFrame:
        """Return alignment statistics for each row of ``docs``.

        The output starts with ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``.
        An id pair's count is the number of rows in which it is linked. ``count_sum`` sums this over a row's
        links, and ``n_best`` counts the links with the maximum count for their A id, including ties. The last
        column is the ``summary`` of the groups, by default the A ids and B ids of each group.

        A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it exactly.
        Texts are never truncated. Duplicate rows are counted separately, and ids may be duplicated or null. Other
        columns are ignored, and empty input yields no rows.
        """
        spark = docs.sparkSession
        texts = docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        size_fields = ", ".join(f"{name} long" for name in _SIZES)
        schema = StructType.fromDDL(
            f"block long, slot int, doc_id long, {size_fields}, summary {summary.type}, "
            "radix int, pairs binary, postings binary"
        )
        align_partition = partial(
            _align_blocks,
            encoders=[self.a.send(spark), self.b.send(spark)],
            derive=summary.derive,
            schema=to_arrow_schema(schema),
            block_bytes=self.block_bytes,
            radix_bits=self.radix_bits,
        )
        with scratch_scope() as keep:
            spilled = materialize(
                ensure_min_partitions(texts).mapInArrow(align_partition, schema)
            )
            sums = self._sums(
                spilled.filter("radix IS NOT NULL").select(
                    "radix", "block", "pairs", "postings"
                )
            )
            aligned = spilled.filter("slot IS NOT NULL").join(
                sums, ["block", "slot"], "left"
            )
            aligned = aligned.fillna(0, ["n_best", "count_sum"])
            return keep(
                aligned.select(
                    "doc_id",
                    *_SIZES,
                    "n_best",
                    "count_sum",
                    F.col("summary").alias(summary.name),
                )
            )

    def _sums(self, runs: DataFrame) -> DataFrame:
        """Compute ``n_best`` and ``count_sum`` per block and slot.

        The runs of each radix are hashed into buckets of bounded size, identified by ``lane``.
        """

        def hash_bucket(column: str, n_buckets: int) -> Column:
            return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")

        n_lanes = max(
            math.ceil(runs.select("block").distinct().count() / self.fan_in), 1
        )
        runs = runs.withColumn("lane", hash_bucket("block", n_lanes))
        totals, n_remaining = _merge_lanes(runs), n_lanes
        while n_remaining > 1:
            n_remaining = math.ceil(n_remaining / self.fan_in)
            totals = _merge_lanes(
                totals.withColumn("lane", hash_bucket("lane", n_remaining))
            )

        replicated_totals = materialize(totals).withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1)))
        )
        grouped_runs = runs.unionByName(
            replicated_totals, allowMissingColumns=True
        ).groupBy("radix", "lane")
        partial_sums = grouped_runs.applyInArrow(
            _join_pair_totals, "block long, slot int, n_best long, count_sum long"
        )
        return partial_sums.groupBy("block", "slot").agg(
            *[F.sum(name).alias(name) for name in ("n_best", "count_sum")]
        )


def _align_blocks(
    batches: Iterable[pa.RecordBatch],
    encoders: Sequence[Callable[[], Encoder]],
    derive: Callable[[pa.Array], pa.Array],
    schema: pa.Schema,
    block_bytes: int,
    radix_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and one per run for each block. Columns of the other row type are null."""

    def make_batch(block_id: int, n_rows: int, **columns) -> pa.RecordBatch:
        columns["block"] = np.full(n_rows, block_id)
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
            schema,
        )

    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, (chunk, texts) in enumerate(
        iter_text_chunks(batches, size=block_bytes), first_block_id
    ):
        a, b = _encode_and_group(texts, [load_encoder() for load_encoder in encoders])
        group_offsets = a.groups.searchsorted(a.texts)
        link_offsets = lengths_to_offsets(np.diff(a.groups) * np.diff(b.groups))[
            group_offsets
        ]
        sizes = dict(
            zip(_SIZES, map(np.diff, (a.texts, b.texts, group_offsets, link_offsets)))
        )
        ids = pa.StructArray.from_arrays(
            [list_array(side.ids, side.groups) for side in (a, b)], ["a", "b"]
        )
        summary = derive(list_array(ids, group_offsets))
        slots = np.arange(len(texts))
        yield make_batch(
            block_id,
            len(texts),
            slot=slots,
            doc_id=chunk["doc_id"],
            summary=summary,
            **sizes,
        )

        if runs := list(
            pair_runs.serialize_runs(*_count_links(a, b, radix_bits), radix_bits)
        ):
            yield make_batch(
                block_id,
                len(runs),
                **dict(zip(("radix", "pairs", "postings"), zip(*runs))),
            )


def _encode_and_group(
    texts: Sequence[bytes], encoders: Sequence[Encoder]
) -> list[_EncodedBlock]:
    """Encode texts with both tokenizers and group the tokens. Texts that fail either round trip get no tokens."""
    prefixed_texts = [text and b" " + text for text in texts]
    encoded = [
        encoder.encode(texts if encoder.adds_space else prefixed_texts)
        for encoder in encoders
    ]
    is_lossless = np.ones(len(texts), bool)
    for encoder, (ids, text_offsets) in zip(encoders, encoded):
        decoded, byte_offsets = unpack_binaries(encoder.spellings.take(ids))
        is_lossless &= np.array(
            pc.equal(
                binary_array(decoded, byte_offsets[text_offsets]),
                pa.array(prefixed_texts, pa.large_binary()),
            )
        )

    valid_encodings = []
    boundary_counts = np.zeros(sum(map(len, prefixed_texts)) + 1, np.int8)
    for encoder, (ids, text_offsets) in zip(encoders, encoded):
        ids = ids[np.repeat(is_lossless, np.diff(text_offsets))].astype(np.int32)
        byte_offsets = lengths_to_offsets(
            pc.binary_length(encoder.spellings).to_numpy()[ids]
        )
        boundary_counts[byte_offsets] += 1
        valid_encodings.append(
            (ids, lengths_to_offsets(np.diff(text_offsets) * is_lossless), byte_offsets)
        )
    return [
        _EncodedBlock(
            ids,
            text_offsets,
            np.flatnonzero(boundary_counts[byte_offsets] == len(encoders)),
        )
        for ids, text_offsets, byte_offsets in valid_encodings
    ]


def _count_links(
    a: _EncodedBlock, b: _EncodedBlock, radix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct link keys in ascending order, and the link count for each key."""
    a_keys = pair_runs.encode_a_keys(
        a.ids, np.repeat(np.arange(len(a.texts) - 1), np.diff(a.texts)), radix_bits
    )
    b_keys = pair_runs.encode_b_keys(b.ids)
    a_sizes = np.diff(a.groups)
    b_sizes = np.diff(b.groups)
    is_small_group = a_sizes * b_sizes <= _MAX_ENUMERATED_LINKS

    # Build the Cartesian product of each small group: every iteration pairs each A token with its next B token.
    b_indices = np.repeat(b.groups[:-1], a_sizes)
    n_remaining = np.repeat((b_sizes * is_small_group).astype(np.int8), a_sizes)
    link_keys = np.empty(n_remaining.sum(), np.int64)
    offset = 0
    active_a_keys = a_keys
    while offset < len(link_keys):
        is_active = n_remaining > 0
        active_a_keys = active_a_keys[is_active]
        b_indices = b_indices[is_active]
        n_remaining = n_remaining[is_active] - 1
        np.bitwise_or(
            active_a_keys,
            b_keys[b_indices],
            out=link_keys[offset : offset + len(active_a_keys)],
        )
        offset += len(active_a_keys)
        b_indices += 1
    link_keys.sort()
    run_starts = np.flatnonzero(is_run_start(link_keys))
    partial_counts = [
        (link_keys[run_starts], np.diff(run_starts, append=len(link_keys)))
    ]
    if is_small_group.all():
        return partial_counts[0]

    for group in np.flatnonzero(~is_small_group):
        unique_a, a_counts = np.unique(
            a_keys[a.groups[group] : a.groups[group + 1]], return_counts=True
        )
        unique_b, b_counts = np.unique(
            b_keys[b.groups[group] : b.groups[group + 1]], return_counts=True
        )
        partial_counts.append(
            (
                np.bitwise_or.outer(unique_a, unique_b).ravel(),
                np.outer(a_counts, b_counts).ravel(),
            )
        )
    keys, link_counts = map(np.concatenate, zip(*partial_counts))
    order = keys.argsort(kind="stable")
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(link_counts[order], run_starts)


def _merge_lanes(runs: DataFrame) -> DataFrame:
    def merge(lane: pa.Table) -> pa.Table:
        merged = pair_runs.merge_runs(lane["pairs"].to_pylist())
        return lane.select(["radix", "lane"])[:1].append_column("pairs", [[merged]])

    grouped_runs = runs.select("radix", "lane", "pairs").groupBy("radix", "lane")
    return grouped_runs.applyInArrow(merge, "radix int, lane int, pairs binary")


def _join_pair_totals(lane: pa.Table) -> pa.Table:
    """Compute partial sums by joining each run to its radix totals, held in the row with a null ``block``."""
    totals = pair_runs.read(lane.filter(lane["block"].is_null())["pairs"][0].as_py())
    batches = []
    for block_id, pairs, postings in zip(
        lane["block"], lane["pairs"], lane["postings"]
    ):
        if block_id.is_valid:
            partial_sums = pair_runs.contributions(
                totals, pairs.as_py(), postings.as_py()
            )
            batches.append(
                pa.record_batch(
                    {"block": pa.repeat(block_id, len(partial_sums["slot"]))}
                    | partial_sums
                )
            )
    return pa.Table.from_batches(batches).combine_chunks() if batches else pa.table({})
