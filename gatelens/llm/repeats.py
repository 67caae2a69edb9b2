"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one text. A corpus is too large to sort in a
single task, so windows are first partitioned into shards such that identical windows are co-located:

1. Each window is assigned a content-defined anchor. A window whose anchor is unique cannot be a duplicate.
2. Each remaining anchor is assigned a partition key (``home``). Anchors from the same passage usually share
   a key, so the passage is shuffled as one *piece*. Identical pieces are deduplicated and carry a count.
3. A skewed anchor, shared by too many distinct pieces, is split by re-anchoring those pieces with longer
   anchors, up to the full window length. This keeps shards small regardless of what the corpus repeats.
   Repeats within such a piece are resolved first, so only one period of periodic text is processed further.
4. Each shard is sorted with external induced sorting. A window is marked as repeated when adjacent
   suffixes share it as a prefix.

A single sort can handle two window lengths. In that case partitioning uses the shorter length, and each piece
includes the trailing bytes that the longer windows need. A piece owns only the windows in its first ``reach`` bytes.
Step 3 handles each length separately, since the trailing bytes would prevent deduplicating identical short windows.

Each piece also records its ``origin``, the position of its first occurrence in the corpus. This lets a
shard identify the first occurrence of a window when ``keep_first`` is set.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.llm.corpus import (
    make_arrow_udf,
    ensure_min_partitions,
    text_id,
    join_derived_columns,
)
from gatelens.llm.kernels.anchors import MAX_WINDOW, anchor_windows, find_self_repeats
from gatelens.llm.kernels.arrays import distinct, iter_text_chunks
from gatelens.llm.kernels.induced_sort import sort_suffixes
from gatelens.llm.kernels.spill import GrowableArray, Workspace
from gatelens.operators.lookups import join_side
from gatelens.operators.slices import Slices
from gatelens.sources.scratch import materialize, release, scratch_scope

# Matches for one section of a text share a partition key, unless their anchor exceeds _MAX_LOCAL_MATCHES.
_SECTION_BYTES = 16_384
_MAX_LOCAL_MATCHES = 32
# A more frequent anchor is its own partition key. Its bucket is split unless this many of that size fit in a shard.
_BUCKETS_PER_SHARD = 2

_ID_BYTES = 16
_MIN_SHARD_BYTES = 1 << 17
# Shard alphabet: the end-of-shard sentinel, the piece separator, then the byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OCCURRENCE_SCHEMA = (
    "piece_id binary, text_id binary, offset int, reach int, home long, popular boolean, text binary, "
    "origin struct<doc_id: long, content: long, offset: int>"
)
_PART_SCHEMA = "piece_id binary, origin struct<doc_id: long, content: long, offset: int>, start int, end int, text binary"
_MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class RepeatRemover:
    """Removes every byte covered by a window that also occurs elsewhere, in the same text or another one.

    All occurrences are removed, including overlapping ones, and duplicates are detected on the original input.
    Null and short texts have no windows. Duplicate rows count as repeated text. IDs may be duplicated or null, and
    empty input produces empty output. Set ``report_bytes`` to also report shorter repeats of at least that length
    without removing them.

    With ``keep_first``, a window is removed only if it also occurs at an earlier position, so one copy of each
    passage is kept unless a later copy overlaps it. Positions are ordered by ``doc_id`` (nulls last), text hash and
    offset. Rows with the same ID and text therefore share a position and produce the same output.

    ``shard_bytes`` is the target shard size, and ``memory_bytes`` is a task's memory budget before it spills to
    disk. Match results grow with the corpus, so they are broadcast only when their measured size is small.
    ``shuffle_texts`` forces the large-corpus sort-merge join at any size. None of these settings affects the result.
    """

    min_bytes: int = 400
    shard_bytes: int = 3 << 20
    memory_bytes: int = 64 << 20
    report_bytes: int | None = None
    shuffle_texts: bool = False
    keep_first: bool = False

    def __post_init__(self):
        if not 0 < self._dealt <= self.min_bytes <= MAX_WINDOW:
            raise ValueError(
                f"min_bytes must be between 1 and {MAX_WINDOW}, and report_bytes no more than that"
            )

    @property
    def _dealt(self) -> int:
        """The window length used for partitioning into shards."""
        return self.report_bytes or self.min_bytes

    @property
    def _windows(self) -> list[int]:
        return sorted({self._dealt, self.min_bytes})

    @property
    def _anchor_lengths(self) -> list[int]:
        return sorted(
            {max(self._dealt // 3, 1), self._dealt - self._dealt // 12, self._dealt}
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with three added columns holding the deduplication result.

        ``removed_spans`` lists the merged removed spans as byte offsets, end exclusive. ``kept_bytes``
        holds the exact remaining bytes. ``kept_text`` is the remaining text without any partial characters
        at span boundaries, or null for a null text. With ``report_bytes``, a fourth column
        ``repeated_spans`` lists the merged spans covered by repeats of that length.
        """
        doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias(
            "doc_id"
        )
        origin = F.struct(
            doc_id, F.xxhash64("text").alias("content"), F.lit(0).alias("offset")
        ).alias("origin")
        texts = docs.select(
            text_id().alias("text_id"),
            origin,
            F.col("text").cast("binary").alias("text"),
        )
        texts = texts.withColumn("reach", F.length("text"))
        span_aggs = [
            F.collect_set(
                F.when(F.col("window") == window, F.struct("start", "end"))
            ).alias(f"spans_{window}")
            for window in self._windows
        ]
        with scratch_scope() as retain:
            spans = retain(
                self._repeated_spans(texts, self._anchor_lengths)
                .groupBy("text_id")
                .agg(*span_aggs)
            )

        # Spark re-evaluates a deterministic UDF for each filter on its result, adding a Python worker per task.
        remove_udf = make_arrow_udf(
            _remove_spans,
            f"spans {_SPANS_TYPE}, kept binary, text string",
            deterministic=False,
        )
        text_bytes = F.col("text").cast("binary")
        match_col = f"found_{uuid.uuid4().hex}"
        result_col = f"cut_{uuid.uuid4().hex}"

        def derive_columns(matches: Column) -> dict[str, Column]:
            result = remove_udf(
                F.when(matches.isNotNull(), text_bytes),
                matches[f"spans_{self.min_bytes}"],
            )
            return {match_col: matches, result_col: result}

        matches = F.col(match_col)
        result = F.col(result_col)
        outputs = {
            "removed_spans": result["spans"],
            "kept_bytes": F.coalesce(
                F.when(matches.isNull(), text_bytes), result["kept"]
            ),
            "kept_text": F.when(matches.isNull(), F.col("text")).otherwise(
                result["text"]
            ),
        }
        if self.report_bytes:
            outputs["repeated_spans"] = _merge_spans(matches[f"spans_{self._dealt}"])
        joined = join_derived_columns(
            docs, text_id(), spans, derive_columns, join=self._join_texts
        )
        return joined.withColumns(outputs).drop(match_col, result_col)

    def _join_texts(
        self,
        texts: DataFrame,
        side: DataFrame,
        on: Sequence[str],
        how: str,
        spread_by: str | None = None,
    ) -> DataFrame:
        if self.shuffle_texts:
            return texts.join(side.hint("merge"), list(on), how)
        return join_side(texts, side, on, how, spread_by)

    def _repeated_spans(
        self, texts: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return spans (``text_id``, ``start``, ``end``) that cover all repeats of each ``window`` length."""
        occurrences = self._pieces(texts, anchor_lengths[0])
        pieces = materialize(
            occurrences.groupBy("piece_id", "reach", "home", "popular").agg(
                F.count("*").alias("copies"),
                F.min("origin").alias("origin"),
                F.first("text", ignorenulls=True).alias("text"),
            )
        )
        buckets = pieces.groupBy("home").agg(
            (
                F.bool_or("popular")
                & (F.sum(F.length("text")) > self.shard_bytes // _BUCKETS_PER_SHARD)
            ).alias("crowded"),
            F.min("copies").alias("fewest_copies"),
        )
        # A bucket in which every piece is duplicated needs no sort, unless the first occurrence must be kept.
        buckets = materialize(
            (
                buckets if self.keep_first else buckets.filter("fewest_copies = 1")
            ).select("home", "crowded")
        )
        candidates = join_side(
            pieces.withColumn("draw", F.xxhash64("piece_id")),
            buckets,
            ["home"],
            "inner",
            "draw",
        )
        if len(anchor_lengths) == 1 or buckets.filter("crowded").isEmpty():
            spans = self._sort_shards(candidates)
        else:
            spans = self._sort_shards(candidates.filter("NOT crowded"))
            for window in self._windows:
                spans = spans.union(
                    self._split_up(
                        candidates.filter("crowded"), window, len(anchor_lengths) - 1
                    )
                )
        # Identical pieces were deduplicated above, and all of their windows are repeats.
        duplicates = pieces.filter("copies > 1").select(
            "piece_id", "origin", "reach", F.length("text").alias("size")
        )
        duplicates = duplicates.withColumn(
            "window", F.explode(F.lit(self._windows))
        ).filter("size >= window")
        end = F.least(F.col("reach") + F.col("window") - self._dealt, "size")
        kept_origin = F.when(F.lit(self.keep_first), F.col("origin")).alias("spared")
        duplicates = duplicates.select(
            "piece_id", "window", F.lit(0).alias("start"), end.alias("end"), kept_origin
        )
        spans = spans.unionByName(duplicates, allowMissingColumns=True)
        matches = occurrences.select(
            "piece_id",
            "text_id",
            "offset",
            "origin",
            F.xxhash64("text_id", "offset").alias("draw"),
        )
        matches = join_side(
            matches, materialize(spans), ["piece_id"], "inner", spread_by="draw"
        )
        if self.keep_first:
            matches = matches.filter("spared IS DISTINCT FROM origin")
        shifted_bounds = [
            (F.col(name) + F.col("offset")).alias(name) for name in ("start", "end")
        ]
        return matches.select("text_id", "window", *shifted_bounds)

    def _split_up(self, pieces: DataFrame, window: int, n_levels: int) -> DataFrame:
        """Find repeats of one length among the windows owned by skewed pieces, using the ``n_levels`` longest anchors."""
        remover = replace(self, min_bytes=window, report_bytes=None)
        owned_text = F.substring(
            "text", 1, F.col("reach") + window - self._dealt
        ).alias("text")
        texts = pieces.select("piece_id", "origin", owned_text).filter(
            F.length("text") >= window
        )
        parts = materialize(
            texts.mapInArrow(
                partial(_fold, window=window, keep_first=self.keep_first), _PART_SCHEMA
            )
        )
        self_repeats = parts.filter("text IS NULL").select(
            "piece_id", F.lit(window).alias("window"), "start", "end"
        )
        # A part's ID encodes its piece ID and start offset, so results map back to the piece without a join.
        texts = parts.filter("text IS NOT NULL").select(
            F.concat("piece_id", F.col("start").cast("string").cast("binary")).alias(
                "text_id"
            ),
            F.col("origin")
            .withField("offset", F.col("origin.offset") + F.col("start"))
            .alias("origin"),
            "text",
            F.length("text").alias("reach"),
        )
        spans = remover._repeated_spans(texts, remover._anchor_lengths[-n_levels:])
        start = F.substr("text_id", F.lit(_ID_BYTES + 1)).cast("string").cast("int")
        shifted_bounds = [F.col(name) + start for name in ("start", "end")]
        return self_repeats.union(
            spans.select(
                F.substring("text_id", 1, _ID_BYTES), "window", *shifted_bounds
            )
        )

    def _pieces(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Extract candidate pieces with their partition keys. Each candidate window belongs to exactly one piece."""
        ranges = materialize(
            ensure_min_partitions(
                texts.select(
                    "text_id", F.substring("text", 1, F.col("reach")).alias("text")
                )
            ).mapInArrow(
                partial(_compute_anchors, window=self._dealt, length=anchor_length),
                "text_id binary, anchor long, first int, last int, times int",
            )
        )
        section = F.xxhash64("text_id", F.floor(F.col("first") / _SECTION_BYTES))
        is_frequent = F.col("matches") > _MAX_LOCAL_MATCHES
        partition_keys = materialize(
            ranges.groupBy("anchor")
            .agg(
                F.count("*").alias("matches"),
                F.max("times").alias("times"),
                F.min(section).alias("section"),
            )
            .filter("matches > 1 OR times > 1")
            .select(
                "anchor",
                F.when(is_frequent, F.col("anchor"))
                .otherwise(F.col("section"))
                .alias("home"),
                is_frequent.alias("popular"),
            )
        )
        salted_ranges = ranges.withColumn("draw", F.xxhash64("text_id", "first"))
        keyed_ranges = Slices.of(salted_ranges, ["anchor"], ["draw"]).join(
            salted_ranges, partition_keys
        )
        sorted_ranges = F.sort_array(
            F.collect_set(F.struct("first", "last", "home", "popular"))
        )
        text_ranges = keyed_ranges.groupBy("text_id").agg(sorted_ranges.alias("ranges"))
        merged_ranges = materialize(
            text_ranges.select(
                "text_id", _merge_adjacent_ranges(F.col("ranges")).alias("ranges")
            )
        )
        release(ranges, partition_keys)
        extract = partial(_extract_pieces, window=self._dealt, longest=self.min_bytes)
        occurrences = self._join_texts(
            texts, merged_ranges, ["text_id"], "inner"
        ).mapInArrow(extract, _OCCURRENCE_SCHEMA)
        origin = F.col("origin").withField(
            "offset", F.col("origin.offset") + F.col("offset")
        )
        return materialize(occurrences.withColumn("origin", origin))

    def _sort_shards(self, pieces: DataFrame) -> DataFrame:
        total_bytes = pieces.agg(F.sum(F.length("text"))).first()[0] or 0
        parallelism = pieces.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            math.ceil(total_bytes / self.shard_bytes),
            min(parallelism, total_bytes // _MIN_SHARD_BYTES),
            1,
        )
        shards = pieces.select(
            "home", "piece_id", "origin", "reach", "text"
        ).repartition(n_shards, "home")
        find_repeats = partial(
            _find_repeats_in_shard,
            windows=self._windows,
            memory_bytes=self.memory_bytes,
            keep_first=self.keep_first,
        )
        return shards.mapInArrow(
            find_repeats, "piece_id binary, window int, start int, end int"
        )


def _merge_adjacent_ranges(ranges: Column) -> Column:
    """Merge a text's adjacent ranges that share a partition key."""

    def is_boundary(index: Column) -> Column:
        left = F.get(ranges, index)
        right = F.get(ranges, index + 1)
        return F.coalesce(
            (left["home"] != right["home"]) | (left["last"] + 1 != right["first"]),
            F.lit(True),
        )

    first_ranges = F.filter(ranges, lambda _, index: is_boundary(index - 1))
    last_ranges = F.filter(ranges, lambda _, index: is_boundary(index))
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: first.withField("last", last["last"]),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Null input returns an empty array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_last = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_last)
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    empty_spans = F.array().cast(_SPANS_TYPE)
    return F.aggregate(
        F.sort_array(F.coalesce(spans, empty_spans)), empty_spans, merge_span
    )


def _compute_anchors(
    batches: Iterable[pa.RecordBatch], window: int, length: int
) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches):
        anchors = anchor_windows(texts, window, length, _SECTION_BYTES)
        int_columns = {
            name: getattr(anchors, name).astype(np.int32)
            for name in ("first", "last", "times")
        }
        yield pa.record_batch(
            {"text_id": chunk["text_id"].take(anchors.text), "anchor": anchors.anchor}
            | int_columns
        )


def _extract_pieces(
    batches: Iterable[pa.RecordBatch], window: int, longest: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per piece occurrence. Within a chunk, only a piece's first occurrence includes the text."""
    for chunk, texts in iter_text_chunks(batches, size=4 << 20):
        parent_indices = pc.list_parent_indices(chunk["ranges"])
        ranges = chunk["ranges"].flatten()
        firsts, lasts, partition_keys, is_frequent = ranges.flatten()
        owned_lengths = lasts.to_numpy() - firsts.to_numpy() + window
        ids = []
        contents = []
        seen = set()
        for row, first, owned_length in zip(
            parent_indices.to_numpy(), firsts.to_numpy(), owned_lengths
        ):
            piece = texts[row][first : first + owned_length + longest - window]
            ids.append(
                hashlib.blake2b(
                    piece, digest_size=_ID_BYTES, salt=owned_length.tobytes()
                ).digest()
            )
            contents.append(None if ids[-1] in seen else piece)
            seen.add(ids[-1])
        yield pa.record_batch(
            {
                "piece_id": pa.array(ids, pa.binary()),
                "text_id": chunk["text_id"].take(parent_indices),
                "offset": firsts,
                "reach": owned_lengths,
                "home": partition_keys,
                "popular": is_frequent,
                "text": pa.array(contents, pa.binary()),
                "origin": chunk["origin"].take(parent_indices),
            }
        )


def _fold(
    batches: Iterable[pa.RecordBatch], window: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Split each piece into self-repeat spans (null text) and spans covering its remaining windows (with text)."""
    for chunk, texts in iter_text_chunks(batches):
        parts = []
        for row, text in enumerate(texts):
            cursor = 0
            for first, last, distance in find_self_repeats(text, window):
                if first > cursor:
                    parts.append(
                        (
                            row,
                            cursor,
                            first - 1 + window,
                            text[cursor : first - 1 + window],
                        )
                    )
                parts.append((row, first, last + window, None))
                if not keep_first:
                    parts.append(
                        (row, first - distance, last + window - distance, None)
                    )
                cursor = last + 1
            if cursor + window <= len(text):
                parts.append((row, cursor, len(text), text[cursor:]))
        rows, starts, ends, contents = map(list, zip(*parts))
        piece_columns = {
            name: chunk[name].take(rows) for name in ("piece_id", "origin")
        }
        spans = {
            "start": pa.array(starts, pa.int32()),
            "end": pa.array(ends, pa.int32()),
        }
        yield pa.record_batch(
            piece_columns | spans | {"text": pa.array(contents, pa.binary())}
        )


def _find_repeats_in_shard(
    batches: Iterable[pa.RecordBatch],
    windows: Sequence[int],
    memory_bytes: int,
    keep_first: bool,
) -> Iterator[pa.RecordBatch]:
    workspace = Workspace(memory_bytes)
    symbols, ids, starts, is_owned = (
        GrowableArray(workspace, dtype)
        for dtype in (np.uint16, np.uint8, np.int64, bool)
    )
    origins = GrowableArray(workspace, np.int64)
    for chunk, pieces in iter_text_chunks(batches):
        origins.extend(
            np.column_stack(
                [field.to_numpy() for field in chunk["origin"].flatten()]
            ).ravel()
        )
        ids.extend(np.frombuffer(b"".join(chunk["piece_id"].to_pylist()), np.uint8))
        for piece, owned_length in zip(pieces, chunk["reach"].to_pylist()):
            starts.extend([len(symbols.values)])
            symbols.extend(np.frombuffer(piece, np.uint8) + np.uint16(_FIRST_BYTE))
            symbols.extend([_SEPARATOR])
            is_owned.extend(np.arange(len(piece) + 1) <= owned_length - windows[0])
    starts.extend([len(symbols.values)])
    symbols.extend([_END])
    is_owned.extend([False])

    suffixes = sort_suffixes(symbols.values, _FIRST_BYTE + 256, workspace)
    order_key = (
        _corpus_order(origins.values.reshape(-1, 3), starts.values[:-1])
        if keep_first
        else None
    )
    for window in windows:
        is_repeated = _find_repeated_starts(
            *suffixes, is_owned.values, window, workspace, order_key
        )
        for block_start, block_end in workspace.blocks(len(starts.values) - 1):
            piece_ids, edges = [], []
            for piece_idx in range(block_start, block_end):
                # Exclude windows that would extend past the end of the piece.
                mask = is_repeated[
                    starts.values[piece_idx] : starts.values[piece_idx + 1]
                ][:-window]
                edges.append(np.flatnonzero(np.diff(mask, prepend=False, append=False)))
                piece_ids += [
                    ids.values[piece_idx * _ID_BYTES :][:_ID_BYTES].tobytes()
                ] * (len(edges[-1]) // 2)
            run_starts, run_ends = (
                np.concatenate(edges).astype(np.int32).reshape(-1, 2).T
            )
            spans = {
                "window": np.full_like(run_starts, window),
                "start": run_starts,
                "end": run_ends + (window - 1),
            }
            yield pa.record_batch(
                {"piece_id": pa.array(piece_ids, pa.binary())} | spans
            )


def _corpus_order(
    origins: np.ndarray, starts: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps shard positions to sort keys in corpus order."""
    text_ranks = (
        np.unique(origins[:, :2], axis=0, return_inverse=True)[1]
        .ravel()
        .astype(np.int64)
    )
    shifts = (text_ranks << 32) + origins[:, 2] - starts
    return (
        lambda positions: shifts[starts.searchsorted(positions, "right") - 1]
        + positions
    )


def _find_repeated_starts(
    suffix_array: np.ndarray,
    common: np.ndarray,
    is_owned: np.ndarray,
    window: int,
    workspace: Workspace,
    order_key: Callable[[np.ndarray], np.ndarray] | None,
) -> np.ndarray:
    """Return a mask of the owned suffixes that share a prefix of ``window`` symbols with another owned suffix.

    Suffixes outside ``is_owned`` are ignored because they may be second copies of the same corpus position.
    If ``order_key`` is given, the matching suffix must occur earlier in the corpus.
    """
    is_repeated = workspace.zeros(len(suffix_array), dtype=bool)
    positions = suffix_array[:0]
    run_ids = suffix_array[:0]
    n_runs = 0
    for start, end in workspace.blocks(len(suffix_array)):
        block_run_ids = n_runs + np.cumsum(common[start:end] < window)
        mask = is_owned[suffix_array[start:end]]
        positions = np.append(positions[-1:], suffix_array[start:end][mask])
        run_ids = np.append(run_ids[-1:], block_run_ids[mask])
        match_idx = np.flatnonzero(run_ids[1:] == run_ids[:-1])
        n_runs = block_run_ids[-1]
        if order_key is None:
            is_repeated[positions[match_idx + 1]] = True
        else:
            # Move each run's earliest suffix to the end, where it stays unmarked and carries over to the next block.
            member_idx = distinct(np.append(match_idx, match_idx + 1))
            positions[member_idx] = positions[
                member_idx[
                    np.lexsort((-order_key(positions[member_idx]), run_ids[member_idx]))
                ]
            ]
        is_repeated[positions[match_idx]] = True
    return is_repeated


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's merged spans and the content outside them, as both bytes and decoded text."""
    all_merged = [[]] * len(texts)
    all_kept = [b""] * len(texts)
    all_decoded = [""] * len(texts)
    for row in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
        text, merged, kept_parts, cursor = texts[row].as_py(), [], [], 0
        for start, end in sorted(
            zip(*(field.to_pylist() for field in spans[row].values.flatten()))
        ):
            if not merged or start > cursor:
                kept_parts.append(text[cursor:start])
                merged.append({"start": start})
            merged[-1]["end"] = cursor = max(cursor, end)
        kept_parts.append(text[cursor:])
        all_merged[row], all_kept[row] = merged, b"".join(kept_parts)
        all_decoded[row] = "".join(part.decode(errors="ignore") for part in kept_parts)
    columns = (
        pa.array(all_merged, spans.type),
        pa.array(all_kept, pa.binary()),
        pa.array(all_decoded, pa.string()),
    )
    return pa.StructArray.from_arrays(columns, ["spans", "kept", "text"])
