"""Detect evaluation benchmark contamination in training documents.

Documents and benchmark items are normalised to words delimited by single spaces, and each task
matches its documents against all benchmark n-grams at once. The benchmark is split into size-bounded
shards, several of which are broadcast for each document scan. The final scan annotates documents inline,
so a benchmark that fits in one scan needs no materialization, join or shuffle, regardless of corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.llm.corpus import split_by_size, text_id, join_derived_columns
from gatelens.llm.kernels.arrays import (
    lengths_to_offsets,
    distinct,
    iter_text_chunks,
    list_array,
    ragged_indices,
)
from gatelens.llm.kernels.words import ALPHANUMERIC, SPACE
from gatelens.llm.kernels.wu_manber import PatternSet
from gatelens.sources.scratch import materialize, scratch_scope


class _NormalisedTexts:
    """Texts concatenated into one buffer of single-spaced words, with a non-matching sentinel after each text.

    Word ``i`` follows the space at offset ``spaces[i]``, and text ``t`` starts at word index ``firsts[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        joined = b"".join(
            b" " + text.translate(ALPHANUMERIC) + b" \n " for text in texts
        )
        buffer = np.frombuffer(joined, np.uint8)
        keep_mask = buffer != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[:1] = True
        normalised = buffer[keep_mask]
        self.text = normalised.tobytes()
        self.spaces = np.flatnonzero(normalised == SPACE)
        self.firsts = np.append(
            0, self.spaces.searchsorted(np.flatnonzero(normalised == ord("\n")))
        )


@dataclass(frozen=True)
class Decontaminator:
    """Flag document words covered by an n-gram of ``window`` words that also occurs in a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter
    than ``window`` words yields one n-gram, and a null text or a text without words yields none. Items that
    share an id count as one item. An item with a null id still flags words but is omitted from ``item_ids``.
    Document ids may be duplicated or null. An empty corpus stays empty, and an empty benchmark flags nothing.

    Each benchmark shard holds at most ``part_bytes`` of text, excluding its first item, and each task holds
    the lookup tables for ``parts_per_scan`` shards. Neither setting affects the result.
    """

    window: int = 10
    part_bytes: int = 4 << 20
    parts_per_scan: int = 4

    def mark(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``n_words``, ``hit_words`` (sorted 0-based positions) and ``item_ids`` (sorted strings) to ``docs``."""

        def build_output_columns(*hits: Column) -> dict[str, Column]:
            def merge_arrays(name: str) -> Column:
                combined = F.concat(*[F.coalesce(hit[name], F.array()) for hit in hits])
                return F.sort_array(F.array_distinct(F.array_compact(combined)))

            words = hits[0]["words"] if len(hits) == 1 else merge_arrays("words")
            return {
                "n_words": hits[0]["n_words"],
                "hit_words": words,
                "item_ids": merge_arrays("items"),
            }

        items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
            F.length("text") > 0
        )
        item_bytes = F.octet_length("text") + F.coalesce(
            F.octet_length("item_id"), F.lit(0)
        )
        with scratch_scope() as retain:
            shards = split_by_size(items, item_bytes, self.part_bytes)
            step = self.parts_per_scan
            *prior_batches, last_batch = [
                shards[start : start + step] for start in range(0, len(shards), step)
            ]
            inline_hits = _hits([self._send(shard) for shard in last_batch])
            if not prior_batches:
                return docs.withColumns(build_output_columns(inline_hits))
            hits_df = reduce(
                DataFrame.union, [self._scan(docs, batch) for batch in prior_batches]
            )
            agg_exprs = [
                F.flatten(F.collect_set(name)).alias(name)
                for name in ("words", "items")
            ]
            merged_df = retain(hits_df.groupBy("text_id").agg(*agg_exprs))
        return join_derived_columns(
            docs,
            text_id(),
            merged_df,
            lambda prior_hits: build_output_columns(inline_hits, prior_hits),
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that have no benchmark matches, unchanged."""
        marked_df = self.mark(
            docs.select("doc_id", "text", F.struct("*").alias("row")), benchmark
        )
        return marked_df.filter(F.size("hit_words") == 0).select("row.*")

    def _send(self, items: DataFrame) -> Broadcast:
        return items.sparkSession.sparkContext.broadcast(
            self._windows(items.select("item_id", "text").toArrow())
        )

    def _scan(self, docs: DataFrame, shards: Sequence[DataFrame]) -> DataFrame:
        """Materialize one row per document that contains an n-gram from any of the ``shards``."""
        broadcasts = [self._send(shard) for shard in shards]
        try:
            hits_df = docs.select(
                text_id().alias("text_id"), _hits(broadcasts).alias("hit")
            )
            return materialize(
                hits_df.select("text_id", "hit.words", "hit.items").filter(
                    F.size("words") > 0
                )
            )
        finally:
            for broadcast in broadcasts:
                broadcast.destroy()

    def _windows(self, items: pa.Table) -> dict:
        """Build an inverted index from distinct n-grams (byte spans of the normalised items) to their items."""
        source = _NormalisedTexts(items["text"].cast(pa.large_binary()).to_pylist())
        n_words = np.diff(source.firsts) - 1
        item_indices, word_offsets = ragged_indices(
            np.maximum(n_words - self.window + 1, n_words > 0)
        )
        first_words = source.firsts[item_indices] + word_offsets
        widths = np.minimum(n_words[item_indices], self.window)
        starts = source.spaces[first_words]
        ends = source.spaces[first_words + widths] + 1
        indices_by_ngram = defaultdict(list)
        for index, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            indices_by_ngram[source.text[start:end]].append(index)
        unique_indices = np.array(
            [indices[0] for indices in indices_by_ngram.values()], np.int64
        )
        return {
            "source": source.text,
            "starts": starts[unique_indices],
            "lengths": (ends - starts)[unique_indices],
            "widths": widths[unique_indices],
            "holders": item_indices[
                [index for indices in indices_by_ngram.values() for index in indices]
            ],
            "holder_bounds": lengths_to_offsets(
                [len(indices) for indices in indices_by_ngram.values()]
            ),
            "item_ids": items["item_id"].to_pylist(),
        }


def _hits(broadcasts: Sequence[Broadcast]) -> Column:
    """Search ``text`` and return a struct of ``n_words``, matched positions (``words``) and item ids (``items``)."""

    def search(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = [broadcast.value for broadcast in broadcasts]
        patterns = [
            PatternSet(shard["source"], shard["starts"], shard["lengths"])
            for shard in shards
        ]
        item_ids = pa.array(
            [item_id for shard in shards for item_id in shard["item_ids"]], pa.string()
        )
        item_offsets = lengths_to_offsets([len(shard["item_ids"]) for shard in shards])
        for _, texts in iter_text_chunks(
            (pa.record_batch({"text": array}) for array in arrays), size=2 << 20
        ):
            normalised = _NormalisedTexts(texts)
            matches = [
                _find_benchmark_matches(normalised, *args)
                for args in zip(patterns, shards, item_offsets)
            ]
            words, text_item_pairs = (
                distinct(np.concatenate(shard_arrays)) for shard_arrays in zip(*matches)
            )
            yield _summarize_matches_by_text(
                normalised, words, text_item_pairs, item_ids
            )

    return F.arrow_udf(search, "n_words long, words array<int>, items array<string>")(
        "text"
    )


def _find_benchmark_matches(
    normalised: _NormalisedTexts, patterns: PatternSet, shard: dict, item_offset: int
) -> tuple[np.ndarray, ...]:
    """Return one shard's matched word indices and (text, item) index pairs, packed as ``text << 32 | item``."""
    byte_offsets, ngram_ids = patterns.find(normalised.text)
    first_words = normalised.spaces.searchsorted(byte_offsets)
    text_indices = normalised.firsts.searchsorted(first_words, "right") - 1
    match_indices, offsets = ragged_indices(shard["widths"][ngram_ids])
    words = first_words[match_indices] + offsets

    posting_bounds = shard["holder_bounds"]
    text_indices, ngram_ids = np.divmod(
        distinct(text_indices << 32 | ngram_ids), 1 << 32
    )
    match_indices, offsets = ragged_indices(
        posting_bounds[ngram_ids + 1] - posting_bounds[ngram_ids]
    )
    item_indices = (
        item_offset
        + shard["holders"][posting_bounds[ngram_ids[match_indices]] + offsets]
    )
    return words, text_indices[match_indices] << 32 | item_indices


def _summarize_matches_by_text(
    normalised: _NormalisedTexts,
    words: np.ndarray,
    text_item_pairs: np.ndarray,
    item_ids: pa.Array,
) -> pa.Array:
    word_bounds = words.searchsorted(normalised.firsts)
    words = words - np.repeat(normalised.firsts[:-1], np.diff(word_bounds))
    text_indices, item_indices = np.divmod(text_item_pairs, 1 << 32)
    columns = {
        "n_words": pa.array(np.diff(normalised.firsts) - 1, pa.int64()),
        "words": list_array(words.astype(np.int32), word_bounds),
        "items": list_array(
            item_ids.take(item_indices),
            text_indices.searchsorted(np.arange(len(normalised.firsts))),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
