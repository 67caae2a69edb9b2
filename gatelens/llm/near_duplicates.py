"""An exact Jaccard self-join of documents on their sets of word n-grams ("shingles").

Shingles are sorted in a global order, with the corpus's most common ones last. Two similar sets must
share several of their leading shingles, so only these *prefixes* are shuffled to find candidate
documents (prefix filtering). Each shared shingle maps to a *bucket* (the ``home`` column), keyed by
the smallest id of a document containing it. A full set is shuffled once to each of its few buckets,
where a prefix tree finds the similar pairs, which form the edges of the similarity graph.

Identical sets are deduplicated first. A bucket too large for one task is split into bounded tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.llm.corpus import collect_most_frequent, ensure_min_partitions
from gatelens.llm.kernels.arrays import (
    lengths_to_offsets,
    iter_text_chunks,
    iter_key_groups,
    list_array,
    split,
    unpack_lists,
)
from gatelens.llm.kernels.prefix_tree import find_similar_sets, spanning_forest_edges
from gatelens.llm.kernels.words import WHITESPACE_DELIMITED, Words
from gatelens.operators.components import connected_components
from gatelens.operators.lookups import join_side
from gatelens.sources.scratch import materialize, release, scratch_scope

# Prefixes exceed the minimum length by this fraction of the set size, to filter out chance overlaps.
_PREFIX_SURPLUS = Fraction(1, 20)

# A shingle is common if it occurs this often in a batch of this many chunks. This only affects the ordering.
_COMMON_IN_BATCH = 4
_CHUNKS_PER_BATCH = 24
_MAX_COMMON = 250_000
_FIRST_COMMON_CODE = 1 << 62


@dataclass(frozen=True)
class _Candidates:
    """``documents`` has one row per id, ``copies`` pairs identical sets, and ``members`` has one row per set and bucket."""

    documents: DataFrame
    copies: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are delimited by ASCII whitespace, with A-Z lowercased. A shorter text forms a single shingle;
    a null or blank text has none and matches nothing. Shingles are compared by 62-bit hashes.
    Rows with a null id are dropped. Rows that share an id are treated as one document, with the matches
    of all its texts and the size of the largest. Empty input produces empty output.

    A task joins about ``tile_sets`` sets or ``tile_shingles`` shingles at a time. Neither affects the result.
    """

    words: int = 5
    threshold: float = 0.8
    tile_sets: int = 192
    tile_shingles: int = 200_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` (the smallest id in the component) and ``n_rows`` per document.

        Edges within an already known connected component are skipped, so the cost of a near-duplicate
        cluster is linear in its size even though its edge count is quadratic.
        """
        with scratch_scope() as persist_result:
            candidates = self._candidates(docs)
            edges = self._join_tiles(
                self._overlapping_tiles(candidates.members), spanning=True
            )
            components = connected_components(candidates.copies.union(edges))

            large_buckets = candidates.members.filter("blocks > 1")
            if not large_buckets.isEmpty():
                large_buckets = join_side(
                    large_buckets,
                    components.withColumnRenamed("node", "doc_id"),
                    ["doc_id"],
                )
                large_buckets = large_buckets.withColumn(
                    "node", F.coalesce("component", "doc_id")
                )
                missed_edges = materialize(
                    self._join_tiles(
                        self._tiles(
                            _exclude_largest_component(large_buckets), large_buckets
                        ),
                        spanning=True,
                    )
                )
                if not missed_edges.isEmpty():
                    components = connected_components(components.union(missed_edges))

            joined = candidates.documents.join(
                components, F.col("doc_id") == F.col("node"), "left"
            )
            component_id = F.coalesce("component", "doc_id").alias("component_id")
            return persist_result(
                joined.select("doc_id", "n_shingles", component_id, "n_rows")
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and a mapping from exact duplicates to their representatives.

        The first DataFrame has ``doc_id``, a greater ``other_id`` and ``similarity``. The second has
        ``doc_id`` and ``representative`` for each document whose set is identical to that of a smaller id.
        """
        with scratch_scope() as persist_result:
            candidates = self._candidates(docs)
            members = candidates.members.withColumn("node", F.col("doc_id"))
            return persist_result(
                self._join_tiles(
                    self._tiles(members, members), spanning=False
                ).distinct()
            ), persist_result(candidates.copies)

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping a single row with the smallest id in each component.

        Only the duplicate ids are joined to the texts, so a corpus with few duplicates is never shuffled.
        """
        components = self.components(docs)
        rows = docs.select(
            F.col("doc_id").cast("long"), F.struct("*").alias("row")
        ).dropna(subset="doc_id")
        duplicate_ids = components.filter(
            "doc_id <> component_id OR n_rows > 1"
        ).select("doc_id")
        deduplicated = join_side(rows, duplicate_ids, ["doc_id"], "left_anti")
        multi_row_ids = components.filter(
            "doc_id = component_id AND n_rows > 1"
        ).select("doc_id")
        if not multi_row_ids.isEmpty():
            min_text_row = F.min_by("row", F.struct("row.text")).alias("row")
            deduplicated = deduplicated.union(
                join_side(rows, multi_row_ids, ["doc_id"], "left_semi")
                .groupBy("doc_id")
                .agg(min_text_row)
            )
        return deduplicated.select("row.*")

    def _candidates(self, docs: DataFrame) -> _Candidates:
        texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
            F.col("doc_id").isNotNull()
        )
        partial_counts = ensure_min_partitions(texts).mapInArrow(
            partial(_count_common_shingles, words=self.words),
            "shingle long, count long",
        )
        counts = materialize(
            partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
        )
        common_ascending = (
            collect_most_frequent(counts, _MAX_COMMON)["shingle"]
            .to_numpy()[::-1]
            .copy()
        )
        common = docs.sparkSession.sparkContext.broadcast(common_ascending)

        profiles = materialize(
            ensure_min_partitions(texts).mapInArrow(
                partial(
                    _build_prefix_profiles,
                    words=self.words,
                    common=common,
                    ratio=self._ratio,
                ),
                "doc_id long, size long, digest binary, needed int, prefix array<long>",
            )
        )
        sizes = materialize(profiles.drop("prefix"))
        documents = sizes.groupBy("doc_id").agg(
            F.max("size").alias("n_shingles"), F.count("*").alias("n_rows")
        )
        duplicate_groups = sizes.filter("size > 0").groupBy("digest")
        duplicate_groups = duplicate_groups.agg(
            F.min("doc_id").alias("representative"), F.max("doc_id").alias("last")
        )
        duplicate_groups = materialize(
            duplicate_groups.filter("representative < last").drop("last")
        )
        with_representative = join_side(
            profiles, duplicate_groups, ["digest"], spread_by="doc_id"
        )
        is_duplicate = F.coalesce(
            F.col("doc_id") != F.col("representative"), F.lit(False)
        )
        exact_duplicates = materialize(
            with_representative.filter(is_duplicate).select("doc_id", "representative")
        )

        # The second pass recounts without the documents pruned by the first, so it produces fewer buckets.
        candidates = _with_shared_prefix(with_representative.filter(~is_duplicate))
        release(profiles)
        candidates = _with_shared_prefix(
            candidates.withColumn("prefix", F.col("shared.shingle"))
        )
        doc_buckets = self._routes(candidates)
        candidate_texts = join_side(texts, doc_buckets, ["doc_id"], "inner").distinct()
        shingle_sets = materialize(
            candidate_texts.mapInArrow(
                partial(_build_shingle_sets, words=self.words, common=common),
                "doc_id long, homes array<struct<home: long, blocks: int>>, size long, shingles array<long>",
            )
        )
        return _Candidates(
            documents,
            exact_duplicates,
            shingle_sets.select("doc_id", F.inline("homes"), "size", "shingles"),
        )

    def _blocks(self) -> Column:
        """Return an aggregate expression for the number of half-tile blocks to split a group of sets into."""
        load_factor = F.greatest(
            F.count("*") / self.tile_sets, F.sum("size") / self.tile_shingles
        )
        return (
            F.when(load_factor <= 1, 1)
            .otherwise(F.least(F.ceil(2 * load_factor), F.ceil(F.count("*") / 2)))
            .cast("int")
        )

    def _routes(self, candidates: DataFrame) -> DataFrame:
        """Assign each document to its buckets, dropping singleton buckets.

        Matching documents share at least ``needed`` shingles, so they still have a bucket in common
        if each skips its ``needed - 1`` most frequent ones.
        """
        rare_shingle_buckets = F.slice(
            "shared.home", 1, F.size("shared") - F.col("needed") + 1
        )
        assignments = candidates.select(
            "doc_id",
            "size",
            F.explode(F.array_distinct(rare_shingle_buckets)).alias("home"),
        )
        buckets = assignments.groupBy("home").agg(
            self._blocks().alias("blocks"), F.count("*").alias("n_sets")
        )
        buckets = materialize(buckets.filter("n_sets > 1").drop("n_sets"))
        assignments = join_side(
            assignments, buckets, ["home"], "inner", spread_by="doc_id"
        )
        return materialize(
            assignments.groupBy("doc_id").agg(
                F.collect_list(F.struct("home", "blocks")).alias("homes")
            )
        )

    @staticmethod
    def _overlapping_tiles(members: DataFrame) -> DataFrame:
        """Map a small bucket to one tile. In a large bucket, hash each set to up to two tiles so they overlap."""
        tile_ids = F.array_distinct(
            F.array(
                *[F.xxhash64("home", _hash_block_id("blocks", salt)) for salt in (1, 2)]
            )
        )
        role_cols = F.lit(True).alias("stored"), F.lit(True).alias("probing")
        return members.select(
            F.explode(tile_ids).alias("tile"),
            F.col("doc_id").alias("node"),
            "shingles",
            *role_cols,
        )

    def _tiles(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Build tiles that pair every row of ``probes`` with every member of its bucket."""
        probe_block_counts = materialize(
            probes.groupBy("home").agg(self._blocks().alias("probe_blocks"))
        )

        def replicate_to_tiles(df: DataFrame, is_probe_side: bool) -> DataFrame:
            blocks_col, other_blocks_col = (
                ("probe_blocks", "blocks")
                if is_probe_side
                else ("blocks", "probe_blocks")
            )
            df = join_side(
                df, probe_block_counts, ["home"], "inner", spread_by="doc_id"
            )
            df = df.withColumn(
                "facing", F.explode(F.sequence(F.lit(0), F.col(other_blocks_col) - 1))
            )
            tile_coords = (
                (_hash_block_id(blocks_col), F.col("facing"))
                if is_probe_side
                else (F.col("facing"), _hash_block_id(blocks_col))
            )
            role_cols = F.lit(not is_probe_side).alias("stored"), F.lit(
                is_probe_side
            ).alias("probing")
            return df.select(
                F.xxhash64("home", *tile_coords).alias("tile"),
                "node",
                "shingles",
                *role_cols,
            )

        return replicate_to_tiles(probes, True).union(
            replicate_to_tiles(members, False)
        )

    def _join_tiles(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned_tiles = tiles.repartition(
            n_partitions, "tile"
        ).sortWithinPartitions("tile")
        schema = "doc_id long, other_id long" + (
            "" if spanning else ", similarity double"
        )
        return partitioned_tiles.mapInArrow(
            partial(_find_edges_in_tiles, ratio=self._ratio, spanning=spanning), schema
        )


def _ceil_fraction(counts: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Multiply each count by ``fraction``, rounding up."""
    return -(-counts * fraction.numerator // fraction.denominator)


def _hash_block_id(blocks_col: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", "home", F.lit(salt)), F.col(blocks_col)).cast(
        "int"
    )


def _with_shared_prefix(profiles: DataFrame) -> DataFrame:
    """Return the documents that share enough prefix shingles with others, listing those shingles rarest first.

    Only common shingles can be hot keys. There are at most ``_MAX_COMMON``, so their counts are broadcast.
    """
    postings = profiles.select(
        "doc_id", "size", "needed", F.explode("prefix").alias("shingle")
    )
    agg_exprs = {"holders": F.count("*"), "home": F.min("doc_id")}
    is_common = F.col("shingle") >= _FIRST_COMMON_CODE
    common_postings = postings.filter(is_common)
    rare_postings = postings.filter(~is_common)
    common_stats = common_postings.groupBy("shingle").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    rare_postings = rare_postings.withColumns(
        {
            name: expr.over(Window.partitionBy("shingle"))
            for name, expr in agg_exprs.items()
        }
    )
    shared_postings = rare_postings.unionByName(
        common_postings.join(F.broadcast(common_stats), "shingle")
    ).filter("holders > 1")
    per_document = shared_postings.groupBy("doc_id").agg(
        F.max("size").alias("size"),
        F.min("needed").alias("needed"),
        F.sort_array(F.collect_set(F.struct("holders", "shingle", "home"))).alias(
            "shared"
        ),
    )
    return materialize(per_document.filter(F.size("shared") >= F.col("needed")))


def _exclude_largest_component(members: DataFrame) -> DataFrame:
    """Return the members outside the largest component of their bucket."""
    component_sizes = members.groupBy("home", "node").count()
    largest_components = materialize(
        component_sizes.groupBy("home").agg(
            F.max(F.struct("count", "node"))["node"].alias("majority")
        )
    )
    return (
        join_side(members, largest_components, ["home"], spread_by="doc_id")
        .filter("node <> majority")
        .drop("majority")
    )


def _count_common_shingles(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        np.concatenate(Words(texts, WHITESPACE_DELIMITED).shingle_sets(words))
        for _, texts in iter_text_chunks(batches)
    )
    while chunk_batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
        shingles = np.concatenate(chunk_batch)
        shingles.sort()
        shifted = shingles[_COMMON_IN_BATCH - 1 :]
        common, excess_counts = np.unique(
            shifted[shifted == shingles[: len(shifted)]], return_counts=True
        )
        yield pa.record_batch(
            {"shingle": common, "count": excess_counts + _COMMON_IN_BATCH - 1}
        )


def _ordered_shingle_sets(
    batches: Iterable[pa.RecordBatch], words: int, common: Broadcast
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield each chunk with one array of shingle codes per text, sorted in the global order."""
    rank_index = pd.Index(common.value)
    for chunk, texts in iter_text_chunks(batches):
        shingle_sets = Words(texts, WHITESPACE_DELIMITED).shingle_sets(words)
        codes = np.concatenate(shingle_sets)
        ranks = rank_index.get_indexer(codes)
        codes = np.where(ranks < 0, codes, _FIRST_COMMON_CODE + ranks)
        yield chunk, [
            np.sort(doc_codes)
            for doc_codes in split(
                codes, lengths_to_offsets([len(shingles) for shingles in shingle_sets])
            )
        ]


def _build_prefix_profiles(
    batches: Iterable[pa.RecordBatch], words: int, common: Broadcast, ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shingle set size, digest, prefix, and the minimum prefix overlap required for a match."""
    for chunk, shingle_sets in _ordered_shingle_sets(batches, words, common):
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        min_overlaps = _ceil_fraction(sizes, ratio)
        prefix_lengths = np.minimum(
            sizes - min_overlaps + _ceil_fraction(sizes, _PREFIX_SURPLUS) + 1, sizes
        )
        prefixes = np.concatenate(
            [
                shingles[:length]
                for shingles, length in zip(shingle_sets, prefix_lengths)
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "needed": np.minimum(
                    _ceil_fraction(min_overlaps, _PREFIX_SURPLUS) + 1, min_overlaps
                ).astype(np.int32),
                "prefix": list_array(prefixes, lengths_to_offsets(prefix_lengths)),
            }
        )


def _build_shingle_sets(
    batches: Iterable[pa.RecordBatch], words: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk, shingle_sets in _ordered_shingle_sets(batches, words, common):
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_cols = {
            "size": sizes,
            "shingles": list_array(
                np.concatenate(shingle_sets), lengths_to_offsets(sizes)
            ),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "homes": chunk["homes"]} | shingle_cols
        )


def _find_edges_in_tiles(
    batches: Iterable[pa.RecordBatch], ratio: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for tile in iter_key_groups(batches, "tile"):
        shingles, offsets = unpack_lists(tile["shingles"])
        role_indices = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("stored", "probing")
        )
        matches = find_similar_sets(split(shingles, offsets), *role_indices, ratio)
        src_ids, dst_ids = tile["node"].to_numpy()[matches[:, :2]].T
        if not spanning:
            similarity = matches[:, 2] / (
                np.diff(offsets)[matches[:, :2]].sum(axis=1) - matches[:, 2]
            )
            edges = pa.record_batch(
                {"doc_id": src_ids, "other_id": dst_ids, "similarity": similarity}
            )
            yield edges.filter(src_ids < dst_ids)
        elif len(matches):
            yield pa.record_batch(
                list(spanning_forest_edges(src_ids, dst_ids)), ["doc_id", "other_id"]
            )
