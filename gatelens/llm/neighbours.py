"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard.

Vectors are hash-partitioned by id, so dense clusters and duplicates spread evenly across shards. The
index is a table with one row of flat arrays per graph and can be persisted and reused. Queries are
broadcast in size-bounded blocks, so a search shuffles no vectors. Every query runs against every
shard. Each task merges the results of its shards, so only its local top-k results are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelens.llm.corpus import split_by_size, ensure_min_partitions
from gatelens.llm.kernels.arrays import (
    lengths_to_offsets,
    iter_key_groups,
    list_array,
    is_run_start,
    ragged_indices,
)
from gatelens.llm.kernels.small_world import NO_NODE, HNSWGraph
from gatelens.sources.scratch import materialize, scratch_scope

# Identical vectors share one node, which maps to ``copies`` consecutive entries of ``ids``.
INDEX_SCHEMA = (
    "shard int, dimension int, links int, ids array<long>, copies array<int>, "
    "vectors array<double>, neighbours array<int>"
)
_MIN_SHARD_ROWS = 512
_QUERY_BATCH_SIZE = 1024


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as ``id`` and ``vector``, and add the vector's ``dimension``.

    Drops rows with a null id, and vectors that are null, empty, all zeros or contain a null or
    non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long").alias("id"),
        vector.alias("vector"),
        F.size(vector).alias("dimension"),
    )


@dataclass(frozen=True)
class NeighbourSearch:
    """Builds and searches the index. Only vectors of equal dimension are compared; duplicate rows count once.

    A node has ``links`` neighbours per layer and twice as many in the base layer. The beam widths set how
    many candidates a search keeps; wider beams improve recall but are slower. The shard count limits each
    shard to about ``shard_rows`` rows, and is at least ``min_shards`` once there are enough rows.
    A search scans the index once per ``block_bytes`` of queries. An empty index or query set returns no rows.
    """

    links: int = 16
    build_beam: int = 64
    search_beam: int = 128
    shard_rows: int = 16_384
    min_shards: int = 12
    block_bytes: int = 32 << 20

    def __post_init__(self):
        if self.links < 2:
            raise ValueError("a node needs at least two links")

    def index(self, embeddings: DataFrame) -> DataFrame:
        """Build HNSW graphs over all valid vectors and return them as ``INDEX_SCHEMA`` rows."""
        n_rows = embeddings.count()
        n_shards = max(
            math.ceil(n_rows / self.shard_rows),
            min(self.min_shards, n_rows // _MIN_SHARD_ROWS),
            1,
        )
        vectors_df = select_valid_vectors(embeddings).distinct()
        vectors_df = vectors_df.withColumn(
            "shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
        )
        sharded_df = vectors_df.repartitionById(n_shards, "shard")
        sorted_df = sharded_df.sortWithinPartitions(
            "dimension", F.hash("id"), "id", "vector"
        )
        return sorted_df.mapInArrow(
            partial(_build_index_shards, links=self.links, beam=self.build_beam),
            INDEX_SCHEMA,
        )

    def search(self, index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Find each valid query's ``k`` nearest neighbours in a persisted ``index``, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
        similarity of the original vectors. Ties go to the smaller id. If an id has several vectors, the
        highest score is used.
        """
        spark = index.sparkSession
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        shards_df = ensure_min_partitions(index).coalesce(n_tasks)
        with scratch_scope() as keep:
            blocks = split_by_size(
                select_valid_vectors(queries),
                8 * (F.col("dimension") + 2),
                self.block_bytes,
            )
            return keep(
                _rank_top_k(
                    reduce(
                        DataFrame.union,
                        [self._scan(shards_df, block, k) for block in blocks],
                    ),
                    k,
                )
            )

    def _scan(self, shards_df: DataFrame, query_block: DataFrame, k: int) -> DataFrame:
        """Broadcast one block of queries to all shards and materialize the top-k results."""
        queries = shards_df.sparkSession.sparkContext.broadcast(
            query_block.toArrow().combine_chunks()
        )
        try:
            search_fn = partial(
                _search_shards, queries=queries, k=k, beam=self.search_beam
            )
            return materialize(
                _rank_top_k(
                    shards_df.mapInArrow(
                        search_fn, "query_id long, vec_id long, score double"
                    ),
                    k,
                )
            )
        finally:
            queries.destroy()


def _build_index_shards(
    batches: Iterable[pa.RecordBatch], links: int, beam: int
) -> Iterator[pa.RecordBatch]:
    for group in iter_key_groups(batches, "dimension"):
        ids = group["id"].to_numpy()
        vectors = _to_matrix(group["vector"])
        _, first_idx, inverse = np.unique(
            vectors, axis=0, return_index=True, return_inverse=True
        )
        nodes, counts = np.unique(first_idx[inverse], return_counts=True)
        arrays = {
            "ids": ids[np.lexsort((ids, first_idx[inverse]))],
            "copies": counts.astype(np.int32),
            "vectors": vectors[nodes].ravel(),
            "neighbours": HNSWGraph.build(
                _normalise(vectors[nodes]), links, beam
            ).flat(),
        }
        metadata = {
            "shard": group["shard"][0].as_py(),
            "dimension": vectors.shape[1],
            "links": links,
        }
        yield pa.record_batch(
            {name: pa.array([value], pa.int32()) for name, value in metadata.items()}
            | {
                name: list_array(values, lengths_to_offsets([len(values)]))
                for name, values in arrays.items()
            }
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], queries: Broadcast, k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    top_k: list[pa.RecordBatch] = []
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        shard_queries = queries.value.filter(
            pc.equal(queries.value["dimension"], row["dimension"][0])
        )
        if len(shard_queries):
            shard = _Shard(row)
            candidates = [
                shard.nearest(chunk, k, beam)
                for chunk in shard_queries.to_batches(_QUERY_BATCH_SIZE)
            ]
            top_k = _local_top_k(
                pa.Table.from_batches(top_k + candidates), k
            ).to_batches()
    yield from top_k


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    candidates = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _local_top_k(candidates: pa.Table, k: int) -> pa.Table:
    """Select the top ``k`` rows per query within a task, using the same rules as :func:`_rank_top_k`."""
    query_ids, vec_ids, scores = (column.to_numpy() for column in candidates.columns)
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[is_run_start(query_ids[order]) | is_run_start(vec_ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    return candidates.take(
        order[ragged_indices(np.unique(query_ids[order], return_counts=True)[1])[1] < k]
    )


class _Shard:
    """A searchable shard deserialized from one index row."""

    def __init__(self, row: pa.RecordBatch):
        self.ids, self.copies, vectors, neighbours = (
            row[name].flatten().to_numpy()
            for name in ("ids", "copies", "vectors", "neighbours")
        )
        self.vectors = _rescale(vectors.reshape(len(self.copies), -1))
        self.graph = HNSWGraph.from_flat(
            _normalise(self.vectors), neighbours, row["links"][0].as_py()
        )

    def nearest(self, queries: pa.RecordBatch, k: int, beam: int) -> pa.RecordBatch:
        query_ids = queries["id"].to_numpy()
        vectors = _rescale(_to_matrix(queries["vector"]))
        # Over-fetch to allow for self-matches, and for scores that tie or differ only by rounding.
        n_candidates = 2 * (k + 1)
        candidates = self.graph.search(_normalise(vectors), max(beam, n_candidates))[
            :, :n_candidates
        ]
        query_idx = np.nonzero(candidates != NO_NODE)[0]
        nodes = candidates[candidates != NO_NODE]
        scores = (vectors[query_idx] * self.vectors[nodes]).sum(axis=1)
        scores /= _norms(vectors)[query_idx] * _norms(self.vectors[nodes])

        hits, offsets = ragged_indices(np.minimum(self.copies[nodes], k + 1))
        query_idx = query_idx[hits]
        ids = self.ids[lengths_to_offsets(self.copies)[nodes[hits]] + offsets]
        scores = scores[hits]
        order = np.lexsort((ids, -scores, query_idx))
        order = order[(ids != query_ids[query_idx])[order]]
        order = order[ragged_indices(np.bincount(query_idx[order]))[1] < k]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[order]],
                "vec_id": ids[order],
                "score": scores[order],
            }
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to prevent overflow when squaring, leaving cosine similarities bit-identical."""
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / _norms(vectors)[:, None]
