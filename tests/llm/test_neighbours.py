"""Tests for the sharded HNSW index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from gatelens.llm.corpus import read_table
from gatelens.llm.kernels.small_world import NO_NODE, HNSWGraph
from gatelens.llm.neighbours import NeighbourSearch
from gatelens.llm.queries import nearest_neighbours
from gatelens.sources.tables import Table
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, rows_of


def make_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return add_conflicting_columns(
        make_df(spark, records, "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_graph_has_high_recall_with_tight_clusters():
    rng = np.random.default_rng(10)
    clustered = rng.normal(size=(3, 32)).repeat(300, axis=0) + rng.normal(
        0, 1e-3, (900, 32)
    )
    vectors = l2_normalize(
        rng.permutation(np.vstack([rng.normal(size=(1300, 32)), clustered]))
    )
    queries, indexed = vectors[:200], vectors[200:]
    graph = HNSWGraph.from_flat(
        indexed, HNSWGraph.build(indexed, links=12, beam=48).flat(), links=12
    )
    assert [layer.shape for layer in graph.layers] == [(2000, 24), (166, 12), (13, 12)]
    for layer in graph.layers:
        assert layer.max() < len(layer)
        assert all(
            node not in row and len(set(row) - {NO_NODE}) == sum(row != NO_NODE)
            for node, row in enumerate(layer)
        )
    expected = np.argsort(-queries @ indexed.T)[:, :5]
    actual = graph.search(queries, 48)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids)
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(
    spark, folder, block_bytes
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (7, [4e200, 3e200]),
        (8, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (9, [0.0, 2.0, 0.0]),
        *enumerate(invalid_vectors, 1),
        *[(vec_id, [3.0, 4.0]) for vec_id in range(400, 10, -1)],
    ]
    search = NeighbourSearch(shard_rows=100, block_bytes=block_bytes)
    embeddings_df = make_embeddings_df(spark, rows)
    index_df = Table(folder).replace(search.index(embeddings_df))
    actual = sorted(
        tuple(row.values())
        for row in rows_of(
            search.search(index_df, embeddings_df.filter("vec_id <= 8"), k=3)
        )
    )
    expected = [
        (0, 1, 7),
        (0, 2, 11),
        (0, 3, 12),
        (7, 1, 11),
        (7, 2, 12),
        (7, 3, 13),
        (8, 1, 9),
    ]
    assert [row[:3] for row in actual] == expected
    assert [row[3] for row in actual] == pytest.approx(
        [0.8, 0.6, 0.6, 0.96, 0.96, 0.96, 0], abs=1e-15
    )


def test_merges_results_across_shards_for_each_query_block(spark, folder):
    vectors = np.random.default_rng(11).normal(size=(600, 6))
    ids = np.arange(600) % 550
    search = NeighbourSearch(shard_rows=15, block_bytes=1000)
    embeddings_df = make_embeddings_df(spark, zip(ids.tolist(), vectors.tolist()))
    index_df = Table(folder).replace(search.index(embeddings_df))
    actual = rows_of(
        search.search(index_df, embeddings_df.filter("vec_id % 12 = 0"), k=4).orderBy(
            "query_id", "rank"
        )
    )
    expected = []
    for query_id in range(0, 550, 12):
        similarities = (
            l2_normalize(vectors) @ l2_normalize(vectors[ids == query_id]).T
        ).max(axis=1)
        expected += [
            (query_id, vec_id)
            for vec_id in dict.fromkeys(ids[np.argsort(-similarities)])
            if vec_id != query_id
        ][:4]
    assert [(row["query_id"], row["vec_id"]) for row in actual] == expected
    assert rows_of(search.search(index_df, embeddings_df.limit(0), k=4)) == []


def test_empty_index_returns_no_rows(spark):
    search = NeighbourSearch()
    assert (
        rows_of(
            search.search(
                search.index(make_embeddings_df(spark, [])),
                make_embeddings_df(spark, [(1, [1.0])]),
                k=5,
            )
        )
        == []
    )


def test_nearest_neighbours_query_has_exact_scores_and_high_recall(spark, data_root):
    rows = rows_of(read_table(spark, data_root / "sf0.1", "embeddings"))
    ids = np.array([row["vec_id"] for row in rows])
    vectors = l2_normalize(np.array([row["embedding"] for row in rows]))
    actual = rows_of(nearest_neighbours(spark, data_root / "sf0.1"))
    hits = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        similarities = {
            vec_id: score
            for vec_id, score in zip(ids, vectors @ vectors[query_idx])
            if vec_id != ids[query_idx]
        }
        neighbours = [row for row in actual if row["query_id"] == ids[query_idx]]
        assert [row["rank"] for row in neighbours] == [1, 2, 3, 4, 5]
        expected = sorted(
            (similarities[row["vec_id"]] for row in neighbours), reverse=True
        )
        assert [row["score"] for row in neighbours] == pytest.approx(
            expected, abs=1e-14
        )
        hits += [
            row["vec_id"] in sorted(similarities, key=similarities.get)[-5:]
            for row in neighbours
        ]
    assert np.mean(hits) >= 0.9
