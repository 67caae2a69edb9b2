"""Test embedding whitening against LAPACK and exact arithmetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from gatelens.llm import queries
from gatelens.llm.kernels.jacobi import one_sided_jacobi, pivoted_cholesky
from gatelens.llm.whitening import Whitening, identity_error
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, collect_by_key, rows_of

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 0.0, 0.0],
    [1.0, 2.0],
]


def make_embeddings_df(spark, vectors):
    rows = [
        {"vec_id": vec_id, "embedding": vector, "whitened": "extra"}
        for vec_id, vector in enumerate(vectors)
    ]
    return add_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>, whitened string")
    ).repartition(3)


@pytest.mark.parametrize(
    "width, rank", [(1, 1), (2, 2), (7, 7), (40, 40), (12, 5), (3, 0)]
)
def test_cholesky_factor_is_triangular_and_jacobi_yields_eigenvectors(width, rank):
    basis = np.random.default_rng(width).normal(size=(width, rank))
    matrix = basis @ basis.T
    factor = pivoted_cholesky(matrix, 1e-12 * matrix.diagonal())
    eigenvalues, eigenvectors = one_sided_jacobi(factor)

    assert (factor == 0).sum(axis=0).tolist() == list(range(rank))
    assert factor @ factor.T == pytest.approx(matrix, abs=1e-10)
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:rank])
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.eye(rank), abs=1e-13)
    assert eigenvectors @ matrix == pytest.approx(
        eigenvalues[:, None] * eigenvectors, abs=1e-10
    )


def test_small_eigenvalues_of_graded_matrix_retain_relative_accuracy():
    correlations = np.corrcoef(np.random.default_rng(3).normal(size=(6, 50)))
    scales = 10.0 ** np.array([-9, 6, 0, -6, 9, 3])
    eigenvalues, _ = one_sided_jacobi(
        pivoted_cholesky(correlations * np.outer(scales, scales), np.zeros(6))
    )
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(correlations) * scales.prod() ** 2, rel=1e-11
    )


def test_whitens_vectors_with_large_mean_and_returns_null_for_invalid_vectors(spark):
    valid_vectors = (
        np.random.default_rng(5).normal(size=(60, 3))
        @ [[3, 1, 0], [0, 1, 0], [0, 2, 0.01]]
        + 1e7
    )
    valid_vectors = np.vstack([valid_vectors, valid_vectors[:9]])
    embeddings_df = make_embeddings_df(
        spark, [*valid_vectors.tolist(), *INVALID_VECTORS]
    )
    whitening = Whitening.fit(embeddings_df)
    result = collect_by_key(whitening.whiten(embeddings_df), "vec_id")

    variances, components = np.linalg.eigh(np.cov(valid_vectors.T, bias=True))
    expected = (
        (valid_vectors - valid_vectors.mean(axis=0)) @ components / np.sqrt(variances)
    )[:, ::-1]
    actual = np.array([result[i]["whitened"] for i in range(len(valid_vectors))])
    assert whitening.n == len(valid_vectors) and whitening.variances == pytest.approx(
        variances[::-1]
    )
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-5
    )
    assert [
        result[len(valid_vectors) + i]["whitened"] for i in range(len(INVALID_VECTORS))
    ] == [None] * len(INVALID_VECTORS)
    assert (
        identity_error(whitening.whiten(embeddings_df)) < 1e-8
        and identity_error(embeddings_df, "embedding") > 1
    )


@pytest.mark.parametrize(
    "vectors, variances",
    [
        ([], []),
        ([[0.1, 0.7]] * 7, []),
        ([[0.1 * step, 0.3, 0.2 * step] for step in (-1, 0, 1)], [0.1 / 3]),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], [0.5, 0.5]),
    ],
    ids=["no rows", "equal rows", "a line", "tied variances"],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, variances):
    embeddings_df = make_embeddings_df(spark, vectors)
    whitening = Whitening.fit(embeddings_df)
    assert whitening.variances.tolist() == pytest.approx(variances)
    assert identity_error(whitening.whiten(embeddings_df)) < 1e-12
    if not variances:
        pq.write_table(embeddings_df.toArrow(), tmp_path / "embeddings.parquet")
        assert rows_of(queries.whitened_embeddings(spark, tmp_path)) == []


def test_query_matches_numpy_reference(spark, data_root, tmp_path):
    vectors = pq.read_table(data_root / "sf0.01/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    invalid_vectors = [
        [invalid_value, *vectors[0][1:]] for invalid_value in (None, math.nan, math.inf)
    ]
    pq.write_table(
        make_embeddings_df(spark, [*vectors, None, *invalid_vectors]).toArrow(),
        tmp_path / "embeddings.parquet",
    )
    result = (
        queries.whitened_embeddings(spark, tmp_path)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(vectors), 8)
        for name in result.column_names
    }

    points = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    covariance = np.cov(points.T, bias=True)
    variances, components = (array[..., :-9:-1] for array in np.linalg.eigh(covariance))
    expected = (points - points.mean(axis=0)) @ components / np.sqrt(variances)
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(points)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(points) * points - points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(actual["whitened"][0] * expected[0]), abs=1e-9
    )
    assert actual["explained"][-1] == pytest.approx(
        variances / covariance.trace(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
