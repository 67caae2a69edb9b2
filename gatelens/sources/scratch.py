"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gatelens.sources.files import Folder, ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gatelens-"))
    return context.getCheckpointDir()


def _generate_unique_path(spark: SparkSession, kind: str) -> str:
    return f"{get_shared_root(spark).rstrip('/')}/gatelens-{kind}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, defaulting to a unique path on shared storage. It is never cleaned up."""
    return Folder(spark, path or _generate_unique_path(spark, "output"))


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a temporary folder on shared storage with the same lifetime as a :func:`materialize` result."""
    folder = ManagedFolder(spark, _generate_unique_path(spark, "scratch"))
    _register_for_cleanup(folder)
    return folder


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, in ``session`` if given or else their own session.

    This truncates the lineage and gives downstream steps column pruning, cheap counts and accurate size
    statistics. The files are kept until they are released or the enclosing :func:`scratch_scope` exits, or
    otherwise until the application exits. ``codec`` overrides the session's compression codec.
    """
    spark = session or rows.sparkSession
    folder = create_scratch_folder(spark)
    path = (folder / "rows").path
    rows.write.partitionBy(*partition_by).parquet(path, compression=codec)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _folders[materialized_df] = folder
    return materialized_df


def _register_for_cleanup(folder: ManagedFolder) -> None:
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in materialized_dfs:
        _folders.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the data written by :func:`materialize` inside the block.

    Yields a function that materializes a DataFrame and retains it beyond this scope.
    """
    scoped_folders: list[ManagedFolder] = []
    retained_folders: list[ManagedFolder] = []

    def materialize_and_retain(rows: DataFrame) -> DataFrame:
        materialized_df = materialize(rows)
        scoped_folders.remove(_folders[materialized_df])
        retained_folders.append(_folders[materialized_df])
        return materialized_df

    token = _scope.set(scoped_folders)
    try:
        yield materialize_and_retain
    finally:
        _scope.reset(token)
        for folder in retained_folders:
            _register_for_cleanup(folder)
        for folder in scoped_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
