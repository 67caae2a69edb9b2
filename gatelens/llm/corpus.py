"""Shared helpers for corpus operators.

A *document* is a row with an integer ``doc_id`` and a ``text``. Operators that return their input
rows preserve all other columns, and any columns they add overwrite existing ones with the same name.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.operators.lookups import join_side
from gatelens.operators.slices import Slices
from gatelens.sources.scratch import materialize

_BINS_PER_DOUBLING = 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``.

    An Arrow batch of 10,000 texts is large, and executors hold several copies of it off-heap.
    Unless a limit is already configured, this caps batches at a few megabytes for the rest of the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions, otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def split_by_size(df: DataFrame, row_size: Column, part_bytes: int) -> list[DataFrame]:
    """Deduplicate ``df`` and split it into one or more materialised parts.

    Each part holds at most ``part_bytes``, excluding its first row.
    """
    sized_df = materialize(
        df.distinct().select(
            F.struct("*").alias("row"), row_size.cast("long").alias("size")
        )
    )
    n_parts = math.ceil((sized_df.agg(F.sum("size")).first()[0] or 0) / part_bytes)
    if n_parts <= 1:
        return [sized_df.select("row.*")]
    sized_df = sized_df.withColumn("draw", F.xxhash64("row"))
    sized_df = materialize(
        Slices.of(sized_df, [], ["draw"]).running(sized_df, sums={"end": F.col("size")})
    )
    predicates = (
        F.col("end").between(index * part_bytes + 1, (index + 1) * part_bytes)
        for index in range(n_parts)
    )
    return [sized_df.filter(predicate).select("row.*") for predicate in predicates]


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, deterministic: bool = True
) -> Callable[..., Column]:
    """Wrap ``func`` in a vectorised UDF that operates on Arrow arrays.

    If ``deterministic`` is false, the optimiser does not move or duplicate the call.
    """

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    udf = F.arrow_udf(apply, return_type)
    return udf if deterministic else udf.asNondeterministic()


def text_id() -> Column:
    """Return a 16-byte hash of id and content that identifies a document even if ids are duplicated or null."""
    return F.unhex(
        F.md5(
            F.concat_ws(
                ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
            )
        )
    )


def join_derived_columns(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
    spread_by: str | None = None,
    join: Callable[..., DataFrame] = join_side,
) -> DataFrame:
    """Join ``lookup_df`` to ``docs`` and add the columns ``derive`` computes from the matching row, passed as a struct.

    The first column of ``lookup_df`` is joined on ``key``. By default the documents are shuffled only if
    ``lookup_df`` is too large to broadcast, in which case ``spread_by`` distributes the rows of skewed keys.
    """
    key_col = f"key_{uuid.uuid4().hex}"
    struct_col = f"found_{uuid.uuid4().hex}"
    packed_df = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(key_col),
        F.struct(*lookup_df.columns[1:]).alias(struct_col),
    )
    joined_df = join(
        docs.withColumn(key_col, key), packed_df, [key_col], how, spread_by
    )
    return joined_df.withColumns(dict(derive(F.col(struct_col)))).drop(
        key_col, struct_col
    )


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows of a materialised table whose ``count`` meets a threshold, most frequent first.

    The threshold comes from a histogram of about a thousand bins, which avoids a global sort.
    """
    count_bin = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    cutoff_bin, total = -1, 0
    for bin_index, n_rows in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        total += n_rows
        if total > limit:
            cutoff_bin = bin_index
            break
    most_frequent = counts.filter(count_bin > cutoff_bin).toArrow()
    return most_frequent.sort_by(
        [("count", "descending"), (counts.columns[0], "ascending")]
    )
