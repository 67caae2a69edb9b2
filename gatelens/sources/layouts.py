"""Physical table layouts that enable partition pruning and data skipping on read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

# Partition columns. They exist only in storage.
DAY, BUCKET = "part_day", "part_bucket"

# Session config key for a new table's bucket count. The default is based on the shuffle partition count.
BUCKETS_SETTING = "spark.gatelens.tableBuckets"
_MAX_DEFAULT_BUCKETS = 1024

# Codec for numeric tables. Spark's default only compresses repeated byte sequences, which are rare in measurements.
COMPACT_CODEC = "zstd"


def default_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new table."""
    default_count = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_DEFAULT_BUCKETS
    )
    return int(spark.conf.get(BUCKETS_SETTING, str(default_count)))


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, sort order within files, and Bloom filters. All are optional.

    Logs are partitioned by the date of the ``day_of`` timestamp, and tables used for key lookups by a hash
    of ``bucket_of``. Filters on the ``order`` columns use min/max statistics to skip pages of ``page_rows``
    rows, and ``in_ranges`` range-partitions the files by those columns, at the cost of a sampling pass.
    Equality filters on the ``bloom`` columns skip row groups that do not contain the value.
    If ``distinct_by`` is set, rows are deduplicated on it and the partition columns without an extra shuffle.
    ``codec`` overrides the session's compression codec.
    """

    day_of: str | None = None
    bucket_of: str | None = None
    order: Sequence[Column | str] = ()
    in_ranges: bool = False
    page_rows: int = 1000
    bloom: Sequence[str] = ()
    distinct_by: Sequence[str] = ()
    codec: str | None = None

    def partitions(self, n_buckets: int) -> dict[str, Column]:
        """Return a mapping from partition column names to their expressions."""
        day_partition = {DAY: F.col(self.day_of).cast("date")} if self.day_of else {}
        return day_partition | (
            {BUCKET: bucket(F.col(self.bucket_of), n_buckets)} if self.bucket_of else {}
        )

    def writer(self, df: DataFrame, n_buckets: int) -> DataFrameWriter:
        """Return a writer for ``df`` in this layout. Skewed days and hot keys are split across tasks and files."""
        partition_columns = self.partitions(n_buckets)
        df = df.withColumns(partition_columns)
        if self.distinct_by:
            dedup_keys = [*partition_columns, *self.distinct_by]
            row_number = F.row_number().over(
                Window.partitionBy(*dedup_keys).orderBy(*dedup_keys)
            )
            df = (
                df.repartitionByRange(*dedup_keys)
                .withColumn("_copy", row_number)
                .filter("_copy = 1")
                .drop("_copy")
            )
        elif self.in_ranges:
            df = df.repartitionByRange(*partition_columns, *self.order)
        elif partition_columns:
            df = df.hint("rebalance", *partition_columns)
        options = {f"parquet.bloom.filter.enabled#{name}": True for name in self.bloom}
        options["parquet.bloom.filter.adaptive.enabled"] = True
        if self.codec:
            options["compression"] = self.codec
        if self.order:
            df = df.sortWithinPartitions(*partition_columns, *self.order)
            options["parquet.page.row.count.limit"] = self.page_rows
            options["parquet.page.size.row.check.min"] = min(self.page_rows, 100)
        return df.write.options(**options).partitionBy(*partition_columns)


def bucket(key: Column, n_buckets: int) -> Column:
    """Return the hash bucket for a key."""
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))
