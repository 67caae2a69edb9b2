"""Reader for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.sources import schemas


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or a folder) with the table's declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )
