"""Read and write entity profiles as JSON Lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.sources.files import Folder
from gatelens.sources.schemas import ENTITY_PROFILES
from gatelens.sources.tables import Table

_LISTS = ("home_cities", "known_device_ids", "typical_resources")


def fill_null_lists(profiles_df: DataFrame) -> DataFrame:
    """Replace nulls in the list columns with empty arrays, matching the dashboard."""
    return profiles_df.withColumns(
        {name: F.coalesce(name, F.array().cast("array<string>")) for name in _LISTS}
    )


def write_profiles(profiles_df: DataFrame, location: Folder) -> DataFrame:
    """Write one JSON record per entity and return a DataFrame that reads the written data."""
    return Table(location, "json").replace(profiles_df)


def read_profiles(location: Folder) -> DataFrame:
    """Read registered profiles from a table written by :func:`write_profiles` or a plain JSON Lines folder."""
    table = Table(location, "json")
    folder = table.latest() if table.exists() else location
    return fill_null_lists(
        location.spark.read.schema(ENTITY_PROFILES).json(folder.path, mode="FAILFAST")
    )
