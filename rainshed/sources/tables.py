"""Input tables: one Parquet file or folder per table, named ``{table}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rainshed.errors import MissingInputError
from rainshed.schemas import INPUT_TABLES
from rainshed.session import configure, configure_task_size
from rainshed.storage.location import Location


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of an input table without checking that it exists."""
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema and a bounded partition size."""
    location = table_location(configure(spark), data_dir, name)
    if not location.exists():
        raise MissingInputError(f"No input table at {location.uri}")
    configure_task_size(spark, location.size_bytes())
    return spark.read.schema(INPUT_TABLES[name]).parquet(location.uri)
