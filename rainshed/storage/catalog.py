"""Registration of the lake's Parquet directories as tables in the Spark catalog."""

from pyspark.sql.types import StructType

from rainshed.errors import WriteConflictError
from rainshed.storage.location import Location


def register_table(name: str, location: Location, schema: StructType) -> None:
    """Create or replace an external table over ``location`` in the session's current database.

    No data is copied. Raises ``WriteConflictError`` if a managed table has the same name, because
    dropping it would delete files that the lake does not own.
    """
    spark = location.spark
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise WriteConflictError(
                f"The name {name} is taken by a table that is not external"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(
        name, path=location.absolute_uri(), source="parquet", schema=schema
    )
