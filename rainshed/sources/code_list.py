"""Read and write the text list of village codes to fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainshed.errors import MissingInputError
from rainshed.functions.text import is_village_code, strip
from rainshed.storage.location import Location


def parse_code_lines(lines: DataFrame) -> DataFrame:
    """Filter to valid village codes and replace ``line`` with the trimmed code as ``adm4``.

    Lines whose first character is "#" are comments. Duplicate codes are preserved.
    """
    line = col("line")
    codes = lines.filter(~line.startswith("#") & is_village_code(line))
    return codes.withColumn("adm4", strip(line)).drop("line")


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct village codes from a UTF-8 text file or a folder of such files."""
    if not Location(spark, str(path)).exists():
        raise MissingInputError(f"No code list at {path}")
    return parse_code_lines(
        spark.read.text(str(path), lineSep="\n").toDF("line")
    ).distinct()


def write_code_list(lines: DataFrame, folder: Location) -> None:
    """Write a single string column to a new folder, in the format ``read_code_list`` expects."""
    lines.write.text(folder.uri, lineSep="\n")
