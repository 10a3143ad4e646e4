"""The corpus tables: one Parquet file or folder each, named ``{table}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rainshed.errors import MissingInputError
from rainshed.sources.tables import table_location

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of ``CORPUS_TABLES``, inferring the schema from its files."""
    location = table_location(spark, data_dir, name)
    if not location.exists():
        raise MissingInputError(
            f"No table of ({CORPUS_TABLES[name]}) at {location.uri}"
        )
    return spark.read.parquet(location.uri)
