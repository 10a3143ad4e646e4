"""Helpers for building small test corpora. All text is synthetic."""

from importlib.resources import files
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rainshed.llm.corpus import CORPUS_TABLES
from tests.support import table

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """key row rows digest kept size amount queue draw position spans start length ids piece
    winner score node slot tokens features found candidates redacted a.b""".split()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns. Rows may omit trailing fields."""
    docs = table(spark, CORPUS_TABLES["documents"], rows)
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def prose(seed, words: int) -> str:
    """Generate random words that share no shingles with text from another seed."""
    random = Random(seed)
    return " ".join(
        "".join(random.choices("abcdefghijklmnop", k=6)) for _ in range(words)
    )


def run_sql_file(name: str, data_dir: str) -> pa.Table:
    """Run one of the package's SQL files in DuckDB against the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(
            (files("rainshed.llm") / f"{name}.sql").read_text()
        ).to_arrow_table()


def compute_component_labels(num_nodes: int, edges) -> list[int]:
    """Label each node, numbered from 0, with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
