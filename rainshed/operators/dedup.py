"""Deduplication and top-N selection by key.

Each operator reduces a key's rows within every input partition before the shuffle, so even a hot
key with a third of all rows sends no more data to its reducer than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, when


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark plans a filter on a row number as a window group limit on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key unchanged, including any null values."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def first_non_null_per_key(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return one row per key with each other column's first non-null value by ``order_col``."""
    aggregations = [
        min_by(name, when(isnotnull(name), col(order_col))).alias(name)
        for name in rows.columns
        if name not in (*keys, order_col)
    ]
    return rows.groupBy(*keys).agg(*aggregations)
