"""Misra-Gries summaries, merged as in "Mergeable Summaries" (Agarwal et al., PODS 2012)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, when

_MERGE_GROUPS = 256


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return at most ``counters`` values of a column, each with a lower bound on its ``count``.

    For n rows, counts are underestimated by at most n / (counters + 1), so every value more
    frequent than that is returned. Which other values appear depends on the partitioning.

    Each partition is summarised independently, and the summaries are merged in two levels. The
    final task receives at most 256 summaries, regardless of input size.
    """
    summaries = df.select(
        spark_partition_id().alias("summary"),
        col(column).alias("item"),
        lit(1).alias("count"),
    )
    for merge_key in (col("summary"), col("summary") % _MERGE_GROUPS, lit(0)):
        summaries = _merge_summaries(summaries, merge_key, counters)
    return summaries.select(col("item").alias(column), "count")


def _merge_summaries(
    summaries: DataFrame, merge_key: Column, counters: int
) -> DataFrame:
    """Sum item counts per key, subtract the (counters + 1)-th largest and keep positive counts."""
    totals = summaries.groupBy(merge_key.alias("summary"), "item").agg(
        F.sum("count").alias("count")
    )
    rank_window = Window.partitionBy("summary").orderBy(desc("count"), "item")
    top_items = totals.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= counters + 1
    )
    cutoff_count = when(col("rank") > counters, col("count")).otherwise(0)
    adjusted_count = col("count") - F.max(cutoff_count).over(
        Window.partitionBy("summary")
    )
    return top_items.select("summary", "item", adjusted_count.alias("count")).filter(
        "count > 0"
    )
