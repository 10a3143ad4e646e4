"""Row numbering and ranking without shuffling a whole table or group into one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rainshed.functions.literals import collection_literal
from rainshed.storage.scratch import stage


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add a consecutive bigint row number starting at ``first``, ordered by a unique key.

    Rows are range-partitioned, sorted and staged with their position in the partition. Only one
    summary row per shuffle partition is collected, to compute the offsets that turn positions into
    row numbers. Staging keeps the numbers stable across task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    staged = stage(sorted_df.withColumns(position_cols), "numbered")

    offsets, next_number = {}, first
    partition_stats = (
        staged.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    for partition_id, min_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_serial
        next_number += row_count
    offset_lookup = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]

    offset = get(collection_literal(offset_lookup, "array<bigint>"), col("_range"))
    return staged.withColumn(output_col, col("_serial") + offset).drop(*position_cols)


def rank_descending(
    df: DataFrame, keys: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its key: 1 plus the number of rows with a higher score.

    The window runs over a key's distinct scores rather than its rows. Null keys are treated like
    any other key.
    """
    join_key = struct(*keys, score_col)
    higher_scores_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    score_counts = df.groupBy(*keys, score_col).count()
    ranks = score_counts.select(
        join_key.alias("_tie"), rank.cast("int").alias(output_col)
    )
    return df.withColumn("_tie", join_key).join(ranks, "_tie").drop("_tie")
