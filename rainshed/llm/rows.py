"""Row staging, sampling, numbering and filtering helpers for the corpus operators."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    min_by,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from rainshed.session import using_settings
from rainshed.storage.scratch import (
    scratch_location,
    scratch_scope,
    stage,
    stage_with_metrics,
)

# With a few numeric columns per row, this keeps the broadcast hash table well under 100 MB.
BROADCAST_ROWS = 500_000

_STAGING_SETTINGS = {
    # Shuffle files are no longer needed once a step's result is on shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def staging_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that applies the Spark settings for intermediate tables."""
    return using_settings(spark, _STAGING_SETTINGS)


def stage_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and clean up any intermediate tables it staged."""
    uri = scratch_location(spark, label).uri
    with staging_settings(spark), scratch_scope(spark):
        result = compute()
        result.write.parquet(uri)
    return spark.read.schema(result.schema).parquet(uri)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast narrow, fixed-width rows to avoid a join shuffle if ``row_count`` is small."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sampling_rate(limit: int, row_count: int) -> float:
    """Return a sampling fraction that yields at least ``limit`` rows with high probability."""
    return (1.2 * limit + 50) / max(row_count, 1)


def bounded_sample(df: DataFrame, key_cols: Sequence[str], limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest key hashes, ordered by hash."""
    key_hash = uniform(*key_cols)
    return (
        df.filter(key_hash < sampling_rate(limit, df.count()))
        .orderBy(key_hash)
        .limit(limit)
    )


def document_key(docs: DataFrame) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents by ``keep_flags``, which holds each row's document ``key`` and ``kept``.

    Rows with the same id and text are all retained if all are marked ``kept``, and deduplicated to
    one row if only some are. Only keys with at least one dropped row take part in the join.
    """
    flags_by_key = keep_flags.groupBy("key").agg(
        bool_and("kept").alias("whole"), bool_or("kept").alias("kept")
    )
    affected, counts = stage_with_metrics(
        flags_by_key.filter("NOT whole"),
        "affected",
        count("*").alias("all"),
        count_if("kept").alias("repeated"),
    )
    is_affected = document_key(docs) == affected["key"]
    unaffected = docs.join(
        broadcast_if_small(affected, counts["all"]), is_affected, "left_anti"
    )
    if not counts["repeated"]:
        return unaffected
    duplicate_keys = broadcast_if_small(affected.filter("kept"), counts["repeated"])
    duplicates = docs.join(duplicate_keys, is_affected, "left_semi").select(
        document_key(docs).alias("key"), struct("*").alias("row")
    )
    deduped = duplicates.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unaffected.union(deduped.select("row.*"))


@dataclass(frozen=True)
class Queues:
    """Distributed prefix sums of ``amount`` per ``queue``, ordered by the 64-bit hash ``draw``.

    Each queue is split into buckets (``stretches``) by the hash's leading bits, so no window
    partition holds an entire queue. The number of buckets does not affect the result.
    """

    rows: DataFrame
    stretches: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Queues":
        """Bucket the rows and stage the bucket totals. ``with_positions`` rereads the input."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        leading_bits = shiftright("draw", 64 - (2 * num_partitions).bit_length())
        df = df.withColumn("stretch", struct("queue", leading_bits.alias("index")))
        bucket_totals = df.groupBy("stretch").agg(F.sum("amount").alias("amount"))
        return cls(df, stage(bucket_totals, "stretches"))

    def lengths(self) -> DataFrame:
        """Return the total ``amount`` for each ``queue``."""
        by_queue = self.stretches.groupBy(col("stretch.queue").alias("queue"))
        return by_queue.agg(F.sum("amount").alias("amount"))

    def with_positions(self, *tie_breakers: str) -> DataFrame:
        """Add ``position``, the sum of ``amount`` over all preceding rows in the same queue."""

        def sum_preceding(window) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return F.sum("amount").over(frame) - col("amount")

        queue_window = Window.partitionBy("stretch.queue").orderBy("stretch.index")
        bucket_window = Window.partitionBy("stretch").orderBy("draw", *tie_breakers)
        offsets = self.stretches.select(
            "stretch", sum_preceding(queue_window).alias("position")
        )
        joined = self.rows.join(offsets, "stretch")
        return joined.withColumn(
            "position", col("position") + sum_preceding(bucket_window)
        ).drop("stretch")
