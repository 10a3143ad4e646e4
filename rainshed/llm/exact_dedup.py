"""Exact deduplication that avoids shuffling the largest duplicate groups.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank
texts are duplicates of each other. Each group keeps the row with the most code points, breaking
ties by smallest id, nulls last. Exactly one row is kept even among rows with the same id and text.
Texts are hashed in full, regardless of length.

A Misra-Gries summary finds candidate heavy-hitter digests. Their groups are then counted exactly
and their canonical rows broadcast, so they are deduplicated map-side. All other digests are grouped
and joined with regular shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    length,
    lower,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from rainshed.llm.heavy_hitters import misra_gries
from rainshed.llm.rows import document_key, filter_documents, staging_settings
from rainshed.llm.text import or_empty, remove_whitespace
from rainshed.operators.combine import skew_join
from rainshed.storage.scratch import stage, stage_counting

# Maximum number of groups whose canonical rows are broadcast.
COUNTERS = 999


def mark_exact_copies(docs_df: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Empty input returns no rows.
    """
    frequent_df, rare_df = _join_canonical_rows(
        *_stage_digests_and_heavy_hitters(docs_df, num_counters)
    )
    return frequent_df.unionByName(rare_df).select(
        col("key.doc_id").alias("doc_id"),
        col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        _is_canonical().alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs_df: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Return the rows that ``mark_exact_copies`` marks as kept, with all their columns."""
    digests_df, heavy_hitters_df = _stage_digests_and_heavy_hitters(
        docs_df, num_counters
    )
    is_duplicate = (text_digest(docs_df["text"]) == heavy_hitters_df["digest"]) & (
        document_key(docs_df) != heavy_hitters_df["winner"]["key"]
    )
    prefiltered_df = docs_df.join(
        broadcast(heavy_hitters_df), is_duplicate, "left_anti"
    )

    frequent_df, rare_df = _join_canonical_rows(digests_df, heavy_hitters_df)
    remaining_df = frequent_df.filter("key = winner.key").unionByName(rare_df)
    with staging_settings(docs_df.sparkSession):
        return filter_documents(
            prefiltered_df, remaining_df.select("key", _is_canonical().alias("kept"))
        )


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 text with ASCII whitespace removed."""
    return unhex(sha2(remove_whitespace(text), 256))


def _stage_digests_and_heavy_hitters(
    docs_df: DataFrame, num_counters: int
) -> tuple[DataFrame, DataFrame]:
    hashed_df = docs_df.select(
        text_digest(docs_df["text"]).alias("digest"),
        length(or_empty("text")).alias("length"),
        document_key(docs_df).alias("key"),
        monotonically_increasing_id().alias("row"),
    )
    with staging_settings(docs_df.sparkSession):
        digests_df, row_count = stage_counting(hashed_df, "digests")
        candidates_df = misra_gries(digests_df, "digest", num_counters)
        groups_df = _select_canonical_rows(
            digests_df.join(broadcast(candidates_df), "digest", "left_semi")
        )
        heavy_hitters_df = groups_df.filter(
            col("group_size") > max(1, row_count // (num_counters + 1))
        )
        return digests_df, stage(heavy_hitters_df, "frequent-winners")


def _select_canonical_rows(digests_df: DataFrame) -> DataFrame:
    sort_key = struct(
        (-col("length")).alias("brevity"),
        isnull("key.doc_id").alias("no_id"),
        "key",
        "row",
    )
    return digests_df.groupBy("digest").agg(
        F.min(sort_key).alias("winner"), count("*").alias("group_size")
    )


def _join_canonical_rows(
    digests_df: DataFrame, heavy_hitters_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by frequent and rare digests, adding each group's canonical row and size."""
    frequent_df = digests_df.join(broadcast(heavy_hitters_df), "digest")
    rare_df = digests_df.join(broadcast(heavy_hitters_df), "digest", "left_anti")
    return frequent_df, skew_join(rare_df, _select_canonical_rows(rare_df), ["digest"])


def _is_canonical() -> Column:
    return col("row") == col("winner.row")
