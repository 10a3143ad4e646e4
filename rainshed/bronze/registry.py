"""Checksum registry that ingestion jobs use to skip already processed data."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from rainshed.schemas import INPUT_TABLES
from rainshed.storage.lake import Lake

# The sources that share the registry.
FETCH = "fetch"
FORECAST = "forecast"
PROFILES = "profiles"

_SCHEMA = INPUT_TABLES["checksum_registry"]
# The table version in which an entry was appended. The next compaction or upsert drops this column.
_APPENDED_IN = "_appended_in"


def get_source_checksums(entries: DataFrame, source: str) -> DataFrame:
    """Return ``entry_key`` and ``content_md5`` for the given source."""
    return entries.filter(col("source") == source).select("entry_key", "content_md5")


def to_registry_entries(df: DataFrame, source: str, key_col: str) -> DataFrame:
    """Convert rows with a key column and ``content_md5`` to registry entries."""
    return df.select(
        lit(source).alias("source"), col(key_col).alias("entry_key"), "content_md5"
    )


def merge_checksums(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the entries and set each row's ``action``: inserted, updated or kept."""
    key_cols = ["source", "entry_key"]
    combined = entries.selectExpr(*key_cols, "content_md5 AS old").unionByName(
        updates.selectExpr(*key_cols, "content_md5 AS new"), allowMissingColumns=True
    )
    old_md5, new_md5 = F.max("old"), F.max("new")
    action = (
        when(old_md5.isNull(), "inserted")
        .when(new_md5 != old_md5, "updated")
        .otherwise("kept")
    )
    return combined.groupBy(*key_cols).agg(
        coalesce(new_md5, old_md5).alias("content_md5"), action.alias("action")
    )


def read_registry(lake: Lake) -> DataFrame:
    """Read the current registry. Return no rows if it is missing; raise if it is unreadable."""
    entries = lake.registry.read_or_empty(_SCHEMA)
    if _APPENDED_IN not in entries.columns:
        return entries
    latest_entry = F.max(
        when(isnotnull("content_md5"), struct(_APPENDED_IN, "content_md5"))
    )
    return entries.groupBy("source", "entry_key").agg(
        latest_entry["content_md5"].alias("content_md5")
    )


def seed_registry(lake: Lake, entries: DataFrame) -> None:
    """Initialize the registry from external checksums if it does not exist yet."""
    if not lake.registry.exists():
        lake.registry.overwrite(entries.select(*_SCHEMA.names))


def upsert_registry(lake: Lake, updates: DataFrame, **properties: Any) -> None:
    """Upsert entries by writing a new table version, so the change is atomic for readers."""
    merged = merge_checksums(read_registry(lake), updates)
    lake.registry.overwrite(merged.drop("action"), **properties)


def append_entries(lake: Lake, updates: DataFrame) -> None:
    """Append only the updates, as a merge-on-read equivalent of ``upsert_registry``.

    Intended for frequent small updates. Reads are slower until ``compact_registry`` runs.
    """
    version = lit(len(lake.registry.versions()))
    lake.registry.append(updates.select(*_SCHEMA.names, version.alias(_APPENDED_IN)))


def compact_registry(lake: Lake) -> None:
    """Rewrite the registry with one row per key, if entries have been appended to it."""
    if _APPENDED_IN in lake.registry.read_or_empty(_SCHEMA, partitions=()).columns:
        lake.registry.overwrite(read_registry(lake))
