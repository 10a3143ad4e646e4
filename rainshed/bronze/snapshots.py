"""Forecast snapshots: one stored document per key and run.

A snapshot table has ``object_path``, ``snapshot_key``, ``run_stamp``, ``run_ts`` and ``body``.
``run_ts`` is the exact time of the ingest run; it is null for objects imported from a raw store.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    octet_length,
    regexp_extract,
    struct,
    substring,
    when,
)

from rainshed.operators.combine import skew_join
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import stage_with_metrics
from rainshed.storage.versioned import Version

SNAPSHOT_PREFIX = "forecast/"

_SNAPSHOT_PATH = rf"\A{SNAPSHOT_PREFIX}" + r"([^/]+)/raw_(\d{8}T\d{6}Z)\.json\z"


def snapshot_path(key: Column, stamp: Column) -> Column:
    """Build the object path for a snapshot key and run stamp."""
    return concat(lit(SNAPSHOT_PREFIX), key, lit("/raw_"), stamp, lit(".json"))


def run_day(stamp: Column | str) -> Column:
    """Extract the date (yyyyMMdd) from a run stamp."""
    return substring(stamp, 1, 8)


def select_snapshots(objects: DataFrame) -> DataFrame:
    """Select the raw store objects that match the snapshot path pattern."""
    return objects.filter(col("object_path").rlike(_SNAPSHOT_PATH)).select(
        "object_path",
        regexp_extract("object_path", _SNAPSHOT_PATH, 1).alias("snapshot_key"),
        regexp_extract("object_path", _SNAPSHOT_PATH, 2).alias("run_stamp"),
        lit(None).cast("timestamp").alias("run_ts"),
        "body",
    )


def find_ignored_paths(objects: DataFrame) -> DataFrame:
    """Return the raw store paths that are not snapshots, such as manifests and stray copies."""
    return objects.filter(~col("object_path").rlike(_SNAPSHOT_PATH)).select(
        "object_path"
    )


def classify_objects(objects: DataFrame) -> DataFrame:
    """Assign each object a ``status``: latest or superseded for a snapshot, otherwise ignored."""
    snapshots = select_snapshots(objects)
    latest_stamps = snapshots.groupBy("snapshot_key").agg(
        F.max("run_stamp").alias("newest")
    )
    status = when(col("run_stamp") == col("newest"), "latest").otherwise("superseded")
    ignored = find_ignored_paths(objects).withColumn("status", lit("ignored"))
    return (
        skew_join(snapshots, latest_stamps, ["snapshot_key"])
        .select("object_path", "snapshot_key", "run_stamp", status.alias("status"))
        .unionByName(ignored, allowMissingColumns=True)
    )


def get_latest_snapshots(
    snapshots: DataFrame, newer_than: DataFrame | None = None
) -> DataFrame:
    """Return the latest snapshot per key by ``run_stamp``, breaking ties by ``run_ts``.

    Only keys and timestamps are aggregated, so bodies are never sorted. If ``newer_than`` is given
    (one snapshot per key), snapshots that are no newer than their key's row in it are excluded.
    """
    latest_keys = _get_latest_keys(snapshots)
    if newer_than is not None:
        existing = newer_than.select(
            col("snapshot_key").alias("held_key"), _recency_key().alias("held_age")
        )
        is_stale = expr("winner_key = held_key AND winner_age <= held_age")
        latest_keys = latest_keys.join(existing, is_stale, "left_anti")
    return _filter_to_latest(snapshots, latest_keys)


def read_latest_snapshots(lake: Lake) -> DataFrame:
    """Read the latest Bronze snapshot per key, loading bodies only from the relevant partitions."""
    table = lake.forecast_snapshots
    version = table.version().number
    days = concat_ws(" ", collect_set(run_day("winner_age.run_stamp"))).alias("days")
    latest_keys, metrics = stage_with_metrics(
        _get_latest_keys(table.read(version)), "latest-stamps", days
    )
    return _filter_to_latest(
        table.read(version, partitions=metrics["days"].split()), latest_keys
    )


def _recency_key() -> Column:
    return struct("run_stamp", "run_ts")


def _get_latest_keys(snapshots: DataFrame) -> DataFrame:
    by_key = snapshots.groupBy(col("snapshot_key").alias("winner_key"))
    return by_key.agg(F.max(_recency_key()).alias("winner_age"))


def _filter_to_latest(snapshots: DataFrame, latest_keys: DataFrame) -> DataFrame:
    """Filter with a hash semi-join on key and stamp, which also avoids skew from hot keys."""
    is_latest = (col("snapshot_key") == col("winner_key")) & (
        _recency_key() == col("winner_age")
    )
    return snapshots.join(latest_keys.hint("shuffle_hash"), is_latest, "left_semi")


def filter_new_snapshots(lake: Lake, candidates: DataFrame) -> DataFrame:
    """Return the rows not yet in Bronze, based on ``object_path``, ``run_stamp`` and ``run_ts``."""
    table = lake.forecast_snapshots
    if not table.exists():
        return candidates
    return _exclude_snapshots(
        candidates, table.read(partitions=table.partitions_of(candidates))
    )


def compact_objects(
    lake: Lake, objects: DataFrame, run_days: Collection[str] | None = None
) -> Version:
    """Compact a raw store's snapshots, byte for byte, into a few large Bronze files per run day.

    Only affected partitions are rewritten, optionally limited to ``run_days``. An earlier copy of
    an object is replaced, and the partition's other snapshots are kept. The store is not modified.
    """
    table = lake.forecast_snapshots
    snapshots = select_snapshots(objects)
    if run_days is not None:
        snapshots = snapshots.filter(run_day("run_stamp").isin(list(run_days)))
    if table.exists():
        existing = table.read(partitions=table.partitions_of(snapshots))
        snapshots = snapshots.unionByName(_exclude_snapshots(existing, snapshots))
    return table.replace_partitions(snapshots)


def summarize_volume_by_run_day(snapshots: DataFrame) -> DataFrame:
    """Count snapshots, keys, runs and bytes per run day."""
    with_size = snapshots.withColumn("bytes", octet_length("body"))
    return with_size.groupBy(run_day("run_stamp").alias("run_day")).agg(
        count("*").alias("snapshots"),
        count_distinct("snapshot_key").alias("snapshot_keys"),
        count_distinct("run_stamp").alias("runs"),
        F.sum("bytes").alias("body_bytes"),
    )


def _exclude_snapshots(snapshots: DataFrame, excluded: DataFrame) -> DataFrame:
    excluded_keys = excluded.selectExpr(
        "object_path AS other_path", "run_ts AS other_run"
    )
    join_condition = expr("object_path = other_path AND run_ts <=> other_run")
    return snapshots.join(excluded_keys, join_condition, "left_anti")
