"""Identify data past its retention period. This module is read-only."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from rainshed.functions.times import parse_stamp
from rainshed.operators.combine import skew_join


def find_expired_data(
    snapshots: DataFrame, table_versions: DataFrame, now: datetime, retention: timedelta
) -> DataFrame:
    """Return the snapshots and table versions written before ``now - retention``, with their sizes.

    Each key's latest snapshot and each table's highest committed version are still served to
    readers, so they never expire. Snapshots with an unparseable run stamp never expire either.
    """
    snapshot_revisions = snapshots.select(
        lit("snapshot").alias("kind"),
        col("snapshot_key").alias("name"),
        col("run_stamp").alias("revision"),
        parse_stamp(col("run_stamp")).alias("written_at"),
        octet_length("body").cast("bigint").alias("size_bytes"),
    )
    table_revisions = table_versions.selectExpr(
        "if(committed, 'version', 'unfinished') AS kind",
        "table_name AS name",
        "version AS revision",
        "written_at",
        "size_bytes",
    )
    cutoff = now - retention
    return _filter_expired(snapshot_revisions, cutoff).unionByName(
        _filter_expired(table_revisions, cutoff)
    )


def _filter_expired(revisions: DataFrame, cutoff: datetime) -> DataFrame:
    committed_revisions = revisions.filter("kind <> 'unfinished'")
    latest_revisions = committed_revisions.groupBy("name").agg(
        F.max("revision").alias("served")
    )
    return (
        skew_join(
            revisions.filter(col("written_at") < cutoff),
            latest_revisions,
            ["name"],
            "left",
        )
        .filter("revision IS DISTINCT FROM served")
        .withColumn("revision", col("revision").cast("string"))
        .select(revisions.columns)
    )
