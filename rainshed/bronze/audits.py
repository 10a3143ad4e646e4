"""Data quality checks for landed files and Bronze snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    md5,
    octet_length,
    sha2,
    struct,
    when,
)

from rainshed.bronze import registry
from rainshed.bronze.ingest import select_forecast_files, with_lineage
from rainshed.bronze.snapshots import get_latest_snapshots, run_day
from rainshed.functions.jsontext import document_md5, is_json
from rainshed.operators.sequences import with_previous


def describe_files(files: DataFrame) -> DataFrame:
    """Return the size, raw content checksum and JSON validity of each forecast file."""
    return select_forecast_files(files).select(
        "run_ts",
        "adm4_code",
        octet_length("content").cast("bigint").alias("size_bytes"),
        md5("content").alias("content_md5"),
        is_json(col("content")).alias("valid_json"),
    )


def detect_document_changes(files: DataFrame) -> DataFrame:
    """Compare each forecast file with the previous valid file of the same name.

    ``change`` is invalid, first, identical, layout (same JSON value, different formatting) or
    changed.
    """
    digests = select_forecast_files(files).select(
        "file_name",
        "run_ts",
        document_md5(col("content")).alias("document_md5"),
        sha2("content", 256).alias("text_hash"),
    )
    digests = digests.withColumn("valid", isnotnull("document_md5"))
    hashes = struct("document_md5", "text_hash")
    change_type = (
        when(~col("valid"), "invalid")
        .when(isnull("previous"), "first")
        .when(expr("text_hash = previous.text_hash"), "identical")
        .when(expr("document_md5 = previous.document_md5"), "layout")
        .otherwise("changed")
    )
    lagged = with_previous(
        digests, ["file_name", "valid"], "run_ts", hashes, "previous"
    )
    return lagged.select(
        "file_name", "run_ts", "document_md5", change_type.alias("change")
    )


def audit_registry(snapshots: DataFrame, registry_entries: DataFrame) -> DataFrame:
    """Reconcile each key's registry checksum with the checksum in its latest snapshot.

    A mismatch means the next ingest will miss a change or store a duplicate.
    """
    latest_snapshots = with_lineage(get_latest_snapshots(snapshots))
    stored_checksums = latest_snapshots.selectExpr(
        "snapshot_key", "run_stamp", "content_md5 AS stored_md5"
    )
    registry_checksums = registry.get_source_checksums(
        registry_entries, registry.FORECAST
    )
    status = (
        when(isnull("run_stamp"), "no_snapshot")
        .when(isnull("registry_md5"), "unregistered")
        .when(isnull("stored_md5"), "unverifiable")
        .when(expr("stored_md5 <> registry_md5"), "mismatch")
        .otherwise("ok")
    )
    joined = stored_checksums.join(
        registry_checksums.toDF("snapshot_key", "registry_md5"), "snapshot_key", "full"
    )
    return joined.withColumn("status", status)


def check_freshness(codes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the ``status`` of each listed or stored code: missing, unlisted, stale or current.

    A code is stale if its latest snapshot is from an earlier day than the latest snapshot overall.
    """
    listed_codes = codes.selectExpr("adm4", "string(NULL) AS run_stamp")
    all_codes = listed_codes.unionByName(
        snapshots.selectExpr("snapshot_key AS adm4", "run_stamp")
    )
    max_run_stamp = snapshots.agg(F.max("run_stamp")).scalar()
    status = (
        when(col("snapshots") == 0, "missing")
        .when(~col("listed"), "unlisted")
        .when(run_day("latest_stamp") < run_day(max_run_stamp), "stale")
        .otherwise("current")
    )
    return (
        all_codes.groupBy("adm4")
        .agg(
            count("run_stamp").alias("snapshots"),
            F.max("run_stamp").alias("latest_stamp"),
            bool_or(isnull("run_stamp")).alias("listed"),
        )
        .select("adm4", "snapshots", "latest_stamp", status.alias("status"))
    )
