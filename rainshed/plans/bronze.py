"""Ingestion and audit jobs for the Bronze layer.

Jobs that write take the ``root`` of a lake. Without one they write to a temporary lake.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rainshed.bronze import audits, registry, snapshots
from rainshed.bronze.census import profile_payload_schema
from rainshed.bronze.extract import Territory, extract_profiles, ingest_extract
from rainshed.bronze.ingest import (
    LINEAGE_FIELDS,
    ForecastIngest,
    classify_files,
    select_forecast_files,
    get_latest_upload_entries,
    with_lineage,
)
from rainshed.bronze.profiles import ProfileIngest
from rainshed.bronze.retention import find_expired_data
from rainshed.plans.inputs import Inputs
from rainshed.silver.profiles import flatten_bindings
from rainshed.sources.code_list import parse_code_lines
from rainshed.storage.lake import Lake

EXTRACT_TIMES = (
    datetime(2026, 1, 23, 2, tzinfo=UTC),
    datetime(2026, 1, 30, 2, tzinfo=UTC),
)
RETENTION_CHECKED_AT = datetime(2026, 1, 22, tzinfo=UTC)


def bronze_forecast_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the landed forecast files whose checksum changed, and return each file's status."""
    lake = _build_ingested_lake(Inputs(spark, data_dir), root)
    return lake.file_log.read(columns=["run_ts", "adm4_code", "content_md5", "status"])


def change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest and return the status each landed file would get. Nothing is written."""
    inputs = Inputs(spark, data_dir)
    files = select_forecast_files(inputs.table("forecast_files"))
    return classify_files(files, inputs.table("checksum_registry")).drop("error")


def run_manifest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the landed files and return each run's uploaded, skipped and failed counts."""
    return _build_ingested_lake(Inputs(spark, data_dir), root).run_manifests.read()


def registry_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the landed files' checksums into the registry, and return each entry's outcome.

    Runs only the registry step of the ingest, for files whose snapshots are stored separately.
    """
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake(root)
    previous_registry = registry.read_registry(lake)
    classified = classify_files(
        select_forecast_files(inputs.table("forecast_files")), previous_registry
    )
    registry.upsert_registry(lake, get_latest_upload_entries(classified))
    return registry.merge_checksums(previous_registry, registry.read_registry(lake))


def bronze_profile_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest each profile pull that differs from the previous one; return every pull's status."""
    inputs = Inputs(spark, data_dir)
    return ProfileIngest(inputs.lake(root)).run(inputs.table("profile_bindings"))


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the territory's villages and wards from the graph, with attributes and labels."""
    inputs = Inputs(spark, data_dir)
    statements = inputs.table("entity_statements")
    labels = inputs.table("entity_labels")
    return extract_profiles(statements, labels, Territory())


def profile_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pull_times: Sequence[datetime] = EXTRACT_TIMES,
) -> DataFrame:
    """Ingest the graph extract at each pull time if it changed, and return the stored profiles."""
    inputs = Inputs(spark, data_dir)
    graph = inputs.table("entity_statements"), inputs.table("entity_labels")
    ingest = ProfileIngest(inputs.lake(root), source_endpoint=data_dir)
    for pulled_at in pull_times:
        ingest_extract(ingest, *graph, Territory(), pulled_at)
    return flatten_bindings(ingest.stored_bindings()).select(
        *(
            "pulled_at",
            "entity_id",
            "nama_wilayah",
            "tipe",
            "parent_id",
            "kecamatan",
            "populasi",
        ),
        *("area_km2", "lat", "lon", "row_count", "content_md5"),
    )


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RETENTION_CHECKED_AT,
    retention: timedelta = timedelta(days=7),
) -> DataFrame:
    """List the snapshots and table versions eligible for expiry. Nothing is deleted."""
    inputs = Inputs(spark, data_dir)
    return find_expired_data(
        inputs.snapshots(), inputs.table("table_versions"), now, retention
    )


def bronze_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field and JSON type in the stored documents, including those Silver ignores."""
    return profile_payload_schema(Inputs(spark, data_dir).snapshots())


def bronze_compaction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact small Bronze objects into one table by run day, and report its volume."""
    lake = Lake.at(spark, root)
    snapshots.compact_objects(lake, Inputs(spark, data_dir).table("bronze_objects"))
    return snapshots.summarize_volume_by_run_day(lake.forecast_snapshots.read())


def snapshot_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each object as its key's latest snapshot, a superseded one, or an ignored path."""
    return snapshots.classify_objects(Inputs(spark, data_dir).table("bronze_objects"))


def envelope_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored snapshot's lineage: when, by whom and from which file it was ingested."""
    stored_snapshots = snapshots.select_snapshots(
        Inputs(spark, data_dir).table("bronze_objects")
    )
    return with_lineage(stored_snapshots).select("object_path", *LINEAGE_FIELDS)


def checksum_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's canonical checksum, and whether it changed or was reformatted."""
    return audits.detect_document_changes(
        Inputs(spark, data_dir).table("forecast_files")
    )


def bronze_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each village's registry entry with its latest snapshot."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_registry(inputs.snapshots(), inputs.table("checksum_registry"))


def village_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed villages with missing or stale forecasts, and stored keys that are unlisted."""
    inputs = Inputs(spark, data_dir)
    return audits.check_freshness(
        parse_code_lines(inputs.table("code_lines")), inputs.snapshots()
    )


def _build_ingested_lake(inputs: Inputs, root: str | None) -> Lake:
    lake = inputs.lake(root)
    ForecastIngest(lake).run(inputs.table("forecast_files"))
    return lake
