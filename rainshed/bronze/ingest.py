"""Incrementally load landed forecast files into Bronze, storing only those that changed.

An ingest writes four tables in order: snapshots, file log, registry and run manifests. It can be
interrupted between any two writes. A file counts as processed once it is in the log; until then,
reruns classify it identically without duplicating its snapshot. The registry and the manifests
each checkpoint the last log version they applied and resume from there.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    current_timestamp,
    explode_outer,
    expr,
    left,
    length,
    lit,
    max_by,
    md5,
    struct,
    to_json,
    unix_micros,
    when,
)

from rainshed.bronze import registry
from rainshed.bronze.snapshots import snapshot_path, filter_new_snapshots
from rainshed.errors import EmptyInputError
from rainshed.functions.jsontext import is_json, parse_object, string_at
from rainshed.functions.times import timestamp_literal, parse_instant, run_stamp
from rainshed.operators.sequences import with_last_non_null
from rainshed.session import run_concurrently
from rainshed.sources.files import FORECAST_SUFFIX
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import stage_with_metrics
from rainshed.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

STATUSES = ("uploaded", "skipped", "failed")
LINEAGE_FIELDS = (
    "ingestion_timestamp",
    "source",
    "operator_id",
    "source_file",
    "adm4_code",
    "content_md5",
    "ingest_run_ts",
)

_FILE_KEY = ["run_ts", "adm4_code"]
_FILE_LOG_VERSION_KEY = "file_log_version"
_MAX_LOGGED_FAILURES = 10


def select_forecast_files(files: DataFrame) -> DataFrame:
    """Filter landed files to forecasts and add the file name stem as ``adm4_code``."""
    file_name = col("file_name")
    stem = left(file_name, length(file_name) - len(FORECAST_SUFFIX))
    return files.filter(file_name.endswith(FORECAST_SUFFIX)).withColumn(
        "adm4_code", stem
    )


def classify_files(files: DataFrame, registry_entries: DataFrame) -> DataFrame:
    """Compute each file's ``content_md5`` and ``status`` as if runs were ingested sequentially.

    After a valid file is uploaded or skipped, the registry holds its checksum. Comparing each file
    with the previous valid file for its ``adm4_code`` therefore handles all runs in a single pass.
    """
    checksum = col("content_md5")
    is_valid = col("valid")
    digests = files.select(
        *_FILE_KEY,
        md5("content").alias("content_md5"),
        is_json(col("content")).alias("valid"),
    )
    lagged = with_last_non_null(
        digests, ["adm4_code"], "run_ts", when(is_valid, checksum), "previous"
    )
    registry_checksums = registry.get_source_checksums(
        registry_entries, registry.FORECAST
    ).toDF("adm4_code", "registered")
    status = (
        when(checksum == coalesce("previous", "registered"), "skipped")
        .when(is_valid, "uploaded")
        .otherwise("failed")
    )
    error = when(status == "failed", "content is not exactly one valid JSON value")
    return lagged.join(registry_checksums, "adm4_code", "left").select(
        *_FILE_KEY, checksum, status.alias("status"), error.alias("error")
    )


def status_counts() -> list[Column]:
    """Return aggregate expressions that count classified files by status."""
    return [count_if(col("status") == status).alias(status) for status in STATUSES]


def get_latest_upload_entries(classified: DataFrame) -> DataFrame:
    """Build registry entries from the latest uploaded checksum for each code."""
    uploads_by_code = classified.filter("status = 'uploaded'").groupBy("adm4_code")
    latest_checksums = uploads_by_code.agg(
        max_by("content_md5", "run_ts").alias("content_md5")
    )
    return registry.to_registry_entries(
        latest_checksums, registry.FORECAST, "adm4_code"
    )


def with_lineage(snapshots: DataFrame) -> DataFrame:
    """Add lineage columns from each snapshot's metadata envelope, or nulls if it has none."""
    envelope = explode_outer(parse_object(col("body"), "_metadata: variant"))
    fields = {
        name: string_at(col("envelope._metadata"), f"$.{name}")
        for name in LINEAGE_FIELDS
    }
    fields["ingestion_timestamp"] = parse_instant(fields["ingestion_timestamp"])
    return (
        snapshots.withColumn("envelope", envelope).withColumns(fields).drop("envelope")
    )


@dataclass(frozen=True)
class ForecastIngest:
    """Forecast ingestion job. ``source`` and ``operator_id`` are recorded with every upload."""

    lake: Lake
    source: str = "village-files"
    operator_id: str = "loader"

    def run(self, files: DataFrame) -> dict[str, int]:
        """Ingest the files (``file_name``, ``run_ts``, ``content``) that are not yet in the log.

        Returns file counts by status. Failed files are logged and counted without aborting the job.
        Calls must be in chronological order, and a corrected file requires a new run.
        """
        files = select_forecast_files(files)
        if files.isEmpty():
            raise EmptyInputError(f"The input holds no {FORECAST_SUFFIX} files")
        if self.lake.file_log.exists():
            # Derive a lower bound from file keys alone to avoid reading completed runs' contents.
            (min_run_micros,) = (
                self._unfinished(files).agg(unix_micros(F.min("run_ts"))).first()
            )
            files = files.filter(col("run_ts") >= timestamp_literal(min_run_micros))
        return self.ingest(files)

    def ingest(self, files: DataFrame) -> dict[str, int]:
        """Like ``run``, but ``files`` must have ``adm4_code`` and may be an empty micro-batch."""
        self.settle()
        classified, counts = self.store_snapshots(files)
        if any(counts.values()) or not self.lake.file_log.exists():
            self.lake.file_log.append(
                classified.withColumn("operator_id", lit(self.operator_id))
            )
            self.settle()
        log.info("Forecast ingest: %s", counts)
        if counts["failed"]:
            failed_sample = (
                classified.filter("status = 'failed'")
                .select("adm4_code")
                .take(_MAX_LOGGED_FAILURES)
            )
            log.warning(
                "%d files failed, such as %s",
                counts["failed"],
                [code for (code,) in failed_sample],
            )
        return counts

    def store_snapshots(self, files: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Classify unprocessed files and store the changed ones, as the first step of an ingest."""
        classified = classify_files(
            self._unfinished(files), registry.read_registry(self.lake)
        )
        classified, counts = stage_with_metrics(
            classified, "classified-files", *status_counts()
        )
        if counts["uploaded"]:
            # Exclude an interrupted run's snapshots by path to keep file contents out of that join.
            stamp = run_stamp(col("run_ts"))
            key_cols = {
                "run_stamp": stamp,
                "object_path": snapshot_path(col("adm4_code"), stamp),
            }
            new_files = filter_new_snapshots(
                self.lake, classified.withColumns(key_cols)
            )
            self.lake.forecast_snapshots.append(self.as_snapshots(files, new_files))
        return classified, counts

    def as_snapshots(self, files: DataFrame, classified: DataFrame) -> DataFrame:
        """Build snapshots by wrapping each uploaded file's raw content in a lineage envelope."""
        stamp = run_stamp(col("run_ts"))
        lineage = struct(
            current_timestamp().alias("ingestion_timestamp"),
            lit(self.source).alias("source"),
            lit(self.operator_id).alias("operator_id"),
            col("file_name").alias("source_file"),
            "adm4_code",
            "content_md5",
            stamp.alias("ingest_run_ts"),
        )
        body = concat(
            lit('{"_metadata":'), to_json(lineage), lit(',"data":'), "content", lit("}")
        )
        uploads = classified.filter("status = 'uploaded'")
        return files.join(uploads, _FILE_KEY).select(
            snapshot_path(col("adm4_code"), stamp).alias("object_path"),
            col("adm4_code").alias("snapshot_key"),
            stamp.alias("run_stamp"),
            "run_ts",
            body.alias("body"),
        )

    def settle(self) -> None:
        """Sync the registry and the manifests with the file log."""
        if self.lake.file_log.exists():
            run_concurrently(
                self.lake.spark, self._update_registry, self._update_manifests
            )

    def _unfinished(self, files: DataFrame) -> DataFrame:
        file_log = self.lake.file_log
        if not file_log.exists():
            return files
        processed_keys = file_log.read(
            columns=_FILE_KEY, partitions=file_log.partitions_of(files)
        )
        return files.join(processed_keys, _FILE_KEY, "left_anti")

    def _unabsorbed(
        self, table: VersionedTable
    ) -> tuple[DataFrame | None, dict[str, int]]:
        """Return the log rows not yet applied to ``table`` (or None) and the checkpoint to save."""
        applied_version = table.properties().get(_FILE_LOG_VERSION_KEY)
        latest_version = self.lake.file_log.versions()[-1]
        new_rows = (
            None
            if applied_version == latest_version
            else self.lake.file_log.read_added_after(applied_version)
        )
        return new_rows, {_FILE_LOG_VERSION_KEY: latest_version}

    def _update_registry(self) -> None:
        classified, checkpoint = self._unabsorbed(self.lake.registry)
        if classified is not None:
            registry.upsert_registry(
                self.lake, get_latest_upload_entries(classified), **checkpoint
            )

    def _update_manifests(self) -> None:
        manifests = self.lake.run_manifests
        classified, checkpoint = self._unabsorbed(manifests)
        if classified is None:
            return
        new_counts = classified.groupBy("run_ts", "operator_id").agg(*status_counts())
        totals = (
            new_counts.unionByName(
                manifests.read_or_empty(new_counts.schema).select(*new_counts.columns)
            )
            .groupBy("run_ts")
            .agg(
                F.max("operator_id").alias("operator_id"),
                *[F.sum(s).alias(s) for s in STATUSES],
            )
        )
        summary = totals.select(
            "run_ts",
            run_stamp(col("run_ts")).alias("run_stamp"),
            "operator_id",
            expr("uploaded + skipped + failed AS total_files"),
            *STATUSES,
            expr("failed = 0 AS succeeded"),
        )
        manifests.overwrite(summary, **checkpoint)
