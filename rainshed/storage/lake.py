"""Data lake layout: the path of each table relative to the lake root."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, substring

from rainshed.errors import MissingInputError
from rainshed.functions.times import format_precise_stamp, utc_date
from rainshed.session import configure
from rainshed.storage.location import Location
from rainshed.storage.scratch import scratch_location
from rainshed.storage.versioned import VersionedTable


class Lake:
    """The tables under one root directory, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = Location(spark, str(root))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at ``root`` or, if unset, a temporary lake deleted on application exit."""
        return cls(spark, root or scratch_location(spark, "lake").uri)

    def table(self, path: str, partition: Column | None = None) -> VersionedTable:
        """Return the versioned table at a path relative to the root."""
        return VersionedTable(self.root / path, partition)

    @property
    def landing(self) -> Location:
        """Landing zone for fetched documents, with one directory per run."""
        return self.root / "landing/documents"

    @property
    def drafts(self) -> Location:
        """Staging area for directories before they are atomically moved to their final path."""
        return self.root / "drafts"

    @property
    def failed_codes(self) -> Location:
        """Lists of village codes that could not be fetched, with one directory per run."""
        return self.root / "landing/failed_codes"

    @property
    def registry(self) -> VersionedTable:
        """The latest checksum for each source and key."""
        return self.table("bronze/checksum_registry")

    @property
    def forecast_snapshots(self) -> VersionedTable:
        """All stored versions of each forecast document, partitioned by run date."""
        return self.table("bronze/forecast_snapshots", substring("run_stamp", 1, 8))

    @property
    def file_log(self) -> VersionedTable:
        """The ingest status of each file, partitioned by run date."""
        return self.table("bronze/file_log", utc_date(col("run_ts")))

    @property
    def run_manifests(self) -> VersionedTable:
        """The file counts of each ingest run."""
        return self.table("bronze/run_manifests")

    @property
    def profile_snapshots(self) -> VersionedTable:
        """The bindings of each stored profile pull, partitioned by pull timestamp."""
        return self.table(
            "bronze/profile_snapshots", format_precise_stamp(col("pulled_at"))
        )

    @property
    def pull_log(self) -> VersionedTable:
        """The ingest status and lineage of each profile pull."""
        return self.table("bronze/pull_log")

    @property
    def silver_forecast(self) -> VersionedTable:
        return self.table("silver/forecast")

    @property
    def withheld_forecast(self) -> VersionedTable:
        """Silver forecasts rejected for publishing, retained for inspection."""
        return self.table("silver/withheld_forecast")

    @property
    def unreadable_snapshots(self) -> VersionedTable:
        """The latest snapshots that a rejected build could not read, with the failure reason."""
        return self.table("silver/unreadable_snapshots")

    @property
    def quarantine(self) -> VersionedTable:
        """The unreadable snapshots for each day rejected by a backfill."""
        return self.table("silver/quarantine")

    @property
    def village_master(self) -> VersionedTable:
        """The village reference data that profiles are matched against."""
        return self.table("silver/village_master")

    @property
    def silver_profile(self) -> VersionedTable:
        return self.table("silver/profile")

    def incremental(self, name: str, partition: Column | None = None) -> VersionedTable:
        """Return a Silver table maintained by incremental merges rather than full rebuilds."""
        return self.table(f"silver/incremental/{name}", partition)

    def gold(self, name: str, partition: Column | None = None) -> VersionedTable:
        return self.table(f"gold/{name}", partition)

    @property
    def stable_locations(self) -> VersionedTable:
        """The village dimension, updated in place to keep its IDs stable."""
        return self.gold("dim_location_stable")

    def mart(self, name: str, partition: Column | None = None) -> VersionedTable:
        """Return a data mart table for the dashboard or for monitoring."""
        return self.table(f"marts/{name}", partition)

    def stream(self, name: str, subdir: str) -> Location:
        """Return a subdirectory of a streaming job, such as its checkpoint location."""
        return self.root / f"streams/{name}/{subdir}"

    def export(self, name: str) -> Location:
        """Return the latest export: the highest-numbered directory in ``export/{name}``."""
        version = self._last_export(name)
        if not version:
            raise MissingInputError(f"{self.root.uri} has no export of {name}")
        return self._export_folder(name, version)

    def next_export(self, name: str) -> AbstractContextManager[Location]:
        """Provide a staging path that is published as the next export when the block succeeds.

        Readers see the current export until then, and continue to if the block fails. Nothing
        depends on older exports, so they can be safely deleted.
        """
        return self._export_folder(name, self._last_export(name) + 1).drafted(
            via=self.drafts
        )

    def _export_folder(self, name: str, version: int) -> Location:
        return self.root / f"export/{name}/{version:06d}"

    def _last_export(self, name: str) -> int:
        folders = (self.root / f"export/{name}").entry_names("[0-9]*")
        return max((int(folder) for folder in folders if folder.isdecimal()), default=0)
