"""Ingest pulls of the profile dataset, skipping consecutive duplicates."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    desc,
    lit,
    md5,
    unix_micros,
    when,
    xxhash64,
)

from rainshed.bronze import registry
from rainshed.errors import EmptyInputError
from rainshed.functions.jsontext import canonical_json
from rainshed.functions.times import format_precise_stamp, timestamp_literal
from rainshed.operators.combine import skew_join
from rainshed.operators.dedup import first_per_key
from rainshed.operators.sequences import with_previous
from rainshed.schemas import INPUT_TABLES
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import stage, stage_with_metrics

log = logging.getLogger(__name__)

_PULL_COLUMNS = ["pulled_at", "row_count", "content_md5", "status"]
_LATEST_PULL_KEY = "latest_pull"
_WATERMARK_KEY = "profiles_ingested_through"


def fingerprint_pulls(bindings: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``content_md5`` per pull, ignoring row order and JSON formatting.

    Summing the 128-bit row hashes avoids a sort and, unlike XOR, does not cancel out duplicate
    bindings. Invalid JSON is hashed as raw text.
    """
    raw_binding = col("binding")
    normalized = bindings.select(
        "pulled_at", coalesce(canonical_json(raw_binding), raw_binding).alias("value")
    )
    hash_sums = [
        F.sum(xxhash64(lit(salt), "value").cast("decimal(28,0)")) for salt in (0, 1)
    ]
    return normalized.groupBy("pulled_at").agg(
        count("*").alias("row_count"),
        md5(concat_ws(" ", count("*"), *hash_sums)).alias("content_md5"),
    )


def get_latest_pull(bindings: DataFrame) -> DataFrame:
    """Return the bindings with the latest ``pulled_at``."""
    return bindings.filter(
        col("pulled_at") == bindings.agg(F.max("pulled_at")).scalar()
    )


def read_latest_pull(lake: Lake) -> DataFrame:
    """Read the latest pull's bindings from Bronze, scanning only its partition."""
    snapshots = lake.profile_snapshots
    return snapshots.read(partitions=[snapshots.version().properties[_LATEST_PULL_KEY]])


@dataclass(frozen=True)
class ProfileIngest:
    """Profile ingestion job. All fields except ``lake`` are recorded as lineage for every pull."""

    lake: Lake
    source_endpoint: str = "knowledge-base"
    source_api_version: str = "1"
    operator_id: str = "loader"

    def run(self, bindings: DataFrame) -> DataFrame:
        """Ingest pulls, oldest first, and return each one's fingerprint and ``status``.

        Processed pulls are returned from the log without being read again. A late-arriving pull
        (new, but older than the watermark) is stored but does not become the latest. The registry
        is written last, so an interrupted run can safely be retried.
        """
        if bindings.isEmpty():
            raise EmptyInputError("A pull without bindings cannot be stored")
        watermark = self.lake.registry.properties().get(_WATERMARK_KEY)
        if watermark is None:
            return self._store(bindings, self.classify(bindings), lit(True))

        is_current = col("pulled_at") >= timestamp_literal(watermark)
        processed_pulls = self.logged().filter(
            col("pulled_at") <= timestamp_literal(watermark)
        )
        if self._fingerprint_on_hand() is None:
            processed_pulls = processed_pulls.filter(~is_current)
        processed_pulls = stage(processed_pulls.select(_PULL_COLUMNS), "finished-pulls")
        pending_bindings = bindings.join(
            processed_pulls, "pulled_at", "left_anti"
        ).select(bindings.columns)
        late_pulls = fingerprint_pulls(pending_bindings.filter(~is_current))
        late_pulls = late_pulls.withColumn("status", lit("stored"))
        pulls = self.classify(pending_bindings.filter(is_current)).unionByName(
            late_pulls
        )
        replayed_pulls = processed_pulls.join(
            bindings.select("pulled_at").distinct(), "pulled_at", "left_semi"
        )
        return self._store(pending_bindings, pulls, is_current).unionByName(
            replayed_pulls
        )

    def logged(self) -> DataFrame:
        """Return the latest log entry for each pull, with its status, fingerprint and lineage."""
        log_entries = self.lake.pull_log.read()
        return first_per_key(log_entries, ["pulled_at"], desc("ingestion_timestamp"))

    def stored_bindings(self) -> DataFrame:
        """Return all Bronze bindings, each with its pull's ``row_count`` and ``content_md5``."""
        bindings = self.lake.profile_snapshots.read_or_empty(
            INPUT_TABLES["profile_bindings"]
        )
        pulls = (
            self.logged()
            if self.lake.pull_log.exists()
            else fingerprint_pulls(bindings)
        )
        pull_metadata = pulls.select("pulled_at", "row_count", "content_md5")
        return skew_join(bindings, pull_metadata, ["pulled_at"])

    def classify(self, bindings: DataFrame) -> DataFrame:
        """Fingerprint each pull and classify it as stored or skipped, without writing anything."""
        fingerprint = col("content_md5")
        pulls = with_previous(
            fingerprint_pulls(bindings), [], "pulled_at", fingerprint, "previous"
        )
        is_unchanged = fingerprint == coalesce(
            "previous", lit(self._fingerprint_on_hand())
        )
        status = when(is_unchanged, "skipped").otherwise("stored")
        return pulls.withColumn("status", status).drop("previous")

    def _fingerprint_on_hand(self) -> str | None:
        """Return the registered fingerprint, or None if it or its snapshot is missing."""
        snapshots = self.lake.profile_snapshots
        if not snapshots.holds_partition(snapshots.properties().get(_LATEST_PULL_KEY)):
            return None
        registry_checksums = registry.get_source_checksums(
            registry.read_registry(self.lake), registry.PROFILES
        )
        entry = registry_checksums.filter(col("entry_key") == registry.PROFILES).first()
        return entry.content_md5 if entry else None

    def _store(
        self, bindings: DataFrame, pulls: DataFrame, is_current: Column
    ) -> DataFrame:
        """Write the snapshots, log and registry. Late-arriving pulls never become the latest."""
        is_stored = col("status") == "stored"
        current_pulled_at = when(is_current, col("pulled_at"))
        pulls, metrics = stage_with_metrics(
            pulls,
            "pulls",
            count("*").alias("pulls"),
            count_if(is_stored).alias("stored"),
            count_if(~is_current).alias("late"),
            unix_micros(F.max(current_pulled_at)).alias("newest"),
            format_precise_stamp(F.max(when(is_stored, current_pulled_at))).alias(
                "latest_stored"
            ),
        )
        log.log(
            logging.WARNING if metrics["late"] else logging.INFO,
            "Profile ingest: %s",
            metrics,
        )
        if metrics["stored"]:
            changed_bindings = bindings.join(
                pulls.filter(is_stored), "pulled_at", "left_semi"
            )
            properties = (
                {_LATEST_PULL_KEY: metrics["latest_stored"]}
                if metrics["latest_stored"]
                else {}
            )
            self.lake.profile_snapshots.replace_partitions(
                changed_bindings.select(bindings.columns), **properties
            )
        if metrics["pulls"]:
            self.lake.pull_log.append(pulls.withColumns(self._lineage()))
        if metrics["newest"] is not None:
            latest_pull = pulls.filter(
                col("pulled_at") == timestamp_literal(metrics["newest"])
            )
            keyed_pull = latest_pull.withColumn("dataset", lit(registry.PROFILES))
            entry = registry.to_registry_entries(
                keyed_pull, registry.PROFILES, "dataset"
            )
            registry.upsert_registry(
                self.lake, entry, **{_WATERMARK_KEY: metrics["newest"]}
            )
        return pulls

    def _lineage(self) -> dict[str, Column]:
        return {
            "ingestion_timestamp": current_timestamp(),
            "source_api_version": lit(self.source_api_version),
            "operator_id": lit(self.operator_id),
            "source_endpoint": lit(self.source_endpoint),
        }
