"""Incrementally update Silver forecasts from changed documents."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from rainshed.bronze.snapshots import get_latest_snapshots
from rainshed.silver.cleaning import clean_flattened, has_village
from rainshed.silver.documents import flatten_documents, parse_typed_documents
from rainshed.storage.lake import Lake
from rainshed.storage.layered import LayeredTable
from rainshed.storage.scratch import stage, stage_counting, stage_with_metrics

log = logging.getLogger(__name__)


class IncrementalForecasts:
    """An incremental Silver forecast table, equivalent to a full rebuild from all merged snapshots.

    Each key's latest typed document is stored alongside the forecasts. If two keys share a village
    and one drops a slot, the other key's slot is restored from its stored document, so unchanged
    documents are never reparsed. A merge recomputes and writes only the affected villages.
    """

    def __init__(self, lake: Lake):
        self.forecasts = LayeredTable(lake.incremental("forecast").location, "adm4")
        self.documents = LayeredTable(
            lake.incremental("documents").location, "snapshot_key"
        )

    def merge(self, snapshots: DataFrame) -> int:
        """Merge snapshots, in any order, and return the number of documents upserted.

        Documents are committed last. To recover from a failure, rerun with the same snapshots.
        """
        updates, counts = stage_with_metrics(
            parse_typed_documents(
                get_latest_snapshots(snapshots, newer_than=self._held())
            ),
            "documents",
            count("*").alias("documents"),
            count("reason").alias("unreadable"),
        )
        if counts["unreadable"]:
            log.warning(
                "%d unreadable snapshots leave their keys empty", counts["unreadable"]
            )
        if not self.documents.exists():
            self.forecasts.overwrite(clean_flattened(flatten_documents(updates)))
            self.documents.overwrite(updates)
        elif counts["documents"]:
            self._replace_villages(updates)
            self.documents.replace(updates.select("snapshot_key").distinct(), updates)
        return counts["documents"]

    def unreadable(self) -> DataFrame:
        """Return the path and failure reason of each unreadable latest snapshot."""
        invalid_documents = self.documents.read().filter("reason IS NOT NULL")
        return invalid_documents.select("object_path", "reason").distinct()

    def _held(self) -> DataFrame | None:
        return self.documents.read() if self.documents.exists() else None

    def _replace_villages(self, updates: DataFrame) -> None:
        """Rebuild forecasts for both the new and previous villages of the updated keys."""
        existing = self.documents.read()
        updated_keys = updates.select("snapshot_key")
        village_by_key = existing.select("snapshot_key", "place.adm4")
        old_villages = village_by_key.join(
            updated_keys, "snapshot_key", "left_semi"
        ).select("adm4")
        affected = (
            old_villages.union(updates.select("place.adm4"))
            .filter(has_village())
            .distinct()
        )
        affected = stage(affected, "affected-villages")

        overlapping_keys = village_by_key.join(affected, "adm4", "left_semi").join(
            updated_keys, "snapshot_key", "left_anti"
        )
        overlapping_keys, overlap_count = stage_counting(
            overlapping_keys.drop("adm4"), "sharing-keys"
        )
        if overlap_count:
            updates = updates.unionByName(
                existing.join(overlapping_keys, "snapshot_key", "left_semi")
            )
        self.forecasts.replace(affected, clean_flattened(flatten_documents(updates)))
