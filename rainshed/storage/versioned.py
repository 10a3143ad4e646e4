"""Versioned Parquet tables with atomic commits and time travel.

Spark writes each version's rows to a new directory under ``data``. The version is committed by a
manifest under ``versions`` that lists its directories, so readers never see a partial write. Data
is never deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from rainshed.errors import MissingInputError
from rainshed.storage.location import Location

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. ``rows`` counts only the rows written by this version."""

    number: int
    rows: int
    folders: list[str]
    schema: dict
    properties: dict[str, Any]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition(f"/{_PARTITION_COLUMN}=")[2]


class VersionedTable:
    """A versioned Parquet table stored at ``location``.

    ``partition`` is a low-cardinality expression with short, non-null values, such as a date. Each
    value gets its own directory, which can be read or overwritten independently.
    """

    def __init__(self, location: Location, partition: Column | None = None):
        self.location = location
        self._partition = None if partition is None else partition.cast("string")

    def versions(self) -> range:
        """Return the committed version numbers.

        Numbers are contiguous, so an exponential search finds the latest.
        """

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return range(
            bisect_left(
                range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing
            )
        )

    def exists(self) -> bool:
        return self._version_file(0).exists()

    def version(self, number: int | None = None) -> Version:
        """Return the metadata of a committed version, the latest by default."""
        committed = self.versions()
        requested = len(committed) - 1 if number is None else number
        if requested not in committed:
            description = "committed version" if number is None else f"version {number}"
            raise MissingInputError(f"{self.location.uri} has no {description}")
        return Version(**json.loads(self._version_file(requested).read_text()))

    def properties(self) -> dict[str, Any]:
        """Return the table properties. Each persists until a later write overrides it."""
        return self.version().properties if self.exists() else {}

    def read(
        self,
        version: int | None = None,
        columns: Sequence[str] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a version, the latest by default, as a snapshot unaffected by later writes."""
        manifest = self.version(version)
        folders = [
            f
            for f in manifest.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        df = self._scan(manifest, folders)
        return df if columns is None else df.select(*columns)

    def read_or_empty(
        self, schema: StructType, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if the table was never written.

        A corrupt table still raises an error.
        """
        if not self.exists():
            return empty_dataframe(self.location.spark, schema)
        return self.read(partitions=partitions)

    def read_added_after(self, number: int | None) -> DataFrame:
        """Read the latest version's rows written after version ``number``, or all rows if None."""
        seen = set() if number is None else set(self.version(number).folders)
        latest = self.version()
        return self._scan(
            latest, [folder for folder in latest.folders if folder not in seen]
        )

    def holds_partition(self, value: str) -> bool:
        """Return whether the latest version lists this partition and its directory still exists."""
        folders = self.version().folders if self.exists() else []
        return any(
            _parse_partition_value(f) == value and (self.location / f).exists()
            for f in folders
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {value for (value,) in rows.select(self._partition).distinct().collect()}

    def overwrite(self, rows: DataFrame, **properties: Any) -> Version:
        """Replace the table's rows and schema."""
        return self.commit(self.draft(rows, **properties))

    def append(self, rows: DataFrame, **properties: Any) -> Version:
        """Append rows, which must match the table's schema."""
        return self.replace_partitions(rows, (), **properties)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        **properties: Any,
    ) -> Version:
        """Overwrite only the given partitions, by default those present in ``rows``."""
        return self.commit_partitions(self.draft(rows, **properties), partitions)

    def merge_partitions(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **properties: Any,
    ) -> DataFrame:
        """Merge rows into their partitions using ``merge_fn`` and return the rewritten data."""
        if self.exists():
            rows = self.read(partitions=self.partitions_of(rows)).unionByName(rows)
        draft = self.draft(merge_fn(rows), **properties)
        self.commit_partitions(draft, None)
        return self.read_draft(draft)

    def draft(self, rows: DataFrame, **properties: Any) -> Version:
        """Write the rows of the next version. Readers cannot see them until ``commit``."""
        number = len(self.versions())
        merged_props = {**self.properties(), **properties}
        folder = f"data/{uuid.uuid4().hex}"
        target = self.location / folder
        observation = Observation()
        count_expr = count("*").alias("rows")
        if self._partition is None:
            rows.observe(observation, count_expr).write.parquet(target.uri)
            folders = [folder]
        else:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            rebalanced_df = rows.withColumn(_PARTITION_COLUMN, self._partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced_df.observe(observation, count_expr).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(target.uri)
            folders = [
                f"{folder}/{name}"
                for name in target.entry_names(f"{_PARTITION_COLUMN}=*")
            ]
        return Version(
            number,
            observation.get["rows"],
            folders,
            rows.schema.jsonValue(),
            merged_props,
        )

    def read_draft(self, draft: Version) -> DataFrame:
        """Read back a draft's rows. Intended for the writer that created the draft."""
        return self._scan(draft, draft.folders)

    def commit(self, draft: Version) -> Version:
        """Commit a draft as the latest version. Fails if a concurrent write committed first."""
        manifest_json = json.dumps(asdict(draft))
        self._version_file(draft.number).create_text(
            manifest_json, via=self.location / "data"
        )
        log.info(
            "%s: version %d, %d rows written",
            self.location.uri,
            draft.number,
            draft.rows,
        )
        return draft

    def commit_partitions(
        self, draft: Version, partitions: Collection[str] | None
    ) -> Version:
        """Commit a draft, overwriting only the given partitions (the draft's own if None)."""
        if partitions is None:
            partitions = {_parse_partition_value(folder) for folder in draft.folders}
        previous = self.version(draft.number - 1).folders if draft.number else []
        retained = [
            folder
            for folder in previous
            if _parse_partition_value(folder) not in partitions
        ]
        return self.commit(replace(draft, folders=retained + draft.folders))

    def _version_file(self, number: int) -> Location:
        return self.location / f"versions/{number:010d}.json"

    def _scan(self, manifest: Version, folders: list[str]) -> DataFrame:
        spark = self.location.spark
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(
            *[(self.location / f).uri for f in folders]
        )
