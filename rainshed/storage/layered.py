"""A merge-on-read table that replaces rows by key without a full rewrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rainshed.operators.combine import skew_join
from rainshed.storage.location import Location
from rainshed.storage.versioned import VersionedTable

_BASE, _CHANGES = "base", "changes"
# Compaction thresholds: change layers are merged together above _MOST_LAYERS, and into the base
# above _MAX_GROWTH times its row count. This bounds write amplification and keeps reads cheap.
_MOST_LAYERS = 16
_MAX_GROWTH = 3


class LayeredTable:
    """A base plus change layers, each holding new rows and a delete marker per replaced key.

    ``stored`` is the underlying versioned table, which makes each replacement atomic.
    """

    def __init__(self, location: Location, key: str):
        self.key = key
        self.stored = VersionedTable(
            location, when(col("_layer") == 0, _BASE).otherwise(_CHANGES)
        )

    def exists(self) -> bool:
        return self.stored.exists()

    def read(self) -> DataFrame:
        """Return each key's rows from the latest layer containing that key."""
        return self._current(self.stored.read()).drop("_layer", "_marker")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the base with ``rows`` and discard all change layers."""
        draft = self.stored.draft(
            rows.withColumns({"_layer": lit(0), "_marker": lit(False)})
        )
        draft.properties.update(base_rows=draft.rows, changed_rows=0, layers=0)
        self.stored.commit(draft)

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all rows matching ``keys`` and insert ``rows``.

        ``keys`` must be distinct and include every key in ``rows``.
        """
        layer_df = rows.withColumn("_marker", lit(False)).unionByName(
            keys.withColumn("_marker", lit(True)), allowMissingColumns=True
        )
        draft = self.stored.draft(
            layer_df.withColumn("_layer", lit(len(self.stored.versions())))
        )
        stats = draft.properties
        stats.update(
            changed_rows=stats["changed_rows"] + draft.rows, layers=stats["layers"] + 1
        )
        self.stored.commit_partitions(draft, ())
        if stats["changed_rows"] > _MAX_GROWTH * stats["base_rows"]:
            self.overwrite(self.read())
        elif stats["layers"] > _MOST_LAYERS:
            self.fold_layers()

    def fold_layers(self) -> None:
        """Compact all change layers into one, leaving the base unchanged."""
        rows = self._current(self.stored.read(partitions=[_CHANGES]))
        markers = self._last_markers().selectExpr(
            self.key, "_last AS _layer", "true AS _marker"
        )
        draft = self.stored.draft(rows.unionByName(markers, allowMissingColumns=True))
        draft.properties.update(changed_rows=draft.rows, layers=1)
        self.stored.commit_partitions(draft, [_CHANGES])

    def _last_markers(self) -> DataFrame:
        markers = self.stored.read(partitions=[_CHANGES]).filter("_marker")
        return markers.groupBy(self.key).agg(F.max("_layer").alias("_last"))

    def _current(self, df: DataFrame) -> DataFrame:
        joined_df = skew_join(
            df.filter("NOT _marker"), self._last_markers(), [self.key], "left"
        )
        return joined_df.filter("_layer >= coalesce(_last, 0)").select(df.columns)
