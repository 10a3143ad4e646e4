"""End-to-end pipeline from landed files and profile pulls to the published star schema.

Stages exchange data only through lake tables. Each table records the source versions it was built
from, so stages with unchanged inputs are skipped and an interrupted refresh can be resumed by
rerunning it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from rainshed.analytics.reports import regency_overview
from rainshed.bronze.ingest import ForecastIngest
from rainshed.bronze.profiles import ProfileIngest, read_latest_pull
from rainshed.bronze.registry import seed_registry
from rainshed.bronze.snapshots import compact_objects, read_latest_snapshots
from rainshed.gold import dimensions, publish
from rainshed.gold.facts import FACT_SOURCE_COLUMNS, build_fact_table, assign_fact_ids
from rainshed.gold.star import Star
from rainshed.plans.inputs import Inputs
from rainshed.session import run_concurrently
from rainshed.silver.matching import link_profiles, village_master
from rainshed.silver.profiles import merge_profiles
from rainshed.silver.publish import publish_latest, publish_profiles
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import scratch_scope
from rainshed.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

# Stages in execution order. Stages within a step are independent and run concurrently.
STEPS = (
    ("takeover", "gold_schema"),
    ("bronze_forecast",),
    ("bronze_profile", "silver_forecast"),
    ("silver_profile", "dim_weather", "dim_time"),
    ("dim_location",),
    ("fact_forecast",),
)
STAGES = tuple(name for step in STEPS for name in step)


class Refresh:
    """Refreshes a lake from an input directory, or from its own Bronze layer if none is given."""

    def __init__(self, lake: Lake, data_dir: str | None = None):
        self.lake = lake
        self._inputs = Inputs(lake.spark, data_dir) if data_dir else None

    def run(self, stage: str | None = None) -> None:
        """Run all stages, or only the named one."""
        if stage is not None and stage not in STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        for step in STEPS if stage is None else [(stage,)]:
            with scratch_scope(self.lake.spark):
                run_concurrently(
                    self.lake.spark, *[getattr(self, f"_{name}") for name in step]
                )

    def is_blocked(self) -> bool:
        """Return whether the Silver forecasts for the current Bronze version were quarantined."""
        quarantine = self.lake.withheld_forecast
        return quarantine.exists() and self._is_current(
            quarantine, self.lake.forecast_snapshots
        )

    def star(self) -> Star:
        """Return the published star schema, or build one from the quarantined rows if blocked."""
        if not self.is_blocked():
            return Star.published(self.lake)
        profiles = link_profiles(
            merge_profiles(read_latest_pull(self.lake)), self._master()
        )
        return Star.natural(self.lake.withheld_forecast.read(), profiles)

    def _takeover(self) -> None:
        """Bootstrap a new lake from the input's checksum registry and raw store, if present."""
        if self._has_input("checksum_registry"):
            seed_registry(self.lake, self._inputs.table("checksum_registry"))
        if (
            self._has_input("bronze_objects")
            and not self.lake.forecast_snapshots.exists()
        ):
            compact_objects(self.lake, self._inputs.table("bronze_objects"))

    def _gold_schema(self) -> None:
        publish.create_gold_tables(self.lake)

    def _bronze_forecast(self) -> None:
        if self._inputs:
            ForecastIngest(self.lake).run(self._inputs.table("forecast_files"))

    def _bronze_profile(self) -> None:
        if self._inputs:
            ProfileIngest(self.lake).run(self._inputs.table("profile_bindings"))

    def _silver_forecast(self) -> None:
        lake = self.lake
        if lineage := self._due(lake.silver_forecast, lake.forecast_snapshots):
            build = publish_latest(lake, read_latest_snapshots(lake), **lineage)
            lake.village_master.overwrite(build.master, **lineage)

    def _silver_profile(self) -> None:
        lake = self.lake
        if lineage := self._due(
            lake.silver_profile, lake.profile_snapshots, lake.forecast_snapshots
        ):
            publish_profiles(lake, read_latest_pull(lake), self._master(), **lineage)

    def _dim_weather(self) -> None:
        lake = self.lake
        if lineage := self._due(lake.gold("dim_weather")):
            publish.publish_table(
                lake,
                "dim_weather",
                dimensions.build_weather_dimension(lake.spark),
                **lineage,
            )

    def _dim_time(self) -> None:
        lake = self.lake
        if lineage := self._due(lake.gold("dim_time"), lake.silver_forecast):
            dim_time = dimensions.build_time_dimension(lake.silver_forecast.read())
            publish.publish_table(lake, "dim_time", dim_time, **lineage)

    def _dim_location(self) -> None:
        lake = self.lake
        if lineage := self._due(
            lake.gold("dim_location"), lake.silver_forecast, lake.silver_profile
        ):
            silver_dfs = lake.silver_forecast.read(), lake.silver_profile.read()
            publish.publish_locations(
                lake, dimensions.build_location_dimension(*silver_dfs), **lineage
            )

    def _fact_forecast(self) -> None:
        lake = self.lake
        dim_tables = [
            lake.gold(name) for name in ("dim_location", "dim_weather", "dim_time")
        ]
        if lineage := self._due(
            lake.gold("fact_forecast"), lake.silver_forecast, *dim_tables
        ):
            forecasts = assign_fact_ids(
                lake.silver_forecast.read(columns=FACT_SOURCE_COLUMNS)
            )
            facts = build_fact_table(forecasts, *[table.read() for table in dim_tables])
            publish.publish_facts(lake, facts, forecasts, **lineage)

    def _master(self) -> DataFrame:
        """Read the village master from the Silver forecast stage, or recompute it if stale."""
        master_table = self.lake.village_master
        snapshots = self.lake.forecast_snapshots
        if self._is_current(master_table, snapshots):
            return master_table.read()
        return village_master(snapshots.read())

    def _has_input(self, name: str) -> bool:
        return self._inputs is not None and self._inputs.has(name)

    def _due(self, target: VersionedTable, *sources: VersionedTable) -> dict | None:
        """Return lineage properties for a rebuild, or None if the target is current or blocked."""
        if self.is_blocked() or self._is_current(target, *sources):
            log.info("Leaving %s as it is", target.location.uri)
            return None
        return {"built_from": _version_numbers(sources)}

    @staticmethod
    def _is_current(target: VersionedTable, *sources: VersionedTable) -> bool:
        return target.properties().get("built_from") == _version_numbers(sources)


def _version_numbers(tables: tuple[VersionedTable, ...]) -> list[int]:
    return [table.version().number for table in tables]


def full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run all stages on the lake at ``root``, or a temporary one, and summarize by regency."""
    refresh = Refresh(Lake.at(spark, root), data_dir)
    refresh.run()
    return regency_overview(refresh.star())
