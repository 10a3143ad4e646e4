"""Shared transformations that derive Silver and Gold DataFrames from the input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rainshed.bronze.profiles import get_latest_pull
from rainshed.bronze.registry import seed_registry
from rainshed.bronze.snapshots import select_snapshots
from rainshed.gold import dimensions
from rainshed.gold.facts import assign_fact_ids
from rainshed.gold.star import Star
from rainshed.schemas import PLACE_FIELDS, SLOT_KEY
from rainshed.session import run_concurrently
from rainshed.silver.cleaning import clean_archive, earliest_slots
from rainshed.silver.matching import link_profiles, village_master
from rainshed.silver.profiles import merge_profiles
from rainshed.sources.tables import read_table, table_location
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import stage

# All Silver columns loaded into Gold, excluding the slot key and the two lookup columns.
ALL_STAR_COLUMNS = [*list(PLACE_FIELDS)[1:], "t", "hu", "ws", "wd"]


@dataclass(frozen=True)
class Inputs:
    """Provides the input tables in a directory and the datasets derived from them."""

    spark: SparkSession
    data_dir: str

    def has(self, name: str) -> bool:
        return table_location(self.spark, self.data_dir, name).exists()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def lake(self, root: str | None) -> Lake:
        """Open the lake at ``root``, or a temporary one, seeding a new registry from the input."""
        lake = Lake.at(self.spark, root)
        seed_registry(lake, self.table("checksum_registry"))
        return lake

    def snapshots(self) -> DataFrame:
        """Return the forecast snapshots in the raw store."""
        return select_snapshots(self.table("bronze_objects"))

    def forecasts(self) -> DataFrame:
        """Clean the slot archive into Silver forecasts."""
        return clean_archive(self.table("forecast_slots"))

    def earliest_slots(self) -> DataFrame:
        """Return each village's earliest Silver forecast, the source of its location attributes."""
        return earliest_slots(self.table("forecast_slots"))

    def pull(self) -> DataFrame:
        """Return the bindings from the latest profile pull."""
        return get_latest_pull(self.table("profile_bindings"))

    def profiles(self) -> DataFrame:
        """Return one profile per entity in the latest pull."""
        return merge_profiles(self.pull())

    def master(self) -> DataFrame:
        """Return the village master data that profiles are matched against."""
        return village_master(self.snapshots())

    def linked_profiles(self) -> DataFrame:
        """Return the Silver profiles with their matched village codes."""
        return link_profiles(self.profiles(), self.master())

    def star(
        self,
        columns: Sequence[str],
        *,
        with_profiles: bool = False,
        dimension_ids: bool = False,
        fact_ids: bool = False,
    ) -> Star:
        """Build a star schema from the slot archive, pruned to the requested columns and keys.

        Of the given Silver ``columns``, only the measures are cleaned across all slots; location
        attributes come from each village's earliest slot. Population and area require profile
        matching, and sequential surrogate keys require sorting, so both are optional.
        """
        measure_cols = [name for name in columns if name not in PLACE_FIELDS]
        location_cols = [name for name in columns if name in PLACE_FIELDS]

        def build_slots_and_dim_time() -> tuple[DataFrame, DataFrame]:
            slots = self.forecasts().select(
                *SLOT_KEY, "local_datetime", "weather", *measure_cols
            )
            slots = assign_fact_ids(slots) if fact_ids else stage(slots, "forecasts")
            if dimension_ids:
                return slots, dimensions.build_time_dimension(slots)
            return slots, stage(
                dimensions.build_natural_key_time_dimension(slots), "times"
            )

        def build_dim_location() -> DataFrame:
            earliest = self.earliest_slots().select(*SLOT_KEY, *location_cols)
            profiles = self.linked_profiles() if with_profiles else None
            if dimension_ids:
                return dimensions.build_location_dimension(earliest, profiles)
            return stage(
                dimensions.build_natural_key_location_dimension(earliest, profiles),
                "villages",
            )

        (slots, dim_time), dim_location = run_concurrently(
            self.spark, build_slots_and_dim_time, build_dim_location
        )
        return Star.around(slots, dim_location, dim_time, natural_ids=not dimension_ids)

    def unbuilt_star(self, with_profiles: bool = False) -> Star:
        """Return an unmaterialized star schema, for jobs that read each table at most once."""
        slots = self.forecasts()
        profiles = self.linked_profiles() if with_profiles else None
        dim_location = dimensions.build_natural_key_location_dimension(
            self.earliest_slots(), profiles
        )
        return Star.around(
            slots,
            dim_location,
            dimensions.build_natural_key_time_dimension(slots),
            natural_ids=True,
        )

    def complete_star(self) -> Star:
        """Build the full star schema for publishing, with all columns and surrogate keys."""
        return self.star(
            ALL_STAR_COLUMNS, with_profiles=True, dimension_ids=True, fact_ids=True
        )
