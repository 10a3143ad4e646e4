"""The Gold star schema: the four tables passed to every report and dashboard query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rainshed.gold import dimensions
from rainshed.gold.facts import build_fact_table
from rainshed.schemas import GOLD_TABLES
from rainshed.session import run_concurrently
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import stage

# The fact table property that holds the version number of each dimension.
DIMENSION_VERSIONS = "dimension_versions"
# The export that holds all four tables, each in a folder named after the table.
STAR_EXPORT = "star"


@dataclass(frozen=True)
class Star:
    """Fact and dimension tables, with join keys ``wilayah_id``, ``cuaca_id`` and ``waktu_id``."""

    dim_location: DataFrame
    dim_weather: DataFrame
    dim_time: DataFrame
    fact_forecast: DataFrame

    @classmethod
    def published(cls, lake: Lake) -> Star:
        """Read the latest fact table with the dimension versions it was published against.

        This keeps the keys consistent, even during a refresh or after an interrupted one.
        """
        latest = lake.gold("fact_forecast").version()
        versions = {
            **latest.properties[DIMENSION_VERSIONS],
            "fact_forecast": latest.number,
        }
        return cls(
            **{name: lake.gold(name).read(versions.get(name)) for name in GOLD_TABLES}
        )

    @classmethod
    def exported(cls, lake: Lake) -> Star:
        """Read the current plain Parquet export."""
        folder = lake.export(STAR_EXPORT)
        readers = {
            name: lake.spark.read.schema(schema) for name, schema in GOLD_TABLES.items()
        }
        return cls(
            **{
                name: read.parquet((folder / name).uri)
                for name, read in readers.items()
            }
        )

    @classmethod
    def numbered(
        cls, forecasts_df: DataFrame, profiles_df: DataFrame | None = None
    ) -> Star:
        """Build the star schema with sequential surrogate keys, as used for publishing.

        The forecasts are scanned three times, so they should be stored or staged. The output
        columns, including ``fact_id``, depend on the columns that the forecasts supply.
        """
        location_df, time_df = run_concurrently(
            forecasts_df.sparkSession,
            lambda: dimensions.build_location_dimension(forecasts_df, profiles_df),
            lambda: dimensions.build_time_dimension(forecasts_df),
        )
        return cls.around(forecasts_df, location_df, time_df)

    @classmethod
    def natural(
        cls, forecasts_df: DataFrame, profiles_df: DataFrame | None = None
    ) -> Star:
        """Like ``numbered``, but use the village code and local time as natural keys.

        This avoids two sorts and a fact table join, and gives the same result for any query that
        does not output ids.
        """
        location_df, time_df = run_concurrently(
            forecasts_df.sparkSession,
            lambda: stage(
                dimensions.build_natural_key_location_dimension(
                    forecasts_df, profiles_df
                ),
                "villages",
            ),
            lambda: stage(
                dimensions.build_natural_key_time_dimension(forecasts_df), "times"
            ),
        )
        return cls.around(forecasts_df, location_df, time_df, natural_ids=True)

    @classmethod
    def around(
        cls,
        forecasts_df: DataFrame,
        location_df: DataFrame,
        time_df: DataFrame,
        natural_ids: bool = False,
    ) -> Star:
        """Lazily build the star schema from forecasts and existing location and time dimensions."""
        weather_df = dimensions.build_weather_dimension(forecasts_df.sparkSession)
        fact_df = build_fact_table(
            forecasts_df, None if natural_ids else location_df, weather_df, time_df
        )
        return cls(location_df, weather_df, time_df, fact_df)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables by name, dimensions first."""
        return {name: getattr(self, name) for name in GOLD_TABLES}

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add dimension columns to raw or aggregated facts, joining only the dimensions needed."""
        missing_cols = set(columns) - set(df.columns)
        for join_key, dim_df in (
            ("cuaca_id", broadcast(self.dim_weather)),
            ("waktu_id", self.dim_time),
            ("wilayah_id", self.dim_location),
        ):
            dim_cols = [name for name in dim_df.columns if name in missing_cols]
            if dim_cols:
                df = df.join(dim_df.select(join_key, *dim_cols), join_key)
        return df

    def facts_with(self, *columns: str) -> DataFrame:
        """Return the fact table enriched with the given dimension columns."""
        return self.describe(self.fact_forecast, *columns)
