"""Jobs that build, publish, export and query the star schema from the slot archive and profiles.

Jobs that write take the lake's ``root`` path and use a temporary lake if it is omitted.
"""

from datetime import UTC, datetime
from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull

from rainshed.gold import dimensions, publish, slowly_changing
from rainshed.gold.facts import (
    FACT_SOURCE_COLUMNS,
    assign_fact_ids,
    find_rejected_forecasts,
)
from rainshed.gold.merge import IncrementalStar
from rainshed.gold.star import Star
from rainshed.gold.statements import run_statement_file
from rainshed.plans.inputs import ALL_STAR_COLUMNS, Inputs
from rainshed.schemas import PLACE_FIELDS
from rainshed.session import run_concurrently
from rainshed.storage.lake import Lake
from rainshed.storage.scratch import stage

SECOND_LOAD_FROM = datetime(2026, 1, 1, tzinfo=UTC)

_WIDE_COLUMNS = (
    *("fact_id", "adm4", "nama_desa", "kecamatan", "kabupaten", "provinsi"),
    *(
        "lat",
        "lon",
        "populasi",
        "area_km2",
        "kode_cuaca",
        "deskripsi",
        "kategori_risiko",
    ),
    *(
        "datetime",
        "tanggal",
        "jam",
        "hari",
        "suhu",
        "kelembaban",
        "kecepatan_angin",
        "arah_angin",
    ),
)


def dim_weather_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the weather dimension and return it with the slot count for each weather code."""
    dim_weather = dimensions.build_weather_dimension(spark)
    published = publish.publish_table(Lake.at(spark, root), "dim_weather", dim_weather)
    slot_counts = Inputs(spark, data_dir).forecasts().groupBy("weather").count()
    joined = published.join(slot_counts, expr("bigint(kode_cuaca) = weather"), "left")
    return joined.select(*published.columns, zeroifnull("count").alias("slots"))


def dim_time_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and publish the time dimension from the local times of the Silver forecasts."""
    dim_time = dimensions.build_time_dimension(Inputs(spark, data_dir).forecasts())
    return publish.publish_table(Lake.at(spark, root), "dim_time", dim_time)


def dim_location_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and publish the location dimension, with population and area from matched profiles."""
    inputs = Inputs(spark, data_dir)
    earliest_slots = inputs.earliest_slots().select(*PLACE_FIELDS, "datetime")
    silver_dfs = run_concurrently(
        spark,
        lambda: stage(earliest_slots, "earliest-slots"),
        lambda: stage(inputs.linked_profiles(), "profiles"),
    )
    return publish.publish_locations(
        Lake.at(spark, root), dimensions.build_location_dimension(*silver_dfs)
    )


def fact_forecast_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and publish the fact table, with foreign keys for location, weather and time."""
    forecasts = assign_fact_ids(
        Inputs(spark, data_dir).forecasts().select(*FACT_SOURCE_COLUMNS)
    )
    facts = Star.numbered(forecasts).fact_forecast
    return publish.publish_facts(Lake.at(spark, root), facts, forecasts)


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows rejected by the fact load, with the dimension lookup that failed."""
    return find_rejected_forecasts(Inputs(spark, data_dir).forecasts())


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to the location, weather and time dimensions as one denormalized table."""
    star = Inputs(spark, data_dir).star(
        ALL_STAR_COLUMNS, with_profiles=True, fact_ids=True
    )
    return star.facts_with(*_WIDE_COLUMNS).select(*_WIDE_COLUMNS)


def gold_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish Gold, export it as ZSTD Parquet for the dashboard and report row counts and sizes."""
    lake = build_published_lake(spark, data_dir, root)
    publish.export_star(lake)
    return publish.describe_export(lake)


def sql_over_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the star schema and run a SQL file that summarizes it by day and risk level."""
    star = Star.published(build_published_lake(spark, data_dir, root))
    with as_file(files("rainshed.analytics") / "daily_risk_overview.sql") as sql_path:
        return run_statement_file(star, f"file://{sql_path}", {"min_population": 0})


def dim_location_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load villages received before the cutoff, then upsert the rest, preserving surrogate keys."""
    lake = Lake.at(spark, root)
    archive = Inputs(spark, data_dir).table("forecast_slots")
    is_second_load = col("received_at") >= second_load_from
    slowly_changing.upsert_villages(lake, archive.filter(~is_second_load))
    return slowly_changing.upsert_villages(lake, archive.filter(is_second_load))


def fact_forecast_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load the star schema from slots received before the cutoff, then merge in the rest.

    Existing surrogate keys are preserved.
    """
    star = IncrementalStar(Lake.at(spark, root))
    archive = Inputs(spark, data_dir).table("forecast_slots")
    is_second_load = col("received_at") >= second_load_from
    star.merge(archive.filter(~is_second_load))
    return star.merge(archive.filter(is_second_load)).facts


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each village's name and coordinate history as SCD Type 2 validity intervals."""
    return slowly_changing.build_village_history(
        Inputs(spark, data_dir).table("forecast_slots")
    )


def build_published_lake(spark: SparkSession, data_dir: str, root: str | None) -> Lake:
    """Build and publish the full star schema from the input tables, and return the lake."""
    lake = Lake.at(spark, root)
    publish.publish_star(lake, Inputs(spark, data_dir).complete_star())
    return lake
