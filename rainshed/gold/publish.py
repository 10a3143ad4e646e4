"""Publish the Gold tables to the catalog and export them for the dashboard."""

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from rainshed.gold.star import DIMENSION_VERSIONS, STAR_EXPORT, Star
from rainshed.operators.combine import union_all
from rainshed.schemas import GOLD_TABLES
from rainshed.session import run_concurrently
from rainshed.storage.catalog import register_table
from rainshed.storage.lake import Lake
from rainshed.storage.versioned import empty_dataframe

log = logging.getLogger(__name__)


def publish_table(
    lake: Lake, name: str, rows: DataFrame, **properties: Any
) -> DataFrame:
    """Write a new version of a Gold table, register it in the catalog, and return its rows."""
    table, schema = lake.gold(name), GOLD_TABLES[name]
    if name == "fact_forecast":
        dim_versions = {
            dim: lake.gold(dim).versions() for dim in GOLD_TABLES if dim != name
        }
        properties[DIMENSION_VERSIONS] = {
            dim: v[-1] for dim, v in dim_versions.items() if v
        }
    version = table.overwrite(rows.select(*schema.names).to(schema), **properties)
    register_latest(lake, name)
    log.info("Published %s: %d rows in version %d", name, version.rows, version.number)
    return table.read(version.number)


def register_latest(lake: Lake, name: str) -> None:
    """Create or replace the catalog entry so that it points to the table's latest version."""
    table = lake.gold(name)
    (folder,) = table.version().folders
    register_table(name, table.location / folder, GOLD_TABLES[name])


def publish_locations(lake: Lake, rows: DataFrame, **properties: Any) -> DataFrame:
    """Publish the village dimension and log its population and coordinate coverage."""
    coverage = Observation()
    observed_df = rows.observe(
        coverage,
        count("populasi").alias("with_population"),
        expr("count(lat, lon) AS with_coordinates"),
    )
    published_df = publish_table(lake, "dim_location", observed_df, **properties)
    log.info("Village coverage: %s", coverage.get)
    return published_df


def publish_facts(
    lake: Lake, rows: DataFrame, forecasts_df: DataFrame, **properties: Any
) -> DataFrame:
    """Publish the fact table and log how many source forecasts were dropped."""
    published_df, forecast_count = run_concurrently(
        lake.spark,
        lambda: publish_table(lake, "fact_forecast", rows, **properties),
        forecasts_df.count,
    )
    dropped_count = forecast_count - lake.gold("fact_forecast").version().rows
    log.info("%d forecasts missed a dimension and gave no fact", dropped_count)
    return published_df


def publish_star(lake: Lake, star: Star) -> Star:
    """Publish the three dimensions concurrently, then the fact table."""
    *dim_jobs, fact_job = [
        partial(publish_table, lake, *item) for item in star.tables().items()
    ]
    return Star(*run_concurrently(lake.spark, *dim_jobs), fact_job())


def create_gold_tables(lake: Lake) -> None:
    """Create missing Gold tables as empty typed tables, and register all four in the catalog."""

    def ensure_table(name: str) -> None:
        if lake.gold(name).exists():
            register_latest(lake, name)
        else:
            publish_table(lake, name, empty_dataframe(lake.spark, GOLD_TABLES[name]))

    run_concurrently(lake.spark, *[partial(ensure_table, name) for name in GOLD_TABLES])


def export_star(lake: Lake) -> Star:
    """Replace the export with the published tables as ZSTD Parquet, and register temp views.

    The four tables are swapped atomically, so a reader never joins new facts to old dimensions.
    """
    with lake.next_export(STAR_EXPORT) as folder:
        write_jobs = [
            partial(df.write.parquet, (folder / name).uri, compression="zstd")
            for name, df in Star.published(lake).tables().items()
        ]
        run_concurrently(lake.spark, *write_jobs)
    exported_star = Star.exported(lake)
    for name, df in exported_star.tables().items():
        df.createOrReplaceTempView(name)
    return exported_star


def describe_export(lake: Lake) -> DataFrame:
    """Read back the export and return each table's row count, column count, max id and size."""
    folder = lake.export(STAR_EXPORT)
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            F.max(df.columns[0]).cast("bigint").alias("max_id"),
            lit((folder / name).size_bytes()).cast("bigint").alias("size_bytes"),
        )
        for name, df in Star.exported(lake).tables().items()
    )
