"""Dashboard queries, computed directly from the slot archive.

Filters are passed as parameters and default to the saved presets. Jobs that write take the lake's
``root`` path and use a temporary lake if it is omitted.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from rainshed.analytics import dashboard, exposure
from rainshed.analytics.filters import FactFilter, apply_filters
from rainshed.gold.publish import export_star
from rainshed.plans.gold import build_published_lake
from rainshed.plans.inputs import Inputs
from rainshed.storage.lake import Lake
from rainshed.weather import RISKY_LEVELS

WATCHED_REGENCY = "Tirwalaksa"
WATCHED_DAY = "2025-12-30"

SAVED_SELECTIONS = MappingProxyType(
    {
        "regency": FactFilter(
            regency=WATCHED_REGENCY, risk_levels=RISKY_LEVELS, min_temperature=0
        ),
        "day": FactFilter(date=WATCHED_DAY, condition="Cerah Berawan", risk_levels=[]),
        "cool": FactFilter(regency="", min_temperature=18, max_temperature=20),
    }
)
SAVED_CARDS = MappingProxyType(
    {
        "all": FactFilter(),
        "regency": FactFilter(regency=WATCHED_REGENCY),
        "warm_day": FactFilter(date=WATCHED_DAY, min_temperature=28),
        "none": FactFilter(min_temperature=60),
    }
)
SAVED_TABLE = FactFilter(
    risk_levels=["Sedang", *RISKY_LEVELS], min_temperature=20, max_temperature=35
)
SAVED_MAP = FactFilter(date=WATCHED_DAY)


def dashboard_first_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the dashboard's initial view from the Gold export and persist its filter options."""
    lake = build_published_lake(spark, data_dir, root)
    view = dashboard.build_initial_view(export_star(lake))
    lake.mart("filter_choices").overwrite(view.choices)
    return view.regencies


def dashboard_cube(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize the summary KPIs for every combination of regency, risk level and date."""
    table = Lake.at(spark, root).mart("summary_cube")
    table.overwrite(
        dashboard.build_summary_cube(Inputs(spark, data_dir).star(["kotkab", "t"]))
    )
    return table.read()


def dynamic_filter(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, FactFilter] = SAVED_SELECTIONS,
) -> DataFrame:
    """Return the facts matching each named filter, including the filterable columns."""
    star = Inputs(spark, data_dir).star(["kotkab", "t"], fact_ids=True)
    columns = [
        "adm4",
        "datetime",
        "kabupaten",
        "kategori_risiko",
        "deskripsi",
        "suhu",
        "tanggal",
    ]
    facts = apply_filters(star, filters, *columns).select(
        "filter_name", "fact_id", *columns
    )
    return facts.withColumnRenamed("datetime", "local_datetime")


def explore_by_dimension(
    spark: SparkSession,
    data_dir: str,
    fact_filter: FactFilter = SAVED_TABLE,
    groupings: Sequence[str] = dashboard.GROUPINGS,
) -> DataFrame:
    """Return the 100 largest groups of filtered facts per grouping, for the explore table."""
    star = Inputs(spark, data_dir).star(
        ["kotkab", "kecamatan", "desa", "t", "hu", "ws"]
    )
    return dashboard.get_top_groups(star, fact_filter, groupings)


def summary_kpis(
    spark: SparkSession, data_dir: str, filters: Mapping[str, FactFilter] = SAVED_CARDS
) -> DataFrame:
    """Compute forecast and village counts, mean temperature and at-risk share per named filter."""
    return dashboard.build_summary_cards(
        Inputs(spark, data_dir).star(["kotkab", "t"]), filters
    )


def peak_risk_points(
    spark: SparkSession, data_dir: str, fact_filter: FactFilter = SAVED_MAP
) -> DataFrame:
    """Return one map point per village, with the highest risk level among its filtered facts."""
    columns = ["desa", "kecamatan", "kotkab", "lat", "lon", "t"]
    star = Inputs(spark, data_dir).star(columns, dimension_ids=True)
    return dashboard.build_map_points(star, fact_filter)


def risk_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate village risk by grid cell at three zoom levels, for maps with too many points."""
    return exposure.aggregate_risk_by_grid_cell(Inputs(spark, data_dir).forecasts())


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the regency, condition and date filters."""
    return dashboard.filter_choices(Inputs(spark, data_dir).unbuilt_star())


def measure_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum temperature in the fact table, for the range filter."""
    return dashboard.get_temperature_bounds(Inputs(spark, data_dir).unbuilt_star())
