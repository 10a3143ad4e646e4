"""Queries for the dashboard's filters, summary cards, table and map."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    lit,
    when,
)

from rainshed.analytics.filters import FactFilter, apply_filters
from rainshed.analytics.totals import fact_aggregates, mean, aggregate_by_village
from rainshed.functions.literals import literal_table
from rainshed.functions.numbers import percent, round_half_up
from rainshed.gold.star import Star
from rainshed.operators.combine import union_all
from rainshed.operators.dedup import top_per_key
from rainshed.weather import score_to_risk_level, risk_level_to_score

GROUPINGS = ("kabupaten", "kecamatan", "nama_desa", "deskripsi", "kategori_risiko")
TABLE_ROWS = 100


def filter_choices(star: Star) -> DataFrame:
    """Return the regency, condition and date filter options, reading only the dimension tables."""
    facets = {
        "kabupaten": star.dim_location,
        "deskripsi": star.dim_weather,
        "tanggal": star.dim_time,
    }
    choices = union_all(
        dimension.select(lit(name).alias("facet"), col(name).alias("facet_value"))
        for name, dimension in facets.items()
    )
    return choices.distinct().orderBy("facet", asc_nulls_last("facet_value"))


def get_temperature_bounds(star: Star) -> DataFrame:
    """Return one row with the temperature filter's minimum (``lo``) and maximum (``hi``)."""
    return star.fact_forecast.agg(F.min("suhu").alias("lo"), F.max("suhu").alias("hi"))


def build_summary_cards(star: Star, filters: Mapping[str, FactFilter]) -> DataFrame:
    """Return fact and village counts, mean temperature and risky percentage per named filter."""
    facts = apply_filters(star, filters, "kategori_risiko")
    by_village = aggregate_by_village(facts, "filter_name")
    # Zero-count placeholder rows keep filters that match no facts in the result.
    placeholders = literal_table(
        facts.sparkSession, filter_name=list(filters), facts=[0] * len(filters)
    )
    return (
        by_village.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("filter_name")
        .agg(
            F.sum("facts").alias("total_prakiraan"),
            count("wilayah_id").alias("total_wilayah"),
            mean("suhu", 1).alias("rata_suhu"),
            round_half_up(percent(F.sum("risky_facts"), F.sum("facts")), 1).alias(
                "persen_risiko_tinggi"
            ),
        )
    )


def get_top_groups(
    star: Star,
    fact_filter: FactFilter,
    groupings: Sequence[str],
    limit: int = TABLE_ROWS,
) -> DataFrame:
    """Return the top groups by fact count per grouping. Unknown groupings fall back to regency."""
    group_cols = list(
        dict.fromkeys(name if name in GROUPINGS else "kabupaten" for name in groupings)
    )
    weather_keys = (
        ["cuaca_id"] if set(group_cols) & set(star.dim_weather.columns) else []
    )
    totals = star.describe(
        aggregate_by_village(fact_filter.apply(star), *weather_keys), *group_cols
    )
    groups = (
        totals.unpivot(totals.drop(*group_cols).columns, group_cols, "group_by", "grup")
        .groupBy("group_by", "grup")
        .agg(
            F.sum("facts").alias("jumlah_prakiraan"),
            count_distinct("wilayah_id").alias("jumlah_wilayah"),
            mean("suhu", 2).alias("rata_suhu"),
            mean("kelembaban", 1).alias("rata_kelembaban"),
            mean("kecepatan_angin", 2).alias("rata_angin"),
        )
    )
    order = [desc("jumlah_prakiraan"), asc_nulls_last("grup")]
    top_groups = top_per_key(groups, ["group_by"], order, limit, "position")
    return top_groups.orderBy("group_by", "position").drop("position")


def build_map_points(star: Star, fact_filter: FactFilter) -> DataFrame:
    """Return each village that has a latitude and matching facts, with its highest risk level."""
    display_cols = ["nama_desa", "kecamatan", "kabupaten", "lat", "lon"]
    facts = star.describe(fact_filter.apply(star), "kategori_risiko")
    village_risk = facts.groupBy("wilayah_id").agg(
        count("*").alias("jumlah_prakiraan"),
        F.max(risk_level_to_score(col("kategori_risiko"))).alias("skor_maks"),
    )
    peak_level = score_to_risk_level(col("skor_maks")).alias("risiko_tertinggi")
    points = star.describe(village_risk, *display_cols).filter("lat IS NOT NULL")
    return points.select(
        "wilayah_id", *display_cols, "jumlah_prakiraan", "skor_maks", peak_level
    )


def build_summary_cube(star: Star) -> DataFrame:
    """Cube fact count, exact village count and mean temperature by regency, risk level and date.

    Risk level and date are cubed within each village first. This leaves one row per village and
    cell, so a plain row count gives the distinct village count.
    """
    facts = star.facts_with("kategori_risiko", "tanggal")
    risk_col, date_col = "kategori_risiko", "tanggal"
    grouping_sets = [
        ["wilayah_id", *cols]
        for cols in ([risk_col, date_col], [risk_col], [date_col], [])
    ]
    by_village = facts.groupingSets(
        grouping_sets, "wilayah_id", risk_col, date_col
    ).agg(
        (grouping(risk_col) == 0).alias("by_risk"),
        (grouping(date_col) == 0).alias("by_date"),
        *fact_aggregates(facts),
    )
    return (
        star.describe(by_village, "kabupaten")
        .withColumn("by_regency", explode(array(lit(True), lit(False))))
        .withColumn("kabupaten", when(col("by_regency"), col("kabupaten")))
        .groupBy("by_regency", "by_risk", "by_date", "kabupaten", risk_col, date_col)
        .agg(
            F.sum("facts").alias("facts"),
            count("*").alias("villages"),
            mean("suhu").alias("mean_suhu"),
        )
    )


@dataclass(frozen=True)
class InitialView:
    """Data for the dashboard's initial load."""

    choices: DataFrame
    regencies: DataFrame


def build_initial_view(star: Star) -> InitialView:
    """Build the filter options and the regency table, with bounds and card metrics on every row.

    The temperature filter defaults to its full range, which excludes facts with a null temperature.
    """
    bounds = get_temperature_bounds(star).first()
    default_filter = FactFilter(
        min_temperature=bounds.lo or 0.0, max_temperature=bounds.hi or 0.0
    )
    cards = build_summary_cards(star, {"opening": default_filter}).first()
    regencies = get_top_groups(star, default_filter, ["kabupaten"]).select(
        col("grup").alias("kabupaten"),
        "jumlah_prakiraan",
        "jumlah_wilayah",
        "rata_suhu",
        lit(bounds.lo).cast("double").alias("lo"),
        lit(bounds.hi).cast("double").alias("hi"),
        lit(cards.total_prakiraan).cast("bigint").alias("total_prakiraan"),
        lit(cards.total_wilayah).cast("bigint").alias("total_wilayah"),
        lit(cards.persen_risiko_tinggi).cast("double").alias("persen_risiko_tinggi"),
    )
    return InitialView(filter_choices(star), regencies)
