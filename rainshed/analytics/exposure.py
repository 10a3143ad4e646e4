"""Population and village exposure to risky weather by day, administrative area and grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
)

from rainshed.analytics.totals import filter_risky_facts, aggregate_by_village
from rainshed.functions.literals import collection_literal
from rainshed.functions.text import is_village_code
from rainshed.gold.star import Star
from rainshed.operators.dedup import top_per_key
from rainshed.operators.numbering import rank_descending
from rainshed.storage.scratch import stage
from rainshed.weather import is_risky, risk_score


def daily_population_exposure(star: Star) -> DataFrame:
    """Count distinct at-risk villages and sum their population per regency and local day."""
    village_days = aggregate_by_village(
        star.facts_with("kategori_risiko", "tanggal"), "tanggal"
    )
    return (
        star.describe(village_days, "kabupaten", "populasi")
        .withColumns(
            {"risky": col("risky_facts") > 0, "people": greatest("populasi", lit(0))}
        )
        .groupBy("kabupaten", "tanggal")
        .agg(
            count("*").alias("villages"),
            count_if("risky").alias("risky_villages"),
            expr("sum(if(risky, people, 0)) AS exposed_people"),
            expr("count_if(risky AND people = 0) AS unknown_villages"),
        )
    )


def village_coverage(star: Star) -> DataFrame:
    """Count villages per regency: in total and with a valid population, area or coordinates."""
    return star.dim_location.groupBy("kabupaten").agg(
        count("*").alias("villages"),
        expr("count_if(populasi > 0) AS with_population"),
        expr("count_if(area_km2 > 0) AS with_area"),
        expr("count(lat, lon) AS with_coordinates"),
    )


def density_priorities(star: Star, top_n: int = 10) -> DataFrame:
    """Return each regency's top villages by risky fact count times population density."""
    totals = aggregate_by_village(filter_risky_facts(star))
    scored = (
        star.describe(totals, "kabupaten", "adm4", "nama_desa", "populasi", "area_km2")
        .filter("populasi > 0 AND area_km2 > 0")
        .withColumn("score", expr("double(risky_facts) * populasi / area_km2"))
    )
    ranked = top_per_key(
        scored, ["kabupaten"], [desc("score"), "adm4"], top_n, "priority"
    )
    return ranked.select(
        "kabupaten", "priority", "adm4", "nama_desa", "risky_facts", "score"
    )


def rollup_risk_by_area(forecasts: DataFrame) -> DataFrame:
    """Roll up risk to all four administrative levels and rank each area within its parent."""
    by_village = forecasts.groupBy("adm4").agg(
        count("*").alias("slots"),
        count_if(is_risky(col("weather"))).alias("risky_slots"),
    )
    areas = (
        by_village.filter(is_village_code(col("adm4")))
        .withColumn("admin_level", expr("explode(sequence(1, 4))"))
        .groupBy(
            "admin_level",
            expr("substring_index(adm4, '.', admin_level) AS area_code"),
            expr(
                "if(admin_level > 1, substring_index(adm4, '.', admin_level - 1), NULL)"
            ).alias("parent_code"),
        )
        .agg(
            F.sum("slots").alias("slots"),
            F.sum("risky_slots").alias("risky_slots"),
            count("*").alias("villages"),
            count_if(col("risky_slots") > 0).alias("risky_villages"),
        )
        .withColumn("risky_share", col("risky_slots") / col("slots"))
    )
    partition_cols = ["admin_level", "parent_code"]
    return rank_descending(
        stage(areas, "areas"), partition_cols, "risky_share", "sibling_rank"
    )


def aggregate_risk_by_grid_cell(
    forecasts: DataFrame, cells_per_degree: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate risk by resolution, grid cell and local day, using each slot's own coordinates."""
    valid_condition = "local_datetime IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    location_days = (
        forecasts.filter(valid_condition)
        .groupBy(
            "adm4", "lat", "lon", col("local_datetime").cast("date").alias("local_date")
        )
        .agg(
            count("*").alias("slots"),
            bool_or(is_risky(col("weather"))).alias("risky"),
            F.max(risk_score(col("weather"))).alias("score"),
        )
    )
    resolution = col("cells_per_degree")
    cell_keys = ["cells_per_degree", "cell_y", "cell_x", "local_date"]
    return (
        location_days.withColumn(
            "cells_per_degree",
            explode(collection_literal(cells_per_degree, "array<int>")),
        )
        .withColumn("cell_y", floor(col("lat") * resolution).cast("int"))
        .withColumn("cell_x", floor(col("lon") * resolution).cast("int"))
        .groupBy(*cell_keys, "adm4")
        .agg(
            F.sum("slots").alias("slots"),
            bool_or("risky").alias("risky"),
            F.max("score").alias("score"),
        )
        .groupBy(*cell_keys)
        .agg(
            F.sum("slots").alias("slots"),
            count("*").alias("villages"),
            count_if("risky").alias("risky_villages"),
            F.max("score").alias("peak_score"),
        )
    )
