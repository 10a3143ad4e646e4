"""Spatial outlier detection and clustering of village forecasts with the same timestamp."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    rint,
    sequence,
    struct,
    when,
)

from rainshed.operators.combine import skew_join
from rainshed.operators.components import connected_components
from rainshed.operators.proximity import find_labels_by_rank, sites_within
from rainshed.schemas import SLOT_KEY
from rainshed.silver.matching import NEAR_DEGREES
from rainshed.storage.scratch import stage
from rainshed.weather import is_thunderstorm


def find_temperature_outliers(
    forecasts: DataFrame,
    radius: float = NEAR_DEGREES,
    tolerance: float = 8.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find slots whose temperature is more than ``tolerance`` from their neighbours' exact median.

    An outlier must differ by that much from at least half of its neighbours. Candidates are first
    pruned with a histogram of whole-degree buckets, which stays small regardless of the number of
    neighbours. Medians are computed only for the remaining candidates.
    """
    slots = stage(
        forecasts.select(*SLOT_KEY, "t", "lat", "lon").dropna(), "located-slots"
    )
    t = col("t")
    bucket = col("label")
    join_keys = ["datetime"]
    may_exceed_tolerance = (bucket + 1 - t >= tolerance) | (t - bucket >= tolerance)
    deviating_count = when(may_exceed_tolerance, col("sites"))
    candidates = (
        sites_within(slots, slots.withColumn("label", floor(t)), radius, join_keys)
        .groupBy(*slots.columns)
        .agg(F.sum("sites").alias("in_range"), F.sum(deviating_count).alias("far"))
        .filter((col("in_range") > min_neighbours) & expr("2 * far >= in_range - 1"))
    )

    # The ranking includes the slot itself, so a median rank shifts by one if the slot precedes it.
    median_ranks = [expr("in_range DIV 2"), expr("(in_range + 1) DIV 2")]
    ranks = sequence(median_ranks[0], median_ranks[1] + 1)
    probes = candidates.drop("far").withColumn("rank", explode(ranks))
    ranked = find_labels_by_rank(
        probes, slots.withColumnRenamed("t", "label"), radius, join_keys
    )

    def get_neighbour_temperature(rank: Column) -> Column:
        current_value, next_value = (
            F.max(when(col("rank") == rank + offset, col("label"))) for offset in (0, 1)
        )
        return when(current_value < t, current_value).otherwise(next_value)

    lower, upper = map(get_neighbour_temperature, median_ranks)
    return (
        ranked.groupBy(*SLOT_KEY, "t", "in_range")
        .agg(((lower + upper) / 2).alias("median_t"))
        .filter(F.abs(t - col("median_t")) > tolerance)
        .selectExpr(*SLOT_KEY, "t", "median_t", "in_range - 1 AS neighbours")
    )


def cluster_thunderstorms(
    forecasts: DataFrame, radius: float = NEAR_DEGREES
) -> DataFrame:
    """Cluster thunderstorm slots into connected components, linking slots within ``radius``.

    Graph nodes are grid cells small enough that all slots in a cell are connected. Each cell has a
    bounded number of neighbours, so dense areas add no extra edges.
    """
    cell_size = 2.0 ** math.floor(math.log2(radius / 1.5))
    # A slot without coordinates has no edges, so key it by village code as an isolated node.
    cell = struct(
        "datetime",
        (rint(col("lat") / cell_size) + 0.0).alias("y"),
        (rint(col("lon") / cell_size) + 0.0).alias("x"),
        expr("if(lat IS NULL OR lon IS NULL, adm4, NULL) AS alone"),
    )
    storms = forecasts.filter(is_thunderstorm(col("weather")))
    storms = stage(storms.select(*SLOT_KEY, "lat", "lon", cell.alias("node")), "storms")

    points = storms.drop("adm4").dropna()
    sites = points.withColumnRenamed("node", "label")
    edges = sites_within(points.distinct(), sites, radius, by=["datetime"])
    components = connected_components(edges.selectExpr("node AS a", "label AS b"))

    members = storms.join(components, "node", "left")
    members = stage(
        members.select(*SLOT_KEY, coalesce("component", "node").alias("area")), "areas"
    )
    clusters = members.groupBy("area").agg(
        F.min("adm4").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, ["area"]).select(
        "datetime", "adm4", *clusters.columns[1:]
    )
