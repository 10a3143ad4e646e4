"""Containment queries, cycle detection and rollups on the knowledge base's location hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rainshed.bronze.extract import (
    Territory,
    get_claims,
    build_parent_edges,
    village_types,
)
from rainshed.functions.numbers import parse_whole
from rainshed.operators.combine import skew_join
from rainshed.operators.hierarchy import (
    compute_depths,
    find_cycle_members,
    sum_descendants,
)


def find_territory_entities(statements: DataFrame, territory: Territory) -> DataFrame:
    """Return each entity in the territory with its depth, traversal parent and village flag."""
    villages = _get_village_nodes(statements, territory).withColumn(
        "is_village", lit(True)
    )
    entities = compute_depths(build_parent_edges(statements), territory.root).join(
        villages, "node", "left"
    )
    return entities.fillna({"is_village": False}).withColumnRenamed("node", "entity_id")


def find_cyclic_entities(statements: DataFrame) -> DataFrame:
    """Return each entity in a containment cycle with its component's lowest id and size."""
    members = find_cycle_members(build_parent_edges(statements))
    components = members.groupBy("loop").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        skew_join(members, components, ["loop"])
        .drop("loop")
        .withColumnRenamed("node", "entity_id")
    )


def rollup_population(statements: DataFrame, territory: Territory) -> DataFrame:
    """Count descendant villages per ancestor and sum each village's maximum positive population."""
    populations = (
        get_claims(statements, "population")
        .groupBy(col("entity_id").alias("node"))
        .agg(F.max(parse_whole(col("claim"))).alias("highest"))
    )
    village_measures = (
        _get_village_nodes(statements, territory)
        .join(populations, "node", "left")
        .selectExpr(
            "node",
            "if(highest > 0, 1L, 0L) AS with_population",
            "greatest(highest, 0) AS people",
        )
    )
    return sum_descendants(build_parent_edges(statements), village_measures).selectExpr(
        "node AS ancestor_id",
        "descendants AS villages",
        "with_population",
        "nullif(people, 0) AS population",
    )


def _get_village_nodes(statements: DataFrame, territory: Territory) -> DataFrame:
    return (
        village_types(statements, territory).selectExpr("entity_id AS node").distinct()
    )
