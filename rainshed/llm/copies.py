"""Collapse duplicate rows into graph nodes, then join connected components back to the rows.

Input rows have an ``id``, a unique ``row`` number, a ``content`` hash that breaks ties on id, and a
``digest`` shared by identical rows. A null digest marks a row that is excluded from matching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct

from rainshed.operators.combine import skew_join


def build_distinct_nodes(df: DataFrame) -> DataFrame:
    """Aggregate by ``digest``: count of ``copies``, ``first`` row, and its number as ``node``."""
    by_digest = df.filter("digest IS NOT NULL").groupBy("digest")
    nodes_df = by_digest.agg(
        F.min(_dedup_sort_key()).alias("first"), count("*").alias("copies")
    )
    return nodes_df.withColumn("node", col("first.row"))


def with_components(
    df: DataFrame, nodes_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Add the node columns, ``component_id``, ``component_size`` and the ``leads`` flag.

    ``components_df`` maps each linked ``node`` to a ``component``. A component's id is the smallest
    of its rows' ids, and null only if all of them are. ``leads`` marks its single canonical row.
    """
    labelled_df = nodes_df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    canonical_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("component_size")
    )
    node_components_df = skew_join(
        labelled_df.drop("first"), canonical_df, ["component"]
    )
    matched_df = skew_join(
        df.filter("digest IS NOT NULL"), node_components_df, ["digest"]
    )
    combined_df = matched_df.unionByName(
        df.filter("digest IS NULL"), allowMissingColumns=True
    )
    canonical_key = coalesce("leader", _dedup_sort_key())
    return combined_df.withColumns(
        {
            "component_id": canonical_key["id"],
            "component_size": coalesce("component_size", lit(1)),
            "leads": canonical_key["row"] == col("row"),
        }
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("id").alias("no_id"), "id", "content", "row")
