"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from rainshed.storage.scratch import stage, stage_counting

# Contracting to the lowest node id resolves a clique in one pass and a star in two.
_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges between ``a`` and ``b``.

    A component is identified by one of its nodes. Nodes with no edge to another node are omitted.

    Each pass relabels every node with the lowest-hash node among itself and its neighbors, which
    removes a constant fraction of the nodes. The graph never grows, and the number of passes is
    logarithmic in the size of the largest component, regardless of its diameter. The first passes
    rank by node id instead, which converges much faster for compact components.
    """
    mappings: list[DataFrame] = []
    edges, edge_count = stage_counting(_deduplicate_edges(edges), "edges")
    while edge_count:
        mapping = stage(_min_neighbor_labels(edges, seed=len(mappings)), "contraction")
        mappings.append(mapping)
        relabeled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        contracted = relabeled.selectExpr("new_a AS a", "new_b AS b")
        edges, edge_count = stage_counting(_deduplicate_edges(contracted), "edges")

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_neighbor_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        rank = lit(0) if seed < _ORDERED_PASSES else xxhash64(lit(seed), endpoint)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    endpoints = [rank_endpoint("a"), rank_endpoint("b")]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
