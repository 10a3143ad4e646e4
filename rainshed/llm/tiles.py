"""Tiled similarity verification of LSH candidate pairs, without materializing the pairs as rows.

Each bucket is split into a grid of tiles. Its indexed vectors (``residents``) are hashed to rows,
and its query vectors (``visitors``, which include the indexed ones) to columns. Each tile is
verified with one matrix multiplication. A pair is counted only in the first tile where it collides,
which each tile determines locally from the hash keys stored with the vectors.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rainshed.llm.cross_polytope import normalize_rows
from rainshed.llm.words import to_numpy_views
from rainshed.operators.combine import skew_join


def compute_similarity_links(
    bucket_probes: DataFrame,
    indexed: DataFrame,
    clusters: DataFrame,
    threshold: float,
    side: int,
) -> DataFrame:
    """Return one row per tile and linked node ``a``, summarizing its matches in that tile.

    ``links`` is the number of matching rows, and ``b`` is the lowest node connected to ``a``.
    ``bucket_probes`` lists the ``bucket`` and ``table`` of each probe by a ``node``, with
    ``at_home`` marking its home bucket. Pairs within one of the ``clusters`` are excluded.
    """
    probes = bucket_probes.drop("residents").join(
        clusters.select("node", "crowd"), "node", "left"
    )
    with_grids = skew_join(probes, _grids(probes, side), ["bucket"]).join(
        indexed, "node"
    )

    rows = col("rows")
    columns = col("columns")
    tile = col("tile")
    row, column = (pmod(xxhash64("node", lit(n)), col(n)) for n in ("rows", "columns"))
    in_main = (col("crowd") == col("main")).eqNullSafe(True)
    is_indexed = col("at_home") & (in_main == col("main_hosts"))
    is_query = ~(in_main & col("main_hosts"))
    tiles = array_union(
        when(is_indexed, sequence(row * columns, (row + 1) * columns - 1)).otherwise(
            array()
        ),
        when(is_query, sequence(column, rows * columns - 1, columns)).otherwise(
            array()
        ),
    )
    member = struct(
        *("node", "copies", "vector", "keys"),
        coalesce("crowd", "node").alias("crowd"),
        (is_indexed & (expr("tile DIV columns") == row)).alias("resident"),
        (is_query & (tile % columns == column)).alias("visitor"),
    )
    return (
        with_grids.withColumn("tile", explode(tiles))
        .groupBy("space", "bucket", "main_hosts", "tile", "table", "probes")
        .agg(collect_list(member).alias("members"))
        .select("table", "probes", "members")
        .mapInArrow(
            partial(_verify_tiles, threshold=threshold),
            "a bigint, b bigint, links bigint",
        )
    )


def _grids(probes: DataFrame, side: int) -> DataFrame:
    """Size up to two grids per bucket, covering all pairs except those within its ``main`` cluster.

    The main cluster is the bucket's largest. One grid compares its indexed vectors with queries
    from outside it, and the other compares the remaining indexed vectors with all queries.
    """
    cluster_counts = probes.groupBy("bucket", "crowd").agg(
        count("*").alias("visitors"), count_if("at_home").alias("residents")
    )
    largest = F.max(when(isnotnull("crowd"), struct("visitors", "residents", "crowd")))
    buckets = cluster_counts.groupBy("bucket").agg(
        largest.alias("main"),
        *(F.sum(name).alias(name) for name in ("visitors", "residents")),
    )
    is_main_grid = col("main_hosts")
    main_indexed = zeroifnull("main.residents")
    main_queries = zeroifnull("main.visitors")
    num_indexed = when(is_main_grid, main_indexed).otherwise(
        col("residents") - main_indexed
    )
    num_queries = col("visitors") - when(is_main_grid, main_queries).otherwise(0)
    return (
        buckets.withColumn("main_hosts", explode(lit([False, True])))
        .filter((num_indexed > 0) & (num_queries > 0))
        .select(
            "bucket",
            "main_hosts",
            ceil(num_indexed / side).alias("rows"),
            ceil(num_queries / side).alias("columns"),
            col("main.crowd").alias("main"),
        )
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = (
            batch["members"].flatten(),
            batch["members"].offsets.to_numpy(),
        )
        nodes, copies, clusters, is_indexed, is_query = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "copies", "crowd", "resident", "visitor")
        )
        vectors = to_numpy_views(members.field("vector"))
        keys = to_numpy_views(members.field("keys"))
        tile_bounds = pairwise((offsets - offsets[0]).tolist())
        summaries = []
        for (start, end), table, probes in zip(
            tile_bounds, batch["table"], batch["probes"]
        ):
            tile = slice(start, end)
            matches, queries = _find_similar_pairs(
                vectors[tile], is_indexed[tile], is_query[tile], threshold
            )
            cross_cluster = clusters[tile][matches] != clusters[tile][queries]
            matches = matches[cross_cluster]
            queries = queries[cross_cluster]
            if len(matches):
                keys_by_table = np.stack(keys[tile]).reshape(
                    end - start, -1, probes.as_py()
                )
                keys_so_far = keys_by_table[:, : table.as_py() + 1]
                matches, queries = _deduplicate_pairs(
                    matches, queries, nodes[tile], keys_so_far
                )
            if len(matches):
                summaries.append(
                    _summarize_links(matches, queries, nodes[tile], copies[tile])
                )
        if summaries:
            yield pa.record_batch(list(np.hstack(summaries)), ["a", "b", "links"])


def _find_similar_pairs(
    vectors: list[np.ndarray],
    is_indexed: np.ndarray,
    is_query: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    normalized = normalize_rows(np.stack(vectors))
    rows, columns = np.nonzero(
        normalized[is_indexed] @ normalized[is_query].T >= threshold
    )
    return np.flatnonzero(is_indexed)[rows], np.flatnonzero(is_query)[columns]


def _deduplicate_pairs(
    matches: np.ndarray, queries: np.ndarray, nodes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs already covered by an earlier table or by the lower node's home bucket."""
    for table in range(keys.shape[1]):
        probes_home = (keys[:, None, table, :] == keys[None, :, table, :1]).any(axis=2)
        if table < keys.shape[1] - 1:
            is_duplicate = probes_home[queries, matches] | probes_home[matches, queries]
        else:
            is_duplicate = probes_home[matches, queries] & (
                nodes[queries] < nodes[matches]
            )
        matches = matches[~is_duplicate]
        queries = queries[~is_duplicate]
        if not len(matches):
            break
    return matches, queries


def _summarize_links(
    matches: np.ndarray, queries: np.ndarray, nodes: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    src = np.concatenate([matches, queries])
    dst = np.concatenate([queries, matches])
    links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    labels = nodes.copy()
    while (labels[matches] != labels[queries]).any():
        np.minimum.at(labels, src, labels[dst])
    return np.stack([nodes, labels, links])[:, links > 0]
