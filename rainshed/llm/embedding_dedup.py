"""Near-duplicate detection on embeddings by cross-polytope hashing and exact verification.

Identical vectors are collapsed into one node. Dense clusters are guaranteed to be cliques, so their
link counts are derived from their size. All other pairs that collide in a bucket are verified in
tiles of bounded size, and candidate pairs are never written out.
"""

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from rainshed.llm.copies import build_distinct_nodes, with_components
from rainshed.llm.cross_polytope import CrossPolytopeHasher, normalize_rows
from rainshed.llm.rows import stage_result, uniform
from rainshed.llm.tiles import compute_similarity_links
from rainshed.llm.words import to_list_array, to_numpy_views
from rainshed.operators.combine import skew_join
from rainshed.operators.components import connected_components
from rainshed.storage.scratch import stage

# Shorter vectors are padded to this many dimensions so that the rotations mix well.
_MIN_WIDTH = 32
_HASH_BATCH_SIZE = 2**16
# Approximate number of vectors sampled to estimate a cluster's centroid.
_CENTRE_VECTORS = 64


@dataclass(frozen=True)
class CosineSimilarityRule:
    """Vectors are linked if their cosine similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. No pair below it is ever linked. ``tile`` is the approximate maximum
    number of vectors per tile side.
    """

    threshold: float = 0.93
    recall: float = 0.995
    probes: int = 8
    tile: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and min(self.probes, self.tile) > 0
        ):
            raise ValueError(
                "Threshold and recall must be in (0, 1), probes and tile positive"
            )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, rule: CosineSimilarityRule | None = None
) -> DataFrame:
    """Return the link count and component for each row of ``vec_id``, ``embedding`` and ``label``.

    The output columns are ``vec_id``, ``n_links`` to other rows, the smallest reachable id as
    ``component_id``, and ``kept``, which is true if the two ids are equal.

    Only vectors of equal label and length are compared. A row has no links if its label is null or
    its vector is null, empty, zero or has a null or non-finite element. Duplicate rows are linked
    to each other, null ids sort last, and empty input returns no rows.
    """
    rule = rule or CosineSimilarityRule()

    def compute() -> DataFrame:
        rows_df = stage(_fingerprint_embeddings(embeddings_df), "vectors")
        nodes_df = stage(build_distinct_nodes(rows_df), "nodes")
        vectors_df = rows_df.join(
            nodes_df.select("node", "copies"), col("row") == col("node")
        )
        hashers = _tune_hashers(rows_df, rule)
        index_df = stage(_with_lsh_keys(vectors_df, hashers), "index")
        collisions_df = stage(_find_bucket_collisions(index_df), "meetings")
        clusters_df = stage(
            _find_dense_clusters(collisions_df, index_df, rule), "crowds"
        )
        cluster_edges_df = clusters_df.selectExpr("node AS a", "crowd AS b", "links")
        tile_edges_df = compute_similarity_links(
            collisions_df, index_df, clusters_df, rule.threshold, rule.tile
        )
        edges_df = stage(tile_edges_df, "links").unionByName(cluster_edges_df)

        degrees_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        components_df = connected_components(edges_df.select("a", "b"))
        labelled_df = with_components(
            rows_df, nodes_df.join(degrees_df, "node", "left"), components_df
        )
        return labelled_df.select(
            col("id").alias("vec_id"),
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            "component_id",
            col("id").eqNullSafe(col("component_id")).alias("kept"),
        )

    return stage_result(embeddings_df.sparkSession, "near-duplicate-vectors", compute)


def _fingerprint_embeddings(embeddings_df: DataFrame) -> DataFrame:
    vector = col("embedding")
    infinity = float("inf")
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = array_contains(vector, infinity).isNotNull()
    is_valid = isnotnull("label") & has_no_nulls & (max_abs > 0) & (max_abs < infinity)
    digest = struct(
        *(xxhash64(lit(salt), "label", vector).alias(salt) for salt in "ab")
    )
    width = greatest(F.pow(lit(2), ceil(log2(size(vector)))), lit(_MIN_WIDTH))
    return embeddings_df.select(
        col("vec_id").alias("id"),
        xxhash64("label", vector).alias("content"),
        monotonically_increasing_id().alias("row"),
        when(is_valid, digest).alias("digest"),
        struct("label", size(vector).alias("length")).alias("space"),
        width.cast("int").alias("width"),
        vector.alias("vector"),
    )


def _tune_hashers(
    df: DataFrame, rule: CosineSimilarityRule
) -> dict[int, CrossPolytopeHasher]:
    """Tune one hasher per padded vector width, sized for the largest ``space`` of that width."""
    space_counts_df = df.filter("digest IS NOT NULL").groupBy("width", "space").count()
    return {
        width: CrossPolytopeHasher.tuned(
            width, num_vectors, rule.threshold, rule.recall, rule.probes, rule.seed
        )
        for width, num_vectors in space_counts_df.groupBy("width")
        .agg(F.max("count"))
        .collect()
    }


def _with_lsh_keys(
    vectors_df: DataFrame, hashers: dict[int, CrossPolytopeHasher]
) -> DataFrame:
    def compute_bucket_keys(batch: pa.Array, widths: pa.Array) -> pa.Array:
        vectors = to_numpy_views(batch)
        keys = {}
        probes = np.zeros(len(batch), np.int32)
        lengths = batch.value_lengths().to_numpy()
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            hasher = hashers[widths[indices[0]].as_py()]
            probes[indices], chunk_size = hasher.probes, max(
                1, _HASH_BATCH_SIZE // hasher.width
            )
            for rows in np.split(indices, range(chunk_size, len(indices), chunk_size)):
                keys.update(
                    zip(
                        rows,
                        hasher.keys(
                            normalize_rows(np.stack([vectors[r] for r in rows]))
                        ),
                    )
                )
        ordered_keys = to_list_array([keys[row] for row in range(len(batch))], np.int64)
        return pa.StructArray.from_arrays(
            [ordered_keys, pa.array(probes)], ["keys", "probes"]
        )

    hashed = arrow_udf(compute_bucket_keys, "keys array<bigint>, probes int")(
        "vector", "width"
    )
    passthrough_cols = ["node", "copies", "space", "vector"]
    return vectors_df.withColumn("hashed", hashed).select(*passthrough_cols, "hashed.*")


def _find_bucket_collisions(index_df: DataFrame) -> DataFrame:
    """Return each node's probes of buckets with multiple probes, at least one of them primary."""
    probes_df = index_df.select(
        "node", "probes", "space", posexplode("keys").alias("place", "key")
    ).select(
        "node",
        xxhash64("space", "key").alias("bucket"),
        expr("place DIV probes").alias("table"),
        (col("place") % col("probes") == 0).alias("at_home"),
    )
    bucket_counts_df = probes_df.groupBy("bucket").agg(
        count_if("at_home").alias("residents"), count("*").alias("visitors")
    )
    shared_buckets_df = bucket_counts_df.filter("residents > 0 AND visitors > 1").drop(
        "visitors"
    )
    return skew_join(probes_df, shared_buckets_df, ["bucket"])


def _find_dense_clusters(
    collisions_df: DataFrame, index_df: DataFrame, rule: CosineSimilarityRule
) -> DataFrame:
    """Return each clustered ``node``, its cluster id ``crowd`` and its intra-cluster ``links``.

    A cluster's id is its lowest node. Vectors within half the threshold angle of a centroid form a
    clique. A dense cluster creates many hot buckets, so its centroid is taken from the largest
    bucket probed by any node that probes them.
    """
    hot_df = collisions_df.filter(col("residents") > rule.tile)
    largest = F.max("known").alias("known")
    by_node = hot_df.withColumn("known", struct("residents", "bucket")).groupBy("node")
    bucket_max_df = (
        hot_df.join(by_node.agg(largest), "node").groupBy("bucket").agg(largest)
    )
    assignments_df = (
        skew_join(hot_df, bucket_max_df, ["bucket"]).groupBy("node").agg(largest)
    )

    is_sampled = col("at_home") & (uniform("node") * col("residents") < _CENTRE_VECTORS)
    samples = collect_list(col("vector").cast("array<double>"))
    total = aggregate(
        samples, samples[0], lambda acc, v: zip_with(acc, v, lambda x, y: x + y)
    )
    sampled_df = hot_df.filter(is_sampled).join(index_df, "node")
    centroids_df = sampled_df.groupBy("space", "bucket").agg(total.alias("centre"))

    candidates_df = assignments_df.select("node", "known.bucket").join(index_df, "node")
    half_angle_cosine = sqrt((1 + rule.threshold) / 2) + 1e-9
    members_df = skew_join(candidates_df, centroids_df, ["space", "bucket"]).filter(
        _cosine_similarity("vector", "centre").between(half_angle_cosine, 2)
    )
    members_df = stage(members_df.select("bucket", "node", "copies"), "crowd-members")
    clusters_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("crowd"), F.sum("copies").alias("total")
    )
    joined_df = skew_join(members_df, clusters_df, ["bucket"])
    return joined_df.selectExpr("node", "crowd", "total - copies AS links")


def _cosine_similarity(col_a: str, col_b: str) -> Column:
    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(
        dot(col_a, col_b), F.sqrt(dot(col_a, col_a)) * F.sqrt(dot(col_b, col_b))
    )
