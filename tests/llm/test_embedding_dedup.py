"""Tests for near-duplicate embedding detection, checked against a brute-force comparison."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from rainshed.llm import tiles
from rainshed.llm.corpus import CORPUS_TABLES
from rainshed.llm.cross_polytope import (
    CrossPolytopeHasher,
    hadamard_transform,
    normalize_rows,
)
from rainshed.llm.embedding_dedup import (
    CosineSimilarityRule,
    find_near_duplicate_vectors,
)
from tests.llm.support import compute_component_labels
from tests.support import collect_sorted_rows, table


def make_embeddings_df(spark, rows):
    return table(spark, CORPUS_TABLES["embeddings"], rows).selectExpr(
        "*", "0 AS row", "0 AS width"
    )


def make_vectors_with_similarity(
    vectors: np.ndarray, cosine: float, random
) -> np.ndarray:
    orthogonal = random.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_link_counts_and_components_match_brute_force(spark):
    random = np.random.default_rng(1)
    base_vectors = normalize_rows(random.normal(size=(60, 48)))
    # Two dense, partially linked clusters, plus a looser cluster around the first.
    nearby_centre = make_vectors_with_similarity(base_vectors[:1], 0.94, random)
    cluster_specs = [
        (base_vectors, 0.995),
        (nearby_centre, 0.995),
        (base_vectors, 0.965),
    ]
    clusters = np.vstack(
        [
            make_vectors_with_similarity(centre[[0] * 150], cosine, random)
            for centre, cosine in cluster_specs
        ]
    )
    above_threshold, below_threshold = (
        make_vectors_with_similarity(base_vectors, cosine, random)
        for cosine in (0.9301, 0.9299)
    )
    vectors = np.vstack(
        [
            base_vectors,
            above_threshold,
            below_threshold,
            clusters,
            clusters[:20],
            5 * clusters[:5],
        ]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)

    normalized = normalize_rows(vectors)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = compute_component_labels(len(normalized), np.argwhere(adjacency))
    rows = zip(range(len(normalized)), vectors.tolist(), labels.tolist())
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), CosineSimilarityRule(recall=1 - 1e-7, tile=32)
    )
    assert collect_sorted_rows(result) == [
        (n, adjacency[n].sum(), component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def test_counts_dense_cluster_links_without_pairwise_comparison(spark):
    random = np.random.default_rng(3)
    cluster = make_vectors_with_similarity(
        normalize_rows(random.normal(size=(1, 64)))[[0] * 6_000], 0.99, random
    )
    rows = [(n, vector, 0) for n, vector in enumerate(cluster.tolist())]
    grid_counts = []

    def spy_on_grids(assignments, tile_size, original=tiles._grids):
        grid_counts.append(original(assignments, tile_size).count())
        return original(assignments, tile_size)

    with patch.object(tiles, "_grids", spy_on_grids):
        result = find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    assert collect_sorted_rows(result) == [(n, 5_999, 0, n == 0) for n in range(6_000)]
    assert grid_counts == [0]


@pytest.mark.parametrize("vectors", [500, 10**9])
def test_meets_recall_at_threshold_regardless_of_table_size(vectors):
    rule = CosineSimilarityRule()
    random = np.random.default_rng(2)
    hasher = CrossPolytopeHasher.tuned(
        64, vectors, rule.threshold, rule.recall, rule.probes, 0
    )
    base_vectors = normalize_rows(random.normal(size=(1_000, 64)) ** 3)
    keys, neighbour_keys = (
        hasher.keys(batch).reshape(len(base_vectors), hasher.tables, -1)
        for batch in (
            base_vectors,
            make_vectors_with_similarity(base_vectors, rule.threshold, random),
        )
    )

    def compute_collision_rate(other_keys):
        return (
            ((keys == other_keys[..., :1]) | (other_keys == keys[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert compute_collision_rate(neighbour_keys) >= 0.98
    assert compute_collision_rate(neighbour_keys[::-1]) <= 0.02


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singletons = [
        *((vector, 0) for vector in invalid_vectors),
        *[([1.0, 2.0], None)] * 2,
        ([1.0, 2.0, 0.0], 0),
    ]
    rows = [(n, *row) for n, row in enumerate(singletons)]
    scales = [(50, 1.0), (50, 1.0), (51, 1e30), (None, 1e-40)]
    duplicate_rows = [(vec_id, [scale, 2 * scale], 0) for vec_id, scale in scales]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows + duplicate_rows))
    ) == [
        *((n, 0, n, True) for n, *_ in rows),
        *((vec_id, 3, 50, vec_id == 50) for vec_id, *_ in duplicate_rows),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected
