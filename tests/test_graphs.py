"""Test the graph operators against a pure Python breadth-first search."""

from collections import defaultdict
from random import Random
from unittest.mock import patch

import pytest

from rainshed.operators import hierarchy
from rainshed.operators.components import connected_components
from rainshed.storage.scratch import stage
from tests.support import collect_rows, collect_sorted_rows, table


def build_test_edges() -> set[tuple[str, str]]:
    """Build a deep chain, cycles with/without exits, overlapping cycles, a hub and random edges."""
    rng = Random(3)
    edges = {(f"chain{n + 1}", f"chain{n}") for n in range(150)} | {("chain0", "root")}
    edges |= {
        ("chain140", "chain20"),
        ("root", "chain3"),
        ("self", "self"),
        ("chain7", "chain7"),
    }
    edges |= {(f"ring{n}", f"ring{(n + 1) % 70}") for n in range(70)} | {
        ("a tail", "ring9")
    }
    edges |= {(f"open{n}", f"open{(n + 1) % 9}") for n in range(9)} | {
        ("open4", "chain90")
    }
    edges |= {
        ("x", "y"),
        ("y", "x"),
        ("y", "z"),
        ("z", "y"),
        ("z", "bridge"),
        ("bridge", "ring0"),
    }
    edges |= {(f"leaf{n}", "chain150") for n in range(100)}
    edges |= {(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(55)}
    return edges | {("n1", "root"), ("n2", "open0")}


def shortest_path_lengths(start: str, edges) -> dict[str, int]:
    """Return the shortest path length (at least one edge) from `start` to each reachable node."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            parent for node, parent in edges if node in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


EDGES = build_test_edges()
NODES = sorted({node for edge in EDGES for node in edge})
ANCESTOR_DISTANCES = {node: shortest_path_lengths(node, EDGES) for node in NODES}


def collect_components(labelled_df) -> set[frozenset]:
    members = defaultdict(list)
    for node, label in collect_rows(labelled_df):
        members[label].append(node)
    assert all(len(group) == len(set(group)) for group in members.values())
    return set(map(frozenset, members.values()))


@pytest.fixture(scope="module")
def links(spark):
    return stage(table(spark, "node string, parent string", EDGES), "links")


def test_compute_depths_matches_shortest_paths(links):
    depths = {
        node: distances["root"]
        for node, distances in ANCESTOR_DISTANCES.items()
        if "root" in distances
    } | {"root": 0}

    def get_parents_at_depth(child, depth):
        return [
            parent
            for node, parent in EDGES
            if node == child and depths.get(parent) == depth
        ]

    expected = [
        (node, depth, min(get_parents_at_depth(node, depth - 1), default=None))
        for node, depth in sorted(depths.items())
    ]
    assert collect_sorted_rows(hierarchy.compute_depths(links, "root")) == expected


def test_find_cycle_members_groups_mutually_reachable_nodes(links):
    expected = {
        frozenset(
            other
            for other in ANCESTOR_DISTANCES[node]
            if node in ANCESTOR_DISTANCES[other]
        )
        for node in NODES
    }
    assert collect_components(hierarchy.find_cycle_members(links)) == expected - {
        frozenset()
    }


def test_sum_descendants_counts_each_descendant_once_and_excludes_self(spark, links):
    amounts = {node: index for index, node in enumerate(NODES) if index % 3} | {
        "unlinked": 5
    }
    expected = [
        (node, sum(descendant_amounts), len(descendant_amounts))
        for node in NODES
        if (
            descendant_amounts := [
                n
                for other, n in amounts.items()
                if other != node in ANCESTOR_DISTANCES.get(other, ())
            ]
        )
    ]
    totals_df = hierarchy.sum_descendants(
        links, table(spark, "node string, n bigint", amounts.items())
    )
    assert collect_sorted_rows(totals_df) == expected


def test_graph_without_edges_contains_only_root(spark):
    edges_df = table(spark, "node string, parent string", [])
    assert collect_rows(hierarchy.compute_depths(edges_df, "root")) == [
        ("root", 0, None)
    ]
    assert collect_rows(hierarchy.find_cycle_members(edges_df)) == []
    assert collect_rows(connected_components(edges_df.toDF("a", "b"))) == []


def test_connected_components_handles_long_chains(links):
    undirected_edges = EDGES | {(parent, node) for node, parent in EDGES}
    expected = set()
    for node in NODES:
        if not any(node in component for component in expected):
            expected.add(frozenset(shortest_path_lengths(node, undirected_edges)))
    actual = collect_components(connected_components(links.toDF("a", "b")))
    assert actual == {component for component in expected if len(component) > 1}


def test_sum_descendants_avoids_pairwise_expansion_of_large_multi_parent_cycle(spark):
    size = 6_600
    cycle_edges = [(n, (n + step) % size) for n in range(size) for step in (1, 7)] + [
        (0, size)
    ]
    edges_df = stage(table(spark, "node bigint, parent bigint", cycle_edges), "ring")
    amounts_df = spark.range(size).selectExpr("id AS node", "id AS n")
    with patch.object(
        hierarchy, "reachable", wraps=hierarchy.reachable
    ) as reachable_spy:
        totals = collect_sorted_rows(hierarchy.sum_descendants(edges_df, amounts_df))
    grand_total = sum(range(size))
    assert totals == [
        *((n, grand_total - n, size - 1) for n in range(size)),
        (size, grand_total, size),
    ]
    assert (
        max(
            call.args[0].select("origin").distinct().count()
            for call in reachable_spy.mock_calls
        )
        == 1
    )
