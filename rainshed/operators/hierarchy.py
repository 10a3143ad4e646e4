"""Traversals of a directed ``node`` to ``parent`` graph that may have cycles and multiple paths.

Real hierarchies are nearly trees: most nodes have exactly one parent. These single-parent chains
are traversed by pointer jumping in O(log length) iterations, which leaves only the few junctions
(nodes with multiple parents) to iterate over. Every iteration is staged, and there is no depth
limit. The links must be distinct and are read repeatedly, so stage them first.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

from rainshed.functions.literals import literal_table
from rainshed.operators.combine import skew_join, union_all
from rainshed.session import run_concurrently
from rainshed.storage.scratch import stage, stage_counting

_JUMPS_PER_PASS = 3


def compute_depths(links: DataFrame, root: str) -> DataFrame:
    """Return the shortest-path ``depth`` of the root and of each ``node`` that reaches it.

    ``via`` is the smallest parent ID on a shortest path, or null for the root.
    """
    links = links.filter((col("node") != root) & (col("node") != col("parent")))
    chains = find_chain_roots(links)
    rooted_links = _with_chain_roots(links, chains)
    junction_links = stage(
        rooted_links.join(chains, "node", "left_anti"), "junction-links"
    )

    root_df = literal_table(links.sparkSession, top=[root]).withColumn("depth", lit(0))
    depths = root_df
    candidates = junction_links.filter(col("top") == root).selectExpr(
        "node AS top", "steps AS depth"
    )
    while True:
        depths, improved_count = _merge_min_per_key(
            depths, candidates, ["top"], "depth"
        )
        if not improved_count:
            break
        frontier = junction_links.join(depths.filter("improved"), "top")
        candidates = frontier.selectExpr("node AS top", "depth + steps AS depth")

    route = expr("named_struct('depth', depth + steps, 'via', parent)")
    shortest_routes = (
        rooted_links.join(depths, "top")
        .groupBy("node")
        .agg(F.min(route).alias("route"))
    )
    return shortest_routes.select("node", "route.*").unionByName(
        root_df.withColumnRenamed("top", "node"), allowMissingColumns=True
    )


def find_cycle_members(links: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with its strongly connected component ID as ``loop``."""
    non_self_links = links.filter("node <> parent")
    inner_links = stage(_drop_leaf_links(non_self_links), "inner-links")
    chains = find_chain_roots(inner_links)
    junction_links = stage(
        _with_chain_roots(inner_links.join(chains, "node", "left_anti"), chains),
        "junction-links",
    )

    components = _strongly_connected_components(
        junction_links.selectExpr("node", "top AS parent")
    )
    junction_seeds = (
        junction_links.join(components.toDF("node", "own"), "node", "left")
        .join(components.toDF("top", "reached"), "top", "left")
        .filter("coalesce(own, node) = coalesce(reached, top)")
        .selectExpr(
            "coalesce(own, node) AS origin", "explode(array(node, parent)) AS node"
        )
    )
    chain_seeds = chains.filter("node = top").selectExpr("top AS origin", "node")
    seeds, chain_links = run_concurrently(
        links.sparkSession,
        lambda: stage(junction_seeds.unionByName(chain_seeds), "loop-seeds"),
        lambda: stage(_single_parent_links(inner_links), "only-parents"),
    )
    members = reachable(seeds, chain_links)

    self_loops = links.filter("node = parent").join(members, "node", "left_anti")
    return members.selectExpr("node", "origin AS loop").unionByName(
        self_loops.selectExpr("node", "node AS loop")
    )


def sum_descendants(links: DataFrame, amounts: DataFrame) -> DataFrame:
    """Sum the amounts over the descendants of each ``node``, excluding the node itself.

    ``amounts`` has one row per node, and its other columns are non-null integers. A node counts
    once per ancestor however many paths it has. ``descendants`` is the number of nodes summed.

    Each strongly connected component is first collapsed into one node, since its members share the
    same descendants. Chains with the same root then form a tree, within which amounts are rolled
    up. Only chain roots are joined to their ancestors, once per distinct set of parents.
    """
    node_amounts, cycle_members = run_concurrently(
        links.sparkSession,
        lambda: stage(
            amounts.withColumn("descendants", lit(1).cast("bigint")), "amounts"
        ),
        lambda: stage(find_cycle_members(links), "loops"),
    )

    def collapse_cycles(df: DataFrame, node_col: str) -> DataFrame:
        joined = df.join(cycle_members.toDF(node_col, "loop"), node_col, "left")
        return joined.withColumn(node_col, coalesce("loop", node_col)).select(
            df.columns
        )

    acyclic_links = (
        collapse_cycles(collapse_cycles(links, "node"), "parent")
        .filter("node <> parent")
        .distinct()
    )
    totals = _sum_acyclic(
        stage(acyclic_links, "loop-free-links"), collapse_cycles(node_amounts, "node")
    )
    member_totals = skew_join(
        totals.withColumnRenamed("node", "loop"), cycle_members, ["loop"], "left"
    )
    inclusive_totals = member_totals.withColumn("node", coalesce("node", "loop")).drop(
        "loop"
    )
    negated_amounts = node_amounts.withColumns(
        {name: -col(name) for name in node_amounts.drop("node").columns}
    )
    return _sum_by_node(negated_amounts.unionByName(inclusive_totals)).filter(
        "descendants > 0"
    )


def _sum_acyclic(links: DataFrame, amounts: DataFrame) -> DataFrame:
    """Sum each node's own amounts and those of all its descendants in a DAG."""
    tree_links = stage(_single_parent_links(links), "tree-links")
    junction_links = links.join(tree_links, "node", "left_anti")
    # Identify a junction's parent set by a 128-bit hash, so the key has a fixed size.
    parent_set_hash = struct(
        *(bit_xor(xxhash64(lit(salt), "parent")).alias(salt) for salt in "ab")
    )
    siblings = stage(
        junction_links.groupBy("node").agg(parent_set_hash.alias("origin")), "siblings"
    )
    seeds = (
        junction_links.join(siblings, "node")
        .selectExpr("origin", "parent AS node")
        .distinct()
    )
    subtree_totals, ancestors = run_concurrently(
        links.sparkSession,
        lambda: _subtree_sums(amounts, tree_links),
        lambda: reachable(stage(seeds, "junction-links"), links),
    )
    by_parent_set = (
        subtree_totals.join(siblings, "node")
        .drop("node")
        .withColumnRenamed("origin", "node")
    )
    propagated = skew_join(
        ancestors.toDF("node", "ancestor"), _sum_by_node(by_parent_set), ["node"]
    )
    ancestor_amounts = propagated.drop("node").withColumnRenamed("ancestor", "node")
    return _sum_by_node(subtree_totals.unionByName(ancestor_amounts))


def reachable(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Extend the (``origin``, ``node``) seed pairs with every node reachable through the links.

    To traverse long paths quickly, each iteration adds shortcuts of twice the previous length.
    Shortcuts do not affect the result, and follow one parent per node to keep their count bounded.
    """
    visited = seeds.withColumn("new", lit(True))
    augmented_links = links
    shortcuts = links.groupBy("node").agg(F.min("parent").alias("parent"))
    while True:
        frontier = visited.filter("new").join(augmented_links, "node")
        merged = (
            visited.withColumn("new", lit(False))
            .unionByName(frontier.selectExpr("origin", "parent AS node", "new"))
            .groupBy("origin", "node")
            .agg(bool_and("new").alias("new"))
        )
        (visited, new_count), shortcuts = run_concurrently(
            links.sparkSession,
            partial(stage_counting, merged, "reached", col("new")),
            partial(stage, _double_jumps(shortcuts), "shortcuts"),
        )
        if not new_count:
            return visited.drop("new")
        augmented_links = augmented_links.unionByName(shortcuts)


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Return the chain root, ``top``, of each ``node`` that has exactly one parent.

    The chain root is the first ancestor with zero or multiple parents, ``steps`` links away. A
    chain that enters a cycle of single-parent nodes has no such ancestor; its ``top`` is the
    cycle's smallest node ID and its ``steps`` is not meaningful.
    """
    active = stage(_single_parent_links(links), "only-parents").selectExpr(
        "node", "parent AS top", "1 AS steps", "parent AS lowest", "false AS ended"
    )
    # Two consecutive path segments with the same minimum node indicate a cycle.
    jump_exprs = [
        "node",
        "CASE WHEN ended OR next_top IS NULL THEN top"
        " WHEN lowest = next_lowest THEN lowest ELSE next_top END AS top",
        "coalesce(try_add(steps, next_steps), steps) AS steps",
        "least(lowest, next_lowest) AS lowest",
        "ended OR next_top IS NULL OR next_ended OR lowest = next_lowest AS ended",
    ]
    resolved: list[DataFrame] = []
    while True:
        next_segments = union_all([*resolved, active]).selectExpr(
            "node AS top",
            "top AS next_top",
            "steps AS next_steps",
            "ended AS next_ended",
            "if(ended, NULL, lowest) AS next_lowest",
        )
        for _ in range(_JUMPS_PER_PASS):
            active = active.join(next_segments, "top", "left").selectExpr(*jump_exprs)
        staged, active_count = stage_counting(active, "chains", ~col("ended"))
        resolved.append(staged.filter("ended"))
        active = staged.filter("NOT ended")
        if not active_count:
            return union_all(resolved).select("node", "top", "steps")


def _subtree_sums(amounts: DataFrame, tree_links: DataFrame) -> DataFrame:
    """Sum each node's subtree in a forest, itself included. Each iteration doubles the depth."""
    sums, jumps = amounts, tree_links
    while True:
        propagated = (
            sums.join(jumps, "node").drop("node").withColumnRenamed("parent", "node")
        )
        sums, (jumps, jump_count) = run_concurrently(
            amounts.sparkSession,
            partial(stage, _sum_by_node(sums.unionByName(propagated)), "subtree-sums"),
            partial(stage_counting, _double_jumps(jumps), "jumps"),
        )
        if not jump_count:
            return sums


def _sum_by_node(amounts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in amounts.drop("node").columns]
    return amounts.groupBy("node").agg(*sums)


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Point each node at its parent's parent. Each node must have at most one parent."""
    two_hops = skew_join(jumps, jumps.toDF("parent", "beyond"), ["parent"])
    return two_hops.selectExpr("node", "beyond AS parent")


def _merge_min_per_key(
    current: DataFrame, candidates: DataFrame, keys: list[str], value: str
) -> tuple[DataFrame, int]:
    """Stage the minimum value per key. Flag and count the keys that a candidate ``improved``."""
    combined = current.selectExpr(*keys, value, "false AS improved").unionByName(
        candidates.selectExpr(*keys, value, "true AS improved")
    )
    best = combined.groupBy(*keys).agg(F.min(struct(value, "improved")).alias("best"))
    return stage_counting(best.select(*keys, "best.*"), f"{value}s", col("improved"))


def _single_parent_links(links: DataFrame) -> DataFrame:
    """Return the links of nodes that have exactly one parent."""
    parents = links.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("n")
    )
    return parents.filter("n = 1").drop("n")


def _drop_leaf_links(links: DataFrame) -> DataFrame:
    """Drop the links of leaf nodes, since no path passes through a leaf."""
    return skew_join(
        links, links.selectExpr("parent AS node").distinct(), ["node"], "left_semi"
    )


def _with_chain_roots(links: DataFrame, chains: DataFrame) -> DataFrame:
    """Add to each link its parent's chain root, ``top``, and the distance to it, ``steps``."""
    joined = links.join(chains.withColumnRenamed("node", "parent"), "parent", "left")
    return joined.selectExpr(
        "node",
        "parent",
        "coalesce(top, parent) AS top",
        "coalesce(steps, 0) + 1 AS steps",
    )


def _strongly_connected_components(links: DataFrame) -> DataFrame:
    """Assign a shared ``component`` ID to mutually reachable nodes. Other nodes may be omitted.

    Nodes in one component have the same minimum ancestor and the same minimum descendant. When
    those two are equal, the component is resolved. Links between nodes that differ in either are
    not on a cycle, so they are dropped before the next iteration.
    """
    links = links.filter("node <> parent").distinct()
    components = []
    for seed in count():
        links, link_count = stage_counting(_prune_dead_ends(links), "tangled-links")
        if not link_count:
            return union_all([links.toDF("node", "component"), *components])
        labels = _min_ancestor_and_descendant(links, seed)
        labels, unresolved_count = stage_counting(
            labels, "node-marks", expr("above <> below")
        )
        components.append(
            labels.filter("above = below").selectExpr("node", "above AS component")
        )
        if not unresolved_count:
            return union_all(components)
        links = (
            links.join(labels.filter("above <> below"), "node")
            .join(
                labels.withColumnRenamed("node", "parent"), ["parent", "above", "below"]
            )
            .select("node", "parent")
        )


def _prune_dead_ends(links: DataFrame) -> DataFrame:
    non_root_nodes = links.selectExpr("node AS parent").distinct()
    return skew_join(
        _drop_leaf_links(links), non_root_nodes, ["parent"], "left_semi"
    ).select("node", "parent")


def _min_ancestor_and_descendant(links: DataFrame, seed: int) -> DataFrame:
    """Return each node's minimum-hash ancestor and descendant, counting the node itself as both.

    Uses label propagation: a node takes labels from its neighbours and from the node that its own
    label points to. With hashes in place of IDs, this pointer jumping traverses a long path in a
    logarithmic number of iterations.
    """
    adjacency = links.selectExpr(
        "stack(2, true, node, parent, false, parent, node) AS (up, node, peer)"
    )
    initial_label = struct(xxhash64(lit(seed), "node").alias("hash"), "node")
    labels = adjacency.select("up", "node", initial_label.alias("mark"))
    labels = labels.unionByName(labels.withColumn("up", ~col("up"))).distinct()
    while True:
        peers = adjacency.unionByName(
            labels.selectExpr("up", "node", "mark.node AS peer")
        )
        candidates = peers.join(
            labels.selectExpr("up", "node AS peer", "mark"), ["up", "peer"]
        )
        labels, improved_count = _merge_min_per_key(
            labels, candidates, ["up", "node"], "mark"
        )
        if not improved_count:
            break
    return labels.groupBy("node").agg(
        expr("max(if(up, mark.node, NULL)) AS above"),
        expr("max(if(up, NULL, mark.node)) AS below"),
    )
