"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage, which keeps query plans short and limits the cost
of a lost executor to one iteration. Loops run until convergence, with no limit on depth or size.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from signalyard.kernels.chains import follow_to_ends
from signalyard.kernels.searches import hops_from_own
from signalyard.operators.joins import prefilter_by_keys, skew_join, split_by_group_size
from signalyard.scratch import materialize, materialize_with_count

LINKS_PER_TASK = 100_000
EDGES_PER_TASK = 2_000_000
_MIN_EDGES_PER_TASK = 1000
_JUMPS_PER_PASS = 3


def resolve_roots(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Follow ``(tree, node, target)`` links until the target is null or not a node of the tree.

    Returns ``(tree, node, target, steps)`` with the final target and the number of links followed.
    Nodes that are on a cycle or lead into one never resolve and are dropped.

    Tree sizes are computed first. Trees that fit in one task are hashed into buckets of about that
    size and resolved after one shuffle. Larger trees use joins and are never loaded into one task.
    """
    small_trees, large_trees, total_links = split_by_group_size(
        links, "tree", links_per_task
    )
    bucketed = small_trees.withColumn(
        "bundle", pmod(xxhash64("tree"), total_links // links_per_task + 1)
    )
    schema = links.selectExpr(
        "tree", "node", "target", "CAST(NULL AS bigint) AS steps"
    ).schema
    roots = bucketed.groupBy("bundle").applyInArrow(follow_to_ends, schema)
    return (
        roots
        if large_trees is None
        else roots.unionByName(_resolve_roots_by_joins(large_trees))
    )


def _resolve_roots_by_joins(links: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Each pass quadruples the distance, so 1M links take ten passes."""
    is_done = col("done")
    current = links.withColumns(
        {"steps": lit(1).cast("bigint"), "done": isnull("target")}
    )
    resolved, pending_count = current.limit(0), None
    while pending_count != 0:
        pending = current.filter(~is_done)
        lookup = resolved.unionByName(current)
        if pending_count is not None:
            lookup = prefilter_by_keys(lookup, pending, "tree", pending_count)
        for _ in range(_JUMPS_PER_PASS):
            pending = _jump_pointers(pending, lookup)
        resolved = resolved.unionByName(current.filter(is_done))
        prev_count = pending_count
        current, pending_count = materialize_with_count(pending, ~is_done)
        # The pending node closest to its root always resolves, so no progress means only cycles remain.
        if pending_count == prev_count:
            break
    return resolved.unionByName(current.filter(is_done)).drop("done")


def _jump_pointers(links: DataFrame, lookup: DataFrame) -> DataFrame:
    next_links = lookup.select(
        "tree",
        col("node").alias("target"),
        struct("target", "steps", "done").alias("onward"),
    )
    return skew_join(links, next_links, ["tree", "target"], "left").selectExpr(
        "tree",
        "node",
        "IF(onward IS NULL, target, onward.target) AS target",
        "steps + coalesce(onward.steps, 0) AS steps",
        "coalesce(onward.done, true) AS done",
    )


def shortest_hops(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return ``(source, target, hops)`` for all pairs of distinct nodes connected by a directed path.

    The output can be quadratic in the number of nodes, so the distinct edges are counted first. If
    they fit in one task, they are replicated and each task searches from its own subset of sources,
    without shuffling or buffering pairs. Larger graphs use joins and are never loaded into one task.
    """
    non_loop_edges = edges.select("source", "target").filter("source != target")
    distinct_edges, edge_count = materialize_with_count(non_loop_edges.distinct())
    if edge_count > edges_per_task:
        return _bfs_by_joins(distinct_edges, edge_count)
    num_tasks = min(
        edge_count // _MIN_EDGES_PER_TASK + 1,
        4 * edges.sparkSession.sparkContext.defaultParallelism,
    )
    replicated = distinct_edges.withColumn(
        "task", explode(sequence(lit(0), lit(num_tasks - 1)))
    )
    partitioned = replicated.repartitionById(num_tasks, "task")
    owns_source = (pmod(xxhash64("source"), num_tasks) == col("task")).alias("own")
    schema = distinct_edges.withColumn("hops", lit(1)).schema
    return partitioned.select("source", "target", owns_source).mapInArrow(
        hops_from_own, schema
    )


def _bfs_by_joins(edges: DataFrame, frontier_size: int) -> DataFrame:
    """Run a breadth-first search from all nodes at once, expanding only the current frontier."""
    pair_cols = ["source", "target"]
    frontier = edges.withColumn("hops", lit(1))
    visited = frontier
    next_edges = frontier.selectExpr("source AS via", "target")
    for hops in count(2):
        if not frontier_size:
            return visited
        new_pairs = (
            skew_join(
                frontier.selectExpr("source", "target AS via"), next_edges, ["via"]
            )
            .filter("source != target")
            .select(*pair_cols)
            .distinct()
            .join(visited.hint("merge"), pair_cols, "left_anti")
        )
        frontier, frontier_size = materialize_with_count(
            new_pairs.withColumn("hops", lit(hops))
        )
        visited = visited.unionByName(frontier)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node. Edges ``(a, b)`` must be given in both directions.

    A component is identified by one of its nodes. Each iteration merges every node into the member
    of its neighbourhood with the lowest hash, which shrinks any graph by a constant factor on average
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    merges = []
    remaining, edge_count = materialize_with_count(
        edges.filter("a != b").select("a", "b").distinct()
    )
    while edge_count:
        node_key, neighbour_key = (
            _hash_order_key(endpoint, seed=len(merges)) for endpoint in ("a", "b")
        )
        representatives = remaining.groupBy("a").agg(
            F.min(least(node_key, neighbour_key))["node"]
        )
        merges.append(materialize(representatives.toDF("node", "component")))
        for endpoint in ("a", "b"):
            relabelled = skew_join(
                remaining, merges[-1].toDF(endpoint, "merged"), [endpoint]
            )
            remaining = relabelled.withColumn(endpoint, col("merged")).drop("merged")
        remaining, edge_count = materialize_with_count(
            remaining.filter("a != b").distinct()
        )

    components = remaining.selectExpr("a AS node", "b AS component").limit(0)
    for merge in reversed(merges):
        joined = skew_join(
            merge, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _hash_order_key(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
    )
