"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to the shared scratch folder to truncate lineage and tolerate executor loss.
None of the algorithms limits its traversal depth.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyvault.functions.columns import exprs
from tallyvault.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    fits_broadcast,
    get_hot_key_threshold,
    lookup_join,
    sparse_join,
)
from tallyvault.sources.folders import materialize, materialize_with_counts

# In a BFS step, matches the memberships that link a frontier node to an unvisited group.
_IS_EXIT = "seed IS NOT NULL AND distance IS NULL"


def _find_hot_keys(keys: DataFrame, row_count: int) -> HotKeys:
    """Find hot keys, skipping detection when the table is too small to contain any."""
    return (
        HotKeys.find(keys)
        if row_count >= get_hot_key_threshold(keys.sparkSession)
        else NO_HOT_KEYS
    )


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` to its ``root``, the first key without a target, counting ``hops``.

    Both are null for nodes that are in or lead into a cycle. Uses pointer jumping, so a chain of length n takes
    log n iterations. If an iteration resolves no paths, the remaining paths have no root.
    """
    paths, counts = materialize_with_counts(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS arrived")
    )
    unresolved = paths
    unresolved_count = counts["rows"]
    resolved = []
    while unresolved_count:
        all_paths = reduce(DataFrame.union, resolved, unresolved)
        next_hops = all_paths.selectExpr(
            "node AS target", "struct(target, hops, arrived) AS onward"
        )
        hot = _find_hot_keys(unresolved.select("target"), unresolved_count)
        extended_paths = lookup_join(
            unresolved, next_hops, ["target"], hot=hot
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.arrived, true) AS arrived",
        )
        paths, counts = materialize_with_counts(extended_paths, arrived="arrived")
        unresolved = paths.filter("NOT arrived")
        unresolved_count = counts["rows"] - counts["arrived"]
        if not counts["arrived"]:
            break
        resolved.append(paths.filter("arrived"))
    return reduce(DataFrame.union, resolved, unresolved).selectExpr(
        "node", "IF(arrived, target, NULL) AS root", "IF(arrived, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the (``node``, ``other``) edges with the minimum node of its ``component``.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Self-loops are dropped. Edges always point from the larger node to the smaller, never grow in number, and are
    rewired towards local minima until each component is a star. On large graphs, later iterations skip converged stars.
    """
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges, counts = materialize_with_counts(edges.distinct())
    converged = []
    while not _unconverged_nodes(edges).isEmpty():
        hot = _find_hot_keys(
            edges.selectExpr("stack(2, node, other) AS node"), counts["rows"]
        )
        edges, counts = materialize_with_counts(
            _small_star(_large_star(edges, hot), hot)
        )
        if not fits_broadcast(edges):
            star_edges, unconverged_edges = _split_off_stars(edges)
            converged.append(star_edges)
            edges, counts = materialize_with_counts(unconverged_edges)
    edges = reduce(DataFrame.union, converged, edges)
    roots = edges.selectExpr("other AS node", "other AS component").distinct()
    return edges.withColumnRenamed("other", "component").unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(other) AS least"))


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return lookup_join(edges, min_neighbours, ["other"], hot=hot).selectExpr(
        "node", "coalesce(least, other) AS other"
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner", hot=hot)
    return joined.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes with an outgoing edge and a degree above one. A component with no such nodes is a star."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        *exprs("count(*) AS degree", "bool_or(points) AS points")
    )
    return degrees.filter("points AND degree > 1").select("node")


def _split_off_stars(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges into converged stars and the rest, which point to an unconverged node or one of its targets."""
    unconverged = materialize(_unconverged_nodes(edges))
    targets = sparse_join(edges, unconverged, ["node"], "left_semi").select("other")
    active = materialize(targets.union(unconverged).distinct())
    return sparse_join(edges, active, ["other"], "left_anti"), sparse_join(
        edges, active, ["other"], "left_semi"
    )


def find_nearest_seeds(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from the seeds, treating nodes that share a group as neighbours.

    ``memberships`` holds distinct (``node``, ``grp``) pairs. Each reachable node gets its ``distance`` and
    the minimum ``seed`` at that distance. Each step joins nodes to groups and groups back to nodes, which avoids
    generating all pairs within a group. Memberships of visited groups and nodes are dropped at each step,
    so the table shrinks as the search advances and nothing is revisited.
    """
    hot = HotKeys.find_in(memberships, ["node"], ["grp"])
    # Drop single-member groups: they connect no nodes and account for most groups.
    shared_groups = memberships.groupBy("grp").count().filter("count > 1").drop("count")
    unvisited = lookup_join(memberships, shared_groups, ["grp"], "left_semi", hot=hot)
    frontier = seeds.selectExpr("node", "node AS seed").distinct()
    levels = []
    while True:
        labelled = lookup_join(unvisited, frontier, ["node"], hot=hot)
        reached = frontier.withColumn("distance", lit(len(levels)))
        step, counts = materialize_with_counts(
            labelled.unionByName(reached, allowMissingColumns=True), exits=_IS_EXIT
        )
        levels.append(
            step.filter("distance IS NOT NULL").select("node", "distance", "seed")
        )
        if not counts["exits"]:
            return reduce(DataFrame.union, levels)
        group_seeds = (
            step.filter(_IS_EXIT).groupBy("grp").agg(expr("min(seed) AS seed"))
        )
        propagated = lookup_join(
            step.filter("seed IS NULL").select("node", "grp"),
            group_seeds,
            ["grp"],
            hot=hot,
        )
        unvisited = propagated.filter("seed IS NULL").drop("seed")
        frontier = (
            propagated.filter("seed IS NOT NULL")
            .groupBy("node")
            .agg(expr("min(seed) AS seed"))
        )
