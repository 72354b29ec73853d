"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to the shared scratch directory. This truncates the query plan and
limits recomputation after an executor loss to the current iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tellerlake.operators.joins import find_skewed_keys, salted_join
from tellerlake.sources.scratch import materialize

# Up to this degree, bypassing a vertex adds no more shortcut edges than the edges it removes.
_MAX_BYPASSED_DEGREE = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list of integer ids.

    Returns `node`, `component` (its minimum node id) and `size` for each node with an edge to another.
    Each iteration merges nodes into a neighbour chosen by a reseeded hash, so the graph shrinks by a
    constant factor regardless of ids or topology. A chain of n nodes takes about log n iterations.
    """
    edges = materialize(_simplify_edges(edges.toDF("a", "b")))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        remapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = materialize(
            _simplify_edges(remapped_edges.select("new_a", "new_b").toDF("a", "b"))
        )

    # The mappings shrink with each iteration, so composing them in reverse joins the largest only once.
    targets = mappings.pop() if mappings else edges.toDF("node", "target")
    for previous_mapping in reversed(mappings):
        targets = _compose_mappings(previous_mapping, targets)
    targets = materialize(targets)
    components = targets.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(
        targets,
        components,
        "target",
        find_skewed_keys(targets, "target"),
        spread_by="node",
    ).drop("target")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `target` by moving to the lowest-hash neighbour three times, stopping at a local minimum."""
    hash_a, hash_b = (
        xxhash64(col(endpoint).cast("long"), lit(seed)) for endpoint in ("a", "b")
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("lower_end"),
        least(hash_a, hash_b).alias("height"),
    )
    # Materialize so that AQE can split the skewed partition when many nodes share a target.
    next_hop = materialize(
        endpoints.groupBy("node").agg(min_by("lower_end", "height").alias("target"))
    )
    return _compose_mappings(_compose_mappings(next_hop, next_hop), next_hop)


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two `node` to `target` mappings. Targets missing from `second` are left unchanged."""
    joined = first.join(second.toDF("target", "onward"), "target", "left")
    return joined.select("node", coalesce("onward", "target").alias("target"))


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute multi-source shortest paths, treating members of the same group as neighbours.

    `memberships` has a node and a group column, and `sources` has a node column. Returns `node`, `hops`
    and the nearest `source` (lowest id on ties) for every node that can reach one. Groups are modelled
    as vertices of a bipartite graph, so a group of n members needs n edges rather than n squared.

    Each iteration removes the nearest vertices, whose distance is final, and a fixed fraction of the
    low-degree vertices, which are bypassed with shortcut edges. A chain of n nodes takes about log n
    iterations. Distances of bypassed vertices are then derived from their neighbours in reverse removal order.
    """
    memberships = materialize(memberships.toDF("node", "group").distinct())
    shared_groups = materialize(
        memberships.groupBy("group").count().filter("count > 1")
    )
    node = _vertex("node", is_group=False)
    group = _vertex("group", is_group=True)
    both_directions = array(
        *(
            struct(src.alias("vertex"), dst.alias("other"))
            for src, dst in ((node, group), (group, node))
        )
    )
    edges = memberships.join(shared_groups, "group", "left_semi").select(
        inline(both_directions), lit(1).alias("length")
    )
    # A row with a null `other` represents a known path from `source` to the vertex.
    initial_paths = sources.toDF("node").select(
        node.alias("vertex"), lit(0).alias("length"), col("node").alias("source")
    )
    graph = materialize(
        edges.unionByName(initial_paths.distinct(), allowMissingColumns=True)
    )

    removals = []
    while (
        min_distance := graph.filter("other IS NULL").agg(F.min("length")).first()[0]
    ) is not None:
        removals.append(
            materialize(_removable(graph, min_distance, seed=len(removals)))
        )
        graph = materialize(_contract_vertices(graph, removals[-1]))

    shortest_paths = [graph.drop("other").limit(0)]
    for removed in reversed(removals):
        edges = removed.select("vertex", inline("edges"))
        known_paths = removed.filter("way IS NOT NULL").select("vertex", "way.*")
        neighbours = reduce(DataFrame.union, shortest_paths, known_paths).toDF(
            "other", "distance", "source"
        )
        extended_paths = edges.join(neighbours, "other").select(
            "vertex", col("distance") + col("length"), "source"
        )
        shortest_paths.append(
            materialize(
                _keep_shortest_paths(known_paths.union(extended_paths), "vertex")
            )
        )
    nodes = reduce(DataFrame.union, shortest_paths).filter("NOT vertex.is_group")
    return nodes.select(
        col("vertex.id").alias("node"), shiftright("length", 1).alias("hops"), "source"
    )


def _vertex(column: str, is_group: bool) -> Column:
    return struct(col(column).cast("long").alias("id"), lit(is_group).alias("is_group"))


def _removable(graph: DataFrame, nearest: int, seed: int) -> DataFrame:
    """Select the vertices to remove: those at distance `nearest` and the low-degree ones to bypass.

    Each has its shortest known path in `way`, and bypassed vertices also have their `edges`.
    A vertex is bypassed only if its hash is lower than all of its neighbours', so no two are adjacent.
    """
    edge = when(isnotnull("other"), struct("other", "length"))
    vertices = graph.groupBy("vertex").agg(
        F.min(when(isnull("other"), struct("length", "source"))).alias("way"),
        count("other").alias("degree"),
        F.min(when(isnotnull("other"), xxhash64("other", lit(seed)))).alias("lowest"),
    )
    is_final = col("way.length").eqNullSafe(nearest)
    can_bypass = (col("degree") <= _MAX_BYPASSED_DEGREE) & (
        xxhash64("vertex", lit(seed)) < col("lowest")
    )
    bypassed = vertices.filter(~is_final & (can_bypass | (col("degree") == 0))).select(
        "vertex", "way"
    )
    # Rebalance so that AQE can split the skewed join partition holding a very large group's edges.
    bypassed = bypassed.hint("rebalance").join(graph, "vertex").groupBy("vertex", "way")
    finalized = vertices.filter(is_final).select("vertex", "way")
    return bypassed.agg(collect_list(edge).alias("edges")).unionByName(
        finalized, allowMissingColumns=True
    )


def _contract_vertices(graph: DataFrame, removed: DataFrame) -> DataFrame:
    """Remove vertices and propagate their paths to their neighbours, preserving the remaining distances."""
    incident_edges = removed.select("way.*", "edges", explode("edges").alias("edge"))
    propagated_paths = incident_edges.filter("source IS NOT NULL").selectExpr(
        "edge.other", "NULL", "edge.length + length", "source"
    )
    shortcuts = incident_edges.select("edge", inline("edges")).filter(
        "other <> edge.other"
    )
    shortcuts = shortcuts.selectExpr(
        "edge.other AS vertex", "other", "edge.length + length", "NULL"
    )
    remaining = (
        graph.union(propagated_paths)
        .union(shortcuts)
        .join(removed, "vertex", "left_anti")
    )

    removed_neighbours = removed.select(
        col("vertex").alias("other"), "way", isnull("edges").alias("is_final")
    )
    remaining = remaining.join(removed_neighbours, "other", "left").filter(
        "is_final IS NOT FALSE"
    )
    contracted = remaining.select(
        "vertex",
        when(isnull("is_final"), col("other")).alias("other"),
        (col("length") + coalesce("way.length", lit(0))).alias("length"),
        coalesce("way.source", "source").alias("source"),
    )
    return _keep_shortest_paths(contracted, "vertex", "other")


def _keep_shortest_paths(paths: DataFrame, *keys: str) -> DataFrame:
    return (
        paths.groupBy(*keys)
        .agg(F.min(struct("length", "source")).alias("way"))
        .select(*keys, "way.*")
    )
