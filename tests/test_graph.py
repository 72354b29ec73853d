from __future__ import annotations

import random
from itertools import pairwise
from unittest.mock import patch

from tellerlake.operators import graph
from tellerlake.operators.graph import connected_components, find_nearest_sources
from tests.support import create_df, collect_sorted_tuples


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(5).sample(range(300), 300)
    star_edges = [(1199, leaf) for leaf in range(1000, 1199)]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    edges_df = create_df(
        spark,
        "one bigint, other bigint",
        [*pairwise(path_nodes), *star_edges, *cycle_edges, (7777, 7777)],
    )
    expected = [range(-3, 0), range(300), range(1000, 1200)]
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        (node, nodes[0], len(nodes)) for nodes in expected for node in nodes
    ]


def test_finds_nearest_source_and_breaks_ties_by_lowest_id(spark):
    groups = [(9, 2), (2, 3), (3, 4, 5), (4, 1), (5, 6), (6, 7), (20, 21), (30,)]
    rows = [
        (node, group_id) for group_id, group in enumerate(groups * 2) for node in group
    ]
    memberships_df = create_df(spark, "node int, group int", rows)
    nearest_df = find_nearest_sources(
        memberships_df, create_df(spark, "node int", [(9,), (1,), (1,), (30,)])
    )
    assert collect_sorted_tuples(nearest_df) == [
        (1, 0, 1),
        (2, 1, 9),
        (3, 2, 1),
        (4, 1, 1),
        (5, 2, 1),
        (6, 3, 1),
        (7, 4, 1),
        (9, 0, 9),
        (30, 0, 30),
    ]


def test_search_traverses_large_group(spark):
    large_group_df = spark.range(120_000).selectExpr("id", "0")
    memberships_df = large_group_df.union(
        create_df(spark, "node bigint, group int", [(7, 1), (-1, 1)])
    )
    nearest_df = find_nearest_sources(
        memberships_df, create_df(spark, "node bigint", [(-1,)])
    )
    assert collect_sorted_tuples(nearest_df.groupBy("hops", "source").count()) == [
        (0, -1, 1),
        (1, -1, 1),
        (2, -1, 119_999),
    ]


def test_search_converges_in_few_iterations_on_long_path_and_random_graph(spark):
    rng = random.Random(2)
    path_nodes = rng.sample(range(1001), 1001)
    groups = [
        *pairwise(path_nodes),
        *(rng.sample(range(2000, 2300), rng.choice([2, 2, 3, 6])) for _ in range(150)),
    ]
    sources = [path_nodes[0], path_nodes[-1], *range(2000, 2004)]

    expected, frontier = {source: (0, source) for source in sources}, sources
    while frontier:
        candidates = [
            (expected[src], dst)
            for group in groups
            for src in set(group) & set(frontier)
            for dst in group
        ]
        frontier = {
            dst: (hops + 1, source)
            for (hops, source), dst in sorted(candidates, reverse=True)
            if dst not in expected
        }
        expected |= frontier

    memberships_df = create_df(
        spark,
        "node int, group int",
        [(node, group_id) for group_id, group in enumerate(groups) for node in group],
    )
    with patch.object(graph, "_removable", wraps=graph._removable) as removable_spy:
        actual = collect_sorted_tuples(
            find_nearest_sources(
                memberships_df, create_df(spark, "node int", zip(sources))
            )
        )
    assert actual == sorted((node, *nearest) for node, nearest in expected.items())
    assert (
        path_nodes[500],
        500,
        min(sources[:2]),
    ) in actual and removable_spy.call_count <= 25
