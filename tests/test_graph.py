"""Tests that compare graph algorithms with iterative Python reference implementations."""

import random
from itertools import pairwise

from tallyvault.operators import graph
from tests.build import create_dataframe
from tests.compare import assert_same_rows


def test_resolve_roots_follows_long_chains_and_returns_null_for_cycles(
    spark, either_way
):
    chain = random.Random(1).sample(range(1000), 70)
    cyclic_path = [2000, 2001, 2002, 2003, 2004, 2002]
    leaf_parents = {leaf: chain[60] for leaf in range(3000, 3040)}
    parents = (
        dict(pairwise(chain))
        | dict(pairwise(cyclic_path))
        | leaf_parents
        | {4000: 4001, 4001: 4000}
    )

    def find_root(node):
        for hops in range(len(parents) + 1):
            if node not in parents:
                return node, hops
            node = parents[node]
        return None, None

    roots_df = graph.resolve_roots(
        create_dataframe(spark, parents.items(), "node bigint, target bigint")
    )
    assert_same_rows(roots_df, [(node, *find_root(node)) for node in parents])


def test_connected_components_of_path_star_and_random_graphs(spark, either_way):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(100), 60)))
    edges += [(240, leaf) for leaf in range(200, 250) if leaf != 240]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(55)] * 2
    component_ids = {node: node for edge in edges for node in edge}
    for _ in range(len(component_ids)):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    components_df = graph.connected_components(
        create_dataframe(spark, [*edges, (999, 999)], "node bigint, other bigint")
    )
    assert_same_rows(components_df, list(component_ids.items()))


def test_nearest_seed_breaks_distance_ties_by_lowest_key(spark, either_way):
    groups = [
        (9, 20),
        (8, 21),
        (20, 22),
        (21, 22),
        (22, 23),
        (1, 24),
        (24, 25),
        (25, 26),
        (26, 23),
        (40, 41),
    ]
    groups.append((23, *range(100, 120)))
    memberships = [
        (node, group_id) for group_id, nodes in enumerate(groups) for node in nodes
    ]
    expected = {seed: (0, seed) for seed in (1, 8, 9, 77)}
    for _ in groups:
        for nodes in groups:
            candidates = [
                (expected[node][0] + 1, expected[node][1])
                for node in nodes
                if node in expected
            ]
            expected |= {
                node: min(*candidates, expected.get(node, candidates[0]))
                for node in nodes
                if candidates
            }
    seeds_df = create_dataframe(spark, [(1,), (8,), (9,), (9,), (77,)], "node bigint")
    nearest_df = graph.find_nearest_seeds(
        create_dataframe(spark, memberships, "node bigint, grp int"), seeds_df
    )
    assert_same_rows(
        nearest_df,
        [(node, *distance_and_seed) for node, distance_and_seed in expected.items()],
    )
