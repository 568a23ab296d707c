"""Tests for graph operators against pure-Python reference implementations."""

import random

import pytest

from tests.support import frame
from tillwatch.operators import neighbours, paths
from tillwatch.operators.components import connected_components
from tillwatch.operators.neighbours import MAX_LISTED_GROUP, Neighbourhood
from tillwatch.operators.paths import find_nearest_sources
from tillwatch.operators.skew import MIN_HOT_ROWS_SETTING
from tillwatch.sources.scratch import materialize


def test_chain_star_and_cycle_each_form_one_component(spark):
    nodes = random.Random(6).sample(range(-1000, 1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
        (nodes[-1], nodes[-1]),
        (chain[0], None),
    ]
    components = connected_components(
        frame(spark, "a long, b long", edges + edges[:50])
    ).collect()
    assert sorted(components) == sorted(
        (node, min(group)) for group in (chain, star, cycle) for node in group
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(frame(spark, "a long, b long", [])).isEmpty()


@pytest.mark.parametrize("crowds", [0, 3])
def test_neighbours_are_deduplicated_across_shared_groups(spark, crowds):
    rng = random.Random(7)
    sizes = [rng.randint(1, 4) for _ in range(80)] + [MAX_LISTED_GROUP * 2] * crowds
    groups = [set(rng.sample(range(70), size)) for size in sizes]
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    adjacency = {
        node: {other for group in groups if node in group for other in group} - {node}
        for node in range(70)
    }
    neighbourhood = Neighbourhood(
        frame(spark, "delivery long, shopper long", memberships)
    )
    values_df = frame(
        spark, "shopper long, value long", [(member, member**2) for member in range(70)]
    )
    assert dict(neighbourhood.degrees().collect()) == {
        member: len(adjacent) for member, adjacent in adjacency.items() if adjacent
    }
    assert dict(neighbourhood.sums(values_df).collect()) == {
        member: sum(other**2 for other in adjacent)
        for member, adjacent in adjacency.items()
        if adjacent
    }


def test_large_group_is_not_expanded_into_pairs(spark):
    memberships_df = spark.range(200_000).selectExpr("0 AS delivery", "id AS shopper")
    assert Neighbourhood(memberships_df).degrees().groupBy(
        "degree"
    ).count().collect() == [(199_999, 200_000)]


def test_overlapping_large_groups_are_not_expanded_into_pairs(spark, monkeypatch):
    materialized_counts = []

    def materialize_and_count(df):
        materialized_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(neighbours, "materialize", materialize_and_count)
    groups_expr = "explode(array(-1, id % 40, 100 + id DIV 40))"
    grid_df = (
        spark.range(1600)
        .selectExpr(groups_expr, "id")
        .union(spark.range(1600, 1602).selectExpr("0", "id"))
    )
    degree_counts_df = Neighbourhood(grid_df).degrees().groupBy("degree").count()
    assert sorted(degree_counts_df.collect()) == [(41, 2), (1599, 1560), (1601, 40)]
    assert max(materialized_counts) <= grid_df.count()


def reference_shortest_paths(
    groups: list[set[int]], sources: list[int]
) -> dict[int, tuple]:
    """Return each member's hop count, nearest source and next hop, using one breadth-first search per source."""
    shortest = {}
    for source in sources:
        visited, frontier = {source: (0, source, None)}, [source]
        while frontier:
            edges = sorted(
                (neighbour, node)
                for node in frontier
                for group in groups
                if node in group
                for neighbour in group
            )
            frontier = list(
                dict.fromkeys(
                    neighbour for neighbour, _ in edges if neighbour not in visited
                )
            )
            for neighbour, node in edges:
                visited.setdefault(neighbour, (visited[node][0] + 1, source, node))
        shortest |= {
            member: path
            for member, path in visited.items()
            if member not in shortest or path[:2] < shortest[member][:2]
        }
    return shortest


@pytest.mark.parametrize(
    "steps", [2, 100], ids=["small parts searched in tasks", "step by step"]
)
def test_nearest_sources_match_bfs_on_cycles_stars_and_large_groups(
    spark, configure, monkeypatch, steps
):
    monkeypatch.setattr(paths, "_STEPS_BEFORE_PARTING", steps)
    configure(MIN_HOT_ROWS_SETTING, 320)
    rng = random.Random(8)
    chain, cycle = range(100, 109), range(200, 216)
    groups = [
        *(set(rng.sample(range(60), rng.randint(1, 3))) for _ in range(55)),
        *map(set, zip(chain, chain[1:])),
        *map(set, zip(cycle, [*cycle[1:], cycle[0]])),
        *({103, leaf} for leaf in range(300, 340)),
        {339, *range(400, 700)},
        {800, 801},
    ]
    sources = [100, 200, 206, 900, *rng.sample(range(60), 4)]
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    memberships_df = frame(
        spark,
        "crowd long, shopper long",
        memberships + memberships[::3] + [(None, 100), (None, 800), (0, None)],
    )
    result_df = find_nearest_sources(
        memberships_df,
        frame(spark, "shopper long", [(source,) for source in [*sources, 100, None]]),
    )
    assert sorted(result_df.collect()) == sorted(
        (member, *path)
        for member, path in reference_shortest_paths(groups, sources).items()
    )


def test_nearest_sources_traverses_entire_long_chain(spark):
    chain_df = spark.range(3000).selectExpr("id AS link", "explode(array(id, id + 1))")
    result = find_nearest_sources(chain_df, spark.range(1)).collect()
    assert sorted(result) == [
        (member, member, 0, member - 1 if member else None) for member in range(3001)
    ]


def test_nearest_sources_is_empty_without_sources(spark):
    assert find_nearest_sources(
        frame(spark, "a long, b long", [(1, 1), (1, 2)]), frame(spark, "b long", [])
    ).isEmpty()
