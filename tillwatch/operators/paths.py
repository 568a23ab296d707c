"""Multi-source shortest paths, where members that share a group are one hop apart.

Each breadth-first search (BFS) step joins the frontier to its groups, then those groups to their members. A large
group therefore costs one row per member rather than one per pair, and hubs are aggregated before each shuffle.

A few steps reach most of a well-connected graph. The remainder is then split into connected components, and each one
that fits in a task is searched to completion there. This avoids thousands of passes for a chain of thousands of members.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.skew import get_min_hot_rows
from tillwatch.sources.scratch import materialize, materialize_with_cleanup

_STEPS_BEFORE_PARTING = 10


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Given (group, member) pairs and a column of source members, return each ``member`` reachable from a source.

    Each row has the minimum ``hops`` to a source (with no depth limit), the smallest ``source`` at that distance, and
    the smallest ``next_member`` on a shortest path to that source, which is null for the sources themselves.
    Duplicate rows and null groups or members are ignored.
    """
    memberships = memberships.toDF("group", "member").dropna()
    seeds = sources.toDF("member").dropna().distinct()

    def run_bfs() -> DataFrame:
        shared = (
            memberships.groupBy("group")
            .agg(F.expr("min(member) < max(member) AS is_shared"))
            .where("is_shared")
        )
        graph = materialize(lookup_join(memberships, shared, "group", "left_semi"))
        seed_exprs = (
            "member",
            "0 AS hops",
            "member AS source",
            "IF(false, member, NULL) AS next_member",
        )
        settled = []
        levels = [materialize(seeds.selectExpr(*seed_exprs))]
        for hops in count(1):
            frontier = materialize(_expand_frontier(graph, levels[-2:], hops))
            if frontier.isEmpty():
                return reduce(DataFrame.union, settled + levels)
            if hops % _STEPS_BEFORE_PARTING == 0:
                visited = reduce(DataFrame.union, levels)
                paths, graph = _search_small_components(
                    lookup_join(graph, visited, "member", "left_anti"), frontier, hops
                )
                settled = [*settled, materialize(visited.union(paths))]
                levels = []
            levels.append(frontier)

    return materialize_with_cleanup(memberships.sparkSession, run_bfs)


def _expand_frontier(
    graph: DataFrame, last_levels: list[DataFrame], hops: int
) -> DataFrame:
    """Return the unvisited neighbours of the last level. Visited ones can only be in the last two levels."""
    candidate = F.struct("source", F.col("member").alias("next_member"))
    groups = (
        lookup_join(graph, last_levels[-1], "member", "inner")
        .groupBy("group")
        .agg(F.min(candidate).alias("best"))
    )
    reached = (
        lookup_join(graph, groups, "group", "inner")
        .groupBy("member")
        .agg(F.min("best").alias("best"))
    )
    visited = reduce(DataFrame.union, last_levels).select("member")
    return reached.join(visited, "member", "left_anti").select(
        "member", F.lit(hops).alias("hops"), "best.*"
    )


def _search_small_components(
    graph: DataFrame, frontier: DataFrame, frontier_hops: int
) -> tuple[DataFrame, DataFrame]:
    """Return the paths beyond the frontier in components that fit in one task, and the graph of larger components.

    Components with no frontier member are unreachable and are excluded from both results.
    """

    def search_component(component: list[dict]) -> Iterator[tuple]:
        member_groups = defaultdict(list)
        group_members = defaultdict(list)
        for row in component:
            member_groups[row["member"]].append(row["group"])
            group_members[row["group"]].append(row["member"])
        level = {
            (row["source"], row["member"])
            for row in component
            if row["source"] is not None
        }
        visited = {member for _, member in level}
        hops = frontier_hops
        while level:
            sorted_level, level, hops = sorted(level), [], hops + 1
            for source, parent in sorted_level:
                for member in {
                    m
                    for group in member_groups[parent]
                    for m in group_members.pop(group, ())
                } - visited:
                    visited.add(member)
                    level.append((source, member))
                    yield member, hops, source, parent

    paths_type = ArrayType(frontier.schema.toNullable())

    @F.arrow_udf(paths_type)
    def bfs_udf(components: pa.Array) -> pa.Array:
        return pa.array(
            [list(search_component(rows.as_py())) for rows in components],
            to_arrow_type(paths_type),
        )

    graph = materialize(graph)
    edges = lookup_join(
        graph, graph.groupBy("group").agg(F.min("member")), "group"
    ).drop("group")
    members = (
        connected_components(edges)
        .toDF("member", "part")
        .join(frontier, "member", "left")
    )
    labelled = materialize(
        lookup_join(
            graph, members.select("member", "part", "source"), "member", "inner"
        )
    )
    fits = F.count("*") <= get_min_hot_rows(graph.sparkSession)
    reachable = (
        labelled.groupBy("part")
        .agg(fits.alias("fits"), F.count("source").alias("starts"))
        .where("starts > 0")
    )
    labelled = lookup_join(labelled, reachable, "part", "inner")
    small = (
        labelled.where("fits")
        .groupBy("part")
        .agg(F.expr("collect_list(struct(group, member, source)) AS rows"))
    )
    return small.select(F.inline(bfs_udf("rows"))), materialize(
        labelled.where("NOT fits").select(*graph.columns)
    )
