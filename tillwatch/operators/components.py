"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
and the number of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize, materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each non-isolated ``node`` and the smallest ID in its ``component``."""
    directed_edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )

    def contract_until_converged() -> DataFrame:
        parent_edges = materialize(directed_edges.distinct())
        while True:
            parent_edges = materialize(_small_star(_large_star(parent_edges)))
            if parent_edges.filter("moved").isEmpty():
                return parent_edges

    parent_edges = materialize_with_cleanup(
        edges.sparkSession, contract_until_converged
    )
    return parent_edges.selectExpr("node", "parent AS component").union(
        parent_edges.select("parent", "parent").distinct()
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent").selectExpr(
        "node", "coalesce(smallest, parent) AS parent", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its other parents to the node's smallest parent."""
    return (
        lookup_join(edges, _find_min_parents(edges), "node", "inner")
        .selectExpr(
            "IF(parent = smallest, node, parent) AS node",
            "smallest AS parent",
            "moved OR parent <> smallest AS moved",
        )
        .groupBy("node", "parent")
        .agg(F.bool_or("moved").alias("moved"))
    )
