"""Subtree totals for a forest, computed by pointer doubling.

After iteration i, each node holds the totals of its descendants fewer than 2**i edges away and points to the ancestor
exactly 2**i edges away. Each iteration adds the node's totals to that ancestor and doubles the pointer distance. A
chain of a million nodes takes twenty iterations, and contributions to a node with many children are partially
aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize, materialize_with_cleanup


def subtree_totals(
    forest_df: DataFrame, amount_columns: Sequence[str], *, node: str, parent: str
) -> DataFrame:
    """Sum ``amount_columns`` over each ``node`` and all of its descendants, at any depth.

    Nodes must be unique and non-null. A node whose ``parent`` is null or missing from the input is a root. Null amounts
    count as zero. Raises ``ValueError`` if the parent links form a cycle.
    """

    def double_pointers(totals_df: DataFrame) -> DataFrame:
        active_df = totals_df.filter(F.isnotnull(parent))
        contributions_df = active_df.groupBy(F.col(parent).alias(node)).agg(
            F.struct(*(F.sum(name).alias(name) for name in amount_columns)).alias(
                "_handed"
            )
        )
        next_ancestors_df = lookup_join(
            active_df, active_df.select(node, parent).toDF(parent, "_further"), parent
        )
        all_nodes_df = next_ancestors_df.unionByName(
            totals_df.filter(F.isnull(parent)), allowMissingColumns=True
        )
        sums = (
            (F.col(name) + F.zeroifnull(F.col("_handed")[name])).alias(name)
            for name in amount_columns
        )
        return all_nodes_df.join(contributions_df, node, "left").select(
            node, F.col("_further").alias(parent), *sums
        )

    def compute_totals() -> DataFrame:
        totals_df = materialize(
            forest_df.select(node, parent, *amount_columns).fillna(
                0, list(amount_columns)
            )
        )
        iterations_left = totals_df.count().bit_length()
        while not totals_df.filter(F.isnotnull(parent)).isEmpty():
            if iterations_left == 0:
                raise ValueError(f"following {parent} leads in a circle")
            totals_df = materialize(double_pointers(totals_df))
            iterations_left = iterations_left - 1
        return totals_df.drop(parent)

    return materialize_with_cleanup(forest_df.sparkSession, compute_totals)
