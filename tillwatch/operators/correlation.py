"""Pairwise correlations of many columns, each computed over the rows where both columns are non-null.

A separate aggregate per pair would update its own means, variances and ranges for every row. Rows with the same null
pattern can share those statistics, leaving one product per pair and row. The groups are then pooled for each pair.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import named, quoted
from tillwatch.functions.ratios import safe_ratio
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``num_rows`` and the Pearson ``correlation`` for each column pair ``a``, ``b``, in the order given.

    The correlation is null if either column is constant over the rows where both are non-null.
    """
    pairs = list(combinations(enumerate(map(quoted, columns)), 2))
    non_null_mask = " + ".join(
        f"IF(`{name}` IS NULL, 0L, {2**index}L)" for index, name in enumerate(columns)
    )
    values_df = df.select(*columns, F.expr(non_null_mask).alias("_present"))
    stats = {
        stat: _array_expr(f"{stat}(`{name}`)" for name in columns)
        for stat in ("mean", "min", "max")
    }
    stats_df = materialize(
        values_df.groupBy("_present").agg(*named(size=F.count("*"), **stats))
    )
    deviations = (
        f"coalesce(`{name}` - _mean[{index}], 0D) AS `{name}`"
        for index, name in enumerate(columns)
    )
    squares = _array_expr(f"sum(`{name}` * `{name}`)" for name in columns)
    products = _array_expr(
        f"struct({i} AS i, {j} AS j, sum({a} * {b}) AS products)"
        for (i, a), (j, b) in pairs
    )
    moments_df = (
        lookup_join(
            values_df, stats_df.selectExpr("_present", "mean AS _mean"), "_present"
        )
        .selectExpr("_present", *deviations)
        .groupBy("_present")
        .agg(*named(squares=squares, pairs=products))
    )
    # Add an empty placeholder group so that every pair appears even if the input is empty.
    zero_products = _array_expr(
        f"struct({i} AS i, {j} AS j, 0D AS products)" for (i, _), (j, _) in pairs
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        zero_products.alias("pairs")
    )
    pooled_df = _pool_moments(
        stats_df.join(moments_df, "_present").unionByName(
            placeholder_df, allowMissingColumns=True
        )
    )
    names = F.lit(list(columns))
    return pooled_df.select(
        *named(a=names[F.col("i")], b=names[F.col("j")]), "num_rows", "correlation"
    )


def _pool_moments(groups_df: DataFrame) -> DataFrame:
    """Combine within-group and between-group moments over the groups where both columns of a pair are non-null."""
    has_both_columns = F.expr("mean[i] + mean[j] IS NOT NULL")
    group_size = F.when(has_both_columns, F.col("size"))
    pair_window = Window.partitionBy("i", "j")

    def get_stat(stat: str, side: str) -> Column:
        return F.when(has_both_columns, F.expr(f"{stat}[{side}]"))

    def mean_offset(side: str) -> Column:
        return get_stat("mean", side) - F.sum(group_size * get_stat("mean", side)).over(
            pair_window
        ) / F.sum(group_size).over(pair_window)

    def pooled_moment(within_group: Column, a: str, b: str) -> Column:
        return F.sum(
            within_group + group_size * F.col(f"offset_{a}") * F.col(f"offset_{b}")
        )

    def root_sum_squares(side: str) -> Column:
        # Detect constant columns by their range: rounding error can leave their sum of squares nonzero.
        is_non_constant = F.min(get_stat("min", side)) < F.max(get_stat("max", side))
        return F.when(
            is_non_constant,
            F.sqrt(pooled_moment(get_stat("squares", side), side, side)),
        )

    pearson = safe_ratio(
        pooled_moment(F.col("products"), "i", "j"),
        root_sum_squares("i") * root_sum_squares("j"),
    )
    return (
        groups_df.select("size", "mean", "min", "max", "squares", F.inline("pairs"))
        .withColumns({f"offset_{side}": mean_offset(side) for side in "ij"})
        .groupBy("i", "j")
        .agg(*named(num_rows=F.coalesce(F.sum(group_size), F.lit(0)), pearson=pearson))
        .withColumn(
            "correlation", F.expr("IF(abs(pearson) > 1, signum(pearson), pearson)")
        )
    )


def _array_expr(elements: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})")
