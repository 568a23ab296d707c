"""Exact order statistics per group, without sorting a whole group in a single task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import named
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import RunningTotal, running_totals
from tillwatch.sources.scratch import materialize

# Histogram buckets have equal width in log(1 + |value|), which is below 710 for any double and so bounds their number.
_BANDS_PER_UNIT = 256


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return ``num_values`` and a ``percentiles`` array over each group's non-null values. Null is a valid key.

    Percentile p of n values is the value at rank ceil(n * p / 100) in ascending order. A coarse histogram first finds
    the narrow buckets containing those ranks, so only the values in those buckets are shuffled and ranked.
    """

    def reaches_percentile(rank_sql: str, percent: int) -> Column:
        return F.expr(f"({rank_sql}) * 100 >= num_values * {percent:d}")

    bucket = F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_UNIT)
    bucketed_df = df.filter(F.isnotnull(value_col)).select(
        *keys, value_col, bucket.alias("_band")
    )
    bucket_key = F.struct(*keys, "_band").alias("_cell")
    window = Window.partitionBy(*keys)
    cum_count = F.sum("count").over(window.orderBy("_band"))
    target_buckets = materialize(
        bucketed_df.groupBy(*keys, "_band")
        .count()
        .select(
            bucket_key,
            *named(
                num_values=F.sum("count").over(window),
                _below=cum_count - F.col("count"),
                _through=cum_count,
            ),
        )
        .filter(
            reduce(
                or_,
                (
                    reaches_percentile("_through", p) & ~reaches_percentile("_below", p)
                    for p in percents
                ),
            )
        )
    )
    # Prefilter on a hash of the bucket key, which is cheaper to look up, then run the exact join on the few rows left.
    filtered_df = bucketed_df.withColumn("_hash", F.xxhash64(*keys, "_band"))
    filtered_df = lookup_join(
        filtered_df,
        target_buckets.select(F.xxhash64("_cell").alias("_hash")),
        "_hash",
        "left_semi",
    )
    histogram = filtered_df.groupBy(*keys, "_band", value_col).count()
    candidates = materialize(
        lookup_join(
            histogram.select("*", bucket_key), target_buckets, "_cell", "inner"
        ).drop("_cell")
    )
    entries = candidates.select(*keys, "_band", value_col, "count")
    rank_in_bucket = RunningTotal("_rank", "sum", "count")
    ranked_df = running_totals(
        entries, candidates.drop("count"), [*keys, "_band"], value_col, [rank_in_bucket]
    )
    percentile_aggs = (
        F.min(F.when(reaches_percentile("_below + _rank", p), F.col(value_col)))
        for p in percents
    )
    return ranked_df.groupBy(*keys, "num_values").agg(
        F.array(*percentile_aggs).alias("percentiles")
    )
