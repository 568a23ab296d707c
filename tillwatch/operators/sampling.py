"""Downsampling one class to a maximum number of rows."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.scratch import materialize

_BANDS_PER_HALVING = 4


def cap_class_sample(
    rows: DataFrame,
    label: str,
    class_value: object,
    cap: int,
    *,
    seed: int | None = None,
) -> DataFrame:
    """Uniformly downsample the rows labelled ``class_value`` to at most ``cap``, keeping all other rows."""
    in_class = F.col(label).eqNullSafe(class_value)
    sampled_df = take_lowest_draws(rows.filter(in_class), F.rand(seed), cap)
    return rows.filter(~in_class).unionByName(sampled_df)


def take_lowest_draws(
    rows: DataFrame, draw: Column, cap: int, tie_breakers: Sequence[Column] = ()
) -> DataFrame:
    """Return the ``cap`` rows with the lowest ``draw`` (0 to 1), materialized so all readers see the same sample.

    A plain top-k would send ``cap`` rows from every input partition to one task. Instead, a histogram of the draws
    gives a threshold that prefilters the input to a small multiple of ``cap`` rows.
    """
    if cap < 0:
        raise ValueError(f"the cap must not be negative, but is {cap}")
    # Log-scale buckets are narrowest near 0, where the selected rows are, and span at most 64 powers of two.
    bucket = F.ceil(F.log2(F.col("_draw") + 2.0**-64) * _BANDS_PER_HALVING)
    candidates_df = rows.withColumn("_draw", draw).withColumn("_band", bucket)
    histogram = sorted(candidates_df.groupBy("_band").count().collect())
    # Twice the cap leaves enough rows even if recomputation changes the row order and therefore the draws.
    min_candidates, num_candidates = 2 * cap + 100, 0
    for (max_bucket, _), num_candidates in zip(
        histogram, accumulate(count for _, count in histogram)
    ):
        if num_candidates >= min_candidates:
            candidates_df = candidates_df.filter(F.col("_band") <= max_bucket)
            break
    # Tied draws can leave far more candidates. A per-partition top-k then keeps the final merge small.
    num_partitions = math.isqrt(num_candidates // min_candidates)
    if num_partitions > 1:
        candidates_df = candidates_df.repartition(num_partitions)
    return materialize(
        candidates_df.orderBy("_draw", *tie_breakers).limit(cap).drop("_draw", "_band")
    )
