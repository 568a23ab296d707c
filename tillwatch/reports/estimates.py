"""Approximate reports that use fixed-size sketches to avoid a full sort or shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.domain import (
    CREATED_AT,
    IS_FRAUD_CASE,
    MEASURE_COLUMNS,
    REGION_ID,
    SHOPPER_ID,
)
from tillwatch.functions.columns import named
from tillwatch.history.shopper import FOUR_WEEKS, read_history_base, drop_null_keys
from tillwatch.sources.tables import Source, read_table

PERCENTILES = (1, 25, 50, 75, 95, 99)

# Sketch sizes. KLL: rank error of about 0.15 percentage points. HyperLogLog: standard error of 0.8%.
# Frequent items: count error within 0.03% of the total row count.
KLL_SIZE = 2000
HLL_LOG2_SIZE = 14
TRACKED_SHOPPERS = 10_000

MERGE_GROUPS = 256


def approx_feature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail percentiles of each measure per region, for setting outlier thresholds."""
    sketches = (
        read_history_base(spark, source, REGION_ID)
        .filter(F.isnotnull(REGION_ID))
        .groupBy(REGION_ID, _merge_salt())
        .agg(
            *(
                F.kll_sketch_agg_double(F.col(measure).cast("double"), KLL_SIZE).alias(
                    measure
                )
                for measure in MEASURE_COLUMNS
            )
        )
        .unpivot(REGION_ID, list(MEASURE_COLUMNS), "feature", "sketch")
        .filter(F.kll_sketch_get_n_double("sketch") > 0)
        .groupBy(REGION_ID, "feature")
        .agg(F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percent / 100 for percent in PERCENTILES])
    )
    per_percentile = F.arrays_zip(
        *named(percentile=F.lit(list(PERCENTILES)), estimate=estimates)
    )
    num_values = F.kll_sketch_get_n_double("sketch").alias("num_values")
    quantiles = sketches.select(
        REGION_ID, "feature", num_values, F.inline(per_percentile)
    )
    return quantiles.select(
        REGION_ID, "feature", "percentile", "num_values", "estimate"
    )


def approx_active_shoppers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct active shoppers and shoppers with fraud over a rolling 28 days, per region and day.

    Shoppers are pre-aggregated into daily sketches, so the window runs over one row per region and calendar day.
    """
    shoppers = {
        "active_shoppers": F.col(SHOPPER_ID),
        "fraud_shoppers": F.when(F.expr(IS_FRAUD_CASE), F.col(SHOPPER_ID)),
    }
    sketches = {
        name: F.hll_sketch_agg(shopper, HLL_LOG2_SIZE)
        for name, shopper in shoppers.items()
    }
    daily_sketches = (
        drop_null_keys(read_history_base(spark, source, REGION_ID))
        .filter(F.isnotnull(REGION_ID))
        .groupBy(REGION_ID, F.col(CREATED_AT).cast("date").alias("activity_date"))
        .agg(*named(num_rows=F.count("*"), **sketches))
    )
    window = (
        Window.partitionBy(REGION_ID)
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(1 - FOUR_WEEKS.days, 0)
    )
    return daily_sketches.select(
        REGION_ID,
        "activity_date",
        F.sum("num_rows").over(window).alias("num_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(name)
            for name in shoppers
        ),
    )


def approx_heavy_shoppers(
    spark: SparkSession, source: Source, *, min_share: float = 0.005
) -> DataFrame:
    """Find shoppers who pick at least ``min_share`` of all items, which suggests shared or automated accounts.

    The threshold is set 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(TRACKED_SHOPPERS, 40 * top_k)
    return (
        read_table(spark, source, "order_items")
        .filter(F.isnotnull(SHOPPER_ID))
        .groupBy(_merge_salt())
        .agg(
            *named(
                items=F.count("*"),
                sketch=F.expr(f"approx_top_k_accumulate({SHOPPER_ID}, {max_tracked})"),
            )
        )
        # Group by a constant: a global aggregation would also emit a sketch for an empty partition and fail on it.
        .groupBy(F.lit("all"))
        .agg(
            *named(
                total_items=F.sum("items"),
                sketch=F.expr(f"approx_top_k_combine(sketch, {max_tracked})"),
            )
        )
        .select(
            "total_items",
            F.expr(
                f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({SHOPPER_ID}, estimated_items)"
            ),
        )
        .filter(F.col("estimated_items") >= threshold * F.col("total_items"))
        .select(SHOPPER_ID, "estimated_items", "total_items")
    )


def _merge_salt() -> Column:
    """Return a salt column that spreads the merging of per-partition sketches over many tasks before the final merge."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
