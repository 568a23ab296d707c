"""Wage composition features per delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import DELIVERY_ID
from tillwatch.functions.columns import named
from tillwatch.functions.ratios import (
    money_sum,
    ratio_of_sums,
    safe_ratio,
    snap_to_zero,
)
from tillwatch.sources.tables import Source, read_table


def wage_aggregates() -> list[Column]:
    """Return the aggregate expressions for a delivery's wage features, shared by batch and streaming jobs."""
    canceled_wages = money_sum("amt_deactivated_wages_total")
    combined_wages = snap_to_zero(
        canceled_wages + money_sum("amt_delivered_wages_total")
    )
    return named(
        delivered_to_total_wages_ratio=ratio_of_sums(
            "amt_delivered_wages_total", "amt_wages_total"
        ),
        adjusted_bonus_ratio=ratio_of_sums("amt_wages_shopper_bump", "amt_wages_total"),
        total_amt_deactivated_wages_total=canceled_wages,
        cancellation_to_completion_ratio=safe_ratio(canceled_wages, combined_wages),
        tip_to_other_wage_ratio=ratio_of_sums("amt_wages_tip", "amt_wages_other"),
        has_return_bump=F.max("has_return_bump"),
    )


def wage_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each delivery's wage composition as ratios of its summed wage entries."""
    return (
        read_table(spark, source, "wages").groupBy(DELIVERY_ID).agg(*wage_aggregates())
    )
