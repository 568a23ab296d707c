"""Publish the training and history tables to the catalog and check the data exposed to SQL users."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DEFAULT_RUN_DATE,
    DELIVERY_ID,
    SHOPPER_ID,
    TRAINING_MONTHS,
)
from tillwatch.functions.columns import named
from tillwatch.functions.times import month_start
from tillwatch.history.shopper import FRAUD_CASE_COUNT, LOOKBACKS, ORDER_COUNT
from tillwatch.operators.lookback import get_feature_names
from tillwatch.plans.history_table import sources_to_history_table
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source


def publish_named_tables(
    spark: SparkSession,
    source: Source,
    training_target: str | None = None,
    history_target: str | None = None,
    *,
    training_name: str = "fraud_training",
    history_name: str = "fraud_history",
    run_dates: Sequence[date] = (date(2025, 7, 31), DEFAULT_RUN_DATE),
    months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Publish both tables to the catalog for each run date in order, and summarize them through SQL after each run.

    The summary has one row per run date, stage, creation month and class. It shows whether the catalog tables reflect
    each run of :func:`sources_to_history_table`, which publishes a single run date. A table without a target is
    written to the warehouse directory.
    """
    if not run_dates:
        raise ValueError("give at least one run date")
    options = {
        "training_name": training_name,
        "history_name": history_name,
        "months": months,
    }
    summaries = []
    for run_date in run_dates:
        sources_to_history_table(
            spark, source, training_target, history_target, run_date=run_date, **options
        )
        summary = _summarize_stage(spark, "training", training_name).union(
            _summarize_stage(spark, "history", history_name)
        )
        summaries.append(
            materialize(summary.select(F.lit(run_date).alias("run_date"), "*"))
        )
    return reduce(DataFrame.union, summaries)


def _summarize_stage(spark: SparkSession, stage: str, table_name: str) -> DataFrame:
    df = spark.sql(f"SELECT * FROM {table_name}")

    def sum_if_present(column: str) -> Column:
        return (
            F.sum(column) if column in df.columns else F.lit(None).cast("long")
        ).alias(f"sum_{column}")

    stats = named(
        num_columns=F.lit(len(df.columns)),
        description=F.lit(spark.catalog.getTable(table_name).description),
        num_rows=F.count("*"),
        num_deliveries=F.count_distinct(DELIVERY_ID),
        num_shoppers=F.count_distinct(SHOPPER_ID),
    )
    totals = map(
        sum_if_present,
        ["total_price", *get_feature_names(LOOKBACKS, (ORDER_COUNT, FRAUD_CASE_COUNT))],
    )
    return df.groupBy(
        *named(stage=F.lit(stage), created_month=month_start(CREATED_AT)), FRAUD_VECTOR
    ).agg(*stats, *totals)
