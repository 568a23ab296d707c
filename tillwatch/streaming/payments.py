"""Streaming jobs for point-of-sale card payments and shopper wage entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import DELIVERY_ID, SHOPPER_ID
from tillwatch.features.swipes import compute_swipe_features, with_shopper_attributes
from tillwatch.features.wages import wage_aggregates
from tillwatch.functions.ratios import safe_ratio
from tillwatch.sources.store import REMOVED, VersionedTable
from tillwatch.sources.tables import Source, read_table
from tillwatch.streaming.runner import (
    process_micro_batches,
    deduplicate_stream,
    read_stream,
    upsert_changes,
)

DECLINE_WINDOW_DAYS = 7


def stream_wage_ratios(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None
) -> DataFrame:
    """Upsert each delivery's pay ratios as wage entries and late clawbacks arrive."""
    table = VersionedTable.at(spark, target, "wage-ratios", table_name)
    wages_df = read_stream(spark, source, "wages").filter(F.isnotnull(DELIVERY_ID))
    ratios_df = wages_df.groupBy(DELIVERY_ID).agg(
        F.count("*").alias("num_entries"), *wage_aggregates()
    )
    return upsert_changes(
        ratios_df, table, [DELIVERY_ID], "Pay ratios of every delivery."
    )


def stream_swipe_features(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None
) -> DataFrame:
    """Append the deduplicated swipe features of incoming card payments to a table."""
    table = VersionedTable.at(spark, target, "swipe-features", table_name)
    actors_df = read_table(spark, source, "actors")

    def write_batch(swipes_df: DataFrame, batch_id: int) -> None:
        if table.mark() == batch_id:
            # This batch is already committed, but it must be re-executed to update the deduplication state.
            swipes_df.write.format("noop").mode("append").save()
        else:
            table.append(
                with_shopper_attributes(swipes_df, actors_df),
                "Swipe features of card payments.",
                mark=batch_id,
            )

    return process_micro_batches(
        deduplicate_stream(
            compute_swipe_features(read_stream(spark, source, "payments"))
        ),
        table,
        write_batch,
    )


def stream_declined_swipe_windows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None
) -> DataFrame:
    """Aggregate each shopper's card swipes over 7-day windows that slide daily, keeping only windows with declines."""
    table = VersionedTable.at(spark, target, "declined-swipes", table_name)
    key_cols = (SHOPPER_ID, "window_start")
    swipe_time_col = "latest_swipe_datetime_pt"
    count_cols = ("num_swipes", "num_declined_swipes")
    payments_df = read_stream(spark, source, "payments").dropna(
        subset=[SHOPPER_ID, swipe_time_col, *count_cols]
    )
    window_starts = F.array(
        *(
            F.date_sub(F.col(swipe_time_col).cast("date"), offset)
            for offset in range(DECLINE_WINDOW_DAYS)
        )
    )
    windows_df = (
        deduplicate_stream(payments_df)
        .withColumn("window_start", F.explode(window_starts))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("num_payments"),
            *(F.sum(column).alias(column) for column in count_cols)
        )
        .withColumn(
            "declined_swipe_ratio", safe_ratio("num_declined_swipes", "num_swipes")
        )
    )
    # A correction with a negative count can cancel out a stored window's declines, so emit a tombstone for it.
    changes_df = windows_df.withColumn(REMOVED, F.col("num_declined_swipes") <= 0)
    return upsert_changes(
        changes_df, table, key_cols, "Shoppers' 7-day windows with declined swipes."
    )
