"""Validate deliveries and quarantine those with invalid values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import DELIVERY_ID
from tillwatch.sources.store import VersionedTable
from tillwatch.sources.tables import Source, read_table

# Maps each rule name to its violation condition. A condition that evaluates to null is not a violation.
VALIDATION_RULES = {
    "no_created_time": "delivery_created_date_time_utc IS NULL",
    "delivered_before_start": "delivered_date_time_utc < delivery_started_date_time_utc",
    "window_reversed": "window_ends_date_time_utc < window_starts_date_time_utc",
    "delivered_and_canceled": "delivered_date_time_utc IS NOT NULL AND delivery_canceled_date_time_utc IS NOT NULL",
    "negative_charge": "final_charge_amt < 0 OR initial_charge_amt < 0",
    "refunds_exceed_items": "num_refunded_items > num_items",
}

# Partition IDs of the output table.
CLEAN, QUARANTINE = 0, 1


def broken_rules() -> Column:
    """Return an array column with the names of the rules that a delivery violates."""
    return F.array_compact(
        F.array(
            *(
                F.when(F.expr(condition), rule)
                for rule, condition in VALIDATION_RULES.items()
            )
        )
    )


def delivery_validation(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
) -> DataFrame:
    """Write deduplicated deliveries as clean or quarantined, with their broken rules; return one row per violation.

    Clean and quarantined rows are two partitions of one table and are committed atomically. Read them with
    ``read([CLEAN])`` and ``read([QUARANTINE])``.
    """
    deliveries_df = (
        read_table(spark, source, "deliveries")
        .distinct()
        .withColumn("broken_rules", broken_rules())
    )
    partition_expr = f"IF(size(broken_rules) = 0, {CLEAN}, {QUARANTINE})"
    table = VersionedTable.at(
        spark, target, "validated", table_name, lambda _: partition_expr
    )
    table.replace(
        deliveries_df,
        "Deliveries, and the rules against impossible times, amounts or counts that each breaks.",
    )
    return table.read([QUARANTINE]).select(
        DELIVERY_ID, F.explode("broken_rules").alias("broken_rule")
    )
