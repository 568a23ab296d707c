"""Row-level time, charge and item features derived from the deliveries table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import (
    BATCH_ID,
    CREATED_AT,
    DELIVERY_ID,
    MAIN_STOREFRONT_ID,
    REGION_ID,
    TRAINING_MONTHS,
)
from tillwatch.functions.columns import named
from tillwatch.functions.ratios import relative_change, safe_ratio, signed_total
from tillwatch.functions.times import minute_diff, recent_cutoff
from tillwatch.sources.tables import Source, read_table

DETAIL_COLUMNS = (
    "delivery_type",
    "delivery_state",
    "is_unattended",
    "fulfillment_method",
    REGION_ID,
)


def is_main_storefront() -> Column:
    return F.col("whitelabel_id") == MAIN_STOREFRONT_ID


def is_recent(run_date: date, months: int = TRAINING_MONTHS) -> Column:
    return F.col(CREATED_AT) >= recent_cutoff(run_date, months)


def filter_model_population(
    deliveries: DataFrame, run_date: date, months: int = TRAINING_MONTHS
) -> DataFrame:
    """Filter to the training and scoring population: main-storefront deliveries from the last ``months`` months."""
    return deliveries.filter(is_main_storefront() & is_recent(run_date, months))


def time_columns() -> list[Column]:
    def minutes_between(start: str, end: str) -> Column:
        return minute_diff(f"{start}_date_time_utc", f"{end}_date_time_utc")

    planned_minutes = minutes_between("planned_delivery_start", "planned_delivery_end")
    actual_minutes = minutes_between("delivery_started", "delivered")
    is_canceled = F.isnotnull("delivery_canceled_date_time_utc")
    return named(
        planned_delivery_time=planned_minutes,
        actual_delivery_time=actual_minutes,
        delivery_time_deviation=actual_minutes - planned_minutes,
        delivery_time_ratio=safe_ratio(actual_minutes, planned_minutes),
        order_to_delivery_start_time=minutes_between(
            "order_placed", "delivery_started"
        ),
        delivery_window_duration=minutes_between("window_starts", "window_ends"),
        total_order_delivery_time=minutes_between("order_placed", "delivered"),
        delivery_canceled_time=F.when(
            is_canceled, minutes_between("delivery_started", "delivery_canceled")
        ).otherwise(0),
        distance_from_home="distance_from_home",
    )


def charge_columns() -> list[Column]:
    final_charge = F.col("final_charge_amt")
    initial_charge = F.col("initial_charge_amt")
    # Brand promotions are stored as negative amounts, the other discounts as positive ones.
    brand_discount = "cpg_delivery_promotion_discount_amt"
    other_discounts = ("delivery_promotion_discount_amt", "deal_discount_amt")
    total_discount = signed_total(minus=[brand_discount], plus=other_discounts)
    return named(
        average_spend_per_item=safe_ratio(final_charge, "num_items"),
        overspend_ratio=relative_change(
            final_charge, initial_charge, unchanged_is_zero=True
        ),
        cpg_delivery_promotion_discount_amt=F.negative(brand_discount),
        **{name: name for name in other_discounts},
        total_discount_amt=total_discount,
        discount_effectiveness_ratio=F.when(
            final_charge == initial_charge, 0.0
        ).otherwise(safe_ratio(total_discount, final_charge - initial_charge)),
        final_to_total_charged_ratio=safe_ratio(final_charge, "total_charged_amt"),
        admin_refund_ratio=safe_ratio("admin_refund_amt", final_charge),
        charge_to_retailer_ratio=safe_ratio(final_charge, "final_retailer_total_amt"),
    )


def tip_refund_columns() -> list[Column]:
    refunded_ratio = safe_ratio("num_refunded_items", "num_items")
    return named(
        tip_amt="tip_amt",
        tip_change_ratio=relative_change("tip_amt", "initial_tip_amt"),
        tip_percentage=safe_ratio("tip_amt", "final_charge_amt"),
        **{
            name: name
            for name in ("num_items", "num_refunded_items", "num_delivered_items")
        },
        refunded_item_ratio=refunded_ratio,
        refund_impact=refunded_ratio * safe_ratio("final_charge_amt", "num_items"),
    )


def compute_delivery_features(deliveries: DataFrame) -> DataFrame:
    """Compute time, charge and tip/refund features per row, keeping the IDs, creation time and detail columns."""
    features = (*time_columns(), *charge_columns(), *tip_refund_columns())
    return deliveries.select(
        DELIVERY_ID, BATCH_ID, CREATED_AT, *features, *DETAIL_COLUMNS
    )


def delivery_time_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute planned, actual and waiting times in minutes for each delivery."""
    return (
        read_table(spark, source, "deliveries")
        .select(DELIVERY_ID, *time_columns())
        .distinct()
    )


def delivery_charge_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute overspend, discounts and charge ratios for each delivery."""
    return (
        read_table(spark, source, "deliveries")
        .select(DELIVERY_ID, *charge_columns())
        .distinct()
    )


def delivery_tip_refund_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute tip changes and refund ratios for each delivery."""
    return (
        read_table(spark, source, "deliveries")
        .select(DELIVERY_ID, *tip_refund_columns())
        .distinct()
    )
