"""Rolling 28-day baselines for a delivery: region fraud rate, store picking time and shopper wages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import BATCH_ID, CREATED_AT, DELIVERY_ID, REGION_ID, SHOPPER_ID
from tillwatch.features.batches import phase_duration_minutes
from tillwatch.functions.columns import named
from tillwatch.functions.ratios import safe_ratio, snap_to_zero
from tillwatch.history.shopper import (
    FOUR_WEEKS,
    FRAUD_CASE_COUNT,
    HISTORY_KEY,
    ORDER_COUNT,
    get_paid_delivery_keys,
    read_history_base,
)
from tillwatch.operators.aggregates import Count, Feature, Mean, Sum
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.lookback import lookback_features
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source, read_tables

REGION_MEASURES = (
    "refunded_item_ratio",
    "overspend_ratio",
    "delivery_time_ratio",
    "delta_actual_vs_predicted_mileage",
)
STORE_ID = "warehouse_location_id"


def region_lookback_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraud rate and behavioural averages of each delivery's region over the previous 28 days."""
    base = read_history_base(spark, source, REGION_ID).filter(
        F.isnotnull(REGION_ID) & F.isnotnull(CREATED_AT)
    )
    means = [Mean(f"avg_{measure}", measure) for measure in REGION_MEASURES]
    anchor_columns = (DELIVERY_ID, REGION_ID, CREATED_AT)
    return _aggregate_last_28_days(
        base,
        anchor_columns,
        REGION_ID,
        CREATED_AT,
        [ORDER_COUNT, FRAUD_CASE_COUNT, *means],
    ).select(
        *anchor_columns,
        ORDER_COUNT.name,
        FRAUD_CASE_COUNT.name,
        safe_ratio(FRAUD_CASE_COUNT.name, ORDER_COUNT.name).alias("fraud_rate"),
        *(mean.name for mean in means),
    )


def store_picking_lookback(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each trip's picking minutes per item and its store's baseline over the previous 28 days.

    Trips without a store, creation time, items or valid picking time are excluded from both the output and the baseline.
    """
    tables = read_tables(spark, source, "picking_sets", "deliveries")
    deliveries = (
        tables["deliveries"].select(DELIVERY_ID, BATCH_ID, "num_items").distinct()
    )
    item_counts = deliveries.groupBy(BATCH_ID).agg(F.sum("num_items").alias("items"))
    trips = materialize(
        tables["picking_sets"]
        .select(
            F.col("id").alias(BATCH_ID),
            STORE_ID,
            "created_at",
            phase_duration_minutes("picking").alias("minutes"),
        )
        .join(item_counts, BATCH_ID)
        .filter(
            f"{STORE_ID} IS NOT NULL AND created_at IS NOT NULL AND minutes >= 0 AND items > 0"
        )
    )
    features = [
        Count("store_batches"),
        Sum("store_minutes", "minutes"),
        Sum("store_items", "items"),
    ]
    picking_metrics = named(
        minutes_per_item=safe_ratio("minutes", "items"),
        store_batches="store_batches",
        store_minutes_per_item=safe_ratio("store_minutes", "store_items"),
    )
    return _aggregate_last_28_days(
        trips, trips.columns, STORE_ID, "created_at", features
    ).select(BATCH_ID, STORE_ID, *picking_metrics)


def shopper_wage_lookback(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of the paying shopper's wages that came from bumps in the 28 days before each delivery.

    Wage rows have no shopper id, so a delivery paid for by two shoppers counts in full for each.
    """
    tables = read_tables(spark, source, "payments", "deliveries", "wages")
    wage_aggregates = named(
        wages=F.sum("amt_wages_total"),
        bumps=F.sum("amt_wages_shopper_bump"),
        returned=F.bool_or(F.col("has_return_bump") == 1),
    )
    delivery_wages = tables["wages"].groupBy(DELIVERY_ID).agg(*wage_aggregates)
    dated_deliveries = tables["deliveries"].filter(F.isnotnull(CREATED_AT))
    paid_deliveries = materialize(
        lookup_join(
            get_paid_delivery_keys(tables["payments"], dated_deliveries),
            delivery_wages,
            DELIVERY_ID,
        )
    )
    features = [
        Count("num_deliveries"),
        Sum("wages_total", "wages"),
        Sum("bump_total", "bumps"),
        Count("return_bump_deliveries", "returned"),
    ]
    wages = snap_to_zero("wages_total")
    bumps = snap_to_zero("bump_total")
    return _aggregate_last_28_days(
        paid_deliveries, HISTORY_KEY, SHOPPER_ID, CREATED_AT, features
    ).select(
        DELIVERY_ID,
        SHOPPER_ID,
        "num_deliveries",
        *named(
            wages_total=wages, bump_total=bumps, bump_ratio=safe_ratio(bumps, wages)
        ),
        "return_bump_deliveries",
    )


def _aggregate_last_28_days(
    events: DataFrame,
    anchor_columns: Sequence[str],
    key_column: str,
    time_column: str,
    features: Sequence[Feature],
) -> DataFrame:
    history = lookback_features(
        events,
        anchor_columns,
        key=key_column,
        time=time_column,
        lookbacks=[FOUR_WEEKS],
        features=features,
    )
    return history.toDF(*anchor_columns, *(feature.name for feature in features))
