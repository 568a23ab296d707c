"""Features for a batch (the deliveries in one trip), derived from its distances, timestamps and item counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import BATCH_ID
from tillwatch.functions.columns import equal_flag, named
from tillwatch.functions.ratios import safe_ratio
from tillwatch.functions.times import minute_diff
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.tables import Source, read_tables

KM_PER_MILE = 1.60934

# Maps each batch phase to its start and end timestamp columns in picking_sets.
PHASE_TIME_COLUMNS = {
    "picking": ("picking_started_at", "picking_completed_at"),
    "planned_picking": ("planned_picking_started_at", "planned_delivery_started_at"),
    "delivering": ("delivery_started_at", "delivery_completed_at"),
    "planned_delivering": (
        "planned_delivery_started_at",
        "planned_delivery_completed_at",
    ),
    "late_start": ("planned_delivery_started_at", "delivery_started_at"),
    "idle": ("picking_completed_at", "delivery_started_at"),
    "unacknowledged": ("created_at", "delivery_acknowledged_at"),
    "whole_trip": ("created_at", "delivery_completed_at"),
}


def phase_duration_minutes(phase: str) -> Column:
    return minute_diff(*PHASE_TIME_COLUMNS[phase])


def batch_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute distance, speed, picking and delay features per batch, keeping both versions of a revised batch.

    Speed is in km per minute. The item count is not deduplicated: items are counted again for each duplicate
    delivery row and each duplicate batch row.
    """
    return compute_batch_features(
        read_tables(spark, source, "batches", "picking_sets", "deliveries")
    ).distinct()


def compute_batch_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute features for each distinct batch row. Rows that differ only in unused columns produce duplicates."""
    item_counts = (
        tables["deliveries"].groupBy(BATCH_ID).agg(F.sum("num_items").alias("items"))
    )
    phase_durations = tables["picking_sets"].select(
        F.col("id").alias(BATCH_ID),
        *(phase_duration_minutes(phase).alias(phase) for phase in PHASE_TIME_COLUMNS),
        equal_flag("suggested_warehouse_location_id", "warehouse_location_id").alias(
            "same_store"
        ),
    )
    batches = (
        tables["batches"]
        .groupBy(*tables["batches"].columns)
        .agg(F.count("*").alias("copies"))
    )
    distance_km = F.col("driving_actual_distance") * KM_PER_MILE
    features = named(
        batch_delivery_distance_ratio=_distance_ratio("delivery"),
        batch_driving_distance_ratio=_distance_ratio("driving"),
        batch_average_delivery_speed=safe_ratio(distance_km, "delivering", default=0),
        batch_type="batch_type",
        picking_time_buffer="picking_time_buffer",
        batch_avg_picking_time_per_item=safe_ratio(
            "picking", F.col("items") * F.col("copies")
        ),
        batch_actual_delivery_time="delivering",
        batch_delay_starting_delivery="late_start",
        batch_idle_time_before_delivery="idle",
        batch_acknowledgement_time="unacknowledged",
        batch_total_order_duration="whole_trip",
        batch_delivery_time_deviation=F.col("delivering") - F.col("planned_delivering"),
        batch_picking_to_delivery_ratio=safe_ratio("picking", "delivering", default=0),
        batch_picking_time_ratio=safe_ratio("picking", "planned_picking"),
        is_warehouse_location_similar=F.coalesce("same_store", F.lit(0)),
    )
    return lookup_join(
        batches, phase_durations.join(item_counts, BATCH_ID, "left"), BATCH_ID
    ).select(BATCH_ID, *features)


def _distance_ratio(leg: str) -> Column:
    """Return the ratio of actual to offered miles for one leg of the trip."""
    return safe_ratio(
        f"{leg}_actual_distance", f"{leg}_offered_distance_miles", default=0
    )
