"""Declared schemas of the source tables.

Timestamps are timezone-naive and in UTC, except for ``_pt`` columns, which hold Pacific local time. Amounts are in
dollars, distances are in miles, and flags are 0 or 1.

The jobs rely only on the following key constraints. ``picking_sets.id`` and ``order_items.id`` are unique and
non-null. ``deliveries.order_delivery_id`` and ``actors.id`` are non-null, and rows that share one are exact
duplicates. Any other value may be null, any row may be duplicated, and any foreign key may reference a missing row.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillwatch.domain import MEASURE_COLUMNS

LONG = LongType()
FLAG = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "deliveries": _build_schema(
        order_delivery_id=LONG,
        batch_id=LONG,
        whitelabel_id=LONG,
        region_id=LONG,
        delivery_created_date_time_utc=TIME,
        planned_delivery_start_date_time_utc=TIME,
        planned_delivery_end_date_time_utc=TIME,
        delivery_started_date_time_utc=TIME,
        delivered_date_time_utc=TIME,
        order_placed_date_time_utc=TIME,
        window_starts_date_time_utc=TIME,
        window_ends_date_time_utc=TIME,
        delivery_canceled_date_time_utc=TIME,
        final_charge_amt=DOUBLE,
        initial_charge_amt=DOUBLE,
        total_charged_amt=DOUBLE,
        admin_refund_amt=DOUBLE,
        final_retailer_total_amt=DOUBLE,
        cpg_delivery_promotion_discount_amt=DOUBLE,
        delivery_promotion_discount_amt=DOUBLE,
        deal_discount_amt=DOUBLE,
        tip_amt=DOUBLE,
        initial_tip_amt=DOUBLE,
        num_items=LONG,
        num_refunded_items=LONG,
        num_delivered_items=LONG,
        distance_from_home=DOUBLE,
        delivery_type=TEXT,
        delivery_state=TEXT,
        is_unattended=FLAG,
        fulfillment_method=TEXT,
    ),
    "fraud_labels": _build_schema(
        order_delivery_id=LONG,
        data_source=TEXT,
        is_fraud=FLAG,
        fraud_vector=TEXT,
        label_created_at_datetime_pt=TIME,
        review_note=TEXT,
    ),
    "batches": _build_schema(
        batch_id=LONG,
        delivery_actual_distance=DOUBLE,
        delivery_offered_distance_miles=DOUBLE,
        driving_actual_distance=DOUBLE,
        driving_offered_distance_miles=DOUBLE,
        estimated_wage_cents=LONG,
        picking_effort_mpi=DOUBLE,
        batch_type=TEXT,
        picking_time_buffer=DOUBLE,
    ),
    "picking_sets": _build_schema(
        id=LONG,
        created_at=TIME,
        delivery_acknowledged_at=TIME,
        picking_started_at=TIME,
        picking_completed_at=TIME,
        delivery_started_at=TIME,
        delivery_completed_at=TIME,
        planned_picking_started_at=TIME,
        planned_delivery_started_at=TIME,
        planned_delivery_completed_at=TIME,
        suggested_warehouse_location_id=LONG,
        warehouse_location_id=LONG,
    ),
    "order_items": _build_schema(
        id=LONG,
        order_delivery_id=LONG,
        shopper_id=LONG,
        price=DOUBLE,
        customer_note=TEXT,
    ),
    "anomaly_features": _build_schema(
        order_delivery_id=LONG,
        shopper_id=LONG,
        delta_actual_vs_predicted_mileage=DOUBLE,
        picking_time_per_item_seconds=DOUBLE,
        tip_delta=DOUBLE,
        delivery_time_seconds=DOUBLE,
        found_item_ratio=DOUBLE,
        replaced_item_ratio=DOUBLE,
        driving_distance_miles=DOUBLE,
        batch_actual_mileage=DOUBLE,
    ),
    "payments": _build_schema(
        order_delivery_id=LONG,
        shopper_id=LONG,
        batch_id=LONG,
        num_swipes=LONG,
        num_successful_swipes=LONG,
        num_declined_swipes=LONG,
        latest_swipe_amount=DOUBLE,
        amt_successful_swipe_total=DOUBLE,
        amt_declined_swipe_total=DOUBLE,
        first_swipe_datetime_pt=TIME,
        latest_swipe_datetime_pt=TIME,
    ),
    "actors": _build_schema(
        id=LONG,
        reliability_score=DOUBLE,
        experienced_shopper=FLAG,
        driver_delivery_multiple=DOUBLE,
        has_vehicle=FLAG,
        has_active_card=FLAG,
        percentile_rank=DOUBLE,
    ),
    "wages": _build_schema(
        order_delivery_id=LONG,
        amt_delivered_wages_total=DOUBLE,
        amt_wages_total=DOUBLE,
        amt_wages_shopper_bump=DOUBLE,
        amt_deactivated_wages_total=DOUBLE,
        amt_wages_tip=DOUBLE,
        amt_wages_other=DOUBLE,
        has_return_bump=FLAG,
    ),
    "history_base": _build_schema(
        order_delivery_id=LONG,
        shopper_id=LONG,
        delivery_created_date_time_utc=TIME,
        fraud_vector=TEXT,
        **dict.fromkeys(MEASURE_COLUMNS, DOUBLE),
        label_created_at_datetime_pt=TIME,
        region_id=LONG,
        delivery_type=TEXT,
    ),
    "events": _build_schema(
        event_id=LONG, ts=TIME, user_id=LONG, event_type=TEXT, value=DOUBLE, props=TEXT
    ),
}
