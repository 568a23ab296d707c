"""Column names and business rules shared across jobs."""

from datetime import date

DELIVERY_ID = "order_delivery_id"
BATCH_ID = "batch_id"
SHOPPER_ID = "shopper_id"
REGION_ID = "region_id"
STORE_ID = "warehouse_location_id"
CREATED_AT = "delivery_created_date_time_utc"
LABELLED_AT = "label_created_at_datetime_pt"
FRAUD_VECTOR = "fraud_vector"

# The library never reads the system clock, so calls that omit the run date are deterministic.
DEFAULT_RUN_DATE = date(2025, 8, 31)

# Training population criteria: storefront, lookback in months, label source and the cap on non-fraud labels.
MAIN_STOREFRONT_ID = 1
TRAINING_MONTHS = 18
TRUSTED_LABEL_SOURCE = "sizing_hist"
MAX_NEGATIVE_SAMPLES = 20_000

NON_FRAUD = "non-fraud"

# Maps each fraud class to its raw label codes. Key order determines the order of the feature columns.
FRAUD_CLASS_CODES = {
    "pre_checkout_unassign": (
        "pre_checkout_unassign_full",
        "pre_checkout_unassign_partial",
    ),
    "time_and_distance": ("time_and_distance", "distance_abuse"),
    "post_checkout_unassign": (
        "post_checkout_unassign_full",
        "post_checkout_unassign_partial",
    ),
    "overspend": ("overspend",),
    "earnings_abuse_bumps": ("earnings_abuse_bumps",),
    "oos": ("oos_partial", "oos_full", "oos_cancellation_abuse"),
}
FRAUD_CLASSES = tuple(FRAUD_CLASS_CODES)

# SQL predicate: true for any class other than non-fraud, including unrecognized values; null for unlabelled rows.
IS_FRAUD_CASE = f"{FRAUD_VECTOR} <> '{NON_FRAUD}'"

# Per-delivery behaviour metrics that are averaged over a shopper's history.
MEASURE_COLUMNS = (
    "refunded_item_ratio",
    "picking_time_per_item_minutes",
    "overspend_ratio",
    "refund_impact",
    "batch_picking_to_delivery_ratio",
    "tip_change_ratio",
    "batch_avg_picking_time_per_item",
    "delivery_time_deviation",
    "delivery_time_ratio",
    "successful_swipe_ratio",
    "declined_swipe_ratio",
    "found_item_ratio",
    "replaced_item_ratio",
    "driving_distance_miles",
    "delta_actual_vs_predicted_mileage",
)
