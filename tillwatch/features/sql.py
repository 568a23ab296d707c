"""The per-source features in plain DuckDB SQL, over views named after the tables. Tests compare the jobs with it."""

from tillwatch.domain import FRAUD_CLASS_CODES


def minute_diff_sql(start: str, end: str) -> str:
    return f"date_diff('minute', {start}, {end})"


def safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"if(({denominator}) = 0, NULL, ({numerator}) / ({denominator}))"


def snap_to_zero_sql(dollars: str) -> str:
    return f"if(abs({dollars}) < 0.000001, 0, {dollars})"


def _delivery_minutes_sql(start: str, end: str) -> str:
    return minute_diff_sql(f"{start}_date_time_utc", f"{end}_date_time_utc")


def _batch_minutes_sql(start: str, end: str) -> str:
    return minute_diff_sql(f"{start}_at", f"{end}_at")


def pacific_to_utc_sql(wall_time: str) -> str:
    """DuckDB gives a repeated wall time the later offset; converting it an hour earlier finds the earlier one."""
    return f"""least(
    timezone('UTC', timezone('America/Los_Angeles', {wall_time})),
    timezone('UTC', timezone('America/Los_Angeles', {wall_time} - INTERVAL 1 HOUR))
        + INTERVAL 1 HOUR)"""


TRUSTED_VERDICTS = "SELECT * FROM fraud_labels WHERE data_source = 'sizing_hist' AND is_fraud BETWEEN 0 AND 1"

LABEL_TIME_UTC = pacific_to_utc_sql("label_created_at_datetime_pt")

_CODE_ROWS = ", ".join(
    f"('{code}', '{name}')"
    for name, codes in FRAUD_CLASS_CODES.items()
    for code in codes
)
CODE_CLASSES = (
    f"SELECT * FROM (VALUES ('non-fraud', NULL), {_CODE_ROWS}) AS codes (code, class)"
)


def population_sql(since: str = "2024-02-29") -> str:
    return f"SELECT DISTINCT * FROM deliveries WHERE whitelabel_id = 1 AND delivery_created_date_time_utc >= '{since}'"


def labelled_deliveries_sql(
    labels: str = TRUSTED_VERDICTS, since: str = "2024-02-29"
) -> str:
    return f"""
    SELECT DISTINCT order_delivery_id, batch_id, delivery_created_date_time_utc,
        delivery_type, delivery_state, is_unattended, fulfillment_method, region_id,
        label_created_at_datetime_pt, if(is_fraud = 1, class, 'non-fraud') AS fraud_vector
    FROM ({population_sql(since)})
    JOIN ({labels}) AS label USING (order_delivery_id)
    JOIN ({CODE_CLASSES}) ON code = label.fraud_vector
    """


LABELLED_DELIVERIES = labelled_deliveries_sql()


def repeatable_sample_sql(cap: int = 20_000) -> str:
    return f"""
    SELECT * EXCLUDE (review_note),
        if(is_fraud = 0, row_number() OVER (
            PARTITION BY is_fraud
            ORDER BY md5(order_delivery_id::VARCHAR), order_delivery_id, label_created_at_datetime_pt, fraud_vector
        ), NULL)::INTEGER AS draw_rank
    FROM ({TRUSTED_VERDICTS})
    QUALIFY coalesce(draw_rank, 0) <= {cap}
    """


LABEL_SAMPLE_REPEATABLE = repeatable_sample_sql()

DELIVERY_TIME_FEATURES = f"""
SELECT DISTINCT order_delivery_id,
    {_delivery_minutes_sql("planned_delivery_start", "planned_delivery_end")} AS planned_delivery_time,
    {_delivery_minutes_sql("delivery_started", "delivered")} AS actual_delivery_time,
    actual_delivery_time - planned_delivery_time AS delivery_time_deviation,
    {safe_ratio_sql("actual_delivery_time", "planned_delivery_time")} AS delivery_time_ratio,
    {_delivery_minutes_sql("order_placed", "delivery_started")} AS order_to_delivery_start_time,
    {_delivery_minutes_sql("window_starts", "window_ends")} AS delivery_window_duration,
    {_delivery_minutes_sql("order_placed", "delivered")} AS total_order_delivery_time,
    if(delivery_canceled_date_time_utc IS NULL, 0, {_delivery_minutes_sql("delivery_started", "delivery_canceled")})
        AS delivery_canceled_time,
    distance_from_home
FROM deliveries
"""

DELIVERY_CHARGE_FEATURES = f"""
SELECT DISTINCT order_delivery_id,
    {safe_ratio_sql("charge", "num_items")} AS average_spend_per_item,
    if(rise = 0, 0, {safe_ratio_sql("rise", "initial_charge_amt")}) AS overspend_ratio,
    brand AS cpg_delivery_promotion_discount_amt, delivery_promotion_discount_amt, deal_discount_amt,
    brand + delivery_promotion_discount_amt + deal_discount_amt AS total_discount_amt,
    if(rise = 0, 0, total_discount_amt / rise) AS discount_effectiveness_ratio,
    {safe_ratio_sql("charge", "total_charged_amt")} AS final_to_total_charged_ratio,
    {safe_ratio_sql("admin_refund_amt", "charge")} AS admin_refund_ratio,
    {safe_ratio_sql("charge", "final_retailer_total_amt")} AS charge_to_retailer_ratio
FROM (
    SELECT *, final_charge_amt AS charge, charge - initial_charge_amt AS rise,
        -cpg_delivery_promotion_discount_amt AS brand
    FROM deliveries
)
"""

DELIVERY_TIP_REFUND_FEATURES = f"""
SELECT DISTINCT order_delivery_id, tip_amt,
    {safe_ratio_sql("tip_amt - initial_tip_amt", "initial_tip_amt")} AS tip_change_ratio,
    {safe_ratio_sql("tip_amt", "final_charge_amt")} AS tip_percentage,
    num_items, num_refunded_items, num_delivered_items,
    {safe_ratio_sql("num_refunded_items", "num_items")} AS refunded_item_ratio,
    refunded_item_ratio * {safe_ratio_sql("final_charge_amt", "num_items")} AS refund_impact
FROM deliveries
"""

BATCH_FEATURES = f"""
SELECT DISTINCT batch_id,
    ifnull({safe_ratio_sql("delivery_actual_distance", "delivery_offered_distance_miles")}, 0)
        AS batch_delivery_distance_ratio,
    ifnull({safe_ratio_sql("driving_actual_distance", "driving_offered_distance_miles")}, 0) AS batch_driving_distance_ratio,
    ifnull({safe_ratio_sql("1.60934 * driving_actual_distance", "driving")}, 0) AS batch_average_delivery_speed,
    batch_type, picking_time_buffer,
    {safe_ratio_sql("picking", "items")} AS batch_avg_picking_time_per_item,
    driving AS batch_actual_delivery_time,
    {_batch_minutes_sql("planned_delivery_started", "delivery_started")} AS batch_delay_starting_delivery,
    {_batch_minutes_sql("picking_completed", "delivery_started")} AS batch_idle_time_before_delivery,
    {_batch_minutes_sql("created", "delivery_acknowledged")} AS batch_acknowledgement_time,
    {_batch_minutes_sql("created", "delivery_completed")} AS batch_total_order_duration,
    driving - {_batch_minutes_sql("planned_delivery_started", "planned_delivery_completed")}
        AS batch_delivery_time_deviation,
    ifnull({safe_ratio_sql("picking", "driving")}, 0) AS batch_picking_to_delivery_ratio,
    {safe_ratio_sql("picking", _batch_minutes_sql("planned_picking_started", "planned_delivery_started"))}
        AS batch_picking_time_ratio,
    ((suggested_warehouse_location_id = warehouse_location_id) IS TRUE)::INTEGER AS is_warehouse_location_similar
FROM (
    SELECT *,
        {_batch_minutes_sql("picking_started", "picking_completed")} AS picking,
        {_batch_minutes_sql("delivery_started", "delivery_completed")} AS driving,
        copies * (SELECT sum(num_items) FROM deliveries WHERE deliveries.batch_id = trip.batch_id) AS items
    FROM (SELECT *, count(*) AS copies FROM batches GROUP BY ALL) AS trip
    LEFT JOIN picking_sets ON id = batch_id
)
"""

ITEM_TOTALS = (
    "SELECT order_delivery_id, sum(price) AS total_price FROM order_items GROUP BY ALL"
)

WAGE_RATIOS = f"""
SELECT order_delivery_id,
    {safe_ratio_sql("delivered", "total")} AS delivered_to_total_wages_ratio,
    {safe_ratio_sql("bump", "total")} AS adjusted_bonus_ratio,
    deactivated AS total_amt_deactivated_wages_total,
    {safe_ratio_sql("deactivated", snap_to_zero_sql("deactivated + delivered"))} AS cancellation_to_completion_ratio,
    {safe_ratio_sql("tip", "other")} AS tip_to_other_wage_ratio,
    has_return_bump
FROM (
    SELECT order_delivery_id,
        {snap_to_zero_sql("sum(amt_delivered_wages_total)")} AS delivered,
        {snap_to_zero_sql("sum(amt_wages_total)")} AS total,
        {snap_to_zero_sql("sum(amt_wages_shopper_bump)")} AS bump,
        {snap_to_zero_sql("sum(amt_deactivated_wages_total)")} AS deactivated,
        {snap_to_zero_sql("sum(amt_wages_tip)")} AS tip,
        {snap_to_zero_sql("sum(amt_wages_other)")} AS other,
        max(has_return_bump) AS has_return_bump
    FROM wages GROUP BY order_delivery_id
)
"""

# The features that come from floating-point sums, whose last digits depend on the order of the rows.
SUMMED_COLUMNS = (
    "total_price",
    "delivered_to_total_wages_ratio",
    "adjusted_bonus_ratio",
    "total_amt_deactivated_wages_total",
    "cancellation_to_completion_ratio",
    "tip_to_other_wage_ratio",
)

ANOMALY_SIGNALS = """
SELECT DISTINCT * RENAME (
    picking_time_per_item_seconds AS picking_time_per_item_minutes, delivery_time_seconds AS delivery_time_minutes)
FROM (
    SELECT * REPLACE (
        picking_time_per_item_seconds / 60 AS picking_time_per_item_seconds,
        delivery_time_seconds / 60 AS delivery_time_seconds)
    FROM anomaly_features
)
"""

SWIPE_FEATURES = f"""
SELECT DISTINCT order_delivery_id, shopper_id, batch_id,
    {safe_ratio_sql("num_successful_swipes", "num_swipes")} AS successful_swipe_ratio,
    {safe_ratio_sql("num_declined_swipes", "num_swipes")} AS declined_swipe_ratio,
    latest_swipe_amount - amt_successful_swipe_total AS delta_swipe_amount,
    {safe_ratio_sql("amt_declined_swipe_total", "amt_successful_swipe_total")} AS amt_declined_ratio,
    {minute_diff_sql("first_swipe_datetime_pt", "latest_swipe_datetime_pt")} AS swipe_time_diff_minutes,
    actors.* EXCLUDE (id)
FROM payments LEFT JOIN actors ON id = shopper_id
"""
