"""DuckDB SQL reference implementations of the history jobs, written as range joins and used to verify them in tests."""

from collections.abc import Sequence

from tillwatch.domain import FRAUD_CLASSES, MEASURE_COLUMNS
from tillwatch.features.sql import (
    LABEL_TIME_UTC,
    minute_diff_sql,
    safe_ratio_sql,
    snap_to_zero_sql,
)

LOOKBACK_NAMES = ("7_days", "28_days", "84_days", "1_year", "18_months")
KEY_COLUMNS = "order_delivery_id, shopper_id, delivery_created_date_time_utc"

BASE = "SELECT * FROM history_base WHERE order_delivery_id IS NOT NULL"
KEYED_BASE = (
    f"{BASE} AND shopper_id IS NOT NULL AND delivery_created_date_time_utc IS NOT NULL"
)
EXAMPLES = f"SELECT DISTINCT {KEY_COLUMNS} FROM ({KEYED_BASE})"
PAID_DELIVERIES = f"""
SELECT DISTINCT {KEY_COLUMNS} FROM payments JOIN deliveries USING (order_delivery_id) WHERE shopper_id IS NOT NULL
"""

_MEAN_NAMES = {
    "refunded_item_ratio": "refund_ratio",
    "picking_time_per_item_minutes": "picking_time_per_item",
}
CASE_AGGREGATES = {
    **{
        f"num_{name}_cases": f"count(if(past.fraud_vector = '{name}', 1, NULL))"
        for name in FRAUD_CLASSES
    },
    "num_fraud_cases": "count(nullif(past.fraud_vector, 'non-fraud'))",
}
AGGREGATES = {
    "num_orders": "count(past.order_delivery_id)",
    **{
        f"avg_{_MEAN_NAMES.get(measure, measure)}": f"avg(past.{measure})"
        for measure in MEASURE_COLUMNS
    },
    **CASE_AGGREGATES,
}


def in_lookback_sql(
    interval: str, time_column: str = "delivery_created_date_time_utc"
) -> str:
    return f"past.{time_column} >= anchor.{time_column} - {interval} AND past.{time_column} + INTERVAL 1 MINUTE <= anchor.{time_column}"


def per_lookback_sql(
    anchors: str,
    base: str,
    aggregates: dict[str, str] = AGGREGATES,
    spans: Sequence[str] = LOOKBACK_NAMES,
    also: str = "true",
) -> str:
    """Build a query with one row per anchor and lookback, aggregating the shopper's rows (aliased ``past``) in it."""
    return f"""
    SELECT anchor.*, {", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())}
    FROM (SELECT *, unnest({list(spans)}) AS lookback FROM ({anchors})) AS anchor
    LEFT JOIN ({base}) AS past
        ON past.shopper_id = anchor.shopper_id AND {in_lookback_sql("replace(lookback, '_', ' ')::INTERVAL")} AND {also}
    GROUP BY ALL
    """


def pivoted_lookbacks_sql(
    anchors: str,
    base: str,
    aggregates: dict[str, str] = AGGREGATES,
    spans: Sequence[str] = LOOKBACK_NAMES,
    also: str = "true",
) -> str:
    """Pivot :func:`per_lookback_sql` to one row per anchor, with a column per lookback and aggregate."""
    pivot_columns = ", ".join(
        f"max(if(lookback = '{span}', {name}, NULL)) AS {name}_{span}"
        for span in spans
        for name in aggregates
    )
    subquery = per_lookback_sql(anchors, base, aggregates, spans, also)
    return f"SELECT * EXCLUDE (lookback, {', '.join(aggregates)}), {pivot_columns} FROM ({subquery}) GROUP BY ALL"


HISTORY_FEATURES_PER_KEY = per_lookback_sql(
    f"SELECT DISTINCT {KEY_COLUMNS} FROM ({BASE})", BASE
)

NEW_DELIVERY_HISTORY = per_lookback_sql(PAID_DELIVERIES, BASE)

KNOWN_FRAUD_HISTORY = pivoted_lookbacks_sql(
    EXAMPLES,
    f"SELECT *, {LABEL_TIME_UTC} AS known_at FROM ({BASE})",
    CASE_AGGREGATES,
    also="past.known_at <= anchor.delivery_created_date_time_utc",
)

LOOKBACK_DISTINCT_DELIVERIES = pivoted_lookbacks_sql(
    EXAMPLES,
    BASE,
    {
        "num_deliveries": "count(DISTINCT past.order_delivery_id)",
        "num_fraud_deliveries": "count(DISTINCT past.order_delivery_id) FILTER (past.fraud_vector <> 'non-fraud')",
    },
)

TIME_SINCE_LAST_FRAUD = f"""
SELECT anchor.*,
    min({minute_diff_sql("past.created", "delivery_created_date_time_utc")}) AS minutes_since_delivery,
    min({minute_diff_sql("past.created", "delivery_created_date_time_utc")}) FILTER (fraud) AS minutes_since_fraud,
    first(fraud_vector ORDER BY created DESC, fraud_vector) FILTER (fraud) AS last_fraud_vector
FROM ({EXAMPLES}) AS anchor
LEFT JOIN (
    SELECT shopper_id, delivery_created_date_time_utc AS created, fraud_vector, fraud_vector <> 'non-fraud' AS fraud
    FROM ({BASE})
) AS past ON past.shopper_id = anchor.shopper_id AND created + INTERVAL 1 MINUTE <= delivery_created_date_time_utc
GROUP BY ALL
"""

REGION_LOOKBACK_BASELINE = f"""
SELECT anchor.*,
    {AGGREGATES["num_orders"]} AS num_orders,
    {AGGREGATES["num_fraud_cases"]} AS num_fraud_cases,
    {safe_ratio_sql(AGGREGATES["num_fraud_cases"], AGGREGATES["num_orders"])} AS fraud_rate,
    avg(refunded_item_ratio) AS avg_refunded_item_ratio,
    avg(overspend_ratio) AS avg_overspend_ratio,
    avg(delivery_time_ratio) AS avg_delivery_time_ratio,
    avg(delta_actual_vs_predicted_mileage) AS avg_delta_actual_vs_predicted_mileage
FROM (
    SELECT DISTINCT order_delivery_id, region_id, delivery_created_date_time_utc
    FROM ({BASE}) WHERE region_id IS NOT NULL AND delivery_created_date_time_utc IS NOT NULL
) AS anchor
LEFT JOIN ({BASE}) AS past ON past.region_id = anchor.region_id AND {in_lookback_sql("INTERVAL 28 DAY")}
GROUP BY ALL
"""

STORE_PICKING_LOOKBACK = f"""
WITH usable AS (
    SELECT id AS batch_id, warehouse_location_id, created_at, items,
        {minute_diff_sql("picking_started_at", "picking_completed_at")} AS picking
    FROM picking_sets
    JOIN (SELECT batch_id AS id, sum(num_items) AS items FROM (SELECT DISTINCT * FROM deliveries) GROUP BY ALL)
        USING (id)
    WHERE warehouse_location_id IS NOT NULL AND created_at IS NOT NULL AND picking >= 0 AND items > 0
)
SELECT anchor.batch_id, anchor.warehouse_location_id, anchor.picking / anchor.items AS minutes_per_item,
    count(past.batch_id) AS store_batches, sum(past.picking) / sum(past.items) AS store_minutes_per_item
FROM usable AS anchor
LEFT JOIN usable AS past
    ON past.warehouse_location_id = anchor.warehouse_location_id AND {in_lookback_sql("INTERVAL 28 DAY", "created_at")}
GROUP BY ALL
"""

SHOPPER_WAGE_LOOKBACK = f"""
WITH paid AS (SELECT * FROM ({PAID_DELIVERIES}) WHERE delivery_created_date_time_utc IS NOT NULL)
SELECT * EXCLUDE (return_bump_deliveries),
    {safe_ratio_sql("bump_total", "wages_total")} AS bump_ratio, return_bump_deliveries
FROM (
    SELECT anchor.order_delivery_id, anchor.shopper_id,
        count(DISTINCT past.order_delivery_id) AS num_deliveries,
        {snap_to_zero_sql("ifnull(sum(amt_wages_total), 0)")} AS wages_total,
        {snap_to_zero_sql("ifnull(sum(amt_wages_shopper_bump), 0)")} AS bump_total,
        count(DISTINCT past.order_delivery_id) FILTER (has_return_bump = 1) AS return_bump_deliveries
    FROM paid AS anchor
    LEFT JOIN paid AS past ON past.shopper_id = anchor.shopper_id AND {in_lookback_sql("INTERVAL 28 DAY")}
    LEFT JOIN wages ON wages.order_delivery_id = past.order_delivery_id
    GROUP BY 1, 2
)
"""
