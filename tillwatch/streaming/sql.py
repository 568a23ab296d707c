"""DuckDB reference queries that tests use to verify each streaming job's output once all rows have arrived."""

from tillwatch.features.sql import (
    LABEL_TIME_UTC,
    SWIPE_FEATURES,
    TRUSTED_VERDICTS,
    WAGE_RATIOS,
    safe_ratio_sql,
)
from tillwatch.history.sql import BASE, EXAMPLES, pivoted_lookbacks_sql

STREAM_HISTORY_FEATURES = pivoted_lookbacks_sql(
    EXAMPLES, BASE, spans=["7_days", "28_days"]
)

STREAM_LABEL_JOIN = f"""
SELECT DISTINCT delivery.order_delivery_id, delivery_created_date_time_utc,
    label_created_at_datetime_pt, is_fraud, fraud_vector
FROM deliveries AS delivery
LEFT JOIN (SELECT *, {LABEL_TIME_UTC} AS known_at FROM ({TRUSTED_VERDICTS})) AS label
    ON label.order_delivery_id = delivery.order_delivery_id
    AND known_at BETWEEN delivery_created_date_time_utc AND delivery_created_date_time_utc + INTERVAL 84 DAY
WHERE whitelabel_id = 1 AND delivery_created_date_time_utc IS NOT NULL
"""

STREAM_WAGE_RATIOS = f"""
SELECT * FROM (SELECT order_delivery_id, count(*) AS num_entries FROM wages GROUP BY 1)
JOIN ({WAGE_RATIOS}) USING (order_delivery_id)
"""

STREAM_SWIPE_FEATURES = SWIPE_FEATURES

STREAM_DECLINED_SWIPE_WINDOWS = f"""
SELECT shopper_id, latest_swipe_datetime_pt::DATE - days_back::INTEGER AS window_start, count(*) AS num_payments,
    sum(num_swipes)::BIGINT AS num_swipes, sum(num_declined_swipes)::BIGINT AS num_declined_swipes,
    {safe_ratio_sql("sum(num_declined_swipes)", "sum(num_swipes)")} AS declined_swipe_ratio
FROM (SELECT DISTINCT *, unnest(range(7)) AS days_back FROM payments)
WHERE shopper_id IS NOT NULL AND latest_swipe_datetime_pt IS NOT NULL AND num_swipes + num_declined_swipes IS NOT NULL
GROUP BY 1, 2 HAVING sum(num_declined_swipes) > 0
"""

STREAM_REGION_ALERTS = """
WITH counted AS (
    SELECT DISTINCT order_delivery_id, region_id, delivery_created_date_time_utc AS created,
        delivery_canceled_date_time_utc AS canceled
    FROM deliveries WHERE region_id IS NOT NULL AND delivery_created_date_time_utc IS NOT NULL
),
weeks AS (
    SELECT region_id, date_trunc('week', created)::DATE AS week_start,
        count(*) AS num_deliveries, count(canceled) AS num_canceled
    FROM counted GROUP BY ALL
)
SELECT *, num_canceled >= 2 AND num_canceled * baseline_deliveries > 2 * baseline_canceled * num_deliveries AS is_alert
FROM (
    SELECT weeks.*, count(created) AS baseline_deliveries, count(canceled) AS baseline_canceled
    FROM weeks
    LEFT JOIN counted ON counted.region_id = weeks.region_id AND created >= week_start - 28 AND created < week_start
    GROUP BY ALL
)
"""

STREAM_STALLED_TRIPS = """
WITH signs AS (
    SELECT id, unnest([created_at, delivery_acknowledged_at, picking_started_at, picking_completed_at,
        delivery_started_at, delivery_completed_at]) AS sign
    FROM picking_sets
    UNION
    SELECT batch_id, unnest([delivered_date_time_utc, delivery_canceled_date_time_utc]) FROM deliveries
)
SELECT DISTINCT ON (id) id AS batch_id, warehouse_location_id, sign AS silent_since,
    sign + INTERVAL 60 MINUTE AS alert_at, resumed_at, delivery_completed_at IS NULL AS never_completed
FROM picking_sets
JOIN (SELECT *, lead(sign) OVER (PARTITION BY id ORDER BY sign) AS resumed_at FROM signs WHERE sign IS NOT NULL)
    USING (id)
WHERE ifnull(delivery_completed_at > sign, true) AND ifnull(resumed_at > sign + INTERVAL 60 MINUTE, true)
ORDER BY id, sign
"""
