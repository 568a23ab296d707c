"""The exact reports stated in plain DuckDB SQL. Tests compare the jobs with it."""

from tillwatch.domain import FRAUD_CLASSES, MEASURE_COLUMNS
from tillwatch.features.sql import (
    LABELLED_DELIVERIES,
    LABEL_TIME_UTC,
    TRUSTED_VERDICTS,
    minute_diff_sql,
    safe_ratio_sql,
)
from tillwatch.history.sql import BASE

_MONTH = "date_trunc('month', delivery_created_date_time_utc)::DATE"

MEASURE_VALUES = f"""
SELECT *, unnest({list(MEASURE_COLUMNS)}) AS feature, unnest([{", ".join(MEASURE_COLUMNS)}]) AS x
FROM (SELECT *, row_number() OVER () AS row_id FROM ({BASE}))
"""

FRAUD_RATE_BY_SEGMENT = f"""
SELECT grouping(created_month, region_id, delivery_type)::INTEGER AS rolled_up, created_month, region_id, delivery_type,
    count(DISTINCT order_delivery_id) AS num_deliveries,
    count(DISTINCT order_delivery_id) FILTER (is_fraud = 1) AS num_fraud,
    num_fraud / num_deliveries AS fraud_rate
FROM (SELECT *, {_MONTH} AS created_month FROM deliveries WHERE whitelabel_id = 1)
JOIN ({TRUSTED_VERDICTS}) USING (order_delivery_id)
GROUP BY CUBE (created_month, region_id, delivery_type) HAVING num_deliveries > 0
"""

FRAUD_COST_BY_CLASS = f"""
SELECT created_month, fraud_vector, count(*) AS num_deliveries,
    count(*) / sum(count(*)) OVER (PARTITION BY created_month) AS class_share,
    ifnull(sum(final_charge_amt - initial_charge_amt) FILTER (final_charge_amt > initial_charge_amt), 0)
        AS overspend_amt,
    ifnull(sum(admin_refund_amt), 0) AS admin_refund_amt,
    ifnull(sum(bumps), 0) AS bump_amt
FROM (SELECT DISTINCT order_delivery_id, fraud_vector, {_MONTH} AS created_month FROM ({LABELLED_DELIVERIES}))
JOIN (SELECT DISTINCT * FROM deliveries) USING (order_delivery_id)
LEFT JOIN (SELECT order_delivery_id, sum(amt_wages_shopper_bump) AS bumps FROM wages GROUP BY 1)
    USING (order_delivery_id)
GROUP BY 1, 2
"""

LABEL_DELAY_PERCENTILES = f"""
SELECT data_source, is_fraud, len(delays) AS num_labels,
    delays[(num_labels * 50 + 99) // 100] AS p50_minutes,
    delays[(num_labels * 90 + 99) // 100] AS p90_minutes,
    delays[(num_labels * 99 + 99) // 100] AS p99_minutes,
    delays[-1] AS max_minutes
FROM (
    SELECT data_source, is_fraud,
        list_sort(list({minute_diff_sql("delivery_created_date_time_utc", LABEL_TIME_UTC)})) AS delays
    FROM (SELECT DISTINCT * FROM fraud_labels) JOIN (SELECT DISTINCT * FROM deliveries) USING (order_delivery_id)
    WHERE is_fraud BETWEEN 0 AND 1
        AND label_created_at_datetime_pt IS NOT NULL AND delivery_created_date_time_utc IS NOT NULL
    GROUP BY 1, 2
)
"""

REPEAT_OFFENDERS = f"""
SELECT region_id,
    row_number() OVER (PARTITION BY region_id ORDER BY num_fraud_deliveries DESC, num_deliveries, shopper_id)::INTEGER
        AS place,
    * EXCLUDE (region_id)
FROM (
    SELECT region_id, shopper_id, count(DISTINCT order_delivery_id) AS num_deliveries,
        count(DISTINCT order_delivery_id) FILTER (fraud_vector <> 'non-fraud') AS num_fraud_deliveries,
        count(DISTINCT fraud_vector) FILTER (fraud_vector <> 'non-fraud') AS num_fraud_classes
    FROM ({BASE}) WHERE region_id IS NOT NULL AND shopper_id IS NOT NULL
    GROUP BY 1, 2 HAVING num_fraud_deliveries >= 2
)
QUALIFY place <= 10
"""

SWIPE_BASKET_GAP = """
SELECT shopper_id, count(*) AS num_deliveries, sum(paid)::BIGINT AS paid_cents, sum(picked)::BIGINT AS picked_cents,
    count(*) FILTER (paid > picked + 100) AS overpaid_deliveries,
    sum(if(paid > picked + 100, paid - picked, 0))::BIGINT AS overpaid_cents
FROM (
    SELECT order_delivery_id, shopper_id, sum(round(amt_successful_swipe_total * 100)::BIGINT) AS paid
    FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2
)
JOIN (SELECT order_delivery_id, shopper_id, sum(round(price * 100)::BIGINT) AS picked FROM order_items GROUP BY 1, 2)
    USING (order_delivery_id, shopper_id)
WHERE paid IS NOT NULL AND picked IS NOT NULL
GROUP BY 1
"""

FEATURE_PROFILE_BY_CLASS = f"""
SELECT feature, fraud_vector, count(*) AS num_rows, count(*) - count(x) AS num_nulls,
    avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM ({MEASURE_VALUES}) GROUP BY 1, 2
"""

SHOPPER_BEHAVIOUR_SHIFT = f"""
SELECT shopper_id, feature, recent_n, baseline_n, recent_mean, baseline_mean,
    if(different > 1, (recent_mean - baseline_mean) / spread, NULL) AS shift
FROM (
    SELECT shopper_id, feature, count(x) AS recent_n, avg(x) AS recent_mean FROM ({MEASURE_VALUES})
    WHERE delivery_created_date_time_utc BETWEEN '2025-08-03' AND '2025-08-30 23:59:00' GROUP BY 1, 2
)
JOIN (
    SELECT shopper_id, feature, count(x) AS baseline_n, avg(x) AS baseline_mean, stddev_samp(x) AS spread,
        count(DISTINCT x) AS different
    FROM ({MEASURE_VALUES})
    WHERE delivery_created_date_time_utc >= '2024-08-31' AND delivery_created_date_time_utc < '2025-08-03' GROUP BY 1, 2
) USING (shopper_id, feature)
WHERE recent_n >= 1 AND baseline_n >= 2
"""

FEATURE_DRIFT = f"""
WITH dated AS (SELECT feature, x, {_MONTH} AS created_month FROM ({MEASURE_VALUES}) WHERE created_month IS NOT NULL),
deciles AS (
    SELECT feature, [ordered[(len(ordered) * j + 9) // 10] FOR j IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS ordered FROM dated WHERE x IS NOT NULL GROUP BY 1)
),
binned AS (
    SELECT feature, created_month, if(x IS NULL, 10, len([cut FOR cut IN cuts IF cut < x])) AS own_bin,
        unnest(range(11)) AS bin
    FROM dated LEFT JOIN deciles USING (feature)
)
SELECT feature, created_month, num_rows, sum((p - q) * ln(p / q)) AS psi
FROM (
    SELECT feature, created_month, bin, count(*) AS num_rows, greatest(avg((own_bin = bin)::INTEGER), 0.0001) AS p
    FROM binned GROUP BY 1, 2, 3
)
JOIN (SELECT feature, bin, greatest(avg((own_bin = bin)::INTEGER), 0.0001) AS q FROM binned GROUP BY 1, 2)
    USING (feature, bin)
GROUP BY 1, 2, 3
"""

FEATURE_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS num_rows,
        if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS correlation
    FROM ({BASE}) WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in MEASURE_COLUMNS for b in MEASURE_COLUMNS if a < b)

FEATURE_SEPARATION = f"""
WITH seen AS (SELECT feature, fraud_vector, x FROM ({MEASURE_VALUES}) WHERE x IS NOT NULL),
honest AS (SELECT feature, x FROM seen WHERE fraud_vector = 'non-fraud')
SELECT feature, fraud_vector, ifnull(cases, 0) AS num_fraud, ifnull(others, 0) AS num_honest,
    {safe_ratio_sql("wins", "cases * others")} AS auc
FROM (SELECT feature, unnest({list(FRAUD_CLASSES)}) AS fraud_vector FROM (SELECT unnest({list(MEASURE_COLUMNS)}) AS feature))
LEFT JOIN (SELECT feature, fraud_vector, count(*) AS cases FROM seen GROUP BY 1, 2) USING (feature, fraud_vector)
LEFT JOIN (SELECT feature, count(*) AS others FROM honest GROUP BY 1) USING (feature)
LEFT JOIN (
    SELECT feature, fraud_vector, sum((sign(seen.x - honest.x) + 1) / 2) AS wins
    FROM seen JOIN honest USING (feature) WHERE fraud_vector <> 'non-fraud' GROUP BY 1, 2
) USING (feature, fraud_vector)
"""
