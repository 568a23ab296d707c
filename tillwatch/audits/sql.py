"""The audits stated in plain DuckDB SQL. Tests compare the jobs with it."""

from tillwatch.audits.keys import AUDITED_KEYS, FOREIGN_KEYS
from tillwatch.features.sql import (
    CODE_CLASSES,
    LABELLED_DELIVERIES,
    LABEL_TIME_UTC,
    TRUSTED_VERDICTS,
    population_sql,
)
from tillwatch.history.sql import BASE, EXAMPLES, LOOKBACK_NAMES, per_lookback_sql

SOURCE_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS num_rows, count(*) - count({key}) AS null_key_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
        count(DISTINCT {key}) AS distinct_keys,
        (SELECT count({key}) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL HAVING count(*) > 1))
            AS conflicting_keys,
        (SELECT ifnull(max(n), 0) FROM (SELECT count({key}) AS n FROM {table} GROUP BY {key})) AS max_rows_per_key
    FROM {table}
    """ for table, key in AUDITED_KEYS.items())

ORPHAN_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS child_table, '{column}' AS child_column,
        count(*) AS num_rows, count(*) - count(key) AS null_rows,
        count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys
    FROM (
        SELECT {column} AS key, if({column} IN (SELECT {parent_column} FROM {parent}), NULL, {column}) AS orphan
        FROM {table}
    )
    """ for (table, column), (parent, parent_column) in FOREIGN_KEYS.items())


def _distinct_row_count_sql(table: str, key: str = "order_delivery_id") -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) AS other WHERE other.{key} = delivery.{key})"


JOIN_FANOUT_AUDIT = f"""
SELECT *, greatest(label_rows, 1) * greatest(batch_rows, 1) * greatest(anomaly_rows, 1) * greatest(payment_rows, 1)
    AS max_rows
FROM (
    SELECT DISTINCT order_delivery_id,
        {_distinct_row_count_sql(f"({TRUSTED_VERDICTS})")} AS label_rows,
        {_distinct_row_count_sql("batches", "batch_id")} AS batch_rows,
        {_distinct_row_count_sql("anomaly_features")} AS anomaly_rows,
        {_distinct_row_count_sql("payments")} AS payment_rows
    FROM deliveries AS delivery
)
WHERE max_rows > 1
"""


def _covered(table: str, key: str = "order_delivery_id") -> str:
    return f"count(*) FILTER ({key} IN (SELECT {key} FROM {table}))"


ENRICHMENT_COVERAGE = f"""
SELECT date_trunc('month', delivery_created_date_time_utc)::DATE AS created_month, count(*) AS num_deliveries,
    {_covered(f"({TRUSTED_VERDICTS})")} AS with_label,
    {_covered("order_items")} AS with_items,
    {_covered("anomaly_features")} AS with_anomaly,
    {_covered("payments")} AS with_payment,
    {_covered("wages")} AS with_wages,
    {_covered("batches", "batch_id")} AS with_batch,
    {_covered("batches JOIN picking_sets ON id = batch_id", "batch_id")} AS with_picking_set,
    {_covered("payments JOIN actors ON id = shopper_id")} AS with_actor
FROM (SELECT DISTINCT * FROM deliveries WHERE whitelabel_id = 1)
GROUP BY 1
"""

SHOPPER_MISMATCH_AUDIT = """
SELECT DISTINCT order_delivery_id, paid.shopper_id AS paying_shopper_id, tracked.shopper_id AS tracked_shopper_id,
    EXISTS (
        FROM anomaly_features AS own
        WHERE own.order_delivery_id = paid.order_delivery_id AND own.shopper_id = paid.shopper_id
    ) AS payer_is_tracked
FROM payments AS paid JOIN anomaly_features AS tracked USING (order_delivery_id)
WHERE paid.shopper_id <> tracked.shopper_id
"""

DELIVERY_VALIDATION = """
SELECT order_delivery_id, broken_rule
FROM (
    SELECT DISTINCT order_delivery_id,
        delivery_created_date_time_utc IS NULL AS no_created_time,
        delivery_started_date_time_utc > delivered_date_time_utc AS delivered_before_start,
        window_starts_date_time_utc > window_ends_date_time_utc AS window_reversed,
        delivered_date_time_utc - delivery_canceled_date_time_utc IS NOT NULL AS delivered_and_canceled,
        least(final_charge_amt, initial_charge_amt) < 0 AS negative_charge,
        num_items < num_refunded_items AS refunds_exceed_items
    FROM deliveries
) UNPIVOT (broken FOR broken_rule IN (COLUMNS(* EXCLUDE (order_delivery_id))))
WHERE broken
"""

LABEL_FUNNEL = f"""
SELECT
    CASE
        WHEN data_source IS DISTINCT FROM 'sizing_hist' THEN 'other_source'
        WHEN (is_fraud BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_verdict'
        WHEN code IS NULL THEN 'unknown_code'
        WHEN delivery.order_delivery_id IS NULL THEN 'no_delivery'
        WHEN whitelabel_id IS DISTINCT FROM 1 THEN 'other_storefront'
        WHEN delivery_created_date_time_utc >= '2024-02-29' THEN 'used'
        ELSE 'not_recent'
    END AS outcome,
    count(*) AS num_labels, count(*) FILTER (is_fraud = 1) AS num_fraud_labels,
    count(DISTINCT fraud_labels.order_delivery_id) AS num_deliveries
FROM fraud_labels
LEFT JOIN (SELECT DISTINCT * FROM deliveries) AS delivery USING (order_delivery_id)
LEFT JOIN ({CODE_CLASSES}) ON code = fraud_vector
GROUP BY 1
"""

LABEL_CONFLICTS = f"""
SELECT order_delivery_id, count(*) AS num_labels, count(DISTINCT fraud_vector) AS num_classes,
    string_agg(DISTINCT fraud_vector, ',' ORDER BY fraud_vector) AS classes,
    bool_or(fraud_vector = 'non-fraud') AS verdict_conflict,
    min(label_created_at_datetime_pt) AS first_label_at_pt, max(label_created_at_datetime_pt) AS last_label_at_pt
FROM ({LABELLED_DELIVERIES})
WHERE fraud_vector IS NOT NULL
GROUP BY 1 HAVING num_classes > 1
"""

_CASES_PER_EXAMPLE = per_lookback_sql(
    EXAMPLES,
    f"SELECT *, {LABEL_TIME_UTC} AS known_at FROM ({BASE}) WHERE fraud_vector <> 'non-fraud'",
    {
        "cases": "count(past.fraud_vector)",
        "leaked": "count(past.fraud_vector) FILTER ((known_at <= anchor.delivery_created_date_time_utc) IS NOT TRUE)",
    },
)
LABEL_LEAKAGE_REPORT = f"""
SELECT lookback, count(cases) AS num_examples,
    count(*) FILTER (cases > 0) AS with_cases, count(*) FILTER (leaked > 0) AS with_leak,
    ifnull(sum(cases), 0)::BIGINT AS num_cases, ifnull(sum(leaked), 0)::BIGINT AS leaked_cases
FROM (SELECT unnest({list(LOOKBACK_NAMES)}) AS lookback) LEFT JOIN ({_CASES_PER_EXAMPLE}) USING (lookback)
GROUP BY 1
"""

# DuckDB measures edits in bytes. The standard codes are ASCII, so any other character may as well be a question mark.
CODE_REPAIRS = rf"""
SELECT raw_code, num_labels, min(code) AS nearest_code, distance,
    if(distance <= 2 AND count(*) = 1, min(code), NULL) AS repaired_code
FROM (
    SELECT *,
        levenshtein(lower(trim(regexp_replace(raw_code, '[^\x00-\x7F]', '?', 'g'), ' ')), code)::INTEGER AS distance
    FROM (
        SELECT fraud_vector AS raw_code, count(*) AS num_labels FROM fraud_labels
        WHERE fraud_vector NOT IN (SELECT code FROM ({CODE_CLASSES})) GROUP BY ALL
    ), ({CODE_CLASSES})
    QUALIFY distance = min(distance) OVER (PARTITION BY raw_code)
)
GROUP BY raw_code, num_labels, distance
"""

LABEL_CODE_REPAIRS = f"""
SELECT *, (
    SELECT count(DISTINCT order_delivery_id)
    FROM ({TRUSTED_VERDICTS}) AS label JOIN ({population_sql()}) USING (order_delivery_id)
    WHERE label.fraud_vector = raw_code AND repaired_code IS NOT NULL
        AND order_delivery_id NOT IN (SELECT order_delivery_id FROM ({LABELLED_DELIVERIES}))
) AS num_recovered_deliveries
FROM ({CODE_REPAIRS})
"""

# DuckDB also reads trailing commas, NaN and Infinity, so those are looked for outside the strings.
EVENT_PROPERTY_PROFILE = r"""
WITH lenient AS (
    SELECT event_type, if(json_valid(props) AND regexp_matches(props, '^\s*\{'), props, NULL)::JSON AS object,
        regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g') AS outside_strings
    FROM events
),
strict AS (
    SELECT event_type, if(
        NOT regexp_matches(outside_strings, '(?i),\s*[\]}]|nan|inf')
            AND (SELECT count(key) = count(DISTINCT (parent, key)) FILTER (key IS NOT NULL) FROM json_tree(object)),
        object, NULL) AS object
    FROM lenient
),
entries AS (
    SELECT event_type, if(object IS NULL, 'quarantined', 'parsed') AS status FROM strict
    UNION ALL BY NAME
    SELECT event_type, 'parsed' AS status, key AS property,
        if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number', replace(lower(type), 'varchar', 'string')) AS json_type,
        if(json_type = 'number', value, NULL)::DOUBLE AS number
    FROM strict, json_each(object)
)
SELECT event_type, status, property, json_type, count(*) AS num_events, min(number) AS min_number,
    max(number) AS max_number
FROM entries GROUP BY ALL
"""
