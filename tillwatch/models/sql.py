"""The rule search in plain DuckDB SQL, trying every rule on every example. Tests compare the job with it."""

from tillwatch.plans.sql import STORED_TRAINING_TABLE


def _bitmap_sql(condition: str) -> str:
    return f"string_agg(if({condition}, '1', '0'), '' ORDER BY number)::BIT"


_FEATURES = """COLUMNS(* EXCLUDE (
    order_delivery_id, batch_id, region_id, shopper_id, delivery_created_date_time_utc, label_created_at_datetime_pt,
    delivery_type, delivery_state, fulfillment_method, fraud_vector, batch_type, number, is_train))"""

FRAUD_RULE_SEARCH = f"""
WITH examples AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number, delivery_created_date_time_utc < '2025-03-01' AS is_train
    FROM ({STORED_TRAINING_TABLE}) WHERE fraud_vector IS NOT NULL
),
cells AS (
    SELECT number, is_train, feature,
        ifnull(round(TRY_CAST(value::VARCHAR AS DECIMAL(38, 20)), 6)::DOUBLE, value) AS value
    FROM (SELECT number, is_train, {_FEATURES}::DOUBLE FROM examples)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (number, is_train))))
),
cuts AS (
    SELECT DISTINCT feature, ascending[(len(ascending) * percent + 99) // 100] AS cut
    FROM (SELECT feature, list(value ORDER BY value) AS ascending
        FROM cells WHERE is_train AND value IS NOT NULL GROUP BY feature),
        unnest([1, 2, 5, 10, 25, 50, 75, 90, 95, 98, 99]) AS percents (percent)
),
conditions AS MATERIALIZED (
    SELECT feature, op, cut, {_bitmap_sql("if(op = '>', value > cut, value <= cut)")} AS met
    FROM cells JOIN cuts USING (feature), unnest(['<=', '>']) AS ops (op) GROUP BY feature, op, cut
),
classes AS (
    SELECT class, {_bitmap_sql("is_train")} AS train, {_bitmap_sql("fraud_vector = class")} AS cases,
        count_if(is_train AND fraud_vector = class)::BIGINT AS train_cases
    FROM examples, (SELECT DISTINCT fraud_vector AS class FROM examples WHERE is_train AND fraud_vector <> 'non-fraud')
    GROUP BY class
),
rules AS (
    SELECT a.feature AS feature_a, a.op AS op_a, a.cut AS cut_a, b.feature AS feature_b, b.op AS op_b, b.cut AS cut_b,
        a.met & b.met AS flagged
    FROM conditions AS a JOIN conditions AS b ON a.feature < b.feature
),
best AS (
    SELECT class, min({{
        loss: -2 * bit_count(flagged & train & cases) / (bit_count(flagged & train) + train_cases),
        feature_a: feature_a, op_a: op_a, cut_a: cut_a, feature_b: feature_b, op_b: op_b, cut_b: cut_b}}, 10) AS ranked
    FROM rules, classes GROUP BY class
)
SELECT class AS fraud_vector, place::INTEGER AS place, feature_a, op_a, cut_a, feature_b, op_b, cut_b,
    -loss AS train_f1, bit_count(flagged & train) AS train_flagged, train_cases,
    bit_count(flagged & train & cases) AS train_hits, bit_count(flagged & ~train) AS test_flagged,
    bit_count(cases & ~train) AS test_cases, bit_count(flagged & cases & ~train) AS test_hits
FROM (SELECT class, generate_subscripts(ranked, 1) AS place, unnest(ranked, recursive := true) FROM best)
JOIN rules USING (feature_a, op_a, cut_a, feature_b, op_b, cut_b) JOIN classes USING (class)
"""
