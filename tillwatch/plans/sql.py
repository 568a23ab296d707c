"""Reference DuckDB queries that compute each end-to-end job's result from scratch. Tests compare the jobs with them."""

from tillwatch.audits.sql import CODE_REPAIRS, DELIVERY_VALIDATION
from tillwatch.domain import FRAUD_VECTOR, LABELLED_AT
from tillwatch.features import sql as features
from tillwatch.features.labels import LABEL_COLUMNS
from tillwatch.history.sql import (
    AGGREGATES,
    BASE,
    CASE_AGGREGATES,
    KEY_COLUMNS,
    KEYED_BASE,
    LOOKBACK_NAMES,
    per_lookback_sql,
    pivoted_lookbacks_sql,
    in_lookback_sql,
)
from tillwatch.plans.history_table import HISTORY_CORE_COLUMNS
from tillwatch.plans.training import CORE_COLUMNS, TRAINING_SOURCES


def enriched_sql(deliveries_sql: str) -> str:
    """Return SQL that joins the given deliveries to the features from every source."""
    feature_queries = (
        features.DELIVERY_TIME_FEATURES,
        features.DELIVERY_CHARGE_FEATURES,
        features.DELIVERY_TIP_REFUND_FEATURES,
        f"SELECT * EXCLUDE (shopper_id) FROM ({features.ANOMALY_SIGNALS})",
        features.ITEM_TOTALS,
        features.WAGE_RATIOS,
        f"SELECT * EXCLUDE (batch_id) FROM ({features.SWIPE_FEATURES})",
    )
    joins = "\n".join(
        f"LEFT JOIN ({query}) USING (order_delivery_id)" for query in feature_queries
    )
    return f"SELECT DISTINCT * FROM ({deliveries_sql}) LEFT JOIN ({features.BATCH_FEATURES}) USING (batch_id) {joins}"


def history_table_sql(base_sql: str, known_labels: bool = False) -> str:
    """Return SQL that joins each row of ``base_sql`` to the 115 features for each history key of its delivery."""
    # Round means to 11 decimals so that DISTINCT is not affected by floating-point summation order.
    aggregates = {
        name: sql if name.startswith("num_") else f"round({sql}, 11)"
        for name, sql in AGGREGATES.items()
    }
    if known_labels:
        is_known = f"{features.LABEL_TIME_UTC} <= anchor.delivery_created_date_time_utc"
        aggregates |= {
            name: f"{sql} FILTER ({is_known})" for name, sql in CASE_AGGREGATES.items()
        }
    else:
        aggregates |= {
            name: f"{AGGREGATES[name]} * any_value(copies)"
            for name in ("num_orders", *CASE_AGGREGATES)
        }
    per_key_sql = pivoted_lookbacks_sql(
        f"SELECT {KEY_COLUMNS}, count(*) AS copies FROM base GROUP BY ALL",
        "FROM base",
        aggregates,
    )
    return f"""
    WITH base AS MATERIALIZED ({base_sql})
    SELECT DISTINCT * FROM base
    JOIN (SELECT * EXCLUDE (shopper_id, delivery_created_date_time_utc, copies) FROM ({per_key_sql}))
        USING (order_delivery_id)
    """


def _unpivot_lookbacks_sql(table_sql: str, columns: str, last: str = "") -> str:
    unnest_exprs = (
        f"unnest([{', '.join(f'{name}_{lookback}' for lookback in LOOKBACK_NAMES)}]) AS {name}"
        for name in AGGREGATES
    )
    return f"SELECT {columns}, unnest({list(LOOKBACK_NAMES)}) AS lookback, {', '.join(unnest_exprs)}, {last} FROM ({table_sql})"


_FEATURE_COLUMNS = ", ".join(
    f"{name}_{lookback}" for lookback in LOOKBACK_NAMES for name in AGGREGATES
)

STORED_TRAINING_TABLE = enriched_sql(features.LABELLED_DELIVERIES)
TRAINING_TABLE_FULL = f"SELECT {', '.join(CORE_COLUMNS)} FROM ({STORED_TRAINING_TABLE})"

STORED_SCORING_TABLE = enriched_sql(f"""
SELECT order_delivery_id, batch_id, delivery_created_date_time_utc,
    delivery_type, delivery_state, is_unattended, fulfillment_method, region_id
FROM ({features.population_sql()}) ANTI JOIN ({features.LABELLED_DELIVERIES}) USING (order_delivery_id)
""")
SCORING_TABLE = f"""
SELECT {", ".join(name for name in CORE_COLUMNS if name not in (LABELLED_AT, FRAUD_VECTOR))} FROM ({STORED_SCORING_TABLE})
"""

STORED_HISTORY_TABLE = history_table_sql(BASE)
HISTORY_FEATURE_TABLE = _unpivot_lookbacks_sql(
    STORED_HISTORY_TABLE, f"* EXCLUDE ({_FEATURE_COLUMNS})"
)

STORED_TRAINING_HISTORY = history_table_sql(STORED_TRAINING_TABLE)
SOURCES_TO_HISTORY_TABLE = _unpivot_lookbacks_sql(
    STORED_TRAINING_HISTORY, ", ".join(HISTORY_CORE_COLUMNS)
)

STORED_KNOWN_LABEL_HISTORY = history_table_sql(STORED_TRAINING_TABLE, known_labels=True)
HISTORY_TABLE_KNOWN_LABELS = _unpivot_lookbacks_sql(
    STORED_KNOWN_LABEL_HISTORY, ", ".join(HISTORY_CORE_COLUMNS)
)


def sampled_history_sql(cap: int = 20_000) -> str:
    join_condition = " AND ".join(
        f"every.{name} IS NOT DISTINCT FROM drawn.{name}" for name in LABEL_COLUMNS
    )
    sample_sql = features.labelled_deliveries_sql(features.repeatable_sample_sql(cap))
    filtered_sql = f"FROM ({STORED_TRAINING_HISTORY}) AS every SEMI JOIN ({sample_sql}) AS drawn ON {join_condition}"
    return _unpivot_lookbacks_sql(filtered_sql, ", ".join(HISTORY_CORE_COLUMNS))


TRAINING_TABLE_WITH_HISTORY = sampled_history_sql()

_JULY_LABELS = f"{features.TRUSTED_VERDICTS} AND (label_created_at_datetime_pt >= '2025-07-31') IS NOT TRUE"
TRAINING_TABLE_MERGE = f"""
WITH july AS MATERIALIZED ({enriched_sql(features.labelled_deliveries_sql(_JULY_LABELS, "2024-01-31"))}),
august AS MATERIALIZED ({STORED_TRAINING_TABLE}),
differing AS (
    SELECT DISTINCT order_delivery_id FROM (
        SELECT * REPLACE (
            {", ".join(f"round({name}, 9) AS {name}" for name in features.SUMMED_COLUMNS)})
        FROM (FROM july UNION ALL FROM august)
    ) AS either
    GROUP BY either, order_delivery_id HAVING count(*) = 1
)
SELECT order_delivery_id,
    CASE WHEN rows_before = 0 THEN 'insert' WHEN rows_after = 0 THEN 'delete' ELSE 'update' END AS merge_action,
    rows_before, rows_after
FROM (
    SELECT order_delivery_id,
        (SELECT count(*) FROM july WHERE july.order_delivery_id = differing.order_delivery_id) AS rows_before,
        (SELECT count(*) FROM august WHERE august.order_delivery_id = differing.order_delivery_id) AS rows_after
    FROM differing
)
"""

_LATE_ROWS = f"{BASE} AND label_created_at_datetime_pt >= '2025-08-01'"
HISTORY_INCREMENTAL_REFRESH = _unpivot_lookbacks_sql(
    f"""
    SELECT *, if(order_delivery_id IN (
        SELECT order_delivery_id FROM ({_LATE_ROWS})
        UNION
        SELECT anchor.order_delivery_id FROM ({BASE}) AS anchor
        JOIN ({_LATE_ROWS}) AS past ON past.shopper_id = anchor.shopper_id AND {in_lookback_sql("INTERVAL 18 MONTH")}
    ), 2, 1) AS last_load
    FROM ({STORED_HISTORY_TABLE})
    """,
    f"* EXCLUDE ({_FEATURE_COLUMNS}, last_load)",
    last="last_load",
)

CURRENT_LABEL_UPSERT = """
SELECT * EXCLUDE (review_note), min(label_created_at_datetime_pt) OVER same_key AS first_label_at_pt
FROM fraud_labels
WHERE order_delivery_id IS NOT NULL AND data_source IS NOT NULL AND is_fraud BETWEEN 0 AND 1
WINDOW same_key AS (PARTITION BY order_delivery_id, data_source)
QUALIFY row_number() OVER (same_key ORDER BY label_created_at_datetime_pt DESC, is_fraud DESC, fraud_vector) = 1
"""

_CURRENT_SHOPPERS = "SELECT DISTINCT id AS shopper_id, TIMESTAMP '2025-08-31' AS delivery_created_date_time_utc FROM actors"
SHOPPER_FEATURE_SNAPSHOT = f"""
SELECT * EXCLUDE (delivery_created_date_time_utc) FROM ({per_lookback_sql(_CURRENT_SHOPPERS, BASE)})
"""

_SHOPPER_MONTHS = f"""
SELECT shopper_id,
    unnest(generate_series(date_trunc('month', first_seen)::TIMESTAMP, TIMESTAMP '2025-08-31', INTERVAL 1 MONTH))
        AS delivery_created_date_time_utc
FROM (SELECT shopper_id, min(delivery_created_date_time_utc) AS first_seen FROM ({KEYED_BASE}) GROUP BY ALL)
"""
SHOPPER_SNAPSHOT_BACKFILL = f"""
SELECT delivery_created_date_time_utc::DATE AS snapshot_date, * EXCLUDE (delivery_created_date_time_utc)
FROM ({pivoted_lookbacks_sql(_SHOPPER_MONTHS, BASE, spans=["84_days"])})
WHERE num_orders_84_days > 0
"""

_CLEANED_SOURCES = {
    name: f"SELECT DISTINCT * FROM {name}" for name in TRAINING_SOURCES
} | {
    "deliveries": f"SELECT DISTINCT * FROM deliveries ANTI JOIN ({DELIVERY_VALIDATION}) USING (order_delivery_id)",
    "fraud_labels": f"""
        SELECT DISTINCT fraud_labels.* REPLACE (ifnull(repaired_code, fraud_vector) AS fraud_vector)
        FROM fraud_labels LEFT JOIN ({CODE_REPAIRS}) ON raw_code = fraud_vector""",
}
STORED_CLEANED_TRAINING_TABLE = f"""
WITH {", ".join(f"cleaned_{name} AS ({query})" for name, query in _CLEANED_SOURCES.items())}
FROM (WITH {", ".join(f"{name} AS (FROM cleaned_{name})" for name in _CLEANED_SOURCES)} {STORED_TRAINING_TABLE})
"""

# Only sums can differ by floating-point error, so round them to eight decimals and compare all columns exactly.
_ROUNDED = f"* REPLACE ({', '.join(f'round({name}, 8) AS {name}' for name in features.SUMMED_COLUMNS)})"
TRAINING_TABLE_DIFF = f"""
WITH counted AS MATERIALIZED (
    SELECT * EXCLUDE (is_old), count_if(is_old) AS in_old, count_if(NOT is_old) AS in_new
    FROM (
        SELECT {_ROUNDED}, true AS is_old FROM ({STORED_TRAINING_TABLE})
        UNION ALL
        SELECT {_ROUNDED}, false FROM ({STORED_CLEANED_TRAINING_TABLE})
    ) GROUP BY ALL
),
one_sided AS (
    SELECT DISTINCT order_delivery_id, name
    FROM (
        SELECT order_delivery_id, in_old, in_new,
            regexp_replace(format('={{}}', COLUMNS(* EXCLUDE (order_delivery_id, in_old, in_new))), '^=-0.0$', '=0.0')
        FROM counted
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (order_delivery_id, in_old, in_new))))
    GROUP BY order_delivery_id, name, value HAVING max(in_old) = 0 OR max(in_new) = 0
)
SELECT order_delivery_id,
    CASE 0 WHEN rows_old THEN 'added' WHEN rows_new THEN 'removed' ELSE 'changed' END AS change_type,
    rows_old, rows_new, rows_removed, rows_added,
    if(change_type = 'changed', ifnull(names, ''), NULL) AS changed_columns
FROM (
    SELECT order_delivery_id, sum(in_old)::BIGINT AS rows_old, sum(in_new)::BIGINT AS rows_new,
        sum(greatest(in_old - in_new, 0))::BIGINT AS rows_removed,
        sum(greatest(in_new - in_old, 0))::BIGINT AS rows_added
    FROM counted GROUP BY ALL
)
LEFT JOIN (SELECT order_delivery_id, string_agg(name, ',' ORDER BY name) AS names FROM one_sided GROUP BY ALL)
    USING (order_delivery_id)
WHERE rows_removed + rows_added > 0
"""
