"""DuckDB SQL reference implementations of the handover graph jobs, used to verify them in tests."""

from tillwatch.features.sql import TRUSTED_VERDICTS

_GRAPH_CTES = f"""
WITH RECURSIVE worked AS (
    SELECT *, (order_delivery_id IN (SELECT order_delivery_id FROM ({TRUSTED_VERDICTS}) WHERE is_fraud = 1)) IS TRUE
        AS fraud
    FROM (
        SELECT order_delivery_id, shopper_id FROM payments
        UNION
        SELECT order_delivery_id, shopper_id FROM anomaly_features
    )
    WHERE order_delivery_id IS NOT NULL AND shopper_id IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT one.shopper_id, other.shopper_id AS neighbour
    FROM worked AS one JOIN worked AS other USING (order_delivery_id) WHERE one.shopper_id <> other.shopper_id
)
"""

SHOPPER_HANDOVER_GROUPS = f"""
{_GRAPH_CTES},
reached (shopper_id, origin) AS (
    SELECT shopper_id, shopper_id FROM neighbours
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (shopper_id) WHERE origin < neighbour
),
members AS (SELECT shopper_id, min(origin) AS group_id FROM reached GROUP BY 1)
SELECT *
FROM (SELECT shopper_id, count(*) AS num_neighbours FROM neighbours GROUP BY 1)
JOIN members USING (shopper_id)
JOIN (
    SELECT group_id, count(DISTINCT shopper_id) AS group_size,
        count(DISTINCT order_delivery_id) FILTER (fraud) AS group_fraud_deliveries
    FROM members JOIN worked USING (shopper_id) GROUP BY 1
) USING (group_id)
"""

HANDOVER_RISK_PROPAGATION = f"""
{_GRAPH_CTES},
rates AS (SELECT shopper_id, avg(fraud::INTEGER) AS own_rate FROM worked GROUP BY 1),
risks (step, shopper_id, risk) AS (
    SELECT 0, shopper_id, own_rate FROM rates
    UNION ALL
    SELECT step + 1, rates.shopper_id, (own_rate + avg(risk)) / 2
    FROM rates JOIN neighbours USING (shopper_id) JOIN risks ON risks.shopper_id = neighbour
    WHERE step < 10 GROUP BY step, rates.shopper_id, own_rate
)
SELECT shopper_id, own_rate, ifnull(risk, own_rate) AS risk
FROM rates LEFT JOIN (FROM risks WHERE step = 10) USING (shopper_id)
"""

HANDOVER_PATHS_TO_FRAUD = f"""
{_GRAPH_CTES},
paths (shopper_id, hops, nearest_offender_id, next_shopper_id) USING KEY (shopper_id) AS (
    SELECT shopper_id, 0, shopper_id, NULL::BIGINT FROM worked
    GROUP BY shopper_id HAVING count_if(fraud) >= 2 AND 4 * count_if(fraud) >= count(*)
    UNION ALL
    SELECT neighbour, hops + 1, min([nearest_offender_id, shopper_id])[1], min([nearest_offender_id, shopper_id])[2]
    FROM paths JOIN neighbours USING (shopper_id)
    WHERE neighbour NOT IN (SELECT shopper_id FROM recurring.paths) GROUP BY neighbour, hops
)
SELECT * FROM (SELECT DISTINCT shopper_id FROM worked) LEFT JOIN paths USING (shopper_id)
"""

HANDOVER_BROKERS = f"""
{_GRAPH_CTES},
chains AS MATERIALIZED ({HANDOVER_PATHS_TO_FRAUD}),
passed (origin, shopper_id) AS (
    SELECT shopper_id, next_shopper_id FROM chains
    UNION ALL
    SELECT origin, next_shopper_id FROM passed JOIN chains USING (shopper_id)
)
SELECT shopper_id, hops, nearest_offender_id, count(origin) AS num_behind,
    count(*) FILTER (origin IN (SELECT shopper_id FROM worked WHERE fraud)) AS num_behind_with_fraud
FROM chains LEFT JOIN passed USING (shopper_id) WHERE hops IS NOT NULL GROUP BY 1, 2, 3
"""
