"""Synthetic source tables that satisfy the key constraints while covering as many edge cases as possible.

Any unconstrained value may be null. The data includes duplicate rows, orphaned foreign keys, one hot key per id type,
amounts that sum to zero, and timestamps clustered around lookback boundaries, month ends and DST transitions.
"""

import random
from datetime import datetime, timedelta

from tests.support import at
from tillwatch.domain import FRAUD_CLASSES, NON_FRAUD
from tillwatch.features.labels import STANDARD_CODES
from tillwatch.sources.schemas import DOUBLE, FLAG, LONG, SCHEMAS, TEXT, TIME

ROWS = {
    "deliveries": 120,
    "fraud_labels": 400,
    "batches": 90,
    "picking_sets": 55,
    "order_items": 400,
    "anomaly_features": 130,
    "payments": 200,
    "actors": 25,
    "wages": 300,
    "history_base": 500,
    "events": 150,
}
EDGE_CASE_DATES = """
    2023-02-28 2023-08-29 2023-08-31 2024-01-31 2024-02-28 2024-02-29 2024-03-01 2024-03-10 2024-08-31 2024-11-03
    2025-02-28 2025-03-01 2025-03-09 2025-06-01 2025-06-08 2025-07-31 2025-08-01 2025-08-03 2025-08-24 2025-08-29
    2025-08-30 2025-08-31
""".split()
TIMES_OF_DAY = ("00:00:00", "01:30:00", "02:30:00", "08:30:00", "09:30:00", "10:30:00")
TIME_OFFSETS = tuple(
    timedelta(microseconds=micros)
    for micros in (0, 0, 0, 1, -1, 59_999_999, 60_000_000, -60_000_000)
)
AMOUNTS = (0.0, -0.0, 0.1, 0.2, -0.3, 1.0, 2.5, -2.5, 19.99, 1234.56)
JSON_PROPS = (
    *(
        '{"k": 1}',
        '{"k": -2.5e3, "K": "1"}',
        ' {"é": null, "\\u00e9 ": [{"k": true}], "k": {}}\n',
        "{}",
    ),
    *(
        "",
        "[1]",
        "7",
        '{"k": 1,}',
        '{"k": NaN}',
        '{"k": 1} {"k": 2}',
        '{"k": 1, "k": 1}',
        '{"k": [{"a": 1, "a": 2}]}',
    ),
)
DELIVERY_IDS = range(80_000_000_000, 80_000_000_130)
BATCH_IDS = range(40_000_000_000, 40_000_000_060)
SHOPPER_IDS = range(-3, 27)
PRIMARY_KEYS = {
    "deliveries": ("order_delivery_id", DELIVERY_IDS),
    "picking_sets": ("id", BATCH_IDS),
    "order_items": ("id", range(1000)),
    "actors": ("id", SHOPPER_IDS),
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {name: _table(name, rng) for name in SCHEMAS}


def generate_edge_case_timestamp(rng: random.Random) -> datetime:
    return at(f"{rng.choice(EDGE_CASE_DATES)} {rng.choice(TIMES_OF_DAY)}") + rng.choice(
        TIME_OFFSETS
    )


def _table(name: str, rng: random.Random) -> list[dict]:
    rows = [
        {
            field.name: _generate_value(name, field.name, field.dataType, rng)
            for field in SCHEMAS[name]
        }
        for _ in range(ROWS[name])
    ]
    if name in PRIMARY_KEYS:
        key, ids = PRIMARY_KEYS[name]
        rows = [row | {key: row_id} for row, row_id in zip(rows, ids)]
    else:
        last_field = SCHEMAS[name].fields[-1]
        rows += [
            row
            | {
                last_field.name: _generate_value(
                    name, last_field.name, last_field.dataType, rng
                )
            }
            for row in rows[::9]
        ]
    if name not in ("picking_sets", "order_items"):
        rows += rows[::11] + rows[:1] * 25
    rng.shuffle(rows)
    return rows


def _generate_value(
    table: str, column: str, data_type: object, rng: random.Random
) -> object:
    if rng.random() < 0.08 and (table, column) != ("batches", "batch_id"):
        return None
    if data_type == TIME:
        return generate_edge_case_timestamp(rng)
    hot_delivery_weight = {"payments": 30, "order_items": 60, "wages": 60}.get(table, 3)
    codes = STANDARD_CODES if table == "fraud_labels" else FRAUD_CLASSES
    values_by_column = {
        "order_delivery_id": [*DELIVERY_IDS, *[DELIVERY_IDS[1]] * hot_delivery_weight],
        "batch_id": [*BATCH_IDS, *[BATCH_IDS[1]] * 5],
        "shopper_id": [*SHOPPER_IDS, *[SHOPPER_IDS[9]] * 15],
        "whitelabel_id": [1, 1, 1, 1, 1, 2],
        "data_source": [*["sizing_hist"] * 10, "SIZING_HIST", "sizing_hist "],
        "is_fraud": [0, 0, 0, 0, 0, 1, 1, 1, -1, 2],
        "fraud_vector": [*codes, *[NON_FRAUD] * 6, "", "NON-FRAUD", "é"],
        "props": JSON_PROPS,
    }
    values_by_type = {
        LONG: (0, 1, 2, 3, 7, -1),
        FLAG: (0, 1),
        DOUBLE: AMOUNTS,
        TEXT: ("standard", "Standard", ""),
    }
    return rng.choice(values_by_column.get(column, values_by_type[data_type]))
