"""Small synthetic inputs and hand-calculated expected results for each job."""

from dataclasses import dataclass, field
from datetime import date
from math import log, sqrt

from tests.support import at
from tillwatch.domain import (
    BATCH_ID,
    FRAUD_VECTOR,
    CREATED_AT,
    DELIVERY_ID,
    NON_FRAUD,
    LABELLED_AT,
    REGION_ID,
    SHOPPER_ID,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MILES = "driving_distance_miles"
FOUND = "found_item_ratio"


@dataclass(frozen=True)
class Example:
    """A job test case: input ``tables`` and the ``expected`` rows after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"
    options: dict = field(default_factory=dict)


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples, parsing timestamp strings."""

    def parse_value(name: str, value: object) -> object:
        return at(value) if value and name.endswith(("_utc", "_pt", "_at")) else value

    return [
        {name: parse_value(name, value) for name, value in zip(columns.split(), row)}
        for row in values
    ]


def deliveries(*values: tuple, also: str = "") -> list[dict]:
    return [
        {"whitelabel_id": 1} | row
        for row in rows(f"{DELIVERY_ID} {CREATED_AT} {also}", *values)
    ]


def labels(*values: tuple) -> list[dict]:
    columns = f"{DELIVERY_ID} is_fraud {FRAUD_VECTOR} {LABELLED_AT} data_source"
    return [{"data_source": "sizing_hist"} | row for row in rows(columns, *values)]


def base(*values: tuple, also: str = "") -> dict[str, list[dict]]:
    return {
        "history_base": rows(
            f"{DELIVERY_ID} {SHOPPER_ID} {CREATED_AT} {FRAUD_VECTOR} {also}", *values
        )
    }


def make_assignment_rows(*pairs: tuple) -> list[dict]:
    return rows(f"{DELIVERY_ID} {SHOPPER_ID}", *pairs)


def make_delivery_times(delivery_id: int, **times: str) -> dict:
    return {DELIVERY_ID: delivery_id} | {
        f"{name}_date_time_utc": at(f"2025-01-01 {time}")
        for name, time in times.items()
    }


_WAGE_COLUMNS = "amt_delivered_wages_total amt_wages_total amt_wages_shopper_bump amt_deactivated_wages_total"
_CHARGE_COLUMNS = "final_charge_amt initial_charge_amt num_items total_charged_amt admin_refund_amt final_retailer_total_amt"
_DISCOUNT_COLUMNS = "cpg_delivery_promotion_discount_amt delivery_promotion_discount_amt deal_discount_amt"
_SWIPE_COLUMNS = "num_swipes num_successful_swipes num_declined_swipes first_swipe_datetime_pt latest_swipe_datetime_pt"
_DURATION_COLUMNS = "picking_time_per_item_seconds delivery_time_seconds"
_SWIPE_AMOUNT_COLUMNS = (
    "latest_swipe_amount amt_successful_swipe_total amt_declined_swipe_total"
)

# In UTC, delivery 1 is labelled exactly when delivery 3 is created; delivery 2 is labelled one second too late.
_LATE_LABEL_TABLES = base(
    (1, 7, "2025-01-01", "oos", "2025-01-02 16:00:00"),
    (2, 7, "2025-01-02", "overspend", "2025-01-02 16:00:01"),
    (3, 7, "2025-01-03", NON_FRAUD, "2025-01-04"),
    also=LABELLED_AT,
)
_HANDOVER_TABLES = {
    "payments": make_assignment_rows((1, 1), (2, 2), (3, 5), (4, 9), (5, 1)),
    "anomaly_features": make_assignment_rows((1, 2), (1, 2), (2, 3), (3, 6)),
    "fraud_labels": labels((5, 1), (1, 1), (3, 0), (4, 1)),
}

FEATURE_EXAMPLES = {
    "delivery_time_features": Example(
        {
            "deliveries": [
                make_delivery_times(
                    1,
                    planned_delivery_start="10:00",
                    planned_delivery_end="10:40",
                    order_placed="09:00",
                )
                | make_delivery_times(
                    1, delivery_started="10:00:59", delivered="10:30:01"
                )
                | make_delivery_times(1, window_starts="10:00", window_ends="12:00"),
                make_delivery_times(
                    2,
                    planned_delivery_start="10:00:01",
                    planned_delivery_end="10:00:59",
                )
                | make_delivery_times(
                    2,
                    delivery_started="10:01:01",
                    delivered="10:00:59",
                    delivery_canceled="10:06",
                ),
                *[make_delivery_times(3, delivery_canceled="10:00")] * 2,
            ]
        },
        [
            (1, 40, 30, -10, 0.75, 60, 120, 90, 0, None),
            (2, 0, -1, -1, None, None, None, None, 5, None),
            (3, *[None] * 9),
        ],
    ),
    "delivery_charge_features": Example(
        {
            "deliveries": rows(
                f"{DELIVERY_ID} {_CHARGE_COLUMNS} {_DISCOUNT_COLUMNS}",
                (1, 60, 50, 4, 80, 6, 48, -2, 1, 2),
                (2, 0, 0, 0),
                (3,),
            )
        },
        [
            (1, 15, 0.2, 2, 1, 2, 5, 0.5, 0.75, 0.1, 1.25),
            (2, None, 0, None, None, None, None, 0, None, None, None),
            (3, *[None] * 10),
        ],
    ),
    "delivery_tip_refund_features": Example(
        {
            "deliveries": rows(
                f"{DELIVERY_ID} tip_amt initial_tip_amt final_charge_amt num_items num_refunded_items num_delivered_items",
                (1, 6, 4, 60, 4, 1, 3),
                (2, 0, 0, 0, 0, 2),
            )
        },
        [
            (1, 6, 0.5, 0.1, 4, 1, 3, 0.25, 3.75),
            (2, 0, None, None, 0, 2, None, None, None),
        ],
    ),
    "wage_ratios": Example(
        {
            "wages": rows(
                f"{DELIVERY_ID} {_WAGE_COLUMNS} amt_wages_tip amt_wages_other has_return_bump",
                (1, 9, 10, 2, 1, 3, 2, 0),
                (1, 3, 10, None, 3, 3, 2, 1),
                *((2, 1, amount) for amount in (0.1, 0.2, -0.3)),
            )
        },
        [(1, 0.6, 0.1, 4, 0.25, 1.5, 1), (2, *[None] * 6)],
    ),
    "anomaly_signals": Example(
        {
            "anomaly_features": rows(
                f"{DELIVERY_ID} {_DURATION_COLUMNS}", (1, 90, 30), ()
            )
            * 2
        },
        [(1, 1.5, 0.5), (None, None, None)],
        f"{DELIVERY_ID} picking_time_per_item_minutes delivery_time_minutes",
    ),
    "swipe_features": Example(
        {
            "payments": rows(
                f"{DELIVERY_ID} {SHOPPER_ID} {_SWIPE_COLUMNS} {_SWIPE_AMOUNT_COLUMNS}",
                (
                    1,
                    7,
                    4,
                    3,
                    1,
                    "2025-03-09 01:59:59",
                    "2025-03-09 03:00:01",
                    20,
                    50,
                    10,
                ),
                *[(2, 8, 0, 0, 0, None, None, 5, 0, 1)] * 2,
            ),
            "actors": rows("id reliability_score experienced_shopper", (7, 0.9, 1)) * 2,
        },
        [
            (1, 7, None, 0.75, 0.25, -30, 0.2, 61, 0.9, 1, *[None] * 4),
            (2, 8, None, None, None, 5, *[None] * 8),
        ],
    ),
}

HISTORY_EXAMPLES = {
    "history_features_per_key": Example(
        base(
            (1, 7, "2025-01-01", "oos", 2),
            *[(2, 7, "2025-01-08", NON_FRAUD, 5)] * 2,
            (3, 7, "2025-01-08 00:01"),
            also=MILES,
        ),
        [
            (2, "7_days", 1, 2, 1),
            (2, "28_days", 1, 2, 1),
            (3, "7_days", 2, 5, 0),
            (3, "28_days", 3, 4, 1),
        ],
        f"{DELIVERY_ID} lookback num_orders avg_{MILES} num_oos_cases",
        f"{DELIVERY_ID} > 1 AND lookback IN ('7_days', '28_days')",
    ),
    "new_delivery_history": Example(
        base(
            (1, 7, "2024-02-29 12:00"),
            (2, 7, "2024-02-29 11:59"),
            (3, 7, "2025-08-31 11:59:01"),
        )
        | {
            "deliveries": deliveries((9, "2025-08-31 12:00")),
            "payments": make_assignment_rows((9, 7), (9, 7), (8, 7)),
        },
        [
            (9, "7_days", 0),
            (9, "28_days", 0),
            (9, "84_days", 0),
            (9, "1_year", 0),
            (9, "18_months", 1),
        ],
        f"{DELIVERY_ID} lookback num_orders",
    ),
    "known_fraud_history": Example(
        _LATE_LABEL_TABLES,
        [(1, 0, 0), (2, 0, 0), (3, 1, 1)],
        f"{DELIVERY_ID} num_oos_cases_7_days num_fraud_cases_1_year",
    ),
    "history_table_known_labels": Example(
        {
            "deliveries": deliveries(
                (1, "2025-01-01"), (2, "2025-01-02"), (3, "2025-01-03")
            ),
            "payments": make_assignment_rows((1, 7), (2, 7), (3, 7)),
            "fraud_labels": labels(
                (1, 1, "oos_full", "2025-01-02 16:00:00"),
                (1, 1, "overspend", None),
                (2, 1, "overspend", "2025-01-02 16:00:01"),
                (3, 0, NON_FRAUD, "2025-01-04"),
                (3, 0, NON_FRAUD, "2025-01-05"),
            ),
        },
        [(1, 0, 0, 0), (1, 0, 0, 0), (2, 2, 0, 0), (3, 3, 1, 1), (3, 3, 1, 1)],
        f"{DELIVERY_ID} num_orders num_oos_cases num_fraud_cases",
        "lookback = '7_days'",
    ),
    "lookback_distinct_deliveries": Example(
        base(
            (1, 7, "2025-01-01", "oos"),
            *[(1, 7, "2025-01-05", NON_FRAUD)] * 2,
            (2, 7, "2025-01-10"),
        ),
        [(1, 0, 0, 0), (1, 1, 1, 1), (2, 1, 0, 1)],
        f"{DELIVERY_ID} num_deliveries_28_days num_fraud_deliveries_7_days num_fraud_deliveries_28_days",
    ),
    "time_since_last_fraud": Example(
        base(
            *(
                (1, 7, "2025-01-01 10:00:59", fraud_class)
                for fraud_class in ("overspend", "oos")
            ),
            (2, 7, "2025-01-01 10:02:01", NON_FRAUD),
            (3, 7, "2025-01-02 10:02"),
        ),
        [(1, None, None, None), (2, 2, 2, "oos"), (3, 1440, 1442, "oos")],
        f"{DELIVERY_ID} minutes_since_delivery minutes_since_fraud last_fraud_vector",
    ),
    "region_lookback_baseline": Example(
        base(
            (1, None, "2025-01-01", "oos", 4, 0.5),
            (2, 8, "2025-01-02", None, 4),
            (3, 9, "2025-01-29", NON_FRAUD, 4),
            (4, 9, "2025-01-29", NON_FRAUD, 5),
            also=f"{REGION_ID} overspend_ratio",
        ),
        [(1, 0, None, None), (2, 1, 1, 0.5), (3, 2, 0.5, 0.5), (4, 0, None, None)],
        f"{DELIVERY_ID} num_orders fraud_rate avg_overspend_ratio",
    ),
    "store_picking_lookback": Example(
        {
            "picking_sets": rows(
                "id warehouse_location_id created_at picking_started_at picking_completed_at",
                *(
                    (
                        day,
                        5,
                        f"2025-01-0{day}",
                        "2025-01-01 10:00",
                        f"2025-01-01 10:{day}0",
                    )
                    for day in (1, 2, 3, 4)
                ),
            ),
            "deliveries": rows(
                f"{DELIVERY_ID} {BATCH_ID} num_items",
                (1, 1, 2),
                (1, 1, 2),
                (2, 2, 3),
                (3, 2, 7),
                (4, 3, 6),
            ),
        },
        [(1, 5, 5, 0, None), (2, 5, 2, 1, 5), (3, 5, 5, 2, 2.5)],
    ),
    "shopper_wage_lookback": Example(
        {
            "deliveries": deliveries(
                (1, "2025-01-01"), (2, "2025-01-29"), (3, "2025-01-30")
            ),
            "payments": make_assignment_rows((1, 7), (1, 7), (2, 7), (3, 7)),
            "wages": rows(
                f"{DELIVERY_ID} amt_wages_total amt_wages_shopper_bump has_return_bump",
                (1, 10, 2, 1),
            )
            * 2,
        },
        [(1, 7, 0, 0, 0, None, 0), (2, 7, 1, 20, 4, 0.2, 1), (3, 7, 1, 0, 0, None, 0)],
    ),
    "shopper_feature_snapshot": Example(
        base(
            (1, 7, "2025-01-25"),
            (2, 7, "2025-01-24"),
            (3, 7, "2025-02-01"),
            (4, 9, "2025-01-30"),
        )
        | {"actors": rows("id", (7,), (7,), (8,))},
        [(7, "7_days", 1), (7, "1_year", 2), (8, "7_days", 0), (8, "1_year", 0)],
        f"{SHOPPER_ID} lookback num_orders",
        "lookback IN ('7_days', '1_year')",
        {"run_date": FEBRUARY},
    ),
    "history_incremental_refresh": Example(
        base(
            (1, 7, "2023-01-01"),
            (2, 7, "2023-02-01", "oos", "2025-08-01"),
            (3, 7, "2024-08-01"),
            (4, 7, "2024-08-02"),
            also=LABELLED_AT,
        ),
        [(1, 0, 1), (2, 0, 2), (3, 1, 2), (4, 0, 1)],
        f"{DELIVERY_ID} num_oos_cases last_load",
        "lookback = '18_months'",
    ),
    "current_label_upsert": Example(
        {
            "fraud_labels": labels(
                (1, 1, "a", "2023-05-01"),
                (1, 0, "b", "2025-05-01"),
                (2, 0, "a"),
                (2, 1, None),
                (2, 1, "c"),
                (3, 2),
            )
        },
        [
            (1, "sizing_hist", 0, "b", at("2025-05-01"), at("2023-05-01")),
            (2, "sizing_hist", 1, "c", None, None),
        ],
    ),
}

AUDIT_EXAMPLES = {
    "source_key_audit": Example(
        {
            "payments": make_assignment_rows(
                (1, 7), (1, 7), (1, 8), (2, 7), (None, 7), (None, 7)
            )
        },
        [("payments", 6, 2, 2, 2, 1, 3), ("wages", 0, 0, 0, 0, 0, 0)],
        where="table_name IN ('payments', 'wages')",
    ),
    "orphan_key_audit": Example(
        {
            "payments": make_assignment_rows((1, 7), (2, 7), (2, 8), (3, None)),
            "deliveries": deliveries((1,), (1,)),
            "actors": [{"id": 7}],
        },
        [("payments", DELIVERY_ID, 4, 0, 3, 2), ("payments", SHOPPER_ID, 4, 1, 1, 1)],
        where="child_table = 'payments'",
    ),
    "join_fanout_audit": Example(
        {
            "deliveries": deliveries((1, None, 5), (2,), also=BATCH_ID),
            "batches": rows(f"{BATCH_ID} batch_type", (5, "a"), (5, "b"), (5, "b")),
            "payments": make_assignment_rows((1, 7), (1, 8), (1, 9), (2, 7), (2, 7)),
            "fraud_labels": labels((1, 0), (1, 2)),
        },
        [(1, 1, 2, 0, 3, 6)],
    ),
    "enrichment_coverage": Example(
        {
            "deliveries": deliveries(
                (1, "2025-01-31", 5), (2, "2025-01-01", 6), (3,), also=BATCH_ID
            ),
            "batches": [{BATCH_ID: 5}],
            "picking_sets": rows("id", (5,), (6,)),
            "payments": make_assignment_rows((1, 7), (1, 7), (2, 8)),
            "actors": [{"id": 7}],
            "wages": [{DELIVERY_ID: 3}],
            "fraud_labels": labels((2, 0)),
        },
        [(JANUARY, 2, 1, 0, 0, 2, 0, 1, 1, 1), (None, 1, 0, 0, 0, 0, 1, 0, 0, 0)],
    ),
    "shopper_mismatch_audit": Example(
        {
            "payments": make_assignment_rows((1, 7), (1, 7), (2, 7), (3, 7)),
            "anomaly_features": make_assignment_rows((1, 7), (1, 8), (2, 9), (3, None)),
        },
        [(1, 7, 8, True), (2, 7, 9, False)],
    ),
    "delivery_validation": Example(
        {
            "deliveries": [
                make_delivery_times(
                    1,
                    delivery_started="10:00:01",
                    delivered="10:00",
                    delivery_canceled="10:05",
                ),
                make_delivery_times(
                    2,
                    delivery_created="09:00",
                    window_starts="11:00",
                    window_ends="10:00",
                ),
                *deliveries(
                    (3, "2025-01-01", -1, 2, 1),
                    also="initial_charge_amt num_refunded_items num_items",
                )
                * 2,
                make_delivery_times(4, delivery_created="09:00", delivered="10:00"),
            ]
        },
        [
            *(
                (1, rule)
                for rule in (
                    "no_created_time",
                    "delivered_before_start",
                    "delivered_and_canceled",
                )
            ),
            (2, "window_reversed"),
            (3, "negative_charge"),
            (3, "refunds_exceed_items"),
        ],
    ),
    "label_funnel": Example(
        {
            "deliveries": deliveries(
                (1, "2024-02-29"), (2, "2024-02-28"), (3, None, 2), also="whitelabel_id"
            )
            * 2,
            "fraud_labels": labels(
                (1, 2, None, None, "other"),
                (1, None),
                (1, 1, "Overspend"),
                *(
                    (delivery_id, 1, "overspend")
                    for delivery_id in (1, 1, 2, 3, 4, None)
                ),
            ),
        },
        [
            ("other_source", 1, 0, 1),
            ("bad_verdict", 1, 0, 1),
            ("unknown_code", 1, 1, 1),
            ("no_delivery", 2, 2, 1),
            ("other_storefront", 1, 1, 1),
            ("not_recent", 1, 1, 1),
            ("used", 2, 2, 1),
        ],
    ),
    "label_conflicts": Example(
        {
            "deliveries": deliveries((1, "2025-01-01"), (2, "2025-01-01")),
            "fraud_labels": labels(
                (1, 1, "oos_full", "2025-02-01"),
                (1, 1, "oos_partial"),
                (1, 0, NON_FRAUD, "2025-03-01"),
                (2, 1, "oos_full"),
                (2, 1, "oos_partial"),
            ),
        },
        [(1, 3, 2, "non-fraud,oos", True, at("2025-02-01"), at("2025-03-01"))],
    ),
    "label_leakage_report": Example(
        _LATE_LABEL_TABLES, [("7_days", 3, 2, 2, 3, 2)], where="lookback = '7_days'"
    ),
}

REPORT_EXAMPLES = {
    "fraud_rate_by_segment": Example(
        {
            "deliveries": deliveries(
                (1, "2025-01-05", 4),
                (2, "2025-01-06", 5),
                (3, "2025-01-07", 4),
                also=REGION_ID,
            ),
            "fraud_labels": labels((1, 0), (1, 1), (2, 0)),
        },
        [
            (1, JANUARY, 4, None, 1, 1, 1),
            (1, JANUARY, 5, None, 1, 0, 0),
            (7, None, None, None, 2, 1, 0.5),
        ],
        where="rolled_up IN (1, 7)",
    ),
    "fraud_cost_by_class": Example(
        {
            "deliveries": deliveries(
                (1, "2025-01-05", 60, 50, 3),
                (2, "2025-01-06", 40, 50),
                also="final_charge_amt initial_charge_amt admin_refund_amt",
            ),
            "fraud_labels": labels(
                (1, 1, "overspend"),
                (1, 1, "overspend", "2025-02-01"),
                (1, 0, NON_FRAUD),
                (2, 0, NON_FRAUD),
            ),
            "wages": rows(f"{DELIVERY_ID} amt_wages_shopper_bump", (2, 1.5)) * 2,
        },
        [
            (JANUARY, "overspend", 1, 1 / 3, 10, 3, 0),
            (JANUARY, NON_FRAUD, 2, 2 / 3, 10, 3, 3),
        ],
    ),
    "label_delay_percentiles": Example(
        {
            "deliveries": deliveries((1, "2025-01-01 08:00")) * 2,
            "fraud_labels": labels(
                *(
                    (1, 1, None, f"2025-01-01 00:{minute:02d}")
                    for minute in (1, *range(1, 21))
                )
            ),
        },
        [("sizing_hist", 1, 20, 10, 18, 20, 20)],
    ),
    "repeat_offenders": Example(
        base(
            *(
                (delivery_id, 7, None, fraud_class, 4)
                for delivery_id, fraud_class in (
                    (1, "oos"),
                    (2, "overspend"),
                    (3, NON_FRAUD),
                )
            ),
            *((delivery_id, 8, None, "oos", 4) for delivery_id in (4, 5)),
            *[(6, 9, None, "oos", 4)] * 2,
            also=REGION_ID,
        ),
        [(4, 1, 8, 2, 2, 1), (4, 2, 7, 3, 2, 2)],
    ),
    "swipe_basket_gap": Example(
        {
            "payments": rows(
                f"{DELIVERY_ID} {SHOPPER_ID} amt_successful_swipe_total",
                (1, 7, 5),
                (1, 7, 5),
                (2, 7, 3.125),
                (3, 7, 9),
            ),
            "order_items": rows(
                f"id {DELIVERY_ID} {SHOPPER_ID} price",
                (1, 1, 7, 2),
                (2, 1, 7, 2),
                (3, 2, 7, 2),
                (4, 3, 7),
            ),
        },
        [(7, 2, 813, 600, 1, 113)],
    ),
    "feature_profile_by_class": Example(
        base(
            *((1, 7, None, "oos", miles) for miles in (1, 3, None)),
            (2, 7, None, None, 4),
            also=MILES,
        ),
        [(MILES, "oos", 3, 1, 2, sqrt(2), 1, 3), (MILES, None, 1, 0, 4, None, 4, 4)],
        where=f"feature = '{MILES}'",
    ),
    "shopper_behaviour_shift": Example(
        base(
            (1, 7, "2024-08-30", None, 99),
            (2, 7, "2024-08-31", None, 1, 0.5),
            (3, 7, "2025-08-02 23:59", None, 3, 0.5),
            (4, 7, "2025-08-03", None, 6, 1),
            also=f"{MILES} {FOUND}",
        ),
        [(7, MILES, 1, 2, 6, 2, 4 / sqrt(2)), (7, FOUND, 1, 2, 1, 0.5, None)],
    ),
    "feature_drift": Example(
        base((1, 7, "2025-01-01", None, 1), (2, 7, "2025-02-01", None, 2), also=MILES),
        [
            *(
                (MILES, month, 1, 0.5 * log(2) + 0.4999 * log(5000))
                for month in (JANUARY, FEBRUARY)
            ),
            *((FOUND, month, 1, 0) for month in (JANUARY, FEBRUARY)),
        ],
        where=f"feature IN ('{MILES}', '{FOUND}')",
    ),
    "feature_correlations": Example(
        {
            "history_base": rows(
                f"{DELIVERY_ID} {MILES} {FOUND} refund_impact",
                (1, 1, 1, 5),
                (2, 2, 3, 5),
                (3, 3, 2),
            )
        },
        [
            (MILES, FOUND, 3, 0.5),
            (MILES, "refund_impact", 2, None),
            (FOUND, "refund_impact", 2, None),
        ],
        where="num_rows > 0",
    ),
    "feature_separation": Example(
        {
            "history_base": rows(
                f"{DELIVERY_ID} {FRAUD_VECTOR} {MILES}",
                (1, "oos", 2),
                (2, "oos", 3),
                (3, NON_FRAUD, 1),
                (4, NON_FRAUD, 2),
                (5, NON_FRAUD),
            )
        },
        [(MILES, "oos", 2, 2, 0.875), (MILES, "overspend", 0, 2, None)],
        where=f"feature = '{MILES}' AND {FRAUD_VECTOR} IN ('oos', 'overspend')",
    ),
    "shopper_handover_groups": Example(
        _HANDOVER_TABLES,
        [
            (1, 1, 1, 3, 2),
            (2, 2, 1, 3, 2),
            (3, 1, 1, 3, 2),
            (5, 1, 5, 2, 0),
            (6, 1, 5, 2, 0),
        ],
    ),
    "handover_risk_propagation": Example(
        _HANDOVER_TABLES,
        [(1, 1, 0.75), (2, 0.5, 0.5), (3, 0, 0.25), (5, 0, 0), (6, 0, 0), (9, 1, 1)],
    ),
}

EXAMPLES = FEATURE_EXAMPLES | HISTORY_EXAMPLES | AUDIT_EXAMPLES | REPORT_EXAMPLES
