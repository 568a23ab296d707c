"""Tests for edit distance matching against a brute-force comparison of all pairs."""

import random
from functools import cache

import pytest

from tests.support import at, frame, plan_of, make_source
from tillwatch.audits.codes import label_code_repairs
from tillwatch.domain import FRAUD_VECTOR, CREATED_AT, DELIVERY_ID
from tillwatch.operators.edit_distance import edit_distance_join, find_nearest_entries


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def random_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("aabéè😀", k=rng.randrange(9))) for _ in range(count)]


def column(spark, texts: list[str]):
    return frame(spark, "any_name string", [(text,) for text in [*texts, None]])


@pytest.mark.parametrize("max_distance", [0, 1, 3])
def test_blocking_retains_all_matching_pairs(spark, max_distance):
    texts = random_texts(200, 1)
    entries = random_texts(150, 2)
    pairs = {
        (text, entry, distance(text, entry)) for text in texts for entry in entries
    }
    joined_df = edit_distance_join(
        column(spark, texts), column(spark, entries), max_distance
    )
    assert sorted(joined_df.collect()) == sorted(
        pair for pair in pairs if pair[2] <= max_distance
    )
    assert "NestedLoop" not in plan_of(joined_df) and "Cartesian" not in plan_of(
        joined_df
    )


def test_finds_nearest_entry_at_any_distance_and_breaks_ties_lexicographically(spark):
    texts = [*random_texts(200, 3), "z" * 200]
    dictionary = random_texts(12, 4)
    expected = []
    for text in set(texts):
        (min_distance, entry), (second_distance, _), *_ = sorted(
            (distance(text, entry), entry) for entry in set(dictionary)
        )
        expected.append((text, entry, min_distance, min_distance == second_distance))
    assert sorted(
        find_nearest_entries(column(spark, texts), dictionary).collect()
    ) == sorted(expected)


def test_repair_recovers_only_recent_deliveries_without_another_valid_label(spark):
    # These codes are deliberately misspelt.
    codes = [
        (1, " OverSpend "),
        (1, " OverSpend "),
        (2, " OverSpend "),
        (2, "oos_full"),
        (3, " OverSpend "),
    ]
    codes += [(1, "oos-ful"), (4, "oos"), (4, "\tÖverspend"), (4, ""), (4, None)]
    created_dates = {1: "2025-01-01", 2: "2025-01-01", 3: "2023-01-01", 4: "2025-01-01"}
    source = make_source(
        spark,
        fraud_labels=[
            {
                DELIVERY_ID: delivery_id,
                FRAUD_VECTOR: code,
                "data_source": "sizing_hist",
                "is_fraud": 1,
            }
            for delivery_id, code in codes
        ],
        deliveries=[
            {DELIVERY_ID: delivery_id, "whitelabel_id": 1, CREATED_AT: at(day)}
            for delivery_id, day in created_dates.items()
        ],
    )
    assert sorted(label_code_repairs(spark, source).collect()) == [
        ("", 1, "oos_full", 8, None, 0),
        ("\tÖverspend", 1, "overspend", 2, "overspend", 1),
        (" OverSpend ", 4, "overspend", 0, "overspend", 1),
        ("oos", 1, "oos_full", 5, None, 0),
        ("oos-ful", 1, "oos_full", 2, "oos_full", 1),
    ]
