"""Tests for change point detection against a brute-force search and on synthetic level shifts."""

import math
import random
from collections.abc import Iterator
from datetime import timedelta
from itertools import chain, pairwise

import numpy as np
import pytest

from tests.support import at, make_source
from tillwatch.domain import CREATED_AT, DELIVERY_ID, SHOPPER_ID
from tillwatch.history.changes import shopper_change_points
from tillwatch.operators.change_points import SegmentationConfig

START = at("2025-01-01 23:59")


def enumerate_segmentations(
    start: int, num_days: int, min_days: int
) -> Iterator[list[int]]:
    yield [start]
    for next_start in range(start + min_days, num_days - min_days + 1):
        yield from (
            [start, *rest]
            for rest in enumerate_segmentations(next_start, num_days, min_days)
        )


def brute_force_segmentation(
    values_by_day: list[list[float]], config: SegmentationConfig
) -> list[int]:
    values = list(chain(*values_by_day))
    if len(set(values)) == 1:
        return [0]

    def compute_cost(starts: list[int]) -> float:
        segments = [
            list(chain(*values_by_day[start:end]))
            for start, end in pairwise([*starts, None])
        ]
        error = sum(len(segment) * np.var(segment) for segment in segments) / np.var(
            values
        )
        return error + config.penalty * math.log(len(values)) * len(starts)

    costs = [
        (compute_cost(starts), starts)
        for starts in enumerate_segmentations(0, len(values_by_day), config.min_days)
    ]
    return min(
        (len(starts), starts)
        for cost, starts in costs
        if cost <= min(costs)[0] + config.tie
    )[1]


@pytest.mark.parametrize(
    ("splitting", "most_days"),
    [
        (SegmentationConfig(), 34),
        (SegmentationConfig(2, 0.3), 12),
        (SegmentationConfig(2, 0.0), 12),
        (SegmentationConfig(1, 0.2, tie=0.777), 8),
    ],
    ids=["usual", "many segments", "exact ties", "wide ties"],
)
def test_segmentation_matches_brute_force(splitting, most_days):
    rng, segment_counts = random.Random(11), set()
    for _ in range(120):
        level, values_by_day = 0, []
        for _ in range(rng.randint(1, most_days)):
            level = rng.choice([level] * 9 + [0, 4, 9])
            values_by_day.append(
                [level + rng.choice([0, 0, 0, 1]) for _ in range(rng.choice([1, 1, 5]))]
            )
        actual = splitting.starts(
            *(
                np.array([agg(values) for values in values_by_day])
                for agg in (len, np.mean, np.var)
            )
        )
        assert actual == brute_force_segmentation(values_by_day, splitting)
        segment_counts.add(len(actual))
    assert segment_counts >= {1, 2, 3}


def test_detects_level_shifts_and_does_not_split_constant_or_short_series(spark):
    rng = random.Random(12)
    levels = [1e6] * 40 + [1e6 + 5] * 7 + [1e6 - 3] * 53
    rows = [
        {
            DELIVERY_ID: 1,
            SHOPPER_ID: 7,
            CREATED_AT: START + timedelta(days=2 * day),
            "found_item_ratio": 0.1,
        }
        | {
            "refund_impact": level + rng.gauss(0, 0.1),
            "overspend_ratio": float(day > 5) if day < 13 else None,
        }
        for day, level in enumerate(levels)
        for _ in range(3 if day < 50 else 2)
    ]
    null_key_rows = [
        rows[0] | {"refund_impact": 0.0, column: None}
        for column in (DELIVERY_ID, SHOPPER_ID, CREATED_AT)
    ]
    segments = sorted(
        shopper_change_points(
            spark, make_source(spark, history_base=rows + null_key_rows)
        ).collect()
    )
    day_ranges = [
        (
            (row.first_day - START.date()).days // 2,
            (row.last_day - START.date()).days // 2,
        )
        for row in segments
    ]
    assert [
        (row[SHOPPER_ID], row.feature, *day_range, row.num_values)
        for row, day_range in zip(segments, day_ranges)
    ] == [
        (7, "found_item_ratio", 0, 99, 250),
        (7, "overspend_ratio", 0, 12, 39),
        (7, "refund_impact", 0, 39, 120),
        (7, "refund_impact", 40, 46, 21),
        (7, "refund_impact", 47, 99, 109),
    ]
    assert [row.mean_value for row in segments[:2]] == pytest.approx([0.1, 7 / 13])
    assert [row.shift and round(row.shift) for row in segments] == [
        None,
        None,
        None,
        5,
        -8,
    ]


def test_empty_history_yields_no_segments(spark):
    assert shopper_change_points(spark, make_source(spark)).isEmpty()
