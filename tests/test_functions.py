"""Tests for column expressions against hand-computed values."""

from datetime import date

from tests.support import at, frame
from tillwatch.functions.columns import map_code_to_group, equal_flag
from tillwatch.functions.ratios import (
    ratio_of_sums,
    relative_change,
    safe_ratio,
    signed_total,
    to_cents,
)
from tillwatch.functions.times import (
    minute_diff,
    month_start,
    pacific_to_utc,
    recent_cutoff,
)


def assert_expression_cases(spark, schema, expression, cases):
    """Assert the expression's result for each case, given as ``(*inputs, expected)``."""
    results = (
        frame(spark, schema, [case[:-1] for case in cases]).select(expression).collect()
    )
    assert [row[0] for row in results] == [case[-1] for case in cases]


def test_minute_diff_counts_boundaries_not_elapsed_minutes(spark):
    cases = [
        (at("2025-01-01 10:00:59"), at("2025-01-01 10:01:01"), 1),
        (at("2025-01-01 10:01:01"), at("2025-01-01 10:00:59"), -1),
        (at("2025-01-01 10:00:00"), at("2025-01-01 10:00:59.999999"), 0),
        (at("1969-12-31 23:59:30"), at("1970-01-01 00:00:10"), 1),
        (at("2024-03-10 01:30:00"), at("2024-03-10 02:30:00"), 60),
        (None, at("2025-01-01 10:00:00"), None),
    ]
    assert_expression_cases(
        spark, "a timestamp_ntz, b timestamp_ntz", minute_diff("a", "b"), cases
    )


def test_pacific_to_utc_uses_earlier_offset_during_dst_transition(spark):
    cases = [
        (at("2024-03-10 02:30"), at("2024-03-10 10:30")),
        (at("2024-03-10 03:30"), at("2024-03-10 10:30")),
        (at("2024-11-03 01:30"), at("2024-11-03 08:30")),
        (at("2024-11-03 02:00"), at("2024-11-03 10:00")),
    ]
    assert_expression_cases(spark, "wall timestamp_ntz", pacific_to_utc("wall"), cases)


def test_recent_cutoff_clamps_to_end_of_shorter_month(spark):
    assert spark.range(1).select(recent_cutoff(date(2025, 8, 31), 18)).first()[0] == at(
        "2024-02-29"
    )


def test_month_start(spark):
    cases = [
        (at("2024-02-29 23:59:59"), date(2024, 2, 1)),
        (at("2024-03-01"), date(2024, 3, 1)),
        (None, None),
    ]
    assert_expression_cases(spark, "time timestamp_ntz", month_start("time"), cases)


def test_safe_ratio_uses_float_division_and_handles_zero_and_null(spark):
    assert_expression_cases(
        spark,
        "a long, b long",
        safe_ratio("a", "b"),
        [(1, 4, 0.25), (1, 0, None), (None, 2, None)],
    )
    assert_expression_cases(
        spark,
        "a long, b long",
        safe_ratio("a", "b", default=0),
        [(1, 4, 0.25), (1, 0, 0.0), (None, 2, 0.0)],
    )


def test_relative_change_from_zero_to_zero_respects_unchanged_is_zero(spark):
    common_cases = [(3.0, 2.0, 0.5), (1.0, 0.0, None), (None, None, None)]
    assert_expression_cases(
        spark,
        "a double, b double",
        relative_change("a", "b"),
        [*common_cases, (0.0, 0.0, None)],
    )
    assert_expression_cases(
        spark,
        "a double, b double",
        relative_change("a", "b", unchanged_is_zero=True),
        [*common_cases, (0.0, 0.0, 0.0)],
    )


def test_signed_total_propagates_nulls(spark):
    assert_expression_cases(
        spark,
        "a double, b double",
        signed_total(minus=["a"], plus=["b"]),
        [(-2.0, 1.0, 3.0), (-2.0, None, None)],
    )


def test_equal_flag_treats_nulls_as_unequal(spark):
    assert_expression_cases(
        spark,
        "a long, b long",
        equal_flag("a", "b"),
        [(1, 1, 1), (1, 2, 0), (None, 1, 0), (None, None, 0)],
    )


def test_map_code_to_group_returns_null_for_unmapped_codes(spark):
    groups = {"fruit": ["apple", "pear"], "nut": ["pecan"]}
    assert_expression_cases(
        spark,
        "code string",
        map_code_to_group("code", groups),
        [("pear", "fruit"), ("Pear", None), (None, None)],
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    cases = [
        (0.125, 13),
        (-0.125, -13),
        (1.005, 101),
        (19.99, 1999),
        (0.004, 0),
        (None, None),
    ]
    assert_expression_cases(spark, "dollars double", to_cents("dollars"), cases)


def test_ratio_of_sums_treats_offsetting_values_as_zero(spark):
    rows = [
        (1, 1.0, 2.0),
        (1, 2.0, 10.0),
        (2, 1.0, 0.1),
        (2, 1.0, 0.2),
        (2, None, -0.3),
        (3, None, 5.0),
    ]
    ratios_df = (
        frame(spark, "id int, a double, b double", rows)
        .groupBy("id")
        .agg(ratio_of_sums("a", "b"))
    )
    assert dict(ratios_df.collect()) == {1: 0.25, 2: None, 3: None}
