"""Tests for lookback operators against hand-written cases and brute-force references."""

import calendar
import random
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tests.awkward import generate_edge_case_timestamp
from tests.support import at, frame, plan_of
from tillwatch.functions.fixed_point import FixedPoint
from tillwatch.operators.aggregates import Count, Mean, Sum
from tillwatch.operators.lookback import Lookback, features_as_of, lookback_features
from tillwatch.operators.visibility import count_visible_events

WEEK = Lookback("week", days=7)
MONTH = Lookback("month", months=1)
YEAR = Lookback("year", months=12)
FEATURES = (Count("n"), Count("large", "x > 1"), Sum("total", "x"), Mean("mean", "x"))
EVENTS_SCHEMA = "who long, time timestamp_ntz, x double"
NOW = at("2025-06-15 12:00")
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_way(request):
    if request.param == "hot keys":
        request.getfixturevalue("small_keys_are_hot")


def get_window_start(lookback: Lookback, end: datetime) -> datetime:
    year, month = divmod(end.year * 12 + end.month - 1 - lookback.months, 12)
    day = min(end.day, calendar.monthrange(year, month + 1)[1])
    return end.replace(year=year, month=month + 1, day=day) - timedelta(
        days=lookback.days
    )


def compute_lookback_features(spark, events, anchors, lookbacks=(WEEK,), **options):
    """Return feature values by (key, time) for each anchor, or for each event if ``anchors`` is ``None``."""
    anchors = (
        ("who", "time")
        if anchors is None
        else frame(spark, "who long, time timestamp_ntz", anchors)
    )
    result_df = lookback_features(
        frame(spark, EVENTS_SCHEMA, events),
        anchors,
        key="who",
        time="time",
        lookbacks=lookbacks,
        features=FEATURES,
        **options,
    )
    return {row[:2]: row[2:] for row in result_df.collect()}


def generate_month_end_timestamps() -> list[datetime]:
    days = (at("2023-01-01") + timedelta(days=offset) for offset in range(800))
    return [
        day + timedelta(hours=hour)
        for day in days
        if not 1 < day.day < 28
        for hour in (0, day.day % 5 + 7)
    ]


def test_window_bounds_are_inclusive(spark):
    start, end = NOW - timedelta(days=7), NOW - MINUTE
    events = [
        (1, start - TICK, 100.0),
        (1, start, 1.0),
        (1, end, 2.0),
        (1, end + TICK, 100.0),
        (2, end, 100.0),
    ]
    assert compute_lookback_features(spark, events, [(1, NOW)]) == {
        (1, NOW): (2, 1, 3.0, 1.5)
    }


def test_later_anchor_can_have_earlier_window_start_at_month_end(spark):
    times = [
        at("2023-01-31 09:30"),
        at("2023-02-28 09:30"),
        at("2023-03-30 10:00"),
        at("2023-03-31 09:00"),
    ]
    result = compute_lookback_features(
        spark,
        [(1, time, 1.0) for time in times],
        [(1, time) for time in times],
        [MONTH],
    )
    assert [result[1, time][0] for time in times] == [0, 1, 0, 2]


def test_null_keys_and_timestamps_never_match(spark):
    events = [(None, NOW - 5 * MINUTE, 1.0), (1, None, 1.0)]
    anchors = [(None, NOW), (1, None), (1, NOW)]
    assert compute_lookback_features(spark, events, anchors) == dict.fromkeys(
        anchors, (0, 0, 0.0, None)
    )


def test_duplicate_anchors_multiply_counts_only_when_enabled(spark):
    events = [(1, NOW - 5 * MINUTE, 4.0)]
    anchors = [(1, NOW)] * 3
    assert compute_lookback_features(spark, events, anchors) == {
        (1, NOW): (1, 1, 4.0, 4.0)
    }
    assert compute_lookback_features(spark, events, anchors, multiply_counts=True) == {
        (1, NOW): (3, 3, 4.0, 4.0)
    }


@pytest.mark.parametrize("wild", [1e15, -1e300, float("nan"), float("inf")])
def test_extreme_or_non_finite_value_does_not_affect_later_windows(spark, wild):
    outlier_time = NOW - timedelta(days=30)
    events = [
        (1, outlier_time, wild),
        (1, NOW - 9 * MINUTE, 0.1),
        (1, NOW - 8 * MINUTE, 0.2),
    ]
    result = compute_lookback_features(
        spark, events, [(1, NOW), (1, outlier_time + MINUTE)]
    )
    assert result[1, NOW][2:] == (0.3, 0.15)
    assert result[1, outlier_time + MINUTE][3] == (
        pytest.approx(wild) if abs(wild) < float("inf") else None
    )


def test_fixed_point_split_round_trips_without_overflow_for_trillions_of_rows(spark):
    row_count = 3 * 10**12
    fixed_point = FixedPoint.fitting(row_count, size=row_count * 1234.567891 * 1e-30)
    values_df = frame(spark, "x double", [(1234.567891,), (-0.000000000001,), (1 / 3,)])
    part_exprs = fixed_point.split_sql("x")
    for x, reconstructed, *parts in values_df.selectExpr(
        "x", fixed_point.join_sql(part_exprs), *part_exprs
    ).collect():
        assert reconstructed == pytest.approx(x, abs=1e-12)
        assert all(abs(part) * row_count < 2**62 for part in parts)


def test_lookback_features_match_brute_force(spark, either_way):
    rng = random.Random(1)
    times = (
        generate_month_end_timestamps()
        + [generate_edge_case_timestamp(rng) for _ in range(200)]
        + [NOW] * 80
    )
    keys = (rng.choice([1, 1, 1, 2, rng.randrange(99)]) for _ in times)
    events = [
        (key, time, rng.choice([None, 0.5, 2.25])) for key, time in zip(keys, times)
    ]
    lookbacks = (WEEK, MONTH, YEAR, Lookback("longest", months=18))
    result = compute_lookback_features(
        spark, events, [event[:2] for event in events], lookbacks
    )
    assert set(result) == {event[:2] for event in events}
    assert compute_lookback_features(spark, events, None, lookbacks) == result
    for (key, time), actual in result.items():
        expected = []
        for lookback in lookbacks:
            start = get_window_start(lookback, time)
            window_values = [
                x
                for event_key, event_time, x in events
                if event_key == key and start <= event_time <= time - MINUTE
            ]
            non_null = [x for x in window_values if x is not None]
            expected += [
                len(window_values),
                sum(x > 1 for x in non_null),
                sum(non_null),
                fmean(non_null) if non_null else None,
            ]
        assert list(actual) == expected


def test_visible_event_counts_match_brute_force(spark, either_way):
    rng = random.Random(2)
    times = generate_month_end_timestamps()
    lookbacks = (MONTH, WEEK, YEAR, Lookback("longest", months=18))
    events = []
    for time in times:
        since = time + timedelta(
            days=rng.choice([0, 0, 1, 29, 30, 400]), hours=rng.choice([0, 3])
        )
        events.append(
            (
                1,
                time,
                since,
                rng.choice([None, None, since, since + timedelta(days=30, hours=1)]),
            )
        )
    result = count_visible_events(
        frame(
            spark,
            "who long, time timestamp_ntz, since timestamp_ntz, until timestamp_ntz",
            events,
        ),
        frame(
            spark,
            "who long, time timestamp_ntz",
            [(1, time) for time in times] + [(2, NOW)],
        ),
        key="who",
        time="time",
        since="since",
        until="until",
        lookbacks=lookbacks,
        counts=[Count("n")],
    ).collect()
    assert len(result) == len(times) + 1
    for key, anchor_time, *actual in result:
        key_events = (event[1:] for event in events if event[0] == key)
        visible_times = [
            time
            for time, since, until in key_events
            if since <= anchor_time < (until or datetime.max)
        ]
        assert actual == [
            sum(
                time >= get_window_start(lookback, anchor_time)
                for time in visible_times
            )
            for lookback in lookbacks
        ]


def test_features_as_of_matches_lookback_features(spark):
    rng = random.Random(3)
    events = [
        (
            rng.randrange(4),
            generate_edge_case_timestamp(rng),
            rng.choice([None, 0.5, 2.25]),
        )
        for _ in range(300)
    ]
    as_of, lookbacks = at("2025-08-31"), (WEEK, YEAR)
    events_df = frame(
        spark,
        f"{EVENTS_SCHEMA}, moment timestamp_ntz",
        [(*event, as_of) for event in events],
    )
    snapshot_df = features_as_of(
        events_df,
        key="who",
        time="time",
        as_of="moment",
        lookbacks=lookbacks,
        features=FEATURES,
    )
    expected = compute_lookback_features(
        spark, events, [(key, as_of) for key in range(4)], lookbacks
    )
    assert {(row.who, as_of): row[2:] for row in snapshot_df.collect()} == expected


@pytest.mark.parametrize("apart", [False, True])
def test_all_lookbacks_use_one_shuffle_one_sort_and_no_joins(spark, apart):
    events_df = frame(spark, EVENTS_SCHEMA, [(1, NOW, 1.0)])
    anchors = events_df.select("who", "time") if apart else ("who", "time")
    features_df = lookback_features(
        events_df,
        anchors,
        key="who",
        time="time",
        lookbacks=(WEEK, YEAR),
        features=FEATURES,
    )
    plan = plan_of(features_df)
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("months", [1, 3, 12, 18, 48])
def test_possible_days_match_window_lengths_for_all_end_dates(months):
    lookback = Lookback("months", months=months)
    end_dates = (
        at("2092-01-01") + timedelta(days=offset) for offset in range(16 * 366)
    )
    assert {(end - get_window_start(lookback, end)).days for end in end_dates} == set(
        lookback.possible_days
    )


def test_invalid_lookback_or_gap_raises_value_error(spark):
    for kwargs in ({}, {"days": 1, "months": 1}, {"days": -1}):
        with pytest.raises(ValueError, match="either days or months"):
            Lookback("bad", **kwargs)
    with pytest.raises(ValueError, match="gap"):
        compute_lookback_features(spark, [], [], gap=timedelta(days=8))
