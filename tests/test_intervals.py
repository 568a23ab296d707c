"""Tests for interval operators against brute-force references, covering regular keys and hot keys split into slices."""

import random
from datetime import timedelta

import pytest

from tests.support import at, frame, largest_task_share, plan_of, make_source
from tillwatch.domain import BATCH_ID, SHOPPER_ID, STORE_ID
from tillwatch.operators.interval_joins import interval_coverage, find_nearest_intervals
from tillwatch.operators.intervals import (
    interval_overlaps,
    interval_peak_concurrency,
    sessionize_intervals,
)
from tillwatch.operators.running import RunningTotal
from tillwatch.operators.sweeps import sweep
from tillwatch.trips.sharing import overlapping_trips, shopper_shifts, shopper_workload

INTERVAL_COLUMNS = {"identity": "id", "start": "start", "end": "end"}
# Offsets from this origin cross the DST gap in the session time zone.
ORIGIN = at("2025-03-09 00:00")
MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def spans() -> list[tuple]:
    """Return (key, id, start minute, end minute, place) tuples with two hot keys, many ties and one very long interval."""
    rng = random.Random(5)
    rows = []
    for interval_id in range(420):
        key = rng.choice([None, "a", "a", f"k{rng.randrange(25)}"])
        start = rng.choice(
            [130, *rng.choices(range(0, 2500 if key in (None, "a") else 60, 5), k=5)]
        )
        end = start + rng.choice([-5, 0, 5, 5, 10, 25])
        rows.append((key, interval_id, start, end, rng.choice([None, 1, 1, 2, 3])))
    return [*rows, ("a", -1, 100, 1500, 2)]


def make_intervals_df(spark, spans: list[tuple]):
    rows = [
        (*key_and_id, ORIGIN + start * MINUTE, ORIGIN + end * MINUTE, place)
        for *key_and_id, start, end, place in spans
    ]
    rows += [("a", -2, None, ORIGIN, 1), ("a", -3, ORIGIN, None, 1)]
    return frame(
        spark,
        "k string, id long, start timestamp_ntz, end timestamp_ntz, place long",
        rows,
    )


def test_overlaps_match_brute_force(spark, small_keys_are_hot, spans):
    expected = {}
    for key, interval_id, start, end, place in (
        span for span in spans if span[2] < span[3]
    ):
        candidates = (
            span for span in spans if span[0] == key and span[1] != interval_id
        )
        overlapping = [
            other for other in candidates if max(start, other[2]) < min(end, other[3])
        ]
        other_place_count = sum(
            None not in (place, other[4]) and other[4] != place for other in overlapping
        )
        overlap_minutes = sum(
            any(other[2] <= minute < other[3] for other in overlapping)
            for minute in range(start, end)
        )
        expected[interval_id] = (
            len(overlapping),
            other_place_count,
            60.0 * overlap_minutes,
        )
    result_df = interval_overlaps(
        make_intervals_df(spark, spans), ["k"], **INTERVAL_COLUMNS, place="place"
    )
    assert "_slice" in plan_of(result_df)
    assert sorted((row.id, row[-3:]) for row in result_df.collect()) == sorted(
        expected.items()
    )


def test_sessions_match_brute_force_across_slice_boundaries(
    spark, small_keys_are_hot, spans
):
    expected = []
    for key in {span[0] for span in spans}:
        sessions, previous_end = [], None
        for start, end in sorted(
            span[2:4] for span in spans if span[0] == key and span[2] < span[3]
        ):
            if not sessions or all(
                start > earlier_end + 10 for _, earlier_end in sessions[-1]
            ):
                sessions.append([])
            sessions[-1].append((start, end))
        for session_number, intervals in enumerate(sessions, 1):
            busy_minutes = {
                minute for start, end in intervals for minute in range(start, end)
            }
            bounds = (
                ORIGIN + min(busy_minutes) * MINUTE,
                ORIGIN + (max(busy_minutes) + 1) * MINUTE,
            )
            gap_seconds = (
                None
                if previous_end is None
                else (bounds[0] - previous_end).total_seconds()
            )
            expected.append(
                (
                    key,
                    session_number,
                    *bounds,
                    len(intervals),
                    60.0 * len(busy_minutes),
                    gap_seconds,
                )
            )
            previous_end = bounds[1]
    result = sessionize_intervals(
        make_intervals_df(spark, spans), ["k"], **INTERVAL_COLUMNS, gap=10 * MINUTE
    ).collect()
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)
    assert max(row.num_intervals for row in result) > 3 * 20


def test_peak_concurrency_matches_per_minute_counts(spark, small_keys_are_hot, spans):
    expected = []
    for key in {span[0] for span in spans if span[2] < span[3]}:
        intervals = [span[2:] for span in spans if span[0] == key and span[2] < span[3]]
        places_by_minute = [
            [place for start, end, place in intervals if start <= minute < end]
            for minute in range(2600)
        ]
        counts, place_counts = list(map(len, places_by_minute)), [
            len(set(places) - {None}) for places in places_by_minute
        ]
        peak = max(counts), ORIGIN + counts.index(max(counts)) * MINUTE
        expected.append(
            (
                key,
                len(intervals),
                *peak,
                max(place_counts),
                60.0 * sum(count > 1 for count in place_counts),
            )
        )
    result_df = interval_peak_concurrency(
        make_intervals_df(spark, spans), ["k"], **INTERVAL_COLUMNS, place="place"
    )
    assert "_slice" in plan_of(result_df)
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_nearest_intervals_match_brute_force_with_ties_duplicates_and_unmatched_keys(
    spark, small_keys_are_hot, spans
):
    probes = [
        (key, step * 2.5)
        for key in (None, "a", "k1", "k2", "absent")
        for step in (*range(-3, 1020, 3), 52)
    ]
    expected = []
    for key, minute in probes:
        intervals = [
            span[1:4] for span in spans if span[0] == key and span[2] < span[3]
        ]
        candidates = [
            (max(minute - end, 0), -1, -end, -interval_id, interval_id)
            for interval_id, start, end in intervals
            if start <= minute
        ]
        candidates += [
            (start - minute, 1, 0, interval_id, interval_id)
            for interval_id, start, _ in intervals
            if minute < start
        ]
        gap, direction, *_, nearest_id = min(candidates, default=(None,) * 3)
        active_count = sum(start <= minute < end for _, start, end in intervals)
        expected.append(
            (
                key,
                ORIGIN + minute * MINUTE,
                "own",
                active_count,
                nearest_id,
                direction and -60 * direction * gap + 0.0,
            )
        )
    rows = [row[:3] for row in expected + expected[:50]] + [("a", None, "own")]
    probes_df = frame(spark, "k string, start timestamp_ntz, id string", rows)
    result_df = find_nearest_intervals(
        probes_df,
        make_intervals_df(spark, spans),
        ["k"],
        time="start",
        **INTERVAL_COLUMNS,
    )
    assert "_slice" in plan_of(result_df)
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_coverage_matches_brute_force_for_any_window_length(
    spark, small_keys_are_hot, spans
):
    keys = (None, "a", "k1", "absent")
    lengths = (-5, 0, 2, 5, 90, 3000)
    windows = [
        (key, start, start + length)
        for key in keys
        for start in range(-10, 2600, 70)
        for length in lengths
    ]
    rows = [
        (key, ORIGIN + start * MINUTE, ORIGIN + end * MINUTE)
        for key, start, end in windows
    ]
    expected = []
    for row, (key, start, end) in zip(rows, windows):
        intersections = [
            range(max(start, span[2]), min(end, span[3]))
            for span in spans
            if span[0] == key
        ]
        expected += [
            (
                *row,
                sum(map(bool, intersections)),
                60.0 * len(set().union(*intersections)),
            )
        ] * (start < end)
    windows_df = frame(
        spark,
        "k string, start timestamp_ntz, end timestamp_ntz",
        [*rows, *rows[:50], ("a", None, ORIGIN)],
    )
    result_df = interval_coverage(
        windows_df,
        make_intervals_df(spark, spans),
        ["k"],
        since="start",
        till="end",
        **INTERVAL_COLUMNS,
    )
    assert "_slice" in plan_of(result_df)
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_interval_joins_and_peak_concurrency_use_one_shuffle_and_accept_empty_inputs(
    spark, spans
):
    df = make_intervals_df(spark, spans)
    for apply_operator in (
        lambda probes_df, intervals_df: find_nearest_intervals(
            probes_df, intervals_df, ["k"], time="end", **INTERVAL_COLUMNS
        ),
        lambda windows_df, intervals_df: interval_coverage(
            windows_df,
            intervals_df,
            ["k"],
            since="start",
            till="end",
            **INTERVAL_COLUMNS,
        ),
        lambda intervals_df, _: interval_peak_concurrency(
            intervals_df, ["k"], **INTERVAL_COLUMNS, place="place"
        ),
    ):
        assert plan_of(apply_operator(df, df)).count("Exchange") == 1
        assert apply_operator(df.limit(0), df).isEmpty()
        assert apply_operator(df, df.limit(0)).count() == apply_operator(df, df).count()


def test_overlaps_and_sessions_use_one_shuffle_without_hot_keys(spark, spans):
    df = make_intervals_df(spark, spans)
    assert (
        plan_of(interval_overlaps(df, ["k"], **INTERVAL_COLUMNS, place="place")).count(
            "Exchange"
        )
        == 1
    )
    assert (
        plan_of(sessionize_intervals(df, ["k"], **INTERVAL_COLUMNS, gap=MINUTE)).count(
            "Exchange"
        )
        == 1
    )
    assert sessionize_intervals(
        df.limit(0), ["k"], **INTERVAL_COLUMNS, gap=MINUTE
    ).isEmpty()


def test_sweep_distributes_hot_key_with_identical_timestamps_across_tasks(
    spark, cluster_like
):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS k", "0 AS instant", "id"
    )
    result_df = sweep(
        df,
        ["k"],
        ["instant", "id"],
        lambda state: state.with_earlier(RunningTotal("before", "sum", "1")).rows,
    )
    assert largest_task_share(result_df) < 0.12
    assert result_df.filter("k = -1 AND coalesce(before, 0) = id / 3").count() == 3000


def test_adjacent_trips_do_not_overlap_and_shift_gap_has_microsecond_precision(spark):
    trips = {
        1: ("22:00", "23:00", 5),
        2: ("22:30", "23:00:00.5", 6),
        3: ("23:00:00.5", "23:30", 5),
        4: ("20:00", "21:00", None),
        5: ("18:00", "18:59:59.999999", 5),
        6: ("22:45", "22:15", 5),
    }
    timelines = [
        {
            "id": trip_id,
            "picking_started_at": at(f"2025-01-01 {start}"),
            "delivery_completed_at": at(f"2025-01-01 {end}"),
        }
        | {STORE_ID: store_id}
        for trip_id, (start, end, store_id) in trips.items()
    ]
    payments = [
        {SHOPPER_ID: 7, BATCH_ID: trip_id} for trip_id in (*trips, 1, 99, None)
    ] + [{SHOPPER_ID: 8, BATCH_ID: 1}, {BATCH_ID: 1}]
    source = make_source(spark, picking_sets=timelines, payments=payments)
    overlaps_df = overlapping_trips(spark, source).drop("started_at", "ended_at")
    non_overlapping = [(7, trip_id, 0, 0, 0.0) for trip_id in (3, 4, 5)]
    assert sorted(overlaps_df.collect()) == [
        (7, 1, 1, 1, 1800.0),
        (7, 2, 1, 1, 1800.0),
        *non_overlapping,
        (8, 1, 0, 0, 0.0),
    ]
    shifts_df = shopper_shifts(spark, source).drop("shift_start", "shift_end")
    assert sorted(shifts_df.collect()) == [
        (7, 1, 1, 3599.999999, None),
        (7, 2, 4, 9000.0, 3600.000001),
        (8, 1, 1, 3600.0, None),
    ]
    workload_df = shopper_workload(spark, source).filter(
        "shopper_id = 7 AND lookback_hours = 24"
    )
    assert sorted(
        workload_df.select(BATCH_ID, "num_trips", "busy_seconds").collect()
    ) == [
        (1, 2, 7199.999999),
        (2, 3, 8999.999999),
        (3, 4, 10800.499999),
        (4, 1, 3599.999999),
        (5, 0, 0.0),
    ]
