"""Overlaps, peak concurrency and sessionization of time intervals, using a sweep line instead of a self-join.

Intervals are half-open, ``[start, end)``, and both bounds are timestamps without a time zone. Intervals with a null
bound or a non-positive duration are dropped. The ``identity`` column must be non-null and unique within each key. The
cost is one sort, regardless of how long the intervals are or how many overlap.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import named
from tillwatch.functions.times import MICROSECOND, microseconds
from tillwatch.operators.running import RunningTotal
from tillwatch.operators.sweeps import Timeline, sweep


def interval_overlaps(
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    identity: str,
    start: str,
    end: str,
    place: str,
) -> DataFrame:
    """Measure each interval's overlap with other intervals of the same key. Adjacent intervals do not overlap.

    ``num_overlapping`` counts the overlapping intervals, and ``num_elsewhere`` counts those with a different ``place``,
    where both places are non-null. ``overlap_seconds`` is the time during which at least one other interval overlaps.

    The intervals overlapping a given one, including itself, are those that start before its end minus those that have
    ended by its start. Each metric is therefore a difference between running totals at the interval's two edges.
    """

    def build_edge_counts(name: str, condition: str = "true") -> list[RunningTotal]:
        edge_filters = {"started": "_step > 0", "ended": "_step < 0"}
        return [
            RunningTotal(f"_{side}_{name}", "sum", f"INT({is_side} AND {condition})")
            for side, is_side in edge_filters.items()
        ]

    def overlap_count_sql(name: str) -> str:
        return f"sum(IF(_step < 0, _started_{name}, -_ended_{name}))"

    def compute_overlaps(timeline: Timeline) -> DataFrame:
        has_place = f"`{place}` IS NOT NULL"
        timeline = (
            timeline.with_earlier(
                *build_edge_counts("all"),
                *build_edge_counts("placed", has_place),
                RunningTotal("_previous", "max", "_at"),
            )
            .with_columns(
                _crowded="IF(_started_all - _ended_all > 1, _at - _previous, 0)"
            )
            .with_earlier(RunningTotal("_crowded_before", "sum", "_crowded"))
            .with_earlier(*build_edge_counts("here"), within=[place])
        )
        return timeline.rows.groupBy(*keys, identity, start, end, place).agg(
            F.expr(f"{overlap_count_sql('all')} - 1 AS num_overlapping"),
            F.expr(
                f"IF({has_place}, {overlap_count_sql('placed')} - {overlap_count_sql('here')}, 0) AS num_elsewhere"
            ),
            F.expr(
                "sum(-_step * (coalesce(_crowded_before, 0) + _crowded)) / 1e6 AS overlap_seconds"
            ),
        )

    edges_df = explode_interval_edges(
        intervals_df.select(*keys, identity, start, end, place), start, end
    )
    return sweep(edges_df, keys, ["_at", "_step", identity], compute_overlaps)


def interval_peak_concurrency(
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    identity: str,
    start: str,
    end: str,
    place: str,
) -> DataFrame:
    """Return ``num_intervals`` and peak concurrency metrics for each key.

    ``peak_running`` is the maximum number of concurrent intervals, first reached at ``peak_at``. ``peak_places`` is the
    maximum number of distinct non-null places active at once, and ``split_seconds`` is the time with two or more active.
    A place becomes active when its count of running intervals rises from zero, and inactive when it returns to zero.
    """

    def compute_peaks(timeline: Timeline) -> DataFrame:
        is_place_transition = (
            f"`{place}` IS NOT NULL AND coalesce(_here, 0) = INT(_step < 0)"
        )
        timeline = (
            timeline.with_earlier(RunningTotal("_here", "sum", "_step"), within=[place])
            .with_columns(_place_step=f"IF({is_place_transition}, _step, 0)")
            .with_earlier(
                RunningTotal("_running", "sum", "_step"),
                RunningTotal("_open", "sum", "_place_step"),
                RunningTotal("_previous", "max", "_at"),
            )
        )
        peak = f"min(named_struct('fewest', -coalesce(_running, 0) - _step, 'time', `{start}`))"
        return timeline.rows.groupBy(*keys).agg(
            F.expr("count_if(_step > 0) AS num_intervals"),
            F.expr(f"-{peak}.fewest AS peak_running"),
            F.expr(f"{peak}.time AS peak_at"),
            F.expr("max(coalesce(_open, 0) + _place_step) AS peak_places"),
            F.expr("sum(IF(_open > 1, _at - _previous, 0)) / 1e6 AS split_seconds"),
        )

    edges_df = explode_interval_edges(
        intervals_df.select(*keys, identity, start, end, place), start, end
    )
    return sweep(edges_df.drop(end), keys, ["_at", "_step", identity], compute_peaks)


def sessionize_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    identity: str,
    start: str,
    end: str,
    gap: timedelta,
) -> DataFrame:
    """Group each key's intervals into sessions, merging those that overlap or are at most ``gap`` apart.

    Each session has a 1-based ``session_number``, ``session_start``, ``session_end``, ``num_intervals``, the
    ``busy_seconds`` covered by its intervals, and the ``rest_seconds`` since the previous session (null for the first).
    """
    if gap < timedelta(0):
        raise ValueError("the gap must not be negative")

    def build_sessions(timeline: Timeline) -> DataFrame:
        timeline = (
            timeline.with_earlier(RunningTotal("_reached", "max", "_until"))
            .with_columns(
                _opens=f"coalesce(_from - _reached > {gap // MICROSECOND}, true)"
            )
            .with_earlier(RunningTotal("_opened", "sum", "INT(_opens)"))
            .with_columns(session_number="coalesce(_opened, 0) + INT(_opens)")
        )
        return timeline.rows.groupBy(*keys, "session_number").agg(
            *named(
                session_start=F.min(start),
                session_end=F.max(end),
                num_intervals=F.count("*"),
            ),
            F.expr(
                "sum(greatest(_until, _reached) - greatest(_from, _reached)) / 1e6 AS busy_seconds"
            ),
            F.expr("max(IF(_opens, _from - _reached, NULL)) / 1e6 AS rest_seconds"),
        )

    bounds_micros = named(_from=microseconds(start), _until=microseconds(end))
    valid_df = _filter_valid_intervals(intervals_df, start, end).select(
        *keys, identity, start, end, *bounds_micros
    )
    return sweep(valid_df, keys, ["_from", identity], build_sessions)


def explode_interval_edges(intervals_df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into a start row (``_step`` 1) and an end row (``_step`` -1), with ``_at`` in microseconds.

    Sorting by ``_at`` and ``_step`` puts ends before starts at the same timestamp.
    """
    edge_structs = (
        F.struct(*named(_at=microseconds(time), _step=F.lit(step)))
        for time, step in ((start, 1), (end, -1))
    )
    return _filter_valid_intervals(intervals_df, start, end).select(
        "*", F.inline(F.array(*edge_structs))
    )


def _filter_valid_intervals(intervals_df: DataFrame, start: str, end: str) -> DataFrame:
    return intervals_df.filter(F.col(start) < F.col(end))
