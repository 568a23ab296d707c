"""Point-in-interval and interval-overlap joins that use a sweep line instead of pairwise comparison.

A range join compares every pair of rows with the same key in a single task. Here, both tables are unioned into one
timeline per key, and each probe row gets its result from the running totals at its position. This costs one sort,
returns one row per distinct probe row, and splits hot keys into slices.

Intervals follow the conventions of :mod:`tillwatch.operators.intervals`. Key matching is null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import named, quoted
from tillwatch.functions.times import microseconds
from tillwatch.operators.intervals import explode_interval_edges
from tillwatch.operators.running import RunningTotal
from tillwatch.operators.sweeps import Timeline, sweep

# The row hash only spreads rows with the same timestamp across slices; it does not affect results.
_SORT_COLUMNS = ("_at", "_step", "_hash")
_BEFORE_STARTS, _AFTER_STARTS = 0, 2


def find_nearest_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    identity: str,
    start: str,
    end: str,
) -> DataFrame:
    """Find the nearest interval with the same key for each distinct row of ``points_df`` with a non-null ``time``.

    ``num_running`` counts the intervals that contain ``time``, and ``nearest`` identifies the one that ends last. If
    there are none, ``nearest`` is the closer of the most recently ended interval and the next to start, preferring the
    former on a tie. Ties on end time go to the largest ``identity``, and ties on start time to the smallest.
    ``seconds_outside`` is 0 inside that interval, positive after its end and negative before its start. ``nearest`` and
    ``seconds_outside`` are null for keys with no intervals.
    """

    def running_edge(name: str, agg_name: str, column: str) -> RunningTotal:
        return RunningTotal(
            name,
            agg_name,
            f"IF(_step = 1, named_struct('time', {column}, 'id', _id), NULL)",
        )

    def resolve_nearest(timeline: Timeline) -> DataFrame:
        active_count = RunningTotal("_running", "sum", "IF(_own IS NULL, _step, 0)")
        timeline = timeline.with_earlier(
            active_count, running_edge("_last", "max", "_until")
        ).with_later(running_edge("_next", "min", "_at"))
        use_previous = (
            "coalesce(_at - _last.time <= _next.time - _at, _last IS NOT NULL)"
        )
        return (
            timeline.rows.filter("_own IS NOT NULL")
            .select(
                *keys,
                "_own",
                F.expr("coalesce(_running, 0) AS num_running"),
                F.expr(f"IF({use_previous}, _last.id, _next.id) AS nearest"),
                F.expr(
                    f"IF({use_previous}, greatest(_at - _last.time, 0), _at - _next.time) / 1e6 AS seconds_outside"
                ),
            )
            .distinct()
        )

    probe_columns = named(
        _own=F.struct(*points_df.columns),
        _at=microseconds(time),
        _step=F.lit(_AFTER_STARTS),
    )
    probes_df = points_df.filter(F.isnotnull(time)).select(*keys, *probe_columns)
    edges_df = explode_interval_edges(intervals_df, start, end).select(
        *keys,
        "_at",
        "_step",
        *named(_until=microseconds(end), _id=identity, _hash=F.xxhash64(identity)),
    )
    return _unpack_probes(
        sweep(
            _union_probes_and_edges(probes_df, edges_df),
            keys,
            _SORT_COLUMNS,
            resolve_nearest,
        ),
        keys,
    )


def interval_coverage(
    spans: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    since: str,
    till: str,
    identity: str,
    start: str,
    end: str,
) -> DataFrame:
    """Measure how much of each distinct span, from ``since`` to ``till``, is covered by intervals with the same key.

    ``num_intervals`` counts the intervals that overlap the span, and ``covered_seconds`` is the time within it when at
    least one is active. Spans with a null bound or a non-positive duration are dropped.

    Cumulative coverage at a timestamp is the time covered by all intervals started so far, minus the part after it.
    """

    def value_at_edge_sql(side: int, value: str) -> str:
        return f"max(IF(_side = {side}, coalesce({value}, 0), NULL))"

    def compute_coverage(timeline: Timeline) -> DataFrame:
        edge_counts = RunningTotal("_started", "sum", "INT(_step = 1)"), RunningTotal(
            "_ended", "sum", "INT(_step = -1)"
        )
        newly_covered = (
            "IF(_step = 1, greatest(_until, _reached) - greatest(_at, _reached), 0)"
        )
        timeline = timeline.with_earlier(
            *edge_counts, RunningTotal("_reached", "max", "_until")
        )
        timeline = timeline.with_earlier(RunningTotal("_covered", "sum", newly_covered))
        cumulative_coverage = "_covered - greatest(_reached - _at, 0)"
        return (
            timeline.rows.filter("_own IS NOT NULL")
            .groupBy(*keys, "_own")
            .agg(
                F.expr(
                    f"{value_at_edge_sql(-1, '_started')} - {value_at_edge_sql(1, '_ended')} AS num_intervals"
                ),
                F.expr(
                    f"({value_at_edge_sql(-1, cumulative_coverage)} - {value_at_edge_sql(1, cumulative_coverage)}) / 1e6 AS covered_seconds"
                ),
            )
        )

    probes_df = explode_interval_edges(spans, since, till).select(
        *keys,
        "_at",
        *named(
            _own=F.struct(*spans.columns), _side="_step", _step=F.lit(_BEFORE_STARTS)
        ),
    )
    edges_df = explode_interval_edges(intervals_df, start, end).select(
        *keys,
        "_at",
        "_step",
        *named(_until=microseconds(end), _hash=F.xxhash64(identity)),
    )
    return _unpack_probes(
        sweep(
            _union_probes_and_edges(probes_df, edges_df),
            keys,
            _SORT_COLUMNS,
            compute_coverage,
        ),
        keys,
    )


def _union_probes_and_edges(probes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Union probes with interval edges. Probe rows are nested in ``_own`` to avoid column name collisions."""
    return probes_df.withColumn("_hash", F.xxhash64("_own")).unionByName(
        edges_df, allowMissingColumns=True
    )


def _unpack_probes(results_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return results_df.select("_own.*", *results_df.drop(*keys, "_own").columns)
