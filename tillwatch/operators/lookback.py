"""Point-in-time aggregates of a key's earlier events over several lookback windows.

A self-join of each row to its key's earlier rows is quadratic. A sliding window frame re-aggregates for every row,
and with month bounds it miscounts near month ends. Here each aggregate is the difference between the running
totals at the two window boundaries, so the cost is one sort regardless of the lookback length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import named, quoted
from tillwatch.functions.fixed_point import FixedPoint, is_finite_sql, magnitude_sql
from tillwatch.functions.times import MICROSECOND, MICROSECONDS_PER_DAY, microseconds
from tillwatch.operators.aggregates import (
    Count,
    Feature,
    FeatureTotals,
    Mean,
    Sum,
    get_fractional_columns,
)
from tillwatch.operators.running import HotKeySlices, interleave
from tillwatch.operators.skew import SkewPlan
from tillwatch.sources.scratch import materialize

# The window ends this long before the anchor row, which excludes the row itself and near-simultaneous events.
GAP = timedelta(minutes=1)


@dataclass(frozen=True)
class Lookback:
    """A window length in days or calendar months. Months preserve the time of day and clamp to the month end."""

    name: str
    days: int = 0
    months: int = 0

    def __post_init__(self) -> None:
        if min(self.days, self.months) != 0 or max(self.days, self.months) <= 0:
            raise ValueError(
                f"lookback {self.name} needs a positive number of either days or months"
            )

    @property
    def interval(self) -> str:
        return (
            f"INTERVAL {self.months} MONTH"
            if self.months
            else f"INTERVAL {self.days} DAY"
        )

    @cached_property
    def possible_days(self) -> range:
        """The possible lengths of the lookback in days, e.g. 365 or 366 for a year, and 546 to 550 for 18 months."""
        if self.days:
            return range(self.days, self.days + 1)
        cycle_months = 400 * 12
        month_starts = [
            date(2000 + month // 12, month % 12 + 1, 1)
            for month in range(cycle_months + self.months)
        ]
        lengths = {
            (end - start).days
            for start, end in zip(month_starts, month_starts[self.months :])
        }
        return range(min(lengths), max(lengths) + 1)

    def days_sql(self, time: str) -> str:
        """Return SQL for the length in days of the lookback ending at ``time``."""
        return (
            f"{self.days}L"
            if self.days
            else f"BIGINT(datediff(DATE(`{time}`), DATE(`{time}`) - {self.interval}))"
        )


def get_feature_names(
    lookbacks: Sequence[Lookback], features: Sequence[Feature]
) -> list[str]:
    """Return the output column names, such as ``num_orders_7_days``, ordered by lookback."""
    return [
        f"{feature.name}_{lookback.name}"
        for lookback in lookbacks
        for feature in features
    ]


def lookback_features(
    events: DataFrame,
    anchors: DataFrame | Sequence[str],
    *,
    key: str,
    time: str,
    lookbacks: Sequence[Lookback],
    features: Sequence[Feature],
    gap: timedelta = GAP,
    multiply_counts: bool = False,
) -> DataFrame:
    """Compute features over the key's events for each distinct anchor and each lookback.

    Anchors contain ``key``, ``time`` and any other columns. Pass either a DataFrame, or column names to use the
    events themselves as anchors, in which case they are shuffled only once.

    The window for an anchor at time t runs from t minus the lookback to t minus ``gap``, both inclusive. An anchor
    with a null key or time matches no events. Null, NaN and infinite values are skipped, and sums and means are
    exact to twelve decimals. With ``multiply_counts``, an anchor that occurs k times has its counts multiplied by k.
    The inputs are read more than once, so materialize them if they are expensive to compute.
    """
    is_valid = f"(`{key}` IS NOT NULL AND `{time}` IS NOT NULL)"
    time_micros = microseconds(time)
    has_anchor_df = isinstance(anchors, DataFrame)
    anchors = anchors if has_anchor_df else events.selectExpr(*map(quoted, anchors))
    # One scan finds the hot key threshold, how many integers each running sum needs, and any null keys or times.
    all_df = (
        events.unionByName(anchors.select(key, time), allowMissingColumns=True)
        if has_anchor_df
        else events
    )
    magnitudes = {
        column: magnitude_sql(quoted(column))
        for column in get_fractional_columns(events, features)
    }
    plan = SkewPlan.of(all_df, **magnitudes, _astray=f"INT(NOT {is_valid})")
    totals = FeatureTotals(
        features,
        {
            column: FixedPoint.fitting(plan.rows, plan.sums[column])
            for column in magnitudes
        },
    )
    boundaries = _WindowBoundaries(
        key, time, anchors.columns, lookbacks, gap, totals, plan.tasks
    )

    def prepare(df: DataFrame) -> DataFrame:
        return df.filter(is_valid).withColumn("_at", time_micros)

    def prepare_non_hot(df: DataFrame) -> DataFrame:
        return hot_keys.leave_out(prepare(df)) if hot_keys else prepare(df)

    hot_keys = HotKeySlices.choose(prepare(all_df), [key], boundaries.positions(), plan)
    totals_df = boundaries.read_by_frames(
        prepare_non_hot(events), prepare_non_hot(anchors) if has_anchor_df else None
    )
    if hot_keys:
        hot_df = boundaries.read_by_probes(
            hot_keys.keep(prepare(events)),
            hot_keys.keep(prepare(anchors)) if has_anchor_df else None,
            hot_keys,
        )
        totals_df = totals_df.unionByName(hot_df)
    if plan.sums["_astray"]:
        totals_df = totals_df.unionByName(
            _deduplicate_with_counts(anchors.filter(f"NOT {is_valid}")),
            allowMissingColumns=True,
        )

    exprs = []
    for lookback, start in zip(lookbacks, boundaries.starts):
        for feature in features:
            factor = (
                " * _copies" if multiply_counts and isinstance(feature, Count) else ""
            )
            exprs.append(
                f"{totals.between(feature, start, boundaries.end)}{factor} AS `{feature.name}_{lookback.name}`"
            )
    return totals_df.selectExpr(*map(quoted, anchors.columns), *exprs)


def features_as_of(
    events: DataFrame,
    *,
    key: str,
    time: str,
    as_of: str,
    lookbacks: Sequence[Lookback],
    features: Sequence[Feature],
    gap: timedelta = GAP,
) -> DataFrame:
    """Compute lookback features relative to the date or timestamp in each event's ``as_of`` column.

    Returns one row per ``as_of`` value and key that has an event in at least one lookback.
    """
    as_of_ts = F.col(as_of).cast("timestamp_ntz")
    window_flags = {
        f"_in{index}": F.col(time).between(
            as_of_ts - F.expr(lookback.interval), as_of_ts - gap
        )
        for index, lookback in enumerate(lookbacks)
    }
    partial_aggs, final_aggs = [], {}
    for index, feature in enumerate(features):
        condition = (
            feature.where
            if isinstance(feature, Count)
            else is_finite_sql(quoted(feature.of))
        )
        partial_aggs.append(f"count_if({condition}) AS _count{index}")
        if not isinstance(feature, Count):
            partial_aggs.append(
                f"sum(IF({condition}, `{feature.of}`, 0)) AS _sum{index}"
            )
        for flag, lookback in zip(window_flags, lookbacks):
            count, total = (
                f"sum(IF({flag}, {prefix}{index}, 0))" for prefix in ("_count", "_sum")
            )
            sql_by_type = {
                Count: count,
                Sum: total,
                Mean: f"try_divide({total}, {count})",
            }
            final_aggs[f"{feature.name}_{lookback.name}"] = sql_by_type[type(feature)]
    events = events.withColumns(window_flags).filter(" OR ".join(window_flags))
    if len(window_flags) == 1:
        # A literal is optimized out of the first grouping, so both aggregations share one shuffle.
        events = events.withColumns(dict.fromkeys(window_flags, F.lit(True)))
    # Pre-aggregate by the set of matching lookbacks, so each event is summed once instead of once per lookback.
    return (
        events.groupBy(as_of, key, *window_flags)
        .agg(*map(F.expr, partial_aggs))
        .groupBy(as_of, key)
        .agg(
            *(
                F.expr(f"{final_aggs[name]} AS `{name}`")
                for name in get_feature_names(lookbacks, features)
            )
        )
    )


def unpivot_lookbacks(
    df: DataFrame,
    id_cols: Sequence[str],
    lookbacks: Sequence[Lookback],
    features: Sequence[Feature],
) -> DataFrame:
    """Unpivot the feature columns into one row per lookback, with its name in the ``lookback`` column."""
    names = quoted(*(feature.name for feature in features))
    groups = ", ".join(
        f"({quoted(*get_feature_names([lb], features))}) AS `{lb.name}`"
        for lb in lookbacks
    )
    unpivot = f"UNPIVOT INCLUDE NULLS (({names}) FOR lookback IN ({groups}))"
    return df.sparkSession.sql(
        f"SELECT {quoted(*id_cols)}, lookback, {names} FROM {{table}} {unpivot}",
        table=df,
    )


def _deduplicate_with_counts(anchors: DataFrame) -> DataFrame:
    return anchors.groupBy(*anchors.columns).agg(F.count("*").alias("_copies"))


@dataclass(frozen=True)
class _WindowBoundaries:
    """Looks up a key's running totals at an anchor's window end and just before the start of each lookback.

    Events and anchors must have their time in microseconds in ``_at``. The result has one row per distinct anchor,
    with its row count in ``_copies`` and a struct of totals for ``end`` and for each of ``starts``.
    """

    key: str
    time: str
    anchor_columns: Sequence[str]
    lookbacks: Sequence[Lookback]
    gap: timedelta
    needed: FeatureTotals
    tasks: int

    end = "_at_end"

    def __post_init__(self) -> None:
        min_days = min(lookback.possible_days[0] for lookback in self.lookbacks)
        if not timedelta(0) < self.gap <= timedelta(days=min_days):
            raise ValueError(
                "the gap must be positive and no longer than the shortest lookback"
            )

    @property
    def starts(self) -> list[str]:
        return [f"_before_start{index}" for index in range(len(self.lookbacks))]

    def positions(self) -> Column:
        starts = (
            f"_at - {lookback.days_sql(self.time)} * {MICROSECONDS_PER_DAY} - 1"
            for lookback in self.lookbacks
        )
        return F.expr(f"array(_at - {self.gap // MICROSECOND}, {', '.join(starts)})")

    def read_by_frames(self, events: DataFrame, anchors: DataFrame | None) -> DataFrame:
        """Look up totals for keys that fit in one task, using an expanding window frame that ends at each boundary.

        Frame offsets must be constant, so a lookback in months needs one frame per possible length in days.
        If ``anchors`` is ``None``, every event is an anchor.
        """

        def totals_at_offset_sql(offset_micros: int) -> str:
            frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset_micros}L PRECEDING"
            return (
                f"last(_totals) OVER (PARTITION BY `{self.key}` ORDER BY _at {frame})"
            )

        def start_totals_sql(lookback: Lookback) -> str:
            frames = {
                days: totals_at_offset_sql(days * MICROSECONDS_PER_DAY + 1)
                for days in lookback.possible_days
            }
            cases = (f"WHEN {days} THEN {frame}" for days, frame in frames.items())
            return f"CASE {lookback.days_sql(self.time)} {' '.join(cases)} END"

        exprs = [f"{totals_at_offset_sql(self.gap // MICROSECOND)} AS {self.end}"]
        exprs += (
            f"{start_totals_sql(lookback)} AS {start}"
            for lookback, start in zip(self.lookbacks, self.starts)
        )
        passthrough_cols = map(
            quoted, [*self.anchor_columns, "_copies", "_is_first_copy"]
        )
        df = self._with_totals_so_far(events, anchors).selectExpr(
            *passthrough_cols, *exprs
        )
        return df.filter("_is_first_copy").drop("_is_first_copy")

    def read_by_probes(
        self, events: DataFrame, anchors: DataFrame | None, hot_keys: HotKeySlices
    ) -> DataFrame:
        """Look up totals for hot keys by exploding each anchor into one probe per boundary, then regrouping.

        The hot keys' events are read three times, so they are materialized to avoid rescanning the full input.
        """
        extra_cols = [
            column
            for column in self.anchor_columns
            if column != self.key and anchors is None
        ]
        entries = materialize(self._entries(events, *extra_cols))
        deduped_df = _deduplicate_with_counts(
            entries.select(*self.anchor_columns, "_at") if anchors is None else anchors
        )
        group_cols = [*self.anchor_columns, "_copies"]
        probes = deduped_df.select(
            *group_cols, F.posexplode(self.positions()).alias("_edge", "_at")
        )
        result = F.expr(
            f"struct(_edge, struct({quoted(*(total.name for total in self.needed.totals))}) AS totals)"
        )
        boundary_totals = {
            name: F.col("_readings")[i]["totals"]
            for i, name in enumerate([self.end, *self.starts])
        }
        # An anchor's probe results come from different slices, so map-side aggregation would not help.
        return (
            hot_keys.running_totals(
                entries.drop(*extra_cols), probes, "_at", self.needed.totals
            )
            .select(*group_cols, result.alias("_reading"))
            .repartition(*group_cols)
            .groupBy(*group_cols)
            .agg(F.sort_array(F.collect_list("_reading")).alias("_readings"))
            .select(*group_cols, *named(**boundary_totals))
        )

    def _entries(self, events: DataFrame, *extra_cols: str) -> DataFrame:
        return events.selectExpr(
            *map(quoted, [self.key, "_at", *extra_cols]), *self.needed.inputs
        )

    def _with_totals_so_far(
        self, events: DataFrame, anchors: DataFrame | None
    ) -> DataFrame:
        """Return the rows with their running ``_totals``. The same sort is used to detect duplicate anchors."""
        tie_breakers = [column for column in self.anchor_columns if column != self.key]
        order_by = ["_at", *tie_breakers]
        if anchors is None:
            df = self._entries(events, *tie_breakers).repartition(self.tasks, self.key)
            df = df.sortWithinPartitions(self.key, *order_by)
            is_anchor = "true"
        else:
            df = interleave(
                self._entries(events), anchors, [self.key], order_by, self.tasks
            )
            is_anchor = "_is_probe"
        window = f"OVER (PARTITION BY `{self.key}` ORDER BY {quoted(*order_by)})"
        totals = ", ".join(
            total.running_sql([self.key], order_by) for total in self.needed.totals
        )
        return df.selectExpr(
            *map(quoted, [*self.anchor_columns, "_at"]),
            f"struct({totals}) AS _totals",
            f"count(*) {window} - rank() {window} + 1 AS _copies",
            f"{is_anchor} AND row_number() {window} = rank() {window} AS _is_first_copy",
        )
