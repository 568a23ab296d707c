"""Change point detection for piecewise-constant series, using exact optimal partitioning (Jackson et al., 2005).

The cost of a segmentation depends only on daily aggregates. Spark computes those first, so a task holds at most one
entry per day for a series, however many rows its key has. An Arrow UDTF then segments each series.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.columns import named, quoted
from tillwatch.functions.fixed_point import is_finite_sql

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_SCHEMA = (
    "first_day date, last_day date, num_values long, mean_value double, shift double"
)


@dataclass(frozen=True)
class SegmentationConfig:
    """The cost function and constraints for segmenting a series.

    The cost is the sum of squared deviations from the segment means, divided by the series' population variance, plus
    ``penalty * log(n)`` per segment, where ``n`` is the number of values in the series. A segment needs at least
    ``min_days`` days with values. Costs within ``tie`` of the minimum count as ties, which are broken by fewest
    segments, then by earliest starts.
    """

    min_days: int = 7
    penalty: float = 3.0
    tie: float = 1e-6

    def __post_init__(self) -> None:
        if self.min_days < 1 or min(self.penalty, self.tie) < 0:
            raise ValueError(
                "a segment needs a day, and neither the penalty nor the tie may be negative"
            )

    def starts(
        self, counts: np.ndarray, means: np.ndarray, variances: np.ndarray
    ) -> list[int]:
        """Return the start index of each segment in the optimal segmentation, given the daily aggregates."""
        num_days = len(counts)
        deviations = means - np.average(means - means[0], weights=counts) - means[0]
        variance = np.average(variances + deviations**2, weights=counts)
        if num_days < 2 * self.min_days or not 0 < variance < math.inf:
            return [0]
        cum_counts = np.append(0, np.cumsum(counts))
        cum_sums = np.append(0, np.cumsum(counts * deviations)) / math.sqrt(variance)
        segment_penalty = self.penalty * math.log(cum_counts[-1])
        min_cost = np.append(np.full(num_days, np.inf), 0)

        def compute_costs(starts: np.ndarray) -> np.ndarray:
            """Return the segment cost plus the minimum remaining cost for each (start, end), omitting constants."""
            start = starts[:, None]
            explained = (cum_sums - cum_sums[start]) ** 2 / np.maximum(
                cum_counts - cum_counts[start], 1
            )
            return np.where(
                np.arange(num_days + 1) >= start + self.min_days,
                segment_penalty - explained + min_cost,
                np.inf,
            )

        # Starts less than ``min_days`` apart are independent, so each such block can be vectorized.
        for last_start in range(num_days - self.min_days, -1, -self.min_days):
            starts = np.arange(max(last_start - self.min_days + 1, 0), last_start + 1)
            min_cost[starts] = compute_costs(starts).min(axis=1)

        transitions, stack = {num_days: {}}, [0]
        while stack:
            if (start := stack.pop()) not in transitions:
                excess = compute_costs(np.array([start]))[0] - min_cost[start]
                transitions[start] = {
                    int(end): excess[end] for end in np.flatnonzero(excess <= self.tie)
                }
                stack += transitions[start]
        return self._preferred(transitions, num_days)

    def _preferred(
        self, transitions: dict[int, dict[int, float]], num_days: int
    ) -> list[int]:
        """Break ties. ``transitions`` maps each start to its near-optimal ends and their excess over the minimum cost."""
        min_excess = {num_days: {0: 0.0}}
        for start in sorted(transitions.keys() - {num_days}, reverse=True):
            paths = [
                (head + tail, remaining + 1)
                for end, head in transitions[start].items()
                for remaining, tail in min_excess[end].items()
            ]
            min_excess[start] = {
                num_segments: excess
                for excess, num_segments in sorted(paths, reverse=True)
            }
        starts, slack = [0], self.tie
        for remaining in range(
            min(
                num_segments
                for num_segments, excess in min_excess[0].items()
                if excess <= slack
            )
            - 1,
            0,
            -1,
        ):
            candidates = {
                end: excess + min_excess[end].get(remaining, math.inf)
                for end, excess in transitions[starts[-1]].items()
            }
            end = next(
                end
                for end, excess in candidates.items()
                if excess <= max(slack, min(candidates.values()))
            )
            slack -= transitions[starts[-1]][end]
            starts.append(end)
        return starts


def detect_change_points(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    features: Sequence[str],
    config: SegmentationConfig = SegmentationConfig(),
) -> DataFrame:
    """Segment the daily series of each key and ``feature``, using the date of ``time_col``.

    Returns one row per segment with its ``first_day``, ``last_day``, ``num_values``, ``mean_value`` and ``shift`` from
    the previous segment's mean. Null timestamps and null or non-finite values are skipped. A series that is constant
    or too short to split yields a single segment.
    """
    feature_structs = []
    for feature in features:
        value = F.expr(
            f"IF({is_finite_sql(quoted(feature))}, DOUBLE({quoted(feature)}), NULL)"
        )
        # Averaging identical values can introduce rounding error, which would be mistaken for the series' variance.
        mean = F.when(F.var_pop(value) == 0, F.min(value)).otherwise(F.avg(value))
        daily_stats = named(
            feature=F.lit(feature),
            count=F.count(value),
            mean=mean,
            variance=F.var_pop(value),
        )
        feature_structs.append(F.struct(*daily_stats))
    series_df = (
        df.filter(F.isnotnull(time_col))
        .groupBy(*keys, F.col(time_col).cast("date").alias("day"))
        .agg(F.array(*feature_structs).alias("totals"))
        .repartition(*keys)
        .select(*keys, "day", F.inline("totals"))
        .filter("count > 0")
        .groupBy(*keys, "feature")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("day", "count", "mean", "variance"))
            ).alias("days")
        )
    )
    schema = StructType(
        [*series_df.drop("days").schema, *StructType.fromDDL(_SEGMENT_SCHEMA)]
    ).toNullable()

    @F.arrow_udtf(returnType=schema)
    class Segments:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            yield pa.table(_segment_batch(batch, config), schema.names)

    return Segments(series_df.asTable())


def _segment_batch(batch: pa.RecordBatch, config: SegmentationConfig) -> list[pa.Array]:
    """Segment each series in the batch and return the output columns."""
    dates, *daily_stats = batch["days"].flatten().flatten()
    counts, means, variances = (stat.to_numpy() for stat in daily_stats)
    offsets = np.append(0, np.cumsum(batch["days"].value_lengths()))
    series_slices = map(slice, offsets, offsets[1:])
    starts = [
        span.start + idx
        for span in series_slices
        for idx in config.starts(counts[span], means[span], variances[span])
    ]
    num_values = np.add.reduceat(counts, starts)
    mean_values = np.add.reduceat(counts * means, starts) / num_values
    shifts = pa.array(np.diff(mean_values, prepend=0), mask=np.isin(starts, offsets))
    series_keys = batch.drop_columns("days").take(
        np.searchsorted(offsets, starts, "right") - 1
    )
    ends = np.append(starts[1:], len(dates)).astype(np.int64) - 1
    return [
        *series_keys.columns,
        dates.take(starts),
        dates.take(ends),
        pa.array(num_values),
        pa.array(mean_values),
        shifts,
    ]
