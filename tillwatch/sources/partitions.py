"""Partitioning strategies that let incremental updates read only the affected partitions of a table."""

from collections.abc import Callable, Iterable
from itertools import pairwise
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Takes a table's initial data and returns the SQL expression for its non-null integer partition key.
Partitioning = Callable[[DataFrame], str]

NULL_MONTH = 0

_MIN_ID_RANGES, _MAX_ID_RANGES = 16, 1024
_ROWS_PER_ID_RANGE = 10_000_000
_MIN_IDS_PER_RANGE = 2**20


def month_sql(time_column: str) -> str:
    """Return SQL for a timestamp's month as a ``yyyyMM`` integer such as 202508, or ``NULL_MONTH`` for null."""
    return (
        f"coalesce(year(`{time_column}`) * 100 + month(`{time_column}`), {NULL_MONTH})"
    )


def expand_months(months: Iterable[int], before: int = 0, after: int = 0) -> list[int]:
    """Return the given ``yyyyMM`` months plus the ``before`` preceding and ``after`` following months of each."""

    def add_months(month: int, offset: int) -> int:
        year, month_index = divmod(month // 100 * 12 + month % 100 - 1 + offset, 12)
        return month if month == NULL_MONTH else year * 100 + month_index + 1

    return sorted(
        {
            add_months(month, offset)
            for month in months
            for offset in range(-before, after + 1)
        }
    )


def partition_by_month(time_column: str) -> Partitioning:
    return lambda _: month_sql(time_column)


def partition_by_id_range(column: str) -> Partitioning:
    """Range-partition by id, so that recent ids fall into few partitions.

    Boundaries are quantiles of the initial data, which makes them robust to outliers, and the number of ranges grows
    with the row count. Past the last boundary, ranges continue at the median width and wrap around, which bounds
    the number of partitions.
    """

    def build_partition_sql(df: DataFrame) -> str:
        id_sql = f"coalesce(`{column}`, 0)"
        probabilities = [step / _MAX_ID_RANGES for step in range(_MAX_ID_RANGES)]
        num_rows, quantiles = df.agg(
            F.count("*"),
            F.expr(f"approx_percentile({id_sql}, array{tuple(probabilities)})"),
        ).first()
        num_ranges = min(
            max(num_rows // _ROWS_PER_ID_RANGE, _MIN_ID_RANGES), _MAX_ID_RANGES
        )
        starts = [
            quantiles[index * _MAX_ID_RANGES // num_ranges] if num_rows else 0
            for index in range(num_ranges)
        ]
        width = max(
            median_low(next_start - start for start, next_start in pairwise(starts)),
            _MIN_IDS_PER_RANGE,
        )
        boundaries = starts[:1]
        for start in starts:
            if start - boundaries[-1] >= _MIN_IDS_PER_RANGE:
                boundaries.append(start)

        def binary_search_sql(low: int, high: int) -> str:
            if low < high:
                mid = (low + high + 1) // 2
                return f"IF({id_sql} < {boundaries[mid]}, {binary_search_sql(low, mid - 1)}, {binary_search_sql(mid, high)})"
            if high < len(boundaries) - 1:
                return str(high)
            return f"{high} + pmod({id_sql} DIV {width} - {boundaries[high]} DIV {width}, {_MAX_ID_RANGES})"

        return binary_search_sql(0, len(boundaries) - 1)

    return build_partition_sql
