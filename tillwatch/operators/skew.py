"""Hot key thresholds and partition counts for skewed data."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MIN_HOT_ROWS_SETTING = "spark.tillwatch.minHotRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# A split holds at least 1 / MAX_SPLITS of all rows. Metadata stored per hot key or per split therefore has at
# most about this many rows at any data size, which makes it safe to collect and broadcast.
MAX_SPLITS = 32_768

_MAX_TASKS_PER_SPLIT = 20


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


@dataclass(frozen=True)
class SkewPlan:
    """A partitioning plan: a key with more than ``piece_size`` rows is hot and is divided into splits of that size.

    ``tasks`` is the partition count for compute-heavy stages on narrow rows, which Spark would otherwise coalesce
    too aggressively based on shuffle size. ``rows`` and ``sums`` are totals over all keys.
    """

    piece_size: int
    tasks: int
    rows: int
    sums: dict[str, float | None]

    @classmethod
    def of(cls, rows: DataFrame, /, **sum_exprs: str) -> SkewPlan:
        """Build a plan from the row count, summing ``sum_exprs`` in the same pass. Shuffles only one row per task."""
        num_rows, *sums = rows.selectExpr(
            "count(*)", *(f"sum({expr})" for expr in sum_exprs.values())
        ).collect()[0]
        num_rows = num_rows or 1
        min_split_size = get_min_hot_rows(rows.sparkSession)
        split_size = max(min_split_size, math.ceil(num_rows / MAX_SPLITS))
        target_tasks = max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            num_rows // split_size,
        )
        max_tasks = math.ceil(_MAX_TASKS_PER_SPLIT * num_rows / min_split_size)
        return cls(
            split_size,
            min(target_tasks, max_tasks),
            num_rows,
            dict(zip(sum_exprs, sums)),
        )
