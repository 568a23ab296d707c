"""Change point detection for shopper behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.domain import CREATED_AT, MEASURE_COLUMNS, SHOPPER_ID
from tillwatch.history.shopper import read_history_base, drop_null_keys
from tillwatch.operators.change_points import SegmentationConfig, detect_change_points
from tillwatch.sources.tables import Source


def shopper_change_points(
    spark: SparkSession, source: Source, *, min_days: int = 7, penalty: float = 3.0
) -> DataFrame:
    """Detect the dates of mean shifts in each behavioural measure over each shopper's full history.

    Each of the 15 measures is split into segments of at least ``min_days`` active days. The segmentation minimises
    squared error, normalised by the measure's variance, plus ``penalty`` * ln(number of values) per segment.
    Returns one row per segment, where ``shift`` is the change in mean from the previous segment.
    """
    base = drop_null_keys(read_history_base(spark, source))
    return detect_change_points(
        base,
        [SHOPPER_ID],
        CREATED_AT,
        MEASURE_COLUMNS,
        SegmentationConfig(min_days, penalty),
    )
