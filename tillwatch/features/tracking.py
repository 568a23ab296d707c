"""Mileage, pace and picking features from shopper tracking data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.tables import Source, read_table

_SECONDS_TO_MINUTES_COLUMNS = {
    "picking_time_per_item_seconds": "picking_time_per_item_minutes",
    "delivery_time_seconds": "delivery_time_minutes",
}


def compute_tracking_features(df: DataFrame) -> DataFrame:
    """Convert the tracking duration columns from seconds to minutes and rename them to match."""
    converted = df.withColumns(
        {name: F.col(name) / 60 for name in _SECONDS_TO_MINUTES_COLUMNS}
    )
    return converted.withColumnsRenamed(_SECONDS_TO_MINUTES_COLUMNS)


def anomaly_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated tracking features per delivery and shopper, with durations in minutes."""
    return compute_tracking_features(
        read_table(spark, source, "anomaly_features")
    ).distinct()
