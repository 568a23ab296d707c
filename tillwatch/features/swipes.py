"""Company card swipe features, enriched with the paying shopper's attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import BATCH_ID, DELIVERY_ID, SHOPPER_ID
from tillwatch.functions.columns import named
from tillwatch.functions.ratios import safe_ratio
from tillwatch.functions.times import minute_diff
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.tables import Source, read_tables


def compute_swipe_features(payments: DataFrame) -> DataFrame:
    """Return the IDs and swipe features for each payment row."""
    features = named(
        successful_swipe_ratio=safe_ratio("num_successful_swipes", "num_swipes"),
        declined_swipe_ratio=safe_ratio("num_declined_swipes", "num_swipes"),
        delta_swipe_amount=F.col("latest_swipe_amount")
        - F.col("amt_successful_swipe_total"),
        amt_declined_ratio=safe_ratio(
            "amt_declined_swipe_total", "amt_successful_swipe_total"
        ),
        swipe_time_diff_minutes=minute_diff(
            "first_swipe_datetime_pt", "latest_swipe_datetime_pt"
        ),
    )
    return payments.select(DELIVERY_ID, SHOPPER_ID, BATCH_ID, *features)


def with_shopper_attributes(df: DataFrame, actors: DataFrame) -> DataFrame:
    """Left join shopper attributes onto ``df``; they are null for unmatched shoppers."""
    shoppers = actors.withColumnRenamed("id", SHOPPER_ID).distinct()
    return lookup_join(df, shoppers, SHOPPER_ID).select(
        *df.columns, *actors.drop("id").columns
    )


def swipe_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute deduplicated card swipe features per delivery, with the paying shopper's attributes."""
    tables = read_tables(spark, source, "payments", "actors")
    return with_shopper_attributes(
        compute_swipe_features(tables["payments"]).distinct(), tables["actors"]
    )
