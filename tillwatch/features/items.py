"""Order item aggregates per delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import DELIVERY_ID
from tillwatch.sources.tables import Source, read_table


def item_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the prices of picked items per delivery; the total is null if all prices are null."""
    return (
        read_table(spark, source, "order_items")
        .groupBy(DELIVERY_ID)
        .agg(F.sum("price").alias("total_price"))
    )
