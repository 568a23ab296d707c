"""Reports on fraud rates, costs, repeat offenders, card overpayments and label delay."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DEFAULT_RUN_DATE,
    DELIVERY_ID,
    IS_FRAUD_CASE,
    LABELLED_AT,
    REGION_ID,
    SHOPPER_ID,
)
from tillwatch.features.deliveries import is_main_storefront, filter_model_population
from tillwatch.features.labels import (
    has_verdict,
    assign_label_classes,
    filter_trusted_verdicts,
)
from tillwatch.functions.columns import named
from tillwatch.functions.ratios import safe_ratio, to_cents
from tillwatch.functions.times import minute_diff, month_start, pacific_to_utc
from tillwatch.history.shopper import read_history_base
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranks import exact_percentiles
from tillwatch.sources.tables import Source, read_tables

# A card payment may exceed the price of the picked items by this much before it counts as overpaid.
OVERPAYMENT_TOLERANCE_CENTS = 100


def fraud_rate_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the labelled fraud rate by month, region and delivery type, with all subtotals.

    ``rolled_up`` is the grouping id bitmask (month 4, region 2, delivery type 1), which distinguishes subtotal rows
    from null dimension values.
    """
    tables = read_tables(spark, source, "deliveries", "fraud_labels")
    dimensions = ("created_month", REGION_ID, "delivery_type")
    verdicts = (
        filter_trusted_verdicts(tables["fraud_labels"])
        .groupBy(DELIVERY_ID)
        .agg(F.max("is_fraud").alias("is_fraud"))
    )
    deliveries = (
        tables["deliveries"]
        .filter(is_main_storefront())
        .withColumn("created_month", month_start(CREATED_AT))
    )
    # The cube expands each input row eight times, so pre-aggregate to the finest grain first.
    segment_counts = (
        deliveries.select(DELIVERY_ID, *dimensions)
        .distinct()
        .join(verdicts, DELIVERY_ID)
        .groupBy(*dimensions)
        .agg(*named(deliveries=F.count("*"), fraud=F.sum("is_fraud")))
    )
    aggregations = {
        "num_deliveries": F.sum("deliveries"),
        "num_fraud": F.sum("fraud"),
        "fraud_rate": safe_ratio(F.sum("fraud"), F.sum("deliveries")),
    }
    segments = segment_counts.cube(*dimensions).agg(
        *named(rolled_up=F.grouping_id().cast("int"), **aggregations)
    )
    return segments.select("rolled_up", *dimensions, *aggregations)


def fraud_cost_by_class(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the monthly share, overspend, refunds and pay bumps of each class in the training population.

    A delivery with two classes is counted in full in both.
    """
    tables = read_tables(spark, source, "deliveries", "fraud_labels", "wages")
    overspend = F.greatest(
        F.col("final_charge_amt") - F.col("initial_charge_amt"), F.lit(0.0)
    )
    deliveries = (
        filter_model_population(tables["deliveries"], run_date)
        .select(
            DELIVERY_ID,
            "admin_refund_amt",
            *named(created_month=month_start(CREATED_AT), overspend_amt=overspend),
        )
        .dropDuplicates([DELIVERY_ID])
    )
    bumps = (
        tables["wages"]
        .groupBy(DELIVERY_ID)
        .agg(F.sum("amt_wages_shopper_bump").alias("bump_amt"))
    )
    label_classes = (
        assign_label_classes(tables["fraud_labels"])
        .select(DELIVERY_ID, FRAUD_VECTOR)
        .distinct()
    )
    amount_columns = ["overspend_amt", "admin_refund_amt", "bump_amt"]
    share = F.col("num_deliveries") / F.sum("num_deliveries").over(
        Window.partitionBy("created_month")
    )
    return (
        deliveries.join(bumps, DELIVERY_ID, "left")
        .join(label_classes, DELIVERY_ID)
        .groupBy("created_month", FRAUD_VECTOR)
        .agg(
            F.count("*").alias("num_deliveries"),
            *(F.sum(column).alias(column) for column in amount_columns),
        )
        .select(
            "created_month",
            FRAUD_VECTOR,
            "num_deliveries",
            share.alias("class_share"),
            *amount_columns,
        )
        .fillna(0.0, amount_columns)
    )


def label_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of the minutes from delivery creation to labelling, per label source and verdict.

    These show how old a delivery must be before the absence of a fraud label is meaningful.
    """
    tables = read_tables(spark, source, "fraud_labels", "deliveries")
    labels = (
        tables["fraud_labels"]
        .filter(has_verdict() & F.isnotnull(LABELLED_AT))
        .distinct()
    )
    creation_times = (
        tables["deliveries"]
        .select(DELIVERY_ID, CREATED_AT)
        .filter(F.isnotnull(CREATED_AT))
        .distinct()
    )
    delay = minute_diff(CREATED_AT, pacific_to_utc(LABELLED_AT))
    delays = lookup_join(labels, creation_times, DELIVERY_ID, "inner").withColumn(
        "delay", delay
    )
    percentiles = {
        "p50_minutes": 50,
        "p90_minutes": 90,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    return exact_percentiles(
        delays, ["data_source", "is_fraud"], "delay", list(percentiles.values())
    ).select(
        "data_source",
        "is_fraud",
        F.col("num_values").alias("num_labels"),
        *(
            F.col("percentiles")[index].alias(name)
            for index, name in enumerate(percentiles)
        ),
    )


def repeat_offenders(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return each region's ``top`` shoppers by fraud delivery count, among those with at least two.

    Ties go to the shopper with fewer total deliveries.
    """
    base = read_history_base(spark, source, REGION_ID).filter(
        F.isnotnull(SHOPPER_ID) & F.isnotnull(REGION_ID)
    )
    is_fraud = F.expr(IS_FRAUD_CASE)
    aggregations = named(
        num_deliveries=F.count_distinct(DELIVERY_ID),
        num_fraud_deliveries=F.count_distinct(F.when(is_fraud, F.col(DELIVERY_ID))),
        num_fraud_classes=F.count_distinct(F.when(is_fraud, F.col(FRAUD_VECTOR))),
    )
    offenders = (
        base.groupBy(REGION_ID, SHOPPER_ID)
        .agg(*aggregations)
        .filter("num_fraud_deliveries >= 2")
    )
    # Spark applies the rank limit in each task before the shuffle, which avoids sorting an entire region.
    rank_window = Window.partitionBy(REGION_ID).orderBy(
        F.desc("num_fraud_deliveries"), "num_deliveries", SHOPPER_ID
    )
    rank = F.row_number().over(rank_window)
    return offenders.select(
        REGION_ID, rank.alias("place"), *offenders.drop(REGION_ID).columns
    ).filter(F.col("place") <= top)


def swipe_basket_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each shopper's company card payments with the price of their picked items, in integer cents."""
    tables = read_tables(spark, source, "payments", "order_items")

    def sum_cents(df: DataFrame, dollar_column: str, alias: str) -> DataFrame:
        return (
            df.filter(F.isnotnull(dollar_column))
            .groupBy(DELIVERY_ID, SHOPPER_ID)
            .agg(F.sum(to_cents(dollar_column)).alias(alias))
        )

    paid = sum_cents(
        tables["payments"].distinct(), "amt_successful_swipe_total", "paid"
    )
    picked = sum_cents(tables["order_items"], "price", "picked")
    excess = F.col("paid") - F.col("picked")
    is_overpaid = excess > OVERPAYMENT_TOLERANCE_CENTS
    aggregations = named(
        num_deliveries=F.count("*"),
        paid_cents=F.sum("paid"),
        picked_cents=F.sum("picked"),
        overpaid_deliveries=F.count_if(is_overpaid),
        overpaid_cents=F.sum(F.when(is_overpaid, excess).otherwise(0)),
    )
    return (
        paid.join(picked, [DELIVERY_ID, SHOPPER_ID])
        .groupBy(SHOPPER_ID)
        .agg(*aggregations)
    )
