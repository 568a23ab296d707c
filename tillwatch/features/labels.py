"""Label filtering, class assignment and downsampling of non-fraud labels."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.domain import (
    BATCH_ID,
    FRAUD_VECTOR,
    CREATED_AT,
    DEFAULT_RUN_DATE,
    DELIVERY_ID,
    FRAUD_CLASS_CODES,
    NON_FRAUD,
    LABELLED_AT,
    MAX_NEGATIVE_SAMPLES,
    TRUSTED_LABEL_SOURCE,
)
from tillwatch.features.deliveries import DETAIL_COLUMNS, filter_model_population
from tillwatch.functions.columns import map_code_to_group
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.sampling import cap_class_sample, take_lowest_draws
from tillwatch.sources.tables import Source, read_table, read_tables

LABEL_COLUMNS = (DELIVERY_ID, LABELLED_AT, FRAUD_VECTOR)
STANDARD_CODES = (
    NON_FRAUD,
    *(code for codes in FRAUD_CLASS_CODES.values() for code in codes),
)


def is_trusted_source() -> Column:
    return F.col("data_source") == TRUSTED_LABEL_SOURCE


def has_verdict() -> Column:
    return F.col("is_fraud").isin(0, 1)


def has_standard_code() -> Column:
    return F.col(FRAUD_VECTOR).isin(*STANDARD_CODES)


def filter_trusted_verdicts(labels: DataFrame) -> DataFrame:
    """Filter to labels from the trusted source where ``is_fraud`` is 0 or 1."""
    return labels.filter(is_trusted_source() & has_verdict())


def assign_label_classes(labels: DataFrame) -> DataFrame:
    """Return the delivery ID, label time and class of each trusted verdict with a standard code, keeping duplicates.

    ``is_fraud`` overrides the code: negatives are always non-fraud, and positives coded non-fraud get a null class.
    """
    label_class = F.when(
        F.col("is_fraud") == 1, map_code_to_group(FRAUD_VECTOR, FRAUD_CLASS_CODES)
    ).otherwise(NON_FRAUD)
    return (
        filter_trusted_verdicts(labels)
        .filter(has_standard_code())
        .select(DELIVERY_ID, LABELLED_AT, label_class.alias(FRAUD_VECTOR))
    )


def join_labels(deliveries: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join deduplicated deliveries to their distinct (label time, class) pairs, dropping unlabelled ones."""
    joined = lookup_join(
        assign_label_classes(labels).distinct(),
        deliveries.distinct(),
        DELIVERY_ID,
        "inner",
    )
    return joined.select(*deliveries.columns, LABELLED_AT, FRAUD_VECTOR)


def downsample_negatives(labels: DataFrame, cap: int, seed: int) -> DataFrame:
    """Keep all trusted fraud labels and up to ``cap`` random non-fraud ones; duplicates are sampled separately."""
    return cap_class_sample(
        filter_trusted_verdicts(labels), "is_fraud", 0, cap, seed=seed
    )


def label_sample(
    spark: SparkSession,
    source: Source,
    *,
    cap: int = MAX_NEGATIVE_SAMPLES,
    seed: int = 0
) -> DataFrame:
    """Return all fraud labels and at most ``cap`` random non-fraud labels to reduce class imbalance."""
    return downsample_negatives(read_table(spark, source, "fraud_labels"), cap, seed)


def label_sample_repeatable(
    spark: SparkSession, source: Source, *, cap: int = MAX_NEGATIVE_SAMPLES
) -> DataFrame:
    """Downsample non-fraud labels by the MD5 hash of the delivery ID, deterministically across runs and engines.

    ``draw_rank`` is a non-fraud label's rank in the sampling order.
    """
    labels = filter_trusted_verdicts(read_table(spark, source, "fraud_labels")).drop(
        "review_note"
    )
    digest = F.md5(F.col(DELIVERY_ID).cast("string"))
    sort_order = [
        F.asc_nulls_last(column)
        for column in (digest, DELIVERY_ID, LABELLED_AT, FRAUD_VECTOR)
    ]
    digest_as_fraction = (
        F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / 16**13
    )
    sampled = take_lowest_draws(
        labels.filter("is_fraud = 0"),
        F.coalesce(digest_as_fraction, F.lit(1.0)),
        cap,
        sort_order,
    )
    # This window has a single partition, but it holds at most ``cap`` rows.
    ranked = sampled.withColumn(
        "draw_rank",
        F.row_number().over(Window.partitionBy("is_fraud").orderBy(*sort_order)),
    )
    return labels.filter("is_fraud = 1").unionByName(ranked, allowMissingColumns=True)


def labelled_deliveries(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the training population: recent main-storefront deliveries, one row per distinct label time and class."""
    tables = read_tables(spark, source, "deliveries", "fraud_labels")
    deliveries = filter_model_population(tables["deliveries"], run_date).select(
        DELIVERY_ID, BATCH_ID, CREATED_AT, *DETAIL_COLUMNS
    )
    return join_labels(deliveries, tables["fraud_labels"])
