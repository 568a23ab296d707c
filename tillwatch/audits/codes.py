"""Repair misspelt fraud codes, whose labels would otherwise be dropped from the training table."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import FRAUD_VECTOR, DEFAULT_RUN_DATE, DELIVERY_ID
from tillwatch.features.deliveries import filter_model_population
from tillwatch.features.labels import (
    STANDARD_CODES,
    has_standard_code,
    assign_label_classes,
    filter_trusted_verdicts,
)
from tillwatch.functions.columns import named
from tillwatch.operators.edit_distance import find_nearest_entries
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source, read_tables

MAX_REPAIR_DISTANCE = 2


def find_code_repairs(
    labels_df: DataFrame, max_distance: int = MAX_REPAIR_DISTANCE
) -> DataFrame:
    """Return each non-standard code with its ``num_labels``, ``nearest_code``, ``distance`` and ``repaired_code``."""
    normalized_code = F.translate(
        F.trim(FRAUD_VECTOR), ascii_uppercase, ascii_lowercase
    )
    nonstandard_df = (
        labels_df.filter(~has_standard_code())
        .groupBy(FRAUD_VECTOR)
        .agg(F.count("*").alias("num_labels"))
    )
    nonstandard_df = materialize(nonstandard_df.withColumn("text", normalized_code))
    repaired_code = F.when(
        (F.col("distance") <= max_distance) & ~F.col("is_tied"), F.col("entry")
    )
    matched_df = lookup_join(
        nonstandard_df,
        find_nearest_entries(
            nonstandard_df.select("text"), STANDARD_CODES, max_distance
        ),
        "text",
    )
    return matched_df.select(
        FRAUD_VECTOR,
        "num_labels",
        *named(nearest_code="entry", distance="distance", repaired_code=repaired_code)
    )


def with_repaired_codes(labels_df: DataFrame, repairs_df: DataFrame) -> DataFrame:
    """Apply the repairs from :func:`find_code_repairs` to the labels. Only rows with a non-standard code are joined."""
    is_nonstandard = (~has_standard_code()).eqNullSafe(True)
    repaired_df = lookup_join(
        labels_df.filter(is_nonstandard), repairs_df, FRAUD_VECTOR
    ).withColumn(FRAUD_VECTOR, F.coalesce("repaired_code", FRAUD_VECTOR))
    return labels_df.filter(~is_nonstandard).union(
        repaired_df.select(*labels_df.columns)
    )


def label_code_repairs(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    max_distance: int = MAX_REPAIR_DISTANCE
) -> DataFrame:
    """Match each misspelt fraud code to its nearest standard code and count the deliveries the repair recovers.

    Codes are trimmed and lowercased (ASCII only) before comparison. A code is repaired if it has a unique nearest
    standard code within ``max_distance`` edits. A delivery counts as recovered if it is in the training population,
    currently has no usable label, and would have one if this code alone were repaired.
    """
    tables = read_tables(spark, source, "fraud_labels", "deliveries")
    labels_df = tables["fraud_labels"]
    eligible_df = (
        filter_model_population(tables["deliveries"], run_date)
        .select(DELIVERY_ID)
        .distinct()
    )
    candidates_df = (
        filter_trusted_verdicts(labels_df)
        .filter(~has_standard_code())
        .select(FRAUD_VECTOR, DELIVERY_ID)
        .distinct()
    )
    candidates_df = lookup_join(candidates_df, eligible_df, DELIVERY_ID, "left_semi")
    candidates_df = lookup_join(
        candidates_df,
        assign_label_classes(labels_df).select(DELIVERY_ID).distinct(),
        DELIVERY_ID,
        "left_anti",
    )
    recovered_count = F.expr("IF(repaired_code IS NULL, 0, coalesce(count, 0))")
    return (
        find_code_repairs(labels_df, max_distance)
        .join(candidates_df.groupBy(FRAUD_VECTOR).count(), FRAUD_VECTOR, "left")
        .withColumn("count", recovered_count)
        .withColumnsRenamed(
            {FRAUD_VECTOR: "raw_code", "count": "num_recovered_deliveries"}
        )
    )
