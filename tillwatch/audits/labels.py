"""Audits for dropped labels, conflicting labels and label leakage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import (
    FRAUD_VECTOR,
    DEFAULT_RUN_DATE,
    DELIVERY_ID,
    NON_FRAUD,
    IS_FRAUD_CASE,
    LABELLED_AT,
)
from tillwatch.features.deliveries import (
    is_recent,
    is_main_storefront,
    filter_model_population,
)
from tillwatch.features.labels import (
    is_trusted_source,
    has_standard_code,
    has_verdict,
    join_labels,
)
from tillwatch.functions.columns import named
from tillwatch.history.fraud import (
    count_events_per_key,
    history_start_time,
    with_label_available_time,
)
from tillwatch.history.shopper import LOOKBACKS, read_history_base, drop_null_keys
from tillwatch.operators.aggregates import Count
from tillwatch.operators.tally import compute_summary_rows
from tillwatch.sources.tables import Source, read_tables


def label_funnel(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count labels by outcome: the first filter in the full training build that drops them, or ``used``."""
    tables = read_tables(spark, source, "fraud_labels", "deliveries")
    label_drop_reason = _first_failed_check(
        other_source=is_trusted_source(),
        bad_verdict=has_verdict(),
        unknown_code=has_standard_code(),
    )
    delivery_drop_reason = _first_failed_check(
        other_storefront=is_main_storefront(), not_recent=is_recent(run_date)
    )
    label_counts_df = (
        tables["fraud_labels"]
        .groupBy(DELIVERY_ID, label_drop_reason.alias("label_fault"))
        .agg(
            *named(labels=F.count("*"), fraud_labels=F.count_if(F.col("is_fraud") == 1))
        )
    )
    delivery_outcomes_df = (
        tables["deliveries"]
        .select(
            DELIVERY_ID, F.coalesce(delivery_drop_reason, F.lit("used")).alias("fate")
        )
        .distinct()
    )
    outcome = F.coalesce("label_fault", "fate", F.lit("no_delivery")).alias("outcome")
    aggregates = named(
        num_labels=F.sum("labels"),
        num_fraud_labels=F.sum("fraud_labels"),
        num_deliveries=F.count(DELIVERY_ID),
    )
    return (
        label_counts_df.join(delivery_outcomes_df, DELIVERY_ID, "left")
        .groupBy(outcome)
        .agg(*aggregates)
    )


def label_conflicts(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the deliveries that appear in the training table with more than one class."""
    tables = read_tables(spark, source, "fraud_labels", "deliveries")
    labelled_df = join_labels(
        filter_model_population(tables["deliveries"], run_date).select(DELIVERY_ID),
        tables["fraud_labels"],
    )
    # Codes are already mapped to classes, so the collected set has at most seven elements.
    classes = F.sort_array(F.collect_set(FRAUD_VECTOR))
    aggregates = named(
        num_labels=F.count("*"),
        num_classes=F.size(classes).cast("long"),
        classes=F.array_join(classes, ","),
        verdict_conflict=F.array_contains(classes, NON_FRAUD),
        first_label_at_pt=F.min(LABELLED_AT),
        last_label_at_pt=F.max(LABELLED_AT),
    )
    return (
        labelled_df.filter(F.isnotnull(FRAUD_VECTOR))
        .groupBy(DELIVERY_ID)
        .agg(*aggregates)
        .filter("num_classes > 1")
    )


def label_leakage_report(spark: SparkSession, source: Source) -> DataFrame:
    """For each lookback window, report how many counted fraud cases were not yet labelled at delivery creation time."""
    base_df = drop_null_keys(read_history_base(spark, source, LABELLED_AT))
    fraud_cases_df = base_df.filter(IS_FRAUD_CASE)
    events_df = fraud_cases_df.withColumns(
        {"since": history_start_time(), "labelled": F.lit(False)}
    ).unionByName(
        with_label_available_time(fraud_cases_df).withColumn("labelled", F.lit(True))
    )
    case_counts_df = count_events_per_key(
        base_df,
        events_df,
        [Count("counted", "NOT labelled"), Count("known", "labelled")],
    )
    return compute_summary_rows(
        case_counts_df, (_leakage_aggregates(lookback.name) for lookback in LOOKBACKS)
    )


def _leakage_aggregates(lookback: str) -> list[Column]:
    case_count = F.col(f"counted_{lookback}")
    leaked_count = case_count - F.col(f"known_{lookback}")
    return named(
        lookback=F.lit(lookback),
        num_examples=F.count("*"),
        with_cases=F.count_if(case_count > 0),
        with_leak=F.count_if(leaked_count > 0),
        num_cases=F.sum(case_count),
        leaked_cases=F.sum(leaked_count),
    )


def _first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
