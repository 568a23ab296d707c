"""The table of labelled deliveries with their shoppers' history features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.domain import DEFAULT_RUN_DATE, MAX_NEGATIVE_SAMPLES, TRAINING_MONTHS
from tillwatch.features.labels import (
    LABEL_COLUMNS,
    assign_label_classes,
    label_sample_repeatable,
)
from tillwatch.history.fraud import build_known_label_features
from tillwatch.history.shopper import (
    build_history_features,
    unpivot_by_lookback,
    read_history_base,
)
from tillwatch.operators.joins import semi_join
from tillwatch.plans.training import (
    TRAINING_SOURCES,
    build_training_table,
    describe_full_table,
)
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.store import VersionedTable, write_table
from tillwatch.sources.tables import Source, fingerprint, read_tables

HISTORY_TABLE_DESCRIPTION = (
    "Labelled deliveries with 115 features of their shoppers' earlier deliveries."
)

# Jobs that write all 194 columns return this subset of the first 79, plus the history features.
HISTORY_CORE_COLUMNS = tuple("""
    order_delivery_id delivery_created_date_time_utc delivery_time_deviation delivery_time_ratio
    overspend_ratio tip_change_ratio refunded_item_ratio refund_impact
    delivery_type region_id label_created_at_datetime_pt fraud_vector
    batch_avg_picking_time_per_item batch_picking_to_delivery_ratio
    delta_actual_vs_predicted_mileage picking_time_per_item_minutes found_item_ratio replaced_item_ratio
    driving_distance_miles total_price adjusted_bonus_ratio
    shopper_id successful_swipe_ratio declined_swipe_ratio reliability_score
    """.split())


def history_feature_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
) -> DataFrame:
    """Write each row of the base table with all its columns and its shopper's 115 history features.

    Returns the written rows, unpivoted to one row per lookback.
    """
    with scratch_scope(spark):
        history_df = build_history_features(read_history_base(spark, source))
        return unpivot_by_lookback(
            write_table(history_df, target, HISTORY_TABLE_DESCRIPTION, table_name)
        )


def sources_to_history_table(
    spark: SparkSession,
    source: Source,
    training_target: str | None = None,
    history_target: str | None = None,
    *,
    training_name: str | None = None,
    history_name: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Write the full training table, then the 194-column history table built from it.

    If the training table was already written from the same unchanged source files and dates, but the history table
    has not been built from it yet, the run resumes at the history table. If any source is a DataFrame, both tables
    are always rebuilt. Returns the written history rows, unpivoted to one row per lookback.
    """
    training = VersionedTable.at(spark, training_target, "training", training_name)
    history = VersionedTable.at(spark, history_target, "history", history_name)
    tables = read_tables(spark, source, *TRAINING_SOURCES)
    source_fingerprint = (training_target or training_name) and fingerprint(
        spark, source, *TRAINING_SOURCES
    )
    run_key = (
        source_fingerprint
        and f"sources {source_fingerprint}, {months} months as of {run_date}"
    )

    def get_training_version() -> str:
        return f"version {training.version().number} of {training.path}"

    if (
        not run_key
        or training.mark() != run_key
        or history.mark() == get_training_version()
    ):
        training.replace(
            build_training_table(tables, run_date, months),
            describe_full_table(run_date, months),
            run_key,
        )
    with scratch_scope(spark):
        df = build_history_features(
            spark.table(training_name) if training_name else training.read()
        )
        history.replace(
            df,
            f"{HISTORY_TABLE_DESCRIPTION} The last {months} months as of {run_date}.",
            get_training_version(),
        )
    return unpivot_by_lookback(history.read(), HISTORY_CORE_COLUMNS)


def history_table_known_labels(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Write the 194-column table with point-in-time fraud counts.

    Only labels that existed when a delivery was created are counted, so a model sees the same counts in training
    as in production. Counts are not multiplied by a delivery's number of rows.
    Returns the written rows, unpivoted to one row per lookback.
    """
    tables = read_tables(spark, source, *TRAINING_SOURCES)
    description = f"{HISTORY_TABLE_DESCRIPTION} Cases count only from when they were labelled. As of {run_date}."
    with scratch_scope(spark):
        history_df = build_known_label_features(
            materialize(build_training_table(tables, run_date, months))
        )
        return unpivot_by_lookback(
            write_table(history_df, target, description, table_name),
            HISTORY_CORE_COLUMNS,
        )


def training_table_with_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = TRAINING_MONTHS,
    cap: int = MAX_NEGATIVE_SAMPLES,
) -> DataFrame:
    """Write the 194-column table for a deterministic, capped label sample, with history computed from all labels.

    Sampling first would drop most of a shopper's non-fraud deliveries from their history. Instead, all labelled
    deliveries contribute to the history, but features are computed only for the sampled ones.
    """
    tables = read_tables(spark, source, *TRAINING_SOURCES)
    description = f"{HISTORY_TABLE_DESCRIPTION} Non-fraud labels capped at {cap}, as of {run_date}."
    with scratch_scope(spark):
        training_df = materialize(build_training_table(tables, run_date, months))
        sampled_labels = assign_label_classes(
            label_sample_repeatable(spark, tables, cap=cap)
        )
        history_df = build_history_features(
            training_df, semi_join(training_df, sampled_labels, LABEL_COLUMNS)
        )
        return unpivot_by_lookback(
            write_table(history_df, target, description, table_name),
            HISTORY_CORE_COLUMNS,
        )
