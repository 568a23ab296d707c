"""Build the wide delivery feature table, labelled for training or unlabelled for scoring."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import (
    BATCH_ID,
    FRAUD_VECTOR,
    DEFAULT_RUN_DATE,
    DELIVERY_ID,
    LABELLED_AT,
    MAX_NEGATIVE_SAMPLES,
    SHOPPER_ID,
    TRAINING_MONTHS,
)
from tillwatch.features.batches import compute_batch_features
from tillwatch.features.deliveries import (
    compute_delivery_features,
    filter_model_population,
)
from tillwatch.features.items import item_totals
from tillwatch.features.labels import downsample_negatives, assign_label_classes
from tillwatch.features.swipes import compute_swipe_features, with_shopper_attributes
from tillwatch.features.tracking import compute_tracking_features
from tillwatch.features.wages import wage_ratios
from tillwatch.operators.hot_joins import ROW_WEIGHT, HotKeys
from tillwatch.operators.joins import lookup_join
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.store import write_table
from tillwatch.sources.tables import Source, read_tables

TRAINING_SOURCES = (
    "fraud_labels",
    "deliveries",
    "batches",
    "picking_sets",
    "order_items",
    "anomaly_features",
    "payments",
    "actors",
    "wages",
)

# The jobs write all 79 columns but return only this commonly used subset.
CORE_COLUMNS = tuple("""
    order_delivery_id batch_id delivery_created_date_time_utc
    delivery_time_deviation delivery_time_ratio total_order_delivery_time delivery_canceled_time
    average_spend_per_item overspend_ratio total_discount_amt discount_effectiveness_ratio
    tip_change_ratio tip_percentage num_items refunded_item_ratio refund_impact
    delivery_type delivery_state is_unattended fulfillment_method region_id label_created_at_datetime_pt fraud_vector
    batch_delivery_distance_ratio batch_driving_distance_ratio batch_average_delivery_speed batch_type
    batch_avg_picking_time_per_item batch_picking_to_delivery_ratio is_warehouse_location_similar
    delta_actual_vs_predicted_mileage picking_time_per_item_minutes delivery_time_minutes
    found_item_ratio replaced_item_ratio driving_distance_miles total_price
    delivered_to_total_wages_ratio adjusted_bonus_ratio cancellation_to_completion_ratio has_return_bump
    shopper_id successful_swipe_ratio declined_swipe_ratio delta_swipe_amount swipe_time_diff_minutes
    reliability_score experienced_shopper
    """.split())


def build_feature_table(
    tables: Mapping[str, DataFrame],
    deliveries: DataFrame,
    join_keys: DataFrame | None = None,
    *,
    labelled: bool,
) -> DataFrame:
    """Join the features from all sources onto ``deliveries``.

    If ``labelled`` is set, keep only deliveries with a usable label and include the label columns.

    A source with no match yields nulls, and multiple matches yield every combination. Each source is deduplicated
    while it is still narrow, so the wide result needs no deduplication.

    Hot keys are detected from the delivery and batch ids. Pass ``join_keys`` if there is a cheaper source for them.
    """
    spark = deliveries.sparkSession
    label_classes = assign_label_classes(tables["fraud_labels"])
    tracking = compute_tracking_features(tables["anomaly_features"]).drop(SHOPPER_ID)
    payments = compute_swipe_features(tables["payments"]).drop(BATCH_ID)
    multi_match_sources = {"classes": label_classes} if labelled else {}
    multi_match_sources |= {"tracking": tracking, "swipes": payments}
    join_keys, batches = (deliveries if join_keys is None else join_keys).select(
        DELIVERY_ID, BATCH_ID
    ), tables["batches"]
    # Force a sort-merge join: Spark estimates the size from one compressed column and would broadcast millions of batches.
    duplicate_counts = (
        batches.groupBy(BATCH_ID)
        .agg(F.count("*").alias(ROW_WEIGHT))
        .filter(F.col(ROW_WEIGHT) > 1)
        .hint("merge")
    )
    weighted_keys = lookup_join(join_keys, duplicate_counts, BATCH_ID)
    hot_batch_keys, hot_delivery_keys, batch_features, delivery_features = (
        run_concurrently(
            spark,
            lambda: HotKeys.among(BATCH_ID, own=join_keys, trips=batches),
            lambda: HotKeys.among(
                DELIVERY_ID, own=weighted_keys, **multi_match_sources
            ),
            lambda: compute_batch_features(tables),
            lambda: compute_delivery_features(deliveries),
        )
    )
    items = item_totals(spark, tables)
    wages = wage_ratios(spark, tables)
    swipes = with_shopper_attributes(payments, tables["actors"])

    # Join batches first, while rows are narrow. All later joins share one partitioning by delivery id.
    with_batches = hot_batch_keys.join_distinct(
        {"own": delivery_features, "trips": batch_features}
    )
    deduplicated = {
        name: hot_delivery_keys.distinct(df)
        for name, df in (multi_match_sources | {"swipes": swipes}).items()
    }
    joined = hot_delivery_keys.join(
        {"own": with_batches, "items": items, "wages": wages, **deduplicated},
        inner=["classes"],
    )

    inputs = (
        delivery_features,
        label_classes if labelled else delivery_features,
        batch_features,
        tracking,
        items,
        wages,
        swipes,
    )
    return joined.select(
        *dict.fromkeys(column for df in inputs for column in df.columns)
    )


def build_feature_rows(
    tables: Mapping[str, DataFrame], deliveries: DataFrame, *, labelled: bool
) -> DataFrame:
    """Build the same output as :func:`build_feature_table`, optimized for a small subset of deliveries.

    Sources are first filtered to those deliveries and their complete batches to reduce aggregation and join work.
    The join keys are materialized so that Spark knows whether they are small enough to broadcast.
    """
    join_keys = materialize(deliveries.select(DELIVERY_ID, BATCH_ID).distinct())
    delivery_ids = join_keys.select(DELIVERY_ID)
    batch_ids = join_keys.select(BATCH_ID).distinct()
    delivery_keyed_tables = (
        "fraud_labels",
        "order_items",
        "anomaly_features",
        "payments",
        "wages",
    )
    keys_by_table = dict.fromkeys(delivery_keyed_tables, delivery_ids) | {
        "deliveries": batch_ids,
        "batches": batch_ids,
        "picking_sets": batch_ids.toDF("id"),
    }
    filtered = {
        name: lookup_join(tables[name], keys, keys.columns[0], "left_semi")
        for name, keys in keys_by_table.items()
    }
    return build_feature_table(
        {**tables, **filtered}, deliveries, join_keys, labelled=labelled
    )


def build_training_table(
    tables: Mapping[str, DataFrame], run_date: date, months: int = TRAINING_MONTHS
) -> DataFrame:
    """The 79-column table of the population's labelled deliveries."""
    return build_feature_table(
        tables,
        filter_model_population(tables["deliveries"], run_date, months),
        labelled=True,
    )


def build_scoring_table(
    tables: Mapping[str, DataFrame], run_date: date, months: int = TRAINING_MONTHS
) -> DataFrame:
    """Build the 77 non-label columns for deliveries in the model population that have no usable label."""
    return build_feature_rows(
        tables,
        _filter_by_label_presence(tables, run_date, months, "left_anti"),
        labelled=False,
    )


def describe_full_table(run_date: date, months: int) -> str:
    return f"Features and fraud class of every labelled delivery of the last {months} months, as of {run_date}."


def training_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = TRAINING_MONTHS,
    cap: int = MAX_NEGATIVE_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Write the training table with all fraud labels and at most ``cap`` randomly sampled non-fraud labels.

    Labels are sampled before the code, storefront and date filters, so fewer than ``cap`` may remain.
    """
    tables = read_tables(spark, source, *TRAINING_SOURCES)
    description = f"Features and fraud class of labelled deliveries as of {run_date}; non-fraud labels capped at {cap}."
    with scratch_scope(spark):
        sampled = tables | {
            "fraud_labels": downsample_negatives(
                tables["fraud_labels"].drop("review_note"), cap, seed
            )
        }
        table = build_feature_rows(
            sampled,
            _filter_by_label_presence(sampled, run_date, months, "left_semi"),
            labelled=True,
        )
        return write_table(table, target, description, table_name).select(*CORE_COLUMNS)


def training_table_full(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Write the training table without downsampling. History features must be built from this version."""
    table = build_training_table(
        read_tables(spark, source, *TRAINING_SOURCES), run_date, months
    )
    return write_table(
        table, target, describe_full_table(run_date, months), table_name
    ).select(*CORE_COLUMNS)


def scoring_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Write the feature table for deliveries without a usable label, for model scoring."""
    with scratch_scope(spark):
        table = build_scoring_table(
            read_tables(spark, source, *TRAINING_SOURCES), run_date, months
        )
        stored = write_table(
            table,
            target,
            f"Features of every unlabelled delivery, as of {run_date}.",
            table_name,
        )
    return stored.select(
        *(
            column
            for column in CORE_COLUMNS
            if column not in (LABELLED_AT, FRAUD_VECTOR)
        )
    )


def _filter_by_label_presence(
    tables: Mapping[str, DataFrame], run_date: date, months: int, how: str
) -> DataFrame:
    """Semi-join or anti-join the model population with the deliveries that have a usable label."""
    labelled_ids = (
        assign_label_classes(tables["fraud_labels"]).select(DELIVERY_ID).distinct()
    )
    return lookup_join(
        filter_model_population(tables["deliveries"], run_date, months),
        labelled_ids,
        DELIVERY_ID,
        how,
    )
