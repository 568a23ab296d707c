"""Additional shopper fraud history features: leakage-free case counts, distinct delivery counts and recency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DELIVERY_ID,
    IS_FRAUD_CASE,
    LABELLED_AT,
    SHOPPER_ID,
)
from tillwatch.functions.columns import named
from tillwatch.functions.times import descending_time_key, minute_diff, pacific_to_utc
from tillwatch.history.shopper import (
    CASE_COUNTS,
    FEATURE_COLUMNS,
    HISTORY_KEY,
    LOOKBACKS,
    MEAN_FEATURES,
    ORDER_COUNT,
    join_history_features,
    read_history_base,
    compute_shopper_history,
    drop_null_keys,
)
from tillwatch.operators.aggregates import Count
from tillwatch.operators.lookback import GAP
from tillwatch.operators.running import RunningTotal, running_totals
from tillwatch.operators.visibility import count_visible_events
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source


def history_start_time() -> Column:
    """Return the earliest time at which a delivery is included in its shopper's history."""
    return F.col(CREATED_AT) + GAP


def with_label_available_time(base: DataFrame) -> DataFrame:
    """Keep rows with a label time and add ``since``, the earliest time each is both in the history and labelled."""
    available_at = F.greatest(history_start_time(), pacific_to_utc(LABELLED_AT))
    return base.filter(F.isnotnull(LABELLED_AT)).withColumn("since", available_at)


def count_events_per_key(
    base: DataFrame,
    events: DataFrame,
    counts: Sequence[Count],
    until: str | None = None,
) -> DataFrame:
    """Count events per history key of ``base`` and lookback, including each event only from its ``since`` time."""
    anchors = base.select(*HISTORY_KEY).distinct()
    return count_visible_events(
        events,
        anchors,
        key=SHOPPER_ID,
        time=CREATED_AT,
        since="since",
        until=until,
        lookbacks=LOOKBACKS,
        counts=counts,
    )


def count_known_cases(base: DataFrame) -> DataFrame:
    """Count fraud cases for each non-null history key, using only rows labelled by its creation time."""
    base = drop_null_keys(base)
    return count_events_per_key(
        base, with_label_available_time(base.filter(IS_FRAUD_CASE)), CASE_COUNTS
    )


def build_known_label_features(base: DataFrame) -> DataFrame:
    """Add the 115 history features to each base row with a delivery id, without label leakage.

    Rows are joined to history keys as in the standard history table. However, case counts include only rows labelled
    at or before the key's creation time, and counts are not multiplied. Order counts and means use all earlier rows.
    """
    base = base.filter(F.isnotnull(DELIVERY_ID))

    def compute_key_features() -> DataFrame:
        behaviour_features, case_counts = run_concurrently(
            base.sparkSession,
            lambda: compute_shopper_history(
                base, features=(ORDER_COUNT, *MEAN_FEATURES)
            ),
            lambda: count_known_cases(base),
        )
        feature_exprs = (
            f"coalesce({name}, 0L) AS {name}" if name in case_counts.columns else name
            for name in FEATURE_COLUMNS
        )
        return behaviour_features.join(
            case_counts, list(HISTORY_KEY), "left"
        ).selectExpr(*HISTORY_KEY, *feature_exprs)

    return join_history_features(base, HISTORY_KEY, compute_key_features)


def known_fraud_history(spark: SparkSession, source: Source) -> DataFrame:
    """Count a shopper's past fraud cases per lookback, using only labels available when the delivery was created.

    The standard history features also count cases labelled later, which are not available at inference time.
    """
    return count_known_cases(read_history_base(spark, source, LABELLED_AT))


def lookback_distinct_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Count a shopper's distinct earlier deliveries per lookback, ignoring duplicate rows and additional labels.

    A delivery with several timestamps is counted through one record at a time, each valid until the next supersedes
    it. Same-day records are merged, since no lookback fits between them. This limits each window partition to one
    row per calendar day.
    """
    base = drop_null_keys(read_history_base(spark, source))
    delivery_window = Window.partitionBy(SHOPPER_ID, DELIVERY_ID, "as_fraud").orderBy(
        "since"
    )
    validity_intervals = (
        base.withColumn(
            "as_fraud",
            F.expr(f"explode(IF({IS_FRAUD_CASE}, array(false, true), array(false)))"),
        )
        .groupBy(
            SHOPPER_ID,
            DELIVERY_ID,
            "as_fraud",
            F.col(CREATED_AT).cast("date").alias("day"),
        )
        .agg(
            F.min(history_start_time()).alias("since"),
            F.max(CREATED_AT).alias(CREATED_AT),
        )
        .select(
            SHOPPER_ID,
            CREATED_AT,
            "as_fraud",
            "since",
            F.lead("since").over(delivery_window).alias("until"),
        )
    )
    counts = (
        Count("num_deliveries", "NOT as_fraud"),
        Count("num_fraud_deliveries", "as_fraud"),
    )
    return count_events_per_key(
        base, materialize(validity_intervals), counts, until="until"
    )


def time_since_last_fraud(spark: SparkSession, source: Source) -> DataFrame:
    """For each delivery, compute minutes since the shopper's last delivery and fraud case, with no lookback limit."""
    base = drop_null_keys(read_history_base(spark, source))
    # The minimum of this struct is the latest case, with ties broken alphabetically by fraud class.
    fraud_case = F.when(
        F.expr(IS_FRAUD_CASE),
        F.struct(descending_time_key(CREATED_AT), FRAUD_VECTOR, CREATED_AT),
    )
    events = base.select(
        SHOPPER_ID, *named(at=history_start_time(), worked=CREATED_AT, fraud=fraud_case)
    )
    anchors = base.select(*HISTORY_KEY).distinct().withColumn("at", F.col(CREATED_AT))
    aggregates = [
        RunningTotal("last_worked", "max", "worked"),
        RunningTotal("last_case", "min", "fraud"),
    ]
    latest = running_totals(events, anchors, [SHOPPER_ID], "at", aggregates)
    recency_columns = named(
        minutes_since_delivery=minute_diff("last_worked", CREATED_AT),
        minutes_since_fraud=minute_diff(f"last_case.{CREATED_AT}", CREATED_AT),
        last_fraud_vector=f"last_case.{FRAUD_VECTOR}",
    )
    return latest.select(*HISTORY_KEY, *recency_columns)
