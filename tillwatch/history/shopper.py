"""The 115 shopper history features: 23 aggregates of earlier deliveries over five lookback windows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DELIVERY_ID,
    FRAUD_CLASSES,
    IS_FRAUD_CASE,
    MEASURE_COLUMNS,
    SHOPPER_ID,
)
from tillwatch.functions.columns import quoted
from tillwatch.operators.aggregates import Count, Feature, Mean
from tillwatch.operators.hot_joins import HotKeys
from tillwatch.operators.joins import lookup_join, semi_join
from tillwatch.operators.lookback import (
    Lookback,
    get_feature_names,
    lookback_features,
    unpivot_lookbacks,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source, open_table, read_tables

WEEK = Lookback("7_days", days=7)
FOUR_WEEKS = Lookback("28_days", days=28)
TWELVE_WEEKS = Lookback("84_days", days=84)
YEAR = Lookback("1_year", months=12)
EIGHTEEN_MONTHS = Lookback("18_months", months=18)
LOOKBACKS = (WEEK, FOUR_WEEKS, TWELVE_WEEKS, YEAR, EIGHTEEN_MONTHS)

# These two measures use shortened names in their mean feature columns.
_SHORT_NAMES = {
    "refunded_item_ratio": "refund_ratio",
    "picking_time_per_item_minutes": "picking_time_per_item",
}

ORDER_COUNT = Count("num_orders")
FRAUD_CASE_COUNT = Count("num_fraud_cases", IS_FRAUD_CASE)
MEAN_FEATURES = tuple(
    Mean(f"avg_{_SHORT_NAMES.get(measure, measure)}", measure)
    for measure in MEASURE_COLUMNS
)
CASE_COUNTS = (
    *(
        Count(f"num_{name}_cases", f"{FRAUD_VECTOR} = '{name}'")
        for name in FRAUD_CLASSES
    ),
    FRAUD_CASE_COUNT,
)
FEATURES = (ORDER_COUNT, *MEAN_FEATURES, *CASE_COUNTS)
FEATURE_COLUMNS = get_feature_names(LOOKBACKS, FEATURES)

# History is keyed by delivery, shopper and creation time; a handed-over delivery has multiple keys.
HISTORY_KEY = (DELIVERY_ID, SHOPPER_ID, CREATED_AT)
HISTORY_INPUT_COLUMNS = (*HISTORY_KEY, FRAUD_VECTOR, *MEASURE_COLUMNS)


def read_history_base(
    spark: SparkSession, source: Source, *extra_required_columns: str
) -> DataFrame:
    """The labelled deliveries that make up history: all rows with a delivery id, repeats and extra columns kept."""
    return open_table(
        spark, source, "history_base", (*HISTORY_INPUT_COLUMNS, *extra_required_columns)
    ).filter(f"{DELIVERY_ID} IS NOT NULL")


def drop_null_keys(base: DataFrame) -> DataFrame:
    """Drop rows with a null delivery id, shopper id or creation time."""
    return base.filter(" AND ".join(f"{column} IS NOT NULL" for column in HISTORY_KEY))


def compute_shopper_history(
    base: DataFrame,
    anchors: DataFrame | Sequence[str] = HISTORY_KEY,
    lookbacks: Sequence[Lookback] = LOOKBACKS,
    features: Sequence[Feature] = FEATURES,
    *,
    multiply_counts: bool = False,
) -> DataFrame:
    """Compute shopper history features from ``base`` for each distinct anchor, as of the anchor's creation time.

    The anchors default to the history keys in ``base``.
    """
    options = {
        "lookbacks": lookbacks,
        "features": features,
        "multiply_counts": multiply_counts,
    }
    return lookback_features(base, anchors, key=SHOPPER_ID, time=CREATED_AT, **options)


def build_history_features(
    base: DataFrame,
    rows: DataFrame | None = None,
    lookbacks: Sequence[Lookback] = LOOKBACKS,
    features: Sequence[Feature] = FEATURES,
) -> DataFrame:
    """Add the history features to each base row with a delivery id and deduplicate the result.

    The history table differs from :func:`history_features_per_key` in two ways. Counts are multiplied by the number
    of base rows that share the history key, and each row is joined to the features of every key of its delivery,
    including other shoppers' keys.

    ``rows`` restricts the output to a subset of the base rows without changing their feature values.
    """
    base = base.filter(F.isnotnull(DELIVERY_ID))
    if rows is None:
        rows, anchors = base, HISTORY_KEY
    else:
        anchors = materialize(semi_join(base.select(*HISTORY_KEY), rows, [DELIVERY_ID]))
    return join_history_features(
        rows,
        anchors,
        lambda: compute_shopper_history(
            base, anchors, lookbacks, features, multiply_counts=True
        ),
    )


def join_history_features(
    rows: DataFrame,
    anchors: DataFrame | Sequence[str],
    compute_key_features: Callable[[], DataFrame],
) -> DataFrame:
    """Join each distinct row to the features of all ``anchors`` of its delivery and deduplicate the result.

    ``compute_key_features`` returns the history key and features of each anchor. It runs concurrently with
    hot key detection for the join.
    """
    hot_keys, key_features = run_concurrently(
        rows.sparkSession,
        lambda: HotKeys.among(DELIVERY_ID, rows=rows, keys=anchors),
        compute_key_features,
    )
    joined = hot_keys.join_distinct(
        {"keys": key_features.drop(SHOPPER_ID, CREATED_AT), "rows": rows}
    )
    return joined.selectExpr(
        *map(quoted, [*rows.columns, *key_features.drop(*HISTORY_KEY).columns])
    )


def unpivot_by_lookback(
    df: DataFrame, id_columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot each row's 115 features into five rows of 23, keeping ``id_columns`` (by default all other columns)."""
    id_columns = id_columns or [
        column for column in df.columns if column not in FEATURE_COLUMNS
    ]
    return unpivot_lookbacks(df, id_columns, LOOKBACKS, FEATURES)


def get_paid_delivery_keys(payments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the history keys for each known delivery and each shopper who paid for it."""
    payers = (
        payments.select(DELIVERY_ID, SHOPPER_ID)
        .filter(f"{SHOPPER_ID} IS NOT NULL")
        .distinct()
    )
    return lookup_join(
        payers,
        deliveries.select(DELIVERY_ID, CREATED_AT).distinct(),
        DELIVERY_ID,
        "inner",
    )


def history_features_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Compute history features with unmultiplied counts, one row per delivery, shopper, creation time and lookback."""
    base = read_history_base(spark, source)
    return unpivot_by_lookback(compute_shopper_history(base))


def new_delivery_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the paying shopper's history features, as of creation time, for deliveries not yet in the history."""
    tables = read_tables(spark, source, "payments", "deliveries")
    anchors = materialize(
        get_paid_delivery_keys(tables["payments"], tables["deliveries"])
    )
    return unpivot_by_lookback(
        compute_shopper_history(read_history_base(spark, source), anchors)
    )
