"""Fraud probability from the shopper history available at delivery creation time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    IS_FRAUD_CASE,
    LABELLED_AT,
    SHOPPER_ID,
)
from tillwatch.history.fraud import with_label_available_time
from tillwatch.history.shopper import (
    HISTORY_KEY,
    LOOKBACKS,
    read_history_base,
    drop_null_keys,
)
from tillwatch.models.classifier import (
    DEFAULT_SPLIT_DATE,
    MAX_ITERATIONS,
    created_before,
    fit_until_converged,
)
from tillwatch.operators.aggregates import Count
from tillwatch.operators.visibility import count_visible_events
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source

# Pseudo-counts for additive smoothing, which shrink short histories towards the 10% base fraud rate.
PRIOR_FRAUD, PRIOR_HONEST = 0.5, 4.5


def fraud_risk_from_history(
    spark: SparkSession,
    source: Source,
    *,
    split_date: date = DEFAULT_SPLIT_DATE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the fraud probability of each delivery on or after ``split_date``, training on earlier deliveries.

    The features are the shopper's smoothed log-odds of fraud and log delivery count, per lookback. They are
    point-in-time correct: only deliveries already labelled when the scored delivery was created are counted.
    """
    base_df = drop_null_keys(read_history_base(spark, source, LABELLED_AT))
    examples = materialize(
        count_visible_events(
            with_label_available_time(base_df.filter(F.isnotnull(FRAUD_VECTOR))),
            base_df.groupBy(*HISTORY_KEY).agg(
                F.expr(f"DOUBLE(bool_or({IS_FRAUD_CASE})) AS label")
            ),
            key=SHOPPER_ID,
            time=CREATED_AT,
            since="since",
            lookbacks=LOOKBACKS,
            counts=[
                Count("fraud", IS_FRAUD_CASE),
                Count("honest", f"NOT {IS_FRAUD_CASE}"),
            ],
        )
    ).withColumn("features", _build_history_vector())
    train_df = examples.filter(created_before(split_date) & F.isnotnull("label"))
    if train_df.isEmpty():
        raise ValueError(
            f"there are no labelled deliveries before {split_date} to learn from"
        )
    model = fit_until_converged(
        LogisticRegression(regParam=0.005), train_df, max_iterations
    )
    scored_df = model.transform(examples.filter(~created_before(split_date)))
    return scored_df.select(
        *HISTORY_KEY, (1 - vector_to_array("probability")[0]).alias("fraud_probability")
    )


def _build_history_vector() -> Column:
    features = []
    for lookback in LOOKBACKS:
        num_fraud = F.col(f"fraud_{lookback.name}")
        num_non_fraud = F.col(f"honest_{lookback.name}")
        features += [
            F.ln((num_fraud + PRIOR_FRAUD) / (num_non_fraud + PRIOR_HONEST)),
            F.log1p(num_fraud + num_non_fraud),
        ]
    return array_to_vector(F.array(*features))
