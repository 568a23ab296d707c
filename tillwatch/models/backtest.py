"""Backtest the fraud classifier with monthly retraining to estimate how it would have performed in production."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DEFAULT_RUN_DATE,
    DELIVERY_ID,
    LABELLED_AT,
)
from tillwatch.functions.columns import named
from tillwatch.functions.ratios import safe_ratio
from tillwatch.functions.times import start_of_day, month_start, pacific_to_utc
from tillwatch.history.fraud import build_known_label_features
from tillwatch.models import classifier
from tillwatch.models.classifier import (
    CLASSES,
    MAX_ITERATIONS,
    PROBABILITIES,
    created_before,
)
from tillwatch.operators.running import RunningTotal, running_totals
from tillwatch.plans.training import TRAINING_SOURCES, build_training_table
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.store import write_table
from tillwatch.sources.tables import Source, read_tables

DEFAULT_TEST_MONTHS = tuple(date(2025, month, 1) for month in range(3, 9))

_GROUP_KEYS = ("test_month", "actual_class")


def fraud_model_backtest(
    spark: SparkSession,
    source: Source,
    predictions_target: str | None = None,
    report_target: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    test_months: Sequence[date] = DEFAULT_TEST_MONTHS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Score each test month with a model trained only on labels available before it, and evaluate every class.

    Uses the same features as :func:`history_table_known_labels`. Only deliveries whose labels agree on one class are
    scored. Writes the predictions and a report of precision, recall and ROC AUC per month and class. Returns each
    prediction with the three metrics for its actual class.
    """
    if not test_months or any(month.day != 1 for month in test_months):
        raise ValueError("give each test month as its first day")
    tables = read_tables(spark, source, *TRAINING_SOURCES)
    with scratch_scope(spark):
        features_df = build_known_label_features(
            materialize(build_training_table(tables, run_date))
        )
        examples = materialize(features_df.filter(F.isnotnull(FRAUD_VECTOR)))
        train_filters = {
            month: _is_labelled_before(month) for month in sorted(set(test_months))
        }
        train_sizes = dict(
            zip(
                train_filters,
                examples.agg(*map(F.count_if, train_filters.values())).first(),
            )
        )
        nonempty_filters = {
            month: condition
            for month, condition in train_filters.items()
            if train_sizes[month]
        }
        models = dict(
            zip(
                nonempty_filters,
                classifier.train_per_subset(
                    examples, list(nonempty_filters.values()), max_iterations
                ),
            )
        )
        tasks = (
            partial(
                _predict_month, examples, month, models.get(month), train_sizes[month]
            )
            for month in train_filters
        )
        scored_df = reduce(DataFrame.union, run_concurrently(spark, *tasks))
        predictions = write_table(
            scored_df, predictions_target, "Classes predicted by each month's model."
        )
        report = write_table(
            build_classification_report(predictions),
            report_target,
            "Precision, recall and AUC by month and class.",
        )
    # The report is small enough to broadcast: one row per test month and class.
    joined_df = predictions.join(F.broadcast(report), list(_GROUP_KEYS))
    return joined_df.select(*predictions.columns, *report.drop(*_GROUP_KEYS).columns)


def build_classification_report(predictions: DataFrame) -> DataFrame:
    """Compute one-vs-rest precision, recall and exact ROC AUC per test month and class.

    AUC is the fraction of (positive, negative) delivery pairs in which the positive has the higher probability, with
    ties counting as half. A metric is null when its denominator is zero.
    """
    class_scores = [
        F.struct(*named(name=F.lit(name), chance=column))
        for name, column in zip(CLASSES, PROBABILITIES)
    ]
    is_actual = F.col("actual_class") == F.col("name")
    is_predicted = F.col("predicted_class") == F.col("name")
    conditions = {
        "inside": is_actual,
        "outside": ~is_actual,
        "predicted": is_predicted,
        "correct": is_actual & is_predicted,
    }
    histogram = materialize(
        predictions.select("*", F.inline(F.array(*class_scores)))
        .groupBy("test_month", "name", "chance")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumnRenamed("name", "actual_class")
    )
    negatives = histogram.select(
        *_GROUP_KEYS, "chance", F.col("outside").alias("rivals")
    )
    ranked = running_totals(
        negatives,
        histogram,
        _GROUP_KEYS,
        "chance",
        [RunningTotal("beaten_or_tied", "sum", "rivals")],
    )
    u_statistic = F.sum(
        F.col("inside") * (F.col("beaten_or_tied") - F.col("outside") / 2)
    )
    metrics = named(
        class_precision=safe_ratio(F.sum("correct"), F.sum("predicted")),
        class_recall=safe_ratio(F.sum("correct"), F.sum("inside")),
        class_auc=safe_ratio(
            u_statistic, F.sum("inside").cast("double") * F.sum("outside")
        ),
    )
    return ranked.groupBy(*_GROUP_KEYS).agg(*metrics)


def _is_labelled_before(month: date) -> Column:
    return created_before(month) & (pacific_to_utc(LABELLED_AT) < start_of_day(month))


def _predict_month(
    examples: DataFrame, month: date, model: PipelineModel | None, num_known: int
) -> DataFrame:
    """Score one test month, using uniform probabilities if there was no training data and therefore no model."""
    test_df = examples.filter(month_start(CREATED_AT) == month)
    labels_df = test_df.groupBy(DELIVERY_ID).agg(
        F.when(F.min(FRAUD_VECTOR) == F.max(FRAUD_VECTOR), F.min(FRAUD_VECTOR)).alias(
            "actual_class"
        )
    )
    if model:
        scored_df = labels_df.join(classifier.predict(model, test_df), DELIVERY_ID)
    else:
        uniform_probs = dict.fromkeys(PROBABILITIES, F.lit(1 / len(CLASSES)))
        scored_df = labels_df.withColumns(
            {"predicted_class": F.lit(CLASSES[0]), **uniform_probs}
        )
    metadata_cols = named(
        test_month=F.lit(month), num_training_rows=F.lit(num_known).cast("long")
    )
    return scored_df.dropna(subset="actual_class").select(
        DELIVERY_ID, *metadata_cols, *scored_df.drop(DELIVERY_ID).columns
    )
