"""Jobs that train the seven-class fraud model and score deliveries with it."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import DEFAULT_RUN_DATE, DELIVERY_ID
from tillwatch.functions.columns import named
from tillwatch.models import classifier
from tillwatch.models.classifier import (
    DEFAULT_SPLIT_DATE,
    MAX_ITERATIONS,
    PROBABILITIES,
    created_before,
)
from tillwatch.plans.training import (
    TRAINING_SOURCES,
    build_scoring_table,
    build_training_table,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import materialize, new_checkpoint_path, scratch_scope
from tillwatch.sources.store import write_table
from tillwatch.sources.tables import Source, read_tables


def fraud_class_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    split_date: date = DEFAULT_SPLIT_DATE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train the classifier on deliveries before ``split_date``, save it, and return predictions for the rest.

    The model is saved as the latest version in the ``target`` folder, for use by :func:`score_unlabelled_deliveries`.
    Training runs until the loss converges, and warns if it has not converged within ``max_iterations``.
    """
    model_folder = target or new_checkpoint_path(spark, "class-model")
    with scratch_scope(spark):
        df = materialize(
            build_training_table(
                read_tables(spark, source, *TRAINING_SOURCES), run_date
            )
        )
        classifier.save(
            spark,
            classifier.train(df.filter(created_before(split_date)), max_iterations),
            model_folder,
        )
        predictions = classifier.predict(
            classifier.load(spark, model_folder), df.filter(~created_before(split_date))
        )
        return write_table(
            predictions, None, f"Classes predicted by the model at {model_folder}."
        )


def score_unlabelled_deliveries(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    model_folder: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    min_probability: float = 0.25,
) -> DataFrame:
    """Score the unlabelled deliveries with the stored class model, and store the likely fraud as a review queue.

    Without a ``model_folder``, a model is first trained on all labelled deliveries and stored in a new one.
    """
    tables = read_tables(spark, source, *TRAINING_SOURCES)
    non_fraud_col, *fraud_cols = PROBABILITIES
    score_cols = named(
        fraud_probability=1 - F.col(non_fraud_col),
        suspected_class=classifier.argmax_class(fraud_cols),
    )
    with scratch_scope(spark):
        # Build the scoring table concurrently, since training leaves most cores idle while it fits on samples.
        folder, unlabelled_df = run_concurrently(
            spark,
            lambda: model_folder or _train_on_all_data(spark, tables, run_date),
            lambda: materialize(build_scoring_table(tables, run_date)),
        )
        description = f"Unlabelled deliveries as of {run_date} that the model at {folder} suspects of fraud."
        scores = classifier.predict(classifier.load(spark, folder), unlabelled_df)
        queue = scores.select(DELIVERY_ID, *score_cols, *fraud_cols).filter(
            F.col("fraud_probability") >= min_probability
        )
        return write_table(queue, target, description, table_name)


def _train_on_all_data(
    spark: SparkSession, tables: Mapping[str, DataFrame], run_date: date
) -> str:
    folder = new_checkpoint_path(spark, "class-model")
    with scratch_scope(spark):
        classifier.save(
            spark,
            classifier.train(materialize(build_training_table(tables, run_date))),
            folder,
        )
    return folder
