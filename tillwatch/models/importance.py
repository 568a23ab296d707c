"""Ablation-based importance of the delivery and history features in a trained model."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.domain import DEFAULT_RUN_DATE
from tillwatch.history.fraud import build_known_label_features
from tillwatch.history.shopper import FEATURES, LOOKBACKS, build_history_features
from tillwatch.models import classifier
from tillwatch.models.classifier import (
    DEFAULT_SPLIT_DATE,
    MAX_ITERATIONS,
    created_before,
    with_label,
)
from tillwatch.models.newton import sum_over_batches
from tillwatch.operators.lookback import get_feature_names
from tillwatch.plans.training import TRAINING_SOURCES, build_training_table
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.tables import Source, read_tables


def fraud_feature_importance(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    split_date: date = DEFAULT_SPLIT_DATE,
    known_labels: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Rank the features of the 194-column table, and its five lookback groups, by importance to the classifier.

    The model is trained on deliveries before ``split_date``. ``importance`` is the increase in log loss on the rest
    when a feature, or every feature of a lookback, is replaced by its mean. A value near or below 0 means the model
    gains nothing from it. ``kind`` is ``feature`` or ``lookback``, and ``place`` is the rank within that kind.

    With ``known_labels``, the table matches :func:`history_table_known_labels`. Otherwise its fraud counts leak labels
    assigned after the delivery was created, which inflates the importance of the short lookbacks.
    """
    add_history = build_known_label_features if known_labels else build_history_features
    lookback_groups = {
        lookback.name: get_feature_names([lookback], FEATURES) for lookback in LOOKBACKS
    }
    with scratch_scope(spark):
        training_df = materialize(
            build_training_table(
                read_tables(spark, source, *TRAINING_SOURCES), run_date
            )
        )
        df = materialize(add_history(training_df))
        model = classifier.train(df.filter(created_before(split_date)), max_iterations)
        feature_groups = {
            column: [column] for column in classifier.get_input_columns(model)
        }
        importance_df = compute_ablation_importance(
            model,
            with_label(df.filter(~created_before(split_date))),
            feature_groups | lookback_groups,
        )
        # Collect the small result (one row per feature or lookback) so it stays valid after scratch table cleanup.
        importance_df = spark.createDataFrame(importance_df.toArrow())
    kind = F.when(F.col("name").isin(*lookback_groups), "lookback").otherwise("feature")
    return importance_df.select(
        kind.alias("kind"),
        F.row_number()
        .over(Window.partitionBy(kind).orderBy(F.desc("importance"), "name"))
        .alias("place"),
        "name",
        F.regexp_substr("name", F.lit(f"({'|'.join(lookback_groups)})$")).alias(
            "lookback"
        ),
        "importance",
    )


def compute_ablation_importance(
    model: PipelineModel, examples: DataFrame, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each column group's ``name`` and the mean log loss increase when its columns are set to their means.

    The model is linear, so a group's contribution can be subtracted from the logits and one pass covers all groups.
    """
    *_, assembler, slicer, regression = model.stages
    input_cols, encode = classifier.build_batch_encoding(assembler, slicer)
    examples = examples.filter(F.col("label") < regression.numClasses).select(
        "label", *input_cols
    )
    if not (count := examples.count()):
        raise ValueError("there are no labelled deliveries to measure importance on")
    weights = regression.coefficientMatrix.toArray().T
    intercepts = regression.interceptVector.toArray()
    means = sum_over_batches(examples, lambda batch: encode(batch).sum(axis=1)) / count
    encoded_cols = classifier.get_encoded_columns(model)
    group_indices = {
        name: np.flatnonzero(np.isin(encoded_cols, group_cols))
        for name, group_cols in groups.items()
    }

    def compute_loss_increases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def sum_log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
            logits = logits - logits.max(axis=0)
            return (
                np.log(np.exp(logits).sum(axis=0))
                - logits[labels, np.arange(len(labels))]
            ).sum()

        for batch in batches:
            labels, features = batch["label"].to_numpy(), encode(batch)
            logits, centered = (
                weights.T @ features + intercepts[:, None],
                features - means[:, None],
            )
            baseline_loss = sum_log_loss(logits, labels)
            # Skip groups whose weights are all zero, which is common with elastic net regularization.
            increases = [
                (
                    sum_log_loss(logits - weights[idx].T @ centered[idx], labels)
                    - baseline_loss
                    if weights[idx].any()
                    else 0.0
                )
                for idx in group_indices.values()
            ]
            yield pa.record_batch(
                {
                    "name": list(group_indices),
                    "rise": increases,
                    "examples": [len(labels)] * len(increases),
                }
            )

    return (
        examples.mapInArrow(
            compute_loss_increases, "name string, rise double, examples long"
        )
        .groupBy("name")
        .agg((F.sum("rise") / F.sum("examples")).alias("importance"))
    )
