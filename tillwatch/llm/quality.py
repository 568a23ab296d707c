"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and the other its page metadata. Both start from the same labels. In each
round, both score every unlabelled document, and each one's high-confidence predictions become pseudo-labels for the
other. Both are calibrated on held-out labels so that their odds can be multiplied into a single score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import (
    make_arrow_udf,
    deterministic_sample,
    sanitize_text,
    with_derived_columns,
)
from tillwatch.llm.views import ViewClassifier, content_view, metadata_view, probability
from tillwatch.sources.scratch import materialize, scratch_scope

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_SCORES = ("content_score", "metadata_score", "score")
_SCORES_TYPE = ", ".join(f"{name} double" for name in _SCORES)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. The limits bound the training set size regardless of corpus size.

    Up to ``max_labelled`` labelled texts are used, with a ``held_out`` fraction reserved for calibration. Each of the
    ``rounds`` adds up to ``pseudo_labels_per_round`` pseudo-labels, sampled uniformly from the predictions that either
    view makes with a probability of at least ``confidence``.
    """

    metadata_columns: Sequence[str] = ("source", "lang")
    max_labelled: int = 12_000
    held_out: float = 0.2
    rounds: int = 2
    pseudo_labels_per_round: int = 2_000
    confidence: float = 0.98


@dataclass(frozen=True)
class QualityModel:
    """The two calibrated view classifiers, the prior log odds of a good document, and training label counts."""

    content: ViewClassifier
    metadata: ViewClassifier
    prior_log_odds: float
    metadata_columns: Sequence[str]
    n_labels: int
    n_pseudo_labels: int

    def score_views(self, contents: pa.Array, metadata: pa.Array) -> pa.Array:
        view_log_odds = self.content.log_odds(contents), self.metadata.log_odds(
            metadata
        )
        scores = (
            probability(log_odds)
            for log_odds in (*view_log_odds, sum(view_log_odds) - self.prior_log_odds)
        )
        return pa.StructArray.from_arrays(list(scores), _SCORES)

    def score_texts(self, texts: pa.Array, hashed_columns: pa.Array) -> pa.Array:
        return self.score_views(
            content_view(texts), metadata_view(texts, hashed_columns)
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on ``docs``, given ``labels`` with the id and a boolean ``good`` for a subset of them.

    Duplicate texts count as one example, which is good only if all its labels are true. Null labels and labels for
    unknown documents are ignored. With no labels, the model scores every document 0.5.
    """
    spark = docs.sparkSession
    text = sanitize_text(text_column)
    views = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("example"),
        make_arrow_udf(spark, content_view, "array<int>")(text).alias("content"),
        make_arrow_udf(spark, metadata_view, "array<int>")(
            text, _hash_columns(config.metadata_columns)
        ).alias("metadata"),
    )
    doc_labels = (
        labels.filter(F.isnotnull("good"))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.min("good").alias("good"))
    )
    with scratch_scope(spark):
        return _train_in_rounds(materialize(views), doc_labels, config)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add per-view and combined quality probabilities, and flag rows whose combined score is at least ``threshold``.

    The new columns are ``content_score``, ``metadata_score``, ``score`` and ``keep``. A null text is scored as an
    empty string, and null metadata is treated as an ordinary value. Does not shuffle.
    """
    score_udf = make_arrow_udf(
        docs.sparkSession, model.score_texts, _SCORES_TYPE
    ).asNondeterministic()
    return with_derived_columns(
        docs,
        score_udf(sanitize_text(text_column), _hash_columns(model.metadata_columns)),
        lambda scores: {name: scores[name] for name in _SCORES}
        | {"keep": scores["score"] >= threshold},
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` flags as ``keep``, without adding columns."""
    score_udf = make_arrow_udf(docs.sparkSession, model.score_texts, _SCORES_TYPE)
    return docs.filter(
        score_udf(sanitize_text(text_column), _hash_columns(model.metadata_columns))[
            "score"
        ]
        >= threshold
    )


def _hash_columns(columns: Sequence[str]) -> Column:
    return F.array(*(F.hash(F.lit(column), column) for column in columns)).cast(
        "array<int>"
    )


def _train_in_rounds(
    views: DataFrame, doc_labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    labelled = materialize(
        views.join(doc_labels, "id").groupBy("example").agg(F.min("good").alias("good"))
    )
    is_held_out = F.pmod("example", F.lit(1000)) < 1000 * config.held_out
    target_views = F.when(is_held_out, F.array()).otherwise(F.lit(list(_OTHER_VIEW)))
    sample = deterministic_sample(labelled, F.col("example"), config.max_labelled)
    examples = _collect_with_views(sample.withColumn("pupils", target_views), views)
    n_labels = len(examples)
    labelled_keys = labelled.select("example")
    model = _fit_view_classifiers(examples, n_labels, config)
    for _ in range(config.rounds):
        candidates = materialize(
            _select_pseudo_labels(views, model, config.confidence).join(
                labelled_keys, "example", "left_anti"
            )
        )
        pseudo_labels = deterministic_sample(
            candidates, F.struct("example", "good"), config.pseudo_labels_per_round
        )
        examples = pa.concat_tables(
            [examples, _collect_with_views(pseudo_labels, views)],
            promote_options="permissive",
        )
        labelled_keys = labelled_keys.union(pseudo_labels.select("example"))
        model = _fit_view_classifiers(examples, n_labels, config)
    return model


def _select_pseudo_labels(
    views: DataFrame, model: QualityModel, confidence: float
) -> DataFrame:
    """Return each ``example`` with a confident prediction from some view and no conflicting confident prediction.

    ``pupils`` lists the views to train on the pseudo-label.
    """
    score_udf = make_arrow_udf(
        views.sparkSession, model.score_views, _SCORES_TYPE
    ).asNondeterministic()
    scored = views.select("example", score_udf("content", "metadata").alias("scores"))
    predictions = [
        F.struct(
            F.lit(target_view).alias("pupil"),
            F.col(f"scores.{source_view}_score").alias("score"),
        )
        for source_view, target_view in _OTHER_VIEW.items()
    ]
    is_good = F.col("score") > 0.5
    return (
        scored.select("example", F.inline(F.array(*predictions)))
        .filter(F.greatest("score", 1 - F.col("score")) >= confidence)
        .groupBy("example")
        .agg(
            F.min(is_good).alias("good"),
            F.collect_set("pupil").alias("pupils"),
            F.max(is_good).alias("any_good"),
        )
        .filter(F.col("good") == F.col("any_good"))
        .drop("any_good")
    )


def _collect_with_views(sample: DataFrame, views: DataFrame) -> pa.Table:
    """Collect a bounded sample's ``good`` and ``pupils``, joined to the views of one document per ``example``."""
    representative = F.min(F.struct("metadata", "content")).alias("views")
    rows = (
        views.join(F.broadcast(sample), "example")
        .groupBy("example", "good", "pupils")
        .agg(representative)
    )
    return (
        rows.select("example", "good", "pupils", "views.*").toArrow().sort_by("example")
    )


def _fit_view_classifiers(
    examples: pa.Table, n_labels: int, config: CoTrainingConfig
) -> QualityModel:
    """Fit each view on the examples that list it in ``pupils``, and calibrate it on the held-out ones, which list none."""

    def get_features_and_labels(
        rows: pa.Table, view: str
    ) -> tuple[pa.Array, np.ndarray]:
        return rows[view].combine_chunks(), rows["good"].to_numpy().astype(bool)

    held_out = examples.filter(pc.equal(pc.list_value_length(examples["pupils"]), 0))
    classifiers = []
    for view in _OTHER_VIEW:
        train_set = examples.filter(
            pa.array(
                [view in targets for targets in examples["pupils"].to_pylist()],
                pa.bool_(),
            )
        )
        fitted = ViewClassifier.fit(*get_features_and_labels(train_set, view))
        classifiers.append(fitted.calibrated(*get_features_and_labels(held_out, view)))
    n_good = sum(examples["good"][:n_labels].to_pylist())
    prior_log_odds = math.log((n_good + 1) / (n_labels - n_good + 1))
    return QualityModel(
        *classifiers,
        prior_log_odds,
        config.metadata_columns,
        n_labels,
        len(examples) - n_labels,
    )
