"""Tests for the co-trained quality classifier, evaluated on held-out labels. The junk documents are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import frame
from tillwatch.llm.quality import CoTrainingConfig, co_train, score_quality
from tillwatch.llm.views import ViewClassifier, content_view, metadata_view, probability

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, good boolean"


def document(number: int) -> tuple:
    """Build a document row. Every third is junk, with one of 60 marker words and, below ID 1500, a link-farm source."""
    tokens = words(40 + number % 50, number)
    if number % 3 == 0:
        tokens[5] = (
            "".join(chr(ord("q") + int(digit)) for digit in f"{number // 3 % 60:02d}")
            * 2
        )
    return (
        number,
        " ".join(tokens),
        "farm" if number % 3 == 0 and number < 1500 else f"site{number % 5}",
        "en",
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        *map(document, range(1800)),
        *((*row, None, None) for row in EDGE_CASE_ROWS),
    ]
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows).coalesce(2))


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, True), (700, None), (10**9, False), (1, True)]
    return frame(
        spark,
        LABELS_SCHEMA,
        [(doc_id, doc_id % 3 > 0) for doc_id in range(180)] + edge_cases,
    )


def test_co_training_improves_content_view_when_labels_are_scarce(docs, labels):
    def accuracy(
        rows: list[dict], score_col: str, doc_ids: range = range(1500, 1800)
    ) -> float:
        return np.mean(
            [
                (row[score_col] >= 0.5) == (row["doc_id"] % 3 > 0)
                for row in rows
                if row["doc_id"] in doc_ids
            ]
        )

    baseline_rows = collect_rows(
        score_quality(docs, co_train(docs, labels, CoTrainingConfig(rounds=0)))
    )
    model = co_train(docs, labels)
    co_trained_rows = collect_rows(score_quality(docs, model))
    assert model.n_labels == 180 and model.n_pseudo_labels > 500
    assert accuracy(baseline_rows, "content_score") < 0.75
    assert (
        accuracy(co_trained_rows, "content_score") > 0.97
        and accuracy(co_trained_rows, "score", range(180, 1500)) > 0.97
    )
    assert len(co_trained_rows) == 1800 + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row["score"] <= 1 and row["keep"] == (row["score"] >= 0.5)
        for row in co_trained_rows
    )
    unlabelled_scores = [
        row["score"] for row in co_trained_rows if row["doc_id"] in range(180, 1500)
    ]
    assert np.mean(unlabelled_scores) == pytest.approx(2 / 3, abs=0.05)
    assert len({row["score"] for row in co_trained_rows if not row["text"]}) == 1


def test_view_scores_match_reference_co_training_loop(spark, docs):
    docs = docs.filter("doc_id BETWEEN 0 AND 899")
    table = docs.selectExpr(
        "doc_id", "text", "xxhash64(text) AS hash", "array(hash('source', source)) site"
    ).toArrow()
    doc_ids = table["doc_id"].to_numpy()
    texts = table["text"].combine_chunks()
    views = [content_view(texts), metadata_view(texts, table["site"].combine_chunks())]
    is_good, is_labelled = doc_ids % 3 > 0, doc_ids < 180
    calibration_mask = is_labelled & (table["hash"].to_numpy() % 1000 < 200)
    train_masks = [is_labelled & ~calibration_mask] * 2
    for _ in range(3):
        classifiers = [
            ViewClassifier.fit(view.filter(mask), is_good[mask])
            for view, mask in zip(views, train_masks)
        ]
        classifiers = [
            clf.calibrated(view.filter(calibration_mask), is_good[calibration_mask])
            for clf, view in zip(classifiers, views)
        ]
        scores = np.array(
            [probability(clf.log_odds(view)) for clf, view in zip(classifiers, views)]
        )
        confident_good, confident_bad = scores >= 0.9, 1 - scores >= 0.9
        newly_labelled = ~is_labelled & (
            confident_good.any(axis=0) != confident_bad.any(axis=0)
        )
        is_good, is_labelled = (
            np.where(newly_labelled, confident_good.any(axis=0), is_good),
            is_labelled | newly_labelled,
        )
        train_masks = [
            mask | newly_labelled & confident
            for mask, confident in zip(
                train_masks, (confident_good | confident_bad)[::-1]
            )
        ]

    labels = frame(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 3 > 0) for doc_id in range(180)]
    )
    model = co_train(docs, labels, CoTrainingConfig(["source"], confidence=0.9))
    actual = model.score_views(*views)
    assert model.n_pseudo_labels > 300
    np.testing.assert_allclose(
        [actual.field("content_score"), actual.field("metadata_score")],
        scores,
        atol=0.01,
    )


def test_training_respects_label_limits_and_is_independent_of_partitioning(
    docs, labels
):
    config = CoTrainingConfig(max_labelled=150, rounds=1, pseudo_labels_per_round=50)
    model, repartitioned_model = (
        co_train(df, labels, config) for df in (docs, docs.repartition(5))
    )
    assert (model.n_labels, model.n_pseudo_labels) == (150, 50)
    np.testing.assert_array_equal(
        model.content.weights, repartitioned_model.content.weights
    )


def test_learns_all_predictive_features_in_large_feature_set():
    features = np.arange(5000, dtype=np.int32).repeat(12)
    views = pa.ListArray.from_arrays(np.arange(len(features) + 1), features)
    is_good = features % 2 == 0
    np.testing.assert_array_equal(
        ViewClassifier.fit(views, is_good).log_odds(views) > 0, is_good
    )


def test_trains_on_and_scores_very_long_texts_without_truncation(spark):
    short_rows = [
        (doc_id, generate_text(30, doc_id) + " numbskull" * (doc_id % 2), None, None)
        for doc_id in range(200)
    ]
    long_text = generate_text(300_000, "long")
    texts = [long_text, f"{long_text} numbskull", "x" * 2_000_000, "a\n" * 1_000_000]
    df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        short_rows + [(200 + i, text, None, None) for i, text in enumerate(texts)],
    ).coalesce(2)
    model = co_train(
        df,
        df.selectExpr("doc_id", "NOT endswith(text, 'numbskull') AS good"),
        CoTrainingConfig(rounds=0),
    )
    scores = dict(score_quality(df, model).select("doc_id", "content_score").collect())
    assert (
        len(scores) == 204
        and all(0 <= score <= 1 for score in scores.values())
        and scores[201] < scores[200]
    )


@pytest.mark.parametrize(
    ("given", "keep"), [([], True), ([1, 2], True), ([1, 2], False)]
)
def test_too_few_labels_yield_constant_prediction(spark, docs, given, keep):
    sample_docs = docs.filter("doc_id < 20")
    single_class_labels = frame(
        spark, LABELS_SCHEMA, [(doc_id, keep) for doc_id in given]
    )
    scored_df = score_quality(
        sample_docs,
        co_train(sample_docs, single_class_labels, CoTrainingConfig(rounds=1)),
    )
    assert {row["keep"] for row in collect_rows(scored_df)} == {keep}


def test_empty_input_returns_no_scores(docs, labels):
    assert score_quality(
        docs.limit(0), co_train(docs.limit(0), labels, CoTrainingConfig(rounds=1))
    ).isEmpty()
