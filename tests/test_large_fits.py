"""Tests for fits that warm-start on a sample and converge on all rows, against MLlib's full fit. All data is synthetic."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import at, make_source
from tillwatch.domain import FRAUD_VECTOR, CREATED_AT, DELIVERY_ID, NON_FRAUD
from tillwatch.models import classifier, newton
from tillwatch.models.classifier import PROBABILITIES
from tillwatch.models.fraud_class import score_unlabelled_deliveries
from tillwatch.sources.scratch import materialize


@pytest.fixture(scope="module")
def table(spark):
    features_df = spark.range(4000, numPartitions=2).selectExpr(
        f"id AS {DELIVERY_ID}",
        "randn(1) * 3 AS telling",
        "IF(id % 7 = 0, NULL, INT(randn(2) * 5)) AS noise",
        "IF(id < 1000, 2, 0.1D) AS later_constant",
        "IF(id % 5 = 0, NULL, concat('kind ', id % 6)) AS kind",
        "randn(3) AS luck",
    )
    common_classes_sql = "WHEN telling + luck > 3 THEN 'overspend' WHEN kind = 'kind 1' AND luck < 0 THEN 'time_and_distance'"
    rare_class_sql = f"WHEN {DELIVERY_ID} IN (10, 11) THEN 'oos'"
    return materialize(
        features_df.selectExpr(
            "*",
            f"CASE {rare_class_sql} {common_classes_sql} ELSE '{NON_FRAUD}' END AS {FRAUD_VECTOR}",
        ).drop("luck")
    )


def patch_large_fit_thresholds(start_rows: int = 300, curvature_rows: int = 2000):
    return patch.multiple(
        classifier,
        MOST_DIRECT_ROWS=500,
        START_ROWS=start_rows,
        CURVATURE_ROWS=curvature_rows,
    )


def chances(model, df) -> np.ndarray:
    return (
        classifier.predict(model, df)
        .toPandas()
        .sort_values(DELIVERY_ID)[list(PROBABILITIES)]
        .to_numpy()
    )


def reference_probabilities(df, subset_filter) -> np.ndarray:
    with patch.object(classifier, "TOLERANCE", 1e-7):
        return chances(classifier.train(df.where(subset_filter)), df)


def test_subset_fits_share_passes_and_each_converges_to_its_optimum(table):
    subset_filters = [
        F.col(DELIVERY_ID) >= 1000,
        F.col("noise") != 0,
        F.col(DELIVERY_ID) < 400,
    ]
    with patch_large_fit_thresholds(), patch.object(
        newton, "_slopes", wraps=newton._slopes
    ) as gradient_spy:
        *large_models, small_model = classifier.train_per_subset(table, subset_filters)
    assert 0 < gradient_spy.call_count <= 15
    for model, subset_filter in zip(large_models, subset_filters):
        np.testing.assert_allclose(
            chances(model, table),
            reference_probabilities(table, subset_filter),
            atol=5e-3,
        )
    np.testing.assert_allclose(
        chances(small_model, table),
        chances(classifier.train(table.where(subset_filters[2])), table),
    )


def test_fit_converges_despite_unrepresentative_samples(table):
    subset_filter = F.col(DELIVERY_ID) >= 1000
    with patch_large_fit_thresholds(start_rows=40, curvature_rows=40):
        model = classifier.train(table.where(subset_filter))
    np.testing.assert_allclose(
        chances(model, table), reference_probabilities(table, subset_filter), atol=5e-3
    )


def test_unconverged_fit_warns_and_batch_encoding_matches_pipeline_stages(table):
    with patch_large_fit_thresholds(), pytest.warns(
        RuntimeWarning, match="had not settled after 1"
    ):
        model = classifier.train(table, max_iterations=1)
    input_cols, encode = classifier.build_batch_encoding(*model.stages[-3:-1])
    expected = [
        row.features.toArray()
        for row in PipelineModel(model.stages[:-1]).transform(table).collect()
    ]
    actual = np.hstack(
        [encode(batch) for batch in table.select(*input_cols).toArrow().to_batches()]
    )
    np.testing.assert_allclose(actual.T, expected, atol=1e-12)


def test_review_queue_is_scored_by_persisted_model_trained_in_few_passes(spark):
    delivery_ids = range(1200)
    delivery_fields = {"whitelabel_id": 1, CREATED_AT: at("2025-01-01")}
    labels = [{"is_fraud": 1, FRAUD_VECTOR: "overspend"}] + [
        {"is_fraud": 0, FRAUD_VECTOR: NON_FRAUD}
    ] * 3
    tables = make_source(
        spark,
        deliveries=[
            {DELIVERY_ID: i, "tip_amt": i % 3 + 20 * (i % 4 == 0), **delivery_fields}
            for i in delivery_ids
        ],
        fraud_labels=[
            {DELIVERY_ID: i, "data_source": "sizing_hist", **labels[i % 4]}
            for i in delivery_ids[:1000]
        ],
    )
    with patch_large_fit_thresholds(), patch.object(
        newton, "_slopes", wraps=newton._slopes
    ) as gradient_spy:
        review_queue = (
            score_unlabelled_deliveries(spark, tables)
            .select(DELIVERY_ID, "suspected_class")
            .collect()
        )
    assert 0 < gradient_spy.call_count <= 5
    assert dict(review_queue) == dict.fromkeys(delivery_ids[1000::4], "overspend")
