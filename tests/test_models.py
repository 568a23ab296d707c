"""Tests for the models, evaluated on held-out deliveries."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import roc_auc, plan_of, run_sql, make_source
from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DELIVERY_ID,
    NON_FRAUD,
    LABELLED_AT,
)
from tillwatch.features.sql import LABEL_TIME_UTC, LABELLED_DELIVERIES, TRUSTED_VERDICTS
from tillwatch.history.shopper import FEATURE_COLUMNS, HISTORY_KEY, LOOKBACKS
from tillwatch.history.sql import KEY_COLUMNS, KEYED_BASE
from tillwatch.models import classifier
from tillwatch.models.anomaly import delivery_anomaly_scores
from tillwatch.models.backtest import fraud_model_backtest
from tillwatch.models.classifier import CLASSES, PROBABILITIES
from tillwatch.models.fraud_class import fraud_class_model, score_unlabelled_deliveries
from tillwatch.models.history_risk import fraud_risk_from_history
from tillwatch.models.importance import (
    fraud_feature_importance,
    compute_ablation_importance,
)
from tillwatch.plans.sql import STORED_KNOWN_LABEL_HISTORY
from tillwatch.plans.training import TRAINING_SOURCES
from tillwatch.sources.store import VersionedTable
from tillwatch.sources.tables import read_table, read_tables

HOLDOUT_FILTER = f"{CREATED_AT} >= '2025-03-01'"


@pytest.fixture(scope="module")
def later_classes(samples) -> pd.Series:
    """Return the true class of each labelled holdout delivery, or null if it has no class or conflicting ones."""
    true_class_expr = (
        f"if(count(DISTINCT {FRAUD_VECTOR}) = 1, max({FRAUD_VECTOR}), NULL) AS truth"
    )
    table = run_sql(
        f"SELECT {DELIVERY_ID}, {true_class_expr} FROM ({LABELLED_DELIVERIES}) WHERE {HOLDOUT_FILTER} GROUP BY 1",
        samples,
    )
    return table.to_pandas().set_index(DELIVERY_ID)["truth"].sort_index()


@pytest.fixture(scope="module")
def trained(spark, samples, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    model_dir = str(tmp_path_factory.mktemp("model"))
    return (
        model_dir,
        fraud_class_model(spark, samples, model_dir)
        .toPandas()
        .set_index(DELIVERY_ID)
        .sort_index(),
    )


def test_class_model_separates_classes_on_holdout(trained, later_classes):
    _, predictions = trained
    probabilities = predictions[list(PROBABILITIES)]
    assert list(predictions.index) == list(later_classes.index)
    assert (probabilities >= 0).all(axis=None) and np.allclose(
        probabilities.sum(axis=1), 1
    )
    assert list(predictions["predicted_class"]) == [
        CLASSES[index] for index in probabilities.to_numpy().argmax(axis=1)
    ]
    y_true = later_classes.dropna()
    class_scores = probabilities.loc[y_true.index].set_axis(CLASSES, axis=1)
    assert (
        np.mean([roc_auc(y_true == name, class_scores[name]) for name in set(y_true)])
        > 0.8
    )


def test_holdout_labels_do_not_leak_into_predictions(
    spark, samples, trained, later_classes
):
    tables = read_tables(spark, samples, *TRAINING_SOURCES)
    is_holdout = F.col(DELIVERY_ID).isin(later_classes.index.tolist())
    flipped = F.when(is_holdout, 1 - F.col("is_fraud")).otherwise(F.col("is_fraud"))
    rerun_df = fraud_class_model(
        spark,
        tables
        | {"fraud_labels": tables["fraud_labels"].withColumn("is_fraud", flipped)},
    )
    pd.testing.assert_frame_equal(
        rerun_df.toPandas().set_index(DELIVERY_ID).sort_index(), trained[1], atol=1e-6
    )


def test_review_queue_finds_fraud_when_labels_are_withheld(
    spark, samples, trained, later_classes
):
    tables = read_tables(spark, samples, *TRAINING_SOURCES)
    is_holdout = F.col(DELIVERY_ID).isin(later_classes.index.tolist())
    masked_tables = tables | {"fraud_labels": tables["fraud_labels"].where(~is_holdout)}
    queue = (
        score_unlabelled_deliveries(spark, masked_tables, model_folder=trained[0])
        .toPandas()
        .set_index(DELIVERY_ID)
    )
    assert queue.index.is_unique and (queue["fraud_probability"] >= 0.25).all()
    assert set(queue["suspected_class"]) <= set(CLASSES) - {NON_FRAUD}
    is_fraud = later_classes.dropna() != NON_FRAUD
    assert is_fraud[is_fraud.index.isin(queue.index)].mean() > 3 * is_fraud.mean()


def test_model_handles_unseen_classes_and_only_predictive_feature_is_important(spark):
    df = spark.range(600).selectExpr(
        f"id AS {DELIVERY_ID}",
        "IF(id % 4 = 0, 5, 0) + randn(1) AS telling",
        "IF(id % 7 = 0, NULL, randn(2)) AS noise",
        "DOUBLE(NULL) AS empty",
        'IF(id % 5 = 0, NULL, "it\'s text") AS kind',
        f"IF(id % 4 = 0, 'overspend', '{NON_FRAUD}') AS {FRAUD_VECTOR}",
    )
    model = classifier.train(df)
    predictions = classifier.predict(model, df.drop(FRAUD_VECTOR)).toPandas()
    assert (
        (predictions["predicted_class"] == "overspend")
        == (predictions[DELIVERY_ID] % 4 == 0)
    ).mean() > 0.95
    assert np.allclose(predictions[list(PROBABILITIES)].sum(axis=1), 1)
    groups = {name: [name] for name in ("telling", "noise", "empty", "kind")}
    importances = dict(
        compute_ablation_importance(model, classifier.with_label(df), groups).collect()
    )
    assert (
        importances.pop("telling") > 0.3 and max(map(abs, importances.values())) < 0.01
    )


def test_importance_equals_log_loss_increase_and_uses_no_udf(spark):
    df = spark.range(300, numPartitions=2).selectExpr(
        "id % 3 + randn(1) AS telling",
        "DOUBLE(NULL) AS empty",
        "IF(id % 5 = 0, NULL, STRING(id % 6)) AS kind",
        f"IF(id % 3 = 0, 'overspend', '{NON_FRAUD}') AS {FRAUD_VECTOR}",
    )
    model = classifier.train(df)
    labelled_df = classifier.with_label(df)
    groups = {"telling": ["telling"], "empty": ["empty"], "both": ["telling", "kind"]}
    importance_df = compute_ablation_importance(model, labelled_df, groups)
    assert "UDF" not in plan_of(importance_df)

    rows = model.transform(labelled_df).collect()
    regression = model.stages[-1]
    features = np.array([row.features.toArray() for row in rows])

    def log_loss(ablated_cols: list[str]) -> float:
        inputs = np.where(
            np.isin(classifier.get_encoded_columns(model), ablated_cols),
            features.mean(axis=0),
            features,
        )
        exp_logits = np.exp(
            inputs @ regression.coefficientMatrix.toArray().T
            + regression.interceptVector.toArray()
        )
        return -np.mean(
            [
                np.log(scores[row.label] / scores.sum())
                for scores, row in zip(exp_logits, rows)
            ]
        )

    assert dict(importance_df.collect()) == pytest.approx(
        {name: log_loss(cols) - log_loss([]) for name, cols in groups.items()}
    )


def test_model_learns_every_category_and_warns_when_not_converged(spark):
    df = spark.range(2000, numPartitions=1).selectExpr(
        f"id AS {DELIVERY_ID}",
        "concat('kind ', id % 40) AS kind",
        f"IF(id % 2 = 0, 'oos', '{NON_FRAUD}') AS {FRAUD_VECTOR}",
    )
    model = classifier.train(df)
    assert model.stages[-1].summary.totalIterations < classifier.MAX_ITERATIONS
    predictions = classifier.predict(model, df).collect()
    assert all(
        (row.predicted_class == "oos") == (row[DELIVERY_ID] % 2 == 0)
        for row in predictions
    )
    with pytest.warns(RuntimeWarning, match="had not settled after 2"):
        classifier.train(df, max_iterations=2)


def test_backtest_trains_on_point_in_time_labels_and_reports_per_class_metrics(
    spark, samples, later_classes, tmp_path
):
    months = [date(2024, 2, 1), date(2025, 6, 1), date(2025, 8, 1)]
    result = fraud_model_backtest(
        spark, samples, tmp_path / "p", tmp_path / "report", test_months=months
    ).toPandas()
    assert result[DELIVERY_ID].is_unique and np.allclose(
        result[list(PROBABILITIES)].sum(axis=1), 1
    )
    assert VersionedTable(spark, tmp_path / "report").read().count() == result[
        "test_month"
    ].nunique() * len(CLASSES)
    known_at_expr = f"greatest({CREATED_AT}, {LABEL_TIME_UTC}) AS known_at"
    from_clause = f"FROM ({STORED_KNOWN_LABEL_HISTORY}) WHERE {FRAUD_VECTOR} IS NOT NULL AND {LABELLED_AT} IS NOT NULL"
    known_at = run_sql(f"SELECT {known_at_expr} {from_clause}", samples).to_pandas()[
        "known_at"
    ]
    for month, month_rows in result.groupby("test_month"):
        assert set(month_rows["num_training_rows"]) == {
            (known_at < pd.Timestamp(month)).sum()
        }
        for name, class_rows in month_rows.groupby("actual_class"):
            true_positives = (class_rows["predicted_class"] == name).sum()
            num_predicted = (month_rows["predicted_class"] == name).sum()
            probabilities = month_rows[PROBABILITIES[CLASSES.index(name)]]
            auc = (
                roc_auc(month_rows["actual_class"] == name, probabilities)
                if len(class_rows) < len(month_rows)
                else np.nan
            )
            expected = [
                true_positives / num_predicted if num_predicted else np.nan,
                true_positives / len(class_rows),
                auc,
            ]
            np.testing.assert_allclose(
                class_rows[["class_precision", "class_recall", "class_auc"]],
                [expected] * len(class_rows),
            )
    holdout = result[result["test_month"] > months[0]].set_index(DELIVERY_ID)
    assert holdout["actual_class"].to_dict() == later_classes[holdout.index].to_dict()
    assert holdout.groupby("actual_class")["class_auc"].mean().mean() > 0.75


def test_empty_training_set_and_missing_model_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="no labelled deliveries"):
        classifier.train(make_source(spark)["history_base"])
    with pytest.raises(FileNotFoundError):
        classifier.load(spark, str(tmp_path))


def test_importance_ranks_every_history_feature_and_lookback(spark, samples):
    ranking = fraud_feature_importance(spark, samples).toPandas().sort_values("place")
    features = ranking[ranking["kind"] == "feature"]
    lookbacks = ranking[ranking["kind"] == "lookback"]
    assert set(lookbacks["name"]) == {lookback.name for lookback in LOOKBACKS}
    assert set(features.dropna()["name"]) == set(FEATURE_COLUMNS)
    assert not {DELIVERY_ID, FRAUD_VECTOR, LABELLED_AT, "shopper_id", "batch_id"} & set(
        features["name"]
    )
    assert (
        features["importance"].is_monotonic_decreasing
        and features["importance"].iloc[0] > 0.01
    )


def test_history_risk_is_predictive_calibrated_and_does_not_leak_future_labels(
    spark, samples
):
    any_fraud_expr = f"bool_or({FRAUD_VECTOR} <> '{NON_FRAUD}') AS fraud"
    labels = run_sql(
        f"SELECT {KEY_COLUMNS}, {any_fraud_expr} FROM ({KEYED_BASE} AND {HOLDOUT_FILTER}) GROUP BY ALL",
        samples,
    )
    risk_scores = fraud_risk_from_history(spark, samples).toPandas()
    scored = risk_scores.merge(labels.to_pandas(), validate="1:1")
    assert len(risk_scores) == len(scored) == labels.num_rows
    scored = scored.dropna()
    assert roc_auc(scored["fraud"], scored["fraud_probability"]) > 0.7
    assert scored["fraud_probability"].mean() == pytest.approx(
        scored["fraud"].mean(), abs=0.03
    )

    relabelled = F.expr(
        f"IF({HOLDOUT_FILTER} AND {LABELLED_AT} >= '2025-06-01', 'oos', {FRAUD_VECTOR})"
    )
    base_df = read_table(spark, samples, "history_base").withColumn(
        FRAUD_VECTOR, relabelled
    )
    rescored_df = fraud_risk_from_history(spark, {"history_base": base_df})
    joined = risk_scores.merge(
        rescored_df.where(f"{CREATED_AT} < '2025-06-01'").toPandas(),
        on=list(HISTORY_KEY),
    )
    np.testing.assert_allclose(
        joined["fraud_probability_x"], joined["fraud_probability_y"], atol=1e-6
    )


def test_anomaly_scores_predict_fraud(spark, samples):
    labels = run_sql(
        f"SELECT {DELIVERY_ID}, max(is_fraud) AS fraud FROM ({TRUSTED_VERDICTS}) GROUP BY 1",
        samples,
    )
    scored = (
        delivery_anomaly_scores(spark, samples)
        .toPandas()
        .merge(labels.drop_null().to_pandas())
    )
    assert roc_auc(scored["fraud"], scored["anomaly_score"]) > 0.7


def test_anomaly_scores_are_finite_and_depend_only_on_features(spark):
    inliers = [
        {
            DELIVERY_ID: delivery_id,
            "tip_delta": delivery_id % 3,
            "found_item_ratio": 0.9,
        }
        for delivery_id in range(60)
    ]
    edge_cases = [
        {DELIVERY_ID: 100},
        {DELIVERY_ID: 101, "tip_delta": 1e300},
        {DELIVERY_ID: 101, "tip_delta": 1},
        {"tip_delta": 5},
    ]
    result = delivery_anomaly_scores(
        spark, make_source(spark, anomaly_features=inliers + edge_cases + edge_cases)
    ).collect()
    row_counts = {row[0]: row[1] for row in result}
    scores = {row[0]: row[2] for row in result}
    assert row_counts == dict.fromkeys([*range(60), 100], 1) | {101: 2}
    assert np.isfinite(list(scores.values())).all()
    assert scores[0] == scores[3] and max(scores, key=scores.get) == 101
