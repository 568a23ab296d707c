"""Tests for downsampling non-fraud labels to a cap."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    plan_of,
    run_sql,
    make_source,
)
from tillwatch.features.labels import label_sample, label_sample_repeatable
from tillwatch.features.sql import TRUSTED_VERDICTS, repeatable_sample_sql
from tillwatch.operators import sampling
from tillwatch.operators.sampling import cap_class_sample
from tillwatch.sources.tables import read_table


def to_multiset(table) -> Counter:
    return Counter(tuple(row.values()) for row in table.to_pylist())


@pytest.mark.parametrize("cap", [0, 10, 100_000])
def test_sample_keeps_all_fraud_and_caps_non_fraud_exactly(spark, awkward, cap):
    sample_df = label_sample(spark, awkward, cap=cap)
    fraud, non_fraud = (
        to_multiset(run_sql(f"{TRUSTED_VERDICTS} AND is_fraud = {label}", awkward))
        for label in (1, 0)
    )
    assert to_multiset(sample_df.filter("is_fraud <> 0").toArrow()) == fraud
    sampled_non_fraud = to_multiset(sample_df.filter("is_fraud = 0").toArrow())
    assert sampled_non_fraud <= non_fraud
    assert sampled_non_fraud.total() == min(cap, non_fraud.total())


def test_sample_is_uniform_and_draws_duplicates_independently(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id) AS id", "0 AS label")
    ids = np.sort(
        cap_class_sample(df, "label", 0, 20_000, seed=1).toArrow()["id"].to_numpy()
    )
    assert len(ids) == 20_000
    assert np.mean(ids == -1) == pytest.approx(1 / 3, abs=0.02)
    unique_ids = ids[ids >= 0]
    assert np.abs(unique_ids / 90_000 - np.linspace(0, 1, len(unique_ids))).max() < 0.02


def test_seed_determines_sample(spark, awkward):
    baseline, same_seed, other_seed = (
        to_multiset(label_sample(spark, awkward, cap=20, seed=seed).toArrow())
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


@pytest.mark.parametrize("cap", [7, 190])
def test_repeatable_sample_is_independent_of_input_order(spark, awkward, cap):
    sample_df = label_sample_repeatable(spark, awkward, cap=cap)
    assert_matches_sql(sample_df, repeatable_sample_sql(cap), awkward)
    shuffled_source = {
        "fraud_labels": read_table(spark, awkward, "fraud_labels").repartition(5)
    }
    assert_same_rows(
        label_sample_repeatable(spark, shuffled_source, cap=cap), sample_df
    )


def test_repeatable_sample_handles_all_duplicate_input(spark):
    duplicates = [
        {"order_delivery_id": 1, "data_source": "sizing_hist", "is_fraud": 0}
    ] * 3000
    sample_df = label_sample_repeatable(
        spark, make_source(spark, fraud_labels=duplicates), cap=5
    )
    assert sorted(row.draw_rank for row in sample_df.collect()) == [1, 2, 3, 4, 5]


def test_tied_draws_are_repartitioned_before_global_top_k(spark, monkeypatch):
    monkeypatch.setattr(sampling, "materialize", lambda df: df)
    plan = plan_of(
        sampling.take_lowest_draws(spark.range(11_000), F.lit(0.5), 5, [F.col("id")])
    )
    assert plan.index("TakeOrderedAndProject") < plan.index(
        "RoundRobinPartitioning(10)"
    )


def test_negative_cap_raises(spark, awkward):
    with pytest.raises(ValueError, match="must not be negative"):
        label_sample(spark, awkward, cap=-1)
