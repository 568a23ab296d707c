"""Tests for skew handling: splitting hot keys must preserve results and spread their rows across tasks."""

import math
import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    frame,
    largest_task_share,
    plan_of,
    make_source,
)
from tillwatch.audits.keys import shopper_mismatch_audit
from tillwatch.domain import (
    BATCH_ID,
    CREATED_AT,
    DEFAULT_RUN_DATE,
    DELIVERY_ID,
    SHOPPER_ID,
)
from tillwatch.history.shopper import MEAN_FEATURES, WEEK, build_history_features
from tillwatch.operators.hot_joins import HotKeys
from tillwatch.operators.joins import lookup_join, semi_join, anti_join
from tillwatch.operators.ranks import exact_percentiles
from tillwatch.operators.running import RunningTotal, running_totals
from tillwatch.operators.tally import count_rows_by_key
from tillwatch.plans.training import TRAINING_SOURCES, build_training_table
from tillwatch.sources.tables import read_tables

HOT_KEY_ROW_IDS = range(3000)


def test_running_totals_match_brute_force_with_null_keys_and_many_ties(
    spark, small_keys_are_hot
):
    rng = random.Random(4)

    def sample_key_and_position():
        key = rng.choice([None, None, "a", "a", "a", f"k{rng.randrange(50)}"])
        return key, rng.choice([7, 7, rng.randrange(40)])

    entries = [
        (*sample_key_and_position(), rng.choice([None, *range(-5, 9)]))
        for _ in range(400)
    ]
    probes = [(*sample_key_and_position(), probe_id) for probe_id in range(400)]
    totals = [
        RunningTotal(agg_func, agg_func, "x") for agg_func in ("sum", "min", "max")
    ]
    input_dfs = frame(spark, "k string, p int, x long", entries), frame(
        spark, "k string, p int, id int", probes
    )
    result = running_totals(*input_dfs, ["k"], "p", totals).collect()
    assert sorted(row.id for row in result) == list(range(400))
    for key, position, _, *actual in result:
        values = [
            x for k, p, x in entries if k == key and p <= position and x is not None
        ]
        assert actual == (
            [sum(values), min(values), max(values)] if values else [None] * 3
        )


@pytest.mark.parametrize(
    "hour",
    ["2025-03-09 02:00", "2024-11-03 01:00"],
    ids=["skipped hour", "repeated hour"],
)
def test_hot_key_can_be_split_during_session_timezone_dst_transition(
    spark, small_keys_are_hot, hour
):
    df = spark.range(200).selectExpr(
        "1 AS k", f"TIMESTAMP_NTZ '{hour}' + id * INTERVAL 17 SECOND AS p", "id"
    )
    result_df = running_totals(
        df.withColumnRenamed("id", "x"),
        df,
        ["k"],
        "p",
        [RunningTotal("total", "sum", "x")],
    )
    assert "_slice" in plan_of(result_df)
    assert dict(result_df.select("id", "total").collect()) == {
        row_id: sum(range(row_id + 1)) for row_id in range(200)
    }


@pytest.mark.parametrize(
    "position",
    ["id", "IF(id % 3 = 0, 5, id)"],
    ids=["spread out", "all at one position"],
)
def test_running_totals_distribute_hot_key_across_tasks(spark, cluster_like, position):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS k", f"{position} AS p", "id"
    )
    result_df = running_totals(
        df.withColumnRenamed("id", "x"),
        df,
        ["k"],
        "p",
        [RunningTotal("total", "sum", "x")],
    )
    assert largest_task_share(result_df) < 0.1


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_balances_tasks(spark, cluster_like, how):
    left_df = spark.range(-2, 1500).selectExpr(
        "nullif(id, -2) AS k", "explode(array(1, 2)) AS a"
    )
    right_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, nullif(id % 1000, 7)) AS k", "id AS b"
    )
    join_inputs = {"left": left_df, "right": right_df}
    joined_df = HotKeys.among("k", **join_inputs).join(
        join_inputs, inner=["right"] if how == "inner" else []
    )
    assert_same_rows(joined_df, left_df.join(right_df, "k", how))
    assert largest_task_share(joined_df) < 0.1


def test_lookup_join_allows_aqe_skew_join_optimization(spark, cluster_like, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    fact_df = spark.range(60_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS k", "md5(STRING(id))"
    )
    dimension_df = spark.range(2000).groupBy((F.col("id") % 1000).alias("k")).count()
    assert largest_task_share(fact_df.join(dimension_df, "k", "left")) > 0.33
    assert largest_task_share(lookup_join(fact_df, dimension_df, "k")) < 0.1


def test_join_distinct_matches_plain_join_on_nulls_nan_and_signed_zeros(spark):
    rng = random.Random(6)
    values = [None, math.nan, 0.0, -0.0, 1.5]

    def make_random_df(schema: str, keys: list):
        rows = [
            (rng.choice(keys), rng.choice(values), rng.choice([None, ""]))
            for _ in range(60)
        ]
        return frame(spark, schema, rows)

    left_df = make_random_df("k long, a double, `b c` string", [None, 1, 2, 3])
    right_df = make_random_df("k long, x float, y string", [None, 2, 3, 4])
    joined_df = HotKeys.among("k", left=left_df, right=right_df).join_distinct(
        {"left": left_df, "right": right_df}
    )
    expected_df = left_df.distinct().join(right_df.distinct(), "k", "left")
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_history_features_deduplicate_without_full_row_aggregate(spark):
    base_df = make_source(
        spark,
        history_base=[{DELIVERY_ID: 1, SHOPPER_ID: 1, CREATED_AT: at("2025-01-01")}]
        * 2,
    )["history_base"]
    history_df = build_history_features(base_df)
    assert "Aggregate" not in plan_of(history_df)
    assert history_df.count() == 1


def test_join_is_not_salted_for_unskewed_keys_or_exact_duplicates(spark):
    for df in (spark.range(100), spark.range(5000).selectExpr("1 AS id")):
        hot_keys = HotKeys.among("id", one=df, other=df)
        assert "_at_height" not in plan_of(
            hot_keys.join(
                {"one": hot_keys.distinct(df), "other": hot_keys.distinct(df)}
            )
        )


@pytest.mark.parametrize(
    "hot_key", ["NULL", "-1", "5"], ids=["null", "unmatched", "matched once"]
)
def test_left_side_hot_key_rows_are_preserved_and_distributed(
    spark, cluster_like, hot_key
):
    join_inputs = {
        "own": spark.range(30_000).selectExpr(
            f"IF(id % 3 = 0, {hot_key}, id % 1000) AS {BATCH_ID}", "id"
        ),
        "trips": spark.range(900).selectExpr(
            f"nullif(id, 7) AS {BATCH_ID}", "id * 2 AS miles"
        ),
    }
    joined_df = HotKeys.among(BATCH_ID, **join_inputs).join(join_inputs)
    assert_same_rows(
        joined_df, join_inputs["own"].join(join_inputs["trips"], BATCH_ID, "left")
    )
    assert largest_task_share(joined_df) < 0.1


def test_training_table_preserves_deliveries_with_skewed_null_batch_id(
    spark, small_keys_are_hot
):
    trip_by_delivery = {
        delivery_id: delivery_id % 50 if delivery_id % 3 else None
        for delivery_id in range(300)
    }
    delivery_fields = {"whitelabel_id": 1, CREATED_AT: at("2025-01-01")}
    label_fields = {"is_fraud": 0, "fraud_vector": "non-fraud"}
    tables = make_source(
        spark,
        deliveries=[
            {DELIVERY_ID: delivery_id, BATCH_ID: trip_id, **delivery_fields}
            for delivery_id, trip_id in trip_by_delivery.items()
        ],
        fraud_labels=[
            {DELIVERY_ID: delivery_id, "data_source": "sizing_hist", **label_fields}
            for delivery_id in trip_by_delivery
        ],
        batches=[
            {BATCH_ID: trip_id, "picking_time_buffer": trip_id} for trip_id in range(50)
        ],
    )
    training_df = build_training_table(tables, DEFAULT_RUN_DATE)
    assert re.search(
        rf"hashpartitioning\({BATCH_ID}#\w+, _at_height", plan_of(training_df)
    )
    assert sorted(
        training_df.select(DELIVERY_ID, "picking_time_buffer").collect()
    ) == list(trip_by_delivery.items())


def test_training_table_hot_key_detection_does_not_broadcast_trips(spark, awkward):
    with patch.object(HotKeys, "among", wraps=HotKeys.among) as among_spy:
        build_training_table(
            read_tables(spark, awkward, *TRAINING_SOURCES), DEFAULT_RUN_DATE
        )
    assert among_spy.call_count == 2
    assert all(
        "Broadcast" not in plan_of(call.kwargs["own"])
        for call in among_spy.call_args_list
    )


def crowded_training_table(spark):
    """Return the training rows and expected row count for one delivery with 3,000 trip versions and 3,000 payments."""
    tables = make_source(
        spark,
        deliveries=[
            {
                DELIVERY_ID: 1,
                BATCH_ID: 1,
                "whitelabel_id": 1,
                CREATED_AT: at("2025-01-01"),
            }
        ],
        fraud_labels=[
            {
                DELIVERY_ID: 1,
                "data_source": "sizing_hist",
                "is_fraud": 0,
                "fraud_vector": "non-fraud",
            }
        ],
        batches=[
            {BATCH_ID: 1, "picking_time_buffer": row_id} for row_id in HOT_KEY_ROW_IDS
        ],
        payments=[{DELIVERY_ID: 1, SHOPPER_ID: row_id} for row_id in HOT_KEY_ROW_IDS],
    )
    return (
        build_training_table(tables, DEFAULT_RUN_DATE).select(
            "picking_time_buffer", SHOPPER_ID
        ),
        9_000_000,
    )


def crowded_history_table(spark):
    """Return the history rows and expected row count for one delivery with 3,000 shoppers, each with distinct history."""
    hot_key_rows = [
        {DELIVERY_ID: -1, SHOPPER_ID: row_id, CREATED_AT: at("2025-01-02")}
        for row_id in HOT_KEY_ROW_IDS
    ]
    prior_rows = [
        {
            DELIVERY_ID: row_id,
            SHOPPER_ID: row_id,
            CREATED_AT: at("2025-01-01"),
            MEAN_FEATURES[0].of: row_id,
        }
        for row_id in HOT_KEY_ROW_IDS
    ]
    base_df = make_source(spark, history_base=hot_key_rows + prior_rows)["history_base"]
    history_df = build_history_features(
        base_df, lookbacks=[WEEK], features=MEAN_FEATURES[:1]
    )
    return (
        history_df.select(f"{MEAN_FEATURES[0].name}_{WEEK.name}", SHOPPER_ID).dropna(),
        9_000_000,
    )


def crowded_mismatches(spark):
    shopper_rows = [{DELIVERY_ID: 1, SHOPPER_ID: row_id} for row_id in HOT_KEY_ROW_IDS]
    audit_df = shopper_mismatch_audit(
        spark, make_source(spark, payments=shopper_rows, anomaly_features=shopper_rows)
    )
    return audit_df.select("paying_shopper_id", "tracked_shopper_id"), 9_000_000 - 3000


@pytest.mark.parametrize(
    "build", [crowded_training_table, crowded_history_table, crowded_mismatches]
)
def test_high_fanout_join_is_distributed_at_default_threshold(spark, configure, build):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    pairs_df, expected_count = build(spark)
    partition_stats = (
        pairs_df.toDF("a", "b")
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("a"), F.sum("b"))
        .collect()
    )
    _, row_count, *sums = map(sum, zip(*partition_stats))
    assert (row_count, sums) == (
        expected_count,
        pytest.approx([expected_count * 1499.5] * 2),
    )
    assert max(stats[1] for stats in partition_stats) < 0.1 * row_count


def test_semi_and_anti_joins_are_null_safe_and_keep_duplicates(spark):
    left_df = frame(spark, "k int", [(1,), (1,), (2,), (None,)])
    right_df = frame(spark, "k int", [(1,), (1,), (None,)])
    assert sorted(
        (row.k for row in semi_join(left_df, right_df, ["k"]).collect()), key=str
    ) == [1, 1, None]
    assert [row.k for row in anti_join(left_df, right_df, ["k"]).collect()] == [2]


def test_count_rows_by_key_counts_each_table(spark):
    counts_df = count_rows_by_key(
        ["k"],
        a=frame(spark, "k int", [(1,), (1,), (None,)]),
        b=frame(spark, "k int", [(1,), (2,)]),
    )
    assert {row.k: row[1:] for row in counts_df.collect()} == {
        1: (2, 1),
        2: (0, 1),
        None: (1, 0),
    }


def test_exact_percentiles_match_nearest_rank_reference(spark, small_keys_are_hot):
    rng = random.Random(5)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(300)],
        "close together": [1 + rng.random() * 1e-9 for _ in range(200)],
        "wide apart": [
            rng.choice([-1, 1]) * 10.0 ** rng.randint(-300, 300) for _ in range(100)
        ],
        "ties": [0.0] * 90 + [-0.0] * 9 + [5.0],
        "single": [3.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    percents = [1, 10, 50, 99, 100]
    result_df = exact_percentiles(
        frame(spark, "k string, x double", rows), ["k"], "x", percents
    )
    assert {
        key: (count, percentiles) for key, count, percentiles in result_df.collect()
    } == {
        key: (
            len(values),
            [
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in percents
            ],
        )
        for key, values in groups.items()
    }
