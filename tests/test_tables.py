"""Tests for the training and history tables: stored output, reruns and crash recovery."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_table_matches_sql,
    at,
    plan_of,
    make_source,
    crash_before_publish,
    write_source,
)
from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DEFAULT_RUN_DATE,
    DELIVERY_ID,
    LABELLED_AT,
    SHOPPER_ID,
)
from tillwatch.features.batches import batch_features
from tillwatch.features.labels import labelled_deliveries
from tillwatch.history.shopper import FEATURE_COLUMNS, HISTORY_INPUT_COLUMNS
from tillwatch.plans import sql
from tillwatch.plans.history_table import (
    history_feature_table,
    sources_to_history_table,
    training_table_with_history,
)
from tillwatch.plans.publishing import publish_named_tables
from tillwatch.plans.training import (
    TRAINING_SOURCES,
    build_feature_rows,
    build_training_table,
    scoring_table,
    training_table,
    training_table_full,
)
from tillwatch.sources.store import VersionedTable
from tillwatch.sources.tables import SourceError, fingerprint, read_tables


@pytest.fixture(scope="module")
def full(spark, awkward, tmp_path_factory) -> VersionedTable:
    table = VersionedTable(spark, tmp_path_factory.mktemp("full"))
    training_table_full(spark, awkward, table.path)
    return table


def test_training_table_has_79_columns_ordered_by_source(full, awkward):
    assert_table_matches_sql(full, sql.STORED_TRAINING_TABLE, awkward)
    columns = full.read().columns
    assert len(columns) == 79
    assert {
        index: columns[index]
        for index in (0, 3, 12, 22, 30, 35, 37, 52, 60, 61, 67, 73)
    } == {
        0: "order_delivery_id",
        3: "planned_delivery_time",
        12: "average_spend_per_item",
        22: "tip_amt",
        30: "delivery_type",
        35: "label_created_at_datetime_pt",
        37: "batch_delivery_distance_ratio",
        52: "delta_actual_vs_predicted_mileage",
        60: "total_price",
        61: "delivered_to_total_wages_ratio",
        67: "shopper_id",
        73: "reliability_score",
    }
    assert "2025-08-31" in full.version().description


def test_capped_table_is_subset_of_full_table_and_keeps_all_fraud(
    spark, awkward, full, tmp_path
):
    training_table(spark, awkward, tmp_path, cap=60)
    capped_rows = VersionedTable(spark, tmp_path).read().collect()
    all_rows = set(full.read().collect())
    assert len(capped_rows) == len(set(capped_rows))
    assert set(capped_rows) < all_rows
    labels = {(row[DELIVERY_ID], *row[35:37]) for row in capped_rows}
    assert all(
        row[FRAUD_VECTOR] == "non-fraud"
        and (row[DELIVERY_ID], *row[35:37]) not in labels
        for row in all_rows - set(capped_rows)
    )
    assert 0 < sum(label[-1] == "non-fraud" for label in labels) <= 60


def test_scoring_table_has_training_schema_without_label_columns(
    spark, awkward, full, tmp_path
):
    scoring_table(spark, awkward, tmp_path)
    table = VersionedTable(spark, tmp_path)
    assert (
        table.read().columns
        == full.read().drop("label_created_at_datetime_pt", FRAUD_VECTOR).columns
    )
    assert_table_matches_sql(table, sql.STORED_SCORING_TABLE, awkward)


def test_training_plan_pushes_down_filters_and_prunes_note_columns(
    spark, awkward, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(
        build_training_table(
            read_tables(spark, awkward, *TRAINING_SOURCES), DEFAULT_RUN_DATE
        )
    )
    assert "EqualTo(whitelabel_id,1)" in plan
    assert f"GreaterThanOrEqual({CREATED_AT},2024-02-29" in plan
    assert "EqualTo(data_source,sizing_hist)" in plan
    for unwanted in (
        "review_note",
        "customer_note",
        "Broadcast",
        "Cartesian",
        "SinglePartition",
        "Python",
    ):
        assert unwanted not in plan


def test_sources_are_semi_joined_to_deliveries_before_any_shuffle(spark, awkward):
    tables = read_tables(spark, awkward, *TRAINING_SOURCES)
    plan_lines = plan_of(
        build_feature_rows(tables, tables["deliveries"].limit(5), labelled=True)
    ).splitlines()
    for name in ("order_items", "wages", "payments", "anomaly_features", "batches"):
        scan_index = next(
            index for index, line in enumerate(plan_lines) if f"{name}.parquet" in line
        )
        assert "LeftSemi" in next(
            line
            for line in reversed(plan_lines[:scan_index])
            if "Join" in line or "Exchange" in line
        )


def test_class_is_derived_from_fraud_flag_and_code(spark):
    cases = [
        (1, "distance_abuse", "time_and_distance"),
        (1, "pre_checkout_unassign_partial", "pre_checkout_unassign"),
        (1, "post_checkout_unassign_full", "post_checkout_unassign"),
        (1, "oos_cancellation_abuse", "oos"),
        (1, "non-fraud", None),
        (0, "overspend", "non-fraud"),
    ]
    dropped_cases = [(0, None, None), (1, "Overspend", None), (2, "overspend", None)]
    labels = [
        {
            DELIVERY_ID: delivery_id,
            "data_source": "sizing_hist",
            "is_fraud": is_fraud,
            FRAUD_VECTOR: code,
        }
        for delivery_id, (is_fraud, code, _) in enumerate(cases + dropped_cases)
    ]
    deliveries = [
        {
            DELIVERY_ID: label[DELIVERY_ID],
            "whitelabel_id": 1,
            CREATED_AT: at("2024-02-29"),
        }
        for label in labels
    ]
    source = make_source(spark, deliveries=deliveries, fraud_labels=labels)
    classes_df = labelled_deliveries(spark, source).select(DELIVERY_ID, FRAUD_VECTOR)
    assert dict(classes_df.collect()) == {
        delivery_id: case[-1] for delivery_id, case in enumerate(cases)
    }
    assert labelled_deliveries(spark, source, run_date=date(2025, 9, 1)).isEmpty()


def test_duplicate_batch_and_delivery_rows_multiply_item_count(spark):
    one_hour_picking = {
        "picking_started_at": at("2025-01-01 10:00"),
        "picking_completed_at": at("2025-01-01 11:00"),
    }
    source = make_source(
        spark,
        batches=[{"batch_id": 1}] * 2,
        deliveries=[{DELIVERY_ID: 1, "batch_id": 1, "num_items": 5}] * 3,
        picking_sets=[{"id": 1, **one_hour_picking}],
    )
    assert [
        row.batch_avg_picking_time_per_item
        for row in batch_features(spark, source).collect()
    ] == [60 / 30]


def test_history_table_fans_out_on_duplicates_and_multi_shopper_deliveries(
    spark, tmp_path
):
    rows = [
        (1, 10, 1),
        (2, 10, 2),
        (2, 10, 2),
        (3, 10, 3),
        (3, 20, 3),
        (4, 30, 1),
        (4, 40, 1),
        (None, 10, 1),
    ]
    base_rows = [
        {DELIVERY_ID: delivery, SHOPPER_ID: shopper, CREATED_AT: at(f"2025-01-0{day}")}
        for delivery, shopper, day in rows
    ]
    input_df = make_source(spark, history_base=base_rows)["history_base"].select(
        *HISTORY_INPUT_COLUMNS, F.lit("kept").alias("extra")
    )
    history_feature_table(spark, {"history_base": input_df}, tmp_path)
    stored_df = VersionedTable(spark, tmp_path).read()
    assert stored_df.columns == [*HISTORY_INPUT_COLUMNS, "extra", *FEATURE_COLUMNS]
    assert sorted(
        stored_df.select(DELIVERY_ID, SHOPPER_ID, "num_orders_7_days").collect()
    ) == [
        (1, 10, 0),
        (2, 10, 2),
        (3, 10, 0),
        (3, 10, 3),
        (3, 20, 0),
        (3, 20, 3),
        (4, 30, 0),
        (4, 40, 0),
    ]
    with pytest.raises(SourceError, match="refund_impact"):
        history_feature_table(
            spark, {"history_base": input_df.drop("refund_impact")}, tmp_path
        )


def test_second_stage_resumes_without_rebuilding_the_first(spark, awkward, tmp_path):
    training = VersionedTable(spark, tmp_path / "training")
    history = VersionedTable(spark, tmp_path / "history")
    with crash_before_publish(history.path):
        sources_to_history_table(spark, awkward, training.path, history.path)
    assert history.version() is None
    sources_to_history_table(spark, awkward, training.path, history.path)
    assert training.version().number == 1
    assert history.read().columns == [*training.read().columns, *FEATURE_COLUMNS]
    assert_table_matches_sql(history, sql.STORED_TRAINING_HISTORY, awkward)
    # Once both stages have completed, the next run restarts from the first stage.
    with crash_before_publish(training.path):
        sources_to_history_table(spark, awkward, training.path, history.path)


def test_cap_drops_rows_without_affecting_history_features(spark, awkward):
    assert_matches_sql(
        training_table_with_history(spark, awkward, cap=25),
        sql.sampled_history_sql(25),
        awkward,
    )


def labelled(*days: str) -> dict[str, list[dict]]:
    """Build source rows with one fraud-labelled delivery per given day, all for the same shopper."""
    keyed_timestamps = [
        ({DELIVERY_ID: delivery_id}, at(day)) for delivery_id, day in enumerate(days)
    ]
    fraud_label = {
        "data_source": "sizing_hist",
        "is_fraud": 1,
        FRAUD_VECTOR: "overspend",
    }
    return {
        "deliveries": [
            {**key, "whitelabel_id": 1, CREATED_AT: timestamp}
            for key, timestamp in keyed_timestamps
        ],
        "fraud_labels": [
            {**key, **fraud_label, LABELLED_AT: timestamp}
            for key, timestamp in keyed_timestamps
        ],
        "payments": [{**key, SHOPPER_ID: 7} for key, _ in keyed_timestamps],
        "order_items": [
            {**key, "id": key[DELIVERY_ID], "price": 2.5} for key, _ in keyed_timestamps
        ],
    }


def test_source_change_after_crash_rebuilds_first_stage(spark, tmp_path):
    tables = labelled("2025-01-01", "2025-01-02")
    source = write_source(tmp_path / "source", **tables)
    targets = (tmp_path / "training", tmp_path / "history")
    with crash_before_publish(targets[1]):
        sources_to_history_table(spark, source, *targets)
    pq.write_table(
        make_arrow_table("fraud_labels", tables["fraud_labels"][:1]),
        f"{source}/fraud_labels.parquet",
    )
    assert {
        row[DELIVERY_ID]
        for row in sources_to_history_table(spark, source, *targets).collect()
    } == {0}
    assert fingerprint(spark, make_source(spark), "wages") is None


def test_catalog_tables_reflect_each_run_and_survive_crash(spark):
    source = make_source(spark, **labelled("2025-06-30", "2025-08-01", "2025-08-02"))
    table_names = {"training_name": "trained_on", "history_name": "with_history"}
    summary_df = publish_named_tables(spark, source, months=1, **table_names)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    files = [
        file for name in table_names.values() for file in spark.table(name).inputFiles()
    ]
    assert files and all(warehouse_dir.removeprefix("file:") in file for file in files)
    select_exprs = (
        "month(run_date)",
        "stage",
        "month(created_month)",
        "num_columns",
        "num_rows",
        "num_shoppers",
    )
    assert sorted(
        summary_df.selectExpr(
            *select_exprs, "sum_total_price", "sum_num_fraud_cases_84_days"
        ).collect()
    ) == [
        (7, "history", 6, 194, 1, 1, 2.5, 0),
        (7, "history", 8, 194, 2, 1, 5.0, 3),
        (7, "training", 6, 79, 1, 1, 2.5, None),
        (7, "training", 8, 79, 2, 1, 5.0, None),
        (8, "history", 8, 194, 2, 1, 5.0, 1),
        (8, "training", 8, 79, 2, 1, 5.0, None),
    ]
    assert all(str(row.run_date) in row.description for row in summary_df.collect())
    with crash_before_publish(f"{warehouse_dir}/tillwatch.tables/trained_on"):
        training_table(spark, source, table_name="trained_on")
    assert [spark.table(name).count() for name in table_names.values()] == [2, 2]
