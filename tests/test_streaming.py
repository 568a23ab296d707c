"""Tests that streaming output matches the batch result across multiple runs, out-of-order data and crashes."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    plan_of,
    recording_parts_read,
    make_source,
    crash_before_publish,
)
from tillwatch.domain import CREATED_AT, DELIVERY_ID, LABELLED_AT, SHOPPER_ID
from tillwatch.jobs import JOBS
from tillwatch.sources.files import SharedPath
from tillwatch.sources.store import VersionedTable, write_table
from tillwatch.sources.tables import SourceError
from tillwatch.streaming import sql
from tillwatch.streaming.history import stream_history_features
from tillwatch.streaming.labels import stream_label_join
from tillwatch.streaming.payments import (
    stream_declined_swipe_windows,
    stream_wage_ratios,
)
from tillwatch.streaming.runner import (
    process_micro_batches,
    deduplicate_stream,
    read_stream,
)

STREAMED_TABLES = {
    "stream_history_features": ["history_base"],
    "stream_label_join": ["deliveries", "fraud_labels"],
    "stream_wage_ratios": ["wages"],
    "stream_declined_swipe_windows": ["payments"],
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_late_data_and_crash(
    spark, tmp_path, arrive, name
):
    tables = generate_edge_case_tables()
    target = tmp_path / "target"

    def run_with_chunk(chunk_index: int):
        for table_name in STREAMED_TABLES[name]:
            arrive(table_name, tables[table_name][chunk_index::3])
        return JOBS[name](spark, tmp_path, target)

    run_with_chunk(0)
    with crash_before_publish(target):
        run_with_chunk(1)
    assert_matches_sql(run_with_chunk(2), getattr(sql, name.upper()), tmp_path)


@pytest.mark.parametrize("name", ["stream_swipe_features", "stream_history_features"])
def test_micro_batch_committed_before_crash_is_not_double_counted(
    spark, tmp_path, arrive, monkeypatch, name
):
    tables = generate_edge_case_tables()
    target = tmp_path / "target"
    original_create_text = SharedPath.create_text

    def publish_then_crash(path: SharedPath, text: str) -> None:
        original_create_text(path, text)
        raise SimulatedCrash("stopped on purpose")

    # The first payment yields 0.0 and the second -0.0, so the second output row is a duplicate.
    zero, negative_zero = (
        {"num_swipes": swipes, "num_successful_swipes": 0} for swipes in (1, -1)
    )
    arrive("actors", tables["actors"])
    arrive("history_base", tables["history_base"])
    arrive("payments", [*tables["payments"][:150], zero])
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patched.setattr(SharedPath, "create_text", publish_then_crash)
        JOBS[name](spark, tmp_path, target)
    arrive("payments", [*tables["payments"][100:], negative_zero])
    assert_matches_sql(
        JOBS[name](spark, tmp_path, target), getattr(sql, name.upper()), tmp_path
    )


def test_micro_batches_use_adaptive_query_execution(spark, tmp_path, arrive):
    arrive("wages", [{DELIVERY_ID: 1}] * 3)
    table = VersionedTable(spark, tmp_path / "target")
    plans = []

    def write_batch(batch_df, _):
        plans.append(plan_of(batch_df.groupBy(DELIVERY_ID).count()))
        table.append(batch_df, "test")

    assert (
        process_micro_batches(
            deduplicate_stream(read_stream(spark, tmp_path, "wages")),
            table,
            write_batch,
        ).count()
        == 1
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_delivery_has_null_label_until_label_arrives(spark, tmp_path, arrive):
    def run_and_collect_labels() -> list[int | None]:
        return [
            row.is_fraud
            for row in stream_label_join(spark, tmp_path, tmp_path / "target").collect()
        ]

    arrive(
        "deliveries",
        [{DELIVERY_ID: 1, "whitelabel_id": 1, CREATED_AT: at("2025-01-01")}],
    )
    (tmp_path / "fraud_labels.parquet").mkdir()
    assert run_and_collect_labels() == [None]
    arrive(
        "fraud_labels",
        [
            {
                DELIVERY_ID: 1,
                "data_source": "sizing_hist",
                "is_fraud": 1,
                LABELLED_AT: at("2025-02-01"),
            }
        ],
    )
    arrive(
        "deliveries",
        [{DELIVERY_ID: 1, "whitelabel_id": 1, CREATED_AT: at("2025-01-01")}],
    )
    with recording_parts_read() as partitions_read:
        assert run_and_collect_labels() == [1]
    assert partitions_read["seen"] == {0}
    assert VersionedTable(spark, tmp_path / "target/seen").read().count() == 2


def test_very_late_row_does_not_scan_intervening_month_partitions(
    spark, tmp_path, arrive
):
    def ingest_and_get_counts(*rows: tuple[int, str]) -> dict[int, int]:
        arrive(
            "history_base",
            [
                {DELIVERY_ID: delivery_id, SHOPPER_ID: 1, CREATED_AT: at(day)}
                for delivery_id, day in rows
            ],
        )
        features_df = stream_history_features(spark, tmp_path, tmp_path / "target")
        return dict(features_df.select(DELIVERY_ID, "num_orders_28_days").collect())

    ingest_and_get_counts(*((month, f"2025-0{month}-05") for month in range(1, 9)))
    with recording_parts_read() as partitions_read:
        counts = ingest_and_get_counts((9, "2025-08-20"), (10, "2025-01-20"))
    assert counts == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 1, 10: 1}
    assert partitions_read["base"] == {202412, 202501, 202502, 202507, 202508, 202509}


def test_stream_rejects_versioned_table_as_source(spark, tmp_path):
    write_table(
        make_source(spark, wages=[{DELIVERY_ID: 1}])["wages"], tmp_path, "Wages."
    )
    with pytest.raises(SourceError, match="only gains files"):
        stream_wage_ratios(spark, {"wages": tmp_path})


def test_correction_retracts_emitted_windows(spark, tmp_path, arrive):
    for num_declined, expected_windows in ((2, 7), (-2, 0)):
        swipes = {
            "latest_swipe_datetime_pt": at("2025-01-10"),
            "num_swipes": 2,
            "num_declined_swipes": num_declined,
        }
        arrive("payments", [{SHOPPER_ID: 1, **swipes}])
        assert (
            stream_declined_swipe_windows(spark, tmp_path, tmp_path / "target").count()
            == expected_windows
        )


def test_empty_source_yields_empty_table_and_missing_column_raises(
    spark, tmp_path, arrive
):
    (tmp_path / "wages.parquet").mkdir()
    assert stream_wage_ratios(spark, tmp_path).isEmpty()
    arrive("wages", [{DELIVERY_ID: 1}], without=("amt_wages_tip",))
    with pytest.raises(SourceError, match="amt_wages_tip"):
        stream_wage_ratios(spark, tmp_path)
