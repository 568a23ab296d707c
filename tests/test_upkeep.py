"""Tests that merges, upserts and backfills are idempotent, order-independent and recoverable after a crash."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_table_matches_sql,
    at,
    frame,
    recording_parts_read,
    make_source,
    stopping,
    crash_before_publish,
)
from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DELIVERY_ID,
    LABELLED_AT,
    SHOPPER_ID,
)
from tillwatch.history.shopper import read_history_base
from tillwatch.plans import sql
from tillwatch.plans.refresh import (
    current_label_upsert,
    history_next_load,
    split_loads_by_label_time,
    merge_history_load,
    training_table_merge,
    upsert_verdicts,
)
from tillwatch.plans.snapshots import shopper_snapshot_backfill
from tillwatch.sources.files import SharedPath
from tillwatch.sources.partitions import partition_by_id_range
from tillwatch.sources.store import VersionedTable
from tillwatch.sources.tables import read_table


def test_merged_training_table_matches_full_rebuild(spark, awkward, tmp_path):
    with stopping(
        SharedPath, "create_text", lambda path, _: str(path).endswith("2.json")
    ):
        training_table_merge(spark, awkward, tmp_path)
    actions_df = training_table_merge(spark, awkward, tmp_path)
    assert {row.merge_action for row in actions_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert training_table_merge(spark, awkward, tmp_path).isEmpty()
    assert_table_matches_sql(
        VersionedTable(spark, tmp_path), sql.STORED_TRAINING_TABLE, awkward
    )


def test_history_loads_recover_from_crash_and_are_idempotent(spark, awkward, tmp_path):
    table = VersionedTable(spark, tmp_path)
    first_load, second_load = split_loads_by_label_time(
        read_history_base(spark, awkward), [date(2025, 8, 31)]
    )
    merge_history_load(table, first_load, 1)
    rows_after_first_load = set(table.read().collect())
    with crash_before_publish(table.path):
        merge_history_load(table, second_load, 2)
    with pytest.raises(ValueError, match="load 2 was interrupted"):
        merge_history_load(table, second_load, 3)
    merge_history_load(table, second_load, 2)
    assert not history_next_load(
        spark, {"history_base": second_load}, table.path, number=2
    ).isEmpty()
    assert_matches_sql(
        table.read().drop("last_load"), sql.STORED_HISTORY_TABLE, awkward
    )
    unchanged_rows = set(table.read().filter("last_load = 1").collect())
    assert unchanged_rows and unchanged_rows <= rows_after_first_load


def test_out_of_order_loads_match_full_rebuild_and_read_only_lookback_partitions(
    spark, tmp_path
):
    def make_load(*rows: tuple[int, str]):
        base_rows = [
            {DELIVERY_ID: delivery_id, SHOPPER_ID: 1, CREATED_AT: at(day)}
            for delivery_id, day in rows
        ]
        return make_source(spark, history_base=base_rows)["history_base"]

    table = VersionedTable(spark, tmp_path / "table")
    merge_history_load(
        table, make_load(*((year, f"{year}-06-15") for year in range(2010, 2026))), 1
    )
    with recording_parts_read() as partitions_read:
        written_df = merge_history_load(
            table, make_load((1, "2025-08-20"), (2, "2014-06-01")), 3
        )
    assert sorted(row[DELIVERY_ID] for row in written_df.collect()) == [
        1,
        2,
        2014,
        2015,
    ]
    assert (
        set(partitions_read) == {"base", "months"}
        and None not in partitions_read["months"]
    )
    assert all(
        201212 <= month <= 201512 or 202402 <= month
        for month in partitions_read["base"]
    )

    merge_history_load(table, make_load((3, "2025-07-20")), 2)
    counts = dict(table.read().select(DELIVERY_ID, "num_orders_18_months").collect())
    assert counts == dict.fromkeys(range(2011, 2026), 1) | {
        2010: 0,
        2014: 2,
        2015: 2,
        1: 3,
        2: 1,
        3: 2,
    }
    with pytest.raises(ValueError, match="load 2 has already arrived with other rows"):
        merge_history_load(table, make_load((4, "2025-07-20")), 2)


def test_merge_reads_only_month_partitions_with_changed_labels(spark, tmp_path):
    days = {
        1: "2024-02-10",
        2: "2024-07-01",
        3: "2024-12-24",
        4: "2025-03-01",
        5: "2025-08-05",
    }
    fraud_label = {
        "data_source": "sizing_hist",
        "is_fraud": 1,
        FRAUD_VECTOR: "overspend",
    }
    source = make_source(
        spark,
        deliveries=[
            {DELIVERY_ID: delivery_id, "whitelabel_id": 1, CREATED_AT: at(day)}
            for delivery_id, day in days.items()
        ],
        fraud_labels=[
            {DELIVERY_ID: delivery_id, LABELLED_AT: at(day), **fraud_label}
            for delivery_id, day in [*days.items(), (3, days[5])]
        ],
    )
    with recording_parts_read() as partitions_read:
        actions_df = training_table_merge(
            spark, source, tmp_path / "table", table_name="merged"
        )
    assert sorted(actions_df.collect()) == [
        (1, "delete", 1, 0),
        (3, "update", 1, 2),
        (5, "insert", 0, 1),
    ]
    assert partitions_read == {"table": {202402, 202412, 202508}}
    assert sorted(row[DELIVERY_ID] for row in spark.table("merged").collect()) == [
        2,
        3,
        3,
        4,
        5,
    ]


def test_verdict_upsert_reads_only_matching_id_range_partition(spark, tmp_path):
    labels = [
        {DELIVERY_ID: i * 10**8, "data_source": "feed", "is_fraud": 1}
        for i in range(17)
    ]
    current_label_upsert(
        spark, make_source(spark, fraud_labels=labels), tmp_path / "table", cutoffs=()
    )
    table = VersionedTable(spark, tmp_path / "table")
    with recording_parts_read() as partitions_read:
        label = {DELIVERY_ID: 16 * 10**8, "data_source": "feed", "is_fraud": 0}
        upsert_verdicts(table, make_source(spark, fraud_labels=[label])["fraud_labels"])
    assert partitions_read == {"table": {16}}
    assert [row.is_fraud for row in table.read().collect()] == [1] * 17


def test_outlier_ids_do_not_skew_range_partitions_and_higher_ids_get_new_partitions(
    spark,
):
    inliers_df = spark.range(0, 16 * 10**8, 10**6)
    partition_expr = partition_by_id_range("id")(
        inliers_df.union(frame(spark, "id long", [(2**62,), (-(2**63),), (None,)]))
    )
    partition_sizes = dict(inliers_df.groupBy(F.expr(partition_expr)).count().collect())
    assert len(partition_sizes) >= 16 and max(partition_sizes.values()) <= 110
    new_partitions = {
        partition
        for (partition,) in spark.range(20 * 10**8, 30 * 10**8, 10**8)
        .selectExpr(partition_expr)
        .collect()
    }
    assert len(new_partitions) >= 9 and new_partitions.isdisjoint(partition_sizes)


def test_history_merge_rejects_table_without_base_rows(spark, awkward, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(1), "Built some other way.")
    with pytest.raises(ValueError, match="not built from loads"):
        merge_history_load(table, read_history_base(spark, awkward), 1)


def test_verdict_upserts_are_order_independent_and_idempotent(spark, awkward, tmp_path):
    table = VersionedTable(spark, tmp_path)
    labels_df = read_table(spark, awkward, "fraud_labels")
    early_load, middle_load, late_load = split_loads_by_label_time(
        labels_df, [date(2024, 6, 1), date(2025, 8, 1)]
    )
    upsert_verdicts(table, late_load)
    with crash_before_publish(table.path):
        upsert_verdicts(table, early_load)
    for load in (early_load, middle_load, early_load):
        upsert_verdicts(table, load)
    assert_matches_sql(table.read(), sql.CURRENT_LABEL_UPSERT, awkward)


def test_backfill_resumes_and_rebuilds_only_requested_dates(spark, awkward, tmp_path):
    def list_partition_files() -> dict[str, set[str]]:
        return {
            folder.name: {file.name for file in folder.iterdir()}
            for folder in tmp_path.glob("snapshot_date=*")
        }

    with stopping(SharedPath, "create_text", lambda path, _: "2025-03-01" in str(path)):
        shopper_snapshot_backfill(spark, awkward, tmp_path, dates_per_pass=12)
    completed_partitions = {
        name: files
        for name, files in list_partition_files().items()
        if "_SUCCESS" in files
    }
    assert 12 <= len(completed_partitions) < len(list_partition_files())

    resumed = shopper_snapshot_backfill(spark, awkward, tmp_path).toArrow()
    assert_matches_sql(resumed, sql.SHOPPER_SNAPSHOT_BACKFILL, awkward)
    files_before_rebuild = list_partition_files()
    assert completed_partitions.items() <= files_before_rebuild.items()

    assert_same_rows(
        shopper_snapshot_backfill(spark, awkward, tmp_path, rebuild=[date(2024, 4, 1)]),
        resumed,
    )
    assert [
        name
        for name, files in list_partition_files().items()
        if files != files_before_rebuild[name]
    ] == ["snapshot_date=2024-04-01"]
