"""Tests for source readers, materialized intermediate results and versioned tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    frame,
    recording_parts_read,
    crash_before_publish,
)
from tillwatch.history.shopper import read_history_base
from tillwatch.sources import store
from tillwatch.sources.files import SharedPath
from tillwatch.sources.partitions import NULL_MONTH, expand_months
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    get_checkpoint_dir,
)
from tillwatch.sources.store import REMOVED, VersionedTable, write_table
from tillwatch.sources.tables import SourceError, read_table, read_tables


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "table")


@pytest.fixture
def parted(spark, tmp_path):
    return VersionedTable(
        spark, tmp_path / "parted", "parted", lambda _: "pmod(coalesce(k, 0), 3)"
    )


def read_sorted_rows(table: VersionedTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=str)


def test_sample_tables_match_declared_schemas(spark, samples):
    assert {
        name: spark.read.parquet(f"{samples}/{name}.parquet").schema for name in SCHEMAS
    } == SCHEMAS


def test_error_names_missing_table(spark, tmp_path):
    for source in (tmp_path, {}):
        with pytest.raises(SourceError, match="table wages is missing"):
            read_tables(spark, source, "wages", "actors")


def test_error_names_missing_and_mistyped_columns(spark, awkward):
    invalid_df = (
        read_table(spark, awkward, "actors")
        .drop("has_vehicle")
        .withColumn("id", F.lit("seven"))
    )
    with pytest.raises(
        SourceError,
        match="column id is string, not bigint; column has_vehicle is missing",
    ):
        read_table(spark, {"actors": invalid_df}, "actors")


def test_compatible_types_are_cast_and_extra_columns_dropped(spark, awkward):
    overrides = {
        "id": F.lit(7),
        "has_vehicle": F.lit(True),
        "percentile_rank": F.expr("0.25BD"),
        "extra": F.lit(1),
    }
    actors_df = read_table(
        spark,
        {"actors": read_table(spark, awkward, "actors").withColumns(overrides)},
        "actors",
    )
    assert actors_df.schema.simpleString() == SCHEMAS["actors"].simpleString()
    assert actors_df.select("id", "has_vehicle", "percentile_rank").first() == (
        7,
        1,
        0.25,
    )


def test_versioned_table_can_be_read_as_source(spark, awkward, tmp_path):
    stored_df = write_table(read_table(spark, awkward, "actors"), tmp_path, "Shoppers.")
    assert (
        read_table(spark, {"actors": tmp_path}, "actors").count() == stored_df.count()
    )


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    table.replace(spark.range(3), "first")
    snapshot_df = table.read()
    table.replace(spark.range(2), "second")
    assert (read_sorted_rows(table), table.version().description) == (
        [(0,), (1,)],
        "second",
    )
    assert snapshot_df.count() == 3
    assert len(table.unused_folders()) == 1


def test_failed_and_interrupted_writes_leave_table_unchanged(spark, table):
    table.replace(spark.range(1), "first")
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('bad row'), id) AS id"
            ),
            "failed",
        )
    with crash_before_publish(table.path):
        table.replace(spark.range(5), "stopped")
    assert (read_sorted_rows(table), table.version().description) == ([(0,)], "first")


def test_read_before_first_write_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize(
    "first_rows",
    [3, 5000],
    ids=["changes outweigh the table", "table outweighs the changes"],
)
@pytest.mark.parametrize("layout", ["table", "parted"])
def test_upserts_replace_rows_by_key_across_compaction(
    spark, request, layout, monkeypatch, first_rows
):
    table = request.getfixturevalue(layout)
    monkeypatch.setattr(store, "MAX_CHANGE_FOLDERS", 2)
    loads = [
        {key: [key * 7919] for key in range(first_rows)},
        {None: [1], 1: [2, 2, 3]},
        {0: [], 2: []},
        {None: [4], 2: [5]},
        {1: [], -1: []},
    ]
    expected = {}
    for load in loads:
        rows = [
            (key, value, value is None)
            for key, values in load.items()
            for value in values or [None]
        ]
        table.upsert(
            frame(spark, f"k int, v int, {REMOVED} boolean", rows), ["k"], "test"
        )
        expected |= load
        expected_rows = (
            (key, value) for key, values in expected.items() for value in values
        )
        assert read_sorted_rows(table) == sorted(expected_rows, key=str)
        assert len(table.version().changes) <= 2
        for name in table.version().names:
            assert_same_rows(spark.table(name), table.read())


def test_reads_prune_partitions_and_empty_write_is_readable(spark, parted):
    parted.upsert(frame(spark, "k int, v int", []), ["k"], "test")
    assert spark.table("parted").columns == ["k", "v"]
    parted.upsert(
        frame(spark, "k int, v int", [(key, 0) for key in range(6)]), ["k"], "test"
    )
    assert parted.upsert(
        frame(spark, "k int, v int", [(4, 1)]), ["k"], "test"
    ).collect() == [(4, 1)]
    with recording_parts_read() as partitions_read:
        assert sorted(
            parted.read_parts_of(frame(spark, "k int", [(7,)])).collect()
        ) == [(1, 0), (4, 1)]
    assert partitions_read == {"parted": {1}}
    assert parted.read([]).isEmpty()


def test_expand_months_crosses_year_boundaries():
    assert expand_months([202501, 202512, NULL_MONTH], 1, 1) == [
        NULL_MONTH,
        202412,
        202501,
        202502,
        202511,
        202512,
        202601,
    ]


def test_upsert_rejects_schema_or_key_mismatch(spark, table):
    table.replace(spark.range(1), "test")
    with pytest.raises(ValueError, match="columns and key"):
        table.upsert(spark.range(1).toDF("other"), ["other"], "test")
    table.append(spark.range(1), "test")
    with pytest.raises(ValueError, match="columns and key"):
        table.upsert(spark.range(1), ["id"], "test")


def test_registered_view_exposes_rows_and_description(spark, table):
    table.append(spark.range(2), "first")
    table.append(spark.range(1), "Each shopper's rows.")
    table.register("registered_rows")
    assert sorted(row.id for row in spark.table("registered_rows").collect()) == [
        0,
        0,
        1,
    ]
    assert (
        spark.catalog.getTable("registered_rows").description == "Each shopper's rows."
    )


def test_catalog_view_reflects_only_committed_writes(spark, table):
    def get_view_state() -> tuple[list, str]:
        return (
            sorted(spark.sql("SELECT * FROM followed").collect()),
            spark.catalog.getTable("followed").description,
        )

    write_table(spark.range(1), table.path, "first", "followed")
    with crash_before_publish(table.path):
        table.replace(spark.range(5), "stopped")
    assert get_view_state() == ([(0,)], "first")
    table.replace(spark.range(2).selectExpr("id", "'new' AS added"), "It's second")
    assert get_view_state() == ([(0, "new"), (1, "new")], "It's second")
    assert not any(
        folder in file
        for file in spark.table("followed").inputFiles()
        for folder in table.unused_folders()
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_history_base_is_cast_to_declared_schema_in_any_time_zone(
    spark, awkward, configure, zone
):
    configure("spark.sql.session.timeZone", "UTC")
    base_df = read_history_base(spark, awkward).withColumns(
        {"tip_change_ratio": F.lit(2.0), "extra": F.lit(1)}
    )
    timestamp_casts = {
        name: F.col(name).cast("timestamp")
        for name, dtype in base_df.dtypes
        if dtype == "timestamp_ntz"
    }
    int_casts = {
        name: F.col(name).cast("int")
        for name in ("shopper_id", "region_id", "tip_change_ratio")
    }
    recast_df = materialize(base_df.withColumns(timestamp_casts | int_casts))
    configure("spark.sql.session.timeZone", zone)
    assert_same_rows(read_history_base(spark, {"history_base": recast_df}), base_df)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert not any(SharedPath(spark, file).exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_files = []

    def build():
        intermediate_files.extend(
            (intermediate_df := materialize(spark.range(3))).inputFiles()
        )
        return intermediate_df.filter("id > 0")

    assert materialize_with_cleanup(spark, build).count() == 2
    assert intermediate_files and not any(
        SharedPath(spark, file).exists() for file in intermediate_files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
