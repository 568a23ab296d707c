"""Tests for Parquet column encodings in stored and intermediate tables."""

import pyarrow.parquet as pq

from tests.support import assert_same_rows
from tillwatch.sources.partitions import partition_by_month
from tillwatch.sources.scratch import materialize
from tillwatch.sources.store import VersionedTable, write_table


def test_doubles_and_timestamps_are_not_dictionary_encoded(spark, tmp_path):
    df = spark.range(2000, numPartitions=1).selectExpr(
        "DOUBLE(id % 5) AS Measure",
        "TIMESTAMP_NTZ '2025-01-01' AS time",
        "STRING(id % 3) AS kind",
        "id % 4 AS cases",
    )
    partitioned_table = VersionedTable(
        spark, tmp_path, partitioning=partition_by_month("time")
    )
    partitioned_table.replace(df, "By month.")
    for written_df in (
        materialize(df),
        write_table(df, None, "Whole."),
        partitioned_table.read(),
    ):
        row_group = pq.read_metadata(written_df.inputFiles()[0]).row_group(0)
        column_chunks = map(row_group.column, range(row_group.num_columns))
        assert [
            chunk.path_in_schema for chunk in column_chunks if chunk.has_dictionary_page
        ] == ["kind", "cases"]
        assert_same_rows(written_df, df)
