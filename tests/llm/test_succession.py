"""Tests for joining each document to the next, using a sorted list as the reference."""

import pytest
from pyspark.sql import functions as F

from tests.support import frame, plan_of
from tillwatch.llm.succession import join_next_document

BULK_ROWS = [(i * 7 % 150 - 40, "x" * (i % 11)) for i in range(400)]
EDGE_CASE_ROWS = [
    (None, "b"),
    (None, None),
    (2**63 - 1, "last"),
    (2**63 - 1, "last"),
    (-(2**63), ""),
    (3, "y" * 50_000),
]


@pytest.mark.parametrize(
    "rows",
    [BULK_ROWS + EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], [(5, None)], []],
    ids=["repeated and odd ids", "null ids", "one", "none"],
)
def test_joins_each_document_to_next_with_wraparound(spark, rows):
    ordered_rows = [(doc_id, text or "") for doc_id, text in rows]
    ordered_rows.sort(key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    expected = [
        (*row, next_row)
        for row, next_row in zip(ordered_rows, ordered_rows[1:] + ordered_rows[:1])
    ]
    actual = join_next_document(
        frame(spark, "doc_id long, text string", rows), lambda df: df
    ).collect()
    assert sorted(((*row[:2], tuple(row.next)) for row in actual), key=repr) == sorted(
        expected, key=repr
    )


def test_balances_long_texts_with_adjacent_ids_across_partitions_in_one_shuffle(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', IF(id < 100, 100000, 10)) AS text"
    )
    paired_df = join_next_document(docs, lambda df: df, range_bytes=200_000)
    assert plan_of(paired_df).count("Exchange") == 1
    sizes_df = paired_df.select(
        F.spark_partition_id().alias("task"), F.length("next.text").alias("size")
    )
    partition_sizes = [
        size for _, size in sizes_df.groupBy("task").sum("size").collect()
    ]
    assert max(partition_sizes) < 0.05 * sum(partition_sizes)
