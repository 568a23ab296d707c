"""Test helpers for building small tables and comparing results."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.files import SharedPath
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.store import VersionedTable

at = datetime.fromisoformat


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named source table's schema. Columns omitted from a row are null."""
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[name].names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed to read it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def make_source(
    spark: SparkSession, **tables: Iterable[Mapping]
) -> dict[str, DataFrame]:
    """Return a DataFrame for each source table, keyed by name. Unspecified tables are empty."""
    return {
        name: spark.createDataFrame(
            make_arrow_table(name, tables.get(name, ())), SCHEMAS[name]
        )
        for name in SCHEMAS
    }


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def largest_task_share(rows: DataFrame) -> float:
    partition_sizes = (
        rows.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(partition_sizes.to_pylist()) / sum(partition_sizes.to_pylist())


@contextmanager
def recording_parts_read() -> Iterator[dict[str, set[int | None]]]:
    """Record the partitions selected by each table's scans, keyed by directory name. ``None`` means a full scan."""
    partitions_by_table = defaultdict(set)
    original_read = VersionedTable.read

    def read_and_record(table: VersionedTable, *partitions):
        df = original_read(table, *partitions)
        for partition_filter in re.findall(r"PartitionFilters: \[(.*?)\]", plan_of(df)):
            partition_ids = re.findall(r"\d+", re.sub(r"#\d+", "", partition_filter))
            partitions_by_table[Path(table.path).name].update(
                map(int, partition_ids) if partition_ids else [None]
            )
        return df

    with patch.object(VersionedTable, "read", read_and_record):
        yield partitions_by_table


class SimulatedCrash(Exception):
    """Raised to simulate a failure partway through a run."""


@contextmanager
def stopping(owner: type, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Inject a crash at the first call to ``method`` whose arguments satisfy ``when``, and expect the block to fail."""
    original = getattr(owner, method)

    def maybe_crash(*args):
        if when(*args):
            raise SimulatedCrash("stopped on purpose")
        return original(*args)

    with patch.object(owner, method, maybe_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def crash_before_publish(target: object) -> AbstractContextManager:
    """Simulate a crash after data is written to the table at ``target`` but before the new version is committed."""
    return stopping(
        SharedPath,
        "create_text",
        lambda path, _: str(path).startswith(f"{target}/versions/"),
    )


def write_source(directory: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write the source tables to ``directory`` as Parquet and return its path. Unspecified tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, ())
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
            directory / f"{name}.parquet",
        )
    return str(directory)


def run_sql(sql: str, source: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use atol=1e-9 and rtol=1e-12."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {next((a, b) for a, b in zip(actual_col, expected_col) if a != b)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, source: str) -> None:
    assert_same_rows(actual, run_sql(sql, source))


def assert_table_matches_sql(table: VersionedTable, sql: str, source: str) -> None:
    """Assert that the stored table matches the query result, ignoring column order."""
    stored_df = table.read()
    expected = run_sql(sql, source)
    assert sorted(stored_df.columns) == sorted(expected.column_names)
    assert_same_rows(stored_df, expected.select(stored_df.columns))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by quantized floats, offset so that no short decimal is on a bucket boundary."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = table.drop_columns(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(
            name, pc.floor(pc.add(pc.multiply(table[name], 1e6), 0.3183))
        )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
