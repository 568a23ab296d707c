"""Read source tables by logical name and validate them against their declared schemas.

Every job takes a ``source``: either a directory containing ``<name>.parquet`` for each table, or a mapping
from logical names to paths or DataFrames. A path may also be another job's target, and DataFrames allow catalog
tables and other formats to be used as input. Timezone-aware timestamps are converted to timezone-naive UTC.
"""

from collections.abc import Iterable, Mapping
from functools import partial
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillwatch.functions.columns import multiset_hash
from tillwatch.session import run_concurrently
from tillwatch.sources.schemas import DOUBLE, FLAG, LONG, SCHEMAS, TEXT, TIME
from tillwatch.sources.store import VersionedTable

Source = str | PathLike | Mapping[str, str | PathLike | DataFrame]

_COMPATIBLE_TYPES = {
    LONG: (IntegralType,),
    FLAG: (IntegralType, BooleanType),
    DOUBLE: (NumericType,),
    TEXT: (StringType,),
    TIME: (TimestampNTZType, TimestampType),
}


class SourceError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


def resolve_table(source: Source, name: str) -> str | DataFrame:
    """Resolve a logical table name to its path or DataFrame."""
    if not isinstance(source, Mapping):
        return f"{source}/{name}.parquet"
    if name not in source:
        raise SourceError(
            f"table {name} is missing: the source names only {sorted(source)}"
        )
    return source[name] if isinstance(source[name], DataFrame) else str(source[name])


def open_table(
    spark: SparkSession,
    source: Source,
    name: str,
    required_columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table with all of its columns, validating ``required_columns`` (by default, all declared columns).

    Declared columns with a compatible type are cast to their declared type; all others pass through unchanged.
    """
    table = resolve_table(source, name)
    if isinstance(table, str):
        table = _read_parquet(spark, table, name)
    declared_schema = SCHEMAS[name]
    actual_types = {field.name: field.dataType for field in table.schema}
    errors = []
    for column in required_columns or declared_schema.names:
        expected_type = declared_schema[column].dataType
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif not isinstance(actual_types[column], _COMPATIBLE_TYPES[expected_type]):
            errors.append(
                f"column {column} is {actual_types[column].simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SourceError(f"table {name}: {'; '.join(errors)}")
    casts = {
        field.name: _cast_to_declared_type(field.name, actual_type, field.dataType)
        for field in declared_schema
        if isinstance(
            actual_type := actual_types.get(field.name),
            _COMPATIBLE_TYPES[field.dataType],
        )
        and actual_type != field.dataType
    }
    return table.withColumns(casts) if casts else table


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with exactly its declared columns and types."""
    df = open_table(spark, source, name)
    return df if df.columns == SCHEMAS[name].names else df.select(*SCHEMAS[name].names)


def read_tables(
    spark: SparkSession, source: Source, *names: str
) -> dict[str, DataFrame]:
    """Read several tables, listing files and validating schemas concurrently. The result is itself a valid source."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, *(partial(read_table, spark, source, name) for name in names)
            ),
        )
    )


def fingerprint(spark: SparkSession, source: Source, *names: str) -> str | None:
    """Hash the path, size and modification time of every file in the given tables.

    Return ``None`` if any table is a DataFrame, since its rows can change even when its files do not.
    """
    paths = [resolve_table(source, name) for name in names]
    if any(isinstance(path, DataFrame) for path in paths):
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.agg(multiset_hash("path", "length", "modificationTime")).first()[0]


def _cast_to_declared_type(
    column: str, actual_type: DataType, declared_type: DataType
) -> Column:
    if isinstance(actual_type, TimestampType):
        # A plain cast would give local time in the session time zone rather than UTC.
        return F.expr(
            f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({column}) * INTERVAL 1 MICROSECOND"
        )
    return F.col(column).cast(declared_type)


def _read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    versioned_table = VersionedTable(spark, path)
    if versioned_table.version() is not None:
        return versioned_table.read()
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise SourceError(f"table {name} is missing or unreadable at {path}") from error
