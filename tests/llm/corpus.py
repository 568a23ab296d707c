"""Helpers for building small synthetic corpora, plus edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import frame
from tillwatch.llm.queries import SCHEMAS

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "number",
    "line",
    "count",
    "digest",
    "first",
    "found",
    "token",
    "_route",
    "_spare0",
    "odd.name",
)

_SYLLABLES = "an ble ción de en er he in keit nd on ou que re sch st th ti ä é".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


# Covers null, blank and very long texts, a duplicate row, a duplicate id, null ids and the int64 min and max ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, generate_text(30_000, "long")),
    (9005, "x" * 70_000),
    (9006, "É 😀 中文字 \u00a0 a\u2028b \x00 \x1c <|endoftext|> it'll"),
    (9007, generate_text(30, "repeated")),
    (9007, generate_text(30, "repeated")),
    (9007, generate_text(30, "same id")),
    (None, generate_text(30, "no id")),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, "two words"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that the conflicting columns are unchanged if present."""
    rows = df.toArrow().to_pylist()
    if CONFLICTING_COLUMNS[-1] in df.columns:
        assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def sort_by_repr(values: Iterable) -> list:
    return sorted(values, key=repr)
