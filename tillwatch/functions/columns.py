"""Helpers for building and naming columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(*names: str) -> str:
    """Format column names as a comma-separated, backtick-quoted SQL list."""
    return ", ".join(f"`{name}`" for name in names)


def named(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, preserving argument order."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def equal_flag(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return 1 if both values are non-null and equal, otherwise 0."""
    return F.when(as_column(left) == as_column(right), 1).otherwise(0)


def map_code_to_group(
    code: ColumnOrName, groups: Mapping[str, Iterable[str]]
) -> Column:
    """Return the name of the group containing ``code``, or null if there is no match."""
    map_args = [
        F.lit(value)
        for group, members in groups.items()
        for member in members
        for value in (member, group)
    ]
    return F.try_element_at(F.create_map(*map_args), as_column(code))


def multiset_hash(*columns: ColumnOrName) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent 128-bit hash without collecting them."""
    hash_inputs = [
        expr for column in map(as_column, columns) for expr in (column, column.isNull())
    ]
    return F.concat_ws(
        ":",
        *(
            F.sum(F.xxhash64(F.lit(salt), *hash_inputs).cast("decimal(20, 0)"))
            for salt in (0, 1)
        ),
    )
