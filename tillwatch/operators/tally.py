"""Row counts per key across tables, and summary aggregates for reporting."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows_by_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Return one row per key in any table, including null, with a row count column named after each table's keyword.

    This needs one shuffle of partial counts, whereas outer joins would need one per table and suffer from key skew.
    """
    tagged_dfs = (
        df.select(*keys, F.lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    )
    counts = (
        F.expr(f"count_if(_table = {index}) AS `{name}`")
        for index, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy(*keys).agg(*counts)


def compute_summary_rows(
    df: DataFrame, summaries: Iterable[Sequence[Column]]
) -> DataFrame:
    """Return one row per list of aggregates, all computed in a single pass. A sum over no rows is 0."""
    summary_array = F.array(*(F.struct(*aggregates) for aggregates in summaries))
    return (
        df.agg(summary_array.alias("summaries")).select(F.inline("summaries")).fillna(0)
    )
