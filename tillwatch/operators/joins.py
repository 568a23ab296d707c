"""Joins against one row per key, structured so that Spark can split a skewed key across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    fact_df: DataFrame, dimension_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a fact table, which may be skewed on any key including null, to a dimension with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which a
    dimension just grouped by the key does not. Adding the key's hash to the join keys forces that shuffle.
    """
    fact_df, dimension_df = (
        df.withColumn("_route", F.hash(key)) for df in (fact_df, dimension_df)
    )
    return fact_df.join(dimension_df, [key, "_route"], how).drop("_route")


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with a null-safe key match in ``right_df``. Both sides may have duplicate keys."""
    return _null_safe_filter_join(left_df, right_df, keys, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no null-safe key match in ``right_df``, the complement of :func:`semi_join`."""
    return _null_safe_filter_join(left_df, right_df, keys, "left_anti")


def _null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(
        *(F.col(key).alias(f"_wanted_{key}") for key in keys)
    ).distinct()
    return left_df.join(
        right_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys],
        how,
    )
