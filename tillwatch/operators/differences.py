"""Diff two tables as multisets of rows and identify the columns that changed.

Floating-point sums differ in their last digits between builds, so doubles are compared within a tolerance. A tolerance
join condition does not scale, and rounding would separate close values on either side of a rounding boundary. Instead,
each column's values are sorted per key and close neighbours are linked into clusters (the ``chain`` column). Matching
rows then fall in the same cluster in every column, which provides a grouping key.

DataFrames that grow with the diff use sort-merge joins. Spark estimates their size from the compressed files, even
after rows are exploded into cells, and would otherwise collect a table hundreds of times larger than estimated on the
driver to broadcast it.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import multiset_hash, named, quoted
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import RunningTotal
from tillwatch.operators.sweeps import Timeline, sweep
from tillwatch.sources.scratch import materialize

CHANGE = "row_change"
TOLERANCE = 1e-9

_COPIES_AT_ONCE = 10_000
# Broadcasting this many key hashes takes about 50 MB.
_MOST_BROADCAST_KEYS = 1_000_000


class TableDiff(NamedTuple):
    """Row-level and key-level differences between two tables.

    ``rows`` holds the unmatched rows, including duplicates, with ``CHANGE`` set to 'removed' or 'added'.

    ``keys`` holds each key with an unmatched row, along with its ``change_type``, ``rows_old``, ``rows_new``,
    ``rows_removed`` and ``rows_added``. For keys in both tables, ``changed_columns`` is the sorted list of columns
    whose set of values differs.
    """

    rows: DataFrame
    keys: DataFrame


def diff_tables(
    old: DataFrame, new: DataFrame, key: str, tolerance: float = TOLERANCE
) -> TableDiff:
    """Match equal old and new rows one-to-one and report the rest, so that old - removed + added equals new.

    Comparisons are null-safe, including on the key. Doubles match within ``tolerance``, absolute or relative. Both
    tables are scanned twice. The first pass shuffles only a digest per key. The second shuffles only the rows of keys
    whose digests differ, unless there are too many such keys to broadcast.
    """
    if schema_mismatches := set(old.dtypes) ^ set(new.dtypes):
        raise ValueError(
            f"the tables differ in the columns {', '.join(sorted({name for name, _ in schema_mismatches}))}"
        )
    float_columns = [name for name, dtype in old.dtypes if dtype in ("double", "float")]
    exact_columns = [name for name in old.columns if name not in float_columns]
    # Wrap the key in a struct to make joins null-safe.
    struct_columns = named(
        key=F.struct(F.col(quoted(key))), row=F.struct(*map(quoted, old.columns))
    )
    sides = {"old": old.select(*struct_columns), "new": new.select(*struct_columns)}

    candidate_keys_df = materialize(_find_differing_keys(sides, old.columns))
    tagged_dfs = [
        df.select("*", F.lit(side == "old").alias("is_old"))
        for side, df in sides.items()
    ]
    row_counts_df = materialize(
        _rows_of(candidate_keys_df, DataFrame.union(*tagged_dfs))
        .groupBy("key", "in_both", "row")
        .agg(*named(old=F.count_if("is_old"), new=F.count_if(~F.col("is_old"))))
        .withColumn("id", F.monotonically_increasing_id())
    )
    comparable_df = row_counts_df.filter("in_both").withColumn(
        "numbers", _to_cell_array(float_columns).cast("array<double>")
    )
    clusters_df = materialize(
        _cluster_close_values(
            _collect_distinct_values(comparable_df, F.col("numbers")), tolerance
        )
    )
    unmatched_df = materialize(
        _find_unpaired_rows(
            row_counts_df,
            _match_within_tolerance(
                comparable_df, clusters_df, exact_columns, tolerance
            ),
        )
    )

    exact_values_df = _collect_distinct_values(
        comparable_df,
        F.array(
            *(F.xxhash64(cell, cell.isNull()) for cell in map(_cell, exact_columns))
        ),
    )
    changed_columns_df = _resolve_column_names(
        exact_values_df.filter("in_old <> in_new"), exact_columns
    ).union(
        _resolve_column_names(
            _find_unmatched_values(clusters_df, tolerance), float_columns
        )
    )
    return TableDiff(
        _explode_copies(unmatched_df),
        _summarize_changes(candidate_keys_df, unmatched_df, changed_columns_df, key),
    )


def _cell(column: str) -> Column:
    return F.col("row")[column]


def _to_cell_array(columns: Sequence[str]) -> Column:
    return F.array(*map(_cell, columns))


def _is_close_sql(one: str, other: str, tolerance: float) -> str:
    abs_diff = f"abs({one} - {other})"
    return f"({abs_diff} <= {tolerance!r}D * greatest(1D, abs({one}), abs({other})) AND {abs_diff} < DOUBLE('Infinity'))"


def _find_differing_keys(
    sides: dict[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    old_digests_df, new_digests_df = (
        df.groupBy("key").agg(
            F.count("*").alias(f"rows_{side}"),
            multiset_hash(*map(_cell, columns)).alias(side),
        )
        for side, df in sides.items()
    )
    differing_df = old_digests_df.join(new_digests_df, "key", "full").filter(
        "old IS DISTINCT FROM new"
    )
    counts = (f"coalesce(rows_{side}, 0) AS rows_{side}" for side in sides)
    return differing_df.selectExpr(
        "key", *counts, "old IS NOT NULL AND new IS NOT NULL AS in_both"
    )


def _rows_of(candidate_keys_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``rows`` to the candidate keys and attach each key's ``in_both`` flag."""
    if candidate_keys_df.count() <= _MOST_BROADCAST_KEYS:
        hashes_df = candidate_keys_df.select(F.xxhash64("key").alias("hash"))
        rows = rows.join(
            F.broadcast(hashes_df), F.xxhash64("key") == F.col("hash"), "left_semi"
        )
    return lookup_join(
        rows, candidate_keys_df.select("key", "in_both").hint("merge"), "key", "inner"
    )


def _collect_distinct_values(rows: DataFrame, cells: Column) -> DataFrame:
    """Return the distinct values per key and index (``place``) of ``cells``, flagging which tables contain them."""
    return (
        rows.select("key", "old", "new", F.posexplode(cells).alias("place", "value"))
        .groupBy("key", "place", "value")
        .agg(F.expr("max(old) > 0 AS in_old"), F.expr("max(new) > 0 AS in_new"))
    )


def _cluster_close_values(values_df: DataFrame, tolerance: float) -> DataFrame:
    """Cluster neighbouring values within ``tolerance``, setting ``chain`` to the smallest value in each cluster."""

    def assign_clusters(timeline: Timeline) -> DataFrame:
        return (
            timeline.with_earlier(RunningTotal("below", "max", "value"))
            .with_columns(
                opening=f"IF({_is_close_sql('below', 'value', tolerance)}, NULL, value)"
            )
            .with_earlier(RunningTotal("opened", "max", "opening"))
            .rows.selectExpr(*values_df.columns, "coalesce(opening, opened) AS chain")
        )

    # Sort nulls first so that they stay in their own cluster.
    sortable_df = materialize(
        values_df.withColumn(
            "order", F.struct(F.isnotnull("value"), F.coalesce("value", F.lit(0.0)))
        )
    )
    return sweep(sortable_df, ["key", "place"], ["order"], assign_clusters)


def _find_unmatched_values(clusters_df: DataFrame, tolerance: float) -> DataFrame:
    """Return the values in either table that have no value within ``tolerance`` in the other."""
    neighbours = {}
    for name, agg_func, order in (("below", F.max, F.asc), ("above", F.min, F.desc)):
        running_window = Window.partitionBy("key", "place", "chain").orderBy(
            order("value")
        )
        nearest_new, nearest_old = (
            agg_func(F.when(F.col(side), F.col("value"))).over(running_window)
            for side in ("in_new", "in_old")
        )
        neighbours[name] = F.when(F.col("in_old"), nearest_new).otherwise(nearest_old)
    has_match = " OR ".join(
        _is_close_sql("value", name, tolerance) for name in neighbours
    )
    return clusters_df.withColumns(neighbours).filter(
        f"in_old <> in_new AND ({has_match}) IS NOT TRUE"
    )


def _resolve_column_names(values_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return values_df.select(
        "key",
        F.get(F.lit(list(columns)).cast("array<string>"), "place").alias("column"),
    )


def _match_within_tolerance(
    rows: DataFrame,
    clusters_df: DataFrame,
    exact_columns: Sequence[str],
    tolerance: float,
) -> DataFrame:
    """For each row ``id``, count the copies without an exact match that can be ``paired`` within ``tolerance``."""

    def match_group(group: list[dict]) -> list[dict]:
        match_counts = {row["id"]: 0 for row in group}
        for old in (row for row in group if row["spare"] > 0):
            for new in (row for row in group if row["spare"] < 0):
                value_pairs = (
                    (a, b)
                    for a, b in zip(old["numbers"], new["numbers"])
                    if a is not None and math.isfinite(a)
                )
                if all(
                    math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                    for a, b in value_pairs
                ):
                    num_copies = min(
                        old["spare"] - match_counts[old["id"]],
                        -new["spare"] - match_counts[new["id"]],
                    )
                    match_counts[old["id"]] += num_copies
                    match_counts[new["id"]] += num_copies
        return [
            {"id": row_id, "paired": num_copies}
            for row_id, num_copies in match_counts.items()
        ]

    @F.arrow_udf("array<struct<id: long, paired: long>>")
    def match_groups(groups: pa.Array) -> pa.Array:
        return pa.array(map(match_group, groups.to_pylist()))

    surplus_df = rows.filter("old <> new").withColumn(
        "spare", F.col("old") - F.col("new")
    )
    cluster_map_df = (
        surplus_df.select("id", "key", F.posexplode("numbers").alias("place", "value"))
        .join(
            clusters_df.filter("chain <> value").hint("merge"),
            ["key", "place", "value"],
        )
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "chain"))).alias(
                "moves"
            )
        )
    )
    cluster_ids = F.transform(
        "numbers",
        lambda value, index: F.coalesce(F.try_element_at("moves", index), value),
    )
    # Each group holds only distinct rows that agree to about nine digits in every column.
    return (
        surplus_df.join(cluster_map_df.hint("merge"), "id", "left")
        .groupBy("key", F.struct(*map(_cell, exact_columns)), cluster_ids)
        .agg(
            F.sort_array(F.collect_list(F.struct("numbers", "id", "spare"))).alias(
                "group"
            )
        )
        .filter(F.size("group") > 1)
        .select(F.inline(match_groups("group")))
    )


def _find_unpaired_rows(row_counts_df: DataFrame, pairs: DataFrame) -> DataFrame:
    change_expr = f"IF(old > new, 'removed', 'added') AS {CHANGE}"
    copies_expr = "abs(old - new) - coalesce(paired, 0) AS copies"
    surplus_df = row_counts_df.filter("old <> new").join(
        pairs.hint("merge"), "id", "left"
    )
    return surplus_df.selectExpr("key", "row", change_expr, copies_expr).filter(
        "copies > 0"
    )


def _explode_copies(unmatched_df: DataFrame) -> DataFrame:
    return (
        unmatched_df.selectExpr(
            "*", f"explode(sequence(1, copies, {_COPIES_AT_ONCE})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_COPIES_AT_ONCE - 1}, copies)))",
        )
        .select("row.*", CHANGE)
    )


def _summarize_changes(
    candidate_keys_df: DataFrame,
    unmatched_df: DataFrame,
    changed_columns_df: DataFrame,
    key: str,
) -> DataFrame:
    counts = (
        F.expr(f"sum(IF({CHANGE} = '{change}', copies, 0)) AS rows_{change}")
        for change in ("removed", "added")
    )
    columns_by_key_df = (
        changed_columns_df.distinct()
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("column")).alias("columns"))
    )
    return (
        candidate_keys_df.join(
            unmatched_df.groupBy("key").agg(*counts).hint("merge"), "key"
        )
        .join(columns_by_key_df.hint("merge"), "key", "left")
        .selectExpr(
            f"key.{quoted(key)}",
            "CASE WHEN rows_old = 0 THEN 'added' WHEN rows_new = 0 THEN 'removed' ELSE 'changed' END AS change_type",
            *(f"rows_{suffix}" for suffix in ("old", "new", "removed", "added")),
            "IF(in_both, coalesce(columns, array()), NULL) AS changed_columns",
        )
    )
