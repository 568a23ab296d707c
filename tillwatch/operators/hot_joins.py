"""Skewed many-to-many joins, with hot keys salted according to their output size.

Adaptive query execution detects skew from the bytes a task reads. It cannot tell that 3,000 rows on each side produce
nine million, and it cannot split the right side of a left join at all. Each hot key is therefore salted on a 2D grid:
left rows hash to a grid row, right rows hash to a grid column, and every cell is joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import quoted
from tillwatch.operators.skew import MAX_SPLITS, get_min_hot_rows

# Optional weight column on a counted side: the number of join input rows that each of its rows represents.
ROW_WEIGHT = "_stands_for"


@dataclass(frozen=True)
class HotKeys:
    """Join keys whose output is too large for one task, with their distinct row counts on each side."""

    key: str
    sizes: pa.Table
    piece_size: int

    @classmethod
    def among(cls, key: str, **sides: DataFrame | Sequence[str]) -> HotKeys:
        """Detect hot keys in the join of the named sides. A side given as column names is a projection of the first.

        The first pass reads only the keys. Full rows are read only if it finds candidates, to get distinct counts.
        Only the largest ``MAX_SPLITS`` keys are kept, since any other has less than ``1 / MAX_SPLITS`` of all rows.
        """
        first_name, first_df = next(iter(sides.items()))
        piece_size = get_min_hot_rows(first_df.sparkSession)
        side_dfs = {
            name: side for name, side in sides.items() if isinstance(side, DataFrame)
        }
        count_product = math.prod(
            F.greatest(name if name in side_dfs else first_name, F.lit(1.0))
            for name in sides
        )
        output_rows = F.when(F.isnull(key), F.col(first_name)).otherwise(count_product)
        candidates_df = (
            _count_rows_per_side(key, side_dfs)
            .filter(output_rows > piece_size)
            .orderBy(output_rows.desc())
            .limit(MAX_SPLITS)
        )
        sizes = candidates_df.toArrow()
        if sizes.num_rows:
            candidate_keys_df = F.broadcast(
                first_df.sparkSession.createDataFrame(sizes.select([key])).toDF(
                    "_suspect"
                )
            )
            is_candidate = F.col(key).eqNullSafe(F.col("_suspect"))
            all_dfs = {
                name: (
                    side_dfs[name]
                    if name in side_dfs
                    else first_df.select(*sides[name])
                )
                for name in sides
            }
            distinct_dfs = {
                name: df.join(candidate_keys_df, is_candidate, "left_semi").distinct()
                for name, df in all_dfs.items()
            }
            sizes = _count_rows_per_side(key, distinct_dfs).toArrow()
        return cls(key, sizes, piece_size)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, reusing the join's shuffle when there are no hot keys."""
        return (df if self.sizes.num_rows else df.repartition(self.key)).distinct()

    def join(
        self, sides: Mapping[str, DataFrame], inner: Collection[str] = ()
    ) -> DataFrame:
        """Join each side to the first in order, using a left join unless the side is named in ``inner``.

        A side that was not counted is assumed to be an aggregate with at most one row per key. Without hot keys, these
        are plain joins that all share one partitioning.
        """
        (first_name, joined_df), *other_sides = sides.items()
        left_counts = self._rows_of(first_name)
        stable_columns = joined_df.columns
        for name, right_df in other_sides:
            right_counts = np.where(
                self.sizes[self.key].is_null(), 1.0, self._rows_of(name)
            )
            # Keep aggregates out of the salt: a floating-point sum can change on task retry and move its row to another cell.
            if name in self.sizes.column_names:
                stable_columns = [*stable_columns, *right_df.columns]
            grids = self._grids(left_counts, right_counts)
            how = "inner" if name in inner else "left"
            joined_df = (
                self._on_grids(joined_df, right_df, how, grids, stable_columns)
                if len(grids)
                else joined_df.join(right_df, self.key, how)
            )
            left_counts = left_counts * right_counts
        return joined_df

    def join_distinct(self, sides: Mapping[str, DataFrame]) -> DataFrame:
        """Deduplicate wide DataFrames and join them as in :meth:`join`.

        Hashing wide rows and copying them field by field costs more than the join itself. Without hot keys, each row is
        shuffled as a single struct instead and deduplicated in the sort that the sort-merge join already requires.
        """
        if self.sizes.num_rows:
            return self.join({name: self.distinct(df) for name, df in sides.items()})
        packed_dfs = {
            name: _deduplicate_and_pack(df, self.key, f"_{name}").hint("merge")
            for name, df in sides.items()
        }
        return self.join(packed_dfs).select(self.key, *(f"_{name}.*" for name in sides))

    def _rows_of(self, side: str) -> np.ndarray:
        return (
            np.maximum(self.sizes[side], 1.0)
            if side in self.sizes.column_names
            else np.ones(len(self.sizes))
        )

    def _grids(self, left_counts: np.ndarray, right_counts: np.ndarray) -> pa.Table:
        """Return grid dimensions for keys that need salting, balancing both sides per cell to minimize replication."""
        num_cells = np.minimum(
            np.ceil(left_counts * right_counts / self.piece_size), MAX_SPLITS
        )
        heights = np.clip(
            np.rint(np.sqrt(num_cells * left_counts / right_counts)), 1, num_cells
        ).astype(np.int32)
        widths = np.ceil(num_cells / heights).astype(np.int32)
        return pa.table(
            {"_hot": self.sizes[self.key], "_height": heights, "_width": widths}
        ).filter(num_cells > 1)

    def _on_grids(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str,
        grids: pa.Table,
        stable_columns: Collection[str],
    ) -> DataFrame:
        """Join on the key and grid cell, deriving each row's salt from a hash of its ``stable_columns``."""
        spark = left_df.sparkSession
        grids_df = F.broadcast(spark.createDataFrame(grids))
        num_cells = int(
            grids["_height"].to_numpy().astype(np.int64) @ grids["_width"].to_numpy()
        )
        # An explicit partition count stops AQE from coalescing these partitions because of their small input size.
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            min(num_cells, MAX_SPLITS),
        )

        def salt_and_replicate(
            df: DataFrame, salted_dim: str, replicated_dim: str
        ) -> DataFrame:
            hash_columns = quoted(
                *(column for column in df.columns if column in stable_columns)
            )
            with_grid_df = df.join(
                grids_df, F.col(self.key).eqNullSafe(F.col("_hot")), "left"
            ).fillna(1, [salted_dim, replicated_dim])
            return (
                with_grid_df.withColumn(
                    f"_at{salted_dim}",
                    F.expr(f"INT(pmod(xxhash64({hash_columns}), {salted_dim}))"),
                )
                .withColumn(
                    f"_at{replicated_dim}",
                    F.explode(F.sequence(F.lit(0), F.col(replicated_dim) - 1)),
                )
                .repartition(num_partitions, self.key, "_at_height", "_at_width")
                .drop("_hot", "_height")
            )

        salted_right_df = salt_and_replicate(
            right_df.filter(F.isnotnull(self.key)), "_width", "_height"
        ).withColumnRenamed("_width", "_met")
        joined_df = salt_and_replicate(left_df, "_height", "_width").join(
            salted_right_df, [self.key, "_at_height", "_at_width"], how
        )
        # A key with several grid columns always has right rows, so drop left replicas with no match in their own column.
        return joined_df.filter("_met IS NOT NULL OR _width = 1").drop(
            "_at_height", "_at_width", "_width", "_met"
        )


def _deduplicate_and_pack(df: DataFrame, key: str, struct_name: str) -> DataFrame:
    """Deduplicate rows and pack the non-key columns into a struct. Adding zero normalizes -0.0, as ``distinct`` does."""
    fields = (
        (
            f"`{column}` + {dtype}(0) AS `{column}`"
            if dtype in ("double", "float")
            else quoted(column)
        )
        for column, dtype in df.drop(key).dtypes
    )
    is_duplicate = f"{struct_name} <=> lag({struct_name}) OVER (PARTITION BY `{key}` ORDER BY {struct_name}) AS _is_copy"
    packed_df = df.selectExpr(
        quoted(key), f"struct({', '.join(fields)}) AS {struct_name}"
    )
    return (
        packed_df.selectExpr("*", is_duplicate).filter("NOT _is_copy").drop("_is_copy")
    )


def _count_rows_per_side(key: str, sides: Mapping[str, DataFrame]) -> DataFrame:
    def row_weight(df: DataFrame) -> Column:
        return (
            F.coalesce(ROW_WEIGHT, F.lit(1.0))
            if ROW_WEIGHT in df.columns
            else F.lit(1.0)
        )

    tagged_dfs = (
        df.select(key, F.lit(index), row_weight(df))
        for index, df in enumerate(sides.values())
    )
    sums = (
        F.expr(f"sum(IF(_side = {index}, _rows, 0D)) AS `{name}`")
        for index, name in enumerate(sides)
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .toDF(key, "_side", "_rows")
        .groupBy(key)
        .agg(*sums)
    )
