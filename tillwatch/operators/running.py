"""Running totals per key that stay parallel under key skew.

Lookbacks, as-of lookups and exact ranks all need the cumulative aggregate of a key's entries at a given
position. A window function computes this, but sends each key to a single task. Hot keys are therefore range
partitioned by position into slices of about equal size, and each slice is offset by the totals of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tillwatch.functions.columns import quoted
from tillwatch.operators.skew import SkewPlan

_SAMPLES_PER_SLICE = 16


class RunningTotal(NamedTuple):
    """A running aggregate of the SQL expression ``of``, which must contribute nothing when entry columns are null."""

    name: str
    how: Literal["sum", "min", "max"]
    of: str

    def running_sql(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        return f"{self.how}({self.of}) {_cumulative_window_sql(partition_by, order_by)} AS `{self.name}`"

    def combined_sql(self, struct_col: str) -> str:
        """Return SQL that merges this total with the field of the same name in ``struct_col``. Either may be null."""
        a = f"`{self.name}`"
        b = f"{struct_col}.`{self.name}`"
        sql_by_agg = {
            "sum": f"coalesce({a} + {b}, {a}, {b})",
            "min": f"least({a}, {b})",
            "max": f"greatest({a}, {b})",
        }
        return f"{sql_by_agg[self.how]} AS {a}"


def running_totals(
    entries: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    position: str,
    totals: Sequence[RunningTotal],
) -> DataFrame:
    """Return each probe row with the totals of its key's entries at or before its position.

    The inputs must share only the key and position columns. Null is a valid key, but positions must not be null,
    and probes should be distinct. Both inputs are read more than once, so materialize them if they are expensive.
    """
    all_df = entries.select(*keys, position).union(probes.select(*keys, position))
    plan = SkewPlan.of(all_df)
    hot_keys = HotKeySlices.choose(all_df, keys, F.array(position), plan)
    if hot_keys is None:
        return _read_running_totals(entries, probes, keys, position, totals, plan.tasks)
    non_hot_df = _read_running_totals(
        hot_keys.leave_out(entries),
        hot_keys.leave_out(probes),
        keys,
        position,
        totals,
        plan.tasks,
    )
    return non_hot_df.unionByName(
        hot_keys.running_totals(entries, probes, position, totals)
    )


def interleave(
    entries: DataFrame,
    probes: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Union entries and probes with an ``_is_probe`` flag, then partition and sort them for window functions.

    Entry-only columns are packed into a struct during the shuffle and sort to keep probe rows narrow.
    """
    shared_cols = [column for column in entries.columns if column in probes.columns]
    packed_df = entries.select(
        *shared_cols,
        F.expr(f"struct({quoted(*entries.drop(*shared_cols).columns)}) AS _entry"),
    )
    return (
        probes.unionByName(packed_df, allowMissingColumns=True)
        .repartition(num_partitions, *partition_by)
        .sortWithinPartitions(*partition_by, *order_by)
        .selectExpr(
            *map(quoted, probes.columns), "_entry IS NULL AS _is_probe", "_entry.*"
        )
    )


class HotKeySlices:
    """The hot keys and the cut points that split each into slices. These affect partitioning only, never results.

    The cut points of all keys are stored in one array, and slice ``i + 1`` starts at cut point ``i``. A position with
    more rows than fit in a slice appears as a repeated cut point. Its entries then contribute only to the slice
    offsets, and its probes are distributed across the slices that start there.
    """

    @classmethod
    def choose(
        cls, df: DataFrame, keys: Sequence[str], positions: Column, plan: SkewPlan
    ) -> HotKeySlices | None:
        """Compute slices for rows that each touch a short array of ``positions``. Return ``None`` if no key is hot.

        Hot keys are detected from a sample, whose evenly spaced quantiles become the cut points. There are only a few
        per split, so ``MAX_SPLITS`` bounds the data that is collected and broadcast.
        """
        if plan.rows <= plan.piece_size:
            return None
        stride = min(_SAMPLES_PER_SLICE, plan.piece_size)
        key_window = Window.partitionBy(*keys)
        cuts_df = (
            df.sample(stride / plan.piece_size, seed=0)
            .select(
                *keys,
                positions.alias("_positions"),
                F.count("*").over(key_window).alias("_sampled"),
            )
            .filter(F.col("_sampled") >= stride)
            .select(*keys, F.explode("_positions").alias("_cut"))
            .withColumn("_rank", F.row_number().over(key_window.orderBy("_cut")))
            .filter(F.col("_rank") % stride == 0)
            .withColumn(
                "_times_cut", F.count("*").over(Window.partitionBy(*keys, "_cut"))
            )
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(F.struct("_cut", "_times_cut"))).alias(
                    "_cuts"
                )
            )
        )
        cuts_by_key = cuts_df.toArrow()
        return (
            cls(df.sparkSession, cuts_by_key, cuts_df.schema, plan.tasks)
            if cuts_by_key.num_rows
            else None
        )

    def __init__(
        self,
        spark: SparkSession,
        cuts_by_key: pa.Table,
        schema: StructType,
        num_partitions: int,
    ):
        """``schema`` is the Spark schema of ``cuts_by_key``. Without it, Spark would add a time zone to timestamps."""
        *key_fields, cuts_field = schema
        cuts = cuts_by_key[cuts_field.name].combine_chunks()
        ranges = [
            *(cuts_by_key[key.name] for key in key_fields),
            cuts.offsets[:-1],
            cuts.offsets[1:],
        ]
        range_schema = StructType(
            [StructField(f"_hot_{key.name}", key.dataType) for key in key_fields]
        )
        range_schema.add("_first", "integer").add("_end", "integer")
        arrays = [
            pa.ListArray.from_arrays([0, len(field)], field)
            for field in cuts.values.flatten()
        ]
        array_schema = StructType(
            [
                StructField(f.name, ArrayType(f.dataType))
                for f in cuts_field.dataType.elementType
            ]
        )
        self._keys = [key.name for key in key_fields]
        self._tasks = num_partitions
        self._ranges = spark.createDataFrame(
            pa.table(ranges, range_schema.names), range_schema
        )
        self._cuts = spark.createDataFrame(
            pa.table(arrays, array_schema.names), array_schema
        )
        self._most_cuts = max(cuts.value_lengths().to_pylist())

    def leave_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._join_ranges(df, "left_anti")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._join_ranges(df, "left_semi")

    def numbered(self, df: DataFrame, position: str) -> DataFrame:
        """Return the hot key rows with a ``_slice`` index that increases with position."""
        return self._place(df, position).selectExpr(
            *map(quoted, df.columns), "_cuts_before AS _slice"
        )

    def running_totals(
        self,
        entries: DataFrame,
        probes: DataFrame,
        position: str,
        totals: Sequence[RunningTotal],
    ) -> DataFrame:
        """Compute the module-level :func:`running_totals` for the hot keys only."""
        salt_sql = f"IF(_cuts_here = 0, 0, 1 + pmod(hash({quoted(*probes.columns)}), _cuts_here))"
        probe_slice = F.expr(f"_cuts_before + {salt_sql} AS _slice")
        # Drop entries at a cut point. A filter would be pushed down into the binary search and triple at every step.
        entry_slice = F.expr(
            "explode(IF(_cuts_here = 0, array(_cuts_before), NULL)) AS _slice"
        )
        located_entries = self._place(entries, position)
        interior_entries = located_entries.select(*entries.columns, entry_slice)
        totals_df = _read_running_totals(
            interior_entries.unionByName(
                self._openings(located_entries, totals), allowMissingColumns=True
            ),
            self._place(probes, position).select(*probes.columns, probe_slice),
            [*self._keys, "_slice"],
            position,
            totals,
            self._tasks,
            f"first(_opening) {_cumulative_window_sql([*self._keys, '_slice'], [position])} AS _opening",
        )
        return totals_df.selectExpr(
            *map(quoted, probes.columns),
            *(total.combined_sql("_opening") for total in totals),
        )

    def _openings(
        self, located_entries: DataFrame, totals: Sequence[RunningTotal]
    ) -> DataFrame:
        """Return one offset row per slice with the totals of all preceding entries. Its null position sorts first."""
        keys = (F.col(f"_hot_{key}").alias(key) for key in self._keys)
        all_slices = self._ranges.select(
            *keys, F.expr("explode(sequence(_first + 1, _end)) AS _slice")
        )
        slice_totals = (total._replace(of=quoted(total.name)) for total in totals)
        offsets_sql = ", ".join(
            total.running_sql(self._keys, ["_slice"]) for total in slice_totals
        )
        return (
            located_entries.withColumn("_slice", F.col("_cuts_before") + 1)
            .unionByName(all_slices, allowMissingColumns=True)
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    F.expr(f"{total.how}({total.of}) AS `{total.name}`")
                    for total in totals
                )
            )
            .select(*self._keys, "_slice", F.expr(f"struct({offsets_sql}) AS _opening"))
        )

    def _join_ranges(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self._keys
        ]
        return df.join(F.broadcast(self._ranges), join_condition, how)

    def _place(self, df: DataFrame, position: str) -> DataFrame:
        """Return the hot key rows with the number of cut points before and at their position, using binary search."""
        cut_points, cut_counts = (
            self._cuts.select(column).scalar() for column in self._cuts.columns
        )
        low = F.col("_cuts_before")
        target = F.col(position)

        def get_cut(index: Column) -> Column:
            return F.when(index < F.col("_end"), F.get(cut_points, index))

        df = self._join_ranges(df, "inner").withColumnRenamed("_first", "_cuts_before")
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate = low + 2**power
            df = df.withColumn(
                "_cuts_before",
                F.when(get_cut(candidate - 1) < target, candidate).otherwise(low),
            )
        return df.withColumn(
            "_cuts_here",
            F.when(get_cut(low) == target, F.get(cut_counts, low)).otherwise(0),
        )


def _read_running_totals(
    entries: DataFrame,
    probes: DataFrame,
    partition_by: Sequence[str],
    position: str,
    totals: Sequence[RunningTotal],
    num_partitions: int,
    *extra_exprs: str,
) -> DataFrame:
    total_exprs = (total.running_sql(partition_by, [position]) for total in totals)
    return (
        interleave(entries, probes, partition_by, [position], num_partitions)
        .selectExpr(
            *map(quoted, probes.columns), "_is_probe", *total_exprs, *extra_exprs
        )
        .filter("_is_probe")
        .drop("_is_probe")
    )


def _cumulative_window_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {quoted(*partition_by)} ORDER BY {quoted(*order_by)} RANGE UNBOUNDED PRECEDING)"
