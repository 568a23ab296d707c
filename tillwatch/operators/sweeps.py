"""Sweeps: ordered scans over each key's rows, where each step can use the running totals of earlier steps.

Keys that fit in one task need a single shuffle for all steps. Hot keys are range partitioned into slices of about
equal size and processed in parallel: at each step, a slice is offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import quoted
from tillwatch.operators.running import HotKeySlices, RunningTotal
from tillwatch.operators.skew import SkewPlan
from tillwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Timeline:
    """The intermediate state of a sweep over a subset of the keys."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def with_columns(self, **expressions: str) -> Timeline:
        """Add columns from SQL expressions."""
        return replace(
            self,
            rows=self.rows.withColumns(
                {name: F.expr(sql) for name, sql in expressions.items()}
            ),
        )

    def with_earlier(
        self, *totals: RunningTotal, within: Sequence[str] = ()
    ) -> Timeline:
        """Add totals over each row's preceding rows, partitioned by the keys and any ``within`` columns.

        A total is null until a preceding row has a non-null value.
        """
        return self._with_totals(totals, within, "ASC")

    def with_later(self, *totals: RunningTotal, within: Sequence[str] = ()) -> Timeline:
        """Like :meth:`with_earlier`, but over the following rows. This adds a sort but no shuffle."""
        return self._with_totals(totals, within, "DESC")

    def _with_totals(
        self, totals: Sequence[RunningTotal], within: Sequence[str], direction: str
    ) -> Timeline:
        total_exprs = (
            _exclusive_total_sql(total, [*self.keys, *within], self.order, direction)
            for total in totals
        )
        return replace(self, rows=self.rows.selectExpr("*", *total_exprs))


@dataclass(frozen=True)
class _SlicedTimeline(Timeline):
    tasks: int

    def _with_totals(
        self, totals: Sequence[RunningTotal], within: Sequence[str], direction: str
    ) -> Timeline:
        # Each step reads its input twice, so materialize it to avoid doubling the work with every chained step.
        df = materialize(self.rows)
        group_keys = [*self.keys, *within]
        slice_keys = [*group_keys, "_slice"]
        slice_totals = (total._replace(of=quoted(total.name)) for total in totals)
        offset_sql = ", ".join(
            _exclusive_total_sql(total, group_keys, ["_slice"], direction)
            for total in slice_totals
        )
        offsets_df = (
            df.groupBy(*slice_keys)
            .agg(
                *(
                    F.expr(f"{total.how}({total.of}) AS `{total.name}`")
                    for total in totals
                )
            )
            .selectExpr(
                *(f"`{key}` AS `_of_{key}`" for key in slice_keys),
                f"struct({offset_sql}) AS _opening",
            )
        )
        slices = Timeline(
            df.repartition(self.tasks, *slice_keys), slice_keys, self.order
        )
        local_totals_df = slices._with_totals(totals, (), direction).rows
        joined_df = local_totals_df.join(
            offsets_df,
            [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in slice_keys],
        )
        combined_exprs = (total.combined_sql("_opening") for total in totals)
        return replace(
            self, rows=joined_df.selectExpr(*map(quoted, df.columns), *combined_exprs)
        )


def sweep(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to one timeline for the non-hot keys and one for any hot keys, and union the results.

    Null is a valid key, but the ``order_by`` columns must not be null. Tied rows stay in the same slice, and their
    order may differ between steps. The input is read more than once, so materialize it if it is expensive to compute.
    """
    plan = SkewPlan.of(df)
    hot_keys = HotKeySlices.choose(df, keys, F.array(F.struct(*order_by)), plan)
    non_hot_df = transform(
        Timeline(
            (hot_keys.leave_out(df) if hot_keys else df).repartition(plan.tasks, *keys),
            keys,
            order_by,
        )
    )
    if hot_keys is None:
        return non_hot_df
    sliced_df = hot_keys.numbered(
        df.withColumn("_position", F.struct(*order_by)), "_position"
    ).drop("_position")
    return non_hot_df.unionByName(
        transform(_SlicedTimeline(sliced_df, keys, order_by, plan.tasks)).drop("_slice")
    )


def _exclusive_total_sql(
    total: RunningTotal,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    direction: str,
) -> str:
    order_sql = ", ".join(f"{quoted(column)} {direction}" for column in order_by)
    window = f"PARTITION BY {quoted(*partition_by)} ORDER BY {order_sql}"
    return f"{total.how}({total.of}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS `{total.name}`"
