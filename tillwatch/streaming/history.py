"""Short-term history features that stay right when labelled deliveries arrive out of order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import CREATED_AT, SHOPPER_ID
from tillwatch.functions.columns import named
from tillwatch.functions.times import month_start
from tillwatch.history.shopper import (
    FOUR_WEEKS,
    HISTORY_INPUT_COLUMNS,
    HISTORY_KEY,
    WEEK,
    compute_shopper_history,
    drop_null_keys,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.partitions import partition_by_month, month_sql, expand_months
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.store import VersionedTable
from tillwatch.sources.tables import Source
from tillwatch.streaming.runner import process_micro_batches, read_stream


def stream_history_features(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
) -> DataFrame:
    """Maintain each delivery's 7-day and 28-day shopper history, recomputing later deliveries when a row arrives late.

    Input rows are stored in ``<target>/base`` rather than in per-shopper streaming state, which would skew all rows of
    a shared account into one task. Each micro-batch reads only its own month partitions and the adjacent ones.
    """
    table = VersionedTable.at(spark, target, "recent-history", table_name)
    base_table = VersionedTable(
        spark, f"{table.path}/base", partitioning=partition_by_month(CREATED_AT)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if base_table.mark() != batch_id:
            base_table.append(
                batch_df,
                "Every base row that has arrived, repeats included.",
                mark=batch_id,
            )
        with scratch_scope(spark):
            history_df, anchors = (
                _get_batch_dependencies(batch_df, base_table)
                if table.version()
                else (base_table.read(), HISTORY_KEY)
            )
            features_df = compute_shopper_history(
                history_df, anchors, (WEEK, FOUR_WEEKS)
            )
            table.upsert(
                features_df,
                HISTORY_KEY,
                "Each delivery's 7-day and 28-day shopper history.",
            )

    input_df = drop_null_keys(read_stream(spark, source, "history_base")).select(
        *HISTORY_INPUT_COLUMNS
    )
    return process_micro_batches(input_df, table, write_batch)


def _get_batch_dependencies(
    batch_df: DataFrame, base_table: VersionedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the base rows needed to process a micro-batch, and the history keys whose features it can affect."""
    max_window = timedelta(days=FOUR_WEEKS.days)
    month = month_start(CREATED_AT).alias("month")
    spans_df = materialize(
        batch_df.groupBy(SHOPPER_ID, month).agg(
            *named(first=F.min(CREATED_AT), last=F.max(CREATED_AT))
        )
    )
    batch_months = [
        value
        for (value,) in spans_df.selectExpr(month_sql("month")).distinct().collect()
    ]
    nearby_spans_df = (
        spans_df.withColumn(
            "month",
            F.explode(
                F.array(*(F.add_months("month", offset) for offset in (-1, 0, 1)))
            ),
        )
        .groupBy(F.struct(SHOPPER_ID, "month").alias("cell"))
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )

    def is_in_affected_range(lookback: timedelta) -> Column:
        return F.exists(
            "spans",
            lambda span: F.col(CREATED_AT).between(
                span["first"] - lookback, span["last"] + max_window
            ),
        )

    base_df = base_table.read(
        expand_months(batch_months, before=1, after=1)
    ).withColumn("cell", F.struct(SHOPPER_ID, month))
    history_df = materialize(
        lookup_join(base_df, nearby_spans_df, "cell", "inner").filter(
            is_in_affected_range(max_window)
        )
    )
    return history_df, history_df.filter(is_in_affected_range(timedelta(0))).select(
        *HISTORY_KEY
    )
