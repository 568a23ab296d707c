"""Weekly alerts on each region's delivery cancellation rate.

Open weeks are aggregated in event-time windows, whose state the watermark evicts soon after they close. Spark drops
rows that arrive after that, so all raw rows are also passed directly to the sink. The sink stores the rows that belong
to closed weeks in a late-data table and adds them to the existing counts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.domain import CREATED_AT, DELIVERY_ID, REGION_ID
from tillwatch.functions.columns import named
from tillwatch.functions.times import (
    MICROSECOND,
    MICROSECONDS_PER_DAY,
    unix_microseconds,
    week_start,
)
from tillwatch.operators.joins import semi_join, anti_join
from tillwatch.sources.partitions import partition_by_month, month_sql
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.store import VersionedTable
from tillwatch.sources.tables import Source
from tillwatch.streaming.runner import (
    BACKLOG_BATCHES,
    process_micro_batches,
    replay_stream,
    deduplicate_arrow_batches,
)

WEEK = "week_start"
COUNT_COLUMNS = ("num_deliveries", "num_canceled")

# A week closes once the maximum event time (delivery creation time) is more than this long after its end.
ALLOWED_LATENESS = timedelta(days=7)

# Alert on at least MIN_CANCELED cancellations at over ALERT_MULTIPLIER times the rate of the previous BASELINE_DAYS.
MIN_CANCELED = 2
ALERT_MULTIPLIER = 2
BASELINE_DAYS = 28

# Spark closes a window as soon as the watermark reaches its end. The extra millisecond keeps it from closing early.
_WATERMARK_DELAY = (ALLOWED_LATENESS + timedelta(milliseconds=1)) // MICROSECOND
_EVENT_COLUMNS = (DELIVERY_ID, REGION_ID, CREATED_AT, "is_canceled", WEEK)


def stream_region_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Maintain weekly cancellations per region, and alert when the rate is over twice that of the previous 28 days.

    An alert requires at least two cancellations and a non-empty baseline. Each delivery is counted once, in the week it
    was created, regardless of when it or its duplicates arrive. The stored table also has an ``is_closed`` flag, set
    once a delivery is created more than 7 days after the week ends. Rows that arrive after that are stored in
    ``<target>/late`` and correct both their own week and the baselines of the next four. ``batches`` is the number of
    micro-batches used to process a backlog.
    """
    table = VersionedTable.at(spark, target, "region-alerts", table_name)
    deliveries_df = (
        replay_stream(spark, source, "deliveries", table, batches)
        .filter(F.isnotnull(REGION_ID) & F.isnotnull(CREATED_AT))
        .select(
            DELIVERY_ID,
            REGION_ID,
            CREATED_AT,
            F.isnotnull("delivery_canceled_date_time_utc").alias("is_canceled"),
        )
    )
    events_df = deliveries_df.withColumn(WEEK, week_start(CREATED_AT))
    combined_df = _count_open_weeks(deliveries_df).unionByName(
        events_df, allowMissingColumns=True
    )
    return process_micro_batches(
        combined_df, table, _WeeklyCountsSink(table).store, mode="update"
    ).drop("is_closed")


def with_alerts(weekly_df: DataFrame) -> DataFrame:
    """Add the baseline columns and ``is_alert`` to counts per region and week."""
    baseline_window = (
        Window.partitionBy(REGION_ID)
        .orderBy(F.unix_date(WEEK))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baselines = {
        column.replace("num", "baseline"): F.coalesce(
            F.sum(column).over(baseline_window), F.lit(0)
        )
        for column in COUNT_COLUMNS
    }
    num_deliveries, num_canceled = (
        F.col(column).cast("decimal(19, 0)") for column in COUNT_COLUMNS
    )
    exceeds_threshold = num_canceled * F.col("baseline_deliveries") > num_deliveries * (
        ALERT_MULTIPLIER * F.col("baseline_canceled")
    )
    return weekly_df.withColumns(baselines).withColumn(
        "is_alert", (num_canceled >= MIN_CANCELED) & exceeds_threshold
    )


def _count_open_weeks(deliveries_df: DataFrame) -> DataFrame:
    """Return running counts for each week that a micro-batch updates. State holds delivery IDs for open weeks only."""
    monday_aligned_window = F.window("created", "7 days", "7 days", "4 days")
    window_start_date = F.date_from_unix_date(
        F.floor(F.unix_micros("window.start") / MICROSECONDS_PER_DAY).cast("int")
    )
    return (
        deduplicate_arrow_batches(deliveries_df)
        .withColumn("created", F.timestamp_micros(unix_microseconds(CREATED_AT)))
        .withWatermark("created", f"{_WATERMARK_DELAY} microseconds")
        .select(DELIVERY_ID, REGION_ID, "is_canceled", monday_aligned_window)
        .distinct()
        .groupBy(REGION_ID, "window")
        .agg(*_counts())
        .select(REGION_ID, window_start_date.alias(WEEK), *COUNT_COLUMNS)
    )


class _WeeklyCountsSink:
    """Idempotent sink that writes the weekly counts, the ``late`` rows, and the ``on_time`` delivery IDs.

    The IDs are read only to deduplicate late rows, and only for those rows' month partitions. Each table records the
    last batch ID it committed, so a replayed batch is not counted twice. The weekly counts are committed last, together
    with the maximum event time seen so far (``clock`` in the commit marker).
    """

    def __init__(self, weekly_table: VersionedTable):
        self._weeks = weekly_table
        self._late = VersionedTable(
            weekly_table.spark,
            f"{weekly_table.path}/late",
            partitioning=partition_by_month(WEEK),
        )
        self._on_time = VersionedTable(
            weekly_table.spark,
            f"{weekly_table.path}/on_time",
            partitioning=partition_by_month(WEEK),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The watermark starts at the Unix epoch, so weeks before 1970 are always closed.
        last_commit = self._weeks.mark() or {"batch": None, "clock": _WATERMARK_DELAY}
        was_closed = _is_week_closed(last_commit["clock"])
        with scratch_scope(self._weeks.spark):
            batch_df = materialize(batch_df)
            events_df = batch_df.filter(F.isnotnull(CREATED_AT)).select(*_EVENT_COLUMNS)
            late_month = F.when(was_closed, F.expr(month_sql(WEEK)))
            batch_max_time, late_months = events_df.agg(
                F.max(unix_microseconds(CREATED_AT)), F.collect_set(late_month)
            ).first()
            if last_commit["batch"] == batch_id or (
                batch_max_time is None and self._weeks.version()
            ):
                return

            counts_df = batch_df.filter(F.isnull(CREATED_AT) & ~was_closed).select(
                REGION_ID, WEEK, *COUNT_COLUMNS
            )
            if self._weeks.version():
                counts_df = counts_df.union(
                    anti_join(
                        self._weeks.read().select(*counts_df.columns),
                        counts_df,
                        [REGION_ID, WEEK],
                    )
                )
            if late_months:
                late_df = self._set_aside(
                    events_df.filter(was_closed).distinct(), late_months, batch_id
                )
                counts_df = counts_df.union(
                    late_df.filter("NOT is_repeat")
                    .groupBy(REGION_ID, WEEK)
                    .agg(*_counts())
                )
            if self._on_time.mark() != batch_id:
                on_time_ids_df = (
                    events_df.filter(~was_closed).select(DELIVERY_ID, WEEK).distinct()
                )
                self._on_time.append(
                    on_time_ids_df,
                    "The deliveries that arrived while their week was open.",
                    batch_id,
                )

            max_event_time = max(last_commit["clock"], batch_max_time or 0)
            totals_df = counts_df.groupBy(REGION_ID, WEEK).agg(
                *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
            )
            weekly_df = with_alerts(totals_df).withColumn(
                "is_closed", _is_week_closed(max_event_time)
            )
            self._weeks.replace(
                weekly_df,
                "Weekly cancellations and alerts by region.",
                {"batch": batch_id, "clock": max_event_time},
            )

    def _set_aside(
        self, late_df: DataFrame, months: list[int], batch_id: int
    ) -> DataFrame:
        """Write and return a micro-batch's late rows, adding ``batch_number`` and the duplicate flag ``is_repeat``."""
        if self._late.mark() != batch_id:
            seen_ids_df = late_df.select(DELIVERY_ID).limit(0)
            for table in (self._on_time, self._late):
                if table.version():
                    seen_ids_df = seen_ids_df.union(
                        table.read(months).select(DELIVERY_ID)
                    )
            duplicates_df = (
                semi_join(seen_ids_df, late_df, [DELIVERY_ID])
                .distinct()
                .withColumn("is_repeat", F.lit(True))
            )
            flagged_df = late_df.join(duplicates_df, DELIVERY_ID, "left").fillna(
                {"is_repeat": False}
            )
            output_df = flagged_df.withColumn(
                "batch_number", F.lit(batch_id).cast("long")
            )
            self._late.append(
                output_df,
                "The deliveries that arrived after their week had closed.",
                batch_id,
            )
        return self._late.read(months).filter(F.col("batch_number") == batch_id)


def _counts() -> list[Column]:
    return named(num_deliveries=F.count("*"), num_canceled=F.count_if("is_canceled"))


def _is_week_closed(max_event_time: int) -> Column:
    week_end = (F.unix_date(WEEK).cast("long") + 7) * MICROSECONDS_PER_DAY
    return week_end + ALLOWED_LATENESS // MICROSECOND < max_event_time
