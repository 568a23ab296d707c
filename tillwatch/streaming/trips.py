"""Streaming alerts for trips that become inactive before completion.

A trip is evaluated whenever a row arrives for it and when its inactivity timer fires. Streaming state holds only the
timers of trips active in the last hour. All activity is also persisted, partitioned by trip ID range, so that a row
arriving months late still corrects its trip's alert.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.domain import BATCH_ID, STORE_ID
from tillwatch.functions.columns import named
from tillwatch.functions.times import MICROSECOND, microseconds
from tillwatch.operators.joins import semi_join
from tillwatch.operators.tally import count_rows_by_key
from tillwatch.sources.partitions import partition_by_id_range
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.store import REMOVED, VersionedTable
from tillwatch.sources.tables import Source
from tillwatch.streaming.runner import (
    BACKLOG_BATCHES,
    process_micro_batches,
    replay_stream,
)
from tillwatch.streaming.timers import (
    TIMER_PRECISION,
    clamp_event_time,
    detect_inactive_keys,
)

INACTIVITY_TIMEOUT = timedelta(minutes=60)

# Timestamp columns that count as trip activity, from the trip itself and from its deliveries.
TRIP_ACTIVITY_COLUMNS = (
    "created_at",
    "delivery_acknowledged_at",
    "picking_started_at",
    "picking_completed_at",
    "delivery_started_at",
    "delivery_completed_at",
)
DELIVERY_ACTIVITY_COLUMNS = (
    "delivered_date_time_utc",
    "delivery_canceled_date_time_utc",
)

_COMPLETED_AT = "delivery_completed_at"
_TRIP_ATTRIBUTES = ("is_trip", STORE_ID, _COMPLETED_AT)


def stream_stalled_trips(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    batches: int = BACKLOG_BATCHES,
    streams_end: bool = True,
) -> DataFrame:
    """Maintain one alert per trip that is inactive for over an hour before completion, or is never completed.

    Activity consists of the trip's own timestamps and the times at which its deliveries were delivered or canceled.
    The alert covers the earliest stall and is written once any trip has activity after its deadline. Late rows update
    or retract it. If ``streams_end`` is true, all pending timers expire at the end of the run; disable it for sources
    that keep growing. ``batches`` is the number of micro-batches used to process a backlog.
    """
    table = VersionedTable.at(
        spark, target, "stalled-trips", table_name, partition_by_id_range(BATCH_ID)
    )
    trips, deliveries = (
        replay_stream(spark, source, name, table, batches)
        for name in ("picking_sets", "deliveries")
    )

    def explode_activity_times(time_cols: tuple[str, ...]) -> Column:
        return F.explode_outer(F.array_compact(F.array(*time_cols))).alias("sign")

    trip_events = trips.select(
        *named(batch_id="id", is_trip=F.lit(True)),
        STORE_ID,
        _COMPLETED_AT,
        explode_activity_times(TRIP_ACTIVITY_COLUMNS),
    )
    events = trip_events.unionByName(
        deliveries.select(
            BATCH_ID, explode_activity_times(DELIVERY_ACTIVITY_COLUMNS)
        ).dropna(),
        allowMissingColumns=True,
    )
    inactive_trips = detect_inactive_keys(events, BATCH_ID, "sign", INACTIVITY_TIMEOUT)
    sink = _AlertSink(table)
    process_micro_batches(
        events.unionByName(inactive_trips, allowMissingColumns=True), table, sink.store
    )
    if streams_end:
        sink.pass_all_deadlines()
    return table.read()


def find_earliest_stalls(activity_spans: DataFrame) -> DataFrame:
    """Return each trip's earliest stall, assuming no further activity arrives.

    Input rows have ``first_sign``, ``last_sign`` and the trip attribute columns.
    """
    trip_window = Window.partitionBy(BATCH_ID)
    stall_cols = named(
        silent_since="last_sign",
        alert_at=F.col("last_sign") + INACTIVITY_TIMEOUT,
        resumed_at=F.lead("first_sign").over(trip_window.orderBy("first_sign")),
    )
    return (
        _merged(activity_spans)
        .select(
            BATCH_ID,
            *(
                F.max(attribute).over(trip_window).alias(attribute)
                for attribute in _TRIP_ATTRIBUTES
            ),
            *stall_cols,
        )
        .filter(
            f"is_trip AND silent_since IS NOT NULL AND ({_COMPLETED_AT} <= silent_since) IS NOT TRUE"
        )
        .filter("(resumed_at <= alert_at) IS NOT TRUE")
        .groupBy(BATCH_ID, STORE_ID)
        .agg(
            *(
                F.min(time_col).alias(time_col)
                for time_col in ("silent_since", "alert_at", "resumed_at")
            ),
            F.isnull(F.max(_COMPLETED_AT)).alias("never_completed"),
        )
    )


class _AlertSink:
    """Streaming sink that maintains the alerts table and each trip's activity history in the ``signs`` table.

    Writes are idempotent, so a micro-batch can be replayed: duplicate activity has no effect, and only changes to the
    stored alerts are written. The ``signs`` table also records the watermark before and after the last micro-batch
    that added activity.
    """

    def __init__(self, alerts: VersionedTable):
        self._alerts = alerts
        self._signs = VersionedTable(
            alerts.spark,
            f"{alerts.path}/signs",
            partitioning=partition_by_id_range(BATCH_ID),
        )

    def store(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        with scratch_scope(self._alerts.spark):
            activity_spans = materialize(
                _merged(
                    batch_df.withColumns(
                        {"first_sign": F.col("sign"), "last_sign": F.col("sign")}
                    )
                )
            )
            is_activity = F.expr("is_trip OR last_sign IS NOT NULL")
            row_count, activity_count, max_event_time = activity_spans.agg(
                F.count("*"),
                F.count_if(is_activity),
                clamp_event_time(F.max("last_sign")),
            ).first()
            progress = self._signs.mark() or {"batch": None, "after": 0}
            if (
                activity_count and progress["batch"] != micro_batch_id
            ) or not self._signs.version():
                progress = {
                    "batch": micro_batch_id,
                    "before": progress["after"],
                    "after": max(progress["after"], max_event_time),
                }
                self._signs.append(
                    activity_spans.filter(is_activity),
                    "Each trip's first and last sign of life in each hour.",
                    progress,
                )
            if row_count or not self._alerts.version():
                is_timed_out = (
                    clamp_event_time("silent_since") + INACTIVITY_TIMEOUT // MICROSECOND
                    < progress["after"]
                )
                self._judge(activity_spans, is_timed_out | F.isnotnull("resumed_at"))

    def pass_all_deadlines(self) -> None:
        """Write the alerts for trips that may still have a pending timer."""
        cutoff_micros = (
            self._signs.mark()["before"]
            - (INACTIVITY_TIMEOUT + TIMER_PRECISION) // MICROSECOND
        )
        with scratch_scope(self._alerts.spark):
            recent_trips = (
                self._signs.read()
                .filter(clamp_event_time("last_sign") >= cutoff_micros)
                .select(BATCH_ID)
                .distinct()
            )
            self._judge(materialize(recent_trips), F.lit(True))

    def _judge(self, trips: DataFrame, is_due: Column) -> None:
        """Upsert the given trips' alerts that are new and due, and delete those that no longer apply."""

        def read_matching_rows(table: VersionedTable) -> DataFrame:
            return semi_join(table.read_parts_of(trips), trips, [BATCH_ID])

        stalls = find_earliest_stalls(read_matching_rows(self._signs))
        stored_alerts = (
            read_matching_rows(self._alerts)
            if self._alerts.version()
            else stalls.limit(0)
        )
        diff_df = count_rows_by_key(
            stalls.columns, holds=stalls, is_stored=stored_alerts
        ).withColumn(REMOVED, F.col("holds") == 0)
        is_change = F.col(REMOVED) | ((F.col("is_stored") == 0) & is_due)
        changes = materialize(diff_df.filter(is_change).drop("holds", "is_stored"))
        if not (self._alerts.version() and changes.isEmpty()):
            self._alerts.upsert(
                changes,
                [BATCH_ID],
                "The earliest stall of each trip that fell silent for over an hour.",
            )


def _merged(activity_spans: DataFrame) -> DataFrame:
    """Merge activity spans into one row per trip and hour.

    A stall cannot fit within one hourly bucket, and a trip's row count is bounded by the number of hours it spans.
    """
    hour_bucket = F.call_function(
        "div", microseconds("first_sign"), F.lit(INACTIVITY_TIMEOUT // MICROSECOND)
    )
    span_aggs = named(first_sign=F.min("first_sign"), last_sign=F.max("last_sign"))
    attribute_aggs = (
        F.max(attribute).alias(attribute) for attribute in _TRIP_ATTRIBUTES
    )
    return (
        activity_spans.groupBy(BATCH_ID, hour_bucket.alias("hour"))
        .agg(*span_aggs, *attribute_aggs)
        .drop("hour")
    )
