"""Detect accounts with concurrent trips, implausibly long working hours, or card swipes outside any trip."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import BATCH_ID, DELIVERY_ID, SHOPPER_ID, STORE_ID
from tillwatch.functions.columns import named
from tillwatch.functions.times import pacific_to_utc
from tillwatch.operators.interval_joins import interval_coverage, find_nearest_intervals
from tillwatch.operators.intervals import (
    interval_overlaps,
    interval_peak_concurrency,
    sessionize_intervals,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source, read_tables

_TRIP_INTERVAL_COLUMNS = {
    "identity": BATCH_ID,
    "start": "started_at",
    "end": "ended_at",
}
_WORKLOAD_WINDOW_HOURS = (24, 7 * 24)


def overlapping_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each trip's overlap with the same shopper's other trips, as a signal of account sharing.

    A trip is a batch that a shopper paid for, from the start of picking to the end of delivery. Each row has the number
    of overlapping trips, how many of those are known to be at another store, and the seconds overlapped by at least
    one of them. Trips that only share an endpoint do not overlap.
    """
    overlaps = interval_overlaps(
        _load_trips(spark, source),
        [SHOPPER_ID],
        **_TRIP_INTERVAL_COLUMNS,
        place=STORE_ID
    )
    return overlaps.drop(STORE_ID).withColumnRenamed(
        "num_elsewhere", "num_at_other_store"
    )


def shopper_shifts(
    spark: SparkSession, source: Source, *, max_break_minutes: int = 60
) -> DataFrame:
    """Sessionize each shopper's trips into shifts, to find accounts with implausibly long shifts or short rests.

    A shift continues, even across midnight, while the next trip starts within ``max_break_minutes`` of the latest end
    so far. Each row has the seconds covered by its trips (overlaps counted once) and those since the previous shift.
    """
    shifts = sessionize_intervals(
        _load_trips(spark, source),
        [SHOPPER_ID],
        **_TRIP_INTERVAL_COLUMNS,
        gap=timedelta(minutes=max_break_minutes)
    )
    return shifts.toDF(
        SHOPPER_ID,
        "shift_number",
        "shift_start",
        "shift_end",
        "num_trips",
        "busy_seconds",
        "rest_seconds",
    )


def account_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each shopper's peak number of concurrent trips and stores, for ranking shared accounts.

    Returns one row per shopper with a trip: the trip count, the peak concurrency and when it was first reached, the
    peak number of distinct known stores among concurrent trips, and the seconds with active trips at multiple stores.
    """
    peaks = interval_peak_concurrency(
        _load_trips(spark, source),
        [SHOPPER_ID],
        **_TRIP_INTERVAL_COLUMNS,
        place=STORE_ID
    )
    return peaks.toDF(
        SHOPPER_ID,
        "num_trips",
        "peak_trips",
        "peak_at",
        "peak_stores",
        "several_stores_seconds",
    )


def shopper_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how long a shopper worked in the day and the week before each trip, regardless of shift boundaries.

    Shift metrics miss accounts that pause just long enough to end each shift. This returns one row per trip and
    lookback window, with the number of the shopper's trips active in the window and the seconds they cover (overlaps
    counted once). Each window ends at the trip's start, so no later work leaks in.
    """
    trips = _load_trips(spark, source)
    lookback_hours = F.explode(F.lit(list(_WORKLOAD_WINDOW_HOURS))).alias(
        "lookback_hours"
    )
    window_start = F.col("started_at") - F.make_dt_interval(hours="lookback_hours")
    lookbacks = trips.select(
        SHOPPER_ID, BATCH_ID, "started_at", lookback_hours
    ).withColumn("since", window_start)
    workload = interval_coverage(
        lookbacks,
        trips,
        [SHOPPER_ID],
        since="since",
        till="started_at",
        **_TRIP_INTERVAL_COLUMNS
    )
    return workload.drop("since").withColumnsRenamed(
        {"num_intervals": "num_trips", "covered_seconds": "busy_seconds"}
    )


def swipe_trip_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Match each card swipe to its shopper's nearest trip, to find company cards used outside working time.

    A swipe is a distinct combination of shopper, delivery and non-null first or latest swipe time, in UTC. Each row has
    the number of the shopper's trips active at that time, the nearest trip, and the gap to it in seconds (positive
    after its end, negative before its start). The last two are null for a shopper without trips.
    """
    payments = read_tables(spark, source, "payments")["payments"].filter(
        F.isnotnull(SHOPPER_ID)
    )
    swipe_times = F.array_distinct(
        F.array(
            *map(
                pacific_to_utc, ("first_swipe_datetime_pt", "latest_swipe_datetime_pt")
            )
        )
    )
    swipes = payments.select(
        SHOPPER_ID, DELIVERY_ID, F.explode(swipe_times).alias("swiped_at")
    )
    matched_swipes = find_nearest_intervals(
        swipes,
        _load_trips(spark, source),
        [SHOPPER_ID],
        time="swiped_at",
        **_TRIP_INTERVAL_COLUMNS
    )
    return matched_swipes.withColumnsRenamed(
        {"num_running": "num_running_trips", "nearest": "nearest_batch_id"}
    )


def _load_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Load one row per shopper and paid batch, with its store and times. A shared batch is a trip for each shopper."""
    tables = read_tables(spark, source, "payments", "picking_sets")
    interval_cols = named(
        batch_id="id", started_at="picking_started_at", ended_at="delivery_completed_at"
    )
    paid_batches = tables["payments"].select(SHOPPER_ID, BATCH_ID).dropna().distinct()
    batch_intervals = (
        tables["picking_sets"]
        .select(*interval_cols, STORE_ID)
        .filter("started_at < ended_at")
    )
    return materialize(lookup_join(paid_batches, batch_intervals, BATCH_ID, "inner"))
