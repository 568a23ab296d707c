"""Tests for the event-time alert streams: output timing, state size and crash recovery."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import StreamingQuery

from tests.support import assert_matches_sql, at, crash_before_publish, write_source
from tillwatch.domain import BATCH_ID, CREATED_AT, DELIVERY_ID, REGION_ID
from tillwatch.sources.store import VersionedTable
from tillwatch.streaming import sql
from tillwatch.streaming.regions import stream_region_alerts
from tillwatch.streaming.trips import stream_stalled_trips

MONDAY = at("2025-01-06")
DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)


@pytest.fixture(autouse=True)
def state_rows(configure) -> list[int]:
    """Record the total state store row count after each micro-batch of queries that terminate successfully."""
    configure("spark.sql.shuffle.partitions", 2)
    row_counts = []
    original_await = StreamingQuery.awaitTermination

    def await_and_record(query: StreamingQuery) -> None:
        original_await(query)
        row_counts.extend(
            sum(operator.numRowsTotal for operator in batch.stateOperators)
            for batch in query.recentProgress
        )

    with patch.object(StreamingQuery, "awaitTermination", await_and_record):
        yield row_counts


def delivery(delivery_id: int, since_monday: timedelta, canceled: bool = False) -> dict:
    timestamps = {
        CREATED_AT: MONDAY + since_monday,
        "delivery_canceled_date_time_utc": MONDAY if canceled else None,
    }
    return {DELIVERY_ID: delivery_id, REGION_ID: 1, **timestamps}


def test_state_size_stays_constant_when_replaying_many_weeks_from_one_file(
    spark, tmp_path, state_rows
):
    source = write_source(
        tmp_path,
        deliveries=[delivery(i, i * DAY / 10, i % 200 < 9) for i in range(2100)],
    )
    weekly_df = stream_region_alerts(spark, source, tmp_path / "weeks", batches=6)
    assert_matches_sql(weekly_df, sql.STREAM_REGION_ALERTS, source)
    assert (
        len(state_rows) > 6
        and len(set(state_rows[1:6])) == 1
        and state_rows[-1] == 2 * (70 + 1)
    )
    open_weeks_df = (
        VersionedTable(spark, tmp_path / "weeks")
        .read()
        .filter("NOT is_closed")
        .select("week_start")
    )
    assert sorted(open_weeks_df.collect()) == [
        (date(2025, 7, 21),),
        (date(2025, 7, 28),),
    ]


@pytest.mark.parametrize("stopped_at", ["weeks", "weeks/on_time"])
def test_late_rows_are_stored_separately_and_counted_once_after_crash(
    spark, tmp_path, arrive, stopped_at
):
    def run_stream():
        return stream_region_alerts(spark, tmp_path, tmp_path / "weeks", batches=9)

    # The first weekly window is still open exactly seven days after its end, and closes one microsecond later.
    arrive(
        "deliveries",
        [delivery(0, -7 * DAY), delivery(1, DAY, True), delivery(2, 14 * DAY)],
    )
    arrive(
        "deliveries",
        [delivery(3, 2 * DAY), delivery(4, 14 * DAY + timedelta(microseconds=1))],
    )
    assert not any(row.is_alert for row in run_stream().collect())
    arrive(
        "deliveries",
        [
            delivery(1, DAY, True),
            *[delivery(5, 3 * DAY, True)] * 2,
            delivery(6, 8 * DAY),
        ],
    )
    arrive(
        "deliveries",
        [delivery(5, 3 * DAY, True), delivery(6, 8 * DAY), delivery(7, -30_000 * DAY)],
    )
    with crash_before_publish(tmp_path / stopped_at):
        run_stream()
    weekly_df = run_stream()
    assert_matches_sql(weekly_df, sql.STREAM_REGION_ALERTS, tmp_path)
    assert weekly_df.filter("is_alert").collect() == [
        (1, MONDAY.date(), 3, 2, 1, 0, True)
    ]
    late_df = (
        VersionedTable(spark, tmp_path / "weeks/late")
        .read()
        .select(DELIVERY_ID, "batch_number", "is_repeat")
    )
    assert sorted(late_df.collect()) == [
        (1, 2, True),
        (5, 2, False),
        (5, 3, True),
        (7, 3, False),
    ]


def make_batch_row(
    batch_id: int, created_minute: int, completed_minute: int | None = None
) -> dict:
    return {"id": batch_id, "created_at": MONDAY + created_minute * MINUTE} | (
        {}
        if completed_minute is None
        else {"delivery_completed_at": MONDAY + completed_minute * MINUTE}
    )


def test_timer_alerts_exactly_once_after_crash_and_late_rows_update_alert(
    spark, tmp_path, arrive, state_rows
):
    def collect_alerts(**options) -> list[tuple]:
        rows = stream_stalled_trips(
            spark, tmp_path, tmp_path / "alerts", **{"streams_end": False} | options
        ).collect()
        alerts = ((row[BATCH_ID], row.silent_since, row.resumed_at) for row in rows)
        return sorted(
            (batch_id, *(time and (time - MONDAY) // MINUTE for time in times))
            for batch_id, *times in alerts
        )

    def make_delivered_row(batch_id: int, minute: int) -> dict:
        return {
            DELIVERY_ID: minute,
            BATCH_ID: batch_id,
            "delivered_date_time_utc": MONDAY + minute * MINUTE,
        }

    arrive(
        "picking_sets",
        [make_batch_row(1, 0), make_batch_row(2, -100, -10), make_batch_row(3, 30, 60)],
    )
    arrive("deliveries", [make_delivered_row(4, 55)])
    assert collect_alerts() == [(2, -100, -10)] and state_rows[-1] == 3

    # Trips 1 and 3 receive no new events here, so only their timers can detect that event time has advanced.
    arrive("picking_sets", [make_batch_row(5, 200)])
    with crash_before_publish(tmp_path / "alerts"):
        collect_alerts()
    assert collect_alerts() == [(1, 0, None), (2, -100, -10)] and state_rows[-1] == 1
    version = VersionedTable(spark, tmp_path / "alerts").version()
    published_paths = (
        f"{tmp_path}/alerts/data/{directory}"
        for directory in (version.full_copy, *version.changes)
    )
    published_df = spark.read.schema(f"{BATCH_ID} long").parquet(
        *published_paths, recursiveFileLookup=True
    )
    assert published_df.filter(f"{BATCH_ID} = 1").count() == 1

    arrive("picking_sets", [make_batch_row(4, 50)])
    arrive("deliveries", [make_delivered_row(1, 60), make_delivered_row(2, -40)])
    assert collect_alerts() == [(1, 60, None), (4, 55, None)]
    assert collect_alerts(streams_end=True) == [
        (1, 60, None),
        (4, 55, None),
        (5, 200, None),
    ]
    assert_matches_sql(
        VersionedTable(spark, tmp_path / "alerts").read(),
        sql.STREAM_STALLED_TRIPS,
        tmp_path,
    )
