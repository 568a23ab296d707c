"""DuckDB reference queries that tests use to verify the trip jobs, written as joins over all of a shopper's trips."""

from tillwatch.features.sql import pacific_to_utc_sql

_TRIPS = """
SELECT DISTINCT shopper_id, batch_id, picking_started_at AS started_at, delivery_completed_at AS ended_at,
    warehouse_location_id AS store
FROM payments JOIN picking_sets ON id = batch_id
WHERE shopper_id IS NOT NULL AND picking_started_at < delivery_completed_at
"""

# Intervals between a shopper's consecutive trip boundaries (starts and ends), with the number of active trips in each.
_CONCURRENCY_INTERVALS = """
SELECT shopper_id, since, till, epoch_us(till) - epoch_us(since) AS length, count(*) AS running
FROM (
    SELECT shopper_id, since, lead(since) OVER (PARTITION BY shopper_id ORDER BY since) AS till
    FROM (SELECT DISTINCT shopper_id, unnest([started_at, ended_at]) AS since FROM trips)
)
JOIN trips USING (shopper_id) WHERE started_at <= since AND till <= ended_at GROUP BY ALL
"""

OVERLAPPING_TRIPS = f"""
WITH trips AS ({_TRIPS}), stretches AS ({_CONCURRENCY_INTERVALS}),
met AS (
    SELECT own.shopper_id, own.batch_id, own.started_at, own.ended_at, count(*) - 1 AS num_overlapping,
        count(*) FILTER (own.store <> other.store) AS num_at_other_store
    FROM trips AS own JOIN trips AS other USING (shopper_id)
    WHERE other.started_at < own.ended_at AND own.started_at < other.ended_at GROUP BY ALL
)
SELECT met.*, sum(if(running > 1, length, 0)) / 1e6 AS overlap_seconds
FROM met JOIN stretches USING (shopper_id) WHERE started_at <= since AND till <= ended_at GROUP BY ALL
"""

SHOPPER_SHIFTS = f"""
WITH trips AS ({_TRIPS}), stretches AS ({_CONCURRENCY_INTERVALS}),
openings AS (
    SELECT DISTINCT shopper_id, started_at AS shift_start FROM trips AS own
    WHERE NOT EXISTS (
        FROM trips WHERE shopper_id = own.shopper_id
            AND started_at < own.started_at AND own.started_at <= ended_at + INTERVAL 60 MINUTE)
),
shifts AS (
    SELECT trips.shopper_id, shift_start, max(ended_at) AS shift_end, count(*) AS num_trips
    FROM trips ASOF JOIN openings ON trips.shopper_id = openings.shopper_id AND started_at >= shift_start GROUP BY ALL
)
SELECT shopper_id, row_number() OVER in_order AS shift_number, shift_start, shift_end, num_trips,
    (SELECT sum(length) / 1e6 FROM stretches
        WHERE shopper_id = shifts.shopper_id AND shift_start <= since AND till <= shift_end) AS busy_seconds,
    (epoch_us(shift_start) - epoch_us(lag(shift_end) OVER in_order)) / 1e6 AS rest_seconds
FROM shifts WINDOW in_order AS (PARTITION BY shopper_id ORDER BY shift_start)
"""

ACCOUNT_CONCURRENCY = f"""
WITH trips AS ({_TRIPS}), stretches AS ({_CONCURRENCY_INTERVALS}),
placed AS (
    SELECT stretches.*, count(DISTINCT store) AS stores
    FROM stretches JOIN trips USING (shopper_id) WHERE started_at <= since AND till <= ended_at GROUP BY ALL
)
SELECT shopper_id, num_trips, max(running) AS peak_trips, first(since ORDER BY running DESC, since) AS peak_at,
    max(stores) AS peak_stores, sum(if(stores > 1, length, 0)) / 1e6 AS several_stores_seconds
FROM placed JOIN (SELECT shopper_id, count(*) AS num_trips FROM trips GROUP BY 1) USING (shopper_id) GROUP BY 1, 2
"""

SHOPPER_WORKLOAD = f"""
WITH trips AS ({_TRIPS}), stretches AS ({_CONCURRENCY_INTERVALS}),
lookbacks AS (
    SELECT shopper_id, batch_id, started_at, lookback_hours, started_at - to_hours(lookback_hours) AS opened_at
    FROM (SELECT *, unnest([24, 168]) AS lookback_hours FROM trips)
),
met AS (
    SELECT own.*, count(*) FILTER (other.started_at < own.started_at AND opened_at < ended_at) AS num_trips
    FROM lookbacks AS own JOIN trips AS other USING (shopper_id) GROUP BY ALL
)
SELECT met.* EXCLUDE (opened_at),
    sum(greatest(epoch_us(least(till, started_at)) - epoch_us(greatest(since, opened_at)), 0)) / 1e6 AS busy_seconds
FROM met JOIN stretches USING (shopper_id) GROUP BY ALL
"""

SWIPE_TRIP_GAPS = f"""
WITH trips AS ({_TRIPS}),
swipes AS (
    SELECT DISTINCT shopper_id, order_delivery_id, {pacific_to_utc_sql("wall_time")} AS swiped_at
    FROM (SELECT *, unnest([first_swipe_datetime_pt, latest_swipe_datetime_pt]) AS wall_time FROM payments)
    WHERE shopper_id IS NOT NULL AND wall_time IS NOT NULL
),
paired AS (
    SELECT *, epoch_us(swiped_at) - list_sort([epoch_us(started_at), epoch_us(swiped_at), epoch_us(ended_at)])[2] AS gap
    FROM swipes LEFT JOIN trips USING (shopper_id)
)
SELECT shopper_id, order_delivery_id, swiped_at,
    count(*) FILTER (started_at <= swiped_at AND swiped_at < ended_at) AS num_running_trips,
    first(batch_id ORDER BY abs(gap), gap < 0, if(gap < 0, batch_id, 0), ended_at DESC, batch_id DESC)
        AS nearest_batch_id,
    first(gap ORDER BY abs(gap), gap < 0) / 1e6 AS seconds_outside
FROM paired GROUP BY 1, 2, 3
"""
