"""Per-key event-time timers for detecting inactivity."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwatch.functions.columns import ColumnOrName
from tillwatch.functions.times import MICROSECOND, unix_microseconds

# A timer may fire up to this long after its deadline, because Spark tracks timeouts in milliseconds.
TIMER_PRECISION = timedelta(milliseconds=2)

_MAX_EVENT_TIME_MICROS = int(datetime(2200, 1, 1, tzinfo=UTC).timestamp()) * 1_000_000


def clamp_event_time(time_col: ColumnOrName) -> Column:
    """Return epoch microseconds clamped to the range that watermarks and pandas support, or 0 for null."""
    return F.least(
        F.greatest(unix_microseconds(time_col), F.lit(0)), F.lit(_MAX_EVENT_TIME_MICROS)
    )


def detect_inactive_keys(
    events: DataFrame, key_col: str, time_col: str, timeout: timedelta
) -> DataFrame:
    """Return a stream of the keys whose latest event is more than ``timeout`` behind the watermark.

    The watermark is the maximum :func:`clamp_event_time` of any event. A key is emitted in the micro-batch after the
    watermark passes its deadline, even if it receives no new events. Its state, a single timestamp, is then evicted.

    An event that has already timed out by the end of its own micro-batch may not emit its key, so consumers must also
    process the events as they arrive. This avoids setting a timer for nearly all events in a backlog.
    """
    timeout_micros = timeout // MICROSECOND

    def pre_aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Reducing to the latest event per key before the shuffle also prevents skew from hot keys.
        for batch in filter(len, batches):
            recent_events = pa.table(batch).filter(
                pc.field("at") >= pc.max(batch["at"]).as_py() - timeout_micros
            )
            yield from recent_events.group_by(key_col).aggregate(
                [("at", "max")]
            ).rename_columns([key_col, "at"]).to_batches()

    def update_timer(
        group_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_micros = max(
            [
                *(state.getOption or ()),
                *(int(pdf["at"].max()) for pdf in pdf_iter if len(pdf)),
            ]
        )
        deadline_ms = (latest_micros + timeout_micros) // 1000
        if deadline_ms < state.getCurrentWatermarkMs():
            state.remove()
            yield pd.DataFrame({key_col: group_key})
        else:
            state.update((latest_micros,))
            state.setTimeoutTimestamp(deadline_ms)

    event_times = events.select(key_col, clamp_event_time(time_col).alias("at"))
    return (
        event_times.mapInArrow(pre_aggregate_batches, event_times.schema.toNullable())
        # Shift each event just past its deadline so it isn't dropped as late before then; delay the watermark to match.
        .withColumn("expires", F.timestamp_micros(F.col("at") + timeout_micros + 1000))
        .withWatermark("expires", f"{timeout_micros + 1000} microseconds")
        .groupBy(key_col)
        .applyInPandasWithState(
            update_timer,
            events.select(key_col).schema,
            "latest long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
