"""Lookback counts of events that are only visible during their own validity interval.

A label counts only after it is created, and a duplicated delivery counts through one record at a time. These
counts depend on two timestamps per event, so they cannot be computed as a difference of running totals over event
time. Instead, each event emits +1 when it becomes visible and -1 when it expires, and anchors read the running sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import named
from tillwatch.functions.times import MICROSECONDS_PER_DAY, microseconds
from tillwatch.operators.aggregates import Count
from tillwatch.operators.lookback import Lookback, get_feature_names
from tillwatch.operators.running import RunningTotal, running_totals

_ALL_LOOKBACKS = -1


def count_visible_events(
    events: DataFrame,
    anchors: DataFrame,
    *,
    key: str,
    time: str,
    since: str,
    until: str | None = None,
    lookbacks: Sequence[Lookback],
    counts: Sequence[Count],
) -> DataFrame:
    """Count the visible events with the same key for each anchor and lookback window.

    An anchor at time t counts an event if ``since <= t < until`` and the event's ``time`` is no earlier than
    t minus the lookback. A null ``until`` means the interval is open-ended. Keys, times and ``since`` must not be
    null, and anchors should be unique.
    """
    time_columns = named(
        _day=F.col(time).cast("date"),
        _time=microseconds(time),
        _since=microseconds(since),
        _until=microseconds(until) if until else F.lit(None),
    )
    count_flags = {
        f"_counted{index}": F.expr(count.where) for index, count in enumerate(counts)
    }
    delta_exprs = (
        f"IF({flag} AND _lookback IN ({index}, {_ALL_LOOKBACKS}), _change, 0)"
        for index in range(len(lookbacks))
        for flag in count_flags
    )
    window_deltas = _build_window_deltas(
        events.select(key, *time_columns, *named(**count_flags)), lookbacks
    )
    deltas = window_deltas.select(key, "_at", "_lookback", "_change", *count_flags)
    totals = [
        RunningTotal(name, "sum", expr)
        for name, expr in zip(get_feature_names(lookbacks, counts), delta_exprs)
    ]
    return running_totals(
        deltas, anchors.withColumn("_at", microseconds(time)), [key], "_at", totals
    ).drop("_at")


def _build_window_deltas(events: DataFrame, lookbacks: Sequence[Lookback]) -> DataFrame:
    """Return one row for each time ``_at`` when an event enters (``_change`` 1) or exits (-1) a lookback window.

    An event enters all windows at once and usually exits each one lookback later, at the same time of day.
    Month-based windows have two exceptions. An event on the 31st stays in the window until the end of a shorter
    month. An event on the last day of a short month re-enters at midnight, because March 29, 30 and 31 all look
    back to February 28.
    """
    lookback_structs = ", ".join(
        f"struct({window.days} AS days, {window.months} AS months)"
        for window in lookbacks
    )
    time_of_day = F.col("_time") % MICROSECONDS_PER_DAY
    num_reentries = F.expr(
        "IF(_span.months > 0 AND _day = last_day(_day), datediff(last_day(_last_day), _last_day), 0)"
    )
    exits_at_end_of_day = F.expr("_span.months > 0 AND day(_last_day) < day(_day)")
    # Step -1 is the entry shared by all windows. After that, even steps exit and odd steps re-enter on the next day.
    first_step = F.when(F.col("_lookback") == 0, -1).otherwise(0)
    is_first_entry = F.col("_step") < 0
    is_exit = F.col("_step") % 2 == 0
    day_offset = F.expr("datediff(_last_day, _day) + (_step + 1) div 2")
    midnight = F.col("_time") - time_of_day + day_offset * MICROSECONDS_PER_DAY
    step_time = midnight + F.when(~is_exit, 0).when(
        exits_at_end_of_day, MICROSECONDS_PER_DAY
    ).otherwise(time_of_day + 1)
    # Clamp each step to the event's validity interval. A clamped step cancels out or takes effect at the boundary.
    effective_at = F.when(is_first_entry, F.col("_since")).otherwise(
        F.greatest("_since", F.least(step_time, "_until"))
    )
    lookback_index = F.when(is_first_entry, _ALL_LOOKBACKS).otherwise(
        F.col("_lookback")
    )
    return (
        events.selectExpr(
            "*", f"posexplode(array({lookback_structs})) AS (_lookback, _span)"
        )
        .withColumn(
            "_last_day", F.expr("date_add(add_months(_day, _span.months), _span.days)")
        )
        .withColumn("_step", F.explode(F.sequence(first_step, 2 * num_reentries)))
        .withColumns(
            {
                "_at": effective_at,
                "_change": F.when(is_exit, -1).otherwise(1),
                "_lookback": lookback_index,
            }
        )
    )
