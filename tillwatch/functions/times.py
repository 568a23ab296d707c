"""Column expressions for timezone-naive (TIMESTAMP_NTZ) timestamps.

Spark's ``date_trunc`` and ``timestampdiff`` convert these timestamps through the session time zone, which shifts
values that fall in a daylight saving time (DST) transition. These expressions avoid both functions.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MICROSECONDS_PER_DAY = 86_400_000_000


def _units_elapsed(timestamp: ColumnOrName, unit: str) -> Column:
    since_year_one = as_column(timestamp) - F.expr(
        "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    )
    return F.call_function("div", since_year_one, F.expr(f"INTERVAL 1 {unit}"))


def microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return _units_elapsed(timestamp, "MICROSECOND")


def unix_microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return microseconds(timestamp) - (date(1970, 1, 1) - date.min) // MICROSECOND


def minute_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of minute boundaries crossed, e.g. 1 from 10:00:59 to 10:01:01."""
    return _units_elapsed(end, "MINUTE") - _units_elapsed(start, "MINUTE")


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a negated sort key, for structs ordered by descending time and another field ascending."""
    return F.negative(microseconds(timestamp))


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def recent_cutoff(run_date: date, months: int) -> Column:
    """Return midnight ``months`` calendar months before ``run_date``, clamped to the last day of a shorter month."""
    return start_of_day(run_date) - F.expr(f"INTERVAL {months:d} MONTH")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month, as a date."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week, as a date."""
    return F.trunc(as_column(timestamp).cast("date"), "week")


def pacific_to_utc(wall_time: ColumnOrName) -> Column:
    """Convert Pacific wall-clock time to UTC. Times in a DST gap or overlap use the pre-transition offset."""
    return F.convert_timezone(F.lit("America/Los_Angeles"), F.lit("UTC"), wall_time)
