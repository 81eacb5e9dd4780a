"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in the daylight saving gap. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, dayofweek, elt, expr, get, lit, lpad

from flagfall.functions.arithmetic import integer_divide

# Inclusive hour range of each time slot; all other hours are off peak.
TIME_SLOTS = {"morning_rush": (7, 9), "evening_rush": (17, 19), "overnight": (0, 5)}
OFF_PEAK = "off_peak"

# Weekday names in the order of Spark's ``dayofweek``, which starts at 1.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
WEEKEND_DAYS = (1, 7)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def timestamp_ntz_literal(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def elapsed_time(start: Column, end: Column, unit: str) -> Column:
    """Return the whole units (``"minute"``, ``"microsecond"``, ...) from start to end, truncated toward zero."""
    return integer_divide(end - start, expr(f"INTERVAL 1 {unit}"))


def to_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01 00:00, so the result is never negative."""
    return elapsed_time(timestamp_ntz_literal(date.min), ts, "microsecond")


def from_micros(micros: Column) -> Column:
    """Convert microseconds back to a timestamp. Inverse of :func:`to_micros`."""
    return timestamp_ntz_literal(date.min) + expr("INTERVAL 1 microsecond") * micros


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + expr("INTERVAL 1 hour") * F.hour(ts)


def to_month_index(ts: Column) -> Column:
    """Return a sequential month index. Subtracting two indexes gives the difference in calendar months."""
    return F.year(ts) * 12 + F.month(ts)


def format_year_month(year: Column, month: Column) -> Column:
    """Format a year and month as ``YYYY-MM``."""
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )


def month_label(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return format_year_month(F.year(ts), F.month(ts))


def is_in_date_range(ts: Column, start: date, end: date) -> Column:
    """Check whether a timestamp is within an inclusive date range. Supports predicate pushdown."""
    return (ts >= timestamp_ntz_literal(start)) & (
        ts < timestamp_ntz_literal(end) + expr("INTERVAL 1 day")
    )


def weekday_name(ts: Column) -> Column:
    """Return the full English name of the weekday."""
    return elt(dayofweek(ts), *map(lit, WEEKDAYS))


def is_weekend(ts: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return dayofweek(ts).isin(*WEEKEND_DAYS)


def time_slot(ts: Column) -> Column:
    """Return the time slot for a timestamp, or null if the timestamp is null."""
    slot_by_hour = {
        hour: slot
        for slot, (start, end) in TIME_SLOTS.items()
        for hour in range(start, end + 1)
    }
    return get(
        lit([slot_by_hour.get(hour, OFF_PEAK) for hour in range(24)]), F.hour(ts)
    )
