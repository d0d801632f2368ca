"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

SUNDAY, SATURDAY = 1, 7


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(width_micros)), lit(width_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def event_date() -> Column:
    """Return the UTC date of the `timestamp` column, aliased as `event_date`."""
    return utc_date("timestamp").alias("event_date")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return trunc(day, "week")


def is_weekend(day_of_week: Column) -> Column:
    return day_of_week.isin(SUNDAY, SATURDAY)


def day_type(day_of_week: Column) -> Column:
    return when(is_weekend(day_of_week), "Weekend").otherwise("Weekday")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def add_days_clamped(day: date, days: int) -> date:
    """Add days, clamping to `date.min` and `date.max`, since faulty clocks do report such dates."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))
