"""UTC date helpers. Unlike casts and `date_trunc`, these ignore the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SECONDS_PER_DAY = 86_400


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(moment: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(moment), "month")


def utc_midnight(day: date) -> Column:
    """Return the timestamp for midnight UTC at the start of `day`."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null date if `day` is None."""
    return F.lit(day and day.isoformat()).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """Return elapsed microseconds, negative if `end` is earlier. Unaffected by DST transitions."""
    return F.unix_micros(end) - F.unix_micros(start)


def is_within_date_range(
    moment: Column, start_date: Column, end_date: Column
) -> Column:
    """Check whether a timestamp's UTC date is in an inclusive range. Null bounds are ignored.

    A null timestamp matches only if both bounds are null.
    """
    day = utc_day(moment)
    return (start_date.isNull() | (day >= start_date)) & (
        end_date.isNull() | (day <= end_date)
    )
