"""Date and time expressions. Timestamps are interpreted in UTC regardless of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.numeric import as_column

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the timestamp's period index since the Unix epoch. ``duration`` must be a whole number of seconds."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Adding an interval would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // MICROSECOND)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def parse_strict_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
