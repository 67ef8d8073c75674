"""Calendar attributes and time arithmetic for ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert such timestamps using the session
time zone, which shifts them around DST transitions. These functions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    expr,
    extract,
    floor,
    format_string,
    lit,
    make_dt_interval,
    minute,
    month,
    pmod,
    quarter,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

from playtally.functions.text import null_unless_matches

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_MAX_TIMESTAMP_SQL = "TIMESTAMP_NTZ '9999-12-31 00:00:00'"

# An array lookup is far cheaper than formatting the date of every session.
_DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    return null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; return null otherwise."""
    return null_unless_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def timestamp_literal(time: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(time and time.isoformat()).cast("timestamp_ntz")


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return date parts by column name. ``week`` is the ISO week, ``year`` the calendar year."""
    return {
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "month_name": date_format(date, "MMMM"),
        "week": weekofyear(date),
        "day_of_week": lit(_DAY_NAMES)[weekday(date)],
        "is_weekend": is_weekend(date),
    }


def is_weekend(date: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date) >= 5


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(time)
    )


def time_bucket(time: Column, duration: timedelta) -> Column:
    """Return a timestamp's tumbling window index. ``duration`` must be in whole minutes."""
    epoch_day = unix_date(time.cast("date")).cast("long")
    epoch_minute = epoch_day * 1440 + F.hour(time) * 60 + minute(time)
    return floor(epoch_minute / (duration // timedelta(minutes=1)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods; 23:00 to 01:00 the next day counts as zero."""
    return extract(lit("DAY"), end - start).cast("long")


def add_minutes(time: Column, minutes: Column) -> Column:
    """Add minutes to a timestamp, rounded to the microsecond and capped at 9999-12-31."""
    max_timestamp = expr(_MAX_TIMESTAMP_SQL)
    overflows = minutes * 60 >= (max_timestamp - time).cast("long")
    return when(overflows, max_timestamp).otherwise(
        time + lit(timedelta(minutes=1)) * minutes
    )


def date_label(date: Column | str) -> Column:
    """Format a date as a chart label, such as ``Jan 05``."""
    return date_format(date, "MMM dd")


def hour_label(hour: Column) -> Column:
    """Format an hour as a 12-hour chart label, from ``12am`` to ``11pm``."""
    return format_string(
        "%d%s", (hour + 11) % 12 + 1, when(hour < 12, "am").otherwise("pm")
    )


def peak_hour_flag(hour: Column, start: int = 19, end: int = 2) -> Column:
    """Return whether an hour is in the inclusive range [start, end], which may span midnight."""
    return pmod(hour - start, lit(24)) <= (end - start) % 24
