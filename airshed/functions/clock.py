"""Date and time arithmetic in UTC.

All values are derived from epoch time, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    get,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Morning and evening commuting hours.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
SATURDAY = 5
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def from_epoch_hour(hours: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp."""
    return timestamp_seconds(hours * SECONDS_PER_HOUR)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return from_epoch_hour(epoch_hour(timestamp))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of day (0-23)."""
    return pmod(epoch_hour(timestamp), 24)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(timestamp))


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday number (Monday is 0)."""
    return get(lit(list(WEEKDAY_NAMES)), weekday.cast("int"))


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HH:mm``, truncating seconds."""
    minute = floor(pmod(unix_seconds(timestamp), SECONDS_PER_HOUR) / 60)
    return format_string("%02d:%02d", hour_of_day(timestamp), minute)


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    """Add a whole number of elapsed seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + seconds.cast("bigint") * MICROS_PER_SECOND
    )


def add_hours(timestamp: Column | str, hours: Column) -> Column:
    """Add a whole number of elapsed hours to a timestamp."""
    return add_seconds(timestamp, hours * SECONDS_PER_HOUR)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the complete 24-hour periods between two timestamps. For example, 23:00 to 01:00 is 0 days."""
    elapsed_micros = unix_micros(end) - unix_micros(start)
    return call_function(
        "div", elapsed_micros, lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    )


def within_days_before(
    timestamp: Column | str, as_of: Column | str, days: int
) -> Column:
    """Check whether a timestamp's UTC date is 0 to ``days`` days before the UTC date of ``as_of``."""
    return (epoch_day(as_of) - epoch_day(timestamp)).between(0, days)


def calendar_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return bigint columns for hour, weekday (Monday is 0), day, month and the weekend and rush-hour flags."""
    date = utc_date(timestamp)
    hour = hour_of_day(timestamp)
    weekday = F.weekday(date)
    parts = {
        "hour": hour,
        "day_of_week": weekday,
        "day": dayofmonth(date),
        "month": month(date),
        "is_weekend": weekday >= SATURDAY,
        "is_rush_hour": hour.isin(*RUSH_HOURS),
    }
    return {name: part.cast("bigint") for name, part in parts.items()}
