"""UTC date and time helpers.

Calendar keys are computed from epoch seconds because `to_date` and `hour` depend on the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return (
        instant.replace(tzinfo=timezone.utc)
        if instant.tzinfo is None
        else instant.astimezone(timezone.utc)
    )


def timestamp_literal(instant: datetime) -> Column:
    """Return a timestamp literal truncated to whole seconds."""
    return F.timestamp_seconds(F.lit(int(as_utc(instant).timestamp())))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours differ by one."""
    return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS)


def hour_start(number: Column) -> Column:
    """Return the start timestamp of an epoch hour. Inverse of `epoch_hour`."""
    return F.timestamp_seconds(number.cast("long") * HOUR_SECONDS)


def shift_hours(timestamp: Column | str, hours: Column | int) -> Column:
    return F.timestamp_seconds(
        F.unix_seconds(timestamp) + F.lit(hours).cast("long") * HOUR_SECONDS
    )


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(epoch_hour(timestamp), 24).cast("int")


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading `YYYY-MM-DD` as a date. Returns null for any other prefix and for year 0000."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\d", 0).try_cast("date")


def trunc_to_week(day: Column | str) -> Column:
    return F.date_sub(day, F.weekday(day))


def month_key(day: Column | str) -> Column:
    """Return a date's month as the integer YYYYMM. Subtract 100 for the same month of the previous year."""
    return F.year(day) * 100 + F.month(day)


def timestamp_to_month_key(timestamp: Column | str) -> Column:
    return month_key(to_utc_date(timestamp))


def format_month_key(key: Column) -> Column:
    """Format a `month_key` as `YYYY-MM`."""
    return F.format_string("%04d-%02d", F.floor(key / 100), key % 100)


def format_hour(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH`, the source's hour format."""
    hour = F.lpad(hour_of_day(timestamp).cast("string"), 2, "0")
    return F.concat(to_utc_date(timestamp).cast("string"), F.lit("T"), hour)
