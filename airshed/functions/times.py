"""Parse, bucket and format timestamps in UTC, regardless of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName, to_column, floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. The time zone defaults to UTC.

    A plain cast is too lenient: it parses ``2024`` as a date and ``12:30:00`` as a time today.
    """
    text = to_column(text)
    # Fast path: most timestamps look like 2025-03-10T12:00:00Z and need no regex or zone lookup.
    is_canonical = (
        (F.octet_length(text) == 20)
        & (F.substring(text, 11, 1) == "T")
        & (F.substring(text, 17, 1) == ":")
        & text.endswith("Z")
    )
    seconds = F.unix_timestamp(F.substring(text, 1, 19).try_cast("timestamp_ntz"))
    zoned = F.when(text.rlike(rf"{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text).when(
        text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    )
    return F.when(is_canonical, F.timestamp_seconds(seconds)).otherwise(
        zoned.try_cast("timestamp")
    )


def extract_local_date(text: ColumnOrName) -> Column:
    """Extract the local date from a valid ISO 8601 timestamp without converting to UTC."""
    return F.when(
        parse_iso_timestamp(text).isNotNull(), F.substring(text, 1, 10).try_cast("date")
    )


def extract_local_hour(text: ColumnOrName) -> Column:
    """Extract the local hour from a valid ISO 8601 timestamp without converting to UTC."""
    return F.when(
        parse_iso_timestamp(text).isNotNull(), F.substring(text, 12, 2).try_cast("int")
    )


def to_timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, rejecting naive datetimes as they depend on the system zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return F.lit(dt)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks, time windows and triggers."""
    return f"{to_micros(duration)} microseconds"


def to_bucket_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def get_bucket_start(bucket_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return F.timestamp_micros(to_column(bucket_index) * to_micros(width))


def floor_timestamp(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other time bucket."""
    return get_bucket_start(to_bucket_index(timestamp, width), width)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(to_bucket_index(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC, plus fractional seconds without trailing zeros."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
