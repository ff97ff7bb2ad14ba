"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Source file formats: yyyy-MM-dd, and H:m:s with one or two digits per field. Year 0000 is invalid.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def micros_to_datetime(unix_micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a timezone-aware UTC datetime."""
    return EPOCH + unix_micros * MICROSECOND


def format_unpadded(timestamp: Column | str) -> Column:
    """A timestamp as delivered files write it, without zero padding in the time: ``2024-04-05 3:7:9``."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    time_str = F.concat_ws(":", *[part.cast("string") for part in parts])
    return F.concat(utc_date(timestamp).cast("string"), F.lit(" "), time_str)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd H:m:s`` as UTC, with optional zero padding in the time; null if malformed or invalid."""
    utc_timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), utc_timestamp)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if malformed or invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
