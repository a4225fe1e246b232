"""Date and timestamp helpers, always in UTC."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
DAYS_PER_YEAR = 365.25

_REFERENCE_MONDAY = date(1970, 1, 5)


def run_date() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width `bucket_seconds` that contains `instant`."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of the timestamp `instant`."""
    return F.date_from_unix_date(time_bucket(instant, DAY_SECONDS).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of `day` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def skip_weekend(day: Column) -> Column:
    """Roll `day` forward to Monday if it falls on a weekend."""
    return F.when(F.weekday(day) >= 5, F.date_add(day, 7 - F.weekday(day))).otherwise(
        day
    )


def weekday_number(day: Column) -> Column:
    """Return a sequential weekday index that skips weekends, so Monday directly follows the previous Friday."""
    return F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7) * 5 + F.weekday(day)
