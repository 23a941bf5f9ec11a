"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
DAYS_PER_YEAR = 365.25


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of 24-hour days from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC calendar year of a timestamp."""
    return F.year(utc_date(timestamp))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at which a date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def age_in_years(birthdate: Column | str, as_of: Column | str) -> Column:
    """Return the age at a timestamp in whole 365.25-day years, truncated toward zero."""
    return (days_between(utc_midnight(birthdate), as_of) / DAYS_PER_YEAR).cast("int")
