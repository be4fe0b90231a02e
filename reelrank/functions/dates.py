"""UTC calendar arithmetic on Unix seconds, independent of the session's time zone."""

import calendar
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Unix seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_UNIX_SECONDS = -62_135_596_800
MAX_UNIX_SECONDS = 253_402_300_799

# Month abbreviations used in release dates such as 07-Mar-1988.
MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
RELEASE_DATE_PATTERN = r"\A([0-9]{1,2})-([A-Za-z]{3})-([1-9][0-9]{3})\z"


def unix_to_timestamp(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.timestamp_seconds(
        F.when(seconds.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS), seconds)
    )


def is_valid_timestamp(seconds: Column) -> Column:
    """Check whether Unix seconds fall in the years 1970 to 9999, the valid range for ratings."""
    return seconds.between(0, MAX_UNIX_SECONDS)


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round Unix seconds down to the start of their period of length `period_seconds`."""
    return seconds - F.pmod(seconds, F.lit(period_seconds))


def utc_date(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC date, or null outside the years 1 to 9999."""
    valid_seconds = F.when(seconds.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS), seconds)
    return F.date_from_unix_date(F.floor(valid_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(seconds: Column) -> Column:
    """Truncate Unix seconds to the UTC month's first day, a cheaper grouping key than its label."""
    return F.trunc(utc_date(seconds), "month")


def month_label(date: Column) -> Column:
    """Format a date as yyyy-MM, e.g. 2024-03."""
    return F.substring(date.cast("string"), 1, 7)


def in_month(seconds: Column, label: str) -> Column:
    """Check whether Unix seconds fall in month `label`, using a range for predicate pushdown."""
    match = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", label)
    if not match or int(match[1]) < 1970:
        raise ValueError(f"{label!r} is not a month from 1970 on, written like 2024-03")
    year, month = int(match[1]), int(match[2])
    start = calendar.timegm((year, month, 1, 0, 0, 0))
    return seconds.between(
        start, start + calendar.monthrange(year, month)[1] * SECONDS_PER_DAY - 1
    )


def parse_release_date(text: Column) -> Column:
    """Parse a date like 7-Mar-1988, ignoring case. Malformed or invalid dates become null."""
    day, month_name, year = (
        F.regexp_extract(text, RELEASE_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = F.find_in_set(F.lower(month_name), F.lit(MONTH_NAMES))
    return F.concat_ws("-", year, month, day).try_cast("date")
