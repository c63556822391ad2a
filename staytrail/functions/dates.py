"""Date and duration helpers that are independent of the session time zone and the system clock."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    timestamp_millis,
    try_to_date,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

ISO_DATE = "yyyy-M-d"
COMPACT_DATE = "yyyyMMdd"

# Date formats used by booking forms, in priority order: day-first is tried before month-first.
MIXED_DATES = (
    "yyyy-M-d",
    "d/M/yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "M/d/yyyy",
)

_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "d": r"\d\d?",
}


def parse_date(text: Column, *formats: str) -> Column:
    """Parse a date with the first format that matches the whole string and gives a valid date; null if none does."""
    # Check the regex first so that the date parser does not throw an exception for every non-matching format.
    return coalesce(
        *[
            when(text.rlike(_date_format_to_regex(fmt)), try_to_date(text, fmt))
            for fmt in formats
        ]
    )


def _date_format_to_regex(date_format: str) -> str:
    return (
        r"\A"
        + re.sub(
            "|".join(_FORMAT_TOKEN_PATTERNS),
            lambda match: _FORMAT_TOKEN_PATTERNS[match[0]],
            re.escape(date_format),
        )
        + r"\z"
    )


def to_millisecond_timestamp(epoch_us: Column) -> Column:
    """Convert epoch microseconds to a timestamp, floored to the millisecond."""
    return timestamp_millis(_floor_div(epoch_us, 1000))


def seconds_between(start_us: Column, end_us: Column) -> Column:
    """Return the seconds between two epoch times, both floored to the millisecond; null if either is null."""
    return (_floor_div(end_us, 1000) - _floor_div(start_us, 1000)) / 1000.0


def utc_day(epoch_us: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(_floor_div(epoch_us, MICROS_PER_DAY).cast("int"))


def midnight_us(day: date) -> int:
    """Return the start of a UTC day in epoch microseconds."""
    return (day - date(1970, 1, 1)).days * MICROS_PER_DAY


def _floor_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )
