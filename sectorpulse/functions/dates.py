"""Strict parsers for the feed's compact date and timestamp formats.

A value is valid only if it has exactly the expected ASCII digits and represents a real month, date or timestamp.
Results are independent of the session time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    month,
    rlike,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    when,
    year,
)

# Use `\z` because Java's `$` also matches before a trailing newline. Year 0 is not a valid calendar year.
_YEAR_PATTERN = r"\A[0-9]{4}\z"
_MONTH_PATTERN = r"\A(?!0000)[0-9]{6}\z"
_DAY_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{8}(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def parse_year(text: Column | str) -> Column:
    """Parse ``yyyy`` as an integer."""
    return when(rlike(text, lit(_YEAR_PATTERN)), substring(text, 1, 4).try_cast("int"))


def parse_month(text: Column | str) -> Column:
    """Parse ``yyyyMM`` as the first day of the month."""
    return when(rlike(text, lit(_MONTH_PATTERN)), _build_date(text, day=lit("01")))


def parse_day(text: Column | str) -> Column:
    """Parse ``yyyyMMdd`` as a date."""
    return when(
        rlike(text, lit(_DAY_PATTERN)), _build_date(text, day=substring(text, 7, 2))
    )


def parse_time(text: Column | str) -> Column:
    """Parse ``yyyyMMddHHmmss`` as a UTC timestamp."""
    # Arithmetic on the digits is twice as fast as parsing with a format pattern.
    hour, minute, second = (
        substring(text, start, 2).try_cast("bigint") for start in (9, 11, 13)
    )
    return timestamp_seconds(
        ((unix_date(day_of_time(text)) * 24 + hour) * 60 + minute) * 60 + second
    )


def day_of_time(text: Column | str) -> Column:
    """Extract the UTC date from a ``yyyyMMddHHmmss`` timestamp."""
    return when(
        rlike(text, lit(_TIMESTAMP_PATTERN)),
        _build_date(text, day=substring(text, 7, 2)),
    )


def month_of_time(text: Column | str) -> Column:
    """Truncate a ``yyyyMMddHHmmss`` timestamp to the first day of its UTC month."""
    return trunc(day_of_time(text), "month")


def arrived_before(column: str, cutoff: dt.date) -> Column:
    """Check whether a date or timestamp string sorts before ``cutoff``. Nulls evaluate to false."""
    return col(column).isNotNull() & (col(column) < f"{cutoff:%Y%m%d}")


def month_number(column: str) -> Column:
    """Convert a date column to a sequential month index, for window frames measured in calendar months."""
    return year(column) * 12 + month(column)


def months_since(column: str, start_date: dt.date) -> Column:
    """Return the number of calendar months from ``start_date`` to a date column."""
    return month_number(column) - (start_date.year * 12 + start_date.month)


def date_literal(day: dt.date) -> Column:
    """Build a date literal for any year. ``lit`` fails on years before 1000, which occur as typos in the feed."""
    return lit(day.isoformat()).cast("date")


def month_prefix(day: dt.date) -> str:
    """Return the zero-padded ``yyyyMM`` file name prefix for a month."""
    return f"{day.year:04d}{day.month:02d}"


def previous_month(day: dt.date) -> dt.date:
    """Return the first day of the month before the one containing ``day``."""
    return (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def _build_date(text: Column | str, day: Column) -> Column:
    return concat_ws("-", substring(text, 1, 4), substring(text, 5, 2), day).try_cast(
        "date"
    )
