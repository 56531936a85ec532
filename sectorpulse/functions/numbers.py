"""Numeric string parsing and arithmetic helpers that handle empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"

_ZERO_TOLERANCE = 1e-9


def parse_number(column: str) -> Column:
    """Parse a plain decimal string as a double. Exponents, padding, ``NaN`` and other invalid input yield null."""
    text = col(column)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(value * 100.0, total)


def snap_to_zero(value: Column) -> Column:
    """Round near-zero values to zero to remove floating-point cancellation error."""
    return when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
