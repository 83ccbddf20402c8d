"""Strict parsers for numbers, dates and timestamps in string columns.

Spark's casts are lenient in ways that hide bad data ('2026-7' is a date, '1d' a double) and raise
on other malformed input in ANSI mode. Each parser accepts one documented format and returns null
otherwise, so invalid values can be quarantined without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
_PLAIN_NUMBER = rf"\A\s*+{_MANTISSA}\s*+\z"
_NUMBER = rf"\A\s*+{_MANTISSA}(?:[eE][+-]?\d++)?\s*+\z"
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = rf"\A{_DAY}[T ]\d\d:\d\d:\d\d(?:\.\d++)?"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return F.when(F.abs(number) < float("inf"), number)


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace; null if they overflow ``data_type``."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def to_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    return F.when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def to_amount(text: Column, precision: int = 12) -> Column:
    """Parse a decimal in the :func:`to_number` format, rounded half away from zero to cents; null on overflow."""
    # Rescaling '1e-999999999' as a decimal would stall a task, so check the magnitude as a double first.
    is_near_zero = F.abs(to_number(text)) < 0.001
    sanitized = (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(is_near_zero, "0")
        .when(~is_near_zero, text)
    )
    return sanitized.try_cast(f"decimal({precision},2)")


def to_day(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(rf"\A{_DAY}\z"), text.try_cast("date"))


def to_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset, regardless of the session time zone.

    Accepts a space in place of the T, trims surrounding spaces and truncates fractional seconds to microseconds.
    """
    trimmed = F.trim(text)
    with_zone = F.when(
        trimmed.rlike(_TIMESTAMP + r"\z"), F.concat(trimmed, F.lit("Z"))
    ).when(trimmed.rlike(_TIMESTAMP + r"(?:Z|[+-]\d\d:\d\d)\z"), trimmed)
    return with_zone.try_cast("timestamp_ltz")
