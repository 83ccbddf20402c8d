"""Calendar attributes and UTC time buckets that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUNDAY, _SATURDAY = 1, 7
_MICROSECOND = timedelta(microseconds=1)


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the calendar dimension attributes of a date, keyed by column name."""
    day_of_week = F.dayofweek(date_col)
    return {
        "ano": F.year(date_col),
        "mes": F.month(date_col),
        "dia": F.day(date_col),
        "trimestre": F.quarter(date_col),
        "dia_semana": F.date_format(date_col, "EEEE"),
        "num_dia_semana": day_of_week,
        "fim_de_semana": day_of_week.isin(_SUNDAY, _SATURDAY),
        "ano_mes": F.date_format(date_col, "yyyy-MM"),
    }


def day_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)


def period_start(instant: Column, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC-aligned window of the given duration."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(duration // _MICROSECOND)))


def period_end(start: Column, duration: timedelta) -> Column:
    """Return the exclusive end of a window. Adding an interval would count whole days in the session time zone."""
    return F.timestamp_micros(F.unix_micros(start) + duration // _MICROSECOND)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration // _MICROSECOND} microseconds"
