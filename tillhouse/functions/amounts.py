"""Exact arithmetic on monetary amounts and quantities."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_to_cents(
    amount: Column, divisor: Column, cents_as: str = "bigint"
) -> Column:
    """Divide a two-decimal amount by an integer, rounding half away from zero; null unless the divisor is positive.

    ``round(avg(x), 2)`` rounds twice, first to six decimal places, and is off by a cent for some groups of
    more than ten thousand rows. Integer division on cents is exact. It is much faster on bigint than
    on decimal, which is only needed for sums.
    """
    cents = (amount * 100).cast(cents_as)
    positive_divisor = F.when(divisor > 0, divisor.cast("bigint"))
    rounding_offset = F.when(amount < 0, -positive_divisor).otherwise(positive_divisor)
    quotient = F.call_function("div", cents * 2 + rounding_offset, positive_divisor * 2)
    return (quotient.cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast(
        "decimal(12,2)"
    )


def mean_to_cents(col_name: str) -> Column:
    """Compute the mean of a decimal column, rounded half away from zero to cents."""
    return divide_to_cents(F.sum(col_name), F.count(col_name), cents_as="decimal(30,0)")


def mean_unrounded(col_name: str) -> Column:
    """Compute the mean of a decimal column as a double, using the exact sum so row order has no effect."""
    return F.try_divide(F.sum(col_name).cast("double"), F.count(col_name))


def total(col_name: str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching ``where``, returning 0 if there are no non-null values."""
    values = F.col(col_name) if where is None else F.when(where, F.col(col_name))
    return F.coalesce(F.sum(values), F.lit(0))
