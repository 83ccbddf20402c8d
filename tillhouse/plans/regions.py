"""The regions where the retail chain operates."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import canonicalize

# The five regions in their standard spelling.
REGIONS = ("Sudeste", "Sul", "Nordeste", "Norte", "Centro-Oeste")
DAY_AND_REGION = ("data", "regiao")


@cache
def standard_region() -> Column:
    """Return ``regiao`` in its standard spelling; an unknown region is only capitalized."""
    return canonicalize(F.col("regiao"), REGIONS)


@cache
def is_known_region() -> Column:
    """Return whether ``regiao`` exactly matches one of the five region names."""
    return F.col("regiao").isin(*REGIONS)
