"""Streaming aggregations over raw sales. Late rows are never dropped.

State is one row per day and region, so it grows with the number of days rather than with sales volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs import tables
from tillhouse.plans import kpis, sales
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.sinks import upsert_stream


def track_totals(
    lake: Lakehouse, raw: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert line, unit and revenue totals per day and region, joining updates to the weather stored at that time."""
    return upsert_stream(
        kpis.compute_daily_totals(sales.apply_line_expectations(raw)),
        lake.table(tables.LIVE_KPIS),
        kpis.SALE_DAY_AND_REGION,
        _year_of_sale(),
        every,
        finish=lambda updates: kpis.with_weather(updates, lake.read(tables.WEATHER)),
    )


def track_estimates(
    lake: Lakehouse, raw: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert approximate distinct order and customer counts per day and region. Sketches persist across restarts."""
    estimates = kpis.compute_approx_daily_kpis(sales.apply_line_expectations(raw))
    return upsert_stream(
        estimates,
        lake.table(tables.ESTIMATED_KPIS),
        kpis.SALE_DAY_AND_REGION,
        _year_of_sale(),
        every,
    )


def _year_of_sale() -> Column:
    return F.coalesce(F.year("data_venda"), F.lit(0))
