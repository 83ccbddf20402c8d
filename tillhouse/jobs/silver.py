"""Full rebuilds of the silver tables.

Each job overwrites its table with the valid rows and replaces its rejected rows in the quarantine
under the label ``run``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.jobs import quarantine, tables
from tillhouse.jobs.partitions import (
    DATE_PARTITION_COLUMNS,
    SALE_DATE_PARTITION_COLUMNS,
    cluster_sales_by_day,
    cluster_orders_by_day,
)
from tillhouse.jobs.quarantine import Quarantine
from tillhouse.operators.gate import (
    REJECTION_REASON_COL,
    approved,
    is_valid,
    get_rejected_rows,
)
from tillhouse.plans import sales, stock, vendors, weather
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize, staged
from tillhouse.storage.tables import Table

logger = logging.getLogger(__name__)

MANUAL_RUN = "manual"


class ValidationCounts(NamedTuple):
    """Number of rows that passed and failed validation."""

    approved: int
    rejected: int


def rebuild_sales(
    lake: Lakehouse,
    raw: DataFrame,
    today: date,
    run: str = MANUAL_RUN,
    by_day: bool = False,
) -> ValidationCounts:
    """Keep the latest version of each order if it passes the sales rules.

    ``by_day`` partitions the table by sale date, so that later merges rewrite only the affected partitions.
    """
    validated_df = sales.judged_orders(raw, today, screened=True)
    table = lake.table(tables.SALES)
    quarantine_sink = Quarantine(lake, quarantine.SALES)
    if not by_day:
        return _publish(validated_df, table, quarantine_sink, run)
    # Rejected orders can have arbitrary dates, so exclude them from the partitioned write.
    validated_df = materialize(validated_df)
    return ValidationCounts(
        table.replace(
            cluster_orders_by_day(approved(validated_df)), SALE_DATE_PARTITION_COLUMNS
        ),
        quarantine_sink.restate(get_rejected_rows(validated_df), run),
    )


def rebuild_sales_lines(
    lake: Lakehouse, raw: DataFrame, today: date, run: str = MANUAL_RUN
) -> ValidationCounts:
    """Keep every line that passes the sales rules as received.

    Lines use a separate quarantine table because their column types differ.
    """
    quarantine_sink = Quarantine(lake, quarantine.SALES, tables.LINE_QUARANTINE)
    # Writing valid and rejected rows together would sort each task's lines, however large the input row groups are.
    with staged(lake.spark, sales.validate_lines(raw, today)) as validated_df:
        return ValidationCounts(
            lake.table(tables.SALES_LINES).replace(approved(validated_df)),
            quarantine_sink.restate(get_rejected_rows(validated_df), run),
        )


def rebuild_weather(
    lake: Lakehouse, raw: DataFrame, run: str = MANUAL_RUN
) -> ValidationCounts:
    """Keep the latest report per day and region if it passes the plausibility checks."""
    return _publish(
        weather.judged_reports(raw),
        lake.table(tables.WEATHER),
        Quarantine(lake, quarantine.WEATHER),
        run,
    )


def rebuild_vendor_reports(
    lake: Lakehouse, raw: DataFrame, run: str = MANUAL_RUN
) -> ValidationCounts:
    """Keep the latest report per vendor and day if it has a region and positive revenue."""
    quarantine_sink = Quarantine(lake, quarantine.VENDOR_REPORTS)
    return _publish(
        vendors.validate_latest_reports(raw, screened=True),
        lake.table(tables.VENDOR_REPORTS),
        quarantine_sink,
        run,
    )


def rebuild_stock_events(
    lake: Lakehouse, sources: Mapping[str, DataFrame], run: str = MANUAL_RUN
) -> ValidationCounts:
    """Keep the valid stock events from all sources, deduplicated by id.

    Stock events use a separate quarantine table because their units have a wider type.
    """
    quarantine_sink = Quarantine(lake, quarantine.STOCK_ENTITY, tables.STOCK_QUARANTINE)
    return _publish(
        stock.validate_and_deduplicate_events(sources),
        lake.table(tables.STOCK_EVENTS),
        quarantine_sink,
        run,
    )


def enrich_sales(
    lake: Lakehouse,
    orders_df: DataFrame,
    weather_df: DataFrame,
    run: str = MANUAL_RUN,
    by_day: bool = False,
) -> ValidationCounts:
    """Join valid orders to weather on day and region, and quarantine orders with no valid weather report."""
    table = lake.table(tables.ENRICHED_SALES)
    quarantine_sink = Quarantine(lake, quarantine.SALES_WITHOUT_WEATHER)
    enriched_df = sales.with_weather(orders_df, weather_df)
    return (
        _publish(
            cluster_sales_by_day(enriched_df),
            table,
            quarantine_sink,
            run,
            DATE_PARTITION_COLUMNS,
        )
        if by_day
        else _publish(enriched_df, table, quarantine_sink, run)
    )


def _publish(
    validated_df: DataFrame,
    table: Table,
    quarantine_sink: Quarantine,
    run: str,
    partition_by: Sequence[str] = (),
) -> ValidationCounts:
    columns = [
        name
        for name in validated_df.columns
        if name not in (REJECTION_REASON_COL, *partition_by)
    ]
    split = table.replace_keeping(validated_df, is_valid(), columns, partition_by)
    quarantine_sink.restate(split.rest, run)
    logger.info(
        "%s: %d rows approved, %d quarantined", table.name, split.kept, split.left_out
    )
    return ValidationCounts(split.kept, split.left_out)
