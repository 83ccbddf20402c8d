"""Stock queries: regional five-minute totals, balances and delays, and store events from the message log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import setup, tables
from tillhouse.jobs import stock as streams
from tillhouse.operators.matching import null_safe_join
from tillhouse.plans import stock, stores
from tillhouse.queries.replay import (
    FEEDS_END,
    land_files,
    land_with_times,
    build_period_filters,
    valid_orders,
)
from tillhouse.sources.archive import Archive
from tillhouse.storage.lakehouse import Lakehouse

_RESTART_DATES = (date(2026, 6, 29), date(2026, 6, 30))


def stock_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock inflow and outflow per product and region for finalized five-minute windows."""
    lake = Lakehouse.temporary(spark)
    streams.close_windows(lake, Archive(spark, folder).stream("estoque_feed"))
    return lake.read(tables.STOCK_WINDOWS).drop("execucao")


def stock_files_to_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the pending stock files into bronze and return totals for finalized five-minute windows."""
    lake = Lakehouse.temporary(spark)
    streams.run_stock_pipeline(lake, land_files(lake, folder, "estoque"))
    return lake.read(tables.STOCK_LINE_WINDOWS).drop("execucao")


def stock_windows_restart(
    spark: SparkSession, folder: str, restarts: Sequence[date] = _RESTART_DATES
) -> DataFrame:
    """Run the stream once per day and return the window table, with the run that finalized each window."""
    lake = Lakehouse.temporary(spark)
    _run_daily(
        lake,
        Archive(spark, folder).read("estoque_feed"),
        build_period_filters(restarts, "ingest_ts"),
    )
    return lake.read(tables.STOCK_WINDOWS)


def stock_windows_rebuild(
    spark: SparkSession, folder: str, restarts: Sequence[date] = _RESTART_DATES
) -> DataFrame:
    """Rebuild the window table after the daily stream loses its state, and add each row's previous event count."""
    archive = Archive(spark, folder)
    lake = Lakehouse.temporary(spark)
    raw_events = archive.read("estoque_feed")
    bronze = lake.table(tables.RAW_STOCK)
    *completed_filters, remaining_filter = build_period_filters(restarts, "ingest_ts")
    _run_daily(lake, raw_events, completed_filters)
    previous_counts = lake.read(tables.STOCK_WINDOWS).select(
        *stock.WINDOW_KEY, F.col("eventos").alias("eventos_antes")
    )
    bronze.append_once(raw_events.filter(remaining_filter), "remaining")
    streams.rebuild_windows(lake, bronze.read_stream())
    return null_safe_join(
        lake.read(tables.STOCK_WINDOWS).drop("execucao"),
        previous_counts,
        stock.WINDOW_KEY,
        "left",
    )


def stock_late_events(
    spark: SparkSession, folder: str, restarts: Sequence[date] = _RESTART_DATES
) -> DataFrame:
    """Count the late events and units that the daily stream drops per window, to help decide when to rebuild."""
    return stock.count_dropped_late_events(
        stock_windows_restart(spark, folder, restarts),
        _read_stock_events(spark, folder),
    )


def stock_latest_windows(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Return the most recent rows of the stock window table."""
    return stock.get_latest_windows(stock_windows_stream(spark, folder), rows)


def stock_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five-minute totals over the full history, with a running balance per product and region."""
    return stock.compute_running_balance(_read_stock_events(spark, folder))


def stock_outflow_vs_sales(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compare stock outflow with units sold per day, region and product."""
    return stock.compare_outflow_to_sales(
        _read_stock_events(spark, folder), valid_orders(spark, folder, today)
    )


def stock_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly quantiles of stock event arrival delay, to evaluate the ten-minute watermark."""
    return stock.compute_delay_quantiles(_read_stock_events(spark, folder))


def silver_stock_events(spark: SparkSession, folder: str) -> DataFrame:
    """Union valid stock events from the feed, pending files and log, deduplicating those with an event ID."""
    archive = Archive(spark, folder)
    lake = Lakehouse.temporary(spark)
    setup.import_history(lake, {tables.RAW_STOCK: archive.read("estoque_feed")})
    streams.clean_stock_events(
        lake, land_with_times(lake, folder, "estoque"), archive.stream("estoque_log")
    )
    return lake.read(tables.STOCK_EVENTS)


def stock_log_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return log records that aren't valid store events, with the rejection reason and payload size."""
    lake = Lakehouse.temporary(spark)
    streams.set_aside_dead_letters(lake, Archive(spark, folder).stream("estoque_log"))
    return lake.read(tables.DEAD_LETTERS).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "motivo", "tamanho"
    )


def store_events_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate store events from the log, keeping the first record received for each event."""
    return (
        _create_lakehouse_with_store_events(spark, folder)
        .read(tables.STORE_EVENTS)
        .select(*stores.EVENT_COLUMNS)
    )


def store_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sum deduplicated restocks and sales per store for finalized five-minute windows."""
    lake = _create_lakehouse_with_store_events(spark, folder)
    streams.close_store_windows(lake)
    return lake.read(tables.STORE_WINDOWS)


def store_stock_level_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock level per store and product at the end of the log."""
    lake = _create_lakehouse_with_store_events(spark, folder)
    streams.track_stock_levels(lake)
    return streams.current_levels(lake)


def _read_stock_events(spark: SparkSession, folder: str) -> DataFrame:
    return stock.cast_events(Archive(spark, folder).read("estoque_feed"))


def _run_daily(
    lake: Lakehouse, raw_events: DataFrame, day_filters: Sequence[Column]
) -> None:
    """For each day, append its rows to bronze and run the windowed aggregation until it has caught up."""
    bronze = lake.table(tables.RAW_STOCK)
    for run, day_filter in enumerate(day_filters, start=1):
        bronze.append_once(raw_events.filter(day_filter), f"day-{run}")
        streams.close_windows(lake, bronze.read_stream(), run=run)


def _create_lakehouse_with_store_events(spark: SparkSession, folder: str) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    streams.deduplicate_store_events(lake, Archive(spark, folder).stream("estoque_log"))
    return lake
