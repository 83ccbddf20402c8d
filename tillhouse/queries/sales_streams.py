"""Streaming sales queries: declarative expectations and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import declared, live, tables
from tillhouse.operators.gate import approved
from tillhouse.plans import weather
from tillhouse.queries.replay import land_files
from tillhouse.sources.archive import Archive
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.sinks import PARTITION_COLUMN


def declared_sales_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the pending sales files through drop and warn expectations into daily KPIs."""
    lake = Lakehouse.temporary(spark)
    declared.run_declarative_pipeline(lake, land_files(lake, folder, "vendas"))
    return lake.read(tables.VALIDATED_SALES_KPIS)


def declared_silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales rows that pass the drop expectations, flagging those that fail a warn expectation."""
    lake = Lakehouse.temporary(spark)
    declared.apply_expectations(lake, Archive(spark, folder).stream("vendas_feed"))
    return lake.read(tables.VALIDATED_SALES)


def expectation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the streamed sales rows that pass and fail each expectation."""
    lake = Lakehouse.temporary(spark)
    declared.dry_run_expectations(lake, Archive(spark, folder).stream("vendas_feed"))
    return declared.expectation_totals(lake.read(tables.DRY_RUN_COUNTS))


def sales_weather_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw sales and return the totals per day and region, joined with the stored weather data."""
    archive = Archive(spark, folder)
    lake = Lakehouse.temporary(spark)
    lake.table(tables.WEATHER).replace(
        approved(weather.judged_reports(archive.read("clima_feed")))
    )
    live.track_totals(lake, archive.stream("vendas_feed"))
    return lake.read(tables.LIVE_KPIS).drop(PARTITION_COLUMN)


def kpi_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of orders and customers per day and region from the sales stream."""
    lake = Lakehouse.temporary(spark)
    live.track_estimates(lake, Archive(spark, folder).stream("vendas_feed"))
    return lake.read(tables.ESTIMATED_KPIS).drop(PARTITION_COLUMN)
