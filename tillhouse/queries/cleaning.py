"""Silver layer queries: typed, deduplicated and validated rows, and quarantined records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import quarantine, silver, tables
from tillhouse.jobs.quarantine import Quarantine
from tillhouse.operators.gate import (
    REJECTION_REASON_COL,
    approved,
    is_valid,
    get_rejected_rows,
)
from tillhouse.plans import sales, vendors, weather
from tillhouse.queries.replay import FEEDS_END, read_raw_orders, build_sales_chain
from tillhouse.sources.archive import Archive
from tillhouse.storage.lakehouse import Lakehouse


def sales_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and standardise every raw sales line. Unparseable values become null."""
    return sales.standardise_lines(Archive(spark, folder).read("vendas_feed"))


def sales_latest_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order, valid or not, with its delivery and version counts."""
    return sales.deduplicate_orders_with_counts(read_raw_orders(spark, folder))


def silver_sales(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Rebuild silver sales: the latest version of each order, if it passes the five sales rules."""
    lake = Lakehouse.temporary(spark)
    silver.rebuild_sales(lake, read_raw_orders(spark, folder), today)
    return lake.read(tables.SALES)


def silver_sales_gate_only(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Return the raw lines that pass the sales rules, without standardising or deduplicating."""
    lake = Lakehouse.temporary(spark)
    silver.rebuild_sales_lines(lake, Archive(spark, folder).read("vendas_feed"), today)
    return lake.read(tables.SALES_LINES)


def silver_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver weather: the latest report per day and region, if it is valid."""
    lake = Lakehouse.temporary(spark)
    silver.rebuild_weather(lake, Archive(spark, folder).read("clima_feed"))
    return lake.read(tables.WEATHER)


def silver_sales_weather(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Enrich valid sales with weather by day and region, quarantining unmatched orders."""
    pipeline = build_sales_chain(spark, folder, today)
    lake = Lakehouse.temporary(spark)
    silver.enrich_sales(
        lake, approved(pipeline.judged_orders), approved(pipeline.judged_weather)
    )
    return lake.read(tables.ENRICHED_SALES)


def silver_vendor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver vendor revenue: the latest report per vendor and day, if it is valid."""
    lake = Lakehouse.temporary(spark)
    silver.rebuild_vendor_reports(lake, Archive(spark, folder).read("receita_feed"))
    return lake.read(tables.VENDOR_REPORTS)


def vendor_reports_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest report per vendor and day, valid or not, with ``validado`` as 1 or 0 so tools can sum it."""
    validated = vendors.validate_latest_reports(
        Archive(spark, folder).read("receita_feed")
    )
    return validated.select(*vendors.COLUMNS, is_valid().cast("int").alias("validado"))


def sales_quarantine(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Return rejected orders with the names of all the rules they fail."""
    validated = sales.judged_orders(read_raw_orders(spark, folder), today)
    quarantined = _round_trip_quarantine(
        quarantine.SALES,
        get_rejected_rows(validated).withColumnRenamed("data_venda", "data"),
    )
    return quarantined.withColumnRenamed("data", "data_venda")


def weather_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest weather reports that fail validation."""
    return _round_trip_quarantine(
        quarantine.WEATHER,
        get_rejected_rows(
            weather.judged_reports(Archive(spark, folder).read("clima_feed"))
        ),
    )


def sales_without_weather(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Return valid orders that are quarantined because their day and region have no valid weather."""
    return _round_trip_quarantine(
        quarantine.SALES_WITHOUT_WEATHER,
        build_sales_chain(spark, folder, today).without_weather,
    )


def vendor_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected vendor reports with the first reason that applies."""
    validated = vendors.validate_latest_reports(
        Archive(spark, folder).read("receita_feed")
    )
    return _round_trip_quarantine(
        quarantine.VENDOR_REPORTS, get_rejected_rows(validated)
    )


def quarantine_unified(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Write rejected orders, rejected weather and orders without weather in turn to one table and read it back."""
    pipeline = build_sales_chain(spark, folder, today).stored()
    lake = Lakehouse.temporary(spark)
    rejections = {
        quarantine.SALES: get_rejected_rows(pipeline.judged_orders),
        quarantine.WEATHER: get_rejected_rows(pipeline.judged_weather),
        quarantine.SALES_WITHOUT_WEATHER: pipeline.without_weather,
    }
    for entity, rejected in rejections.items():
        Quarantine(lake, entity).record(rejected, run=today.isoformat())
    sales_columns = ("cliente_id", "produto_id", "produto", "quantidade", "valor")
    return lake.read(tables.QUARANTINE).select(
        "entidade",
        "pedido_id",
        "data",
        "regiao",
        *sales_columns,
        *weather.MEASURES,
        "ingest_ts",
        REJECTION_REASON_COL,
    )


def _round_trip_quarantine(entity: str, rejected: DataFrame) -> DataFrame:
    entity_quarantine = Quarantine(Lakehouse.temporary(rejected.sparkSession), entity)
    entity_quarantine.record(rejected, silver.MANUAL_RUN)
    return entity_quarantine.read().select(*rejected.columns)
