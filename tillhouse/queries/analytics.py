"""Gold layer queries: dimensions, facts, KPI tables and the reports built on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import gold, tables
from tillhouse.plans import kpis, reports, star
from tillhouse.plans.chain import SalesPipeline
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.queries.replay import (
    FEEDS_END,
    round_trip_table,
    build_sales_chain,
    get_valid_vendor_reports,
)
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize


def gold_dim_product(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Build the product dimension: each product's current name and the category derived from it."""
    return round_trip_table(
        tables.PRODUCTS,
        star.build_product_dimension(build_sales_chain(spark, folder, today).enriched),
    )


def gold_dim_calendar(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Build the calendar dimension for the days that have sales."""
    return round_trip_table(
        tables.CALENDAR,
        star.build_calendar_dimension(build_sales_chain(spark, folder, today).enriched),
    )


def gold_dim_region(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Build the region dimension with its macro-regions."""
    return round_trip_table(
        tables.REGIONS,
        star.build_region_dimension(build_sales_chain(spark, folder, today).enriched),
    )


def gold_fact_sales(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Build the sales fact table with weather and unit price, clustered by day and region."""
    lake = Lakehouse.temporary(spark)
    gold.publish_fact(lake, build_sales_chain(spark, folder, today).enriched)
    return lake.read(tables.SALES_FACT)


def gold_fact_vendor(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Build the vendor fact table with a gapless surrogate key and calendar and region foreign keys."""
    day_region_pairs = materialize(
        build_sales_chain(spark, folder, today)
        .enriched.select(*DAY_AND_REGION)
        .distinct()
    )
    dimensions = star.build_calendar_dimension(
        day_region_pairs
    ), star.build_region_dimension(day_region_pairs)
    return round_trip_table(
        tables.VENDOR_FACT,
        star.build_vendor_fact(get_valid_vendor_reports(spark, folder), *dimensions),
    )


def gold_kpi_daily(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compute order count, revenue and order value metrics per day and region."""
    return round_trip_table(
        tables.DAILY_KPIS, build_sales_chain(spark, folder, today).daily_kpis
    )


def gold_kpi_product(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compute order count, units and revenue per product."""
    return round_trip_table(
        tables.PRODUCT_KPIS,
        kpis.compute_product_kpis(build_sales_chain(spark, folder, today).fact),
    )


def gold_kpi_daily_distinct(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compute distinct orders and customers, units, revenue and weather per day and region."""
    return round_trip_table(
        tables.DISTINCT_DAILY_KPIS,
        kpis.compute_daily_distinct_kpis(build_sales_chain(spark, folder, today).fact),
    )


def gold_kpi_product_category(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compute product KPIs with name, category, mean unit price and distinct customers."""
    enriched = _materialize_enriched_sales(
        build_sales_chain(spark, folder, today), "cliente_id", "quantidade", "valor"
    )
    product_kpis = kpis.compute_product_kpis_with_category(
        star.with_unit_price(enriched), star.build_product_dimension(enriched)
    )
    return round_trip_table(tables.CATEGORY_KPIS, product_kpis)


def dashboard_revenue(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Query the stored KPI table with SQL for the dashboard's revenue time series per region, latest day first."""
    lake = Lakehouse.temporary(spark)
    lake.table(tables.DISTINCT_DAILY_KPIS).replace(
        kpis.compute_daily_distinct_kpis(build_sales_chain(spark, folder, today).fact)
    )
    return gold.revenue_time_series(lake)


def star_monthly_revenue(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compute revenue by month, macro-region and product category from the fact and all three dimensions."""
    enriched = _materialize_enriched_sales(
        build_sales_chain(spark, folder, today),
        *DAY_AND_REGION,
        "cliente_id",
        "quantidade",
        "valor",
    )
    lake = Lakehouse.temporary(spark)
    gold.publish_dimensions(lake, enriched)
    return reports.compute_monthly_revenue(
        enriched, *map(lake.read, (tables.CALENDAR, tables.REGIONS, tables.PRODUCTS))
    )


def rain_effect_by_category(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Compute average daily revenue on rainy and dry days for each region and product category."""
    enriched = _materialize_enriched_sales(
        build_sales_chain(spark, folder, today), *DAY_AND_REGION, "chuva_mm", "valor"
    )
    return reports.compute_rain_effect(
        enriched, materialize(star.build_product_dimension(enriched))
    )


def customer_reach_approx(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Estimate rolling 7-day and 30-day distinct customers per region, for every day with sales."""
    return kpis.compute_customer_reach(build_sales_chain(spark, folder, today).fact)


def region_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank regions by vendor-reported revenue."""
    return reports.rank_regions_by_revenue(get_valid_vendor_reports(spark, folder))


def _materialize_enriched_sales(pipeline: SalesPipeline, *columns: str) -> DataFrame:
    """Materialize ``columns`` of the enriched sales with the product dimension's inputs to avoid recomputation."""
    return materialize(
        pipeline.enriched.select(*columns, "produto_id", "produto", "ingest_ts")
    )
