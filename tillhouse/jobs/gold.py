"""Publish and maintain the star schema and the KPI tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import tables
from tillhouse.jobs.partitions import (
    DATE_PARTITION_COLUMNS,
    cluster_sales_by_day,
    repartition_by_day,
)
from tillhouse.operators.layout import rebalance_by_partition, cluster_by_range
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.validity import as_of
from tillhouse.plans import history, kpis, star
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.session import run_concurrently
from tillhouse.storage.catalog import TableSpec
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize


def publish(
    lake: Lakehouse, outputs: Mapping[TableSpec, DataFrame]
) -> dict[TableSpec, int]:
    """Overwrite independent tables concurrently and return their row counts."""
    counts = run_concurrently(
        lake.spark,
        [partial(lake.table(spec).replace, df) for spec, df in outputs.items()],
    )
    return dict(zip(outputs, counts))


def publish_dimensions(lake: Lakehouse, enriched: DataFrame) -> dict[TableSpec, int]:
    """Overwrite the product, calendar and region dimensions."""
    day_region_keys = materialize(enriched.select(*DAY_AND_REGION).distinct())
    dimensions = {
        tables.PRODUCTS: star.build_product_dimension(enriched),
        tables.CALENDAR: star.build_calendar_dimension(day_region_keys),
        tables.REGIONS: star.build_region_dimension(day_region_keys),
    }
    return publish(lake, dimensions)


def publish_fact(lake: Lakehouse, enriched: DataFrame, by_day: bool = False) -> int:
    """Overwrite the sales fact table, optimised for reads by day and region, and return its row count.

    By default it is clustered, which keeps files large at any volume. ``by_day`` partitions it
    instead, as the daily jobs do, so that individual days can be overwritten.
    """
    table = lake.table(tables.SALES_FACT)
    fact = star.build_sales_fact(enriched)
    if by_day:
        return table.replace(cluster_sales_by_day(fact), DATE_PARTITION_COLUMNS)
    return table.replace(cluster_by_range(fact, DAY_AND_REGION))


def publish_fact_history(
    lake: Lakehouse, raw_sales: DataFrame, raw_weather: DataFrame, today: date
) -> int:
    """Overwrite the history table with every version of each fact row, and return its row count."""
    return lake.table(tables.FACT_HISTORY).replace(
        history.build_fact_history(raw_sales, raw_weather, today)
    )


def fact_as_of(lake: Lakehouse, timestamp: datetime) -> DataFrame:
    """Return a sales fact snapshot from the history table, covering loads up to and including ``timestamp``."""
    return as_of(lake.read(tables.FACT_HISTORY), timestamp)


def publish_product_days(lake: Lakehouse, enriched: DataFrame) -> int:
    """Overwrite the daily product totals that the incremental job rolls up, and return their row count."""
    return lake.table(tables.DAILY_PRODUCT_TOTALS).replace(
        rebalance_by_partition(
            kpis.aggregate_product_days(enriched), DATE_PARTITION_COLUMNS
        ),
        DATE_PARTITION_COLUMNS,
    )


def publish_vendor_fact(lake: Lakehouse) -> int:
    """Rebuild the vendor fact table from the clean reports and stored dimensions, and return its row count."""
    inputs = map(lake.read, (tables.VENDOR_REPORTS, tables.CALENDAR, tables.REGIONS))
    return lake.table(tables.VENDOR_FACT).replace(star.build_vendor_fact(*inputs))


def replace_recent_days(
    lake: Lakehouse, enriched: DataFrame, today: date, days: int = 7
) -> int:
    """Overwrite the fact partitions dated on or after ``today`` minus ``days``, leaving older ones untouched.

    An unpartitioned fact table is first partitioned by day, as a one-time migration.
    """
    table = lake.table(tables.SALES_FACT)
    if table.exists() and not table.partition_by:
        table.replace(cluster_sales_by_day(table.read()), DATE_PARTITION_COLUMNS)
    is_recent = F.col("data") >= today - timedelta(days=days)
    recent = cluster_sales_by_day(star.build_sales_fact(enriched.filter(is_recent)))
    return table.replace_where(recent, is_recent, DATE_PARTITION_COLUMNS)


def recluster_fact(lake: Lakehouse, num_files: int | None = None) -> int:
    """Recluster the fact table by day and region without changing its content."""
    table = lake.table(tables.SALES_FACT)
    if table.partition_by:
        return table.replace(cluster_sales_by_day(table.read()), DATE_PARTITION_COLUMNS)
    return table.replace(cluster_by_range(table.read(), DAY_AND_REGION, num_files))


def fact_layout(lake: Lakehouse) -> DataFrame:
    """Return the fact table's row count, revenue and file count per day and region, plus its total file count."""
    fact = lake.read(tables.SALES_FACT).withColumn("file", F.col("_metadata.file_path"))
    layout = fact.groupBy(*DAY_AND_REGION).agg(
        F.count("*").alias("linhas"),
        F.sum("valor").alias("receita"),
        F.count_distinct("file").alias("arquivos"),
    )
    return layout.withColumn(
        "total_arquivos", fact.agg(F.count_distinct("file")).scalar()
    )


def publish_daily_kpis(lake: Lakehouse, rows: DataFrame, by_day: bool = False) -> int:
    """Overwrite the daily KPIs and return their row count. ``by_day`` partitions them for incremental updates."""
    table = lake.table(tables.DAILY_KPIS)
    return (
        table.replace(repartition_by_day(rows), DATE_PARTITION_COLUMNS)
        if by_day
        else table.replace(rows)
    )


def publish_kpis(lake: Lakehouse, fact: DataFrame, by_day: bool = False) -> int:
    """Overwrite the daily and product KPI tables, and return the daily KPI row count."""
    writes = [
        partial(publish_daily_kpis, lake, kpis.compute_daily_kpis(fact), by_day),
        partial(
            lake.table(tables.PRODUCT_KPIS).replace, kpis.compute_product_kpis(fact)
        ),
    ]
    return run_concurrently(lake.spark, writes)[0]


def publish_dashboard_kpis(lake: Lakehouse) -> dict[TableSpec, int]:
    """Rebuild the distinct-count KPI tables from the stored fact table and product dimension."""
    fact = lake.read(tables.SALES_FACT)
    outputs = {
        tables.DISTINCT_DAILY_KPIS: kpis.compute_daily_distinct_kpis(fact),
        tables.CATEGORY_KPIS: kpis.compute_product_kpis_with_category(
            fact, lake.read(tables.PRODUCTS)
        ),
    }
    return publish(lake, outputs)


def revenue_time_series(lake: Lakehouse) -> DataFrame:
    """Return dashboard revenue per day and region from the stored KPIs, with rows numbered latest day first."""
    totals = lake.sql(
        "SELECT data, regiao, CAST(SUM(receita) AS DECIMAL(22, 2)) AS total FROM {kpis} GROUP BY data, regiao",
        kpis=tables.DISTINCT_DAILY_KPIS,
    )
    numbered = number_rows(totals, [F.desc("data"), "regiao"], "posicao")
    return numbered.withColumn("posicao", F.col("posicao").cast("int"))
