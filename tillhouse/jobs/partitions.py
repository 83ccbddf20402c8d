"""Partitioning helpers for sales tables that are updated by partition overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.layout import rebalance_by_partition, repartition_across_cores

DATE_PARTITION_COLUMNS = ("data",)
SALE_DATE_PARTITION_COLUMNS = ("data_venda",)


def cluster_orders_by_day(orders: DataFrame) -> DataFrame:
    """Rebalance clean orders for a table partitioned by sale date."""
    return rebalance_by_partition(orders, SALE_DATE_PARTITION_COLUMNS)


def cluster_sales_by_day(sales: DataFrame) -> DataFrame:
    """Rebalance sales so that each daily partition is written as a few files, sorted by region."""
    return rebalance_by_partition(sales, DATE_PARTITION_COLUMNS, then_by=["regiao"])


def sort_sales_within_partitions(sales: DataFrame) -> DataFrame:
    """Sort like :func:`cluster_sales_by_day` without a shuffle, for sales read from a table partitioned by day."""
    return sales.sortWithinPartitions(*DATE_PARTITION_COLUMNS, "regiao")


def repartition_by_day(daily_rows: DataFrame) -> DataFrame:
    """Repartition a few rows per day across all cores. AQE would otherwise write every day's file in a single task."""
    return repartition_across_cores(daily_rows, DATE_PARTITION_COLUMNS)
