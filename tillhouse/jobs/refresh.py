"""Steps of the incremental daily job, which produces the same rows as a full rebuild.

The silver steps log the affected days before modifying them, and the gold step reads that change log
as a stream. If a run fails at any point, the next run can still determine which days to publish.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import gold, incremental, quarantine, silver, tables
from tillhouse.jobs.partitions import (
    DATE_PARTITION_COLUMNS,
    SALE_DATE_PARTITION_COLUMNS,
    cluster_sales_by_day,
    sort_sales_within_partitions,
    cluster_orders_by_day,
    repartition_by_day,
)
from tillhouse.jobs.quarantine import Quarantine
from tillhouse.operators.gate import REJECTION_REASON_COL, approved, get_rejected_rows
from tillhouse.operators.layout import rebalance_by_partition
from tillhouse.operators.matching import null_safe_semi_join, null_safe_anti_join
from tillhouse.operators.screening import KeyBloomFilter
from tillhouse.plans import kpis, sales, star, weather
from tillhouse.plans.sales import ORDER_KEY
from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.sinks import for_each_batch


def partition_tables(lake: Lakehouse) -> None:
    """Partition the tables from an earlier full rebuild by day so they can be updated incrementally."""
    for table in map(
        lake.table, (tables.ENRICHED_SALES, tables.SALES_FACT, tables.DAILY_KPIS)
    ):
        if table.exists() and not table.partition_by:
            table.replace(cluster_sales_by_day(table.read()), DATE_PARTITION_COLUMNS)
    if lake.table(tables.ENRICHED_SALES).exists():
        gold.publish_product_days(lake, lake.read(tables.ENRICHED_SALES))
    sales_table = lake.table(tables.SALES)
    sales_table.replace(
        cluster_orders_by_day(sales_table.read().select(*sales.COLUMNS)),
        SALE_DATE_PARTITION_COLUMNS,
    )


def merge_sales(lake: Lakehouse, today: date, run: str) -> None:
    """Merge unprocessed bronze sales and release quarantined orders that are no longer future-dated."""
    raw_table = lake.table(tables.RAW_SALES)
    query = for_each_batch(
        raw_table.read_stream().select(*sales.COLUMNS),
        lake.table(tables.SALES),
        lambda new_rows, _name: _merge(lake, new_rows, today, run),
    )
    if not any(progress.numInputRows for progress in query.recentProgress):
        _merge(lake, raw_table.read().limit(0), today, run)


def refresh_weather(lake: Lakehouse, run: str) -> int:
    """Log changed days, rebuild clean weather and return its row count. It only grows with the number of days."""
    raw = lake.read(tables.RAW_WEATHER)
    weather_table = lake.table(tables.WEATHER)
    changes = approved(weather.judged_reports(raw))
    if weather_table.exists():
        changes = changes.exceptAll(weather_table.read()).union(
            weather_table.read().exceptAll(changes)
        )
    lake.table(tables.CHANGED_DAYS).append(changes.select("data").dropna().distinct())
    return silver.rebuild_weather(lake, raw, run).approved


def publish_changed_days(lake: Lakehouse, run: str) -> None:
    """Overwrite the enriched sales, fact table and daily totals for the days logged since the last run."""
    change_log = lake.table(tables.CHANGED_DAYS).read_stream()
    for_each_batch(
        change_log,
        lake.table(tables.DAILY_KPIS),
        lambda days, _name: _publish_days(lake, days, run),
    )


def publish_totals(lake: Lakehouse) -> int:
    """Rebuild the dimensions and product KPIs using only the daily totals, and return the product count."""
    daily_kpis = lake.read(tables.DAILY_KPIS)
    daily_product_totals = lake.read(tables.DAILY_PRODUCT_TOTALS)
    outputs = {
        tables.CALENDAR: star.build_calendar_dimension(daily_kpis),
        tables.REGIONS: star.build_region_dimension(daily_kpis),
        tables.PRODUCTS: star.build_product_dimension(daily_product_totals),
        tables.PRODUCT_KPIS: kpis.roll_up_product_kpis(daily_product_totals),
    }
    return gold.publish(lake, outputs)[tables.PRODUCTS]


def _merge(lake: Lakehouse, new_rows: DataFrame, today: date, run: str) -> None:
    sales_quarantine = Quarantine(lake, quarantine.SALES)
    new_versions = sales.standardise_lines(new_rows)
    sales_quarantine.ensure(sales.validate_versions(new_versions, today))
    quarantined = sales_quarantine.read().withColumnRenamed("data", "data_venda")
    due_for_retry = quarantined.filter(
        F.col(REJECTION_REASON_COL).contains(sales.NO_FUTURE_DATE_RULE)
        & (F.col("data_venda") <= today)
    )
    bloom_filter = KeyBloomFilter.of(quarantined, ORDER_KEY)
    # Deduplicate quarantined and new versions together: if the quarantined one is the latest, the order stays rejected.
    resent = null_safe_semi_join(
        quarantined,
        bloom_filter.candidates(new_versions).select(*ORDER_KEY).distinct(),
        ORDER_KEY,
    )
    retry_versions = resent.unionByName(due_for_retry).select(*sales.COLUMNS)
    validated = materialize(
        sales.validate_versions(
            retry_versions.unionByName(new_versions), today, screened=True
        )
    )

    changes = incremental.detect_order_changes(lake, validated)
    lake.table(tables.CHANGED_DAYS).append(incremental.affected_days(changes))
    incremental.apply_order_changes(lake, changes, run)
    rejected = incremental.get_rejected_orders(validated)
    revalidated = null_safe_semi_join(
        sales_quarantine.read(), bloom_filter.candidates(validated), ORDER_KEY
    )
    superseded = null_safe_anti_join(revalidated, rejected, rejected.columns)
    sales_quarantine.release(superseded, rejected.columns)


def _publish_days(lake: Lakehouse, changed_days: DataFrame, run: str) -> None:
    days = [day for (day,) in changed_days.distinct().collect()]
    is_changed = F.col("data").isin(days)
    orders = lake.read(tables.SALES).filter(F.col("data_venda").isin(days))
    joined = materialize(sales.with_weather(orders, lake.read(tables.WEATHER)))
    enriched = approved(joined)
    outputs = {
        tables.ENRICHED_SALES: sort_sales_within_partitions(enriched),
        tables.SALES_FACT: sort_sales_within_partitions(
            star.build_sales_fact(enriched)
        ),
        tables.DAILY_KPIS: repartition_by_day(kpis.compute_daily_kpis(enriched)),
        tables.DAILY_PRODUCT_TOTALS: rebalance_by_partition(
            kpis.aggregate_product_days(enriched), DATE_PARTITION_COLUMNS
        ),
    }
    writes = [
        partial(lake.table(spec).replace_where, df, is_changed, DATE_PARTITION_COLUMNS)
        for spec, df in outputs.items()
    ]
    run_concurrently(
        lake.spark,
        [
            *writes,
            partial(
                _replace_quarantined_sales,
                lake,
                get_rejected_rows(joined),
                is_changed,
                run,
            ),
        ],
    )


def _replace_quarantined_sales(
    lake: Lakehouse, waiting: DataFrame, days: Column, run: str
) -> None:
    """Replace the quarantined sales matching ``days`` with ``waiting``. Unchanged rows keep their original run."""
    sales_quarantine = Quarantine(lake, quarantine.SALES_WITHOUT_WEATHER)
    sales_quarantine.ensure(waiting)
    sales_quarantine.release(
        null_safe_anti_join(
            sales_quarantine.read().filter(days), waiting, waiting.columns
        ),
        waiting.columns,
    )
    sales_quarantine.add_new(waiting, run, ORDER_KEY)
