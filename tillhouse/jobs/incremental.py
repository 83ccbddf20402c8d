"""Update tables incrementally from newly ingested rows, without a full rebuild.

Writes are not atomic across tables, so each job orders them such that a rerun recovers from
a failure between writes.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.jobs import quarantine, tables
from tillhouse.jobs.partitions import (
    DATE_PARTITION_COLUMNS,
    SALE_DATE_PARTITION_COLUMNS,
    cluster_orders_by_day,
    repartition_by_day,
)
from tillhouse.jobs.quarantine import Quarantine
from tillhouse.jobs.silver import MANUAL_RUN
from tillhouse.operators.gate import (
    REJECTION_REASON_COL,
    approved,
    is_valid,
    get_rejected_rows,
)
from tillhouse.operators.matching import (
    null_safe_join,
    anti_join_stored,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tillhouse.operators.screening import KeyBloomFilter
from tillhouse.plans import kpis, sales, weather
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.plans.sales import ORDER_KEY, VERSION_KEY
from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table

logger = logging.getLogger(__name__)

INSERTED = "inserida"
UPDATED = "atualizada"
UNCHANGED = "mantida"


class IncrementalLoad(NamedTuple):
    """A load's starting high-water mark, new raw row count, and approved, rejected and appended order counts."""

    mark: int | None
    new: int
    approved: int
    rejected: int
    appended: int


def high_water_mark(table: Table) -> int | None:
    """Return the maximum ``ingest_ts`` in epoch microseconds, or None if the table is missing or empty."""
    return (
        table.read().agg(F.unix_micros(F.max("ingest_ts"))).first()[0]
        if table.exists()
        else None
    )


def loaded_after(watermark: int | None) -> Column:
    """Build a filter for rows ingested after the high-water mark. A literal lets the scan skip older row groups."""
    return (
        F.lit(True)
        if watermark is None
        else F.col("ingest_ts") > F.timestamp_micros(F.lit(watermark))
    )


def append_new_orders(
    lake: Lakehouse, raw: DataFrame, today: date, run: str = MANUAL_RUN
) -> IncrementalLoad:
    """Append valid orders past the high-water mark that are not in clean sales. Existing rows are never updated."""
    target = lake.table(tables.SALES)
    watermark = high_water_mark(target)
    input_metrics = Observation()
    new_rows = raw.filter(loaded_after(watermark)).observe(
        input_metrics, F.count("*").alias("rows")
    )
    validated = materialize(sales.judged_orders(new_rows, today))
    # Quarantine rejected rows first, because the append advances the high-water mark.
    Quarantine(lake, quarantine.SALES).add_new(
        get_rejected_rows(validated), run, VERSION_KEY
    )
    orders = (
        approved(validated)
        if watermark is None
        else anti_join_stored(approved(validated), target.read(), ORDER_KEY)
    )
    if target.exists() and target.partition_by:
        appended_count = target.append(
            cluster_orders_by_day(orders), SALE_DATE_PARTITION_COLUMNS
        )
    else:
        appended_count = target.append(orders)
    validation_counts = validated.agg(
        F.count_if(is_valid()), F.count_if(~is_valid())
    ).first()
    load_stats = IncrementalLoad(
        watermark,
        input_metrics.get["rows"] if any(validation_counts) else 0,
        *validation_counts,
        appended_count,
    )
    logger.info("%s: %s", target.name, load_stats)
    return load_stats


def merge_orders(
    lake: Lakehouse, new_rows: DataFrame, today: date, run: str = MANUAL_RUN
) -> DataFrame:
    """Upsert and delete orders so that clean sales match a full rebuild, and return the changes.

    Loads must be merged in ingestion order. See :func:`detect_order_changes` for the output columns.
    """
    changes = detect_order_changes(
        lake, materialize(sales.judged_orders(new_rows, today))
    )
    apply_order_changes(lake, changes, run)
    return changes


def detect_order_changes(lake: Lakehouse, validated: DataFrame) -> DataFrame:
    """Return the validated orders that are missing from clean sales or newer than the stored version.

    ``validated`` must be materialized. ``former_day`` is the stored version's sale date, or null if there is none.
    """
    target = lake.table(tables.SALES)
    if not target.exists():
        target.ensure(approved(validated).schema, SALE_DATE_PARTITION_COLUMNS)
    if target.read().isEmpty():
        return validated.withColumn("former_day", F.lit(None).cast("date"))
    version = F.struct(*sales.DEDUP_ORDER)
    candidates = _find_candidate_versions(target, validated).select(
        *ORDER_KEY, F.col("data_venda").alias("former_day"), version.alias("former")
    )
    matched = null_safe_semi_join(candidates, validated, ORDER_KEY)
    is_newer = F.col("former").isNull() | (version > F.col("former"))
    return materialize(
        null_safe_join(validated, matched, ORDER_KEY, "left")
        .filter(is_newer)
        .drop("former")
    )


def affected_days(changes: DataFrame) -> DataFrame:
    """Return the distinct new and previous sale dates affected by the output of :func:`detect_order_changes`."""
    days = F.array(F.when(is_valid(), F.col("data_venda")), "former_day")
    return changes.select(F.explode(days).alias("data")).dropna().distinct()


def get_rejected_orders(validated: DataFrame) -> DataFrame:
    """Return the orders that failed validation, with the columns used in the quarantine table."""
    return (
        get_rejected_rows(validated)
        .select(*sales.COLUMNS, REJECTION_REASON_COL)
        .withColumnRenamed("data_venda", "data")
    )


def apply_order_changes(lake: Lakehouse, changes: DataFrame, run: str) -> None:
    """Apply the output of :func:`detect_order_changes`. In a partitioned table, only affected days are rewritten."""
    rejected = get_rejected_orders(changes)
    Quarantine(lake, quarantine.SALES).add_new(rejected, run, rejected.columns)
    target = lake.table(tables.SALES)
    if not target.partition_by:
        target.replace(_apply_merge(target.read(), changes, ORDER_KEY))
        return
    partition_filter = _sale_date_filter(affected_days(changes))
    merged = _apply_merge(target.read().filter(partition_filter), changes, ORDER_KEY)
    target.replace_where(
        cluster_orders_by_day(merged), partition_filter, SALE_DATE_PARTITION_COLUMNS
    )


def update_daily_kpis(
    lake: Lakehouse,
    new_sales: DataFrame,
    new_weather: DataFrame,
    today: date,
    run: str = MANUAL_RUN,
) -> list[date]:
    """Merge new sales and weather rows into silver, recompute KPIs for the affected days and return those days.

    An order affects both its new and previous sale dates. Loads must be applied in ingestion order, to a KPI
    table partitioned by day. The incremental daily job also updates the intermediate tables.
    """
    changes = detect_order_changes(
        lake, materialize(sales.judged_orders(new_sales, today))
    )
    weather_updates = weather.judged_reports(new_weather)
    weather_table = lake.table(tables.WEATHER)
    merged_weather = materialize(
        _apply_merge(weather_table.read(), weather_updates, DAY_AND_REGION)
    )

    affected = (
        affected_days(changes).union(weather_updates.select("data").dropna()).distinct()
    )
    days = sorted(day for (day,) in affected.collect())
    orders = _apply_merge(lake.read(tables.SALES), changes, ORDER_KEY).filter(
        F.col("data_venda").isin(days)
    )
    daily_kpis = kpis.compute_daily_kpis(
        approved(sales.with_weather(orders, merged_weather))
    )
    # Write KPIs first: the previous sale dates are lost once silver is updated.
    lake.table(tables.DAILY_KPIS).replace_where(
        repartition_by_day(daily_kpis), F.col("data").isin(days), DATE_PARTITION_COLUMNS
    )

    weather_quarantine = Quarantine(lake, quarantine.WEATHER)
    silver_writes = [
        partial(apply_order_changes, lake, changes, run),
        partial(weather_table.replace, merged_weather),
        partial(
            weather_quarantine.add_new,
            get_rejected_rows(weather_updates),
            run,
            (*DAY_AND_REGION, "ingest_ts"),
        ),
    ]
    run_concurrently(lake.spark, silver_writes)
    return days


def release_quarantined_sales(lake: Lakehouse, weather_reports: DataFrame) -> DataFrame:
    """Move quarantined sales that now have weather data to the enriched table.

    Return every retried sale, with its weather if it was released or its rejection reason otherwise.
    """
    sales_quarantine = Quarantine(lake, quarantine.SALES_WITHOUT_WEATHER)
    enriched_table = lake.table(tables.ENRICHED_SALES)
    retried = materialize(
        sales.with_weather(
            sales_quarantine.read().drop(*weather.MEASURES), weather_reports
        )
    )
    released = approved(retried)
    enriched_table.append(
        anti_join_stored(released, enriched_table.read(), ORDER_KEY),
        enriched_table.partition_by,
    )
    sales_quarantine.release(released, ORDER_KEY)
    return retried


def _find_candidate_versions(target: Table, orders: DataFrame) -> DataFrame:
    """Return clean sales rows that may match the orders' keys, using only the ID column to locate their partitions."""
    candidates = KeyBloomFilter.of(orders, ORDER_KEY).candidates(target.read())
    if not target.partition_by:
        return candidates
    key_hash = F.xxhash64(*ORDER_KEY).alias("digest")
    matched = candidates.select(key_hash, *SALE_DATE_PARTITION_COLUMNS).join(
        orders.select(key_hash), "digest", "left_semi"
    )
    return candidates.filter(
        _sale_date_filter(matched.select(*SALE_DATE_PARTITION_COLUMNS).distinct())
    )


def _sale_date_filter(days: DataFrame) -> Column:
    """Build a sale date filter from the given distinct days, using literals to enable partition pruning."""
    return F.col("data_venda").isin([day for (day,) in days.collect()])


def _apply_merge(
    existing: DataFrame, validated: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Merge validated rows into the existing rows: upsert approved rows and delete the keys of rejected ones."""
    upserts = approved(validated).select(*existing.columns)
    if existing.isEmpty():
        return upserts
    bloom_filter = KeyBloomFilter.of(validated, keys)
    return (
        bloom_filter.others(existing)
        .union(null_safe_anti_join(bloom_filter.candidates(existing), validated, keys))
        .union(upserts)
    )
