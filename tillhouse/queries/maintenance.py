"""Table maintenance: incremental loads, upserts, partial refreshes, compaction, constraints and exports.

The incremental queries first build a table as of an earlier date, then load the remaining rows.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import constraints, export, gold, incremental, silver, tables
from tillhouse.jobs.incremental import INSERTED, UNCHANGED, UPDATED
from tillhouse.operators.gate import approved, is_valid
from tillhouse.operators.matching import null_safe_join
from tillhouse.operators.screening import KeyBloomFilter
from tillhouse.plans import kpis, sales, weather
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.queries.replay import (
    FEEDS_END,
    is_before_day,
    read_raw_orders,
    build_sales_chain,
    valid_orders,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import Archive
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize, create_scratch_folder
from tillhouse.storage.tables import ConstraintViolationError

_MONTH_START = date(2026, 6, 1)
_LAST_PUBLISHED = date(2026, 6, 26)


def silver_sales_incremental(
    spark: SparkSession,
    folder: str,
    today: date = FEEDS_END,
    built_on: date = _MONTH_START,
) -> DataFrame:
    """Append orders past the high-water mark and return silver sales, with new rows flagged in ``nova``."""
    raw_orders = read_raw_orders(spark, folder)
    lake = Lakehouse.temporary(spark)
    silver.rebuild_sales(lake, raw_orders.filter(is_before_day(built_on)), today)
    increment = incremental.append_new_orders(
        lake, raw_orders, today, run=today.isoformat()
    )
    return lake.read(tables.SALES).withColumn(
        "nova", incremental.loaded_after(increment.mark)
    )


def silver_sales_upsert(
    spark: SparkSession,
    folder: str,
    today: date = FEEDS_END,
    built_on: date = _MONTH_START,
) -> DataFrame:
    """Upsert new orders and corrections and return silver sales, with each row's merge action in ``acao``."""
    raw_orders = read_raw_orders(spark, folder)
    lake = Lakehouse.temporary(spark)
    silver.rebuild_sales(
        lake, raw_orders.filter(is_before_day(built_on)), today, by_day=True
    )
    changes = incremental.merge_orders(
        lake, raw_orders.filter(~is_before_day(built_on)), today, run=today.isoformat()
    )
    action = F.when(F.col("former_day").isNull(), INSERTED).otherwise(UPDATED)
    actions = changes.select("pedido_id", action.alias("acao"))
    silver_sales = lake.read(tables.SALES)
    bloom_filter = KeyBloomFilter.of(actions, sales.ORDER_KEY)
    joined = null_safe_join(
        bloom_filter.candidates(silver_sales), actions, sales.ORDER_KEY, "left"
    )
    merged = joined.unionByName(
        bloom_filter.others(silver_sales), allowMissingColumns=True
    )
    return merged.select(
        *sales.COLUMNS, F.coalesce("acao", F.lit(UNCHANGED)).alias("acao")
    )


def kpi_daily_incremental(
    spark: SparkSession,
    folder: str,
    today: date = FEEDS_END,
    built_on: date = _LAST_PUBLISHED,
) -> DataFrame:
    """Recompute the days affected by new rows and return daily KPIs, with each row's change type in ``acao``."""
    lake = Lakehouse.temporary(spark)
    in_initial_load = is_before_day(built_on)
    raw_sales = read_raw_orders(spark, folder)
    raw_weather = Archive(spark, folder).read("clima_feed")
    rebuilds = [
        partial(
            silver.rebuild_sales,
            lake,
            raw_sales.filter(in_initial_load),
            today,
            by_day=True,
        ),
        partial(silver.rebuild_weather, lake, raw_weather.filter(in_initial_load)),
    ]
    run_concurrently(spark, rebuilds)
    previous_kpis = materialize(
        kpis.compute_daily_kpis(
            approved(
                sales.with_weather(lake.read(tables.SALES), lake.read(tables.WEATHER))
            )
        )
    )
    gold.publish_daily_kpis(lake, previous_kpis, by_day=True)

    incremental.update_daily_kpis(
        lake,
        raw_sales.filter(~in_initial_load),
        raw_weather.filter(~in_initial_load),
        today,
        today.isoformat(),
    )
    metrics = F.struct("total_pedidos", "receita_dia", "venda_minima", "venda_maxima")
    action = (
        F.when(F.col("former").isNull(), INSERTED)
        .when(metrics == F.col("former"), UNCHANGED)
        .otherwise(UPDATED)
    )
    previous_metrics = previous_kpis.select(*DAY_AND_REGION, metrics.alias("former"))
    joined = lake.read(tables.DAILY_KPIS).join(
        previous_metrics, list(DAY_AND_REGION), "left"
    )
    return joined.select(*previous_kpis.columns, action.alias("acao"))


def late_weather_replay(
    spark: SparkSession,
    folder: str,
    today: date = FEEDS_END,
    stalled_on: date = _MONTH_START,
) -> DataFrame:
    """Retry sales quarantined while the weather feed was stalled, flagging those released by its late reports."""
    raw_weather = Archive(spark, folder).read("clima_feed")
    lake = Lakehouse.temporary(spark)
    early_reports = approved(
        weather.judged_reports(raw_weather.filter(is_before_day(stalled_on)))
    )
    silver.enrich_sales(lake, valid_orders(spark, folder, today), early_reports)
    retried = incremental.release_quarantined_sales(
        lake, approved(weather.judged_reports(raw_weather))
    )
    return retried.select(
        "pedido_id",
        *DAY_AND_REGION,
        "valor",
        is_valid().alias("liberada"),
        *weather.MEASURES,
    )


def gold_fact_replace_recent(
    spark: SparkSession,
    folder: str,
    today: date = FEEDS_END,
    built_on: date = _LAST_PUBLISHED,
    days: int = 7,
) -> DataFrame:
    """Overwrite the most recent days of the sales fact table and return it; older days are unchanged."""
    current_chain = build_sales_chain(spark, folder, today)
    lake = Lakehouse.temporary(spark)
    gold.publish_fact(
        lake,
        build_sales_chain(spark, folder, today, loaded_before=built_on).enriched,
        by_day=True,
    )
    gold.replace_recent_days(lake, current_chain.enriched, today, days)
    return lake.read(tables.SALES_FACT).select(*current_chain.fact.columns)


def gold_fact_history(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Return every version of each order's fact row, with its validity interval in load time (SCD Type 2)."""
    lake = Lakehouse.temporary(spark)
    gold.publish_fact_history(
        lake,
        read_raw_orders(spark, folder),
        Archive(spark, folder).read("clima_feed"),
        today,
    )
    return lake.read(tables.FACT_HISTORY)


def fact_recluster(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Write the fact table unclustered, recluster it, and report rows, revenue and files per day and region."""
    lake = Lakehouse.temporary(spark)
    # Deduplication partitions the orders by ID, so every file contains every day and region.
    lake.table(tables.SALES_FACT).replace(build_sales_chain(spark, folder, today).fact)
    gold.recluster_fact(lake)
    return gold.fact_layout(lake)


def revenue_constraint_write(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each vendor file passed the positive revenue constraint and how many rows were written."""
    lake = Lakehouse.temporary(spark)
    validation_results = constraints.append_positive_revenue(
        lake, Archive(spark, folder).read("receita_feed"), batch="history"
    )
    written_counts = lake.read(tables.POSITIVE_REVENUE).groupBy("source_file").count()
    return validation_results.join(written_counts, "source_file", "left").select(
        "source_file",
        "linhas",
        "violacoes",
        "aceito",
        F.coalesce("count", F.lit(0)).alias("gravadas"),
    )


def table_constraint_enforce(
    spark: SparkSession, folder: str, month: date = _MONTH_START
) -> DataFrame:
    """Exercise a persistent constraint: add it to a table with invalid rows, clean up, then try each write mode.

    Each step reports its violation count and the resulting table state. ``month`` is the first day of a month.
    """
    table = Lakehouse.temporary(spark).table(tables.POSITIVE_REVENUE)
    partition_cols = ["mes"]
    reports = (
        Archive(spark, folder)
        .read("receita_feed")
        .withColumn("mes", F.trunc("data", "month"))
    )
    old_reports = reports.filter(is_before_day(month))
    new_reports = reports.filter(~is_before_day(month))
    is_positive = constraints.POSITIVE_REVENUE
    add_constraint = partial(table.add_constraint, "chk_receita", is_positive)
    remove_invalid_rows = partial(
        table.replace, old_reports.filter(is_positive), partition_cols
    )
    steps = [
        *(add_constraint, remove_invalid_rows) * 2,
        partial(table.append, new_reports, partition_cols),
        partial(table.append, new_reports.filter(is_positive), partition_cols),
        partial(table.replace_where, reports, F.col("mes") >= month, partition_cols),
        partial(table.replace, reports, partition_cols),
    ]
    table.replace(old_reports, partition_cols)
    results = []
    for step_number, step in enumerate(steps, start=1):
        violations = 0
        try:
            step()
        except ConstraintViolationError as error:
            violations = error.violations["chk_receita"]
        results.append(
            (
                step_number,
                violations,
                not violations,
                bool(table.constraints),
                table.read().count(),
            )
        )
    return create_local_dataframe(
        spark,
        results,
        "passo int, violacoes bigint, aceito boolean, restrita boolean, linhas bigint",
    )


def sales_csv_export(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Export clean sales as one CSV file per day, and read back each file's control totals."""
    output_folder = create_scratch_folder(spark)
    export_result = export.export_sales(
        valid_orders(spark, folder, today), output_folder
    )
    return export.control_totals(spark, output_folder, export_result.multi_line)
