"""End-to-end runs of the daily jobs: seed bronze with the archived feeds, then ingest the pending files."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import health, setup, tables
from tillhouse.jobs.daily import (
    DailyRefreshJob,
    DailySalesJob,
    DailyVendorRevenueJob,
    LandingSource,
    RollingSalesJob,
)
from tillhouse.jobs.tasks import TaskFailed, task_states
from tillhouse.plans import quality
from tillhouse.queries.replay import (
    FEEDS_END,
    FILES_END,
    land_with_times,
    build_period_filters,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import Archive
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage.lakehouse import Lakehouse


class _InterruptedDailySales(DailySalesJob):
    """Daily sales job that deliberately fails at the enrichment task to test recovery."""

    def enrich(self) -> int:
        raise RuntimeError("recovery drill: the enrichment stops before it publishes")


def daily_run(spark: SparkSession, folder: str, today: date = FILES_END) -> DataFrame:
    """Run the daily sales job from landing files to KPIs and return the daily KPI table."""
    job = _build_daily_sales_job(spark, folder, today)
    job.run()
    return job.lake.read(tables.DAILY_KPIS)


def daily_run_resume(
    spark: SparkSession, folder: str, today: date = FILES_END
) -> DataFrame:
    """Inject a failure into the daily job's enrichment task, resume the job and report on each task."""
    job = _build_daily_sales_job(spark, folder, today)
    with suppress(TaskFailed):
        _InterruptedDailySales(**vars(job)).run()
    states_at_failure = task_states(job.lake, job.run_name)
    report_rows = [
        (name, states_at_failure[name].state, task.attempt, task.rows)
        for name, task in job.run().items()
    ]
    return create_local_dataframe(
        spark,
        report_rows,
        "tarefa string, primeiro_estado string, tentativa int, linhas bigint",
    )


def daily_refresh(
    spark: SparkSession,
    folder: str,
    today: date = FILES_END,
    last_run: date = FEEDS_END,
) -> DataFrame:
    """Run the incremental daily job before and after the pending files land, and return the daily KPI table."""
    lake = Lakehouse.temporary(spark)
    _import_history(lake, folder, "vendas", "clima")
    DailyRefreshJob(
        lake,
        LandingSource.of(lake, "vendas"),
        LandingSource.of(lake, "clima"),
        last_run,
    ).run()
    DailyRefreshJob(
        lake,
        land_with_times(lake, folder, "vendas"),
        land_with_times(lake, folder, "clima"),
        today,
    ).run()
    daily_kpis = lake.read(tables.DAILY_KPIS)
    return daily_kpis.select("data", *daily_kpis.drop("data").columns)


def fact_rolling_refresh(
    spark: SparkSession,
    folder: str,
    runs_on: Sequence[date] = (date(2026, 7, 7), FILES_END),
    days: int = 7,
) -> DataFrame:
    """Run the full daily job, refresh only a rolling window of the fact table as files land, and flag stale days."""
    lake = Lakehouse.temporary(spark)
    feeds = ("vendas", "clima")
    _import_history(lake, folder, *feeds)
    DailySalesJob(
        lake, *(LandingSource.of(lake, feed) for feed in feeds), FEEDS_END
    ).run()
    for today, arrival_filter in zip(
        runs_on,
        build_period_filters(
            [day + timedelta(days=1) for day in runs_on[:-1]], "landed_ts"
        ),
    ):
        landing_sources = run_concurrently(
            spark,
            [
                partial(land_with_times, lake, folder, feed, arrival_filter)
                for feed in feeds
            ],
        )
        RollingSalesJob(lake, *landing_sources, today, days).run()
    return quality.check_kpi_staleness(
        lake.read(tables.DAILY_KPIS), lake.read(tables.ENRICHED_SALES)
    )


def lakehouse_health(
    spark: SparkSession, folder: str, today: date = FILES_END
) -> DataFrame:
    """Run the daily sales job, then check its stored tables for freshness, duplicates, data loss and missing keys."""
    job = _build_daily_sales_job(spark, folder, today)
    job.run()
    return health.health_report(job.lake, today)


def vendor_daily_run(
    spark: SparkSession, folder: str, today: date = FILES_END
) -> DataFrame:
    """Run the daily vendor job from landing files to KPIs and return its KPI table."""
    lake = Lakehouse.temporary(spark)
    DailyVendorRevenueJob(lake, *_bootstrap_feeds(lake, folder, "receita"), today).run()
    return lake.read(tables.VENDOR_KPIS)


def _build_daily_sales_job(
    spark: SparkSession, folder: str, today: date
) -> DailySalesJob:
    lake = Lakehouse.temporary(spark)
    return DailySalesJob(
        lake, *_bootstrap_feeds(lake, folder, "vendas", "clima"), today
    )


def _bootstrap_feeds(lake: Lakehouse, folder: str, *feeds: str) -> list[LandingSource]:
    """Import the feeds' history and land their pending files concurrently."""
    landing_actions = [partial(land_with_times, lake, folder, feed) for feed in feeds]
    return run_concurrently(
        lake.spark, [partial(_import_history, lake, folder, *feeds), *landing_actions]
    )[1:]


def _import_history(lake: Lakehouse, folder: str, *feeds: str) -> None:
    archive = Archive(lake.spark, folder)
    setup.import_history(
        lake, {setup.FEEDS[feed]: archive.read(f"{feed}_feed") for feed in feeds}
    )
