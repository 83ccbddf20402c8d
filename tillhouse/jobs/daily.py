"""Daily jobs from landing files to KPIs: weather-enriched sales (full or incremental) and vendor revenue."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import bronze, gold, refresh, silver, tables
from tillhouse.jobs.partitions import SALE_DATE_PARTITION_COLUMNS
from tillhouse.jobs.tasks import Stage, TaskState, run_stages
from tillhouse.plans import kpis
from tillhouse.session import run_concurrently
from tillhouse.storage.lakehouse import Lakehouse


@dataclass(frozen=True)
class LandingSource:
    """A landing folder with optional file arrival times (``file_name``, ``landed_ts``)."""

    folder: str
    arrivals: DataFrame | None = None

    @classmethod
    def of(cls, lake: Lakehouse, feed: str) -> LandingSource:
        """Create the source for a feed, with the original arrival times of any files imported from an archive."""
        arrivals_table = lake.table(tables.FILE_ARRIVALS)
        return cls(
            lake.landing_folder(feed),
            (
                arrivals_table.read().filter(F.col("feed") == feed)
                if arrivals_table.exists()
                else None
            ),
        )


@dataclass(frozen=True)
class DailySalesJob:
    """Load new sales and weather files, rebuild silver from all of bronze, then the star schema and the KPIs.

    Partitioning applied by :class:`DailyRefreshJob` is preserved, so a full rebuild can repair that job's output.
    """

    lake: Lakehouse
    sales: LandingSource
    weather: LandingSource
    today: date

    @property
    def run_name(self) -> str:
        return f"vendas-{self.today}"

    def run(self) -> dict[str, TaskState]:
        """Run the job, or resume a failed attempt for the same run date."""
        return run_stages(self.lake, self.run_name, self.stages())

    def stages(self) -> list[Stage]:
        """Return the stages of named tasks in dependency order. Each task returns its main table's row count."""
        return [
            {"bronze_vendas": self.load_sales, "bronze_clima": self.load_weather},
            {"silver_vendas": self.clean_sales, "silver_clima": self.clean_weather},
            {"silver_vendas_clima": self.enrich},
            {"gold_fato": self.model},
            {"gold_kpis": self.aggregate},
        ]

    def load_sales(self) -> int:
        bronze.ensure_sales_columns(self.lake)
        bronze.load_sales(self.lake, self.sales.folder, self.sales.arrivals)
        return self.lake.read(tables.RAW_SALES).count()

    def load_weather(self) -> int:
        bronze.load_weather(self.lake, self.weather.folder, self.weather.arrivals)
        return self.lake.read(tables.RAW_WEATHER).count()

    def clean_sales(self) -> int:
        raw_df = self.lake.read(tables.RAW_SALES)
        return silver.rebuild_sales(
            self.lake, raw_df, self.today, self.run_name, self._partitioned()
        ).approved

    def clean_weather(self) -> int:
        return silver.rebuild_weather(
            self.lake, self.lake.read(tables.RAW_WEATHER), self.run_name
        ).approved

    def enrich(self) -> int:
        sales_df = self.lake.read(tables.SALES)
        weather_df = self.lake.read(tables.WEATHER)
        return silver.enrich_sales(
            self.lake, sales_df, weather_df, self.run_name, self._partitioned()
        ).approved

    def model(self) -> int:
        enriched_df = self.lake.read(tables.ENRICHED_SALES)
        write_tasks = [
            partial(self.publish_fact, enriched_df),
            partial(gold.publish_dimensions, self.lake, enriched_df),
        ]
        if self._partitioned():
            write_tasks.append(
                partial(gold.publish_product_days, self.lake, enriched_df)
            )
        return run_concurrently(self.lake.spark, write_tasks)[0]

    def publish_fact(self, enriched_df: DataFrame) -> int:
        return gold.publish_fact(self.lake, enriched_df, by_day=True)

    def aggregate(self) -> int:
        return gold.publish_kpis(
            self.lake, self.lake.read(tables.SALES_FACT), self._partitioned()
        )

    def _partitioned(self) -> bool:
        sales_table = self.lake.table(tables.SALES)
        return sales_table.exists() and sales_table.partition_by == list(
            SALE_DATE_PARTITION_COLUMNS
        )


@dataclass(frozen=True)
class RollingSalesJob(DailySalesJob):
    """Daily sales job that overwrites only the last ``days`` days of the fact table and derives KPIs from that table.

    Dates before this lookback window stay unchanged, even after late corrections. A missing fact table is fully built.
    """

    days: int = 7

    @property
    def run_name(self) -> str:
        return f"vendas-recentes-{self.today}"

    def publish_fact(self, enriched_df: DataFrame) -> int:
        if not self.lake.table(tables.SALES_FACT).exists():
            return super().publish_fact(enriched_df)
        gold.replace_recent_days(self.lake, enriched_df, self.today, self.days)
        return self.lake.read(tables.SALES_FACT).count()


class DailyRefreshJob(DailySalesJob):
    """Incremental daily sales job for long histories that cleans only new rows and rewrites only changed dates.

    It produces the same tables, partitioned by sale date. The first run processes all of bronze.
    """

    @property
    def run_name(self) -> str:
        return f"vendas-incremental-{self.today}"

    def run(self) -> dict[str, TaskState]:
        if self.lake.table(tables.SALES).exists() and not self._partitioned():
            refresh.partition_tables(self.lake)
        return super().run()

    def stages(self) -> list[Stage]:
        bronze_stage, silver_stage, *_ = super().stages()
        return [
            bronze_stage,
            silver_stage,
            {"gold_dias": self.publish_days},
            {"gold_totais": self.publish_totals},
        ]

    def clean_sales(self) -> int:
        refresh.merge_sales(self.lake, self.today, self.run_name)
        return self.lake.read(tables.SALES).count()

    def clean_weather(self) -> int:
        return refresh.refresh_weather(self.lake, self.run_name)

    def publish_days(self) -> int:
        refresh.publish_changed_days(self.lake, self.run_name)
        return self.lake.read(tables.SALES_FACT).count()

    def publish_totals(self) -> int:
        return refresh.publish_totals(self.lake)


@dataclass(frozen=True)
class DailyVendorRevenueJob:
    """Load new vendor files, rebuild the silver reports from all of bronze and publish their daily KPIs."""

    lake: Lakehouse
    reports: LandingSource
    today: date

    @property
    def run_name(self) -> str:
        return f"receita-{self.today}"

    def run(self) -> dict[str, TaskState]:
        """Run the job, or resume a failed attempt for the same run date."""
        stages = [
            {"bronze": self.load},
            {"silver": self.clean},
            {"gold": self.aggregate},
        ]
        return run_stages(self.lake, self.run_name, stages)

    def load(self) -> int:
        bronze.load_vendor_reports(
            self.lake, self.reports.folder, self.reports.arrivals
        )
        return self.lake.read(tables.RAW_VENDOR_REPORTS).count()

    def clean(self) -> int:
        raw_df = self.lake.read(tables.RAW_VENDOR_REPORTS)
        return silver.rebuild_vendor_reports(self.lake, raw_df, self.run_name).approved

    def aggregate(self) -> int:
        kpis_df = kpis.compute_daily_kpis(
            self.lake.read(tables.VENDOR_REPORTS), amount="receita"
        )
        return self.lake.table(tables.VENDOR_KPIS).replace(kpis_df)
