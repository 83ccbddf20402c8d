"""Helpers for replaying an archive: reference dates and point-in-time reads of its feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.daily import LandingSource
from tillhouse.operators.gate import approved
from tillhouse.plans import sales, vendors
from tillhouse.plans.chain import SalesPipeline
from tillhouse.sources.archive import Archive
from tillhouse.sources.landing import deliver
from tillhouse.storage.catalog import TableSpec
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize

# The last day of the ingested feeds, which queries use as today, and the arrival date of the last pending file.
FEEDS_END = date(2026, 6, 30)
FILES_END = date(2026, 7, 14)


def start_of_day(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, UTC)


def is_before_day(day: date, column: str = "ingest_ts") -> Column:
    """Return a predicate for rows whose timestamp is before the start of ``day`` in UTC."""
    return F.col(column) < start_of_day(day)


def build_period_filters(cutoffs: Sequence[date], column: str) -> list[Column]:
    """Build one filter per period: before the first cutoff, between consecutive cutoffs, and from the last onwards."""
    before_cutoff = [
        F.lit(False),
        *(is_before_day(cutoff, column) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        ~before_start & before_end
        for before_start, before_end in zip(before_cutoff, before_cutoff[1:])
    ]


def read_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw sales feed from the archive."""
    return Archive(spark, folder).read("vendas_feed")


def build_sales_chain(
    spark: SparkSession, folder: str, today: date, loaded_before: date | None = None
) -> SalesPipeline:
    """Build the sales pipeline from the full feeds, or only from rows ingested before ``loaded_before``."""
    feeds = [read_raw_orders(spark, folder), Archive(spark, folder).read("clima_feed")]
    if loaded_before:
        feeds = [feed.filter(is_before_day(loaded_before)) for feed in feeds]
    return SalesPipeline.from_raw(*feeds, today)


def valid_orders(spark: SparkSession, folder: str, today: date) -> DataFrame:
    """Return the latest version of each order, if that version passes validation."""
    return approved(sales.judged_orders(read_raw_orders(spark, folder), today))


def get_valid_vendor_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest report for each vendor and day, if that report passes validation."""
    return approved(
        vendors.validate_latest_reports(Archive(spark, folder).read("receita_feed"))
    )


def land_files(
    lake: Lakehouse, folder: str, feed: str, only: Column | None = None
) -> str:
    """Write a feed's pending files, optionally filtered by ``only``, to its landing folder and return the path."""
    files = Archive(lake.spark, folder).read(f"{feed}_files")
    landing_folder = lake.landing_folder(feed)
    deliver(files if only is None else files.filter(only), landing_folder)
    return landing_folder


def land_with_times(
    lake: Lakehouse, folder: str, feed: str, only: Column | None = None
) -> LandingSource:
    """Call :func:`land_files` and return the landing folder with each file's arrival time.

    The arrival times are materialized without the file contents so that Spark's size estimate for them is small.
    """
    arrival_times = materialize(
        Archive(lake.spark, folder)
        .read(f"{feed}_files")
        .select("file_name", "landed_ts")
    )
    return LandingSource(land_files(lake, folder, feed, only), arrival_times)


def round_trip_table(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Write a DataFrame to a table in a temporary lakehouse and read it back by table name."""
    table = Lakehouse.temporary(df.sparkSession).table(spec)
    table.replace(df)
    return table.read()
