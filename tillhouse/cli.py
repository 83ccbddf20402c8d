"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import (
    bronze,
    declared,
    export,
    forecast,
    gold,
    health,
    live,
    setup,
    stock,
    tables,
)
from tillhouse.jobs.daily import (
    DailyRefreshJob,
    DailySalesJob,
    DailyVendorRevenueJob,
    LandingSource,
    RollingSalesJob,
)
from tillhouse.jobs.reports import REPORTS
from tillhouse.operators.checks import FAILED
from tillhouse.session import build_session
from tillhouse.sources.archive import Archive
from tillhouse.sources.broker import Subscription
from tillhouse.storage.lakehouse import Lakehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    lake = Lakehouse(
        spark or build_session(options.master), options.root, options.namespace
    )
    return options.command(lake, options) or 0


def _setup(lake: Lakehouse, options: Namespace) -> None:
    """Create the layers and landing folders."""
    setup.session_info(lake.spark).show(truncate=False)
    setup.create_lakehouse(lake)
    if options.archive:
        setup.import_archive(lake, Archive(lake.spark, options.archive))


def _sales(lake: Lakehouse, options: Namespace) -> None:
    """Load new sales and weather files and bring silver, the star schema and the KPIs up to date."""
    job_args = (
        lake,
        LandingSource.of(lake, "vendas"),
        LandingSource.of(lake, "clima"),
        options.today,
    )
    if options.recent_days is not None:
        RollingSalesJob(*job_args, options.recent_days).run()
    else:
        (DailyRefreshJob if options.incremental else DailySalesJob)(*job_args).run()


def _history(lake: Lakehouse, options: Namespace) -> None:
    """Rebuild the history of the sales fact from bronze, or show the stored fact as of an instant."""
    if options.as_of:
        gold.fact_as_of(
            lake, options.as_of.replace(tzinfo=options.as_of.tzinfo or UTC)
        ).show()
    else:
        gold.publish_fact_history(
            lake,
            lake.read(tables.RAW_SALES),
            lake.read(tables.RAW_WEATHER),
            options.today,
        )


def _dashboard(lake: Lakehouse, _options: Namespace) -> None:
    """Publish the KPI tables with distinct counts and show the newest days of the revenue line."""
    gold.publish_dashboard_kpis(lake)
    gold.revenue_time_series(lake).orderBy("posicao").show()


def _vendors(lake: Lakehouse, options: Namespace) -> None:
    """Load new vendor files and publish their KPIs, and their fact once the dimensions exist."""
    DailyVendorRevenueJob(lake, LandingSource.of(lake, "receita"), options.today).run()
    if lake.table(tables.CALENDAR).exists():
        gold.publish_vendor_fact(lake)


def _expectations(lake: Lakehouse, _options: Namespace) -> None:
    """Stream new sales files through the declared expectations into KPIs, and show the counts."""
    declared.run_declarative_pipeline(lake, lake.landing_folder("vendas"))
    declared.expectation_totals(lake.read(tables.EXPECTATION_COUNTS)).show(
        truncate=False
    )


def _live(lake: Lakehouse, options: Namespace) -> None:
    """Update the live totals and distinct-count estimates from new bronze sales."""
    for start_query in (live.track_totals, live.track_estimates):
        start_query(lake, lake.table(tables.RAW_SALES).read_stream(), options.every)
    _await_streams(lake, options)


def _stock(lake: Lakehouse, options: Namespace) -> None:
    """Load new stock files and close the five-minute windows that they complete."""
    folder = lake.landing_folder("estoque")
    if options.rebuild:
        stock.rebuild_windows(
            lake,
            lake.table(tables.STOCK_LINES).read_stream(),
            tables.STOCK_LINE_WINDOWS,
        )
    stock.run_stock_pipeline(lake, folder)
    if options.typed:
        if not lake.table(tables.STOCK_FIELDS).exists():
            bronze.infer_stock_schema(lake, folder)
        bronze.load_typed_stock(
            lake, folder, LandingSource.of(lake, "estoque").arrivals
        )


def _stores(lake: Lakehouse, options: Namespace) -> None:
    """Read the message log into bronze, dead letters, unique events, store windows and stock levels."""
    log_stream = _read_message_log(lake.spark, options)
    for start_query in (
        bronze.load_log,
        stock.set_aside_dead_letters,
        stock.deduplicate_store_events,
    ):
        start_query(lake, log_stream, options.every)
    stock.close_store_windows(lake, options.every)
    stock.track_stock_levels(lake, options.every)
    _await_streams(lake, options)


def _stock_events(lake: Lakehouse, options: Namespace) -> None:
    """Load new stock files and log records, and rebuild the one clean table of all stock events."""
    stock.clean_stock_events(
        lake, LandingSource.of(lake, "estoque"), _read_message_log(lake.spark, options)
    )


def _forecast(lake: Lakehouse, _options: Namespace) -> None:
    """Retrain the revenue model, make it the champion, score all days and forecast the next seven."""
    forecast.retrain(lake).show()
    forecast.forecast_week(lake, lake.read(tables.DAILY_KPIS))


def _backtest(lake: Lakehouse, _options: Namespace) -> None:
    """Backtest the revenue model over the last three four-week periods and show each period's errors."""
    forecast.backtest(lake, forecast.publish_features(lake))
    lake.read(tables.BACKTEST_ERRORS).orderBy("corte").show()


def _products(lake: Lakehouse, _options: Namespace) -> None:
    """Retrain the model of next-day units per product and store its predictions for the last four weeks."""
    forecast.train_product_model(lake, forecast.publish_product_features(lake))


def _report(lake: Lakehouse, options: Namespace) -> None:
    """Show a report over the stored tables, or write all of it as Parquet."""
    report_df = REPORTS[options.name](lake)
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show(options.rows, truncate=False)


def _check(lake: Lakehouse, options: Namespace) -> int:
    """Check the stored sales tables; the exit status is 1 if any check fails."""
    results = health.health_report(lake, options.today).collect()
    for result in results:
        print(
            f"{result.status:7}{result.verificacao}: {result.falhas} of {result.examinados} wrong"
        )
    return int(any(result.status == FAILED for result in results))


def _tables(lake: Lakehouse, options: Namespace) -> None:
    """List the stored tables with their comments and row counts."""
    if options.superseded:
        print(
            *(
                folder
                for table in setup.stored_tables(lake)
                for folder in table.superseded_folders()
            ),
            sep="\n",
        )
    else:
        setup.table_inventory(lake).show(len(tables.ALL), truncate=False)


def _sql(lake: Lakehouse, options: Namespace) -> None:
    """Answer SQL over the stored tables, such as gold.kpi_diario."""
    if lake.table(tables.STOCK_LEVELS) in setup.stored_tables(lake):
        stock.current_levels(lake)
    lake.spark.sql(options.statement).show(options.rows, truncate=False)


def _export(lake: Lakehouse, options: Namespace) -> None:
    """Write clean sales as one CSV file per day."""
    print(
        f"{export.export_sales(lake.read(tables.SALES), options.folder).files} files written"
    )


def _recluster(lake: Lakehouse, _options: Namespace) -> None:
    """Rewrite the sales fact so that the rows of a day and region lie together."""
    gold.recluster_fact(lake)


def _reload(lake: Lakehouse, _options: Namespace) -> None:
    """After load progress was lost: empty bronze sales and load the whole landing folder again."""
    source = LandingSource.of(lake, "vendas")
    bronze.reload_sales(lake, source.folder, source.arrivals)


def _read_message_log(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.archive:
        return Archive(spark, options.archive).stream("estoque_log")
    servers, topic, username, password_file = options.broker
    password = Path(password_file).read_text().strip()
    return Subscription(servers, topic, username, password, options.start).stream(spark)


def _await_streams(lake: Lakehouse, options: Namespace) -> None:
    if options.every is not None:
        lake.spark.streams.awaitAnyTermination()


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Jobs of a retail lakehouse."
    )
    parser.add_argument(
        "--root",
        required=True,
        help="the lakehouse's folder, on storage that all executors share",
    )
    parser.add_argument(
        "--namespace",
        default="",
        help="a prefix for database names, where a catalog is shared",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="the run date; by default UTC's",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Lakehouse, Namespace], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    every_kwargs = {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "keep running, and look for new rows this often",
    }
    rows_kwargs = {"type": int, "default": 20, "help": "how many rows to show"}
    add_command("setup", _setup).add_argument(
        "--archive", help="take over the loaded feeds and waiting files of an archive"
    )
    mode_group = add_command("sales", _sales).add_mutually_exclusive_group()
    mode_group.add_argument(
        "--incremental", action="store_true", help="rewrite only what new rows change"
    )
    mode_group.add_argument(
        "--recent-days",
        type=int,
        metavar="DAYS",
        help="replace only the last days of the fact",
    )
    add_command("history", _history).add_argument(
        "--as-of", type=datetime.fromisoformat, help="an instant; by default in UTC"
    )
    add_command("dashboard", _dashboard)
    add_command("vendors", _vendors)
    add_command("declared", _expectations)
    add_command("live", _live).add_argument("--every", **every_kwargs)
    stock_parser = add_command("stock", _stock)
    stock_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="first redo all windows, late events included",
    )
    stock_parser.add_argument(
        "--typed",
        action="store_true",
        help="also load the files into the typed event table",
    )
    stores_parser = add_command("stores", _stores)
    for consumer_parser in (stores_parser, add_command("stock-events", _stock_events)):
        source_group = consumer_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--broker",
            nargs=4,
            metavar=("SERVERS", "TOPIC", "USERNAME", "PASSWORD_FILE"),
        )
        source_group.add_argument(
            "--archive", help="read an archive's log in place of a broker"
        )
        consumer_parser.add_argument(
            "--start",
            choices=("earliest", "latest"),
            default="earliest",
            help="at the first start",
        )
    stores_parser.add_argument("--every", **every_kwargs)
    add_command("forecast", _forecast)
    add_command("backtest", _backtest)
    add_command("products", _products)
    report_parser = add_command("report", _report)
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument("--rows", **rows_kwargs)
    report_parser.add_argument("--output", help="a new folder to write the report to")
    add_command("check", _check)
    add_command("tables", _tables).add_argument(
        "--superseded", action="store_true", help="list the folders they no longer use"
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--rows", **rows_kwargs)
    add_command("export", _export).add_argument("folder")
    add_command("recluster", _recluster)
    add_command("reload", _reload)
    return parser
