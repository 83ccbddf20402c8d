"""Lakehouse setup and bronze ingestion from landing files and the message log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import bronze, setup, tables
from tillhouse.operators.checks import (
    profile_columns,
    union_with_labels,
    compare_totals,
)
from tillhouse.plans import decoding, sales
from tillhouse.queries.replay import (
    FEEDS_END,
    land_files,
    start_of_day,
    build_period_filters,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import Archive
from tillhouse.sources.broker import Subscription
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.tables import Table
from tillhouse.streaming.sinks import running

_POLL_INTERVAL = timedelta(milliseconds=200)


def lakehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create layers and landing folders, store three feeds as managed bronze tables and list their columns."""
    archive = Archive(spark, folder)
    lake = Lakehouse.temporary(spark)
    feeds = {
        tables.RAW_SALES: "vendas_feed",
        tables.RAW_WEATHER: "clima_feed",
        tables.RAW_STOCK: "estoque_feed",
    }
    setup.create_lakehouse(lake)
    setup.import_history(
        lake, {spec: archive.read(name) for spec, name in feeds.items()}
    )
    setup.require_managed(lake, feeds)
    return setup.describe(lake, feeds)


def bronze_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all rows of the pending sales files as strings, parsing each file with its own header."""
    lake = Lakehouse.temporary(spark)
    bronze.load_sales(lake, land_files(lake, folder, "vendas"))
    return _select_columns_or_null(
        lake.read(tables.RAW_SALES),
        [*sales.FIELDS, "canal", "cupom", "source_file", "file_size"],
    )


def bronze_sales_reprocess(
    spark: SparkSession, folder: str, lost_on: date = date(2026, 7, 8)
) -> DataFrame:
    """Simulate checkpoint loss on ``lost_on`` and compare bronze row counts per file before and after the reload."""
    lake = Lakehouse.temporary(spark)
    before_reset, after_reset = build_period_filters([lost_on], "landed_ts")
    bronze.load_sales(lake, land_files(lake, folder, "vendas", before_reset))
    snapshots = {"linhas_antes": lake.read(tables.RAW_SALES)}
    bronze.reload_sales(lake, land_files(lake, folder, "vendas", after_reset))
    snapshots["linhas_depois"] = lake.read(tables.RAW_SALES)
    files = (
        Archive(spark, folder)
        .read("vendas_files")
        .select(F.col("file_name").alias("source_file"))
    )
    counts = [
        df.select("source_file", F.lit(1).alias(name)) for name, df in snapshots.items()
    ]
    return compare_totals([files, *counts], ["source_file"])


def bronze_sales_schema_evolution(
    spark: SparkSession,
    folder: str,
    loads_on: Sequence[date] = (date(2026, 7, 6), date(2026, 7, 11)),
) -> DataFrame:
    """Load the sales files in several runs without a predefined schema and report when each column appeared."""
    lake = Lakehouse.temporary(spark)
    for load_number, period_filter in enumerate(
        build_period_filters(loads_on, "landed_ts"), start=1
    ):
        bronze.load_sales(
            lake,
            land_files(lake, folder, "vendas", period_filter),
            load_number=load_number,
        )
    return bronze.sales_column_history(lake)


def bronze_weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all rows of the pending weather files with typed measurements."""
    lake = Lakehouse.temporary(spark)
    bronze.load_weather(lake, land_files(lake, folder, "clima"))
    return lake.read(tables.RAW_WEATHER).select(
        *decoding.WEATHER_REPORT_SCHEMA, "source_file"
    )


def bronze_vendor_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all rows of the pending vendor files, which land while the stream is running."""
    lake = Lakehouse.temporary(spark)
    with running(
        bronze.load_vendor_reports(
            lake, lake.landing_folder("receita"), every=_POLL_INTERVAL
        )
    ):
        land_files(lake, folder, "receita")
    return lake.read(tables.RAW_VENDOR_REPORTS).drop(
        "produto_id", "quantidade", "ingest_ts", "carga_ts"
    )


def bronze_stock_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all rows of the pending stock files, in either schema, as strings with a parsed event time."""
    lake = Lakehouse.temporary(spark)
    bronze.load_stock_lines(lake, land_files(lake, folder, "estoque"))
    fields = [
        "event_time" if name == "timestamp" else name
        for name in decoding.STOCK_EVENT_SCHEMA
    ]
    return _select_columns_or_null(
        lake.read(tables.STOCK_LINES), [*fields, "lote", "event_ts", "source_file"]
    )


def bronze_stock_typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all rows of the pending stock files with a numeric product ID and quantity and a parsed event time."""
    lake = Lakehouse.temporary(spark)
    bronze.load_typed_stock(lake, land_files(lake, folder, "estoque"))
    return lake.read(tables.TYPED_STOCK).drop(*bronze.LINEAGE_COLUMNS)


def bronze_typed_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending weather and stock files with schema evolution and type widening, then profile the columns."""
    lake = Lakehouse.temporary(spark)
    specs = {"clima": tables.EVOLVING_WEATHER, "estoque": tables.EVOLVING_STOCK}
    profiles = run_concurrently(
        spark,
        [
            partial(_profile_evolved_columns, lake.table(spec), folder, feed)
            for feed, spec in specs.items()
        ],
    )
    return union_with_labels("tabela", dict(zip(specs, profiles)))


def stock_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the merged schema of the pending stock files, with counts that reveal mixed-type fields."""
    lake = Lakehouse.temporary(spark)
    bronze.infer_stock_schema(lake, land_files(lake, folder, "estoque"))
    return lake.read(tables.STOCK_FIELDS)


def bronze_stock_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and decode every message log record, keeping its Kafka partition and offset."""
    lake = Lakehouse.temporary(spark)
    bronze.load_log(lake, Archive(spark, folder).stream("estoque_log"))
    return lake.read(tables.LOG_RECORDS).drop("ingest_ts")


def bronze_stock_log_tail(
    spark: SparkSession, folder: str, first_start: date = FEEDS_END
) -> DataFrame:
    """Ingest log records with the short payload schema, skipping the backlog from before ``first_start``."""
    archive = Archive(spark, folder)
    lake = Lakehouse.temporary(spark)
    log_stream = bronze.skip_backlog(
        lake,
        archive.stream("estoque_log"),
        archive.read("estoque_log"),
        start_of_day(first_start),
    )
    bronze.load_log_tail(lake, log_stream)
    return lake.read(tables.LOG_TAIL).drop("ingest_ts")


def stock_broker_subscription(
    spark: SparkSession, folder: str, subscription: Subscription | None = None
) -> DataFrame:
    """Start the long-running log loader, stop it once it has caught up and return the ingested records.

    Without a ``subscription`` no broker is contacted: the archived log is replayed through the same loader.
    """
    lake = Lakehouse.temporary(spark)
    log_stream = (
        subscription.stream(spark)
        if subscription
        else Archive(spark, folder).stream("estoque_log")
    )
    with running(bronze.load_log(lake, log_stream, every=_POLL_INTERVAL)):
        table = lake.table(tables.LOG_RECORDS)
    return table.read().drop("ingest_ts")


def _profile_evolved_columns(table: Table, folder: str, feed: str) -> DataFrame:
    history = (
        Archive(table.lake.spark, folder)
        .read(f"{feed}_feed")
        .withColumnRenamed("event_time", "timestamp")
    )
    initial_types = dict(history.drop(*bronze.LINEAGE_COLUMNS).dtypes)
    setup.import_history(table.lake, {table.spec: history})
    bronze.load_json(table, land_files(table.lake, folder, feed), initial_types)
    profile = profile_columns(table.read().drop(*bronze.LINEAGE_COLUMNS), initial_types)
    return (
        profile.replace(source_names, subset="coluna")
        if (source_names := bronze.get_source_field_names(table))
        else profile
    )


def _select_columns_or_null(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns from a table with an evolving schema, using a null string column for any not yet present."""
    existing_columns = set(table.columns)
    return table.select(
        *[
            name if name in existing_columns else F.lit(None).cast("string").alias(name)
            for name in columns
        ]
    )
