"""Create a lakehouse, backfill historical feed data and inspect the catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import tables
from tillhouse.operators.checks import union_with_labels, row_count
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import Archive
from tillhouse.sources.landing import deliver
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage import catalog
from tillhouse.storage.catalog import TableSpec
from tillhouse.storage.lakehouse import LAYERS, Lakehouse
from tillhouse.storage.tables import Table

# Maps each feed's landing folder name to the bronze table its history is imported into.
FEEDS = {
    "vendas": tables.RAW_SALES,
    "clima": tables.RAW_WEATHER,
    "estoque": tables.RAW_STOCK,
    "receita": tables.RAW_VENDOR_REPORTS,
}


def create_lakehouse(lake: Lakehouse) -> None:
    """Create the four layers and a landing folder per feed if they do not exist."""
    for layer in LAYERS:
        lake.create_layer(layer)
    for feed in FEEDS:
        lake.landing_folder(feed)


def import_history(lake: Lakehouse, history: Mapping[TableSpec, DataFrame]) -> None:
    """Backfill bronze tables with unmodified rows ingested elsewhere. Each table is backfilled only once."""
    imports = [
        partial(lake.table(spec).append_once, df, "history")
        for spec, df in history.items()
    ]
    run_concurrently(lake.spark, imports)


def import_archive(lake: Lakehouse, archive: Archive) -> None:
    """Import an archive's ingested feeds into bronze and write its pending files to the landing folders.

    Original arrival timestamps are preserved because versions are ordered by arrival time, not copy time.
    """
    arrivals = {
        feed: archive.read(f"{feed}_files").select("file_name", "landed_ts")
        for feed in FEEDS
    }
    lake.table(tables.FILE_ARRIVALS).append_once(
        union_with_labels("feed", arrivals), "history"
    )
    import_history(
        lake, {spec: archive.read(f"{feed}_feed") for feed, spec in FEEDS.items()}
    )
    for feed in FEEDS:
        deliver(archive.read(f"{feed}_files"), lake.landing_folder(feed))


def stored_tables(lake: Lakehouse) -> list[Table]:
    """Return the existing tables, registering each in the session catalog so SQL can query it by name."""
    return [table for table in map(lake.table, tables.ALL) if table.exists()]


def table_inventory(lake: Lakehouse) -> DataFrame:
    """Return one row per existing table with its SQL name, row count, partition columns and comment."""
    existing_tables = stored_tables(lake)
    row_counts = run_concurrently(
        lake.spark, [table.read().count for table in existing_tables]
    )
    rows = [
        (table.name, count, ", ".join(table.partition_by), table.spec.comment)
        for table, count in zip(existing_tables, row_counts)
    ]
    return create_local_dataframe(
        lake.spark,
        rows,
        "tabela string, linhas bigint, particoes string, comentario string",
    )


def require_managed(lake: Lakehouse, specs: Iterable[TableSpec]) -> None:
    """Raise ``RuntimeError`` if any of the given tables is not a managed table."""
    for spec in specs:
        name = lake.table(spec).name
        table_type = lake.spark.catalog.getTable(name).tableType
        if table_type != "MANAGED":
            raise RuntimeError(f"{name} is {table_type}, not MANAGED")


def describe(lake: Lakehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return one row of catalog metadata per table column, with the table's quality tag and row count."""
    return union_with_labels(
        "tabela", {spec.name: _describe_table(lake.table(spec)) for spec in specs}
    )


def session_info(spark: SparkSession) -> DataFrame:
    """Return a single row with the session's current catalog, schema, user and Spark version."""
    return spark.range(1).select(
        F.current_catalog(), F.current_schema(), F.current_user(), F.version()
    )


def _describe_table(table: Table) -> DataFrame:
    df = table.read()
    quality = catalog.describe(table.lake.spark, table.name)["table_properties"][
        "quality"
    ]
    columns = [
        F.struct(
            F.lit(name).alias("coluna"),
            F.lit(position).alias("posicao"),
            F.lit(data_type).alias("tipo"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return row_count(df).select(
        F.inline(F.array(*columns)), F.lit(quality).alias("qualidade"), "linhas"
    )
