"""Streaming jobs for stock events: regional window aggregates and store events from the message log."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.jobs import bronze, silver, tables
from tillhouse.jobs.daily import LandingSource
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.matching import (
    prune_by_batch_keys,
    anti_join_stored,
    null_safe_semi_join,
)
from tillhouse.plans import decoding, stock, stores
from tillhouse.session import run_concurrently
from tillhouse.storage.catalog import TableSpec
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import staged
from tillhouse.streaming.sinks import append_stream, cached, for_each_batch

# Superseded stock levels are dropped after this many micro-batches.
COMPACT_EVERY = 100


def close_windows(
    lake: Lakehouse,
    raw: DataFrame,
    target: TableSpec = tables.STOCK_WINDOWS,
    run: int | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each five-minute window of a bronze stock stream once it closes; open windows stay in the checkpoint.

    Windows emitted by this run of the query are tagged with ``run``.
    """
    windows_df = stock.compute_window_totals(stock.cast_events(raw)).withColumn(
        "execucao", F.lit(run).cast("int")
    )
    return append_stream(windows_df, lake.table(target), every)


def rebuild_windows(
    lake: Lakehouse, raw: DataFrame, target: TableSpec = tables.STOCK_WINDOWS
) -> None:
    """Recover from unusable state: reset the window table and replay all events, including those dropped as late."""
    lake.table(target).reset()
    close_windows(lake, raw, target)


def run_stock_pipeline(lake: Lakehouse, folder: str) -> None:
    """Load new stock files and close the windows they complete. Each stage resumes from its own progress."""
    bronze.load_stock_lines(lake, folder)
    close_windows(
        lake, lake.table(tables.STOCK_LINES).read_stream(), tables.STOCK_LINE_WINDOWS
    )


def clean_stock_events(
    lake: Lakehouse, files: LandingSource, log: DataFrame, run: str = silver.MANUAL_RUN
) -> silver.ValidationCounts:
    """Load new stock files and log records, then rebuild the silver table from them and any imported feed."""
    load_tasks = [
        partial(bronze.load_typed_stock, lake, files.folder, files.arrivals),
        partial(bronze.load_log, lake, log),
    ]
    run_concurrently(lake.spark, load_tasks)
    sources = {
        "arquivo": lake.read(tables.TYPED_STOCK),
        "log": lake.read(tables.LOG_RECORDS).withColumn("ingest_ts", F.col("kafka_ts")),
    }
    if lake.table(tables.RAW_STOCK).exists():
        sources["feed"] = stock.cast_events(
            lake.read(tables.RAW_STOCK)
        ).withColumnRenamed("event_ts", "evento_ts")
    return silver.rebuild_stock_events(lake, sources, run)


def set_aside_dead_letters(
    lake: Lakehouse, log: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Route each log record to either the valid events table or, with its raw bytes, the dead-letter table."""
    valid_table = lake.table(tables.VALID_LOG_RECORDS)
    dead_letter_table = lake.table(tables.DEAD_LETTERS)

    def select_valid_events(records_df: DataFrame) -> DataFrame:
        return records_df.filter(F.col("motivo").isNull()).select(*stores.EVENT_COLUMNS)

    def select_dead_letters(records_df: DataFrame) -> DataFrame:
        return records_df.filter(F.col("motivo").isNotNull()).select(
            *decoding.KAFKA_POSITION_COLUMNS, "motivo", "tamanho", "kafka_value"
        )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df) as records_df:
            dead_letter_table.append_once(select_dead_letters(records_df), batch_name)
            valid_table.append_once(select_valid_events(records_df), batch_name)

    validated_df = decoding.parse_and_validate_store_events(log)
    valid_table.ensure(select_valid_events(validated_df).schema)
    dead_letter_table.ensure(select_dead_letters(validated_df).schema)
    return for_each_batch(validated_df, dead_letter_table, write_batch, every)


def deduplicate_store_events(
    lake: Lakehouse, log: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append the first occurrence of each store event, dropping duplicates however late they arrive.

    A watermark cannot bound this state, so each micro-batch is anti-joined against the event table. The scan
    reads only the id column, pruned by the batch's keys, and avoids keeping a second copy in a state store.
    """
    table = lake.table(tables.STORE_EVENTS)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        stored_df = table.read()
        deduplicated_df = stores.deduplicate_events(batch_df).withColumn(
            stores.BATCH_COLUMN, F.lit(batch_name)
        )
        if stored_df.isEmpty():
            table.append_once(deduplicated_df, batch_name)
            return
        with cached(deduplicated_df) as events_df:
            pruned_df = prune_by_batch_keys(stored_df, events_df, "evento_id")
            table.append_once(
                anti_join_stored(events_df, pruned_df, stores.EVENT_KEY), batch_name
            )

    decoded_df = decoding.parse_store_events(log).select(*stores.EVENT_COLUMNS)
    table.ensure(decoded_df.withColumn(stores.BATCH_COLUMN, F.lit("")).schema)
    return for_each_batch(decoded_df, table, write_batch, every)


def close_store_windows(
    lake: Lakehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Append each store's five-minute window of deduplicated events once it closes."""
    windows_df = stores.aggregate_by_window(
        lake.table(tables.STORE_EVENTS).read_stream()
    )
    return append_stream(windows_df, lake.table(tables.STORE_WINDOWS), every)


def track_stock_levels(
    lake: Lakehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert stock levels per store and product from new deduplicated events, which may arrive out of order.

    Each micro-batch appends one row per changed key, and :func:`current_levels` selects the latest version.
    Each version records the last events applied to it, so replayed events are never counted twice.
    """
    events_table = lake.table(tables.STORE_EVENTS)
    levels_table = lake.table(tables.STOCK_LEVELS)
    levels_table.ensure(StructType.fromDDL(stores.LEVEL_SCHEMA))

    def get_latest_levels(levels_df: DataFrame) -> DataFrame:
        return latest_per_key(levels_df, stores.STOCK_LEVEL_KEY, ["eventos"])

    def upsert_levels(batch_df: DataFrame, _batch_name: str) -> None:
        with ExitStack() as stack:
            incoming_df = stack.enter_context(staged(lake.spark, batch_df))
            previous_levels_df = get_latest_levels(
                null_safe_semi_join(
                    levels_table.read(),
                    incoming_df.select(*stores.STOCK_LEVEL_KEY).distinct(),
                    stores.STOCK_LEVEL_KEY,
                )
            )
            unapplied_df = stores.get_unapplied_events(
                incoming_df, stack.enter_context(staged(lake.spark, previous_levels_df))
            )
            changes_df = stack.enter_context(
                staged(lake.spark, stores.summarize_stock_changes(unapplied_df))
            )
            levels_table.append(
                stores.compute_updated_levels(
                    unapplied_df,
                    changes_df,
                    stores.filter_stock_level_events(events_table.read()),
                )
            )
        if levels_table.appends() >= COMPACT_EVERY:
            levels_table.replace(get_latest_levels(levels_table.read()))

    return for_each_batch(
        stores.filter_stock_level_events(events_table.read_stream()),
        levels_table,
        upsert_levels,
        every,
    )


def current_levels(lake: Lakehouse) -> DataFrame:
    """The newest level of each store and product. SQL then finds it too, as the view ``gold.nivel_estoque``."""
    view = f"{lake.database('gold')}.nivel_estoque"
    lake.sql(
        f"""CREATE VIEW IF NOT EXISTS {view} AS
            SELECT loja_id, produto_id, nivel, contagem_ts, ultimo_ts, eventos
            FROM (SELECT *, row_number() OVER (PARTITION BY loja_id, produto_id ORDER BY eventos DESC) AS age
                  FROM {{versions}})
            WHERE age = 1""",
        versions=tables.STOCK_LEVELS,
    )
    lake.table(tables.STOCK_LEVELS).refresh()
    return lake.spark.table(view)
