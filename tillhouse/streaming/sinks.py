"""Streaming table sinks. Checkpoints are stored per target table, so streams never share one.

Every sink accepts ``trigger_interval``. If omitted, the stream processes all available data and the
call blocks until it finishes. If set, the stream polls for new data at that interval and the call
returns the running query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.dates import format_interval
from tillhouse.operators.expectations import Action, Expectation, enforce
from tillhouse.operators.layout import rebalance_by_partition
from tillhouse.operators.matching import null_safe_anti_join
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage.scratch import staged
from tillhouse.storage.tables import RETYPED_BATCH, Table

PARTITION_COLUMN = "particao"


class MissingCheckpointError(RuntimeError):
    """Raised when a table contains streamed rows but its checkpoint is missing."""


def append_stream(
    stream_df: DataFrame, table: Table, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Append a fixed-schema stream using Spark's file sink. The table must have no other writer.

    A row that violates a table constraint fails the stream before its micro-batch is committed.
    """
    table.ensure(stream_df.schema)
    if expectations := [
        Expectation(name, condition, Action.FAIL)
        for name, condition in table.constraints.items()
    ]:
        stream_df = enforce(stream_df, expectations).select(*stream_df.columns)
    _validate_checkpoint(table, "_spark_metadata")
    query = _configure_writer(stream_df.writeStream, table, trigger_interval).toTable(
        table.name, format="parquet"
    )
    return _await_catch_up(query, table, trigger_interval)


def for_each_batch(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, str], object],
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its name, which is stable across replays."""
    _validate_checkpoint(table, _batch_name(0))
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch, batch_id: write_batch(batch, _batch_name(batch_id))
    )
    return _await_catch_up(
        _configure_writer(writer, table, trigger_interval).start(),
        table,
        trigger_interval,
    )


def upsert_stream(
    aggregated_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    partition_expr: Column,
    trigger_interval: timedelta | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each micro-batch.

    ``partition_expr`` must be a non-null, low-cardinality function of the keys; only partitions containing
    an updated group are rewritten. ``finish`` transforms updated groups into table rows. Rows hold totals,
    not increments, so replays are idempotent.
    """

    def to_table_rows(updates_df: DataFrame) -> DataFrame:
        return finish(updates_df).withColumn(PARTITION_COLUMN, partition_expr)

    def upsert(batch: DataFrame, _name: str) -> None:
        with staged(table.lake.spark, batch) as updates_df:
            if not table.exists():
                table.replace(
                    rebalance_by_partition(
                        to_table_rows(updates_df), [PARTITION_COLUMN]
                    ),
                    [PARTITION_COLUMN],
                )
                return
            partition_filter = F.col(PARTITION_COLUMN).isin(
                [
                    value
                    for (value,) in updates_df.select(partition_expr)
                    .distinct()
                    .collect()
                ]
            )
            merged_df = null_safe_anti_join(
                table.read().filter(partition_filter), updates_df, keys
            ).unionByName(to_table_rows(updates_df))
            table.replace_where(
                rebalance_by_partition(merged_df, [PARTITION_COLUMN]),
                partition_filter,
                [PARTITION_COLUMN],
            )

    query = for_each_batch(
        aggregated_df, table, upsert, trigger_interval, output_mode="update"
    )
    if trigger_interval is None and not table.exists():
        table.ensure(
            to_table_rows(
                create_local_dataframe(
                    aggregated_df.sparkSession, [], aggregated_df.schema
                )
            ).schema,
            [PARTITION_COLUMN],
        )
    return query


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield a running streaming query, then process all available data and stop it."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch that is read more than once. Lost blocks are recomputed from the stream's source."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def _validate_checkpoint(table: Table, first_output: str) -> None:
    """Raise if output exists without a checkpoint, as a restart would silently skip batches as already committed."""
    if not table.lake.files.exists(table.progress_folder) and any(
        map(table.has_batch, (first_output, RETYPED_BATCH))
    ):
        raise MissingCheckpointError(
            f"{table.progress_folder} is missing: reset {table.name} and load it afresh"
        )


def _configure_writer(
    writer: DataStreamWriter, table: Table, trigger_interval: timedelta | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": format_interval(trigger_interval)}
    )
    return (
        writer.queryName(table.name)
        .option("checkpointLocation", table.progress_folder)
        .trigger(**trigger)
    )


def _await_catch_up(
    query: StreamingQuery, table: Table, trigger_interval: timedelta | None
) -> StreamingQuery:
    if trigger_interval is None:
        query.awaitTermination()
        if table.exists():
            table.refresh()
    return query
