"""Run row-wise Python code in Spark tasks, with size-bounded Arrow batches for both input and output."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_DECODE_BATCH_ROWS = 512
_BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured.

    With Spark's default, batches of long texts use hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples in column order."""
    set_default_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for chunk in iter_chunks(
            func(_batches_to_tuples(batches)), _BATCH_BYTES, _estimate_row_bytes
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Iterable]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch, avoiding the per-value Python objects of :func:`map_rows`.

    ``func`` yields one iterable of columns per output batch.
    """
    set_default_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def iter_chunks(
    items: Iterable[T], target_size: int, size_func: Callable[[T], int]
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, flushing each as soon as its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _DECODE_BATCH_ROWS).columns
                )
            )


def _estimate_row_bytes(row: tuple) -> int:
    return 256 + sum(len(value) for value in row if hasattr(value, "__len__"))
