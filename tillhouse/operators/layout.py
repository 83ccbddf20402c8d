"""Partitioning and clustering helpers that control data layout across tasks and files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by_range(
    df: DataFrame, columns: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``columns`` to enable data skipping with Parquet statistics.

    A row hash is appended to the range key so a skewed value spans adjacent files instead of one huge file.
    If ``files`` is omitted, adaptive query execution (AQE) sizes the partitions.
    """
    range_key = [*columns, F.xxhash64(*[F.col(name) for name in df.columns])]
    partitioned_df = (
        df.repartitionByRange(files, *range_key)
        if files
        else df.repartitionByRange(*range_key)
    )
    return partitioned_df.sortWithinPartitions(*columns)


def rebalance_by_partition(
    df: DataFrame, partition_by: Sequence[str], then_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance each table partition into as few files as its size allows, splitting large ones across tasks."""
    return df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *then_by
    )


def repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition into one partition per core. Use only when no key can have many rows."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
