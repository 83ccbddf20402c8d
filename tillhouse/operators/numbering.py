"""Consecutive row numbering in a global sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number without shuffling all rows to a single partition.

    Rows are range-partitioned and numbered within each partition, offset by the row count of earlier
    partitions. The partitions are materialized first, so counts and rows agree even if tasks are retried.
    ``order_by`` should leave no ties, which also lets a skewed leading value span several partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes_df = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.orderBy("_range"))
    offsets_df = sizes_df.select(
        "_range", (cumulative_count - F.col("_last")).alias("_offset")
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(output_col)
    )


def number_rows_single_partition(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based int row number in a single partition. Use only for results of bounded size."""
    return df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows with their row numbers. Each task keeps only its local top ``n``."""
    return number_rows_single_partition(
        df.orderBy(*order_by).limit(n), order_by, output_col
    )
