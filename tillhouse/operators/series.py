"""Gap filling and lag features for daily time series.

Inputs are aggregated to one row per key and day, so a window partition is bounded by the number
of days, regardless of how many raw rows a key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, last_day: Column
) -> DataFrame:
    """Fill each key's missing days with 0, from its first date through ``last_day``."""
    gap_end = F.coalesce(
        F.date_sub(
            F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), 1
        ),
        last_day,
    )
    # Rows are exploded after the shuffle, so fix the partition count to stop AQE coalescing on pre-explode sizes.
    partitioned_df = df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    exploded_df = partitioned_df.withColumn("_gap_end", gap_end).withColumn(
        "_day", F.explode(F.sequence(date_col, "_gap_end"))
    )
    filled_value = F.when(F.col("_day") == F.col(date_col), F.col(value_col)).otherwise(
        0
    )
    return exploded_df.select(
        *keys, F.col("_day").alias(date_col), filled_value.alias(value_col)
    )


def with_lag_features(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    lags: Mapping[str, int],
    means: Mapping[str, int],
) -> DataFrame:
    """Add lag and moving average columns, and drop rows with insufficient history.

    ``lags`` maps output columns to lag offsets, and ``means`` maps them to the number of preceding rows
    to average. Both are measured in rows, not days: see :func:`fill_missing_days`.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    features = {
        name: F.lag(value_col, offset).over(window) for name, offset in lags.items()
    }
    for name, window_size in means.items():
        features[name] = (
            F.sum(value_col).over(window.rowsBetween(-window_size, -1)).cast("double")
            / window_size
        )
    max_lookback = max([*lags.values(), *means.values()])
    features_df = df.withColumns({**features, "_row": F.row_number().over(window)})
    return features_df.filter(F.col("_row") > max_lookback).drop("_row")
