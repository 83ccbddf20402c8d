"""SCD Type 2 validity periods, from ``valido_de`` (inclusive) to ``valido_ate`` (exclusive, null if open-ended).

Windows run over the versions of a single key, which has at most one version per load.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "valido_de", "valido_ate"


def with_validity_periods(
    versions_df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Replace ``timestamp_col``, which must be unique per key, with a period ending at the key's next version."""
    next_timestamp = F.lead(timestamp_col).over(
        Window.partitionBy(*keys).orderBy(timestamp_col)
    )
    return versions_df.withColumn(END, next_timestamp).withColumnRenamed(
        timestamp_col, START
    )


def join_overlapping_periods(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join rows with equal keys and overlapping validity periods, keeping the intersection of the periods."""
    joined_df = left_df.join(
        right_df.withColumnsRenamed({START: "_start", END: "_end"}), list(join_keys)
    )
    overlaps_df = joined_df.withColumns(
        {START: F.greatest(START, "_start"), END: F.least(END, "_end")}
    )
    return overlaps_df.filter(F.col(END).isNull() | (F.col(START) < F.col(END))).drop(
        "_start", "_end"
    )


def merge_adjacent_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's contiguous periods that are equal in all other columns.

    The first period in a run is extended to the end of the last. All windows share one sort, and nothing else is buffered.
    """
    value_cols = [name for name in df.columns if name not in (*keys, START, END)]
    window = Window.partitionBy(*keys).orderBy(START)
    values = F.struct(*value_cols)
    extends_previous = (F.lag(END).over(window) == F.col(START)) & F.lag(values).over(
        window
    ).eqNullSafe(values)
    flagged_df = df.withColumn("_opens", ~F.coalesce(extends_previous, F.lit(False)))
    boundaries_df = flagged_df.withColumn(
        "_closes", F.lead("_opens", default=True).over(window)
    ).filter("_opens or _closes")
    merged_end = F.when(F.col("_closes"), F.col(END)).otherwise(
        F.lead(END).over(window)
    )
    # -0.0 and 0.0 compare equal, so normalize to 0.0 regardless of which came first in the run.
    normalized_doubles = {
        name: F.col(name) + 0 for name, dtype in df.dtypes if dtype == "double"
    }
    return (
        boundaries_df.withColumn(END, merged_end)
        .filter("_opens")
        .withColumns(normalized_doubles)
        .select(*keys, START, END, *value_cols)
    )


def as_of(df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the rows valid at ``timestamp``, without the validity period columns."""
    return df.filter(
        (F.col(START) <= timestamp) & (F.col(END).isNull() | (F.col(END) > timestamp))
    ).drop(START, END)
