"""Lookup joins, null-safe joins and key filters.

No broadcast hints are used here. Spark broadcasts a side once its size is known to be under the
session's threshold; otherwise it shuffles, and adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], match_col: str
) -> DataFrame:
    """Left join to ``lookup_df``, which must be unique on ``join_keys``.

    The ``match_col`` flag distinguishes unmatched rows from matches with null values. A null key never matches.
    """
    joined_df = df.join(
        lookup_df.withColumn(match_col, F.lit(True)), list(join_keys), "left"
    )
    return joined_df.withColumn(match_col, F.col(match_col).isNotNull())


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping one copy of the join keys."""
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows with a null-safe key match in ``right_df``. Deduplicate ``right_df`` if its keys may be skewed."""
    return null_safe_join(left_df, right_df.select(*join_keys), join_keys, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows with no null-safe key match in ``right_df``."""
    return null_safe_join(left_df, right_df.select(*join_keys), join_keys, "left_anti")


def anti_join_stored(
    batch_df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`null_safe_anti_join` to a cached or materialized batch against a much larger table.

    An anti join can only broadcast its right side, so on its own it would shuffle every stored key.
    Filtering the table to the batch's keys first needs only a scan when the batch is small.
    """
    return null_safe_anti_join(
        batch_df,
        null_safe_semi_join(stored_df.select(*join_keys), batch_df, join_keys),
        join_keys,
    )


def prune_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str, stragglers: int = 64
) -> DataFrame:
    """Return stored rows that may share a non-null key with the batch, using literals for predicate pushdown.

    The smallest keys, up to ``stragglers``, are matched individually and the rest as a range. When keys increase
    over time, Parquet statistics let the scan skip older files, even if the batch repeats a few very old keys.
    """
    keys_df = batch_df.select(key).dropna()
    smallest_keys = [
        value for (value,) in keys_df.orderBy(key).limit(stragglers + 1).collect()
    ]
    if not smallest_keys:
        return stored_df.limit(0)
    in_range = F.col(key).between(smallest_keys[-1], keys_df.agg(F.max(key)).first()[0])
    return stored_df.filter(
        reduce(
            operator.or_,
            [F.col(key) == value for value in smallest_keys[:-1]],
            in_range,
        )
    )
