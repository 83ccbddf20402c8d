"""Deterministic deduplication to one row per key, using a total ordering.

Each task deduplicates its own rows before the shuffle, so even a hot key covering a third of
the table shuffles only one row per task. For a filter on ``row_number() = 1``, Spark plans this as a
partial ``WindowGroupLimit``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.screening import KeyBloomFilter


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], screened: bool = False
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls sorting lowest. Null keys are grouped like any other value.

    Remaining ties are broken by the other columns, so retries and row order never change the result.

    If ``screened`` is set, a Bloom filter of duplicate keys is built eagerly and only matching rows are sorted and
    shuffled. The rest keep their input order, which also compresses better. This scans ``rows`` three times, so
    the input must not change between scans.
    """
    if not screened:
        return _deduplicate_by_key(rows, keys, order, F.desc)
    duplicate_filter = KeyBloomFilter.of_repeats(rows, keys)
    return duplicate_filter.others(rows).union(
        _deduplicate_by_key(duplicate_filter.candidates(rows), keys, order, F.desc)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order``. This is the ascending counterpart of :func:`latest_per_key`."""
    return _deduplicate_by_key(rows, keys, order, F.asc)


def deduplicate_with_counts(
    rows: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str],
    content_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row per key by ``arrival_cols`` and then ``content_cols``, with delivery and version counts.

    ``entregas`` is the key's row count and ``versoes`` is its number of distinct ``content_cols`` values.
    """
    versions_df = rows.groupBy(
        _hash_sort_prefix([*keys, *content_cols]), *keys, *content_cols
    ).agg(
        F.max(F.struct(*arrival_cols)).alias("_arrival"), F.count("*").alias("_copies")
    )
    return (
        versions_df.select(*keys, "_arrival.*", *content_cols, "_copies")
        .groupBy(_hash_sort_prefix(keys), *keys)
        .agg(
            F.max(F.struct(*arrival_cols, *content_cols)).alias("_chosen"),
            F.sum("_copies").alias("entregas"),
            F.count("*").alias("versoes"),
        )
        .select(*keys, "_chosen.*", "entregas", "versoes")
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    tiebreaker_cols = [name for name in rows.columns if name not in {*keys, *order}]
    window_spec = Window.partitionBy(_hash_sort_prefix(keys), *keys).orderBy(
        *map(direction, [*order, *tiebreaker_cols])
    )
    return (
        rows.withColumn("_rank", F.row_number().over(window_spec))
        .filter("_rank = 1")
        .drop("_rank")
    )


def _hash_sort_prefix(keys: Sequence[str]) -> Column:
    """Hash the keys into a leading sort column that speeds up sorting without changing the grouping.

    Spark's fast prefix comparison uses only the first eight bytes. IDs such as 'PED-2026...' share a prefix;
    their hashes don't.
    """
    return F.xxhash64(*keys)
