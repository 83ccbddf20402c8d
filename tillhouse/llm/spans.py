"""Utilities for half-open text spans: merge them in Spark and remove them from text within a task."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(ranges_df: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's overlapping or adjacent (``start``, ``end``) rows into sorted, disjoint ``spans``.

    Each key identifies one text, so the number of rows per key is bounded by the text's length.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    distinct_df = ranges_df.select(*keys, "start", "end").distinct()
    flagged_df = distinct_df.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    span_groups = flagged_df.withColumn(
        "run", F.count_if("opens").over(window)
    ).groupBy(*keys, "run")
    spans_df = span_groups.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return spans_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def spans_or_empty(spans_col: str) -> Column:
    return F.coalesce(F.col(spans_col), F.array().cast(SPANS_TYPE))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(data: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Return ``data`` with the given spans removed. Spans must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
