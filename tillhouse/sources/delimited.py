"""Parse the lines of CSV files into rows.

Spark's CSV reader applies one column order to all files. Producers reorder and add columns, so this
module parses each line against the header of its own file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.records import split_csv_fields, csv_value

_LINEAGE_COLUMNS = ("source_file", "file_size", "landed_ts")


def parse_rows_by_position(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the leading fields of each line into string columns; empty and missing fields become null."""
    fields_df = lines_df.select(
        split_csv_fields(F.col("line")).alias("fields"), *_LINEAGE_COLUMNS
    )
    value_cols = [
        csv_value(F.get("fields", index)).alias(name)
        for index, name in enumerate(columns)
    ]
    return fields_df.select(*value_cols, *_LINEAGE_COLUMNS)


def get_header_positions(lines_df: DataFrame) -> DataFrame:
    """Return the position (``place``) of each file's first line, using a hash aggregate that keeps one number per split."""
    splits_df = (
        _with_line_position(lines_df)
        .groupBy("source_file", "block_start")
        .agg(F.min("place.serial").alias("serial"))
    )
    return splits_df.groupBy("source_file").agg(
        F.min(F.struct("block_start", "serial")).alias("place")
    )


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file in a micro-batch, with its header's position and lowercased, trimmed ``names``."""
    # Safe to broadcast: there is one row per file, and the number of files per micro-batch is capped.
    header_lines_df = _with_line_position(lines_df).join(
        F.broadcast(get_header_positions(lines_df)), ["source_file", "place"]
    )
    header_names = F.transform(
        split_csv_fields(F.col("line")), lambda field: F.lower(F.trim(csv_value(field)))
    )
    return header_lines_df.select(
        "source_file", F.col("place").alias("header_place"), header_names.alias("names")
    )


def explode_header_names(headers_df: DataFrame) -> DataFrame:
    """Return one row for each distinct, non-empty column name in each file's header."""
    names_df = headers_df.select(
        "source_file", F.explode(F.array_distinct("names")).alias("coluna")
    )
    return names_df.filter(F.col("coluna") != "")


def parse_rows_by_header(
    lines_df: DataFrame, headers_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Parse non-header lines into string columns; ``column_mapping`` maps header names to output columns.

    ``headers_df`` must come from :func:`parse_file_headers` on the same ``lines_df``.
    For duplicate header names, the first occurrence is used.
    """
    field_indexes = F.array(
        *[(F.array_position("names", name) - 1).cast("int") for name in column_mapping]
    )
    layouts_df = headers_df.select(
        "source_file", "header_place", field_indexes.alias("indexes")
    )
    records_df = (
        _with_line_position(lines_df)
        .join(layouts_df, "source_file")
        .filter(F.col("place") != F.col("header_place"))
    )
    fields_df = records_df.select(
        split_csv_fields(F.col("line")).alias("fields"), "indexes", *_LINEAGE_COLUMNS
    )
    value_cols = [
        csv_value(F.get("fields", F.get("indexes", index))).alias(name)
        for index, name in enumerate(column_mapping.values())
    ]
    return fields_df.select(*value_cols, *_LINEAGE_COLUMNS)


def _with_line_position(lines_df: DataFrame) -> DataFrame:
    """Add ``place``, which orders a file's lines by split offset, then read order. It is stable across reruns of a scan."""
    return lines_df.withColumn(
        "place",
        F.struct("block_start", F.monotonically_increasing_id().alias("serial")),
    )
