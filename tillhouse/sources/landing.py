"""Read files in landing folders line by line, and deliver archived files to those folders."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.files import escape_glob_path
from tillhouse.storage.named_files import write_files

# Names of files that Hadoop would hide, reject or decompress. They are percent-encoded and wrapped in tildes on write.
_UNSAFE_NAME_PATTERN = (
    r"\A[_.~]|:|\.(?:_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
)
_ENCODED_NAME_PATTERN = r"\A~(.*)~\z"
# By default, a file stream skips files over a week older than the newest one; late-arriving files must still load.
_MAX_FILE_AGE = "36500d"
# Process a backlog in micro-batches of this size, so that only the last batch is reprocessed after a failure.
# Record versions are ordered by file arrival time, so the batch size does not affect results.
FILES_PER_BATCH = 20_000
MAX_COLUMNS = 2_000


def deliver(files: DataFrame, folder: str) -> int:
    """Write archived files (``file_name``, ``file_text``) to a landing folder and return the file count."""
    file_name = F.col("file_name")
    safe_name = F.when(
        file_name.rlike(_UNSAFE_NAME_PATTERN),
        F.concat(F.lit("~"), F.url_encode(file_name), F.lit("~")),
    ).otherwise(file_name)
    return write_files(
        files.select(safe_name.alias("name"), F.col("file_text").alias("text")), folder
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's non-blank lines as ``line``, ``source_file``, ``file_size``, ``landed_ts`` and ``block_start``.

    Large files are split across tasks; ``block_start`` is the file offset of the split containing the line.
    """
    return _extract_lines(spark.read.text(escape_glob_path(folder), lineSep="\n"))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of :func:`read_lines` that processes each file once, oldest first."""
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return _extract_lines(reader.text(escape_glob_path(folder), lineSep="\n"))


def column_name(field_name: str, reserved_names: Collection[str]) -> str:
    """Return a catalog-safe column name for a source field.

    Catalogs are case-insensitive and reject most punctuation, so names that are reserved or not plain
    lowercase identifiers are sanitized and given a hash suffix to avoid collisions.
    """
    if (
        re.fullmatch(r"[a-z][a-z0-9_]*", field_name)
        and field_name not in reserved_names
    ):
        return field_name
    sanitized_name = re.sub(r"[^a-z0-9]+", "_", field_name.lower()).strip("_")
    return (
        f"campo_{sanitized_name}_{hashlib.sha256(field_name.encode()).hexdigest()[:8]}"
    )


def collect_columns(names: DataFrame) -> list[Row]:
    """Collect one row per source field name, sorted. Raise rather than truncate if there are more than ``MAX_COLUMNS``."""
    rows = names.limit(MAX_COLUMNS + 1).collect()
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"more than {MAX_COLUMNS} field names, such as {rows[-1][0]!r}: is a file keyed by ids?"
        )
    return sorted(rows)


def _extract_lines(text: DataFrame) -> DataFrame:
    raw_line = F.col("value")
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    return text.filter(raw_line.rlike(r"\S")).select(
        line.alias("line"),
        _decode_file_name(F.col("_metadata.file_name")).alias("source_file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("landed_ts"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _decode_file_name(uri_name: Column) -> Column:
    stored_name = F.url_decode(F.replace(uri_name, F.lit("+"), F.lit("%2B")))
    original_name = F.when(
        stored_name.rlike(_ENCODED_NAME_PATTERN),
        F.try_url_decode(F.regexp_extract(stored_name, _ENCODED_NAME_PATTERN, 1)),
    )
    return F.when(
        uri_name.contains("%") | uri_name.startswith("~"),
        F.coalesce(original_name, stored_name),
    ).otherwise(uri_name)
