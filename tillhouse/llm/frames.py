"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.files import escape_glob_path
from tillhouse.storage.scratch import materialize, staged

BROADCAST_THRESHOLD_BYTES = 32 << 20
DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, version: bigint>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob_path(base_dir)}/{table_name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and release its upstream shuffle files.

    Also use this before joining an aggregate on its grouping key: Spark can't split skewed keys if the two are fused.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame like :func:`stored`, but only for the duration of the ``with`` block."""
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            materialized = stack.enter_context(staged(rows.sparkSession, rows))
        yield materialized


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. Only the thread that enabled it disables it, restoring the session config."""
    with _conf_lock:
        was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            with _conf_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame is within the size threshold; larger ones use a shuffle join."""
    total_bytes = rows.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(rows) if total_bytes <= BROADCAST_THRESHOLD_BYTES else rows


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so their names can't collide with the added ``temp_columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()],
    )


def unpack_columns(rows: DataFrame, **updates: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_columns`, adding or replacing those named in ``updates``."""
    row = F.col("row")
    for name, column in updates.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def unpack_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Apply :func:`unpack_columns` with a new ``text``, recomputing ``n_chars`` (if present) where the text changed."""
    rows = rows.select("row", text.alias("text"))
    updates = {"text": F.col("text")}
    if "n_chars" in rows.schema["row"].dataType.names:
        length = F.length("text").cast(rows.schema["row"].dataType["n_chars"].dataType)
        updates["n_chars"] = F.when(
            F.col("text").eqNullSafe(F.col("row.text")), F.col("row.n_chars")
        ).otherwise(length)
    return unpack_columns(rows, **updates)


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """Return a hash of all columns that is independent of row order and partitioning."""
    columns = []
    for name, dtype in rows.dtypes:
        column = F.col(f"`{name.replace('`', '``')}`")
        columns.append(
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )
    return F.xxhash64(F.lit(seed), *columns)


def document_key() -> Column:
    """Return a composite key that identifies documents even when ``doc_id`` is null or duplicated.

    Keys sort by id with nulls last. Only rows with the same id and the same text share a key.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key as ``doc`` and its UTF-8 bytes as ``text``."""
    return docs.select(document_key().alias("doc"), text_bytes().alias("text"))
