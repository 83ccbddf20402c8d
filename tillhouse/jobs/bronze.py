"""Ingest landing files and message log records into bronze exactly once, without cleaning.

Loaders process the available data and return, or keep running when given a trigger interval in ``every``.
File rows store their load time in ``carga_ts`` and the file's arrival time in ``ingest_ts``, which orders
record versions regardless of batching. Arrival time comes from ``arrivals`` (``file_name``, ``landed_ts``)
and defaults to the file's modification time.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import to_instant
from tillhouse.functions.records import get_json_field
from tillhouse.jobs import tables
from tillhouse.plans import decoding, sales
from tillhouse.sources import broker, delimited, json_lines
from tillhouse.sources.landing import (
    collect_columns,
    column_name,
    read_lines,
    stream_lines,
)
from tillhouse.storage.files import Journal
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.tables import Table
from tillhouse.streaming.sinks import append_stream, cached, for_each_batch

logger = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("ingest_ts", "source_file", "carga_ts")

_LINEAGE_SCHEMA = "ingest_ts timestamp_ltz, source_file string, carga_ts timestamp_ltz"
_SALES_LINEAGE_SCHEMA = f"{_LINEAGE_SCHEMA}, file_size bigint"
_HEADER_LOG_SCHEMA = "source_file string, coluna string, carga int"
_STOCK_LINEAGE_SCHEMA = f"event_time string, event_ts timestamp_ltz, {_LINEAGE_SCHEMA}"
_RESERVED_COLUMNS = (
    *LINEAGE_COLUMNS,
    "landed_ts",
    "file_size",
    "event_time",
    "event_ts",
)


def ensure_sales_columns(lake: Lakehouse, names: Sequence[str] = sales.FIELDS) -> None:
    """Ensure bronze sales has the columns required downstream, even if no source file has included them yet."""
    columns_ddl = "".join(f"{name} string, " for name in names)
    lake.table(tables.RAW_SALES).ensure(
        StructType.fromDDL(columns_ddl + _SALES_LINEAGE_SCHEMA)
    )


def load_sales(
    lake: Lakehouse,
    folder: str,
    arrivals: DataFrame | None = None,
    every: timedelta | None = None,
    load_number: int | None = None,
) -> StreamingQuery:
    """Load sales CSV files as strings, evolving the schema with a column for each new header name.

    If ``load_number`` is given, also log each file's header under that number for :func:`sales_column_history`.
    """
    table = lake.table(tables.RAW_SALES)
    header_log = lake.table(tables.SALES_HEADERS)
    ensure_sales_columns(lake, names=())
    if load_number is not None:
        header_log.ensure(StructType.fromDDL(_HEADER_LOG_SCHEMA))

    def load_batch(lines_df: DataFrame, batch_id: str) -> None:
        with cached(delimited.parse_file_headers(lines_df)) as headers_df:
            header_names_df = delimited.explode_header_names(headers_df)
            header_names = [
                name
                for (name,) in collect_columns(
                    header_names_df.select("coluna").distinct()
                )
            ]
            if load_number is not None:
                header_log.append_once(
                    header_names_df.withColumn("carga", F.lit(load_number)), batch_id
                )
            parsed_df = delimited.parse_rows_by_header(
                lines_df,
                headers_df,
                {name: column_name(name, _RESERVED_COLUMNS) for name in header_names},
            )
            table.append_once(_stamped(parsed_df, arrivals), batch_id)

    return for_each_batch(stream_lines(lake.spark, folder), table, load_batch, every)


def reload_sales(
    lake: Lakehouse, folder: str, arrivals: DataFrame | None = None
) -> None:
    """Recover from a lost checkpoint by truncating bronze sales and reloading the entire folder.

    Downstream tables that stream from bronze sales are also reset. Imported history is removed
    as well and can be imported again.
    """
    for table in map(lake.table, (*tables.RAW_SALES_DOWNSTREAM, tables.RAW_SALES)):
        if table.exists():
            table.reset()
    load_sales(lake, folder, arrivals)


def sales_column_history(lake: Lakehouse) -> DataFrame:
    """Return the first load number, file count and bronze non-null and null counts for each logged header name."""
    header_stats_df = (
        lake.read(tables.SALES_HEADERS)
        .groupBy("coluna")
        .agg(F.min("carga").alias("primeira_carga"), F.count("*").alias("arquivos"))
    )
    header_names = [
        name for (name,) in collect_columns(header_stats_df.select("coluna"))
    ]
    non_null_counts = F.map_from_arrays(
        F.array(*map(F.lit, header_names)).cast("array<string>"),
        F.array(
            *[F.count(column_name(name, _RESERVED_COLUMNS)) for name in header_names]
        ).cast("array<bigint>"),
    )
    counts_df = lake.read(tables.RAW_SALES).agg(
        non_null_counts.alias("filled"), F.count("*").alias("rows")
    )
    column_counts_df = counts_df.select(
        F.explode("filled").alias("coluna", "preenchidas"), "rows"
    )
    return (
        header_stats_df.join(column_counts_df, "coluna")
        .withColumn("nulas", F.col("rows") - F.col("preenchidas"))
        .drop("rows")
    )


def load_weather(
    lake: Lakehouse,
    folder: str,
    arrivals: DataFrame | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load weather JSON Lines files, using declared types for known measures and inferred types for other fields."""
    table = lake.table(tables.RAW_WEATHER)
    return load_json(
        table,
        folder,
        decoding.WEATHER_REPORT_SCHEMA,
        widen=False,
        arrivals=arrivals,
        every=every,
    )


def load_json(
    table: Table,
    folder: str,
    declared_types: Mapping[str, str],
    widen: bool = True,
    arrivals: DataFrame | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load JSON Lines files into the ``declared_types`` columns, adding a typed column for any other non-null field.

    With ``widen``, numeric columns are widened as needed (int, bigint, double), which rewrites existing rows.
    A non-numeric value widens an inferred column to string, but becomes null in a declared numeric column.
    Without it, column types are fixed, so new numeric columns use double and incompatible values become null.
    """
    stored_types = table.require().columns if table.exists() else {}
    columns_ddl = "".join(
        f"{name} {stored_types.get(name, dtype)}, "
        for name, dtype in declared_types.items()
    )
    table.ensure(StructType.fromDDL(columns_ddl + _LINEAGE_SCHEMA))

    def resolve_type(current_type: str | None, inferred_type: str) -> str:
        if not widen:
            return current_type or max(
                inferred_type, "double", key=json_lines.TYPE_WIDENING_ORDER.index
            )
        return max(
            current_type or inferred_type,
            inferred_type,
            key=json_lines.TYPE_WIDENING_ORDER.index,
        )

    def load_batch(lines_df: DataFrame, batch_id: str) -> None:
        with cached(
            json_lines.parse_map_records(
                lines_df.select("line", "source_file", "landed_ts")
            )
        ) as records_df:
            numeric_fields = [
                name for name, dtype in declared_types.items() if dtype != "string"
            ]
            inferred_types = {
                name: dtype
                for name, dtype in json_lines.infer_field_types(
                    records_df, numeric_fields
                ).items()
                if dtype
            }
            column_mapping = {
                name: column_name(name, _RESERVED_COLUMNS) for name in inferred_types
            }
            current_types = table.require().columns
            target_types = {
                column: resolve_type(current_types.get(column), inferred_types[name])
                for name, column in column_mapping.items()
            }
            _record_field_names(
                table,
                {
                    column: name
                    for name, column in column_mapping.items()
                    if column != name
                },
            )
            if widened_types := {
                column: dtype
                for column, dtype in target_types.items()
                if current_types.get(column, dtype) != dtype
            }:
                table.retype(widened_types)
            record = F.col("record")
            fields = [
                get_json_field(record[name], target_types[column]).alias(column)
                for name, column in column_mapping.items()
            ]
            table.append_once(
                _stamped(
                    records_df.select(*fields, "source_file", "landed_ts"), arrivals
                ),
                batch_id,
            )

    return for_each_batch(
        stream_lines(table.lake.spark, folder), table, load_batch, every
    )


def get_source_field_names(table: Table) -> dict[str, str]:
    """Map each column renamed by :func:`load_json` to its original source field name."""
    return _field_name_journal(table).latest() or {}


def load_vendor_reports(
    lake: Lakehouse,
    folder: str,
    arrivals: DataFrame | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load headerless vendor CSV files with their declared schema."""
    table = lake.table(tables.RAW_VENDOR_REPORTS)
    reports_df = _stamped(
        decoding.parse_vendor_reports(stream_lines(lake.spark, folder)), arrivals
    )
    table.ensure(reports_df.schema)
    # Append by batch ID, because Spark's file sink would hide any imported history in the table.
    return for_each_batch(reports_df, table, table.append_once, every)


def load_stock_lines(
    lake: Lakehouse, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Load stock JSON Lines files with any schema as strings, adding a column for each new field."""
    table = lake.table(tables.STOCK_LINES)
    columns_ddl = "".join(
        f"{name} string, "
        for name in decoding.STOCK_EVENT_SCHEMA
        if name != "timestamp"
    )
    table.ensure(StructType.fromDDL(columns_ddl + _STOCK_LINEAGE_SCHEMA))

    def load_batch(lines_df: DataFrame, batch_id: str) -> None:
        with cached(
            json_lines.parse_map_records(
                lines_df.select("line", "source_file", "landed_ts")
            )
        ) as records_df:
            column_mapping = {
                name: column_name(name, _RESERVED_COLUMNS)
                for name in json_lines.infer_field_types(records_df)
            }
            column_mapping["timestamp"] = "event_time"
            fields = [
                get_json_field(F.col("record")[name]).alias(column)
                for name, column in column_mapping.items()
            ]
            events_df = records_df.select(*fields, "source_file", "landed_ts")
            table.append_once(
                _stamped(
                    events_df.withColumn("event_ts", to_instant(F.col("event_time")))
                ),
                batch_id,
            )

    query = for_each_batch(stream_lines(lake.spark, folder), table, load_batch, every)
    logger.info("%s: %d rows", table.name, table.read().count())
    return query


def infer_stock_schema(lake: Lakehouse, folder: str) -> int:
    """Profile every line of every stock file and store the merged schema for :func:`load_typed_stock`."""
    return lake.table(tables.STOCK_FIELDS).replace(
        json_lines.profile_fields(read_lines(lake.spark, folder))
    )


def load_typed_stock(
    lake: Lakehouse,
    folder: str,
    arrivals: DataFrame | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load stock JSON Lines files with typed fields, independently of :func:`load_stock_lines`.

    Declared types take precedence, so an invalid value such as 'n/d' cannot widen a column to string. Additional
    fields whose names need no sanitizing come from the schema stored by :func:`infer_stock_schema`, if any.
    """
    field_types = dict(decoding.STOCK_EVENT_SCHEMA)
    schema_table = lake.table(tables.STOCK_FIELDS)
    for name, dtype in (
        collect_columns(schema_table.read().select("campo", "tipo"))
        if schema_table.exists()
        else []
    ):
        if column_name(name, (*_RESERVED_COLUMNS, "evento_ts")) == name:
            field_types.setdefault(
                name, "string" if dtype in ("array", "struct") else dtype
            )
    events_df = decoding.parse_stock_events(
        stream_lines(lake.spark, folder), field_types
    )
    return append_stream(
        _stamped(events_df, arrivals), lake.table(tables.TYPED_STOCK), every
    )


def load_log(
    lake: Lakehouse, log: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Decode a stream of log records into bronze. Malformed payloads produce nulls without failing the job."""
    return append_stream(
        _with_ingest_ts(decoding.parse_store_events(log)),
        lake.table(tables.LOG_RECORDS),
        every,
    )


def load_log_tail(
    lake: Lakehouse, log: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Load the short legacy payloads from a stream that skips the log's backlog.

    Pass a subscription that starts at 'latest', or the result of :func:`skip_backlog` for an archived log.
    """
    return append_stream(
        _with_ingest_ts(decoding.parse_legacy_store_events(log)),
        lake.table(tables.LOG_TAIL),
        every,
    )


def skip_backlog(
    lake: Lakehouse, log: DataFrame, snapshot_df: DataFrame, now: datetime
) -> DataFrame:
    """Filter out the records already in ``snapshot_df`` at the first run. Restarts reuse the saved offsets."""
    offsets_table = lake.table(tables.LOG_TAIL_START)
    if not offsets_table.exists():
        offsets_table.replace(broker.get_backlog_end_offsets(snapshot_df, now))
    return broker.filter_after_backlog(log, offsets_table.read())


def _field_name_journal(table: Table) -> Journal:
    return table.lake.journal(f"fields/{table.spec.layer}.{table.spec.name}")


def _record_field_names(table: Table, names: Mapping[str, str]) -> None:
    if (
        names
        and not names.items()
        <= (existing_names := get_source_field_names(table)).items()
    ):
        _field_name_journal(table).append(existing_names | names)


def _with_ingest_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("ingest_ts", F.current_timestamp())


def _stamped(df: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    source_columns = [name for name in df.columns if name != "landed_ts"]
    arrival_ts = F.col("landed_ts")
    if arrivals is not None:
        arrival_times_df = arrivals.select(
            F.col("file_name").alias("source_file"),
            F.col("landed_ts").alias("ingest_ts"),
        )
        df, arrival_ts = df.join(arrival_times_df, "source_file", "left"), F.coalesce(
            "ingest_ts", "landed_ts"
        )
    return df.select(
        *source_columns,
        arrival_ts.alias("ingest_ts"),
        F.current_timestamp().alias("carga_ts"),
    )
