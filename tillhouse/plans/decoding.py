"""Parsers that turn fixed-schema file lines and Kafka records into bronze rows. All support batch and streaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import to_day, to_instant, to_integer, to_number
from tillhouse.functions.text import case_when
from tillhouse.operators.gate import passes_all_rules
from tillhouse.sources.delimited import parse_rows_by_position
from tillhouse.sources.json_lines import parse_struct_records

KAFKA_POSITION_COLUMNS = ("kafka_ts", "kafka_partition", "kafka_offset")

# JSON field names and types for each record type.
WEATHER_REPORT_SCHEMA = {
    "data": "string",
    "regiao": "string",
    "temp_media": "double",
    "chuva_mm": "double",
    "umidade_pct": "bigint",
}
STOCK_EVENT_SCHEMA = {
    "evento_id": "string",
    "timestamp": "string",
    "loja_id": "string",
    "produto_id": "bigint",
    "regiao": "string",
    "quantidade": "bigint",
    "tipo": "string",
    "tipo_evento": "string",
}
STORE_EVENT_SCHEMA = {
    "evento_id": "string",
    "timestamp": "string",
    "loja_id": "string",
    "produto_id": "bigint",
    "quantidade": "int",
    "tipo_evento": "string",
}
LEGACY_STORE_EVENT_SCHEMA = {
    "produto": "string",
    "quantidade": "int",
    "timestamp": "string",
}


def parse_vendor_reports(lines_df: DataFrame) -> DataFrame:
    """Parse each headerless CSV line into a typed report; a malformed field becomes null without affecting the rest.

    The files don't include a report's main product and units, so these are null.
    """
    return parse_rows_by_position(
        lines_df, ("vendor_id", "data", "regiao", "receita")
    ).withColumns(
        {
            "vendor_id": to_integer(F.col("vendor_id")),
            "data": to_day(F.col("data")),
            "receita": to_number(F.col("receita")),
            "produto_id": F.lit(None).cast("bigint"),
            "quantidade": F.lit(None).cast("int"),
        }
    )


def parse_stock_events(
    lines_df: DataFrame, schema: Mapping[str, str] = STOCK_EVENT_SCHEMA
) -> DataFrame:
    """Parse each line into a typed regional movement or store event, with the event time in ``evento_ts``."""
    return _with_event_time(
        parse_struct_records(lines_df, schema).select(
            "record.*", "source_file", "landed_ts"
        )
    )


def parse_store_events(kafka_df: DataFrame) -> DataFrame:
    """Parse each record into a typed event with its Kafka position; a malformed payload yields nulls."""
    return _with_event_time(
        _parse_payloads(kafka_df, STORE_EVENT_SCHEMA).select(
            "record.*", *KAFKA_POSITION_COLUMNS
        )
    )


def parse_legacy_store_events(kafka_df: DataFrame) -> DataFrame:
    """Parse each Kafka record with the legacy schema, which identifies products by name."""
    parsed_df = _parse_payloads(kafka_df, LEGACY_STORE_EVENT_SCHEMA).select(
        "kafka_partition", "kafka_offset", "record.*"
    )
    return parsed_df.withColumnRenamed("timestamp", "event_time")


def parse_and_validate_store_events(kafka_df: DataFrame) -> DataFrame:
    """Parse like :func:`parse_store_events`, adding the raw bytes and a rejection reason in ``motivo`` (null if valid)."""
    parsed_df = _with_event_time(
        _parse_payloads(kafka_df, STORE_EVENT_SCHEMA).select(
            "record.*", *KAFKA_POSITION_COLUMNS, "kafka_value", "record"
        )
    )
    has_required_fields = passes_all_rules(
        F.col(name).isNotNull() for name in STORE_EVENT_SCHEMA if name != "timestamp"
    )
    violations = [
        (F.col("tamanho") == 0, "vazio"),
        (F.col("record").isNull(), "json_invalido"),
        (F.col("evento_ts").isNull(), "sem_horario"),
        (~has_required_fields, "campo_ausente"),
    ]
    with_size_df = parsed_df.withColumn(
        "tamanho", F.coalesce(F.length("kafka_value"), F.lit(0)).cast("bigint")
    )
    return with_size_df.withColumn("motivo", case_when(violations, None)).drop("record")


def _parse_payloads(kafka_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    return parse_struct_records(
        kafka_df.withColumn(
            "line", F.try_validate_utf8(F.col("kafka_value").cast("string"))
        ),
        schema,
    )


def _with_event_time(events_df: DataFrame) -> DataFrame:
    return events_df.withColumnRenamed("timestamp", "event_time").withColumn(
        "evento_ts", to_instant(F.col("event_time"))
    )
