"""Builders for small synthetic test feeds. Rows are valid unless a test overrides a field."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.plans.sales import FIELDS
from tillhouse.sources.archive import SCHEMAS
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage.catalog import TableSpec
from tillhouse.storage.lakehouse import Lakehouse

TODAY = date(2026, 6, 30)


def june(day: int, minute: float = 0) -> datetime:
    """Return the UTC timestamp `minute` minutes after midnight on the given day of June 2026."""
    return datetime(2026, 6, day, tzinfo=UTC) + timedelta(minutes=minute)


def make_sale(order_key: str | None, **fields) -> dict:
    defaults = (order_key, "2026-06-01", "7", "101", "Mouse", "2", "10.00", "Sul")
    return (
        dict(zip(FIELDS, defaults), ingest_ts=june(1), source_file="a.csv", file_size=1)
        | fields
    )


def weather_report(day: str = "2026-06-01", **fields) -> dict:
    measurements = {"temp_media": 20.0, "chuva_mm": 0.0, "umidade_pct": 50}
    return {
        "data": day,
        "regiao": "Sul",
        **measurements,
        "ingest_ts": june(1),
        "source_file": "a.json",
    } | fields


def make_stock_movement(minute: float, **fields) -> dict:
    event = {"produto_id": 1, "regiao": "Sul", "quantidade": 1, "tipo": "entrada"}
    return (
        event
        | {
            "event_time": june(1, minute).isoformat(),
            "ingest_ts": june(1),
            "source_file": "a.json",
        }
        | fields
    )


def make_log_record(
    offset: int,
    event_id: str,
    minute: float = 0,
    kind: str = "venda",
    units: int = 1,
    **fields,
) -> dict:
    payload = {
        "evento_id": event_id,
        "timestamp": june(1, minute).isoformat(),
        "loja_id": "L1",
        "produto_id": 1,
    }
    value = json.dumps(
        payload | {"quantidade": units, "tipo_evento": kind} | fields
    ).encode()
    return {
        "kafka_offset": offset,
        "kafka_partition": 0,
        "kafka_ts": june(2, offset),
        "kafka_value": value,
    }


def make_feed_df(
    spark: SparkSession, feed_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame from the rows using the feed's schema. Missing fields are null."""
    schema = StructType.fromDDL(SCHEMAS[feed_name])
    return create_local_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def append_to_stream(
    lake: Lakehouse, feed_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Append the rows to the feed's landing table and return a streaming DataFrame that reads it."""
    source = lake.table(TableSpec("landing", feed_name, "The input of a test"))
    source.append(make_feed_df(lake.spark, feed_name, rows))
    return source.read_stream()


def land_file(lake: Lakehouse, feed_name: str, file_name: str, text: str) -> str:
    """Atomically write a file to the feed's landing folder and return the folder path."""
    folder = lake.landing_folder(feed_name)
    temp_file = local_path(folder) / ".draft"
    temp_file.write_bytes(text.encode())
    temp_file.rename(temp_file.with_name(file_name))
    return folder


def sales_csv(*sales: dict) -> str:
    return "\n".join(
        [
            ",".join(FIELDS),
            *(",".join(row[name] or "" for name in FIELDS) for row in sales),
        ]
    )


def json_lines(*rows: dict) -> str:
    return "\n".join(json.dumps(row, default=str) for row in rows)


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def drop_last_checkpoint_commit(lake: Lakehouse, spec: TableSpec) -> None:
    """Delete the latest checkpoint commit to simulate a failure between writing a micro-batch and committing it."""
    commits_dir = local_path(lake.table(spec).progress_folder) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
