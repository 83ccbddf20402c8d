"""Catalog DDL for creating tables, adding columns, and updating table and partition locations."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name and description. The layer is also stored as the table property ``quality``.

    Dropping a ``managed`` table also deletes its data files, so managed tables
    can be appended to and reset, but never replaced.
    """

    layer: str
    name: str
    comment: str
    managed: bool = False


@dataclass(frozen=True)
class TableDefinition:
    """A table's storage location, schema and partitioning.

    ``partitions`` maps each partition path, such as ``data=2026-06-01``, to its base folder.
    ``constraints`` are named SQL conditions that every row satisfies, and ``generation`` counts table resets.
    """

    location: str
    columns: dict[str, str]
    partition_by: list[str]
    generation: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    constraints: dict[str, str] = field(default_factory=dict)

    @property
    def column_order(self) -> list[str]:
        """Column names in catalog order, with partition columns last."""
        return [
            name for name in self.columns if name not in self.partition_by
        ] + self.partition_by

    @property
    def fingerprint(self) -> str:
        """Layout hash, stored on a fully registered partitioned table so that other sessions can verify its catalog entry."""
        layout = [self.location, self.columns, self.column_order, self.partitions]
        return hashlib.sha256(json.dumps(layout, sort_keys=True).encode()).hexdigest()


def quote_sql_string(value: str | None) -> str:
    """Return the value as an escaped SQL string literal, or ``NULL`` for None."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse a Hive-style partition path into string values by column; null partition values become None."""
    key_value_pairs = (segment.split("=", 1) for segment in path.split("/"))
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in key_value_pairs
    }


def create_database(
    spark: SparkSession, name: str, comment: str, location: str
) -> None:
    """Create the database if it does not exist; raise if it exists at a different location."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} COMMENT {quote_sql_string(comment)} LOCATION {quote_sql_string(location)}"
    )
    actual_location = unquote(spark.catalog.getDatabase(name).locationUri)
    if actual_location != location:
        raise ValueError(
            f"database {name} lies in {actual_location}, not in {location}; choose another namespace"
        )


def describe(spark: SparkSession, name: str) -> dict[str, Any]:
    """Return a table's catalog metadata, including ``type``, ``location``, ``comment`` and ``table_properties``."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def register(
    spark: SparkSession,
    name: str,
    spec: TableSpec,
    definition: TableDefinition,
    known: TableDefinition | None,
) -> None:
    """Sync a table's catalog entry with ``definition``; ``known`` is the currently registered definition, if available.

    The table is altered in place where possible. Otherwise a replacement is created under a temporary
    name and renamed once all its partitions are registered, so that readers never see an empty table.
    """
    if not spark.catalog.tableExists(name):
        _create_table(spark, name, spec, definition)
        return
    if known is None:
        metadata = describe(spark, name)
        if not definition.partition_by:
            known = TableDefinition(
                metadata["location"],
                dict(spark.table(name).dtypes),
                metadata.get("partition_columns", []),
            )
        elif metadata["table_properties"].get("layout") == definition.fingerprint:
            return
    if known is None or not _try_alter_table(spark, name, known, definition):
        if describe(spark, name)["type"] != "EXTERNAL":
            raise ValueError(
                f"{name} has other columns than {definition.columns}, and dropping it would lose data"
            )
        staging_table = f"{name}_{uuid4().hex[:8]}"
        _create_table(spark, staging_table, spec, definition)
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def _create_table(
    spark: SparkSession, name: str, spec: TableSpec, definition: TableDefinition
) -> None:
    partition_by = ", ".join(definition.partition_by)
    layout_clause = (
        f"PARTITIONED BY ({partition_by})"
        if partition_by
        else "OPTIONS (recursiveFileLookup 'true')"
    )
    location_clause = f"LOCATION {quote_sql_string(definition.location)}"
    spark.sql(
        f"CREATE TABLE {name} ({_columns_to_ddl(definition.columns)}) USING parquet {layout_clause} {'' if spec.managed else location_clause} "
        f"COMMENT {quote_sql_string(spec.comment)} TBLPROPERTIES (quality = {quote_sql_string(spec.layer)})"
    )
    if spec.managed:
        # Specifying LOCATION in CREATE TABLE would make the table external.
        spark.sql(f"ALTER TABLE {name} SET {location_clause}")
    _repoint(spark, name, {}, definition)


def _try_alter_table(
    spark: SparkSession, name: str, known: TableDefinition, definition: TableDefinition
) -> bool:
    """Add missing columns and update table or partition locations in place. Return False if other changes are needed."""
    location_changed = known.location != definition.location
    added_columns = {
        column: data_type
        for column, data_type in definition.columns.items()
        if column not in known.columns
    }
    altered_definition = replace(known, columns=known.columns | added_columns)
    schemas = [
        (table_def.columns, table_def.column_order, table_def.partition_by)
        for table_def in (altered_definition, definition)
    ]
    if schemas[0] != schemas[1] or (location_changed and definition.partition_by):
        return False
    if added_columns:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_to_ddl(added_columns)})")
    if location_changed:
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION {quote_sql_string(definition.location)}"
        )
    _repoint(spark, name, known.partitions, definition)
    return True


def _repoint(
    spark: SparkSession, name: str, old: Mapping[str, str], definition: TableDefinition
) -> None:
    """Add, relocate and drop partitions in the catalog. The table is external, so data files are unaffected."""
    new = definition.partitions
    if not definition.partition_by:
        return

    def partition_clause(path: str) -> str:
        return f"PARTITION ({', '.join(f'{key} = {quote_sql_string(value)}' for key, value in parse_partition_values(path).items())})"

    def location_clause(path: str) -> str:
        return f"LOCATION {quote_sql_string(f'{new[path]}/{path}')}"

    if old:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES (layout = 'changing')")
    if add_clauses := [
        f"{partition_clause(path)} {location_clause(path)}"
        for path in new
        if path not in old
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    for path in (path for path in new if old.get(path, new[path]) != new[path]):
        spark.sql(
            f"ALTER TABLE {name} {partition_clause(path)} SET {location_clause(path)}"
        )
    if drop_clauses := [partition_clause(path) for path in old if path not in new]:
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(drop_clauses)}")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES (layout = '{definition.fingerprint}')"
    )


def _columns_to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
