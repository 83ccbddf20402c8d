"""Parquet-backed catalog tables with writes that are safe to retry or interrupt.

Spark's built-in overwrite truncates a table before writing and cannot read from the table it is
overwriting, and its append duplicates rows when a job is retried. To avoid this, a new table or
partition is written to a new directory before the catalog is updated to point to it, and an append
is committed once as a named directory. Superseded directories are retained for active readers;
cleaning them up is the storage operator's responsibility.

Each table's definition is also journaled alongside the data, so that a session without a persistent
metastore can discover tables from earlier runs.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import wraps
from typing import TYPE_CHECKING, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.gate import passes_rule
from tillhouse.session import writing_two_folders
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage import catalog
from tillhouse.storage.catalog import TableDefinition, TableSpec, parse_partition_values
from tillhouse.storage.files import escape_glob_path

if TYPE_CHECKING:
    from tillhouse.storage.lakehouse import Lakehouse

logger = logging.getLogger(__name__)

# Name of the batch that all existing batches are rewritten into when column types change.
RETYPED_BATCH = "retyped"


class ConstraintViolationError(ValueError):
    """Raised when a write or a new constraint is rejected. ``violations`` holds the row count per constraint."""

    def __init__(self, table_name: str, violations: Mapping[str, int]):
        super().__init__(
            f"{table_name}: "
            + ", ".join(
                f"{count} rows violate {name}" for name, count in violations.items()
            )
        )
        self.violations = dict(violations)


class SplitResult(NamedTuple):
    """Result of :meth:`Table.replace_keeping`: the kept and excluded row counts, and the excluded rows."""

    kept: int
    left_out: int
    rest: DataFrame


def _with_table_lock(method):
    """Run the method under the table's lock, since concurrent tasks share the quarantine table."""

    @wraps(method)
    def wrapper(table: Table, *args, **kwargs):
        with table.lock:
            return method(table, *args, **kwargs)

    return wrapper


class Table:
    """A Parquet-backed lakehouse table."""

    def __init__(self, lake: Lakehouse, spec: TableSpec):
        self.lake = lake
        self.spec = spec
        self.name = f"{lake.database(spec.layer)}.{spec.name}"
        self.lock = threading.RLock()
        self._spark = lake.spark
        self._versions = f"{lake.root}/{spec.layer}/{spec.name}.versions"
        self._journal = lake.journal(f"tables/{spec.layer}.{spec.name}")
        self._registered: TableDefinition | None = None

    def exists(self) -> bool:
        return self._definition() is not None

    def require(self) -> TableDefinition:
        """Ensure the table is registered in the catalog and return its definition, or raise ``LookupError``."""
        definition = self._definition()
        if definition is None:
            raise LookupError(
                f"table {self.name} does not exist under {self.lake.root}"
            )
        return definition

    def read(self) -> DataFrame:
        """Return the current rows, including those written by a stream or another application."""
        self.require()
        self.refresh()
        return self._spark.table(self.name)

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        self.require()
        return self._spark.readStream.table(self.name)

    def refresh(self) -> None:
        """Invalidate the session's cached file listing so that SQL queries on the table see new files."""
        self._spark.catalog.refreshTable(self.name)

    @property
    def partition_by(self) -> list[str]:
        return self.require().partition_by

    @property
    def progress_folder(self) -> str:
        """Checkpoint location of the stream that writes to this table. Changes after :meth:`reset`."""
        return f"{self.lake.root}/progress/{self.spec.layer}.{self.spec.name}/{self._generation()}"

    @_with_table_lock
    def ensure(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> TableDefinition:
        """Create the table if needed and add any missing columns, which are null for existing rows."""
        columns = _get_column_types(schema)
        definition = self._definition()
        if definition is None:
            return self._define(
                TableDefinition(self._empty_folder(), columns, list(partition_by))
            )
        if definition.partition_by != list(partition_by):
            raise ValueError(
                f"{self.name} is partitioned by {definition.partition_by}, not by {list(partition_by)}"
            )
        type_conflicts = [
            name
            for name, data_type in columns.items()
            if definition.columns.get(name, data_type) != data_type
        ]
        if type_conflicts:
            raise ValueError(f"{self.name} stores {type_conflicts} with other types")
        new_definition = replace(definition, columns=definition.columns | columns)
        return (
            definition if new_definition == definition else self._define(new_definition)
        )

    @_with_table_lock
    def retype(self, column_types: Mapping[str, str]) -> None:
        """Rewrite an unpartitioned table with columns cast to new types. On failure, the table is unchanged."""
        df = self.read().withColumns(
            {
                name: F.col(name).cast(data_type)
                for name, data_type in column_types.items()
            }
        )
        location = self._replacement_folder()
        self._write(df, f"{location}/{RETYPED_BATCH}")
        self._move(location, df.schema, ())

    @_with_table_lock
    def add_constraint(self, name: str, condition: str) -> None:
        """Add a check constraint that rejects an entire write unless the SQL ``condition`` is true for every row.

        Fails if existing rows violate the constraint. Constraints persist across overwrites, resets and sessions.
        """
        definition = self.require()
        if definition.constraints.get(name) != condition:
            if (
                violation_count := self.read()
                .filter(~passes_rule(F.expr(condition)))
                .count()
            ):
                raise ConstraintViolationError(self.name, {name: violation_count})
            self._define(
                replace(
                    definition, constraints=definition.constraints | {name: condition}
                )
            )

    @property
    def constraints(self) -> dict[str, str]:
        definition = self._definition()
        return definition.constraints if definition else {}

    @_with_table_lock
    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Atomically overwrite the table and return the row count. ``df`` may read from this table."""
        location = self._replacement_folder()
        count, _ = self._write(df, location, partition_by)
        self._move(location, df.schema, partition_by)
        logger.info("%s: replaced by %d rows", self.name, count)
        return count

    @_with_table_lock
    def replace_keeping(
        self,
        df: DataFrame,
        condition: Column,
        columns: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> SplitResult:
        """Overwrite the table with ``columns`` of the rows matching ``condition`` and return the excluded rows.

        Both sets are written in a single pass to two directories, one of which becomes the table location.
        """
        version_dir = self._replacement_folder()
        with nullcontext() if partition_by else writing_two_folders(df.sparkSession):
            counts = self._write(
                df.withColumn("kept", passes_rule(condition)),
                version_dir,
                ["kept", *partition_by],
                F.col("kept"),
            )
        kept_dir = f"{version_dir}/kept=true"
        excluded_dir = f"{version_dir}/kept=false"
        for directory in (kept_dir, excluded_dir):
            self.lake.files.make_folder(directory)
        self._move(
            kept_dir,
            StructType([df.schema[name] for name in (*columns, *partition_by)]),
            partition_by,
        )
        return SplitResult(
            *counts,
            self._spark.read.schema(df.schema).parquet(escape_glob_path(excluded_dir)),
        )

    @_with_table_lock
    def replace_where(
        self, df: DataFrame, partition_filter: Column, partition_by: Sequence[str]
    ) -> int:
        """Overwrite only the partitions matching ``partition_filter``, a predicate on the partition columns.

        Rows outside those partitions are ignored, and a matching partition that receives no rows is dropped.
        ``df`` may read from this table. On failure, the table is unchanged.
        """
        definition = self.ensure(df.schema, partition_by)
        version_dir = self._replacement_folder()
        count, _ = self._write(
            _align_to_schema(df, definition).filter(partition_filter),
            version_dir,
            partition_by,
        )
        retained_paths = (
            self._partition_list(definition)
            .filter(~passes_rule(partition_filter))
            .select("_path")
            .collect()
        )
        retained_partitions = {
            path: definition.partitions[path] for (path,) in retained_paths
        }
        self._define(
            replace(
                definition,
                partitions=retained_partitions
                | self._partitions_in(version_dir, partition_by),
            )
        )
        return count

    @_with_table_lock
    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Atomically append rows, adding any new columns to the schema, and return the appended row count.

        Each affected partition is rewritten to a new directory with both its existing and new rows.
        """
        definition = self.ensure(df.schema, partition_by)
        if not partition_by:
            return self._add_batch(df, definition, f"rows-{uuid4().hex}")
        version_dir = self._replacement_folder()
        count, _ = self._write(
            _align_to_schema(df, definition), version_dir, partition_by
        )
        affected_partitions = self._partitions_in(version_dir, partition_by)
        if existing_paths := [
            path for path in affected_partitions if path in definition.partitions
        ]:
            partition_key = F.array(
                *[F.col(name).cast("string") for name in partition_by]
            )
            values = [
                F.lit(list(parse_partition_values(path).values())).cast("array<string>")
                for path in existing_paths
            ]
            self.read().filter(partition_key.isin(values)).write.mode(
                "append"
            ).partitionBy(*partition_by).parquet(version_dir)
        self._define(
            replace(definition, partitions=definition.partitions | affected_partitions)
        )
        return count

    @_with_table_lock
    def append_once(self, df: DataFrame, batch_name: str) -> bool:
        """Atomically append a named batch to an unpartitioned table. Return ``False`` if the batch already exists."""
        definition = self.ensure(df.schema)
        if self.lake.files.exists(f"{definition.location}/{batch_name}"):
            return False
        self._add_batch(df, definition, batch_name)
        return True

    def has_batch(self, batch_name: str) -> bool:
        """Return whether :meth:`append_once` has committed the named batch since the last reset."""
        definition = self._definition()
        return definition is not None and self.lake.files.exists(
            f"{definition.location}/{batch_name}"
        )

    def appends(self) -> int:
        """Count the batches :meth:`append` has added to an unpartitioned table since its last overwrite."""
        return len(self.lake.files.paths(self.require().location, "rows-*"))

    def superseded_folders(self) -> list[str]:
        """List directories of older versions and failed writes. Newer ones may be in progress and are skipped."""
        definition = self.require()
        locations = (definition.location, *definition.partitions.values())
        active_versions = {
            location.removeprefix(f"{self._versions}/").split("/")[0]
            for location in locations
        }
        unused_versions = (
            set(self.lake.files.paths(self._versions, "*")) - active_versions
        )
        return [
            f"{self._versions}/{name}"
            for name in sorted(unused_versions)
            if name < max(active_versions)
        ]

    @_with_table_lock
    def reset(self) -> None:
        """Truncate the table and reset its streaming checkpoint in a single commit."""
        definition = self.require()
        self._define(
            replace(
                definition,
                location=self._empty_folder(),
                partitions={},
                generation=definition.generation + 1,
            )
        )

    def _write(
        self,
        df: DataFrame,
        location: str,
        partition_by: Sequence[str] = (),
        is_kept: Column | None = None,
    ) -> tuple[int, int]:
        """Write to a directory not yet visible to readers, validating constraints in the same pass.

        ``is_kept`` marks the rows destined for the table (all by default). Returns the kept and excluded row counts.
        """
        is_kept, constraints, observation = (
            F.lit(True) if is_kept is None else is_kept,
            self.constraints,
            Observation(),
        )
        predicates = [
            is_kept,
            ~is_kept,
            *(
                is_kept & ~passes_rule(F.expr(condition))
                for condition in constraints.values()
            ),
        ]
        observed_df = df.observe(
            observation, F.array(*map(F.count_if, predicates)).alias("counts")
        )
        observed_df.write.partitionBy(*partition_by).parquet(location)
        kept_count, excluded_count, *violations = observation.get["counts"]
        if any(violations):
            raise ConstraintViolationError(
                self.name,
                {name: count for name, count in zip(constraints, violations) if count},
            )
        return kept_count, excluded_count

    def _add_batch(
        self, df: DataFrame, definition: TableDefinition, batch_name: str
    ) -> int:
        staging_dir = f"{definition.location}/_{uuid4().hex}"
        count, _ = self._write(_align_to_schema(df, definition), staging_dir)
        self.lake.files.publish(staging_dir, f"{definition.location}/{batch_name}")
        self.refresh()
        return count

    def _move(
        self, location: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        """Point the table at an already written directory, replacing all of its contents."""
        partitions = self._partitions_in(location, partition_by)
        definition = TableDefinition(
            location,
            _get_column_types(schema),
            list(partition_by),
            self._generation(),
            partitions,
        )
        self._define(replace(definition, constraints=self.constraints))

    def _partitions_in(
        self, location: str, partition_by: Sequence[str]
    ) -> dict[str, str]:
        pattern = "/".join(f"{name}=*" for name in partition_by)
        return dict.fromkeys(
            self.lake.files.paths(location, pattern) if partition_by else [], location
        )

    def _partition_list(self, definition: TableDefinition) -> DataFrame:
        """Return each partition's ``_path`` and typed values without reading any data files."""
        partition_rows = [
            (path, *parse_partition_values(path).values())
            for path in definition.partitions
        ]
        schema = ", ".join(
            f"{name} string" for name in ("_path", *definition.partition_by)
        )
        typed_columns = {
            name: F.col(name).cast(definition.columns[name])
            for name in definition.partition_by
        }
        return create_local_dataframe(self._spark, partition_rows, schema).withColumns(
            typed_columns
        )

    @_with_table_lock
    def _definition(self) -> TableDefinition | None:
        """Load the latest journaled definition and sync the catalog to it, whichever application wrote it."""
        record = self._journal.latest()
        if record is None:
            return None
        if record.pop("insertions", None) is not None:
            # Legacy record from version 0.1, which stored all partitions under the table location.
            record["partitions"] = self._partitions_in(
                record["location"], record["partition_by"]
            )
        definition = TableDefinition(**record)
        if definition != self._registered:
            self._register(definition)
        return definition

    def _define(self, definition: TableDefinition) -> TableDefinition:
        """Update the catalog, then the journal. On failure, roll the catalog back to the journaled definition."""
        try:
            self._register(definition)
            self._journal.append(asdict(definition))
        except BaseException:
            self._definition()
            raise
        return definition

    def _register(self, definition: TableDefinition) -> None:
        self.lake.create_layer(self.spec.layer)
        # Clear the cached definition first, since a failure may leave the catalog entry partially updated.
        previous_definition, self._registered = self._registered, None
        catalog.register(
            self._spark, self.name, self.spec, definition, previous_definition
        )
        self._registered = definition

    def _generation(self) -> int:
        definition = self._definition()
        return definition.generation if definition else 0

    def _new_folder(self) -> str:
        return (
            f"{self._versions}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid4().hex[:8]}"
        )

    def _replacement_folder(self) -> str:
        if self.spec.managed:
            raise ValueError(f"{self.name} is managed: append to it or reset it")
        return self._new_folder()

    def _empty_folder(self) -> str:
        version_dir = self._new_folder()
        self.lake.files.make_folder(version_dir)
        return version_dir


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _align_to_schema(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Select the table's columns in catalog order, filling missing columns with nulls."""
    input_columns = set(df.columns)
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in definition.columns.items()
        if name not in input_columns
    }
    return df.withColumns(missing_columns).select(*definition.column_order)
