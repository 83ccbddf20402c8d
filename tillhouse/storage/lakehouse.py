"""Lakehouse layers: catalog databases and their folders under a common root."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import apply_defaults
from tillhouse.storage.catalog import TableSpec, create_database
from tillhouse.storage.files import Files, Journal, escape_glob_path
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.tables import Table

LAYERS = {
    "landing": "Files as their senders delivered them",
    "bronze": "Every delivered row, uncleaned, with its lineage",
    "silver": "Typed, deduplicated and validated rows, and the quarantine",
    "gold": "Facts, dimensions, KPIs and forecasts",
}


class Lakehouse:
    """Storage for tables, landing folders, streaming checkpoints and models.

    Tables are named ``<layer>.<name>`` in SQL, or ``<namespace>_<layer>.<name>`` when several lakehouses
    share a catalog. Writes to a table are serialized across threads; separate applications must not
    write to the same table concurrently.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", namespace):
            raise ValueError(
                f"a namespace has only lower-case letters, digits and underscores: {namespace!r}"
            )
        if escape_glob_path(root) != root:
            raise ValueError(
                f"Spark's catalog would take this root for a glob pattern: {root}"
            )
        apply_defaults(spark)
        self.spark = spark
        self.files = Files(spark, root)
        self.root = self.files.qualified(root)
        self.namespace = namespace
        self._layers: set[str] = set()
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared checkpoint folder; its files are deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark), f"tmp_{uuid4().hex[:12]}")

    def database(self, layer: str) -> str:
        """Return the catalog database name for a layer."""
        return f"{self.namespace}_{layer}" if self.namespace else layer

    def create_layer(self, layer: str) -> None:
        """Create the layer's database if it does not exist."""
        if layer not in self._layers:
            create_database(
                self.spark, self.database(layer), LAYERS[layer], f"{self.root}/{layer}"
            )
            self._layers.add(layer)

    def landing_folder(self, feed: str) -> str:
        """Return a feed's landing folder, creating it if it does not exist."""
        folder = f"{self.root}/landing/{feed}"
        self.files.make_folder(folder)
        return folder

    def table(self, spec: TableSpec) -> Table:
        """Return the handle for a table, which may not exist yet."""
        return self._tables.setdefault(spec, Table(self, spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current contents of an existing table."""
        return self.table(spec).read()

    def sql(self, query_template: str, **specs: TableSpec) -> DataFrame:
        """Run a SQL query, replacing each ``{placeholder}`` with the catalog name of an existing table."""
        tables = {placeholder: self.table(spec) for placeholder, spec in specs.items()}
        for table in tables.values():
            table.require()
        return self.spark.sql(
            query_template.format(
                **{placeholder: table.name for placeholder, table in tables.items()}
            )
        )

    def journal(self, name: str) -> Journal:
        """Return the named journal, which persists state across runs."""
        return Journal(self.files, f"{self.root}/state/{name}")
