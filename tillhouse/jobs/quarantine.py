"""Store rejected rows with different schemas in one quarantine table, partitioned by entity and run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import tables
from tillhouse.operators.matching import null_safe_semi_join, null_safe_anti_join
from tillhouse.storage.catalog import TableSpec
from tillhouse.storage.lakehouse import Lakehouse

SALES = "vendas"
WEATHER = "clima"
SALES_WITHOUT_WEATHER = "vendas_clima"
VENDOR_REPORTS = "receita"
STOCK_ENTITY = "estoque"

_PARTITION_COLUMNS = ("entidade", "execucao")


class Quarantine:
    """One entity's partition of a quarantine table. The schema evolves to include every entity's columns.

    The sale date is stored as ``data``, matching the date column of the other entities.
    """

    def __init__(
        self, lake: Lakehouse, entity: str, spec: TableSpec = tables.QUARANTINE
    ):
        self._table = lake.table(spec)
        self._entity = entity
        self._is_own = F.col("entidade") == entity

    def read(self) -> DataFrame:
        """Return this entity's rows across all runs. Columns of other entities are null."""
        return self._table.read().filter(self._is_own)

    def ensure(self, df: DataFrame) -> None:
        """Ensure the table exists and its schema includes the columns of ``df``."""
        self._table.ensure(self._stamped(df, run="").schema, _PARTITION_COLUMNS)

    def record(self, df: DataFrame, run: str) -> int:
        """Write a run's rejected rows. A rerun overwrites only that run's rows."""
        return self._replace(self._stamped(df, run), F.col("execucao") == run)

    def restate(self, df: DataFrame, run: str) -> int:
        """Write a full rebuild's rejected rows, overwriting earlier runs because every row was revalidated."""
        return self._replace(self._stamped(df, run), F.lit(True))

    def add_new(self, df: DataFrame, run: str, keys: Sequence[str]) -> int:
        """Append rows whose keys are not already quarantined, and return the appended row count."""
        new_rows = (
            null_safe_anti_join(df, self.read(), keys)
            if self._has_columns(keys)
            else df
        )
        return self._table.append(self._stamped(new_rows, run), _PARTITION_COLUMNS)

    def release(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete quarantined rows that match ``df`` on ``keys``. Only the affected run partitions are rewritten."""
        released_keys = df.select(*keys).distinct()
        runs = [
            run
            for (run,) in null_safe_semi_join(self.read(), released_keys, keys)
            .select("execucao")
            .distinct()
            .collect()
        ]
        if runs:
            run_filter = F.col("execucao").isin(runs)
            self._replace(
                null_safe_anti_join(
                    self.read().filter(run_filter), released_keys, keys
                ),
                run_filter,
            )

    def _replace(self, df: DataFrame, run_filter: Column) -> int:
        return self._table.replace_where(
            df, self._is_own & run_filter, _PARTITION_COLUMNS
        )

    def _has_columns(self, columns: Sequence[str]) -> bool:
        return self._table.exists() and set(columns) <= set(self._table.read().columns)

    def _stamped(self, df: DataFrame, run: str) -> DataFrame:
        audit_columns = {
            "quarentena_ts": F.current_timestamp(),
            "entidade": F.lit(self._entity),
            "execucao": F.lit(run),
        }
        return df.withColumnRenamed("data_venda", "data").withColumns(audit_columns)
