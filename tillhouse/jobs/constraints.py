"""Enforce table check constraints, accepting or rejecting each source file as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import tables
from tillhouse.operators.gate import passes_all_rules, passes_rule
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.tables import Table

# Spark treats NaN as greater than any number, so it must be excluded explicitly.
POSITIVE_REVENUE = "receita > 0 AND NOT isnan(receita)"


def append_valid_deliveries(
    df: DataFrame, target: Table, validation_log: Table, batch: str
) -> DataFrame:
    """Append the rows of each ``source_file`` only if they all satisfy every constraint on the target table.

    Files are validated in a single aggregation and accepted files are appended atomically. Returns the logged
    validation result per file, with violated constraints in ``restricoes``. Replaying a batch is idempotent.
    """
    constraints = {
        name: F.expr(condition) for name, condition in target.constraints.items()
    }
    violations = [
        F.when(~F.every(passes_rule(constraint)), name)
        for name, constraint in constraints.items()
    ]
    results_df = df.groupBy("source_file").agg(
        F.count("*").alias("linhas"),
        F.count_if(~passes_all_rules(constraints.values())).alias("violacoes"),
        F.concat_ws("; ", *violations).alias("restricoes"),
    )
    validation_log.append_once(
        results_df.withColumns(
            {"aceito": F.col("violacoes") == 0, "lote": F.lit(batch)}
        ),
        batch,
    )
    logged_results_df = validation_log.read().filter(F.col("lote") == batch)
    target.append_once(
        df.join(logged_results_df.filter("aceito"), "source_file", "left_semi").select(
            *df.columns
        ),
        batch,
    )
    return logged_results_df


def append_positive_revenue(
    lake: Lakehouse, reports_df: DataFrame, batch: str
) -> DataFrame:
    """Append the vendor files that satisfy the positive revenue constraint and return the validation results."""
    target = lake.table(tables.POSITIVE_REVENUE)
    target.ensure(reports_df.schema)
    target.add_constraint("receita_positiva", POSITIVE_REVENUE)
    return append_valid_deliveries(
        reports_df, target, lake.table(tables.DELIVERY_VERDICTS), batch
    )
