"""Declarative sales pipeline: ingest files into bronze, apply expectations to build silver, then compute KPIs.

This is a lightweight alternative to the daily job. It drops and counts invalid rows, but does not
deduplicate or quarantine records.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs import bronze, tables
from tillhouse.operators.checks import compare_totals
from tillhouse.operators.expectations import enforce, expectation_metrics
from tillhouse.plans import kpis, sales
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.sinks import for_each_batch


def run_declarative_pipeline(lake: Lakehouse, folder: str) -> int:
    """Refresh the bronze, silver and KPI tables in dependency order and return the KPI row count."""
    bronze.ensure_sales_columns(lake)
    bronze.load_sales(lake, folder)
    apply_expectations(lake, lake.table(tables.RAW_SALES).read_stream())
    return lake.table(tables.VALIDATED_SALES_KPIS).replace(
        kpis.compute_daily_kpis_from_lines(lake.read(tables.VALIDATED_SALES))
    )


def apply_expectations(
    lake: Lakehouse, raw_df: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append the rows of a raw sales stream that meet the expectations, and log each micro-batch's counts."""
    validated_table = lake.table(tables.VALIDATED_SALES)
    counts_table = lake.table(tables.EXPECTATION_COUNTS)
    sales_df = sales.cast_lines(raw_df)
    counts_schema = _count_expectation_results(sales_df).schema
    validated_table.ensure(enforce(sales_df, sales.EXPECTATIONS).schema)
    counts_table.ensure(counts_schema)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        observation = Observation()
        observed_df = batch_df.observe(
            observation, expectation_metrics(sales.EXPECTATIONS).alias("counts")
        )
        if validated_table.append_once(
            enforce(observed_df, sales.EXPECTATIONS), batch_id
        ):
            counts_table.append_once(
                create_local_dataframe(
                    lake.spark, observation.get["counts"], counts_schema
                ),
                batch_id,
            )
        else:
            # Replayed batch: the rows are already committed, but the job may have stopped before writing the counts.
            counts_table.append_once(_count_expectation_results(batch_df), batch_id)

    return for_each_batch(sales_df, validated_table, write_batch, every)


def dry_run_expectations(
    lake: Lakehouse, raw_df: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Log the same counts as :func:`apply_expectations`, reading only the checked columns and writing no sales rows."""
    counts_table = lake.table(tables.DRY_RUN_COUNTS)
    sales_df = sales.cast_lines(raw_df).select(*sales.EXPECTATION_FIELDS)
    counts_table.ensure(_count_expectation_results(sales_df).schema)
    return for_each_batch(
        sales_df,
        counts_table,
        lambda batch_df, batch_id: counts_table.append_once(
            _count_expectation_results(batch_df), batch_id
        ),
        every,
    )


def expectation_totals(counts_df: DataFrame) -> DataFrame:
    """Sum the logged passed, failed and dropped row counts per expectation, defaulting to zero if none are logged."""
    expectation_rows = [
        (expectation.name, expectation.action.value)
        for expectation in sales.EXPECTATIONS
    ]
    expectations_df = create_local_dataframe(
        counts_df.sparkSession, expectation_rows, "regra string, acao string"
    )
    return compare_totals([expectations_df, counts_df], ["regra", "acao"])


def _count_expectation_results(sales_df: DataFrame) -> DataFrame:
    return sales_df.agg(expectation_metrics(sales.EXPECTATIONS).alias("counts")).select(
        F.inline("counts")
    )
