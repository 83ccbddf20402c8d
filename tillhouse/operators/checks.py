"""Operational checks that summarise tables into a few rows for manual review or alerting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import total
from tillhouse.functions.parsing import finite_or_null

PASSED, FAILED = "OK", "FALHOU"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("linhas"))


def summarise_load(bronze_df: DataFrame) -> DataFrame:
    """Summarise a bronze table in one row: row count, distinct file count, and first and last ingestion time."""
    return bronze_df.agg(
        F.count("*").alias("linhas"),
        F.count_distinct("source_file").alias("arquivos"),
        F.min("ingest_ts").alias("primeira_ingestao"),
        F.max("ingest_ts").alias("ultima_ingestao"),
    )


def profile_columns(df: DataFrame, original_types: Mapping[str, str]) -> DataFrame:
    """Profile all columns in one pass: original and current type, non-null and null counts, and sum of finite values."""

    def profile_column(name: str, data_type: str) -> Column:
        numeric_value = (
            F.col(name) if data_type in ("int", "bigint", "double") else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("coluna"),
            F.lit(original_types.get(name)).cast("string").alias("tipo_inicial"),
            F.lit(data_type).alias("tipo"),
            F.count(name).alias("preenchidas"),
            F.count_if(F.col(name).isNull()).alias("nulas"),
            F.sum(finite_or_null(numeric_value.cast("double"))).alias("soma"),
        )

    profiles = F.array(
        *[profile_column(name, data_type) for name, data_type in df.dtypes]
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def check_key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return a single-row summary with the number of duplicate rows among non-null keys."""
    counts_df = df.agg(
        F.lit(key).alias("chave"),
        F.count("*").alias("linhas"),
        F.count_if(F.col(key).isNull()).alias("nulos"),
        F.count_distinct(key).alias("unicos"),
    )
    duplicate_count = F.col("linhas") - F.col("nulos") - F.col("unicos")
    return counts_df.withColumns(
        {"excedentes": duplicate_count, "sem_duplicatas": duplicate_count == 0}
    )


def check_freshness(
    df: DataFrame, date_col: str, expected_dates: Sequence[date]
) -> DataFrame:
    """For each expected date, report 'OK' if it equals the table's latest date and 'FALHOU' otherwise."""
    latest_df = df.agg(F.max(date_col).alias("ultima_execucao"))
    comparison_df = latest_df.withColumn(
        "hoje", F.explode(F.array(*map(F.lit, expected_dates)))
    )
    status = F.when(F.col("ultima_execucao") == F.col("hoje"), PASSED).otherwise(FAILED)
    return comparison_df.select("hoje", status.alias("status"), "ultima_execucao")


def compare_totals(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum each table's measures for every key found in any table, using 0 where a table lacks the key.

    A union and a single aggregation replace a full outer join, match null keys and pre-aggregate hot
    keys before the shuffle. Measure names must be unique across the tables.
    """
    combined_df = union_by_name(dfs)
    return combined_df.groupBy(*keys).agg(
        *[total(name).alias(name) for name in combined_df.columns if name not in keys]
    )


def compare_row_counts(dfs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count each table's rows for every key found in any table, in a column named after the table."""
    return compare_totals(
        [df.select(*keys, F.lit(1).alias(name)) for name, df in dfs.items()], keys
    )


def preview(df: DataFrame, num_rows: int) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, each with the table's total row count."""
    return df.limit(num_rows).withColumn("total_linhas", row_count(df).scalar())
