"""Key-level audits that locate inconsistencies left in lakehouse tables by faulty writes, so they can be repaired.

Each comparison is a union and one aggregation, so it is null-safe and skewed keys are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import case_when
from tillhouse.operators.checks import compare_row_counts, compare_totals


def find_order_violations(
    bronze_df: DataFrame, quarantine_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return per-table row counts for orders missing from bronze or not exactly once across fact and quarantine.

    Rows with a null ID can't be traced and are excluded. Resent orders in bronze are not violations.
    """
    tables = {
        "no_bronze": bronze_df,
        "na_quarentena": quarantine_df,
        "no_fato": fact_df,
    }
    counts_df = compare_row_counts(tables, ["pedido_id"]).dropna(subset="pedido_id")
    bronze_count, quarantine_count, fact_count = map(F.col, tables)
    violations = [
        (bronze_count == 0, "sem_origem"),
        (quarantine_count + fact_count == 0, "perdido"),
        ((quarantine_count > 0) & (fact_count > 0), "publicado_e_reprovado"),
        (fact_count > 1, "duplicado_no_fato"),
        (quarantine_count > 1, "duplicado_na_quarentena"),
    ]
    return counts_df.withColumn("falha", case_when(violations, None)).dropna(
        subset="falha"
    )


def find_kpi_mismatches(
    kpis_df: DataFrame, fact_df: DataFrame, keys: Sequence[str], revenue_col: str
) -> DataFrame:
    """Return keys whose summed KPIs differ from the fact table, with order and revenue differences (fact minus KPI)."""
    published_df = kpis_df.select(
        *keys, F.lit(1).alias("rows"), "total_pedidos", revenue_col
    )
    totals_df = compare_totals(
        [published_df, fact_df.select(*keys, F.lit(1).alias("orders"), "valor")], keys
    )
    orders_diff = F.col("orders") - F.col("total_pedidos")
    revenue_diff = F.col("valor") - F.col(revenue_col)
    mismatch_type = case_when(
        [(F.col("rows") == 0, "ausente"), (F.col("orders") == 0, "sem_vendas")],
        "divergente",
    )
    return totals_df.filter((orders_diff != 0) | (revenue_diff != 0)).select(
        *keys,
        mismatch_type.alias("falha"),
        orders_diff.alias("pedidos_a_mais"),
        revenue_diff.cast("decimal(22,2)").alias("receita_a_mais"),
    )


def find_dimension_violations(
    dimension_df: DataFrame, fact_df: DataFrame, key: str
) -> DataFrame:
    """Return missing, duplicate or unreferenced dimension keys, with the number of fact rows a join would affect."""
    counts_df = compare_row_counts({"linhas": dimension_df, "vendas": fact_df}, [key])
    dimension_count = F.col("linhas")
    violations = [
        (dimension_count == 0, "ausente"),
        (dimension_count > 1, "duplicada"),
        (F.col("vendas") == 0, "sem_vendas"),
    ]
    report_df = counts_df.select(
        F.col(key).cast("string").alias("chave"), "linhas", "vendas"
    )
    return report_df.withColumn("falha", case_when(violations, None)).dropna(
        subset="falha"
    )
