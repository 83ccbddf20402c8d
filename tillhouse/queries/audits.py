"""Audit a lakehouse extract for orders, totals and dimension rows that need repair after faulty writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.checks import union_with_labels
from tillhouse.plans import audit
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.sources.archive import Archive


def stored_order_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that are lost, duplicated, both published and quarantined, or absent from bronze."""
    return audit.find_order_violations(
        *map(
            Archive(spark, folder).read,
            ("vendas_stored", "quarentena_stored", "fato_stored"),
        )
    )


def stored_kpi_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, stale or orphaned daily and product KPI rows, with their differences from the fact table."""
    read = Archive(spark, folder).read
    kpi_specs = {
        "kpi_diario": (DAY_AND_REGION, "receita_dia"),
        "kpi_produto": (["produto_id"], "receita_total"),
    }
    mismatches = {
        name: audit.find_kpi_mismatches(
            read(f"{name}_stored"), read("fato_stored"), *spec
        )
        for name, spec in kpi_specs.items()
    }
    columns = (
        *DAY_AND_REGION,
        "produto_id",
        "falha",
        "pedidos_a_mais",
        "receita_a_mais",
    )
    return union_with_labels("tabela", mismatches).select("tabela", *columns)


def stored_dimension_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find product, calendar and region dimension keys that are missing, duplicated or unused by the fact table."""
    read = Archive(spark, folder).read
    dimensions = {
        "dim_produto": (read("dim_produto_stored"), "produto_id"),
        "dim_tempo": (
            read("dimensoes_stored").filter("dimensao = 'dim_tempo'"),
            "data",
        ),
        "dim_regiao": (
            read("dimensoes_stored").filter("dimensao = 'dim_regiao'"),
            "regiao",
        ),
    }
    violations = {
        name: audit.find_dimension_violations(df, read("fato_stored"), key)
        for name, (df, key) in dimensions.items()
    }
    return union_with_labels("dimensao", violations)
