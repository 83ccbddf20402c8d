"""Business reports over the star schema and the vendor revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import total
from tillhouse.operators.numbering import number_rows


def compute_monthly_revenue(
    fact_df: DataFrame,
    calendar_df: DataFrame,
    regions_df: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Compute sales per month, macro-region and category, with each category's revenue share in that month and macro-region."""
    joined_df = (
        fact_df.join(calendar_df.select("data", "ano_mes", "fim_de_semana"), "data")
        .join(regions_df, "regiao")
        .join(products_df.select("produto_id", "categoria"), "produto_id")
    )
    totals_df = joined_df.groupBy("ano_mes", "macro_regiao", "categoria").agg(
        F.count("*").alias("pedidos"),
        F.count_distinct("cliente_id").alias("clientes"),
        total("quantidade").alias("unidades"),
        total("valor").alias("receita"),
        total("valor", where=F.col("fim_de_semana")).alias("receita_fim_de_semana"),
    )
    total_revenue = F.sum("receita").over(Window.partitionBy("ano_mes", "macro_regiao"))
    return totals_df.withColumn(
        "participacao", F.col("receita").cast("double") / total_revenue.cast("double")
    )


def compute_rain_effect(fact_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute revenue per rainy day and per dry day for each region and category.

    ``dias`` counts the region's rainy or dry days that had a sale in any category.
    """
    partition_cols = ("regiao", "chuvoso")
    daily_df = (
        fact_df.join(products_df.select("produto_id", "categoria"), "produto_id")
        .groupBy(
            "data", "regiao", "categoria", (F.col("chuva_mm") > 0).alias("chuvoso")
        )
        .agg(F.count("*").alias("pedidos"), F.sum("valor").alias("receita"))
    )
    ranked_df = daily_df.withColumn(
        "nth_day",
        F.dense_rank().over(Window.partitionBy(*partition_cols).orderBy("data")),
    )
    totals_df = ranked_df.groupBy("regiao", "categoria", "chuvoso").agg(
        F.max(F.max("nth_day"))
        .over(Window.partitionBy(*partition_cols))
        .cast("bigint")
        .alias("dias"),
        F.sum("pedidos").alias("pedidos"),
        F.sum("receita").cast("decimal(22,2)").alias("receita"),
    )
    return totals_df.withColumn(
        "receita_por_dia", F.col("receita").cast("double") / F.col("dias")
    )


def rank_regions_by_revenue(vendor_reports_df: DataFrame) -> DataFrame:
    """Rank regions by reported revenue, descending. Vendors may report any region name, so cardinality can be high."""
    totals_df = vendor_reports_df.groupBy("regiao").agg(
        F.upper("regiao").alias("regiao_upper"), F.sum("receita").alias("receita")
    )
    ranked_df = number_rows(totals_df, [F.desc("receita"), "regiao"], "posicao")
    return ranked_df.withColumn("posicao", F.col("posicao").cast("int"))
