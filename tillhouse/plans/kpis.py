"""KPIs per day and region, and per product.

Sums and counts are partially aggregated before the shuffle, and distinct counts shuffle on the counted
ID as well as the grouping keys, so a skewed region or product does not overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import mean_to_cents, mean_unrounded, total
from tillhouse.operators.matching import join_lookup
from tillhouse.plans.regions import DAY_AND_REGION

SALE_DAY_AND_REGION = ("data_venda", "regiao")

# 2^13 HyperLogLog (HLL) registers: at most 8 KiB per sketch, with a standard error of about 1.2%.
_SKETCH_BITS = 13


def compute_daily_kpis(fact_df: DataFrame, amount: str = "valor") -> DataFrame:
    """Compute order count, revenue and mean, minimum and maximum order value per day and region."""
    return fact_df.groupBy(*DAY_AND_REGION).agg(
        F.count("*").alias("total_pedidos"),
        F.sum(amount).alias("receita_dia"),
        mean_unrounded(amount).alias("ticket_medio"),
        F.min(amount).alias("venda_minima"),
        F.max(amount).alias("venda_maxima"),
    )


def compute_product_kpis(fact_df: DataFrame) -> DataFrame:
    """Compute order count, units and revenue per product; null IDs are grouped into one row."""
    return fact_df.groupBy("produto_id").agg(*_product_aggregates())


def aggregate_product_days(enriched_df: DataFrame) -> DataFrame:
    """Pre-aggregate totals and latest ingest time per day, product ID and name for the product KPIs and dimension."""
    return enriched_df.groupBy("data", "produto_id", "produto").agg(
        *_product_aggregates(), F.max("ingest_ts").alias("ingest_ts")
    )


def roll_up_product_kpis(daily_df: DataFrame) -> DataFrame:
    """Roll up the output of :func:`aggregate_product_days` to the same result as :func:`compute_product_kpis`."""
    measures = ("total_pedidos", "total_unidades", "receita_total")
    sums = [
        F.sum(name).cast(daily_df.schema[name].dataType).alias(name)
        for name in measures
    ]
    return daily_df.groupBy("produto_id").agg(*sums)


def _product_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_pedidos"),
        total("quantidade").alias("total_unidades"),
        total("valor").alias("receita_total"),
    ]


def compute_daily_distinct_kpis(fact_df: DataFrame) -> DataFrame:
    """Compute distinct orders and customers, units, revenue and weather per day and region.

    This relies on the fact table's grain. Orders are unique within a day, so only customers need a
    distinct count. All rows for a day and region have the same weather, so it is read from a single
    row, avoiding the floating-point error of summing doubles.
    """
    totals_df = fact_df.groupBy(*DAY_AND_REGION).agg(
        F.count("pedido_id").alias("pedidos"),
        F.count_distinct("cliente_id").alias("clientes_unicos"),
        total("quantidade").alias("itens_vendidos"),
        total("valor").alias("receita"),
        mean_to_cents("valor").alias("ticket_medio"),
        F.round(F.max("temp_media"), 1).alias("temp_media"),
        F.max("chuva_mm").alias("rain"),
        F.count("*").alias("rows"),
    )
    rain_per_order = _scale_by_ratio(F.col("rain"), F.col("rows"), F.col("pedidos"))
    return totals_df.withColumn("chuva_media", rain_per_order).drop("rain", "rows")


def compute_product_kpis_with_category(
    fact_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compute units, revenue, mean unit price and distinct customers per product, with its name and category."""
    totals_df = fact_df.groupBy("produto_id").agg(
        total("quantidade").alias("unidades"),
        total("valor").alias("receita"),
        mean_to_cents("valor_unitario").alias("preco_medio"),
        F.count_distinct("cliente_id").alias("clientes"),
    )
    return products_df.join(totals_df, "produto_id")


def compute_daily_kpis_from_lines(lines_df: DataFrame) -> DataFrame:
    """Compute distinct orders and customers, revenue and mean ticket per day and region; lines may contain duplicates."""
    return lines_df.groupBy(*SALE_DAY_AND_REGION).agg(
        F.count_distinct("pedido_id").alias("pedidos"),
        F.count_distinct("cliente_id").alias("clientes"),
        total("valor").alias("receita"),
        mean_to_cents("valor").alias("ticket_medio"),
    )


def compute_approx_daily_kpis(lines_df: DataFrame) -> DataFrame:
    """Compute line count, revenue and approximate distinct orders and customers per day and region.

    In streaming, each group's state holds two fixed-size HLL sketches, regardless of ID cardinality.
    """
    return lines_df.groupBy(*SALE_DAY_AND_REGION).agg(
        F.count("*").alias("linhas"),
        total("valor").alias("receita"),
        F.hll_sketch_estimate(F.hll_sketch_agg("pedido_id", _SKETCH_BITS)).alias(
            "pedidos"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("cliente_id", _SKETCH_BITS)).alias(
            "clientes"
        ),
    )


def compute_daily_totals(lines_df: DataFrame) -> DataFrame:
    """Compute line count, units and revenue per day and region."""
    return lines_df.groupBy(*SALE_DAY_AND_REGION).agg(
        F.count("*").alias("linhas"),
        total("quantidade").alias("unidades"),
        total("valor").alias("receita"),
    )


def with_weather(totals_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Join weather to the output of :func:`compute_daily_totals`, so it is looked up once per group, not per line."""
    measures = ("temp_media", "chuva_mm")
    lookup_df = weather_df.select(
        F.col("data").alias("data_venda"), "regiao", *measures
    )
    joined_df = join_lookup(
        totals_df, lookup_df, SALE_DAY_AND_REGION, "clima_encontrado"
    )
    return joined_df.select(*totals_df.columns, "clima_encontrado", *measures)


def compute_customer_reach(fact_df: DataFrame) -> DataFrame:
    """Compute rolling 30-day orders and approximate 7- and 30-day distinct customers per day and region.

    The fact table is scanned once to build an HLL sketch per day and region; the windows merge sketches, not sales rows.
    """
    daily_df = fact_df.groupBy(*DAY_AND_REGION).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("cliente_id", _SKETCH_BITS).alias("customers"),
    )
    window = Window.partitionBy("regiao").orderBy(F.unix_date("data"))
    window_7d = window.rangeBetween(-6, 0)
    window_30d = window.rangeBetween(-29, 0)
    return daily_df.select(
        *DAY_AND_REGION,
        F.sum("orders").over(window_30d).alias("pedidos_30d"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(window_7d)).alias(
            "clientes_7d"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(window_30d)).alias(
            "clientes_30d"
        ),
    )


def _scale_by_ratio(measure: Column, numerator: Column, denominator: Column) -> Column:
    """Multiply a double by a ratio of counts and round to two places, using decimal arithmetic where the values fit."""
    product = (
        measure.try_cast("decimal(24,17)") * numerator.cast("decimal(13,0)")
    ).try_cast("decimal(34,17)")
    divisor = F.when(denominator > 0, denominator)
    exact_result = F.call_function("div", product * 200 + divisor, divisor * 2) / 100
    return F.coalesce(exact_result, F.round(measure * (numerator / divisor), 2))
