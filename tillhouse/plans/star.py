"""The star schema: three dimensions, the sales fact and the vendor fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import divide_to_cents
from tillhouse.functions.dates import calendar_attributes, day_key
from tillhouse.functions.text import label_by_keyword, label_by_membership
from tillhouse.operators.numbering import number_rows_single_partition, number_rows

# Product categories and their keywords, in order of precedence.
CATEGORIES = {
    "Audio": ("fone", "headset"),
    "Perifericos": ("mouse", "teclado"),
    "Acessorios": ("cabo", "hub", "carregador"),
}
OTHER_CATEGORY = "Outros"

# Macro-regions and their member regions.
MACRO_REGIONS = {"Sul-Sudeste": ("Sudeste", "Sul")}
OTHER_MACRO_REGION = "Norte-Nordeste-Centro"

_FACT_KEYS = ("pedido_id", "data", "cliente_id", "produto_id", "regiao")
FACT_COLUMNS = (*_FACT_KEYS, "quantidade", "valor", "temp_media", "chuva_mm")


def build_product_dimension(enriched: DataFrame) -> DataFrame:
    """Build one row per product with its latest ingested name and that name's category.

    Ties go to the name that sorts first.
    """
    # Reducing to distinct names first allows a hash aggregate; aggregating a struct would sort every sale.
    names = enriched.groupBy("produto_id", "produto").agg(
        F.max("ingest_ts").alias("last_seen")
    )
    sort_key = F.when(
        F.col("produto").isNotNull(), F.struct(-F.unix_micros("last_seen"), "produto")
    )
    products = names.groupBy("produto_id").agg(
        F.min(sort_key)["produto"].alias("produto_nome")
    )
    return products.withColumn(
        "categoria", label_by_keyword(F.col("produto_nome"), CATEGORIES, OTHER_CATEGORY)
    )


def build_calendar_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per day that has sales, with its calendar attributes."""
    return (
        sales.select("data").distinct().withColumns(calendar_attributes(F.col("data")))
    )


def build_region_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per region that has sales, with its macro-region."""
    macro_region = label_by_membership(
        F.col("regiao"), MACRO_REGIONS, OTHER_MACRO_REGION
    )
    return sales.select("regiao").distinct().withColumn("macro_regiao", macro_region)


def build_sales_fact(enriched: DataFrame) -> DataFrame:
    """Build one row per enriched order, with its keys, measures and unit price."""
    return with_unit_price(enriched.select(*FACT_COLUMNS))


def with_unit_price(sales: DataFrame) -> DataFrame:
    """Add the unit price, rounded to cents."""
    return sales.withColumn(
        "valor_unitario", divide_to_cents(F.col("valor"), F.col("quantidade"))
    )


def build_vendor_fact(
    reports: DataFrame, calendar: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build one row per report, with a gapless surrogate key and date and region foreign keys (null if unmatched)."""
    report_columns = (
        "data",
        "vendor_id",
        "produto_id",
        "regiao",
        "receita",
        "quantidade",
    )
    # Safe to broadcast at any sales volume: there are at most five regions, and a day takes eight bytes.
    day_keys = F.broadcast(
        calendar.select("data", day_key(F.col("data")).alias("id_tempo"))
    )
    region_keys = F.broadcast(
        number_rows_single_partition(regions.select("regiao"), ["regiao"], "id_regiao")
    )
    numbered = number_rows(
        reports.select(*report_columns), ["data", "vendor_id"], "id_venda"
    )
    joined = numbered.join(day_keys, "data", "left").join(region_keys, "regiao", "left")
    return joined.select("id_venda", *report_columns, "id_tempo", "id_regiao")
