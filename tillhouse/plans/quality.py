"""Data quality reports on rejected, withheld and duplicated rows and their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import total
from tillhouse.functions.text import capitalized
from tillhouse.operators.checks import compare_row_counts, row_count, compare_totals
from tillhouse.operators.gate import (
    REJECTION_REASON_COL,
    approved,
    passes_rule,
    is_valid,
    get_rejected_rows,
)
from tillhouse.operators.matching import join_lookup
from tillhouse.operators.numbering import number_rows_single_partition
from tillhouse.plans.regions import DAY_AND_REGION, is_known_region, standard_region
from tillhouse.plans.sales import typed_fields

_REVENUE_TYPE = "decimal(22,2)"


def profile_region_spellings(raw_df: DataFrame) -> DataFrame:
    """Return each raw region spelling with its row count, standardised name and whether that is a known region."""
    spellings_df = raw_df.groupBy("regiao").agg(F.count("*").alias("linhas"))
    standardised_df = spellings_df.select(
        F.col("regiao").alias("regiao_bruta"),
        capitalized(F.col("regiao")).alias("capitalizada"),
        standard_region().alias("regiao"),
        "linhas",
    )
    is_known = passes_rule(is_known_region()).alias("conhecida")
    return standardised_df.select(
        "regiao_bruta", "capitalizada", "regiao", is_known, "linhas"
    )


def count_missing_and_malformed(raw_df: DataFrame) -> DataFrame:
    """Count missing and malformed values separately per typed sales field; both become null after parsing."""
    field_counts = [
        F.struct(
            F.lit(name).alias("campo"),
            F.count("*").alias("linhas"),
            F.count_if(F.col(name).isNull()).alias("ausentes"),
            F.count_if(F.col(name).isNotNull() & parsed_value.isNull()).alias(
                "ilegiveis"
            ),
        )
        for name, parsed_value in typed_fields().items()
        if name != "regiao"
    ]
    return raw_df.agg(F.array(*field_counts).alias("counts")).select(F.inline("counts"))


def rank_rejection_reasons(quarantine_df: DataFrame) -> DataFrame:
    """Rank rejection reasons by row count. Reasons are combinations of a few rules, so cardinality is low."""
    counts_df = quarantine_df.groupBy(REJECTION_REASON_COL).agg(
        F.count("*").alias("linhas")
    )
    return number_rows_single_partition(
        counts_df, [F.desc("linhas"), REJECTION_REASON_COL], "posicao"
    )


def check_join_fan_out(
    fact_df: DataFrame, orders_df: DataFrame, threshold: int
) -> DataFrame:
    """Return the regions (at most five) with more than ``threshold`` fact rows, with their pre-enrichment order counts."""
    counts_df = compare_row_counts(
        {"linhas": fact_df, "linhas_silver": orders_df}, ["regiao"]
    )
    return number_rows_single_partition(
        counts_df.filter(F.col("linhas") > threshold),
        [F.desc("linhas"), "regiao"],
        "posicao",
    )


def reconcile_daily_kpis(daily_kpis_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Compare published order counts and revenue with the fact table for each day and region in either input."""
    published_df = daily_kpis_df.select(
        *DAY_AND_REGION,
        F.col("total_pedidos").alias("pedidos_kpi"),
        F.col("receita_dia").alias("receita_kpi"),
    )
    actual_df = fact_df.groupBy(*DAY_AND_REGION).agg(
        F.count("*").alias("pedidos_fato"), F.sum("valor").alias("receita_fato")
    )
    revenue_diff = F.col("receita_fato") - F.col("receita_kpi")
    return compare_totals([published_df, actual_df], DAY_AND_REGION).select(
        *DAY_AND_REGION,
        "pedidos_kpi",
        "pedidos_fato",
        F.col("receita_kpi").cast(_REVENUE_TYPE),
        F.col("receita_fato").cast(_REVENUE_TYPE),
        revenue_diff.cast(_REVENUE_TYPE).alias("diferenca"),
        ((F.col("pedidos_kpi") == F.col("pedidos_fato")) & (revenue_diff == 0)).alias(
            "confere"
        ),
    )


def check_kpi_staleness(daily_kpis_df: DataFrame, enriched_df: DataFrame) -> DataFrame:
    """Compare published KPIs with the current enriched sales and flag those made stale by corrections."""
    return reconcile_daily_kpis(daily_kpis_df, enriched_df).select(
        *DAY_AND_REGION,
        F.col("pedidos_kpi").alias("total_pedidos"),
        F.col("receita_kpi").alias("receita_dia"),
        F.col("pedidos_fato").alias("pedidos_silver"),
        F.col("receita_fato").alias("receita_silver"),
        (~F.col("confere")).alias("defasado"),
    )


def summarise_weather_gaps(
    unmatched_orders_df: DataFrame, rejected_weather_df: DataFrame
) -> DataFrame:
    """Return withheld orders and revenue per day and region, and whether the weather report was invalid or missing."""
    withheld_df = unmatched_orders_df.groupBy(*DAY_AND_REGION).agg(
        F.count("*").alias("pedidos"), F.sum("valor").alias("receita_retida")
    )
    cause = F.when(F.col("reported"), "clima_invalido").otherwise("clima_ausente")
    joined_df = join_lookup(
        withheld_df,
        rejected_weather_df.select(*DAY_AND_REGION),
        DAY_AND_REGION,
        "reported",
    )
    return joined_df.select(
        *DAY_AND_REGION, cause.alias("causa"), "pedidos", "receita_retida"
    )


def summarise_file_outcomes(
    raw_df: DataFrame, validated_orders_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Count the lines in each sales file that were superseded, rejected, withheld for missing weather or published."""
    deduplicated_df = _with_published_flag(validated_orders_df, weather_df)
    is_published = F.col("published")
    outcomes_df = deduplicated_df.groupBy("source_file").agg(
        F.count("*").alias("kept"),
        F.count_if(~is_valid()).alias("reprovadas"),
        F.count_if(is_published).alias("publicadas"),
        total("valor", where=is_published).alias("receita_publicada"),
    )
    line_counts_df = raw_df.groupBy("source_file").agg(F.count("*").alias("linhas"))
    return compare_totals([line_counts_df, outcomes_df], ["source_file"]).select(
        "source_file",
        "linhas",
        (F.col("linhas") - F.col("kept")).alias("substituidas"),
        "reprovadas",
        (F.col("kept") - F.col("reprovadas") - F.col("publicadas")).alias("sem_clima"),
        "publicadas",
        F.col("receita_publicada").cast(_REVENUE_TYPE),
    )


def compute_table_row_counts(
    validated_orders_df: DataFrame, validated_weather_df: DataFrame
) -> DataFrame:
    """Return one row with the expected silver and gold table row counts, computed in one pass over the orders."""
    is_published = F.col("published")
    orders_df = _with_published_flag(
        validated_orders_df, approved(validated_weather_df)
    ).withColumn("valid", is_valid())
    status_cols = ("valid", "published")
    grouped_df = orders_df.groupingSets(
        [(*status_cols, *DAY_AND_REGION), (*status_cols, "produto_id")],
        *status_cols,
        *DAY_AND_REGION,
        "produto_id",
    ).agg(
        F.count("*").alias("orders"),
        (F.grouping("produto_id") == 0).alias("of_product"),
    )
    is_day_group = ~F.col("of_product")
    is_product_group = F.col("of_product")
    counts_df = grouped_df.agg(
        total("orders", where=is_day_group & F.col("valid")).alias("valid_orders"),
        total("orders", where=is_day_group & is_published).alias("published_orders"),
        total("orders", where=is_day_group & ~is_published).alias("withheld_orders"),
        F.count_if(is_product_group & is_published).alias("products"),
        F.count_if(is_day_group & is_published).alias("regional_days"),
        F.count_distinct(F.when(is_published, F.col("data"))).alias("days"),
        F.count_distinct(F.when(is_published, F.col("regiao"))).alias("regions"),
    )
    weather_tables = {
        "valid_reports": approved(validated_weather_df),
        "rejected_reports": get_rejected_rows(validated_weather_df),
    }
    return counts_df.withColumns(
        {name: row_count(df).scalar() for name, df in weather_tables.items()}
    )


def _with_published_flag(
    validated_orders_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Add a ``published`` flag that is true for valid orders with matching weather."""
    orders_df = validated_orders_df.withColumnRenamed("data_venda", "data")
    joined_df = join_lookup(
        orders_df, weather_df.select(*DAY_AND_REGION), DAY_AND_REGION, "has_weather"
    )
    return joined_df.withColumn("published", is_valid() & F.col("has_weather"))
