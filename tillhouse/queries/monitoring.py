"""Operational checks and reports on data completeness, freshness and consistency."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import tables
from tillhouse.operators import checks
from tillhouse.operators.gate import approved, get_rejected_rows
from tillhouse.plans import quality, sales, star
from tillhouse.queries.replay import (
    FEEDS_END,
    round_trip_table,
    read_raw_orders,
    build_sales_chain,
    get_valid_vendor_reports,
)
from tillhouse.sources.archive import Archive
from tillhouse.storage.scratch import materialize


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, file count, and first and last ingestion time of each bronze feed."""
    archive = Archive(spark, folder)
    feeds = ("vendas_feed", "clima_feed", "estoque_feed", "receita_feed")
    return checks.union_with_labels(
        "tabela", {name: checks.summarise_load(archive.read(name)) for name in feeds}
    )


def layer_row_counts(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Count the rows of every sales and weather table by layer, to show where data is pending or dropped."""
    archive = Archive(spark, folder)
    pipeline = build_sales_chain(spark, folder, today).stored()

    def count_archived_rows(*names: str) -> dict[str, Column]:
        return {name: checks.row_count(archive.read(name)).scalar() for name in names}

    counts_by_layer = {
        "landing": count_archived_rows("vendas_files", "clima_files"),
        "bronze": count_archived_rows("vendas_feed", "clima_feed"),
        "silver": {
            "silver_sales": F.col("valid_orders"),
            "silver_weather": F.col("valid_reports"),
            "silver_sales_weather": F.col("published_orders"),
            "quarantine_unified": F.col("withheld_orders") + F.col("rejected_reports"),
        },
        "gold": {
            "gold_dim_product": F.col("products"),
            "gold_dim_calendar": F.col("days"),
            "gold_dim_region": F.col("regions"),
            "gold_fact_sales": checks.row_count(pipeline.fact).scalar(),
            "gold_kpi_daily": F.col("regional_days"),
            "gold_kpi_product": F.col("products"),
        },
    }
    count_structs = [
        F.struct(
            F.lit(layer).alias("camada"),
            F.lit(name).alias("tabela"),
            row_count.alias("linhas"),
        )
        for layer, table_counts in counts_by_layer.items()
        for name, row_count in table_counts.items()
    ]
    table_counts = quality.compute_table_row_counts(
        pipeline.judged_orders, pipeline.judged_weather
    )
    return table_counts.select(F.array(*count_structs).alias("counts")).select(
        F.inline_outer("counts")
    )


def region_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map each region spelling in the raw sales to its standardised name and flag unknown regions."""
    return quality.profile_region_spellings(Archive(spark, folder).read("vendas_feed"))


def sales_unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing and malformed values of each typed sales field."""
    return quality.count_missing_and_malformed(
        Archive(spark, folder).read("vendas_feed")
    )


def quarantine_by_reason(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Rank the rejection reasons of quarantined orders, most frequent first."""
    return quality.rank_rejection_reasons(
        get_rejected_rows(sales.judged_orders(read_raw_orders(spark, folder), today))
    )


def freshness_alert(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Check the freshness of the daily KPIs as of today, and as of tomorrow assuming no further run."""
    return checks.check_freshness(
        build_sales_chain(spark, folder, today).daily_kpis,
        "data",
        [today, today + timedelta(days=1)],
    )


def order_key_uniqueness(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Count duplicate keys in both fact tables, which must have none, and in the raw sales for comparison."""
    fact = materialize(
        build_sales_chain(spark, folder, today).fact.select(
            "pedido_id", "data", "regiao"
        )
    )
    dimensions = star.build_calendar_dimension(fact), star.build_region_dimension(fact)
    tables_with_keys = {
        "vendas_feed": (Archive(spark, folder).read("vendas_feed"), "pedido_id"),
        "gold_fact_sales": (fact, "pedido_id"),
        "gold_fact_vendor": (
            star.build_vendor_fact(
                get_valid_vendor_reports(spark, folder), *dimensions
            ),
            "id_venda",
        ),
    }
    return checks.union_with_labels(
        "tabela",
        {
            name: checks.check_key_uniqueness(df, key)
            for name, (df, key) in tables_with_keys.items()
        },
    )


def fact_fanout_check(
    spark: SparkSession, folder: str, today: date = FEEDS_END, threshold: int = 1000
) -> DataFrame:
    """Detect join fan-out by comparing fact and pre-enrichment row counts for regions above ``threshold`` fact rows."""
    pipeline = build_sales_chain(spark, folder, today)
    return quality.check_join_fan_out(
        pipeline.fact, approved(pipeline.judged_orders), threshold
    )


def kpi_fact_reconciliation(
    spark: SparkSession,
    folder: str,
    today: date = FEEDS_END,
    published_on: date = date(2026, 6, 26),
) -> DataFrame:
    """Reconcile the KPIs published on an earlier day against the current fact table."""
    published_kpis = build_sales_chain(
        spark, folder, today, loaded_before=published_on
    ).daily_kpis
    return quality.reconcile_daily_kpis(
        published_kpis, build_sales_chain(spark, folder, today).fact
    )


def fact_preview(
    spark: SparkSession, folder: str, today: date = FEEDS_END, num_rows: int = 10
) -> DataFrame:
    """Smoke-test the stored sales fact table by returning a few arbitrary rows, each with the total row count."""
    fact = round_trip_table(
        tables.SALES_FACT, build_sales_chain(spark, folder, today).fact
    )
    return checks.preview(
        fact.select("pedido_id", "data", "regiao", "produto_id", "quantidade", "valor"),
        num_rows,
    )


def source_file_quality(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """Count each sales file's rows by outcome: superseded, rejected, awaiting weather data or published."""
    pipeline = build_sales_chain(spark, folder, today)
    raw_sales = Archive(spark, folder).read("vendas_feed")
    return quality.summarise_file_outcomes(
        raw_sales, pipeline.judged_orders, approved(pipeline.judged_weather)
    )


def weather_gaps(
    spark: SparkSession, folder: str, today: date = FEEDS_END
) -> DataFrame:
    """The days and regions whose missing or invalid weather keeps revenue out of the KPIs."""
    pipeline = build_sales_chain(spark, folder, today)
    return quality.summarise_weather_gaps(
        pipeline.without_weather, get_rejected_rows(pipeline.judged_weather)
    )
