"""Data quality checks on lakehouse tables, for alerting after the daily job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import quarantine, tables
from tillhouse.jobs.quarantine import Quarantine
from tillhouse.operators import checks
from tillhouse.operators.checks import FAILED, PASSED
from tillhouse.plans import quality
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.storage.lakehouse import Lakehouse


def health_report(lake: Lakehouse, today: date) -> DataFrame:
    """Return one row per check with its checked count, failure count and status ('OK' or 'FALHOU').

    KPIs must be current as of today and reconcile with the fact table. The fact table must contain each clean
    order once, except those quarantined for lack of weather. Each foreign key must match exactly one dimension row.
    """
    fact = lake.read(tables.SALES_FACT)
    daily_kpis = lake.read(tables.DAILY_KPIS)
    orders = lake.read(tables.SALES).withColumnRenamed("data_venda", "data")
    quarantined = Quarantine(lake, quarantine.SALES_WITHOUT_WEATHER).read()
    stage_counts = checks.compare_row_counts(
        {"clean": orders, "held": quarantined, "published": fact}, DAY_AND_REGION
    )
    results = {
        "kpis_em_dia": _count_failures(
            checks.check_freshness(daily_kpis, "data", [today]),
            F.col("status") == FAILED,
        ),
        "kpis_conferem": _count_failures(
            quality.reconcile_daily_kpis(daily_kpis, fact), ~F.col("confere")
        ),
        "pedidos_unicos": checks.check_key_uniqueness(fact, "pedido_id").select(
            F.col("linhas").alias("examinados"), F.col("excedentes").alias("falhas")
        ),
        "pedidos_preservados": _count_failures(
            stage_counts, F.col("clean") != F.col("held") + F.col("published")
        ),
    }
    for spec, key in {
        tables.PRODUCTS: "produto_id",
        tables.CALENDAR: "data",
        tables.REGIONS: "regiao",
    }.items():
        key_counts = checks.compare_row_counts(
            {"sales": fact, "entries": lake.read(spec)}, [key]
        )
        results[f"{spec.name}_completa"] = _count_failures(
            key_counts, F.col("entries") != 1
        )
    status = F.when(F.col("falhas") == 0, PASSED).otherwise(FAILED)
    return checks.union_with_labels("verificacao", results).withColumn("status", status)


def _count_failures(df: DataFrame, is_failure: Column) -> DataFrame:
    return df.agg(
        F.count("*").alias("examinados"), F.count_if(is_failure).alias("falhas")
    )
