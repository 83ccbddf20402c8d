"""Export clean sales for downstream systems as daily CSV files in the landing file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import total
from tillhouse.plans import sales
from tillhouse.storage.files import escape_glob_path
from tillhouse.storage.named_files import CSV_DIALECT, ExportResult, export_daily_csv

_TYPES = {"quantidade": "int", "valor": "decimal(12,2)"}


def export_sales(orders: DataFrame, folder: str) -> ExportResult:
    """Write ``vendas_<day>.csv`` for each day, overwriting any previous export. Days with no sales left get no file."""
    return export_daily_csv(
        orders, F.col("data_venda"), sales.FIELDS, folder, prefix="vendas_"
    )


def control_totals(
    spark: SparkSession, folder: str, multi_line: bool = True
) -> DataFrame:
    """Return record, unit, revenue and text character totals per exported file, for downstream reconciliation.

    Pass ``multi_line=False`` if the export reports no multiline records, so large files can be split across tasks.
    """
    schema = ", ".join(f"{name} {_TYPES.get(name, 'string')}" for name in sales.FIELDS)
    records = spark.read.options(**CSV_DIALECT, header=True, multiLine=multi_line).csv(
        escape_glob_path(folder), schema
    )
    with_lengths = records.withColumn(
        "characters", F.length(F.concat_ws("", "pedido_id", "produto"))
    )
    return with_lengths.groupBy(F.col("_metadata.file_name").alias("arquivo")).agg(
        F.count("*").alias("linhas"),
        total("quantidade").alias("unidades"),
        total("valor").alias("receita"),
        total("characters").alias("caracteres"),
    )
