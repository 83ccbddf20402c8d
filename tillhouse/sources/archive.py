"""Reader for the raw feed archive: a folder with one Parquet dataset, ``<name>.parquet``, per feed.

``*_feed`` datasets hold rows ingested by earlier runs, ``estoque_log`` holds message log records,
and ``*_files`` datasets hold whole files pending ingestion. The ``*_stored`` datasets are
extracts of another lakehouse's tables, limited to the columns needed for auditing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import escape_glob_path

_LINEAGE_SCHEMA = "ingest_ts timestamp_ltz, source_file string"
_FILES_SCHEMA = "file_name string, landed_ts timestamp_ltz, file_text string"

SCHEMAS = {
    "vendas_feed": "pedido_id string, data_venda string, cliente_id string, produto_id string, produto string, "
    f"quantidade string, valor string, regiao string, {_LINEAGE_SCHEMA}, file_size bigint",
    "clima_feed": f"data string, regiao string, temp_media double, chuva_mm double, umidade_pct bigint, {_LINEAGE_SCHEMA}",
    "estoque_feed": "evento_id string, event_time string, loja_id string, produto_id bigint, regiao string, "
    f"quantidade int, tipo string, tipo_evento string, {_LINEAGE_SCHEMA}",
    "receita_feed": "vendor_id bigint, data date, regiao string, receita double, produto_id bigint, "
    f"quantidade int, {_LINEAGE_SCHEMA}",
    "estoque_log": "kafka_offset bigint, kafka_partition int, kafka_ts timestamp_ltz, kafka_value binary",
    "vendas_files": _FILES_SCHEMA,
    "clima_files": _FILES_SCHEMA,
    "estoque_files": _FILES_SCHEMA,
    "receita_files": _FILES_SCHEMA,
    "vendas_stored": "pedido_id bigint, ingest_ts timestamp_ltz",
    "quarentena_stored": "entidade string, pedido_id bigint, motivo_reprovacao string, gravado_ts timestamp_ltz",
    "fato_stored": "pedido_id bigint, data date, produto_id bigint, regiao string, valor decimal(12,2)",
    "kpi_diario_stored": "data date, regiao string, total_pedidos bigint, receita_dia decimal(22,2)",
    "kpi_produto_stored": "produto_id bigint, total_pedidos bigint, receita_total decimal(22,2)",
    "dim_produto_stored": "produto_id bigint, gravado_ts timestamp_ltz",
    "dimensoes_stored": "dimensao string, data date, regiao string, gravado_ts timestamp_ltz",
}


@dataclass(frozen=True)
class Archive:
    """Reads archived feeds with explicit schemas to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{escape_glob_path(self.folder)}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        # The file stream source treats a plain path as a directory; a glob pattern can also match a single file.
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{escape_glob_path(self.folder)}/{{{name}.parquet}}"
        )
