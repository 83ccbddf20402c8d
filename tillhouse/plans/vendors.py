"""Clean, deduplicate and validate vendors' daily revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import finite_or_null
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.gate import validate_with_first_reason
from tillhouse.plans.regions import standard_region

COLUMNS = (
    "vendor_id",
    "data",
    "regiao",
    "receita",
    "produto_id",
    "quantidade",
    "ingest_ts",
    "source_file",
)
_DEDUP_ORDER = (
    "ingest_ts",
    "source_file",
    "receita",
    "regiao",
    "produto_id",
    "quantidade",
)


def validate_latest_reports(raw: DataFrame, screened: bool = False) -> DataFrame:
    """Validate the latest report per vendor and day. Any non-null region is accepted, even an unknown one."""
    revenue = F.col("receita")
    region = F.col("regiao")
    cleaned = raw.select(*COLUMNS).withColumns(
        {
            "receita": finite_or_null(revenue).try_cast("decimal(10,2)"),
            "regiao": standard_region(),
        }
    )
    return validate_with_first_reason(
        latest_per_key(cleaned, ("vendor_id", "data"), _DEDUP_ORDER, screened),
        rule=(revenue > 0) & region.isNotNull(),
        faults={
            "receita_negativa_ou_zero": revenue <= 0,
            "regiao_vazia": region.isNull(),
        },
        otherwise="motivo_desconhecido",
    )
