"""Sales transformations: cast, deduplicate and validate raw lines, then enrich the orders with weather."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import to_amount, to_day, to_integer, to_number
from tillhouse.operators.dedup import latest_per_key, deduplicate_with_counts
from tillhouse.operators.expectations import Action, Expectation, enforce
from tillhouse.operators.gate import (
    REJECTION_REASON_COL,
    validate_rule,
    validate_with_all_reasons,
)
from tillhouse.operators.matching import join_lookup
from tillhouse.plans.regions import DAY_AND_REGION, is_known_region, standard_region
from tillhouse.plans.weather import MEASURES

ORDER_KEY = ("pedido_id",)
FIELDS = (
    "pedido_id",
    "data_venda",
    "cliente_id",
    "produto_id",
    "produto",
    "quantidade",
    "valor",
    "regiao",
)
INGESTION_COLUMNS = ("ingest_ts", "source_file")
VERSION_KEY = (*ORDER_KEY, *INGESTION_COLUMNS)
COLUMNS = (*FIELDS, *INGESTION_COLUMNS)
ENRICHED_COLUMNS = (
    *("data" if name == "data_venda" else name for name in FIELDS),
    *MEASURES,
    "ingest_ts",
)

# Tie-breakers for versions of an order in the same file: the one with the greater values is kept.
_CONTENT_COLUMNS = (
    "valor",
    "quantidade",
    "data_venda",
    "cliente_id",
    "produto_id",
    "produto",
    "regiao",
)
DEDUP_ORDER = (*INGESTION_COLUMNS, *_CONTENT_COLUMNS)

# The only time-dependent rule: an order that fails it can pass on a later run without changing.
NO_FUTURE_DATE_RULE = "data_nao_futura"

# Line-level expectations for the declarative pipeline, and the fields they reference.
EXPECTATIONS = (
    Expectation("valor_positivo", "valor > 0", Action.DROP),
    Expectation("cliente_informado", "cliente_id IS NOT NULL", Action.DROP),
    Expectation("quantidade_razoavel", "quantidade BETWEEN 1 AND 100", Action.WARN),
)
EXPECTATION_FIELDS = ("valor", "cliente_id", "quantidade")


def get_validation_rules(today: date) -> dict[str, Column]:
    """Return the sales validation rules, keyed by the names reported in the quarantine."""
    return {
        "valor_positivo": F.col("valor") > 0,
        "quantidade_valida": F.col("quantidade").between(1, 100),
        "cliente_informado": F.col("cliente_id").isNotNull(),
        NO_FUTURE_DATE_RULE: F.col("data_venda") <= today,
        "regiao_conhecida": is_known_region(),
    }


def cast_lines(raw: DataFrame) -> DataFrame:
    """Cast raw fields to their types and standardise the region. Unparseable values become null."""
    return raw.select(*COLUMNS).withColumns(typed_fields())


def standardise_lines(raw: DataFrame) -> DataFrame:
    """Apply :func:`cast_lines` and trim the product name."""
    return cast_lines(raw).withColumn("produto", F.trim("produto"))


def deduplicate_orders_with_counts(raw: DataFrame) -> DataFrame:
    """Return the latest version of each order, valid or not, with its delivery and version counts."""
    return deduplicate_with_counts(
        standardise_lines(raw), ORDER_KEY, INGESTION_COLUMNS, _CONTENT_COLUMNS
    ).select(*COLUMNS, "entregas", "versoes")


def judged_orders(raw: DataFrame, today: date, screened: bool = False) -> DataFrame:
    """Validate the latest version of each order, with no fallback to an older version if it is rejected."""
    return validate_versions(standardise_lines(raw), today, screened)


def validate_versions(
    versions: DataFrame, today: date, screened: bool = False
) -> DataFrame:
    """Validate the latest version of each order, given the output of :func:`standardise_lines`."""
    return validate_with_all_reasons(
        latest_per_key(versions, ORDER_KEY, DEDUP_ORDER, screened),
        get_validation_rules(today),
    )


def validate_lines(raw: DataFrame, today: date) -> DataFrame:
    """Validate every raw line, casting only the fields that the rules compare and standardising nothing."""
    cast_exprs = typed_fields()
    rule_casts = {
        name: cast_exprs[name] for name in ("data_venda", "cliente_id", "quantidade")
    }
    return validate_with_all_reasons(
        raw.select(*COLUMNS).withColumns(
            {**rule_casts, "valor": to_number(F.col("valor"))}
        ),
        get_validation_rules(today),
    )


def apply_line_expectations(raw: DataFrame) -> DataFrame:
    """Cast the raw lines and enforce ``EXPECTATIONS``, keeping duplicates and superseded versions."""
    return enforce(cast_lines(raw), EXPECTATIONS)


def with_weather(orders: DataFrame, weather: DataFrame) -> DataFrame:
    """Join orders to weather on day and region, marking unmatched orders as rejected."""
    renamed = orders.withColumnRenamed("data_venda", "data")
    joined = join_lookup(
        renamed,
        weather.select(*DAY_AND_REGION, *MEASURES),
        DAY_AND_REGION,
        "clima_encontrado",
    )
    return validate_rule(
        joined, F.col("clima_encontrado"), "clima_nao_encontrado"
    ).select(*ENRICHED_COLUMNS, REJECTION_REASON_COL)


@cache
def typed_fields() -> dict[str, Column]:
    """Return the parsing expressions by field. Cached because building them takes about a thousand JVM calls."""
    return {
        "data_venda": to_day(F.col("data_venda")),
        "cliente_id": to_integer(F.col("cliente_id")),
        "produto_id": to_integer(F.col("produto_id")),
        "quantidade": to_integer(F.col("quantidade"), "int"),
        "valor": to_amount(F.col("valor")),
        "regiao": standard_region(),
    }
