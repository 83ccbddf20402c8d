"""Clean, deduplicate and validate weather reports per day and region."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import finite_or_null, to_day
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.gate import passes_all_rules, validate_rule
from tillhouse.plans.regions import DAY_AND_REGION, is_known_region, standard_region

MEASURES = ("temp_media", "chuva_mm", "umidade_pct")
COLUMNS = (*DAY_AND_REGION, *MEASURES, "ingest_ts")


def judged_reports(raw: DataFrame, per_load: bool = False) -> DataFrame:
    """Validate the latest report per day and region, within each load if ``per_load`` is set.

    There is no fallback to an older report if the latest is rejected.
    """
    cleaned = raw.select(*COLUMNS, "source_file").withColumns(_cleaned_fields())
    keys = (*DAY_AND_REGION, "ingest_ts") if per_load else DAY_AND_REGION
    latest = latest_per_key(cleaned, keys, ("ingest_ts", "source_file", *MEASURES))
    return validate_rule(latest.select(*COLUMNS), _is_plausible(), "clima_invalido")


@cache
def _cleaned_fields() -> dict[str, Column]:
    return {
        "data": to_day(F.col("data")),
        "regiao": standard_region(),
        "temp_media": finite_or_null(F.col("temp_media")),
        "chuva_mm": finite_or_null(F.col("chuva_mm")),
        "umidade_pct": F.col("umidade_pct").try_cast("int"),
    }


@cache
def _is_plausible() -> Column:
    measure_rules = [
        F.col("temp_media").isNotNull(),
        F.col("chuva_mm") >= 0,
        F.col("umidade_pct").between(0, 100),
    ]
    return passes_all_rules([*measure_rules, is_known_region()])
