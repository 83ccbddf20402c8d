"""The state of the sales fact table after each load, computed in one pass rather than once per load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.gate import approved, validate_with_all_reasons
from tillhouse.operators.validity import (
    END,
    START,
    join_overlapping_periods,
    merge_adjacent_periods,
    with_validity_periods,
)
from tillhouse.plans import sales, star, weather
from tillhouse.plans.regions import DAY_AND_REGION
from tillhouse.plans.sales import ORDER_KEY


def build_fact_history(
    raw_sales_df: DataFrame, raw_weather_df: DataFrame, today: date
) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and contiguous period in which its fact row was unchanged.

    A correction or revised weather starts a new period; an identical resend does not. An order has no
    row while the latest version of the order or its weather is invalid or missing.
    """
    versions_df = latest_per_key(
        sales.standardise_lines(raw_sales_df),
        (*ORDER_KEY, "ingest_ts"),
        sales.DEDUP_ORDER,
        screened=True,
    )
    orders_df = approved(
        with_validity_periods(
            validate_with_all_reasons(versions_df, sales.get_validation_rules(today)),
            ORDER_KEY,
            "ingest_ts",
        )
    )
    weather_df = approved(
        with_validity_periods(
            weather.judged_reports(raw_weather_df, per_load=True),
            DAY_AND_REGION,
            "ingest_ts",
        )
    )
    enriched_df = join_overlapping_periods(
        orders_df.withColumnRenamed("data_venda", "data"), weather_df, DAY_AND_REGION
    )
    return star.with_unit_price(
        merge_adjacent_periods(
            enriched_df.select(*star.FACT_COLUMNS, START, END), ORDER_KEY
        )
    )
