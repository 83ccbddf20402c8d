"""The sales pipeline from raw rows to KPIs as one lazy plan, for when only the final output is needed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.operators.gate import approved, get_rejected_rows
from tillhouse.plans import kpis, sales, star, weather
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class SalesPipeline:
    """Orders and weather with validation results. Each property returns what the daily job writes at that step."""

    judged_orders: DataFrame
    judged_weather: DataFrame

    @classmethod
    def from_raw(
        cls, raw_sales_df: DataFrame, raw_weather_df: DataFrame, today: date
    ) -> SalesPipeline:
        """Build the pipeline from bronze rows; orders dated after ``today`` are rejected."""
        return cls(
            sales.judged_orders(raw_sales_df, today),
            weather.judged_reports(raw_weather_df),
        )

    def stored(self) -> SalesPipeline:
        """Return a copy with the orders materialized, so the expensive deduplication runs once for all consumers."""
        return SalesPipeline(materialize(self.judged_orders), self.judged_weather)

    @cached_property
    def matched(self) -> DataFrame:
        """All valid orders joined to weather, with unmatched orders marked as rejected."""
        return sales.with_weather(
            approved(self.judged_orders), approved(self.judged_weather)
        )

    @property
    def enriched(self) -> DataFrame:
        """Valid orders that have matching weather, including the weather columns."""
        return approved(self.matched)

    @property
    def without_weather(self) -> DataFrame:
        """Valid orders that have no matching weather yet."""
        return get_rejected_rows(self.matched).drop(*weather.MEASURES)

    @property
    def fact(self) -> DataFrame:
        return star.build_sales_fact(self.enriched)

    @property
    def daily_kpis(self) -> DataFrame:
        return kpis.compute_daily_kpis(self.enriched)
